"""Reading the survey tables from a folder of Parquet datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RECORD_TABLES = ("members", "women", "children")
LOOKUP_TABLES = ("value_labels", "survey_registry", "fuel_indicators")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SurveyTables:
    """The record files of many surveys plus their codebook and registry."""

    members: DataFrame
    women: DataFrame
    children: DataFrame
    value_labels: DataFrame
    survey_registry: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> SurveyTables:
        return cls(
            *(read_table(spark, tables_dir, n) for n in RECORD_TABLES),
            read_table(spark, tables_dir, "value_labels"),
            read_table(spark, tables_dir, "survey_registry"),
        )

    def only_surveys(self, survey_ids: list[str]) -> SurveyTables:
        """The same tables restricted to some surveys (pushed down to the scans)."""
        def keep(df: DataFrame) -> DataFrame:
            return df.filter(df["survey_id"].isin(survey_ids))

        return SurveyTables(*(keep(t) for t in (
            self.members, self.women, self.children, self.value_labels, self.survey_registry
        )))
