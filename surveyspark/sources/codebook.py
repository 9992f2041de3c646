"""The code-to-label table of every survey and variable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingest_codebook(value_labels: DataFrame) -> DataFrame:
    """One row per (survey_id, variable, code) with its label kept verbatim.

    Repeated identical label rows are delivered now and then; they collapse
    to one.  Spark plans this as a partial plus final aggregate, so the
    shuffle carries at most one row per key and map task.
    """
    return (
        value_labels.select(
            F.col("survey_id").cast("string"),
            F.col("variable").cast("string"),
            F.col("code").cast("int"),
            F.col("label").cast("string"),
        )
        .where(F.col("code").isNotNull() & F.col("label").isNotNull())
        .groupBy("survey_id", "variable", "code")
        .agg(F.min("label").alias("label"))
    )


def variable_labels(codebook: DataFrame, variable: str) -> DataFrame:
    """``(survey_id, code, label)`` of one variable."""
    return codebook.where(F.col("variable") == variable).select("survey_id", "code", "label")


def factor_levels(codebook: DataFrame, variable: str, ref: str | None) -> DataFrame:
    """Levels of a labelled variable per survey with their position.

    The baseline label ``ref`` (matched exactly) comes first, the rest follow
    in code order; ``level_index`` counts from 1.
    """
    labels = variable_labels(codebook, variable)
    first = F.lit(0) if ref is None else F.when(F.col("label") == F.lit(ref), 0).otherwise(1)
    order = Window.partitionBy("survey_id").orderBy(first, F.col("code"))
    return labels.withColumn("level_index", F.row_number().over(order).cast("int"))


def decode_labels(
    df: DataFrame, code_col: str, codebook: DataFrame, variable: str
) -> DataFrame:
    """Distinct ``(survey_id, code)`` of a column with the display label.

    The label is the codebook text when the code is labelled and the code as
    decimal text otherwise; a NULL code keeps a NULL label.  Codes are made
    distinct before the join.
    """
    codes = df.select("survey_id", F.col(code_col).cast("int").alias("code")).distinct()
    labels = variable_labels(codebook, variable)
    return codes.join(labels, ["survey_id", "code"], "left").select(
        "survey_id",
        "code",
        F.coalesce(F.col("label"), F.col("code").cast("string")).alias("label"),
    )
