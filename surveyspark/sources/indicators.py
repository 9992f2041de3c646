"""The national clean-fuel indicator export and the series drawn from it.

The export is a CSV with a header row; only five columns are used, selected
by name with fixed types so that a reordered or widened export still loads.
The series are plain filters and projections, pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns the charts use, in output order, with their types.
INDICATOR_COLUMNS = (
    ("Location", "string"),
    ("ParentLocationCode", "string"),
    ("Period", "int"),
    ("Dim1", "string"),
    ("FactValueNumeric", "double"),
)


def select_indicator_columns(df: DataFrame) -> DataFrame:
    """The five chart columns by name, cast to their fixed types."""
    missing = [c for c, _ in INDICATOR_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"indicator export lacks columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in INDICATOR_COLUMNS])


def read_indicator_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the indicator export (CSV with a header row).

    Every column is read as text and cast by name afterwards, so an empty
    cell becomes NULL and a value such as ``45.2`` keeps its exact double.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return select_indicator_columns(raw)


def country_series(indicators: DataFrame, country: str) -> DataFrame:
    """One country's Urban, Rural and Total series (Location matched exactly)."""
    return indicators.where(F.col("Location") == F.lit(country)).select(
        F.col("Dim1").cast("string"),
        F.col("Period").cast("int"),
        F.col("FactValueNumeric").cast("double").alias("value"),
    )


def region_series(indicators: DataFrame, region_code: str = "AFR") -> DataFrame:
    """Total series of every country of one world region."""
    return indicators.where(
        (F.col("Dim1") == F.lit("Total")) & (F.col("ParentLocationCode") == F.lit(region_code))
    ).select(
        F.col("Location").cast("string"),
        F.col("Period").cast("int"),
        F.col("FactValueNumeric").cast("double").alias("value"),
    )


def world_series(indicators: DataFrame) -> DataFrame:
    """Total series of every country."""
    return indicators.where(F.col("Dim1") == F.lit("Total")).select(
        F.col("ParentLocationCode").cast("string"),
        F.col("Location").cast("string"),
        F.col("Period").cast("int"),
        F.col("FactValueNumeric").cast("double").alias("value"),
    )
