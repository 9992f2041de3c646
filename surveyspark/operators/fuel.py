"""Which fuels households cook with, and how that compares with national figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.functions.recode import RECODE_PRESETS
from surveyspark.operators.link import de_facto_filter
from surveyspark.sources.codebook import variable_labels

SOLID_FUELS, CLEAN_FUELS = RECODE_PRESETS["dirtyfuel"]
STRATIFIERS = {"region": "hv024", "urban": "hv025", "wealth": "hv270"}


def fuel_distribution(members: DataFrame, codebook: DataFrame) -> DataFrame:
    """Persons by cooking fuel within every level of each stratifier, per survey.

    Levels and fuels have the survey's labels, or their number without one.
    Rows with NULL ``code`` cover all levels of the stratifier.
    """
    rows = de_facto_filter(members).where("hv226 IS NOT NULL").select(
        "survey_id", F.col("hv226").cast("int").alias("fuel_code"), F.col("hv005").cast("long").alias("w"),
        F.inline(F.array(*(F.struct(F.lit(name).alias("stratifier"), F.col(c).cast("int").alias("code"))
                           for name, c in STRATIFIERS.items()))))
    cells = rows.where("code IS NOT NULL").groupBy("survey_id", "stratifier", "code", "fuel_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"))
    every = cells.groupBy("survey_id", "stratifier", "fuel_code").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    cells = cells.unionByName(every.withColumn("code", F.lit(None).cast("int")))
    level = Window.partitionBy("survey_id", "stratifier", "code")
    shares = cells.withColumns({
        "pct": 100.0 * F.col("n") / F.sum("n").over(level),
        "pct_w": F.try_divide(100.0 * F.col("w"), F.sum("w").over(level)),
    })
    levels = None
    for name, column in STRATIFIERS.items():
        part = variable_labels(codebook, column).select(
            "survey_id", F.lit(name).alias("stratifier"), "code", F.col("label").alias("level"))
        levels = part if levels is None else levels.unionByName(part)
    fuels = variable_labels(codebook, "hv226").select(
        "survey_id", F.col("code").alias("fuel_code"), F.col("label").alias("fuel"))
    text = F.col("code").cast("string")
    return (
        shares.join(levels, ["survey_id", "stratifier", "code"], "left")
        .join(fuels, ["survey_id", "fuel_code"], "left")
        .select("survey_id", "stratifier", "code", F.coalesce("level", text, F.lit("Total")).alias("level"),
                "fuel_code", F.coalesce("fuel", F.col("fuel_code").cast("string")).alias("fuel"),
                F.when(F.col("fuel_code").isin(*CLEAN_FUELS), "clean")
                .when(F.col("fuel_code").isin(*SOLID_FUELS), "dirty").otherwise("excluded").alias("fuel_class"),
                "n", "pct", "pct_w")
    )


def clean_fuel_benchmark(members: DataFrame, registry: DataFrame, indicators: DataFrame) -> DataFrame:
    """The surveys' weighted clean-fuel share beside the national figure of the same year and residence."""
    clean = F.col("hv226").isin(*CLEAN_FUELS)
    residence = F.create_map(F.lit(1), F.lit("Urban"), F.lit(2), F.lit("Rural"))
    rows = de_facto_filter(members).where(clean | F.col("hv226").isin(*SOLID_FUELS)).select(
        "survey_id", F.col("hv005").cast("long").alias("w"), clean.alias("clean"),
        F.explode(F.array(F.lit("Total"), F.try_element_at(residence, F.col("hv025").cast("int")))).alias("Dim1"))
    survey = rows.where("Dim1 IS NOT NULL").groupBy("survey_id", "Dim1").agg(
        F.sum("w").alias("w"), F.coalesce(F.sum(F.when(F.col("clean"), F.col("w"))), F.lit(0)).alias("clean_w")
    ).where("w > 0").join(registry.select("survey_id", "country", F.col("survey_year").cast("int")), "survey_id")
    national = indicators.select(
        F.col("Location").alias("country"), F.col("Period").cast("int").alias("survey_year"), "Dim1",
        F.col("FactValueNumeric").alias("national_pct"), F.col("FactValueNumericLow").alias("national_low"),
        F.col("FactValueNumericHigh").alias("national_high")).dropDuplicates(["country", "survey_year", "Dim1"])
    pct = F.expr("100D * clean_w / w")
    return survey.join(national, ["country", "survey_year", "Dim1"], "left").withColumn("survey_pct", pct).select(
        "survey_id", "country", "survey_year", "Dim1", "survey_pct", "national_pct", "national_low",
        "national_high", F.expr("survey_pct - national_pct").alias("difference"),
        F.expr("IF(national_low IS NULL OR national_high IS NULL, NULL, "
               "survey_pct BETWEEN national_low AND national_high)").alias("within"))
