"""Health of children and their mothers, compared within families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.recode import RECODE_PRESETS, recode_binary
from surveyspark.operators.design import binary_exposure_association

MOTHER_KEY = ["survey_id", "v001", "v002", "v003"]


def with_mothers(children: DataFrame, women: DataFrame) -> DataFrame:
    """Children with their mother's anemia (``mother_anemic``), for those whose mother was interviewed.

    ``children`` needs the birth record's cluster, household and mother's line
    as ``v001, v002, v003``.  Every matching pair of rows is kept.
    """
    yes, no = RECODE_PRESETS["anemic"]
    mothers = women.select(*MOTHER_KEY, recode_binary(F.col("v457"), yes, no).alias("mother_anemic"))
    return children.hint("shuffle_hash").join(mothers, MOTHER_KEY)


def shared_anemia(pairs: DataFrame) -> DataFrame:
    """How strongly anemia of child and mother go together, per survey, overall and by cooking fuel.

    Reads ``anemic``, ``mother_anemic``, ``dirtyfuel``, ``w`` (raw weight) and
    the child's design columns.  The odds ratio needs weight in all four
    combinations of child and mother.
    """
    by = ["survey_id", "fuel"]
    fuels = F.array(F.lit("all"), F.expr("CASE dirtyfuel WHEN 0 THEN 'clean' WHEN 1 THEN 'solid' END"))
    rows = pairs.dropna(subset=["anemic", "mother_anemic"]).select(
        "survey_id", "strata", "cluster", "anemic", "mother_anemic", F.coalesce("w", F.lit(0)).alias("w"),
        F.explode(fuels).alias("fuel")).where("fuel IS NOT NULL")

    def anemic_among(mother: int):
        w = F.when(F.col("mother_anemic") == mother, F.col("w"))
        return F.try_divide(100.0 * F.sum(w * F.col("anemic")), F.sum(w))

    shares = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), anemic_among(1).alias("pct_anemic_mother"),
                                   anemic_among(0).alias("pct_other_mother"))
    odds = binary_exposure_association(rows, "anemic", "mother_anemic", "w", tuple(by)).drop("n")
    return shares.join(odds, by, "left").select(
        *by, "n", "pct_anemic_mother", "pct_other_mother", "log_or", "se", "df")
