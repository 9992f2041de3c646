"""How unequally an indicator falls on poor and rich.

The concentration index depends on a row only through its wealth level, so the
rows collapse to sums by PSU and level before anything is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.operators.sampling import indicator_weights, stratum_sizes
from surveyspark.plans.spec import PopulationSpec

_KEY = ["survey_id", "indicator"]


def concentration_indices(pop_df: DataFrame, pop: PopulationSpec, extra: tuple[str, ...] = ("dirtyfuel",),
                          level: str = "wealth") -> DataFrame:
    """Concentration index of every indicator over wealth, with its design standard error.

    It runs from -1 (only the poorest are affected) to 1 (only the richest).
    ``erreygers`` is the form that does not depend on whether the affected or
    the unaffected are counted.  Rows need indicator, weight and level; an
    indicator that nobody in the survey has gives no row.  PSUs without usable
    rows count with a total of zero.
    """
    structs = [F.struct(F.lit(name).alias("indicator"), F.col(name).cast("long").alias("y"), w.alias("w"))
               for name, w in indicator_weights(pop_df, pop, extra).items()]
    rows = pop_df.select("survey_id", "strata", "cluster", F.col(level).alias("level"),
                         F.inline(F.array(*structs))).dropna(subset=["y", "w", "level"])
    cells = rows.groupBy(*_KEY, "strata", "cluster", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("w") * F.col("y")).cast("double").alias("wy"),
        F.sum("w").cast("double").alias("w"))

    every = Window.partitionBy(*_KEY)
    poorer = every.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    richer = every.orderBy("level").rowsBetween(1, Window.unboundedFollowing)
    ranked = cells.groupBy(*_KEY, "level").agg(F.sum("n").alias("n"), F.sum("wy").alias("wy"), F.sum("w").alias("w"))
    ranked = ranked.withColumns({
        "n": F.sum("n").over(every), "all_w": F.sum("w").over(every), "all_wy": F.sum("wy").over(every),
        "w_below": F.coalesce(F.sum("w").over(poorer), F.lit(0.0)),
        "wy_above": F.coalesce(F.sum("wy").over(richer), F.lit(0.0)),
    }).where("all_wy > 0").withColumns({
        "r": F.expr("(w_below + w / 2) / all_w"), "q": F.expr("(wy_above + wy / 2) / all_wy"),
    }).withColumn("a", F.sum(F.expr("r * wy / all_wy")).over(every)).drop("w", "wy", "w_below", "wy_above")

    influence = F.expr("2 / all_w * ((r - a) * wy * all_w / all_wy + (q - a) * w)")
    psu = cells.drop("n").join(ranked, [*_KEY, "level"]).groupBy(
        *_KEY, "n", "all_w", "all_wy", "a", "strata", "cluster").agg(F.sum(influence).alias("z"))
    strata = psu.groupBy(*_KEY, "n", "all_w", "all_wy", "a", "strata").agg(
        F.count(F.lit(1)).alias("psus"), F.sum("z").alias("z"), F.sum(F.expr("z * z")).alias("zz"))
    variance = F.sum(F.expr("IF(n_h > 1, n_h / (n_h - 1) * (zz - z * z / n_h), zz)"))
    found = strata.join(stratum_sizes(pop_df), ["survey_id", "strata"]).groupBy(
        *_KEY, "n", "all_w", "all_wy", "a").agg(F.sum("psus").alias("psus"), variance.alias("v"))
    return found.select(
        "survey_id", F.lit(pop.name).alias("population"), "indicator", "n", F.expr("all_wy / all_w").alias("share"),
        F.expr("2 * a - 1").alias("concentration"), F.expr("4 * all_wy / all_w * (2 * a - 1)").alias("erreygers"),
        F.expr("IF(psus > 1, sqrt(greatest(v, 0D)), NULL)").alias("se"))
