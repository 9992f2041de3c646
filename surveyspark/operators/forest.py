"""Data behind forest plots: clamped odds-ratio intervals and log-scale axes.

Both work on the weighted, non-intercept rows of an odds-ratio table; the
axis is one aggregate per model (``groupBy`` on the model key), so any number
of models is handled in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.text import or_text, term_label

MODEL_KEY = ("survey_id", "population", "outcome")

# Candidate tick marks of the log-scale axis, ascending.
AXIS_TICKS = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0,
              1.25, 1.5, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0)


def forest_table(
    odds: DataFrame, x_min: float | None = None, x_max: float | None = None,
    key: tuple[str, ...] = MODEL_KEY,
) -> DataFrame:
    """Weighted non-intercept rows with significance, clamped bounds and text.

    With ``x_min`` the lower bound is raised to ``0.5 * x_min``; with
    ``x_max`` the upper bound is lowered to ``2 * x_max``.  A NULL bound stays
    NULL (``greatest``/``least`` would otherwise skip it).
    """
    rows = odds.where((F.col("section") == "Weighted") & (F.col("term") != "(Intercept)"))
    lo, hi = F.col("conf_low"), F.col("conf_high")
    if x_min is not None:
        lo = F.when(lo.isNotNull(), F.greatest(lo, F.lit(0.5 * x_min)))
    if x_max is not None:
        hi = F.when(hi.isNotNull(), F.least(hi, F.lit(2.0 * x_max)))
    return rows.select(
        *key,
        "term",
        "term_order",
        term_label(F.col("term")).alias("label"),
        "estimate",
        lo.alias("plot_low"),
        hi.alias("plot_high"),
        (F.col("p_value") < 0.05).alias("is_sig"),
    ).withColumn("text", or_text(F.col("estimate"), F.col("plot_low"), F.col("plot_high")))


def forest_axis(forest: DataFrame, key: tuple[str, ...] = MODEL_KEY) -> DataFrame:
    """Axis limits from the finite positive values of each model, and the
    fixed ticks falling within ``[0.9 * x_lo, 1.1 * x_hi]``."""
    vals = forest.select(
        *key, F.explode(F.array("estimate", "plot_low", "plot_high")).alias("v")
    ).where(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.col("v") > 0)
        & (F.col("v") < F.lit(float("inf")))
    )
    lim = vals.groupBy(*key).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    x_lo = F.pow(F.lit(10.0), F.floor(F.lit(10.0) * F.log10(F.lit(0.85) * F.col("lo"))) / 10.0)
    x_hi = F.pow(F.lit(10.0), F.ceil(F.lit(10.0) * F.log10(F.lit(1.15) * F.col("hi"))) / 10.0)
    ticks = F.array(*[F.lit(t) for t in AXIS_TICKS])
    return lim.select(*key, x_lo.alias("x_lo"), x_hi.alias("x_hi")).withColumn(
        "ticks",
        F.filter(ticks, lambda t: (t >= F.lit(0.9) * F.col("x_lo")) & (t <= F.lit(1.1) * F.col("x_hi"))),
    )
