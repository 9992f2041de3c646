"""Sampling-design summaries and per-model row counts of a population.

Every function here is one or two partial/final aggregates keyed by survey
(and stratum or PSU), so the shuffle carries a few rows per map task and key
however skewed the surveys are.  Weights are summed as raw integers
(millionths) and scaled once afterwards, which keeps the sums exact and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.plans.populations import weight_column, weight_name
from surveyspark.plans.spec import PopulationSpec


def survey_design(pop_df: DataFrame, pop: PopulationSpec) -> DataFrame:
    """One row per survey and stratum: PSUs, rows, weight total and design df.

    A PSU is ``(survey, stratum, cluster)``; rows with a NULL stratum or
    cluster are left out.  ``design_df`` is the survey's PSUs minus strata.
    Counting distinct PSUs is a two-level aggregate (by PSU, then by
    stratum), never a ``countDistinct`` buffer.
    """
    rows = pop_df.where(F.col("strata").isNotNull() & F.col("cluster").isNotNull())
    psu = rows.groupBy("survey_id", "strata", "cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col(pop.weight).cast("long")).alias("raw_w"),
    )
    strata = psu.groupBy("survey_id", "strata").agg(
        F.count(F.lit(1)).alias("n_psu"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("raw_w").alias("raw_w"),
    )
    per_survey = Window.partitionBy("survey_id")
    return strata.select(
        "survey_id",
        F.lit(pop.name).alias("population"),
        F.col("strata").cast("int").alias("strata"),
        F.col("n_psu").cast("long").alias("n_psu"),
        "n_rows",
        (F.col("raw_w").cast("double") / F.lit(1e6)).alias("weight_total"),
        (F.sum("n_psu").over(per_survey) - F.count(F.lit(1)).over(per_survey))
        .cast("long").alias("design_df"),
    )


def valid_outcome_counts(pop_df: DataFrame, pop: PopulationSpec) -> DataFrame:
    """Population size and non-NULL count of each outcome, per survey."""
    outcomes = [m.outcome for m in pop.models if m.outcome in pop_df.columns]
    counts = pop_df.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("n_population"),
        *[F.count(F.col(o)).alias(f"_n_{o}") for o in outcomes],
    )
    per_outcome = F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"_n_{o}").alias("n_valid"))
        for o in outcomes
    ]))
    return counts.select(
        "survey_id", F.lit(pop.name).alias("population"), "n_population", per_outcome
    ).select("survey_id", "population", "outcome", "n_population", "n_valid")


def complete_cases(pop_df: DataFrame, pop: PopulationSpec) -> DataFrame:
    """Per survey and default model: population rows and complete cases.

    A row is complete for a model when its outcome and every predictor the
    population has are non-NULL (listwise deletion, separately per model).
    Models whose outcome column is missing give no row.
    """
    cols = set(pop_df.columns)
    aggs, names = [], []
    for m in pop.models:
        if m.outcome not in cols:
            continue
        need = [m.outcome] + [p for p in m.predictors if p in cols]
        cond = None
        for c in need:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        aggs.append(F.count_if(cond).alias(f"_c_{m.outcome}"))
        names.append(m.outcome)
    counts = pop_df.groupBy("survey_id").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    per_model = F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"_c_{o}").alias("n_complete"))
        for o in names
    ]))
    return counts.select(
        "survey_id", F.lit(pop.name).alias("population"), "n_rows", per_model
    ).select("survey_id", "population", "outcome", "n_rows", "n_complete")


def outcome_weights(pop_df: DataFrame, pop: PopulationSpec) -> DataFrame:
    """The weight column each outcome uses per survey and its weight total
    over rows with a non-NULL outcome (a NULL weight adds nothing)."""
    structs = []
    for m in pop.models:
        if m.outcome not in pop_df.columns:
            continue
        structs.append(F.struct(
            F.lit(m.outcome).alias("outcome"),
            weight_name(pop_df, pop, m).alias("weight_var"),
            F.when(F.col(m.outcome).isNotNull(), weight_column(pop_df, pop, m)).alias("w"),
        ))
    per_row = pop_df.select("survey_id", F.inline(F.array(*structs)))
    return (
        per_row.groupBy("survey_id", "outcome", "weight_var")
        .agg(F.coalesce(F.sum("w"), F.lit(0)).alias("raw_w"))
        .select(
            "survey_id",
            F.lit(pop.name).alias("population"),
            "outcome",
            "weight_var",
            (F.col("raw_w").cast("double") / F.lit(1e6)).alias("n_weighted"),
        )
    )


def binary_exposure_association(
    pop_df: DataFrame, outcome: str, exposure: str, weight: str, by: tuple[str, ...] = ("survey_id",)
) -> DataFrame:
    """Weighted log odds ratio of a binary outcome for a binary exposure, with
    its linearised design standard error, in closed form per survey or other group.

    With ``S_y(x)`` the weight sums by outcome and exposure, the estimate is
    ``ln(S1(1)/S0(1)) - ln(S1(0)/S0(0))``; its influence total in PSU j of
    stratum h is ``z_hj = sum (2x - 1) w (y / S1(x) - (1 - y) / S0(x))`` and
    ``se = sqrt(sum_h n_h * var_samp(z_hj))``, a single-PSU stratum adding
    ``z_hj**2``.  Only groups with all four sums positive give a row.  The
    groups' sums (one row per group) are joined back to the rows; the
    rest are aggregates by PSU, stratum and survey.
    """
    y, x = F.col(outcome).cast("int"), F.col(exposure).cast("int")
    w = F.col(weight).cast("double") / F.lit(1e6)
    rows = pop_df.where(y.isNotNull() & x.isNotNull()).select(
        *by, "strata", "cluster", y.alias("y"), x.alias("x"), w.alias("w")
    )

    def s(yv: int, xv: int):
        return F.sum(F.when((F.col("y") == yv) & (F.col("x") == xv), F.col("w")))

    sums = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        s(1, 1).alias("s11"), s(0, 1).alias("s01"), s(1, 0).alias("s10"), s(0, 0).alias("s00"),
    ).where(
        (F.col("s11") > 0) & (F.col("s01") > 0) & (F.col("s10") > 0) & (F.col("s00") > 0)
    )
    sign = F.lit(2.0) * F.col("x") - F.lit(1.0)
    s1 = F.when(F.col("x") == 1, F.col("s11")).otherwise(F.col("s10"))
    s0 = F.when(F.col("x") == 1, F.col("s01")).otherwise(F.col("s00"))
    infl = sign * F.col("w") * (F.col("y") / s1 - (F.lit(1) - F.col("y")) / s0)
    z = (
        rows.join(F.broadcast(sums.select(*by, "s11", "s01", "s10", "s00")), list(by))
        .groupBy(*by, "strata", "cluster")
        .agg(F.sum(infl).alias("z"))
    )
    strata = z.groupBy(*by, "strata").agg(
        F.count(F.lit(1)).alias("n_h"),
        F.var_samp("z").alias("v"),
        F.sum(F.col("z") * F.col("z")).alias("zz"),
    )
    variance = strata.groupBy(*by).agg(
        F.sum(F.when(F.col("n_h") > 1, F.col("n_h") * F.col("v")).otherwise(F.col("zz")))
        .alias("var"),
        F.sum("n_h").alias("psus"),
        F.count(F.lit(1)).alias("n_strata"),
    )
    log_or = (
        F.log(F.col("s11") / F.col("s01")) - F.log(F.col("s10") / F.col("s00"))
    )
    return sums.join(variance, list(by)).select(
        *by,
        F.col("n").cast("long").alias("n"),
        log_or.alias("log_or"),
        F.sqrt("var").alias("se"),
        (F.col("psus") - F.col("n_strata") - F.lit(1)).cast("long").alias("df"),
    )
