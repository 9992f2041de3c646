"""What a model loses by leaving out rows with missing answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.plans.populations import weight_column
from surveyspark.plans.spec import PopulationSpec

_ROW = ["survey_id", "outcome", "variable", "level"]
_SUMS = ("n", "w", "wx", "wxx")


def complete_case_bias(pop_df: DataFrame, pop: PopulationSpec, eligible: dict[str, str] | None = None) -> DataFrame:
    """Means of every variable among the rows a model uses and those it drops, per survey.

    A model uses the rows with its outcome and all its predictors and drops
    the others.  ``eligible`` may give an outcome an SQL condition; rows outside
    it are neither used nor dropped.  A factor has a 0/1 variable for every
    label in the survey.  ``std_diff`` is the difference of the means in
    standard deviations.  A model that uses no row of a survey has no rows there.

    One aggregate by factor label carries the sums of all variables; everything
    after it works on a few rows a survey.
    """
    predictors = [p for p in pop.model_predictors() if p in pop_df.columns]
    factors = [p for p in predictors if pop.variable(p).kind == "factor"]
    numeric = ["y", *(p for p in predictors if p not in factors)]
    structs = []
    for m in pop.models:
        if m.outcome in pop_df.columns:
            complete = " AND ".join(f"`{c}` IS NOT NULL" for c in (m.outcome, *m.predictors) if c in pop_df.columns)
            condition = (eligible or {}).get(m.outcome, "true")
            structs.append(F.struct(
                F.lit(m.outcome).alias("outcome"), F.col(m.outcome).cast("double").alias("y"),
                F.expr(f"IF({condition}, {complete}, NULL)").alias("used"),
                weight_column(pop_df, pop, m).cast("double").alias("w")))
    rows = pop_df.select("survey_id", *factors, *(F.col(p).cast("double").alias(p) for p in numeric[1:]),
                         F.inline(F.array(*structs)))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")]
    for x in numeric:
        weighed = f"IF(w > 0, `{x}`, NULL)"
        sums += [F.expr(f"{e} AS `{x}_{name}`") for name, e in (
            ("n", f"count(`{x}`)"), ("w", f"sum(IF(`{x}` IS NULL, NULL, w))"), ("wx", f"sum(w * `{x}`)"),
            ("wxx", f"sum(w * `{x}` * `{x}`)"), ("lo", f"min({weighed})"), ("hi", f"max({weighed})"))]
    cells = rows.groupBy("survey_id", "outcome", "used", *factors).agg(*sums)

    long = cells.select("survey_id", "outcome", "used", F.inline(F.array(*(
        F.struct((F.col("outcome") if x == "y" else F.lit(x)).alias("variable"), F.lit(None).cast("string").alias("level"),
                 *(F.col(f"{x}_{s}").alias(s) for s in (*_SUMS, "lo", "hi"))) for x in numeric))))
    for f in factors:
        labels = cells.select("survey_id", F.col(f).alias("level")).dropna().distinct()
        has = (F.col(f) == F.col("level")).cast("double")
        weighed = F.when(F.col("w") > 0, has)
        long = long.unionByName(cells.where(F.col(f).isNotNull()).join(labels, "survey_id").select(
            "survey_id", "outcome", "used", F.lit(f).alias("variable"), "level", "n", "w",
            (F.col("w") * has).alias("wx"), (F.col("w") * has).alias("wxx"), weighed.alias("lo"), weighed.alias("hi")))

    groups = long.where("used IS NOT NULL").groupBy(*_ROW, "used").agg(
        *(F.sum(s).alias(s) for s in _SUMS), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    ).withColumn("mean", F.expr("IF(w > 0, wx / w, NULL)"))
    v = F.expr("CASE WHEN lo = hi THEN 0D WHEN w > 0 THEN greatest(wxx / w - mean * mean, 0D) END")
    sides = groups.withColumn("v", v).groupBy(*_ROW).agg(
        *(F.max(F.when(F.col("used") == used, F.col(c))).alias(f"{c}_{name}")
          for used, name in ((True, "used"), (False, "dropped")) for c in ("n", "mean", "v")))
    models = cells.where("used").select("survey_id", "outcome").distinct()
    return sides.join(models, ["survey_id", "outcome"]).select(
        "survey_id", F.lit(pop.name).alias("population"), "outcome", "variable", "level",
        *(F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"n_{s}") for s in ("used", "dropped")),
        "mean_used", "mean_dropped",
        F.expr("IF(v_used + v_dropped > 0, (mean_dropped - mean_used) / sqrt((v_used + v_dropped) / 2), NULL)")
        .alias("std_diff"))
