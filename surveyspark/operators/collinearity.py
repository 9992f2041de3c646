"""Pairwise Pearson correlations of a population's predictors, per survey.

Rows with equal predictors are counted first, so the covariances of all pairs
are summed over the possible answers and not over the rows.  Values are taken
from the survey's smallest one, which keeps the sums small and those of a
constant at zero; the matrix is then unpivoted to long form.  A constant predictor has a zero standard deviation and yields a
NULL correlation instead of raising.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.plans.populations import level_column
from surveyspark.plans.spec import PopulationSpec


def correlation_inputs(pop: PopulationSpec, columns: list[str]) -> list[str]:
    """Predictors used in the matrix: those of the population's models."""
    return [p for p in pop.model_predictors() if p in columns]


def _numeric(pop: PopulationSpec, name: str):
    """Factors enter as their level position (baseline first)."""
    if pop.variable(name).kind == "factor":
        return F.col(level_column(name)).cast("double")
    return F.col(name).cast("double")


def correlation_matrix(
    pop_df: DataFrame, pop: PopulationSpec, predictors: list[str] | None = None,
    digits: int = 3,
) -> DataFrame:
    """Long matrix ``(survey_id, population, var1, var2, r, n)``, diagonal included,
    on rows complete for all predictors (listwise deletion)."""
    preds = predictors or correlation_inputs(pop, pop_df.columns)
    base = pop_df.select(
        "survey_id", *[_numeric(pop, p).alias(f"c{i}") for i, p in enumerate(preds)]
    ).dropna(subset=[f"c{i}" for i in range(len(preds))])
    k = len(preds)
    # The sums and the k*k output rows are written as SQL text: one expression
    # each instead of a chain of Column calls.
    both = [(i, j) for i in range(k) for j in range(i, k)]
    patterns = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("rows"))
    least = patterns.groupBy("survey_id").agg(*[F.min(f"c{i}").alias(f"least{i}") for i in range(k)])
    sums = patterns.join(F.broadcast(least), "survey_id").selectExpr(  # a row a survey is broadcast
        "survey_id", "rows", *[f"c{i} - least{i} AS d{i}" for i in range(k)]
    ).groupBy("survey_id").agg(
        F.sum("rows").alias("n"), *[F.expr(f"sum(rows * d{i}) AS s{i}") for i in range(k)],
        *[F.expr(f"sum(rows * d{i} * d{j}) AS q{i}_{j}") for i, j in both])
    stats = sums.selectExpr(
        "survey_id", "n", *[f"try_divide(q{i}_{j} - s{i} * s{j} / n, n - 1) AS cv{i}_{j}" for i, j in both]
    ).selectExpr("*", *[f"sqrt(greatest(cv{i}_{i}, 0D)) AS sd{i}" for i in range(k)])
    pairs = []
    for i, a in enumerate(preds):
        for j, b in enumerate(preds):
            if i == j:
                r = f"CASE WHEN sd{i} > 0 THEN 1.0D END"
            else:
                lo, hi = min(i, j), max(i, j)
                r = (f"try_divide(cv{lo}_{hi}, "
                     f"CASE WHEN sd{i} > 0 AND sd{j} > 0 THEN sd{i} * sd{j} END)")
            pairs.append(
                f"named_struct('var1', '{a}', 'var2', '{b}', 'pos1', {i + 1}, "
                f"'pos2', {j + 1}, 'r', bround({r}, {digits}))"
            )
    long = stats.selectExpr(
        "survey_id", f"'{pop.name}' AS population", "CAST(n AS BIGINT) AS n",
        f"inline(array({', '.join(pairs)}))",
    )
    return long.select("survey_id", "population", "var1", "var2", "pos1", "pos2", "r", "n")


def collinear_pairs(matrix: DataFrame, threshold: float = 0.5, digits: int = 3) -> DataFrame:
    """Upper-triangle pairs whose ``|r|``, rounded half-even to ``digits``
    decimals, reaches ``threshold`` (0.4996 counts, 0.4994 does not)."""
    rounded = F.abs(F.bround(F.col("r"), digits))
    return matrix.where(
        (F.col("pos1") < F.col("pos2")) & F.col("r").isNotNull() & (rounded >= threshold)
    )
