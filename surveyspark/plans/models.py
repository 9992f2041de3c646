"""Model grids of a study and their tidy result tables.

The regression battery, the univariable screen and the sensitivity runs are
all lists of :class:`FitSpec`; :func:`surveyspark.operators.logit.fit_models`
fits any such list in shared passes.  The functions here build the lists and
turn the coefficient table into the odds-ratio tables users read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyspark.functions.text import ci_text, stars
from surveyspark.operators.logit import FitSpec
from surveyspark.plans.spec import ModelSpec, SensitivityRun, Study

TAG_COLUMNS = ("run_key", "run_label", "exposure")


def battery_specs(study: Study, start: int = 0, drop: tuple[str, ...] = (),
                  condition: dict | None = None, surveys=None,
                  tags: tuple = (), populations: list[str] | None = None) -> list[FitSpec]:
    """Every default model of every population, optionally without ``drop``."""
    specs = []
    for pop in study.populations:
        if populations is not None and pop.name not in populations:
            continue
        for m in pop.models:
            preds = tuple(p for p in m.predictors if p not in drop)
            cond = (condition or {}).get(pop.name)
            specs.append(FitSpec(start + len(specs), pop, m, preds, cond, surveys, tags))
    return specs


def univariable_specs(study: Study, start: int = 0) -> list[FitSpec]:
    """Each outcome against each exposure that some model of its population uses."""
    specs = []
    for pop in study.populations:
        used = {p for m in pop.models for p in m.predictors}
        exposures = [e for e in study.exposures if e in used]
        for m in pop.models:
            for e in exposures:
                specs.append(FitSpec(
                    start + len(specs), pop, m, (e,), tags=(("exposure", e),)
                ))
    return specs


def sensitivity_specs(
    study: Study, runs: list[tuple[SensitivityRun, tuple[str, ...] | None]], start: int = 0
) -> list[FitSpec]:
    """Refits of all default models per run; each run may apply to some surveys only."""
    specs = []
    for run, surveys in runs:
        tags = (("run_key", run.key), ("run_label", run.label))
        for pop in study.populations:
            if run.populations() and pop.name not in run.populations():
                continue
            drop = tuple(run.drop.get(pop.name, ()))
            cond = run.filters.get(pop.name)
            for m in pop.models:
                preds = tuple(p for p in m.predictors if p not in drop)
                specs.append(FitSpec(start + len(specs), pop, m, preds, cond, surveys, tags))
    return specs


_SPEC_SCHEMA = T.StructType([
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("population", T.StringType()),
    T.StructField("population_label", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("outcome_label", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in TAG_COLUMNS],
])


def spec_table(spark: SparkSession, specs: list[FitSpec]) -> DataFrame:
    rows = []
    for s in specs:
        tags = dict(s.tags)
        rows.append((
            s.spec_id, s.population.name, s.population.label, s.model.outcome,
            s.model.label or s.model.outcome, *[tags.get(c) for c in TAG_COLUMNS],
        ))
    return spark.createDataFrame(rows, _SPEC_SCHEMA)


def table_name(population_label: Column, outcome: Column, analysis: str = "Regression") -> Column:
    """The name of a model's table in legends and in what refers to it."""
    return F.concat(population_label, F.lit(f" - {analysis} - "), outcome)


def odds_ratio_rows(coef: DataFrame, specs: DataFrame) -> DataFrame:
    """Coefficients with odds ratios, stars, interval text and model labels.

    ``estimate`` and the interval are exponentiated; ``std_error`` and
    ``statistic`` stay on the log-odds scale.  Weighted rows sort above
    unweighted ones through ``section_order``.
    """
    j = coef.join(specs, "spec_id", "inner")
    lo, hi = F.exp(F.col("conf_low")), F.exp(F.col("conf_high"))
    return j.select(
        "survey_id", "spec_id", "population", "population_label", "outcome", "outcome_label",
        *TAG_COLUMNS,
        "section",
        F.when(F.col("section") == "Weighted", 1).otherwise(2).alias("section_order"),
        "term", "term_order",
        F.exp(F.col("estimate")).alias("estimate"),
        "std_error", "statistic", "p_value",
        lo.alias("conf_low"), hi.alias("conf_high"),
        stars(F.col("p_value")).alias("stars"),
        ci_text(lo, hi).alias("ci"),
        "weight_var", "n", "n_weighted", "df", "converged",
        table_name(F.col("population_label"), F.col("outcome")).alias("table_name"),
    )


ODDS_RATIO_COLUMNS = (
    "survey_id", "population", "outcome", "section", "term", "term_order", "estimate",
    "std_error", "statistic", "p_value", "conf_low", "conf_high", "stars", "ci",
    "weight_var", "n", "n_weighted",
)


