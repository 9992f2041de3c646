"""The model-based analyses of a study over already built populations.

``run_fits`` gathers the regression battery, the univariable screen and the
sensitivity refits into one list of model specs and fits them together, so
all of them share the same Spark passes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.operators import collinearity as C
from surveyspark.operators.logit import fit_models
from surveyspark.plans import models as M
from surveyspark.plans.spec import SensitivityRun, Study


def correlations(pops: dict[str, DataFrame], study: Study) -> DataFrame:
    out = None
    for p in study.populations:
        m = C.correlation_matrix(pops[p.name], p)
        out = m if out is None else out.unionByName(m)
    return out


def auto_runs(pops: dict[str, DataFrame], study: Study) -> list[tuple[SensitivityRun, tuple]]:
    """One run per predictor flagged as collinear in the first population,
    applied to the surveys where it was flagged.

    Only the distinct flagged (survey, variable) pairs reach the driver; their
    number is bounded by surveys times predictors.
    """
    first = study.populations[0]
    pairs = C.collinear_pairs(C.correlation_matrix(pops[first.name], first), study.collinearity_threshold)
    flagged = (
        pairs.select("survey_id", F.explode(F.array("var1", "var2")).alias("v"))
        .distinct()
        .collect()
    )
    by_var: dict[str, list[str]] = {}
    for r in flagged:
        by_var.setdefault(r["v"], []).append(r["survey_id"])
    order = [v for v in first.names("predictor")]
    runs = []
    for v in sorted(by_var, key=lambda x: order.index(x) if x in order else len(order)):
        drop = {p.name: (v,) for p in study.populations}
        run = SensitivityRun(f"auto_drop_{v}", f"Exclude {v} (collinear)", {}, drop)
        runs.append((run, tuple(sorted(by_var[v]))))
    return runs


@dataclass
class FitTables:
    battery: DataFrame | None
    univariable: DataFrame | None
    sensitivity: DataFrame | None
    coefficients: DataFrame
    lonely: DataFrame
    specs: DataFrame
    run_keys: tuple[str, ...] = ()


def run_fits(
    spark: SparkSession,
    pops: dict[str, DataFrame],
    study: Study,
    battery: bool = True,
    univariable: bool = False,
    auto: bool = False,
    manual: tuple[SensitivityRun, ...] = (),
    profile: bool = True,
    sections: tuple[str, ...] = ("Weighted", "Unweighted"),
) -> FitTables:
    """Fit the requested model grids in shared passes and return tidy tables."""
    specs = []
    groups = {}
    if battery:
        b = M.battery_specs(study, start=len(specs))
        groups["battery"] = [s.spec_id for s in b]
        specs += b
    if univariable:
        u = M.univariable_specs(study, start=len(specs))
        groups["univariable"] = [s.spec_id for s in u]
        specs += u
    runs = []
    if auto:
        runs += auto_runs(pops, study)
    auto_keys = {r.key for r, _ in runs}
    runs += [(r, None) for r in manual if r.key not in auto_keys]
    if runs:
        s = M.sensitivity_specs(study, runs, start=len(specs))
        groups["sensitivity"] = [x.spec_id for x in s]
        specs += s
    specs = [replace(s, profile=s.profile and profile, weighted="Weighted" in sections,
                     unweighted="Unweighted" in sections) for s in specs]
    out = fit_models(spark, pops, specs, study.lonely_psu)
    spec_df = M.spec_table(spark, specs)
    odds = M.odds_ratio_rows(out.coefficients, spec_df)

    def part(name):
        ids = groups.get(name)
        if not ids:
            return None
        return odds.where(F.col("spec_id").isin(ids))

    return FitTables(
        part("battery"), part("univariable"), part("sensitivity"),
        out.coefficients, out.lonely, spec_df, tuple(r.key for r, _ in runs),
    )
