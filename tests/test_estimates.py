"""Sampling errors, quality, fuels, studies and effects against SQL or plain calculations."""

import math
import os
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.plans import estimate_jobs as jobs
from surveyspark.plans import estimate_sql as sql
from surveyspark.plans import jobs as base

TABLES = ("members", "women", "children", "value_labels", "survey_registry", "fuel_indicators")
LEVELS = ("richest", "poorest", "poorer", "middle", "richer")

CASES = [
    (jobs.sampling_errors, sql.SHARE_STANDARD_ERRORS_SQL),
    (jobs.survey_round_change, sql.CHANGE_BETWEEN_SURVEYS_SQL),
    (jobs.record_quality_audit, sql.QUESTIONABLE_RECORDS_SQL),
    (jobs.fuel_distribution, sql.FUEL_SHARES_SQL),
    (jobs.clean_fuel_benchmark, sql.NATIONAL_CLEAN_FUEL_COMPARISON_SQL),
    (jobs.wealth_inequality, sql.CONCENTRATION_OVER_WEALTH_SQL),
    (jobs.complete_case_bias, sql.USED_AND_DROPPED_MEANS_SQL),
    (jobs.mother_child_anemia, sql.MOTHER_AND_CHILD_ANEMIA_SQL),
]


def rounded(rows):
    def value(v):
        return round(v, 7) + 0.0 if isinstance(v, float) else v
    return sorted((tuple(map(value, r)) for r in rows), key=lambda r: [(v is not None, str(v)) for v in r])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement):
    folder = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    got, want = job(spark, folder), con.sql(statement)
    assert got.columns == want.columns
    assert rounded(got.collect()) == rounded(want.fetchall())


def complete_cases(spark, folder, population, survey, outcome):
    """Model matrix (with names), outcome, weights and raw rows of one survey's model."""
    pop = next(p for p in base.DEFAULT_STUDY.populations if p.name == population)
    predictors = next(m.predictors for m in pop.models if m.outcome == outcome)
    rows = [r for r in base._populations(spark, folder)[2][population].where(F.col("survey_id") == survey).collect()
            if r[outcome] is not None and all(r[p] is not None for p in predictors)]
    names, columns = ["(Intercept)"], [np.ones(len(rows))]
    for p in predictors:
        for level in LEVELS[1:] if p == "wealth_factor" else (None,):
            if level is None or any(r[p] == level for r in rows):
                names.append(p + (level or ""))
                columns.append(np.array([float(r[p] if level is None else r[p] == level) for r in rows]))
    return names, np.column_stack(columns), np.array([r[outcome] for r in rows]), rows


def test_inflation_is_that_of_a_regression_on_the_other_predictors(spark, small_dir):
    got = {(r.survey_id, r.population, r.outcome, r.predictor): r for r in
           jobs.variance_inflation(spark, small_dir).collect()}
    assert got
    checked = 0
    for survey in ("QV2019", "NV2018"):
        names, x, _, rows = complete_cases(spark, small_dir, "women", survey, "anemic")
        for name in ("dirtyfuel", "urban", "age"):
            r = got[survey, "women", "anemic", name]
            assert r.n == len(rows) and r.df == 1
            if r.gvif is None:
                continue
            j = names.index(name)
            others = np.delete(x, j, axis=1)
            left = x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
            assert r.gvif == pytest.approx(((x[:, j] - x[:, j].mean()) ** 2).sum() / (left**2).sum(), rel=1e-6)
            assert r.flagged == (r.gvif >= 5)
            checked += 1
    assert checked


def test_attributable_share_predicts_without_the_exposure(spark, small_dir):
    shares = {(r.survey_id, r.population, r.outcome): r for r in
              jobs.fuel_attributable_share(spark, small_dir).collect()}
    fits = {}
    for r in base.logit_survey(spark, small_dir).collect():
        fits.setdefault((r.survey_id, r.population, r.outcome), {})[r.term] = r.estimate
    key = ("QV2019", "women", "anemic")
    names, x, y, rows = complete_cases(spark, small_dir, "women", key[0], "anemic")
    w = np.array([r.v005 for r in rows], dtype=float)
    beta = np.array([fits[key][n] or 0.0 for n in names])
    clean = x.copy()
    clean[:, names.index("dirtyfuel")] = 0
    mu0 = 1 / (1 + np.exp(-clean @ beta))
    r = shares[key]
    assert r.n == len(rows)
    assert r.prevalence == pytest.approx((w * y).sum() / w.sum(), rel=1e-7)
    assert r.prevalence_clean == pytest.approx((w * mu0).sum() / w.sum(), rel=1e-6)
    assert r.attributable_share == pytest.approx(1 - r.prevalence_clean / r.prevalence)
    assert r.exposed_share == pytest.approx((w * x[:, names.index("dirtyfuel")]).sum() / w.sum())
