"""Logistic fits against a row-level NumPy calculation of the same formulas.

The data are small, random and built here: two surveys, strata with several
PSUs and one stratum with a single PSU, a binary and a count covariate and a
three-level factor.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.functions.distributions import t_quantile, t_two_sided_p
from surveyspark.operators.design import binary_exposure_association
from surveyspark.operators.logit import FitSpec, covariates_of, fit_models, model_frame, model_rows
from surveyspark.plans.spec import ModelSpec, PopulationSpec, VariableSpec

LEVELS = ("richest", "poorest", "middle")

POP = PopulationSpec(
    name="test",
    label="Test",
    key=("k1", "k2", "k3"),
    weight="w",
    cluster="cluster",
    strata="strata",
    variables=(
        VariableSpec("y", "y", "outcome"),
        VariableSpec("x", "x", "predictor"),
        VariableSpec("age", "age", "predictor"),
        VariableSpec("f", "f", "predictor", "factor", ref="richest"),
    ),
    models=(ModelSpec("y", ("x", "age", "f")),),
    stratifiers=(),
)


def make_rows(seed=7, n=600):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        survey = "AA" if i % 3 else "BB"
        stratum = int(rng.integers(1, 5))
        psu = 1 if stratum == 4 else int(rng.integers(1, 6))
        x = int(rng.integers(0, 2))
        age = int(rng.integers(15, 50))
        lvl = int(rng.integers(0, 3))
        eta = -1.0 + 0.8 * x + 0.03 * (age - 30) + (0.5 if lvl == 1 else -0.3 if lvl == 2 else 0)
        y = int(rng.random() < 1 / (1 + math.exp(-eta)))
        w = int(rng.integers(200_000, 3_000_000))
        rows.append((survey, y, x, age, LEVELS[lvl], lvl + 1, stratum, psu, w))
    # An odd row: missing covariate, dropped by listwise deletion.
    rows.append(("AA", 1, None, 30, "middle", 3, 1, 1, 1_000_000))
    return rows


SCHEMA = ("survey_id string, y int, x int, age int, f string, f_level int, strata int, "
          "cluster bigint, w bigint")


def design_matrix(rows):
    X = np.array([[1.0, r[2], r[3], 1.0 if r[4] == "poorest" else 0.0,
                   1.0 if r[4] == "middle" else 0.0] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    w = np.array([r[8] / 1e6 for r in rows])
    return X, y, w


def irls(X, y, w, iters=50):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-X @ b))
        A = (X * (w * mu * (1 - mu))[:, None]).T @ X
        step = np.linalg.solve(A, X.T @ (w * (y - mu)))
        b += step
        if np.max(np.abs(step)) < 1e-13:
            break
    mu = 1 / (1 + np.exp(-X @ b))
    A = (X * (w * mu * (1 - mu))[:, None]).T @ X
    return b, A, mu


def deviance(X, y, b):
    eta = X @ b
    return -2 * np.sum(y * -np.logaddexp(0, -eta) + (1 - y) * -np.logaddexp(0, eta))


@pytest.fixture(scope="module")
def fitted(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("f_level", "f_level")
    spec = FitSpec(0, POP, POP.models[0], ("x", "age", "f"))
    out = fit_models(spark, {"test": df}, [spec])
    coef = {(r["survey_id"], r["section"], r["term"]): r for r in out.coefficients.collect()}
    lonely = {(r["survey_id"], r["term"], r["rule"]): r["std_error"]
              for r in out.lonely.collect()}
    return rows, coef, lonely


TERMS = ["(Intercept)", "x", "age", "fpoorest", "fmiddle"]


@pytest.mark.parametrize("survey", ["AA", "BB"])
def test_unweighted_matches_numpy(fitted, survey):
    rows, coef, _ = fitted
    rs = [r for r in rows if r[0] == survey and r[2] is not None]
    X, y, _ = design_matrix(rs)
    b, A, _ = irls(X, y, np.ones(len(y)))
    se = np.sqrt(np.diag(np.linalg.inv(A)))
    for j, t in enumerate(TERMS):
        r = coef[(survey, "Unweighted", t)]
        assert r["estimate"] == pytest.approx(b[j], abs=1e-7)
        assert r["std_error"] == pytest.approx(se[j], rel=1e-6)
        assert r["n"] == len(rs)


def _design_variance(rs, X, y, w, b, A, rule="adjust"):
    mu = 1 / (1 + np.exp(-X @ b))
    scores = X * (w * (y - mu))[:, None]
    psu = {}
    for r, s in zip(rs, scores):
        psu.setdefault((r[6], r[7]), np.zeros(X.shape[1]))
        psu[(r[6], r[7])] += s
    strata = {}
    for (h, _), z in psu.items():
        strata.setdefault(h, []).append(z)
    B = np.zeros((X.shape[1], X.shape[1]))
    for zs in strata.values():
        zs = np.array(zs)
        n_h = len(zs)
        if n_h > 1:
            d = zs - zs.mean(axis=0)
            B += n_h / (n_h - 1) * d.T @ d
        elif rule == "adjust":
            B += np.outer(zs[0], zs[0])
    Ainv = np.linalg.inv(A)
    V = Ainv @ B @ Ainv
    df = len(psu) - len(strata) + 1 - X.shape[1]
    return np.sqrt(np.diag(V)), df


@pytest.mark.parametrize("survey", ["AA", "BB"])
def test_weighted_design_matches_numpy(fitted, survey):
    rows, coef, lonely = fitted
    rs = [r for r in rows if r[0] == survey and r[2] is not None]
    X, y, w = design_matrix(rs)
    b, A, _ = irls(X, y, w)
    se, df = _design_variance(rs, X, y, w, b, A)
    se_remove, _ = _design_variance(rs, X, y, w, b, A, rule="remove")
    tq = t_quantile(0.975, df)
    for j, t in enumerate(TERMS):
        r = coef[(survey, "Weighted", t)]
        assert r["estimate"] == pytest.approx(b[j], abs=1e-7)
        assert r["std_error"] == pytest.approx(se[j], rel=1e-6)
        assert r["df"] == df
        assert r["p_value"] == pytest.approx(t_two_sided_p(b[j] / se[j], df), rel=1e-6)
        assert r["conf_low"] == pytest.approx(b[j] - tq * se[j], rel=1e-6, abs=1e-9)
        assert lonely[(survey, t, "adjust")] == pytest.approx(se[j], rel=1e-6)
        assert lonely[(survey, t, "remove")] == pytest.approx(se_remove[j], rel=1e-6)
        assert lonely[(survey, t, "certainty")] == pytest.approx(se_remove[j], rel=1e-6)


@pytest.mark.parametrize("survey", ["AA", "BB"])
def test_profile_interval_ends_reach_the_cutoff(fitted, survey):
    rows, coef, _ = fitted
    rs = [r for r in rows if r[0] == survey and r[2] is not None]
    X, y, _ = design_matrix(rs)
    b, _, _ = irls(X, y, np.ones(len(y)))
    dmin = deviance(X, y, b)
    for j, t in enumerate(TERMS):
        r = coef[(survey, "Unweighted", t)]
        for end in (r["conf_low"], r["conf_high"]):
            others = [i for i in range(X.shape[1]) if i != j]
            Xo = X[:, others]
            off = X[:, j] * end
            bo = b[others].copy()
            for _ in range(60):
                mu = 1 / (1 + np.exp(-(Xo @ bo + off)))
                A = (Xo * (mu * (1 - mu))[:, None]).T @ Xo
                step = np.linalg.solve(A, Xo.T @ (y - mu))
                bo += step
                if np.max(np.abs(step)) < 1e-12:
                    break
            full = np.zeros(X.shape[1])
            full[others] = bo
            full[j] = end
            assert deviance(X, y, full) - dmin == pytest.approx(3.841459, abs=1e-4)
        assert r["conf_low"] < r["estimate"] < r["conf_high"]


def test_rescaled_weights_change_no_coefficient_or_design_se(spark):
    rows = make_rows(seed=11)
    scaled = [r[:8] + (r[8] * 3,) for r in rows]
    spec = FitSpec(0, POP, POP.models[0], ("x", "age", "f"), profile=False)

    def fit(rs):
        out = fit_models(spark, {"test": spark.createDataFrame(rs, SCHEMA)}, [spec])
        return {(r["survey_id"], r["section"], r["term"]): r
                for r in out.coefficients.where(F.col("section") == "Weighted").collect()}

    a, b = fit(rows), fit(scaled)
    for k, r in a.items():
        assert b[k]["estimate"] == pytest.approx(r["estimate"], abs=1e-8)
        assert b[k]["std_error"] == pytest.approx(r["std_error"], rel=1e-7)


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = make_rows(seed=3)
    spec = FitSpec(0, POP, POP.models[0], ("x", "age", "f"), profile=False)

    def fit(df):
        out = fit_models(spark, {"test": df}, [spec])
        return {(r["survey_id"], r["section"], r["term"]): (r["estimate"], r["std_error"])
                for r in out.coefficients.collect()}

    base = fit(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    shuffled = fit(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7))
    for k, (e, s) in base.items():
        assert shuffled[k][0] == pytest.approx(e, abs=1e-9)
        assert shuffled[k][1] == pytest.approx(s, rel=1e-8)


def test_single_binary_exposure_closed_form(spark):
    rows = make_rows(seed=5)
    spec = FitSpec(0, POP, POP.models[0], ("x",), profile=False)
    df = spark.createDataFrame(rows, SCHEMA)
    out = fit_models(spark, {"test": df}, [spec])
    fit = {(r["survey_id"], r["section"]): r for r in out.coefficients.collect()
           if r["term"] == "x"}
    closed = {r["survey_id"]: r for r in
              binary_exposure_association(df, "y", "x", "w").collect()}
    for survey in ("AA", "BB"):
        rs = [r for r in rows if r[0] == survey and r[2] is not None]
        s = {}
        n = {}
        for r in rs:
            s[(r[1], r[2])] = s.get((r[1], r[2]), 0.0) + r[8] / 1e6
            n[(r[1], r[2])] = n.get((r[1], r[2]), 0) + 1
        log_or = math.log(s[(1, 1)] / s[(0, 1)]) - math.log(s[(1, 0)] / s[(0, 0)])
        assert closed[survey]["log_or"] == pytest.approx(log_or, rel=1e-10)
        assert fit[(survey, "Weighted")]["estimate"] == pytest.approx(log_or, abs=1e-7)
        assert fit[(survey, "Weighted")]["std_error"] == pytest.approx(
            closed[survey]["se"], rel=1e-6)
        assert fit[(survey, "Weighted")]["df"] == closed[survey]["df"]
        count_or = math.log(n[(1, 1)] / n[(0, 1)]) - math.log(n[(1, 0)] / n[(0, 0)])
        assert fit[(survey, "Unweighted")]["estimate"] == pytest.approx(count_or, abs=1e-7)
        se = math.sqrt(sum(1 / v for v in n.values()))
        assert fit[(survey, "Unweighted")]["std_error"] == pytest.approx(se, rel=1e-6)


def test_aliased_column_is_reported_null(spark):
    rows = [r + (r[2],) for r in make_rows(seed=9)]
    pop = PopulationSpec(
        name="test", label="Test", key=("a", "b", "c"), weight="w", cluster="cluster",
        strata="strata",
        variables=POP.variables + (VariableSpec("x2", "x2", "predictor"),),
        models=(ModelSpec("y", ("x", "x2")),), stratifiers=(),
    )
    df = spark.createDataFrame(rows, SCHEMA + ", x2 int")
    out = fit_models(spark, {"test": df}, [FitSpec(0, pop, pop.models[0], ("x", "x2"),
                                                   profile=False)])
    terms = {(r["survey_id"], r["section"], r["term"]): r for r in out.coefficients.collect()}
    assert terms[("AA", "Weighted", "x")]["estimate"] is not None
    assert terms[("AA", "Weighted", "x2")]["estimate"] is None
    assert terms[("AA", "Unweighted", "x2")]["std_error"] is None
    lonely = {(r["term"], r["rule"]): r["std_error"] for r in out.lonely.collect()
              if r["survey_id"] == "AA"}
    assert len(lonely) == 9
    for rule in ("adjust", "certainty", "remove"):
        assert lonely["x2", rule] is None and lonely["x", rule] > 0


def test_separated_level_leaves_other_intervals_intact(spark):
    # Made-up rows: no event ever occurs at the "middle" level (separation).
    rows = [r[:1] + ((0 if r[4] == "middle" else r[1]),) + r[2:] for r in make_rows(seed=13)]
    spec = FitSpec(0, POP, POP.models[0], ("x", "age", "f"))
    out = fit_models(spark, {"test": spark.createDataFrame(rows, SCHEMA)}, [spec])
    un = {(r["survey_id"], r["term"]): r for r in out.coefficients.collect()
          if r["section"] == "Unweighted"}
    for survey in ("AA", "BB"):
        assert un[(survey, "fmiddle")]["estimate"] < -8
        assert un[(survey, "fmiddle")]["conf_low"] is None
        # The other end exists: with the term held there, the best fit is worse by the cut-off.
        X, y, _ = design_matrix([r for r in rows if r[0] == survey and r[2] is not None])
        end, b = un[(survey, "fmiddle")]["conf_high"], np.zeros(4)
        for _ in range(50):
            mu = 1 / (1 + np.exp(-(X[:, :4] @ b + end * X[:, 4])))
            b += np.linalg.solve((X[:, :4] * (mu * (1 - mu))[:, None]).T @ X[:, :4], X[:, :4].T @ (y - mu))
        others = X[:, 4] == 0
        fit, _, _ = irls(X[others, :4], y[others], np.ones(others.sum()))
        best = deviance(X[others, :4], y[others], fit)
        assert deviance(X, y, np.append(b, end)) - best == pytest.approx(3.841459, abs=1e-4)
        for t in ("(Intercept)", "x", "age", "fpoorest"):
            r = un[(survey, t)]
            assert r["conf_low"] is not None and r["conf_high"] is not None
            assert r["conf_low"] < r["estimate"] < r["conf_high"]


def test_models_multiply_patterns_of_answers_and_not_rows(spark):
    rows = make_rows() * 4
    df = spark.createDataFrame(rows, SCHEMA)
    specs = [FitSpec(i, POP, ModelSpec("y", ("x",)), ("x",)) for i in range(3)]
    covs = covariates_of(specs)
    frame = model_frame(model_rows(df, specs, covs), covs)
    complete = [r for r in rows if r[1] is not None and r[2] is not None]
    assert frame.agg(F.sum("n")).first()[0] == 3 * len(complete)
    assert frame.count() <= 3 * len({(r[0], r[1], r[2]) for r in complete})


def test_outcomes_do_not_multiply_patterns(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    specs = [FitSpec(0, POP, ModelSpec("y", ("x",)), ("x",))]
    covs = covariates_of(specs)
    frame = model_frame(model_rows(df, specs, covs), covs)
    complete = [r for r in rows if r[1] is not None and r[2] is not None]
    assert frame.count() <= len({(r[0], r[2]) for r in complete})
    assert frame.agg(F.sum("ny")).first()[0] == sum(r[1] for r in complete)


def test_a_psu_that_spans_batches_counts_once(spark):
    df = spark.createDataFrame(make_rows(), SCHEMA)
    spec = FitSpec(0, POP, ModelSpec("y", ("x",)), ("x",), unweighted=False, profile=False)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = {(r.survey_id, r.term): (r.std_error, r.df) for r in fit_models(spark, {"test": df}, [spec]).coefficients.collect()}
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        cut = {(r.survey_id, r.term): (r.std_error, r.df) for r in fit_models(spark, {"test": df}, [spec]).coefficients.collect()}
    finally:
        spark.conf.set(size, before)
    assert whole and cut.keys() == whole.keys()
    for key, values in whole.items():
        assert cut[key] == pytest.approx(values, rel=1e-9)
