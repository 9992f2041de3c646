"""Reports, ingest, export and whole-study runs on the smallest tables and on
small rows built here."""

import math
import os

import pytest
from pyspark.sql import functions as F

from surveyspark.operators import collinearity as C
from surveyspark.operators import crosstab as X
from surveyspark.operators.forest import forest_axis, forest_table
from surveyspark.plans import jobs
from surveyspark.plans import study as S
from surveyspark.sources import indicators as I
from surveyspark.sources.tables import SurveyTables


def test_crosstab_report_levels_totals_and_flags(spark, small_dir):
    report = jobs.crosstab_report(spark, small_dir)
    counts = jobs.crosstab_unweighted(spark, small_dir)
    rows = report.collect()
    blocks = {}
    for r in rows:
        blocks.setdefault((r["survey_id"], r["population"], r["outcome"], r["Stratifier"]), []
                          ).append(r)
    assert blocks
    per_level = {}
    for r in counts.collect():
        k = (r["survey_id"], r["population"], r["outcome"], r["stratifier"])
        per_level.setdefault(k, []).append(r)
    for k, block in blocks.items():
        block.sort(key=lambda r: r["level_order"])
        assert [r["level_order"] for r in block] == list(range(1, len(block) + 1))
        total = block[-1]
        assert total["Variable"] == "Total"
        body = block[:-1]
        assert total["No_N_unwtd"] == sum(r["No_N_unwtd"] for r in body)
        assert total["Total_N_unwtd"] == sum(r["Total_N_unwtd"] for r in body)
        assert total["Total_N_unwtd"] == sum(r["total_n"] for r in per_level[k])
        yes = sum(r["yes_n"] for r in per_level[k])
        assert total["Yes_N_unwtd"] == (f"{yes}*" if yes < 25 else f"({yes})" if yes < 50
                                        else str(yes))
        for r in body:
            if r["Total_N_unwtd"] == 0:
                assert r["Yes_N_unwtd"] == "0*" and r["No_Pct_unwtd"] is None


def test_women_anemia_totals_add_up(spark, small_dir):
    rows = jobs.women_anemia_by_region(spark, small_dir).collect()
    by_survey = {}
    for r in rows:
        by_survey.setdefault(r["survey_id"], []).append(r)
    for rs in by_survey.values():
        total = [r for r in rs if r["region"] is None]
        assert len(total) == 1
        levels = [r for r in rs if r["region"] is not None]
        assert total[0]["yes_raw_w"] == sum(r["yes_raw_w"] for r in levels)
        assert total[0]["no_n"] == sum(r["no_n"] for r in levels)


def test_correlation_matrix_matches_numpy(spark, small_dir):
    import numpy as np

    preds = ["dirtyfuel", "elec", "outsidecook", "smoking_frequent", "wealth_factor",
             "male_head", "urban", "age"]
    level = {"richest": 1, "poorest": 2, "poorer": 3, "middle": 4, "richer": 5}
    pop = jobs.women_population(spark, small_dir).collect()
    got = {(r["survey_id"], r["var1"], r["var2"]): r
           for r in jobs.correlation_matrix(spark, small_dir).collect()
           if r["population"] == "women"}
    for survey in {r["survey_id"] for r in pop}:
        rows = [[level.get(r[p]) if p == "wealth_factor" else r[p] for p in preds]
                for r in pop if r["survey_id"] == survey]
        rows = np.array([x for x in rows if all(v is not None for v in x)], dtype=float)
        for i, a in enumerate(preds):
            for j, b in enumerate(preds):
                r = got[(survey, a, b)]
                assert r["n"] == len(rows)
                assert r == got[(survey, b, a)] or r["r"] == got[(survey, b, a)]["r"]
                if rows[:, i].std() == 0 or rows[:, j].std() == 0:
                    assert r["r"] is None
                else:
                    want = np.corrcoef(rows[:, i], rows[:, j])[0, 1]
                    assert r["r"] == pytest.approx(round(want, 3), abs=1e-9)


def test_collinear_pairs_threshold(spark):
    rows = [("S", "p", "a", "b", 1, 2, 0.4994), ("S", "p", "a", "c", 1, 3, 0.4996),
            ("S", "p", "b", "c", 2, 3, -0.5), ("S", "p", "c", "b", 3, 2, -0.5),
            ("S", "p", "a", "k", 1, 4, None)]
    m = spark.createDataFrame(rows, "survey_id string, population string, var1 string, "
                              "var2 string, pos1 int, pos2 int, r double")
    got = sorted((r["var1"], r["var2"]) for r in C.collinear_pairs(m, 0.5).collect())
    assert got == [("a", "c"), ("b", "c")]


def test_forest_clamps_and_axis(spark):
    rows = [("S", "women", "anemic", "Weighted", "dirtyfuel", 2, 1.5, 0.04, 1.1, 2.05),
            ("S", "women", "anemic", "Weighted", "elec", 3, 0.8, 0.2, 0.1, 9.0),
            ("S", "women", "anemic", "Weighted", "(Intercept)", 1, 0.3, 0.0, 0.2, 0.4),
            ("S", "women", "anemic", "Unweighted", "elec", 3, 0.8, 0.2, 0.5, 1.2)]
    odds = spark.createDataFrame(rows, "survey_id string, population string, outcome string, "
                                 "section string, term string, term_order int, estimate double, "
                                 "p_value double, conf_low double, conf_high double")
    ft = {r["term"]: r for r in forest_table(odds, x_min=0.5, x_max=2.0).collect()}
    assert set(ft) == {"dirtyfuel", "elec"}
    assert ft["elec"]["plot_low"] == pytest.approx(0.25)
    assert ft["elec"]["plot_high"] == pytest.approx(4.0)
    assert ft["dirtyfuel"]["is_sig"] is True and ft["elec"]["is_sig"] is False
    assert ft["dirtyfuel"]["text"] == "1.50 (1.10–2.05)"
    axis = forest_axis(forest_table(odds)).first()
    lo = 10 ** (math.floor(10 * math.log10(0.85 * 0.1)) / 10)
    hi = 10 ** (math.ceil(10 * math.log10(1.15 * 9.0)) / 10)
    assert axis["x_lo"] == pytest.approx(lo) and axis["x_hi"] == pytest.approx(hi)
    assert axis["ticks"] == [t for t in (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0,
                                         1.25, 1.5, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0)
                             if 0.9 * lo <= t <= 1.1 * hi]


def test_sample_funnel_agrees_with_populations(spark, small_dir):
    funnel = {(r["survey_id"], r["step_order"]): r["n"]
              for r in jobs.sample_funnel(spark, small_dir).collect()}
    women = jobs.women_population(spark, small_dir).groupBy("survey_id").count().collect()
    children = jobs.children_population(spark, small_dir).groupBy("survey_id").count().collect()
    for r in women:
        assert funnel[(r["survey_id"], 9)] == r["count"]
    for r in children:
        assert funnel[(r["survey_id"], 6)] == r["count"]


def test_indicator_csv_round_trip(spark, small_dir, scratch):
    src = spark.read.parquet(f"{small_dir}/fuel_indicators.parquet")
    path = os.path.join(scratch, "indicators-csv")
    src.select(*reversed(src.columns)).write.option("header", True).csv(path)
    got = I.read_indicator_csv(spark, path)
    assert got.columns == [c for c, _ in I.INDICATOR_COLUMNS]
    assert dict(got.dtypes) == {"Location": "string", "ParentLocationCode": "string",
                                "Period": "int", "Dim1": "string", "FactValueNumeric": "double"}
    want = I.select_indicator_columns(src)
    assert sorted(got.collect()) == sorted(want.collect())


def test_spec_binding_and_roles(spark, small_dir):
    tables = SurveyTables.load(spark, small_dir)
    check = S.spec_binding_check(tables).collect()
    reg = {r["survey_id"]: r["hypertension_var"] for r in tables.survey_registry.collect()}
    for r in check:
        if r["variable"] == "hypertension" and r["population"] == "women":
            assert r["source_col"] == reg[r["survey_id"]]
            if reg[r["survey_id"]] is None:
                assert r["status"] == "missing"
    roles = S.select_by_role(tables, role="predictor")
    women = [v for p, _, v, _ in roles if p == "women"]
    assert women == ["dirtyfuel", "elec", "outsidecook", "smoking_frequent", "wealth_factor",
                     "male_head", "urban", "age", "age_group"]


def test_export_legend_and_snapshot(spark, small_dir, scratch):
    tables = SurveyTables.load(spark, small_dir).only_surveys(["QV2019"])
    res = S.analyse(tables)
    out_dir = os.path.join(scratch, "export")
    written = {r["analysis"] for r in S.export_results(res, out_dir, ["QV2019"]).collect()}
    assert {"regression", "crosstabs", "sample_log"} <= written
    legend = S.result_legend(res).collect()
    for dest in {r["destination"] for r in legend}:
        sheets = sorted(int(r["sheet"][5:]) for r in legend if r["destination"] == dest)
        assert sheets == list(range(1, len(sheets) + 1))
    names = {r["full_name"] for r in legend}
    assert "Women - Regression - anemic" in names and "Sample Sizes" in names
    snap = S.write_snapshot(res, out_dir)
    back = S.read_snapshot(spark, snap)
    for name, df in res.tables.items():
        assert back.tables[name].count() == df.count()
    res.release()


def test_a_rerun_replaces_the_surveys_it_covers(spark, scratch):
    schema = "survey_id string, n int, table_name string, legend_name string, table_order long"

    def results(rows):
        return S.StudyResults({"crosstabs": spark.createDataFrame([(*r, "t", "t", 1) for r in rows], schema)}, {})

    folder = os.path.join(scratch, "rerun")
    path = os.path.join(folder, "crosstabs", "crosstabs")

    def stored():
        return {(r.survey_id, r.n) for r in spark.read.schema(schema).parquet(path).collect()}

    S.export_results(results([("it's A", 1), ("it's A", 2), ("B", 3)]), folder, ["it's A", "B"])
    assert stored() == {("it's A", 1), ("it's A", 2), ("B", 3)}
    S.export_results(results([("B", 4)]), folder, ["B"])
    assert stored() == {("it's A", 1), ("it's A", 2), ("B", 4)}
    assert S.export_results(results([]), folder, ["it's A"]).count() == 0
    assert stored() == {("B", 4)}
    snapshot = S.read_snapshot(spark, S.write_snapshot(results([]), folder))
    assert snapshot.tables["crosstabs"].count() == 0


def test_factor_reads_an_earlier_result(spark):
    from surveyspark.plans.populations import apply_schema
    from surveyspark.plans.spec import VariableSpec

    labels = spark.createDataFrame([("S", "hv270", 1, "poorest"), ("S", "hv270", 5, "richest")],
                                   "survey_id string, variable string, code int, label string")
    rows = spark.createDataFrame([("S", 1), ("S", 5), ("S", 3), ("T", 1)], "survey_id string, q int")
    specs = [VariableSpec("wealth", "q", "predictor"),
             VariableSpec("factor", "wealth", "predictor", "factor", ref="richest", labels_of="hv270")]
    got = {(r.survey_id, r.q): (r.factor, r.factor_level) for r in apply_schema(rows, specs, labels).collect()}
    assert got == {("S", 1): ("poorest", 2), ("S", 5): ("richest", 1), ("S", 3): (None, None), ("T", 1): (None, None)}


def test_multi_survey_status(spark, small_dir, scratch):
    tables = SurveyTables.load(spark, small_dir)
    enabled = [r["survey_id"] for r in tables.survey_registry.where("enabled").collect()]
    keep = enabled[:2]
    sub = SurveyTables(
        tables.members.where(F.col("survey_id").isin(keep[:1])),
        tables.women, tables.children, tables.value_labels,
        tables.survey_registry.where(F.col("survey_id").isin(keep)),
    )
    status = {r["survey_id"]: r for r in
              S.multi_survey_analysis(sub, os.path.join(scratch, "multi")).collect()}
    assert status[keep[0]]["status"] == "OK"
    assert status[keep[1]]["status"] == "SKIPPED"
    assert X.GROUP[0] == "survey_id"


def test_univariable_fits_have_one_exposure_and_own_complete_cases(spark, small_dir):
    screen = jobs.univariable_screen(spark, small_dir).collect()
    pops = {"women": jobs.women_population(spark, small_dir),
            "children": jobs.children_population(spark, small_dir)}
    by_fit = {}
    for r in screen:
        by_fit.setdefault((r["survey_id"], r["population"], r["outcome"], r["exposure"],
                           r["section"]), []).append(r)
    assert by_fit
    checked = 0
    for (survey, pop, outcome, exposure, _), rows in list(by_fit.items())[:12]:
        assert {r["term"] for r in rows} <= {"(Intercept)", exposure}
        n = pops[pop].where((F.col("survey_id") == survey) & F.col(outcome).isNotNull()
                            & F.col(exposure).isNotNull()).count()
        assert all(r["n"] == n for r in rows)
        assert rows[0]["outcome_table"].endswith(f"Regression - {outcome}")
        checked += 1
    assert checked


def test_automatic_sensitivity_runs_follow_flagged_pairs(spark, small_dir):
    pairs = jobs.collinear_pairs(spark, small_dir).where(F.col("population") == "women").collect()
    flagged = {(r["survey_id"], v) for r in pairs for v in (r["var1"], r["var2"])}
    runs = jobs.sensitivity_auto(spark, small_dir).collect()
    seen = {(r["survey_id"], r["run_key"][len("auto_drop_"):]) for r in runs}
    assert seen == flagged
    for r in runs:
        dropped = r["run_key"][len("auto_drop_"):]
        assert r["run_label"] == f"Exclude {dropped} (collinear)"
        assert r["term"] != dropped
        if dropped == "wealth_factor":
            assert not r["term"].startswith("wealth_factor")
