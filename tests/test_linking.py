"""Linking the records once, without sorting the members, for all analyses."""

import re
from dataclasses import replace

import pytest

from surveyspark.operators import link
from surveyspark.operators.collinearity import correlation_matrix
from surveyspark.operators.crosstab import stratifier_levels
from surveyspark.operators.families import with_mothers
from surveyspark.operators.quality import questionable_records
from surveyspark.plans.populations import build_population
from surveyspark.plans.spec import WOMEN
from surveyspark.plans.study import sample_funnel
from surveyspark.sources.storage import discard, is_written, shared_dir
from surveyspark.sources.tables import SurveyTables


@pytest.fixture
def tables(spark):
    members = spark.createDataFrame(
        [("AA", 1, 1, n, 1, 7, 5) for n in (1, 2, 2, 3)] + [("AA", 1, 1, 4, 0, 7, 5), ("AA", None, 1, 1, 1, 7, 5)],
        "survey_id string, hv001 long, hv002 long, hvidx long, hv103 int, hv226 int, hv270 int")
    women = spark.createDataFrame(
        [("AA", c, 1, n, 1000000, 30, 1, 1, 4) for c, n in ((1, 2), (1, 3), (1, 4), (None, 1))],
        "survey_id string, v001 long, v002 long, v003 long, v005 long, v012 int, v021 long, v023 int, v457 int")
    children = spark.createDataFrame(
        [("AA", 1, 1, 2, 12)], "survey_id string, v001 long, v002 long, b16 long, b19 int")
    labels = spark.createDataFrame(
        [("AA", "hv270", 5, "richest")], "survey_id string, variable string, code int, label string")
    registry = spark.createDataFrame([("AA", None)], "survey_id string, hypertension_var string")
    return SurveyTables(members, women, children, labels, registry)


@pytest.mark.parametrize("population,lines", [("women", [2, 2, 3]), ("children", [1, 2, 2, 3])])
def test_members_are_linked_without_sorting_them(tables, population, lines):
    members = link.de_facto_filter(tables.members).where("hv001 IS NOT NULL")
    linked = link.link_women(members, tables.women) if population == "women" else link.link_children(
        members, tables.children)
    assert sorted(r.hvidx for r in linked.collect()) == lines
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


@pytest.mark.filterwarnings("ignore")
def test_a_population_is_read_from_its_written_copy(spark, tables):
    women = build_population(tables, WOMEN)
    assert all(shared_dir(spark).split(":")[-1] in f for f in women.inputFiles()) and women.inputFiles()
    assert sorted((r.v003, r.dirtyfuel, r.wealth_factor) for r in women.collect()) == [
        (n, 1, "richest") for n in (2, 2, 3)]
    discard(women)
    assert not is_written(women)


def test_levels_of_all_stratifiers_take_one_pass(spark):
    df = spark.createDataFrame([("AA", 1, 5), ("AA", 2, None), ("AA", None, 5)], "survey_id string, region int, wealth int")
    labels = spark.createDataFrame(
        [("AA", "v024", 1, "north"), ("AA", "hv270", 4, "richer")],
        "survey_id string, variable string, code int, label string")
    levels = stratifier_levels(df.repartition(3), WOMEN, labels)
    assert sorted((r.stratifier, r.code, r.label) for r in levels.collect()) == [
        ("region", 1, "north"), ("region", 2, "2"), ("wealth", 4, "richer"), ("wealth", 5, "5")]
    assert levels._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1


@pytest.mark.filterwarnings("ignore")
def test_rows_of_a_psu_are_written_together(spark, tables):
    members = spark.range(400).selectExpr(
        "'AA' AS survey_id", "id % 4 AS hv001", "id AS hv002", "1L AS hvidx", "1 AS hv103", "7 AS hv226", "5 AS hv270")
    women = members.selectExpr(
        "survey_id", "hv001 AS v001", "hv002 AS v002", "hvidx AS v003", "1000000L AS v005", "30 AS v012",
        "hv001 AS v021", "1 AS v023", "4 AS v457")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        written = build_population(replace(tables, members=members, women=women), WOMEN)
    finally:
        spark.conf.set(coalesce, before)
    files = written.select("cluster", "_metadata.file_path").distinct().collect()
    assert len(files) == 4 and written.count() == 400
    discard(written)


def test_families_are_linked_without_sorting_the_women(spark):
    children = spark.createDataFrame([("AA", 1, 1, 2)] * 2 + [("AA", 1, 1, None)],
                                     "survey_id string, v001 long, v002 long, v003 long")
    women = spark.createDataFrame([("AA", 1, 1, 2, 1), ("AA", 1, 1, 3, 4)],
                                  "survey_id string, v001 long, v002 long, v003 long, v457 int")
    pairs = with_mothers(children, women)
    assert [r.mother_anemic for r in pairs.collect()] == [1, 1]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def shuffles(df):
    """The columns that each shuffle of a plan deals rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"([a-z_0-9]+)#", keys) for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]


def test_links_shuffle_whole_households(tables):
    by_household = [["survey_id", "hv001", "hv002"], ["_ws", "v001", "v002"]]
    assert shuffles(link.link_women(tables.members, tables.women)) == by_household


def test_a_members_own_answers_are_shuffled_side_by_side(tables):
    members = link.own_columns_first(tables.members, {"survey_id", "hv001", "hv002", "hvidx", "hv103", "hv226", "b16"})
    assert members.columns == ["hvidx", "hv103", "survey_id", "hv001", "hv002", "hv226"]


@pytest.mark.filterwarnings("ignore")
def test_populations_are_dealt_to_psus_as_recorded(tables, monkeypatch):
    written = []
    monkeypatch.setattr("surveyspark.plans.populations.write_and_read", lambda df, name: written.append(df))
    build_population(tables, WOMEN)
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan[plan.index("RepartitionByExpression"):]
    assert "hv226" in dealt and "dirtyfuel" not in dealt


def test_the_sample_log_links_the_members_once(tables):
    kids = tables.children.unionByName(tables.children.selectExpr("survey_id", "v001", "v002", "b16", "70 AS b19"))
    funnel = sample_funnel(replace(tables, children=kids.selectExpr("*", "1 AS h31", "1 AS m19", "1 AS m19a")))
    assert shuffles(funnel).count(["survey_id", "hv001", "hv002"]) == 1
    steps = {r.step_order: r.n for r in funnel.where("survey_id = 'AA'").collect()}
    # Line 2 comes twice and has two birth records; an interview names each of the lines 2 and 3.
    assert [steps[i] for i in range(1, 10)] == [6, 5, 2, 7, 2, 2, 5, 3, 3]


def test_audited_members_are_shuffled_once(tables):
    found = questionable_records(tables, "members")
    assert shuffles(found) == [["survey_id", "hv001", "hv002"]]
    assert sorted((r.hvidx, r.issue, r.n_rows) for r in found.collect()) == [(2, "repeated", 1)]


def test_correlations_are_summed_over_patterns_of_answers(spark):
    rows = [("AA", x, y) for x, y in ((0, 30), (1, 20), (1, 30), (0, 20), (1, 20))] * 3
    df = spark.createDataFrame(rows, "survey_id string, dirtyfuel int, age int")
    found = correlation_matrix(df, WOMEN, ["dirtyfuel", "age"])
    assert ["survey_id", "c0", "c1"] in shuffles(found)
    assert {(r.var1, r.var2): (r.r, r.n) for r in found.collect()}["dirtyfuel", "age"] == (-0.167, 15)
