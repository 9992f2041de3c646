"""Refreshing stored results: only new and changed surveys are analysed again."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from surveyspark.plans import refresh as R
from surveyspark.plans.spec import Study
from surveyspark.sources.tables import SurveyTables

# Counts only: what is stored and replaced doesn't depend on the kind of analysis.
STUDY = Study(regression=False, univariable=False, sensitivity=False, forest=False)


def rows_of(spark, out_dir):
    return {name: sorted(map(str, df.select(sorted(df.columns)).collect()))
            for name, df in R.stored_tables(spark, out_dir).items()}


def files_of(out_dir, survey):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(out_dir) for f in names if f"survey_id={survey}" in d}


def test_refresh_equals_a_full_run(spark, small_dir, scratch):
    tables = SurveyTables.load(spark, small_dir)
    ids = [r[0] for r in tables.survey_registry.where("enabled").select("survey_id").orderBy("survey_id").collect()]
    same, changed, new, gone = ids[:4]
    registry = tables.survey_registry
    later = replace(tables.only_surveys([same, changed, new]), survey_registry=registry.where(
        F.col("survey_id").isin(same, changed, new)))
    earlier = tables.only_surveys([same, changed, gone])
    # One survey had another answer in a single row.
    first = earlier.members.where(F.col("survey_id") == changed).agg(F.min("hv001")).first()[0]
    earlier = replace(earlier, members=earlier.members.withColumn("hv226", F.when(
        (F.col("survey_id") == changed) & (F.col("hv001") == first), None).otherwise(F.col("hv226"))))
    out_dir, full_dir = os.path.join(scratch, "refreshed"), os.path.join(scratch, "full")
    assert {r.status for r in R.refresh(earlier, out_dir, STUDY).collect()} == {"new"}
    untouched = files_of(out_dir, same)
    assert untouched
    got = {r.survey_id: r for r in R.refresh(later, out_dir, STUDY).collect()}
    assert {s: r.status for s, r in got.items()} == {same: "reused", changed: "rerun", new: "new"}
    assert files_of(out_dir, same) == untouched
    full = {r.survey_id: r for r in R.refresh(later, full_dir, STUDY).collect()}
    assert {s: (r.n_women, r.n_children) for s, r in got.items()} == {
        s: (r.n_women, r.n_children) for s, r in full.items()}
    assert rows_of(spark, out_dir) == rows_of(spark, full_dir)
    assert {r.status for r in R.refresh(later, out_dir, STUDY).collect()} == {"reused"}


@pytest.mark.parametrize("rows,same", [
    ([("s", 1, None), ("s", 2, 3)], True),
    ([("s", None, 1), ("s", 2, 3)], False),
    ([("s", 1, None), ("s", 1, None), ("s", 2, 3)], False),
])
def test_state_depends_on_rows_and_not_on_their_order(spark, rows, same):
    def state(values):
        df = spark.createDataFrame(values, "survey_id string, a int, b int")
        return sorted(R.delivery_state(SurveyTables(df, df, df, df, df)).collect())
    assert (state(rows) == state([("s", 2, 3), ("s", 1, None)])) == same
