"""Keeping the stored results of a study up to date with new deliveries of record files.

Beside the result tables lies a table of what each survey's results were
computed from.  A new delivery is compared with it, and only surveys whose data
are new or changed are analysed again.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.plans.spec import DEFAULT_STUDY, Study
from surveyspark.plans.study import DESTINATION, StudyResults, analyse, export_results, result_legend
from surveyspark.sources.storage import has_rows, replace_surveys
from surveyspark.sources.tables import SurveyTables

STATE = "delivery"
NEW, REUSED, RERUN = "new", "reused", "rerun"


def delivery_state(tables: SurveyTables) -> DataFrame:
    """``survey_id, file, n_rows, digest``: the same for the same rows, in any order.

    Every row counts as often as it occurs.  The digest adds up two 64-bit
    hashes of all columns, by name and with their missing values, so the rows
    collapse before they are shuffled.
    """
    out = None
    for f in fields(tables):
        df = getattr(tables, f.name)
        names = sorted(df.columns)
        values = [x for c in names for x in (F.lit(c), F.col(c).isNull(), F.col(c))]
        sums = [F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")).cast("string") for i in (1, 2)]
        part = df.groupBy("survey_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.concat_ws(":", *sums).alias("digest")
        ).select("survey_id", F.lit(f.name).alias("file"), "n_rows", "digest")
        out = part if out is None else out.unionByName(part)
    return out


def _by_survey(state: DataFrame) -> dict[str, dict[str, tuple]]:
    """One row a survey and file is collected."""
    out: dict[str, dict[str, tuple]] = {}
    for r in state.collect():
        out.setdefault(r["survey_id"], {})[r["file"]] = (r["n_rows"], r["digest"])
    return out


def stored_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The stored result tables that have rows, by analysis."""
    paths = {analysis: f"{out_dir.rstrip('/')}/{place}/{analysis}" for analysis, place in DESTINATION.items()}
    return {analysis: spark.read.parquet(path).withColumn("survey_id", F.col("survey_id").cast("string"))
            for analysis, path in paths.items() if has_rows(spark, path)}


def refresh(tables: SurveyTables, out_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Bring the results below ``out_dir`` up to date with ``tables``; one row per enabled survey with members.

    ``status`` is ``new``, ``reused`` (nothing changed, its files stay as they
    are) or ``rerun``.  A changed survey's results are replaced as a whole;
    those of a survey that is no longer delivered or enabled go.  What a survey
    was computed from is only noted once its results are written, so a
    refresh that fails is made up for by the next one.  The first refresh of
    an empty folder analyses everything.  Another study needs another folder.
    """
    spark = tables.members.sparkSession
    state_path = f"{out_dir.rstrip('/')}/{STATE}"
    enabled = [r[0] for r in tables.survey_registry.where("enabled").select("survey_id").distinct().collect()]
    state = delivery_state(tables.only_surveys(enabled))
    delivered = {s: files for s, files in _by_survey(state).items() if "members" in files}
    earlier = _by_survey(spark.read.parquet(state_path)) if has_rows(spark, state_path) else {}
    status = {s: NEW if s not in earlier else REUSED if earlier[s] == files else RERUN
              for s, files in delivered.items()}

    todo = sorted(s for s, x in status.items() if x != REUSED)
    gone = sorted(earlier.keys() - delivered.keys())
    if todo:
        results = analyse(tables.only_surveys(todo), study)
        try:
            export_results(results, out_dir, todo)
        finally:
            results.release()
    if gone:
        for analysis, df in stored_tables(spark, out_dir).items():
            replace_surveys(df.limit(0), f"{out_dir.rstrip('/')}/{DESTINATION[analysis]}/{analysis}", gone)
    stored = stored_tables(spark, out_dir)
    if todo or gone:
        # The export's legend covers the surveys of this run; the stored one covers all.
        legend = spark.createDataFrame(result_legend(StudyResults(stored, {})).collect(),
                                       "destination string, sheet string, full_name string")
        replace_surveys(legend.withColumn("survey_id", F.lit("all")), f"{out_dir.rstrip('/')}/legend", ["all"])
        noted = [(s, file, *seen) for s in todo for file, seen in delivered[s].items()]
        replace_surveys(spark.createDataFrame(noted, state.schema), state_path, [*todo, *gone])

    sizes = stored["sample_log"].where("step = 'Final analysis sample'").groupBy("survey_id").agg(
        *(F.max(F.when(F.col("population") == p, F.col("n"))).alias(f"n_{p.lower()}") for p in ("Women", "Children")))
    return spark.createDataFrame(sorted(status.items()), "survey_id string, status string").join(
        sizes, "survey_id", "left").select("survey_id", "status", "n_women", "n_children")
