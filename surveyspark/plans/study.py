"""A whole study: checks before running, the sample log, every analysis,
export, and the run over all surveys of a registry.

Surveys are never pooled: ``survey_id`` is part of every grouping and join
key, so one batched job analyses all surveys at once while each survey's
results come only from its own rows.  A failure of the batched run falls
back to one run per survey, which isolates the failing survey.
"""

from __future__ import annotations

import time
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.operators import crosstab as X
from surveyspark.operators import forest as FO
from surveyspark.operators import link
from surveyspark.plans import analysis as A
from surveyspark.plans import models as M
from surveyspark.plans import populations as P
from surveyspark.plans.spec import DEFAULT_STUDY, PopulationSpec, Study
from surveyspark.sources.codebook import ingest_codebook
from surveyspark.sources.storage import discard, is_written, replace_surveys, write_and_read, write_partitioned
from surveyspark.sources.tables import SurveyTables

# ----------------------------------------------------------------------------
# Checks before running
# ----------------------------------------------------------------------------

ROLES = ("outcome", "predictor", "stratifier")


def _table_of(pop: PopulationSpec, column: str, tables: SurveyTables) -> str | None:
    """Which record table holds a source column of a population."""
    own = "women" if pop.name == "women" else "children"
    for name in (own, "members"):
        if column in getattr(tables, name).columns:
            return name
    return None


def select_by_role(tables: SurveyTables, study: Study = DEFAULT_STUDY,
                   role: str | None = None) -> list[tuple[str, str, str, int]]:
    """(population, role, variable, position) of the variables with a role,
    in schema order; variables whose source column no record table has are
    left out.  All three roles when ``role`` is None."""
    rows = []
    for pop in study.populations:
        for r in ROLES if role is None else (role,):
            pos = 0
            for v in pop.variables:
                if v.role != r:
                    continue
                cols = [v.source] if v.source else list(v.candidates)
                if not any(_table_of(pop, c, tables) for c in cols):
                    continue
                pos += 1
                rows.append((pop.name, r, v.name, pos))
    return rows


def spec_binding_check(tables: SurveyTables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per survey, population and derived variable: its source column and
    whether that column exists with at least one non-NULL value there.

    One aggregate per record table counts the non-NULL values of every
    source column per survey; the spec list itself is a small literal table.
    """
    present: dict[str, list[str]] = {}
    for pop in study.populations:
        for v in pop.variables:
            for c in ([v.source] if v.source else list(v.candidates)):
                t = _table_of(pop, c, tables)
                if t and c not in present.setdefault(t, []):
                    present[t].append(c)
    counts = None
    for t, cols in present.items():
        df = getattr(tables, t).groupBy("survey_id").agg(
            *[F.count(F.col(c)).alias(c) for c in cols]
        ).select("survey_id", F.inline(F.array(*[
            F.struct(F.lit(c).alias("source_col"), F.col(c).alias("n_filled")) for c in cols
        ])))
        df = df.withColumn("table", F.lit(t))
        counts = df if counts is None else counts.unionByName(df)
    spec_rows = []
    for pop in study.populations:
        for v in pop.variables:
            source = F.col("hypertension_var") if v.registry_source else F.lit(v.source)
            spec_rows.append(F.struct(
                F.lit(pop.name).alias("population"),
                F.lit(v.name).alias("variable"),
                source.cast("string").alias("source_col"),
            ))
    per_survey = tables.survey_registry.select("survey_id", F.inline(F.array(*spec_rows)))
    filled = counts.groupBy("survey_id", "source_col").agg(F.max("n_filled").alias("n_filled"))
    out = per_survey.join(filled, ["survey_id", "source_col"], "left").select(
        "survey_id", "population", "variable", "source_col",
        F.when(F.coalesce(F.col("n_filled"), F.lit(0)) > 0, F.lit("ok"))
        .otherwise(F.lit("missing")).alias("status"),
    )
    return out


def warn_missing(check: DataFrame) -> list[tuple[str, str, str]]:
    """Warn for every missing source column; returns (survey, population,
    variable) of the missing ones (bounded by surveys x specs)."""
    missing = [
        (r["survey_id"], r["population"], r["variable"])
        for r in check.where(F.col("status") == "missing").collect()
    ]
    for s, p, v in missing:
        warnings.warn(f"{s}: source column of {p}.{v} is missing; skipped", stacklevel=2)
    return missing


# ----------------------------------------------------------------------------
# Sample log
# ----------------------------------------------------------------------------

# Order, population, step; the variable it looks at, its condition, and a note.
FUNNEL_STEPS = (
    (1, "Both", "PR loaded", None, None, "Household members as delivered"),
    (2, "Children", "De facto filter", "hv103", "hv103 = 1", "Slept in the household last night"),
    (3, "Children", "KR filter", "b16", "b16 >= 1", "Birth records of children listed in a household"),
    (4, "Children", "Left join PR + KR", "hvidx, b16", "hvidx = b16", "Members without a record stay"),
    (5, "Children", "Age filter", "b19", "b19 < 60", "Under five years"),
    (6, "Children", "Final analysis sample", None, None, "Rows the children's analyses start from"),
    (7, "Women", "De facto filter", "hv103", "hv103 = 1", "Slept in the household last night"),
    (8, "Women", "Inner join PR + IR", "hvidx, v003", "hvidx = v003", "Members with an interview"),
    (9, "Women", "Final analysis sample", None, None, "Rows the women's analyses start from"),
)


def sample_funnel(tables: SurveyTables) -> DataFrame:
    """Row counts after each load, filter and join step, per survey, with what the step does.

    One scan of members yields steps 1, 2 and 7.  The records of each household
    line are counted before the members are linked to them, so a single link
    yields the steps of both populations.
    """
    members = tables.members.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("s1"), F.count_if(F.col("hv103") == 1).alias("s2")
    )
    kids = link.child_record_filter(tables.children)
    s3 = kids.groupBy("survey_id").agg(F.count(F.lit(1)).alias("s3"))
    # How many birth records and interviews name a line of a household.
    line = ("survey_id", "v001", "v002", "b16")
    records = kids.select(*line, F.lit(1).alias("kids"), (F.col("b19") < 60).cast("int").alias("under_five"),
                          F.lit(0).alias("women")).unionByName(
        tables.women.select("survey_id", "v001", "v002", F.col("v003").alias("b16"), F.lit(0).alias("kids"),
                            F.lit(0).alias("under_five"), F.lit(1).alias("women")))
    records = records.repartition("survey_id", "v001", "v002").groupBy(*line).agg(
        *(F.sum(c).alias(c) for c in ("kids", "under_five", "women")))
    de_facto = link.de_facto_filter(tables.members).select(*link.MEMBER_KEY)
    linked = link.link_children(de_facto, records).groupBy("survey_id").agg(
        F.sum(F.greatest("kids", F.lit(1))).alias("s4"), F.sum("under_five").alias("s5"), F.sum("women").alias("s8"))
    joined = members.join(s3, "survey_id", "left").join(linked, "survey_id", "left")
    source = {1: "s1", 2: "s2", 3: "s3", 4: "s4", 5: "s5", 6: "s5", 7: "s2", 8: "s8", 9: "s8"}
    steps = F.inline(F.array(*[
        F.struct(
            F.lit(order).alias("step_order"), F.lit(pop).alias("population"),
            F.lit(step).alias("step"),
            F.coalesce(F.col(source[order]), F.lit(0)).cast("long").alias("n"),
            *(F.lit(text).cast("string").alias(name)
              for name, text in zip(("variable", "condition", "note"), texts, strict=True)),
        )
        for order, pop, step, *texts in FUNNEL_STEPS
    ]))
    return joined.select("survey_id", steps).select(
        "survey_id", F.col("step_order").cast("int"), "population", "step", "n",
        "variable", "condition", "note",
    )


# ----------------------------------------------------------------------------
# Every analysis of a study
# ----------------------------------------------------------------------------

# Analyses in the order they run, and where their tables are exported.
ANALYSES = (
    ("collinearity", "diagnostics"),
    ("regression", "regressions"),
    ("crosstabs", "crosstabs"),
    ("univariable", "diagnostics"),
    ("sensitivity", "diagnostics"),
    ("forest", "forest_plots"),
    ("forest_axis", "forest_plots"),
    ("sample_log", "diagnostics"),
)
DESTINATION = dict(ANALYSES)
SAMPLE_LOG_NAME = "Sample Sizes"


@dataclass
class StudyResults:
    """Result tables of one run, by analysis; each has ``table_name``,
    ``legend_name`` and ``table_order`` columns and carries ``survey_id``."""

    tables: dict[str, DataFrame]
    populations: dict[str, DataFrame]

    def release(self) -> None:
        """Delete the written populations; tables that aren't written yet can't be read afterwards."""
        discard(*filter(is_written, self.populations.values()))


def _ordered(df: DataFrame, module: int, name: F.Column, order: F.Column,
             legend: F.Column | None = None) -> DataFrame:
    return df.withColumn("table_name", name).withColumn(
        "legend_name", name if legend is None else legend).withColumn(
        "table_order", (F.lit(module * 1_000_000) + order).cast("long")
    )


def _pop_index(study: Study) -> F.Column:
    m = F.create_map(*[x for i, p in enumerate(study.populations)
                       for x in (F.lit(p.name), F.lit(i))])
    return m[F.col("population")]


def _outcome_index(study: Study) -> F.Column:
    pairs = []
    for p in study.populations:
        for i, m in enumerate(study.population(p.name).models):
            pairs += [F.lit(f"{p.name}/{m.outcome}"), F.lit(i)]
    return F.create_map(*pairs)[F.concat_ws("/", F.col("population"), F.col("outcome"))]


def _labels(study: Study) -> F.Column:
    m = F.create_map(*[x for p in study.populations for x in (F.lit(p.name), F.lit(p.label))])
    return m[F.col("population")]


def analyse(tables: SurveyTables, study: Study = DEFAULT_STUDY,
            populations: dict[str, DataFrame] | None = None,
            codebook: DataFrame | None = None) -> StudyResults:
    """Run every enabled analysis of ``study`` over all surveys in ``tables``.

    ``populations`` (with their ``codebook``) may be passed when the caller
    already holds the written populations; otherwise they are built here.
    """
    spark = tables.members.sparkSession
    codebook = codebook if codebook is not None else ingest_codebook(tables.value_labels)
    pops = populations or {
        p.name: P.build_population(tables, p, codebook) for p in study.populations
    }
    out: dict[str, DataFrame] = {}
    label = _labels(study)
    pop_i = _pop_index(study)
    out_i = _outcome_index(study)
    module = {name: i for i, (name, _) in enumerate(ANALYSES)}

    if study.collinearity:
        cm = A.correlations(pops, study)
        out["collinearity"] = _ordered(
            cm, module["collinearity"], F.concat(label, F.lit(" - Collinearity")), pop_i * 1000
        )
    fits = A.run_fits(
        spark, pops, study,
        battery=study.regression or study.forest,
        univariable=study.univariable,
        auto=study.sensitivity,
        manual=study.sensitivity_runs if study.sensitivity else (),
    )
    if study.regression and fits.battery is not None:
        out["regression"] = _ordered(
            fits.battery.drop("table_name"), module["regression"],
            M.table_name(label, F.col("outcome_label"), "Regressions"), pop_i * 1000 + out_i,
            M.table_name(label, F.col("outcome")),
        )
    if study.crosstabs:
        cells = levels = None
        for p in study.populations:
            c = X.crosstab_cells(pops[p.name], p)
            lv = X.stratifier_levels(pops[p.name], p, codebook)
            cells = c if cells is None else cells.unionByName(c)
            levels = lv if levels is None else levels.unionByName(lv)
        out["crosstabs"] = _ordered(
            X.crosstab_report(cells, levels), module["crosstabs"],
            F.concat(label, F.lit(" - Crosstabs - "), F.col("outcome")),
            pop_i * 1000 + out_i,
        )
    if study.univariable and fits.univariable is not None:
        exp_i = F.create_map(*[x for i, e in enumerate(study.exposures)
                               for x in (F.lit(e), F.lit(i))])[F.col("exposure")]
        out["univariable"] = _ordered(
            fits.univariable.withColumnRenamed("table_name", "outcome_table"),
            module["univariable"],
            F.concat(label, F.lit(" - Univariable - "), F.col("exposure")),
            pop_i * 1000 + exp_i,
        )
    if study.sensitivity and fits.sensitivity is not None and fits.run_keys:
        run_i = F.create_map(*[x for i, k in enumerate(fits.run_keys)
                               for x in (F.lit(k), F.lit(i))])[F.col("run_key")]
        out["sensitivity"] = _ordered(
            fits.sensitivity.withColumnRenamed("table_name", "outcome_table"),
            module["sensitivity"],
            F.concat(label, F.lit(" - Sensitivity - "), F.col("run_label")),
            run_i * 1000 + pop_i,
        )
    if study.forest and fits.battery is not None:
        ft = FO.forest_table(fits.battery.withColumn("outcome_label", F.col("outcome_label")),
                             key=("survey_id", "population", "outcome", "outcome_label"))
        name = F.concat(label, F.lit(" - Forest - "), F.col("outcome_label"))
        out["forest"] = _ordered(ft, module["forest"], name, pop_i * 1000 + out_i)
        axis = FO.forest_axis(ft, key=("survey_id", "population", "outcome", "outcome_label"))
        out["forest_axis"] = _ordered(axis, module["forest_axis"], name, pop_i * 1000 + out_i)
    out["sample_log"] = _ordered(
        sample_funnel(tables), module["sample_log"], F.lit(SAMPLE_LOG_NAME), F.lit(0)
    )
    return StudyResults(out, pops)


# ----------------------------------------------------------------------------
# Export, legend and snapshot
# ----------------------------------------------------------------------------

def result_legend(results: StudyResults) -> DataFrame:
    """Sheet1..n per destination, in the order the tables are produced."""
    names = None
    for analysis, df in results.tables.items():
        dest = DESTINATION[analysis]
        if dest not in ("crosstabs", "regressions", "diagnostics"):
            continue
        part = df.select(F.lit(dest).alias("destination"), F.col("legend_name").alias("table_name"),
                         "table_order").distinct()
        names = part if names is None else names.unionByName(part)
    order = Window.partitionBy("destination").orderBy("table_order", "table_name")
    return names.select(
        "destination",
        F.concat(F.lit("Sheet"), F.row_number().over(order).cast("string")).alias("sheet"),
        F.col("table_name").alias("full_name"),
    )


def staged(results: StudyResults) -> StudyResults:
    """The results as written tables: every fit and count has then succeeded."""
    return StudyResults({k: write_and_read(df, k) for k, df in results.tables.items()}, {})


def export_results(results: StudyResults, out_dir: str, surveys: list[str],
                   fmt: str = "parquet") -> DataFrame:
    """Write every result table to ``<out_dir>/<destination>/<analysis>``, by survey.

    ``surveys`` are those analysed.  Their earlier rows go, also from tables
    that are now empty; other surveys keep theirs.  Everything is computed
    before the first earlier row is replaced.  Returns the tables with rows:
    (destination, analysis, path).
    """
    spark = next(iter(results.tables.values())).sparkSession
    ready = staged(results)
    written = []
    for analysis, df in ready.tables.items():
        dest = DESTINATION[analysis]
        path = f"{out_dir.rstrip('/')}/{dest}/{analysis}"
        replace_surveys(df, path, surveys, fmt)
        if not df.isEmpty():
            written.append((dest, analysis, path))
    replace_surveys(result_legend(ready).withColumn("survey_id", F.lit("all")),
                    f"{out_dir.rstrip('/')}/legend", ["all"], fmt)
    discard(*ready.tables.values())
    return spark.createDataFrame(written, "destination string, analysis string, path string")


def write_snapshot(results: StudyResults, out_dir: str) -> str:
    """Store every result table as Parquet so it can be re-exported without
    refitting; returns the snapshot folder.  Empty tables keep their columns."""
    path = f"{out_dir.rstrip('/')}/snapshot"
    for analysis, df in results.tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{analysis}")
    spark = next(iter(results.tables.values())).sparkSession
    names = spark.createDataFrame([(x,) for x in results.tables], "analysis string")
    names.coalesce(1).write.mode("overwrite").parquet(f"{path}/tables")
    return path


def read_snapshot(spark: SparkSession, path: str) -> StudyResults:
    """The result tables of a snapshot, by analysis."""
    names = [r[0] for r in spark.read.parquet(f"{path}/tables").collect()]
    return StudyResults({x: spark.read.parquet(f"{path}/{x}") for x in names}, {})


# ----------------------------------------------------------------------------
# All surveys of a registry
# ----------------------------------------------------------------------------

STATUS_SCHEMA = "survey_id string, status string, message string, elapsed_s double"


def multi_survey_analysis(
    tables: SurveyTables,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    stop_on_error: bool = False,
) -> DataFrame:
    """Analyse every enabled survey of the registry, never pooling surveys.

    The enabled surveys run as one batched job (their rows carry
    ``survey_id`` in every key).  If that run fails, each survey is re-run
    alone so only the failing ones are marked ERROR; with ``stop_on_error``
    the first failure ends the run and later surveys get no row.  SKIPPED
    marks an enabled survey without member rows.  Results and the status
    table are written partitioned by survey, in place of earlier ones; results
    of a survey are only written once all of its tables are computed, so a
    failed survey leaves no partial output.
    """
    spark = tables.members.sparkSession
    enabled = [
        r["survey_id"] for r in tables.survey_registry.where(F.col("enabled"))
        .select("survey_id").orderBy("phase", "survey_id").collect()
    ]
    if not enabled:
        raise ValueError("no survey of the registry is enabled")
    present = {
        r["survey_id"] for r in tables.members.where(F.col("survey_id").isin(enabled))
        .select("survey_id").distinct().collect()
    }
    status: list[tuple] = []
    runnable = [s for s in enabled if s in present]

    def run(surveys: list[str]) -> None:
        res = analyse(tables.only_surveys(surveys), study)
        try:
            export_results(res, out_dir, surveys)
        finally:
            res.release()

    start = time.time()
    try:
        if runnable:
            run(runnable)
        elapsed = time.time() - start
        for s in enabled:
            status.append((s, "OK", None, elapsed) if s in present
                          else (s, "SKIPPED", None, 0.0))
    except Exception as batch_error:
        warnings.warn(f"batched run failed ({batch_error}); running surveys one by one",
                      stacklevel=2)
        for s in enabled:
            if s not in present:
                status.append((s, "SKIPPED", None, 0.0))
                continue
            t0 = time.time()
            try:
                run([s])
                status.append((s, "OK", None, time.time() - t0))
            except Exception as e:
                status.append((s, "ERROR", str(e), time.time() - t0))
                if stop_on_error:
                    break
    out = spark.createDataFrame(status, STATUS_SCHEMA)
    write_partitioned(out, f"{out_dir.rstrip('/')}/status")
    return out
