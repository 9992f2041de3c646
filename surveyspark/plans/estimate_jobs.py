"""Named jobs on data quality, sampling errors, effects and whole exports.

Like :mod:`surveyspark.plans.jobs`, each takes a session and the folder of the
survey tables and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.operators import effects, families, fuel, inequality, missing, modifiers, quality, sampling
from surveyspark.operators.logit import fit_models
from surveyspark.plans import models as M
from surveyspark.plans import per_survey
from surveyspark.plans import study as S
from surveyspark.plans.jobs import _analysis, _battery, _populations, publish
from surveyspark.plans.populations import build_population, weight_column
from surveyspark.plans.spec import CHILDREN, DEFAULT_STUDY, PREDICTOR, Study, VariableSpec
from surveyspark.sources.codebook import ingest_codebook
from surveyspark.sources.storage import run_dir, write_and_read
from surveyspark.sources.tables import SurveyTables, read_table


def study_per_survey(spark: SparkSession, tables_dir: str, studies: dict[str, Study] | None = None) -> DataFrame:
    """Crosstabs of each survey under its own study; its own models are fitted and written too.

    ``studies`` maps survey ids to studies; by default every enabled survey has
    the stratifiers of its round.
    """
    t, cb, pops = _populations(spark, tables_dir)
    studies = studies or per_survey.default_studies(t.survey_registry)
    out_dir = run_dir(spark, "studies")
    publish(per_survey.regressions(spark, pops, studies), "regressions", "study_regressions", out_dir)
    report = publish(per_survey.crosstabs(pops, cb, studies), "crosstabs", "study_crosstabs", out_dir)
    return report.select(
        "survey_id", "population", "outcome", "weight_var", "Stratifier", "Variable", "level_order",
        "Yes_N_unwtd", "Yes_Pct_unwtd", "Yes_N_wtd", "Yes_Pct_wtd", "Total_N_unwtd", "Total_N_wtd")


def sampling_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share, standard error and design effect of outcomes and solid fuel, nationally and by domain."""
    pops = _populations(spark, tables_dir)[2]
    first, *rest = (sampling.sampling_errors(pops[p.name], p) for p in DEFAULT_STUDY.populations)
    for other in rest:
        first = first.unionByName(other)
    return first


def survey_round_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of every national share between a country's successive surveys, with its test."""
    return sampling.change_between_surveys(sampling_errors(spark, tables_dir),
                                           read_table(spark, tables_dir, "survey_registry"))


def record_quality_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Questionable records per survey, file and issue; they are also written to a quarantine table."""
    tables = SurveyTables.load(spark, tables_dir)
    out_dir = out_dir or run_dir(spark, "audit")
    return quality.issue_counts({
        file: publish(quality.questionable_records(tables, file), "quarantine", file, out_dir)
        for file in ("members", "women", "children")})


def fuel_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons by cooking fuel within region, residence and wealth, per survey."""
    return fuel.fuel_distribution(read_table(spark, tables_dir, "members"),
                                  ingest_codebook(read_table(spark, tables_dir, "value_labels")))


def clean_fuel_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey's clean-fuel share beside the national indicator of its country and year."""
    return fuel.clean_fuel_benchmark(*(read_table(spark, tables_dir, t)
                                       for t in ("members", "survey_registry", "fuel_indicators")))


def variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generalised variance inflation of every predictor in every default model."""
    specs = [replace(s, weighted=False) for s in M.battery_specs(DEFAULT_STUDY)]
    return effects.variance_inflation(spark, _populations(spark, tables_dir)[2], specs)


def fuel_attributable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every outcome attributable to solid-fuel cooking, given the other predictors."""
    specs = [replace(s, unweighted=False, profile=False) for s in M.battery_specs(DEFAULT_STUDY)]
    fits = fit_models(spark, _populations(spark, tables_dir)[2], specs, keep_cells=True)
    return effects.attributable_shares(spark, fits, "dirtyfuel")


def pooled_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model term's odds ratio pooled over all surveys, with the spread between them."""
    fits = _battery(spark, tables_dir, profile=False, sections=("Weighted",))
    coefficients = fits.coefficients.join(fits.specs, "spec_id").where("term != '(Intercept)'")
    return effects.pooled_odds_ratios(coefficients)


def wealth_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration of every outcome and of solid fuel among poor or rich, per survey."""
    pops = _populations(spark, tables_dir)[2]
    women, children = (inequality.concentration_indices(pops[p.name], p) for p in DEFAULT_STUDY.populations)
    return women.unionByName(children)


def complete_case_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the rows that each model drops for missing answers differ from those it keeps.

    Children under 6 months are never tested for anemia, so that model doesn't drop them.
    """
    pops = _populations(spark, tables_dir)[2]
    tested = {"children": {"anemic": "age_group != '<6'"}}
    women, children = (missing.complete_case_bias(pops[p.name], p, tested.get(p.name))
                       for p in DEFAULT_STUDY.populations)
    return women.unionByName(children)


def mother_child_anemia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly anemia of child and mother go together, per survey and cooking fuel."""
    tables = SurveyTables.load(spark, tables_dir)
    linked = replace(CHILDREN, variables=(*CHILDREN.variables, VariableSpec("mother_line", "v003", PREDICTOR)))
    children = build_population(tables, linked, write=False)
    anemia = next(m for m in CHILDREN.models if m.outcome == "anemic")
    children = children.select(
        "survey_id", F.col("hv001").alias("v001"), F.col("hv002").alias("v002"), F.col("mother_line").alias("v003"),
        "strata", "cluster", "anemic", "dirtyfuel", weight_column(children, CHILDREN, anemia).alias("w"))
    # Shares and odds ratios both read the pairs: link them once.
    pairs = families.with_mothers(children.where("anemic IS NOT NULL"), tables.women)
    return families.shared_anemia(write_and_read(pairs.repartition("survey_id", "cluster"), "families"))


def fuel_effect_modifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios of solid fuel with and without outdoor cooking, smoking at home and urban residence."""
    return modifiers.effect_modifiers(
        spark, _populations(spark, tables_dir)[2], M.battery_specs(DEFAULT_STUDY), "dirtyfuel",
        ("outsidecook", "smoking_frequent", "urban"), DEFAULT_STUDY.lonely_psu)


def outcome_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outcome's change between a country's successive surveys, split by predictor."""
    return modifiers.change_drivers(spark, _populations(spark, tables_dir)[2], M.battery_specs(DEFAULT_STUDY),
                                    read_table(spark, tables_dir, "survey_registry"))


# For each exported analysis: the columns that name a row within its table, and its numbers.
_FIT_NUMBERS = ("estimate", "std_error", "p_value")
OUTPUT_NUMBERS = {
    "crosstabs": (("Stratifier", "level_order"), (
        "No_N_unwtd", "No_Pct_unwtd", "Yes_Pct_unwtd", "No_N_wtd", "No_Pct_wtd", "Yes_Pct_wtd",
        "Total_N_unwtd", "Total_N_wtd")),
    "regression": (("section", "term"), (*_FIT_NUMBERS, "conf_low", "conf_high", "n")),
    "collinearity": (("var1", "var2"), ("r", "n")),
    "univariable": (("outcome", "section", "term"), (*_FIT_NUMBERS, "conf_low", "conf_high", "n")),
    "sensitivity": (("outcome", "section", "term"), (*_FIT_NUMBERS, "n")),
    "sample_log": (("population", "step"), ("n",)),
}


def survey_analysis_outputs(spark: SparkSession, tables_dir: str, surveys: list[str] | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Export the whole analysis of some surveys (default: the enabled ones) and list every number written."""
    if surveys is None:
        registry = read_table(spark, tables_dir, "survey_registry")
        surveys = [r[0] for r in registry.where("enabled").select("survey_id").collect()]
    out_dir = out_dir or run_dir(spark, "outputs")
    every = _analysis(spark, tables_dir)
    chosen = {k: df.where(F.col("survey_id").isin(surveys)) for k, df in every.tables.items()}
    written = S.export_results(S.StudyResults(chosen, {}), out_dir, surveys).collect()
    return exported_numbers(spark, {r["analysis"]: r["path"] for r in written})


def exported_numbers(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row for each number in exported tables, read back from their files."""
    out = None
    for analysis, (key, numbers) in OUTPUT_NUMBERS.items():
        if analysis not in paths:
            continue
        part = spark.read.parquet(paths[analysis]).select(
            F.col("survey_id").cast("string").alias("survey_id"), F.lit(S.DESTINATION[analysis]).alias("destination"),
            "table_name", F.concat_ws("|", *key).alias("row_key"),
            F.inline(F.array(*(F.struct(F.lit(x).alias("measure"), F.col(x).cast("double").alias("value"))
                               for x in numbers))))
        out = part if out is None else out.unionByName(part)
    return out
