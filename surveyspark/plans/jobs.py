"""Named jobs over a folder of survey tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``members``, ``women``, ``children``, ``value_labels``,
``survey_registry``, ``fuel_indicators``) and returns a DataFrame.  They are
the public, ready-to-run face of the operators in :mod:`surveyspark.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.functions import recode as R
from surveyspark.operators import collinearity as _C
from surveyspark.operators import crosstab as X
from surveyspark.operators import design as _D
from surveyspark.operators import forest as _FO
from surveyspark.operators import link
from surveyspark.plans import analysis as _A
from surveyspark.plans import populations as P
from surveyspark.plans import study as _S
from surveyspark.plans.spec import CHILDREN, DEFAULT_STUDY, EXAMPLE_RUNS, EXTRA_STRATIFIERS, WOMEN
from surveyspark.sources import indicators as _I
from surveyspark.sources import ingest as _G
from surveyspark.sources.codebook import decode_labels as _decode_labels
from surveyspark.sources.codebook import factor_levels
from surveyspark.sources.codebook import ingest_codebook as _ingest_codebook
from surveyspark.sources.storage import discard, folder_state, is_written
from surveyspark.sources.storage import run_dir as _run_dir
from surveyspark.sources.storage import shared_dir as _shared_dir
from surveyspark.sources.tables import LOOKUP_TABLES, RECORD_TABLES, SurveyTables, read_table


def _tables(spark: SparkSession, tables_dir: str) -> SurveyTables:
    return SurveyTables.load(spark, tables_dir)


# Written populations of the default study, per session and state of the tables.
# Every analysis job of a session reads the same two populations, so each is
# derived and written when first asked for; release_populations() deletes them.
_POPULATIONS: dict[tuple, tuple] = {}


def _state(spark: SparkSession, tables_dir: str) -> tuple:
    """Changes whenever one of the tables does."""
    folder = tables_dir.rstrip("/")
    files = (f"{folder}/{t}.parquet" for t in (*RECORD_TABLES, *LOOKUP_TABLES[:2]))
    return (spark.sparkContext.applicationId, folder, *(folder_state(spark, f) for f in files))


def _populations(spark: SparkSession, tables_dir: str, *names: str):
    """The tables, their codebook and the populations called ``names``, or all."""
    key = _state(spark, tables_dir)
    if key not in _POPULATIONS:
        t = _tables(spark, tables_dir)
        _POPULATIONS[key] = (t, _ingest_codebook(t.value_labels), {})
    t, cb, pops = _POPULATIONS[key]
    wanted = [p for p in DEFAULT_STUDY.populations if not names or p.name in names]
    for p in wanted:
        if p.name not in pops or not is_written(pops[p.name]):
            pops[p.name] = P.build_population(t, p, cb)
    return t, cb, {p.name: pops[p.name] for p in wanted}


def publish(df: DataFrame, destination: str, name: str, out_dir: str | None = None,
            spark: SparkSession | None = None) -> DataFrame:
    """Write a result table to ``<out_dir>/<destination>/<name>`` partitioned
    by survey and return it as read back from there.

    The written table is the lineage cut: later reads start from the shared
    files, not from the fits or joins that produced them.  Without
    ``out_dir`` a new run folder below the session's shared directory is used.
    """
    from surveyspark.sources.storage import run_dir, write_partitioned

    spark = spark or df.sparkSession
    base = out_dir or run_dir(spark, "results")
    path = f"{base.rstrip('/')}/{destination}/{name}"
    write_partitioned(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def release_populations() -> None:
    """Delete and forget every written population."""
    for _, _, pops in _POPULATIONS.values():
        discard(*filter(is_written, pops.values()))
    for results in _ANALYSES.values():
        discard(*filter(is_written, results.tables.values()))
    _POPULATIONS.clear()
    _ANALYSES.clear()


# ----------------------------------------------------------------------------
# Record linkage and filters
# ----------------------------------------------------------------------------

def merge_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member keys copied under the women's key names (cluster, household, line)."""
    m = read_table(spark, tables_dir, "members")
    return link.merge_keys(m).select(*link.MEMBER_KEY, "v001", "v002", "v003")


def de_facto_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who slept in the household the night before (hv103 = 1)."""
    m = read_table(spark, tables_dir, "members")
    return link.de_facto_filter(m).select(*link.MEMBER_KEY, "hv103")


def child_record_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children's records naming the child's household line, with the analysis columns."""
    return link.child_record_filter(read_table(spark, tables_dir, "children"))


def _linked_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = link.de_facto_filter(read_table(spark, tables_dir, "members"))
    m = m.select(*link.MEMBER_KEY, "hc57")
    kids = link.child_record_filter(read_table(spark, tables_dir, "children"))
    return link.link_children(m, kids)


def link_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De facto members left-joined to their own birth records (hvidx = b16)."""
    return _linked_children(spark, tables_dir).select(
        *link.MEMBER_KEY, "hc57", "b19", "h31", "m19", "m19a"
    )


def under_five_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked member rows of children under five; members without a record drop out."""
    return link.under_five_filter(_linked_children(spark, tables_dir)).select(
        *link.MEMBER_KEY, "b19", "hc57"
    )


def link_women(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De facto members with a woman's interview and its answers."""
    m = link.de_facto_filter(read_table(spark, tables_dir, "members"))
    m = m.select(*link.MEMBER_KEY, "hv226")
    w = read_table(spark, tables_dir, "women").select(*link.WOMAN_KEY, "v005", "v012", "v457")
    return link.link_women(m, w).select(*link.MEMBER_KEY, "hv226", "v005", "v012", "v457")


def design_columns(spark: SparkSession, tables_dir: str, population: str = "women") -> DataFrame:
    """A population's design columns under common names, weight scaled to units."""
    if population == "women":
        df, pop = read_table(spark, tables_dir, "women"), WOMEN
    elif population == "members":
        df, pop = read_table(spark, tables_dir, "members"), CHILDREN
    else:
        raise ValueError("population must be women or members")
    out = P._design(df, pop)
    k1, k2, k3 = pop.key
    return out.select(
        "survey_id",
        F.col(k1).alias("k1"),
        F.col(k2).alias("k2"),
        F.col(k3).alias("k3"),
        "survey_weight",
        "cluster",
        "strata",
    )


# ----------------------------------------------------------------------------
# Derived variables
# ----------------------------------------------------------------------------

def _member_recode(spark, tables_dir, name: str, source: str) -> DataFrame:
    m = read_table(spark, tables_dir, "members")
    return m.select(
        *link.MEMBER_KEY, F.col(source), R.recode_preset(name, source).alias(name)
    )


def recode_binary(
    spark: SparkSession,
    tables_dir: str,
    source: str = "hv206",
    yes_values=(1,),
    no_values=(0,),
) -> DataFrame:
    """A member answer code as a 1/0/NULL indicator by yes and no code sets."""
    m = read_table(spark, tables_dir, "members")
    return m.select(
        *link.MEMBER_KEY,
        F.col(source).cast("int").alias("value"),
        R.recode_binary(source, yes_values, no_values).alias("indicator"),
    )


def recode_dirtyfuel(spark, tables_dir):
    """Households cooking with solid fuel (1) or clean fuel (0)."""
    return _member_recode(spark, tables_dir, "dirtyfuel", "hv226")


def recode_electricity(spark, tables_dir):
    """Households with electricity."""
    return _member_recode(spark, tables_dir, "elec", "hv206")


def recode_outsidecook(spark, tables_dir):
    """Households cooking outdoors (1) or inside (0)."""
    return _member_recode(spark, tables_dir, "outsidecook", "hv241")


def recode_smoking(spark, tables_dir):
    """Homes where someone smokes at least monthly."""
    return _member_recode(spark, tables_dir, "smoking_frequent", "hv252")


def recode_male_head(spark, tables_dir):
    """Households headed by a man."""
    return _member_recode(spark, tables_dir, "male_head", "hv219")


def recode_urban(spark, tables_dir):
    """Urban (1) or rural (0) residence."""
    return _member_recode(spark, tables_dir, "urban", "hv025")


def recode_male(spark, tables_dir):
    """Male (1) or female (0) household members."""
    return _member_recode(spark, tables_dir, "male", "hv104")


def _women_recode(spark, tables_dir, name: str, source: str) -> DataFrame:
    w = read_table(spark, tables_dir, "women")
    return w.select(*link.WOMAN_KEY, F.col(source), R.recode_preset(name, source).alias(name))


def recode_anemia(spark, tables_dir):
    """Women with any anemia."""
    return _women_recode(spark, tables_dir, "anemic", "v457")


def recode_pregterm(spark, tables_dir):
    """Women who ever had a terminated pregnancy."""
    return _women_recode(spark, tables_dir, "pregterm", "v228")


def recode_hypertension(spark, tables_dir):
    """Women with hypertension, from the column the registry names per survey."""
    t = _tables(spark, tables_dir)
    w = P._with_registry(t.women, t)
    reg = F.col("registry_hypertension_var")
    src = F.when(reg == "s1110a", F.col("s1110a")).when(reg == "chd02", F.col("chd02"))
    return w.select(
        *link.WOMAN_KEY,
        F.when(reg.isin("s1110a", "chd02"), reg).alias("source_var"),
        R.recode_preset("hypertension", src).alias("hypertension"),
    )


def recode_cough(spark, tables_dir):
    """Children with a cough in the last two weeks."""
    c = read_table(spark, tables_dir, "children")
    return c.select(*link.WOMAN_KEY, "bidx", "h31", R.recode_preset("cough", "h31").alias("cough"))


def child_anemia(spark, tables_dir):
    """Anemic children, defined only for ages 6 to 59 months."""
    u = under_five_filter(spark, tables_dir)
    return u.select(
        *link.MEMBER_KEY, "b19", "hc57", R.child_anemia("hc57", "b19").alias("anemic")
    )


def low_birthweight(spark, tables_dir, threshold: int = 2500, valid_sources=(1,)):
    """Births under the threshold when the weight comes from an accepted source."""
    c = read_table(spark, tables_dir, "children")
    return c.select(
        *link.WOMAN_KEY, "bidx", "m19", "m19a",
        R.low_birthweight("m19", "m19a", threshold, valid_sources).alias("low_birthweight"),
    )


def age_group(spark, tables_dir):
    """Women's five-year age groups and children's age bands in months."""
    from surveyspark.plans.spec import (
        CHILD_AGE_BREAKS, CHILD_AGE_LABELS, WOMEN_AGE_BREAKS, WOMEN_AGE_LABELS,
    )

    w = read_table(spark, tables_dir, "women").select(
        F.lit("women").alias("population"),
        "survey_id",
        F.col("v012").cast("int").alias("value"),
        R.age_group("v012", WOMEN_AGE_BREAKS, WOMEN_AGE_LABELS).alias("age_group"),
    )
    c = read_table(spark, tables_dir, "children").select(
        F.lit("children").alias("population"),
        "survey_id",
        F.col("b19").cast("int").alias("value"),
        R.age_group("b19", CHILD_AGE_BREAKS, CHILD_AGE_LABELS).alias("age_group"),
    )
    return w.unionByName(c)


def factor_relevel(spark, tables_dir, variable: str = "hv270", ref: str = "richest"):
    """Wealth quintile labels with their level position, richest first."""
    t = _tables(spark, tables_dir)
    lv = factor_levels(_ingest_codebook(t.value_labels), variable, ref).select(
        F.col("survey_id").alias("_s"), F.col("code").alias("_c"),
        F.col("label").alias("wealth_factor"), "level_index",
    )
    m = t.members
    j = m.join(lv, (m["survey_id"] == lv["_s"]) & (m[variable] == lv["_c"]), "left")
    return j.select(*link.MEMBER_KEY, F.col(variable).alias(variable), "wealth_factor", "level_index")


def scale_variable(spark, tables_dir, factor: float = 1 / 12):
    """A child's age in years from months."""
    c = read_table(spark, tables_dir, "children")
    return c.select(*link.WOMAN_KEY, "bidx", "b19", R.scale_variable("b19", factor).alias("age"))


def passthrough_variable(spark, tables_dir):
    """The region code copied as the region stratifier."""
    m = read_table(spark, tables_dir, "members")
    return m.select(*link.MEMBER_KEY, "hv024", F.col("hv024").alias("region"))


def decode_labels(spark, tables_dir, column: str = "hv024"):
    """Display labels of a stratifier's codes per survey; unlabelled codes as text."""
    t = _tables(spark, tables_dir)
    return _decode_labels(t.members, column, _ingest_codebook(t.value_labels), column)


def ingest_codebook(spark, tables_dir):
    """The code-to-label table of every survey and variable, written as a table."""
    return publish(_ingest_codebook(read_table(spark, tables_dir, "value_labels")),
                   "tables", "codebook")


def women_population(spark, tables_dir):
    """The women's analysis table (written for the analyses)."""
    return _populations(spark, tables_dir, "women")[2]["women"].select(*P.WOMEN_COLUMNS)


def children_population(spark, tables_dir):
    """The children's analysis table (written for the analyses)."""
    return _populations(spark, tables_dir, "children")[2]["children"].select(*P.CHILDREN_COLUMNS)


def apply_schema(spark, tables_dir):
    """The default schemas applied to the linked records of women and children.

    Raw columns stay; those that only the other population has are NULL.
    """
    t = _tables(spark, tables_dir)
    cb = _ingest_codebook(t.value_labels)
    women, children = (
        P.apply_schema(P.population_frame(t, p), p.variables, cb).withColumn("population", F.lit(p.name))
        for p in (WOMEN, CHILDREN))
    return women.unionByName(children, allowMissingColumns=True)


# ----------------------------------------------------------------------------
# Crosstabs
# ----------------------------------------------------------------------------

def _all_cells(spark, tables_dir, stratifiers=None):
    t, cb, pops = _populations(spark, tables_dir)
    cells = levels = None
    for p in DEFAULT_STUDY.populations:
        strats = None if stratifiers is None else stratifiers[p.name]
        c = X.crosstab_cells(pops[p.name], p, strats)
        lv = X.stratifier_levels(pops[p.name], p, cb, strats)
        cells = c if cells is None else cells.unionByName(c)
        levels = lv if levels is None else levels.unionByName(lv)
    return cells, levels


def crosstab_unweighted(spark, tables_dir):
    """Outcome no/yes counts and row percentages by stratifier code."""
    return X.crosstab_unweighted(_all_cells(spark, tables_dir)[0])


def crosstab_weighted(spark, tables_dir):
    """Weighted outcome no/yes totals and row percentages by stratifier code."""
    return X.crosstab_weighted(_all_cells(spark, tables_dir)[0])


def crosstab_totals(spark, tables_dir):
    """One Total row per survey, population, outcome and stratifier."""
    return X.crosstab_totals(_all_cells(spark, tables_dir)[0])


def suppression_flag(spark, tables_dir):
    """Small-count flag of each unweighted yes count."""
    u = crosstab_unweighted(spark, tables_dir)
    return u.select(*X.GROUP, "code", "yes_n", R.suppression_flag("yes_n").alias("flag"))


def flagged_count(spark, tables_dir):
    """Yes counts rendered with their small-count flag."""
    cells = _all_cells(spark, tables_dir)[0]
    flag = R.suppression_flag("yes_n")
    return cells.select(
        *X.GROUP,
        "code",
        R.flagged_count(F.col("yes_n"), flag).alias("yes_n_text"),
        R.flagged_count(X._units(F.col("yes_raw")), flag).alias("yes_w_text"),
    )


def crosstab_report(spark, tables_dir):
    """The stacked crosstab report, written to the crosstabs destination."""
    cells, levels = _all_cells(spark, tables_dir)
    return publish(X.crosstab_report(cells, levels), "crosstabs", "crosstab_report")


def crosstab_extra_stratifiers(spark, tables_dir):
    """The crosstab report with residence and child sex as further stratifiers."""
    cells, levels = _all_cells(spark, tables_dir, EXTRA_STRATIFIERS)
    return X.crosstab_report(cells, levels).select(
        "survey_id", "population", "outcome", "Stratifier", "Variable", "level_order",
        "No_N_unwtd", "Yes_N_unwtd", "Yes_Pct_unwtd", "Yes_N_wtd", "Yes_Pct_wtd",
        "Total_N_unwtd", "Total_N_wtd",
    )


def women_anemia_by_region(spark, tables_dir):
    """Weighted anemia prevalence among women by region per survey, with totals."""
    women = _populations(spark, tables_dir, "women")[2]["women"]
    return X.weighted_prevalence(women, "anemic", "region", WOMEN.weight)


# ----------------------------------------------------------------------------
# Collinearity and models
# ----------------------------------------------------------------------------


_KEY = ["survey_id", "population", "outcome"]


def correlation_matrix(spark, tables_dir):
    """Predictor correlation matrices per survey and population, written to
    the diagnostics destination."""
    _, _, pops = _populations(spark, tables_dir)
    matrix = _A.correlations(pops, DEFAULT_STUDY).select(
        "survey_id", "population", "var1", "var2", "r", "n"
    )
    return publish(matrix, "diagnostics", "correlation_matrix")


def collinear_pairs(spark, tables_dir, threshold: float = DEFAULT_STUDY.collinearity_threshold):
    """Predictor pairs whose rounded |r| reaches the threshold."""
    _, _, pops = _populations(spark, tables_dir)
    return _C.collinear_pairs(_A.correlations(pops, DEFAULT_STUDY), threshold).select(
        "survey_id", "population", "var1", "var2", "r"
    )


def _battery(spark, tables_dir, profile: bool = True, sections=("Weighted", "Unweighted")):
    _, _, pops = _populations(spark, tables_dir)
    return _A.run_fits(spark, pops, DEFAULT_STUDY, profile=profile, sections=sections)


def logit_unweighted(spark, tables_dir):
    """Unweighted logistic fits of the default models with model-based inference."""
    fits = _battery(spark, tables_dir, profile=False, sections=("Unweighted",))
    c = fits.coefficients.join(fits.specs, "spec_id")
    return c.select(
        *_KEY, "term", "term_order", "estimate", "std_error", "statistic", "p_value", "n"
    )


def logit_profile_ci(spark, tables_dir):
    """Profile-likelihood 95% intervals of the unweighted fits."""
    fits = _battery(spark, tables_dir, sections=("Unweighted",))
    c = fits.coefficients.join(fits.specs, "spec_id")
    return c.select(*_KEY, "term", "conf_low", "conf_high")


def logit_survey(spark, tables_dir):
    """Survey-weighted logistic fits with linearised design standard errors."""
    fits = _battery(spark, tables_dir, profile=False, sections=("Weighted",))
    c = fits.coefficients.join(fits.specs, "spec_id")
    return c.select(
        *_KEY, "term", "term_order", "estimate", "std_error", "statistic", "p_value", "n",
        "df", "conf_low", "conf_high",
    )


def lonely_psu(spark, tables_dir):
    """Design standard errors under the three single-PSU stratum rules."""
    fits = _battery(spark, tables_dir, profile=False, sections=("Weighted",))
    return fits.lonely.join(fits.specs, "spec_id").select(*_KEY, "term", "rule", "std_error")


def odds_ratio_table(spark, tables_dir):
    """Tidy odds-ratio tables, weighted rows above unweighted."""
    from surveyspark.plans.models import ODDS_RATIO_COLUMNS

    odds = _battery(spark, tables_dir).battery
    return odds.orderBy(*_KEY, "section_order", "term_order").select(*ODDS_RATIO_COLUMNS)


def regression_battery(spark, tables_dir):
    """Both fits of every default model, written to the regressions destination."""
    columns = (*_KEY, "section", "term", "estimate", "std_error", "p_value", "conf_low",
               "conf_high", "stars", "n", "table_name")
    from surveyspark.plans.models import table_name

    name = table_name(F.col("population_label"), F.col("outcome_label"), "Regressions")
    table = _battery(spark, tables_dir).battery.withColumn("table_name", name).select(
        *columns, "section_order", "term_order")
    written = publish(table, "regressions", "regression_battery")
    return written.orderBy(*_KEY, "section_order", "term_order").select(*columns)


def univariable_screen(spark, tables_dir):
    """Each outcome against each single exposure, written to diagnostics."""
    _, _, pops = _populations(spark, tables_dir)
    fits = _A.run_fits(spark, pops, DEFAULT_STUDY, battery=False, univariable=True)
    screen = fits.univariable.select(
        *_KEY, "exposure", "section", "term", "estimate", "std_error", "p_value",
        "conf_low", "conf_high", "n", F.col("table_name").alias("outcome_table"),
    )
    return publish(screen, "diagnostics", "univariable_screen")


_SENS_COLUMNS = (
    "survey_id", "run_key", "run_label", "population", "outcome", "section", "term",
    "estimate", "std_error", "p_value", "n",
)


def sensitivity_auto(spark, tables_dir):
    """Refits of every model without each predictor flagged as collinear in
    the first population, in the surveys where it was flagged."""
    _, _, pops = _populations(spark, tables_dir)
    fits = _A.run_fits(spark, pops, DEFAULT_STUDY, battery=False, auto=True, profile=False)
    if fits.sensitivity is None:
        return _empty_like(spark, _SENS_COLUMNS)
    return publish(fits.sensitivity.select(*_SENS_COLUMNS), "diagnostics", "sensitivity_auto")


def sensitivity_manual(spark, tables_dir, runs=EXAMPLE_RUNS):
    """Refits under user-defined runs (row condition and dropped predictors
    per population).  In a survey where an automatic run has the same key,
    the automatic run wins and the manual one gives no rows."""
    _, _, pops = _populations(spark, tables_dir)
    fits = _A.run_fits(spark, pops, DEFAULT_STUDY, battery=False, manual=tuple(runs),
                       profile=False)
    if fits.sensitivity is None:
        return _empty_like(spark, _SENS_COLUMNS)
    keys = [r.key for r in runs]
    auto = [
        (s, run.key) for run, surveys in _A.auto_runs(pops, DEFAULT_STUDY)
        if run.key in keys for s in surveys
    ]
    out = fits.sensitivity.select(*_SENS_COLUMNS)
    if auto:
        clash = spark.createDataFrame(auto, "survey_id string, run_key string")
        out = out.join(clash, ["survey_id", "run_key"], "left_anti")
    return publish(out, "diagnostics", "sensitivity_manual")


def _empty_like(spark, columns):
    from pyspark.sql import types as T

    longs = {"n"}
    doubles = {"estimate", "std_error", "p_value"}
    fields = [
        T.StructField(c, T.LongType() if c in longs else T.DoubleType() if c in doubles
                      else T.StringType())
        for c in columns
    ]
    return spark.createDataFrame([], T.StructType(fields))


def term_labels(spark, tables_dir):
    """Readable chart labels of the regression terms."""
    from surveyspark.functions.text import term_label

    odds = _battery(spark, tables_dir, profile=False, sections=("Weighted",)).battery
    terms = odds.where(F.col("term") != "(Intercept)").select("term").distinct()
    return terms.select("term", term_label(F.col("term")).alias("label"))


def forest_table(spark, tables_dir, x_min: float | None = None, x_max: float | None = None):
    """Weighted non-intercept odds ratios with clamped intervals and display text."""
    odds = _battery(spark, tables_dir, profile=False, sections=("Weighted",)).battery
    return _FO.forest_table(odds, x_min, x_max)


def forest_axis(spark, tables_dir):
    """Log-scale axis limits and ticks of each forest plot."""
    odds = _battery(spark, tables_dir, profile=False, sections=("Weighted",)).battery
    return _FO.forest_axis(_FO.forest_table(odds))


# ----------------------------------------------------------------------------
# Design summaries and per-model counts
# ----------------------------------------------------------------------------


def _per_population(spark, tables_dir, fn):
    _, _, pops = _populations(spark, tables_dir)
    out = None
    for p in DEFAULT_STUDY.populations:
        part = fn(pops[p.name], p)
        out = part if out is None else out.unionByName(part)
    return out


def valid_outcome_counts(spark, tables_dir):
    """Population size and non-missing count of every outcome, per survey."""
    return _per_population(spark, tables_dir, _D.valid_outcome_counts)


def complete_cases(spark, tables_dir):
    """Rows and complete cases of every default model, per survey."""
    return _per_population(spark, tables_dir, _D.complete_cases)


def survey_design(spark, tables_dir):
    """Strata, PSUs, rows, weight totals and design df per survey and population."""
    return _per_population(spark, tables_dir, _D.survey_design)


def outcome_weight_override(spark, tables_dir):
    """The weight column of each outcome per survey and its weight total."""
    return _per_population(spark, tables_dir, _D.outcome_weights)


def anemia_fuel_association(spark, tables_dir):
    """Closed-form weighted odds ratio of women's anemia for solid fuel, per survey."""
    women = _populations(spark, tables_dir, "women")[2]["women"]
    return _D.binary_exposure_association(women, "anemic", "dirtyfuel", WOMEN.weight)


# ----------------------------------------------------------------------------
# Checks and the sample log
# ----------------------------------------------------------------------------

def select_by_role(spark, tables_dir, role: str | None = None):
    """Variables of each population's schema by role, in schema order."""
    rows = _S.select_by_role(_tables(spark, tables_dir), DEFAULT_STUDY, role)
    return spark.createDataFrame(
        rows, "population string, role string, variable string, position int"
    )


def spec_binding_check(spark, tables_dir):
    """Source column and status of every variable spec per survey; warns for
    each missing column."""
    check = _S.spec_binding_check(_tables(spark, tables_dir))
    _S.warn_missing(check)
    return check


def sample_funnel(spark, tables_dir):
    """Row counts after each step of building the two populations, per survey."""
    log = publish(_S.sample_funnel(_tables(spark, tables_dir)), "diagnostics", "sample_log")
    return log.drop("variable", "condition", "note")


# ----------------------------------------------------------------------------
# Indicator series
# ----------------------------------------------------------------------------

DEFAULT_COUNTRY = "Kemaruna"


def _indicators(spark, tables_dir):
    return read_table(spark, tables_dir, "fuel_indicators")


def indicator_country_series(spark, tables_dir, country: str = DEFAULT_COUNTRY):
    """One country's clean-fuel share by year and residence."""
    return _I.country_series(_indicators(spark, tables_dir), country)


def indicator_region_series(spark, tables_dir, region_code: str = "AFR"):
    """Total clean-fuel share by year of every country in a region."""
    return _I.region_series(_indicators(spark, tables_dir), region_code)


def indicator_world_series(spark, tables_dir):
    """Total clean-fuel share by year of every country."""
    return _I.world_series(_indicators(spark, tables_dir))


# ----------------------------------------------------------------------------
# Ingest, export and whole-study runs
# ----------------------------------------------------------------------------

def ingest_survey_files(spark, tables_dir, out_dir: str | None = None):
    """Conform the three record files to their declared schemas, write them
    partitioned by survey and count rows and keys per file and survey.

    Without ``out_dir`` they go to the session's ``ingested`` folder, where a
    rerun replaces the surveys that it reads."""
    sources = {n: read_table(spark, tables_dir, n) for n in ("members", "women", "children")}
    out_dir = out_dir or f"{_shared_dir(spark)}/ingested"
    return _G.ingest_survey_files(spark, sources, out_dir)


# Results of the whole default study, per session and state of the tables: the
# export, legend, snapshot and full-run jobs all read the same results, which
# are computed and written once.
_ANALYSES: dict[tuple, _S.StudyResults] = {}


def _analysis(spark, tables_dir):
    key = _state(spark, tables_dir)
    if key not in _ANALYSES or not all(map(is_written, _ANALYSES[key].tables.values())):
        t, cb, pops = _populations(spark, tables_dir)
        _ANALYSES[key] = _S.staged(_S.analyse(t, DEFAULT_STUDY, populations=pops, codebook=cb))
    return _ANALYSES[key]


def _survey_ids(tables: SurveyTables) -> list[str]:
    return [r[0] for r in tables.members.select("survey_id").distinct().collect()]


def result_legend(spark, tables_dir):
    """Sheet numbering of every result table within its destination."""
    return _S.result_legend(_analysis(spark, tables_dir))


def survey_analysis(spark, tables_dir, surveys: list[str] | None = None, study=DEFAULT_STUDY,
                    out_dir: str | None = None):
    """Every enabled analysis of ``study`` over ``surveys`` (default: all), exported
    by destination; returns the tables written with their sheet names."""
    tables = _tables(spark, tables_dir)
    if surveys is None and study == DEFAULT_STUDY:
        res = _analysis(spark, tables_dir)
    else:
        res = _S.analyse(tables if surveys is None else tables.only_surveys(surveys), study)
    out_dir = out_dir or _run_dir(spark, "analysis")
    _S.export_results(res, out_dir, surveys or _survey_ids(tables))
    return spark.read.parquet(f"{out_dir}/legend").drop("survey_id")


def export_results(spark, tables_dir, out_dir: str | None = None):
    """Write every non-empty result table to its destination dataset."""
    return _S.export_results(_analysis(spark, tables_dir), out_dir or _run_dir(spark, "export"),
                             _survey_ids(_tables(spark, tables_dir)))


def result_snapshot(spark, tables_dir, out_dir: str | None = None):
    """Store all result tables of a run and read them back: one row per
    analysis with the rows written and read."""
    res = _analysis(spark, tables_dir)
    back = _S.read_snapshot(spark, _S.write_snapshot(res, out_dir or _run_dir(spark, "snapshot")))
    rows = [(name, res.tables[name].count(), df.count()) for name, df in back.tables.items()]
    return spark.createDataFrame(rows, "analysis string, rows_written bigint, rows_read bigint")


def multi_survey_analysis(spark, tables_dir, out_dir: str | None = None,
                          stop_on_error: bool = False):
    """Analyse every enabled registry survey separately; status per survey."""
    out_dir = out_dir or _run_dir(spark, "surveys")
    return _S.multi_survey_analysis(_tables(spark, tables_dir), out_dir, DEFAULT_STUDY,
                                    stop_on_error)
