"""Weighted and unweighted crosstabs of binary outcomes by stratifier level.

Every (outcome, stratifier) pair of a population is computed in a single
aggregate: each row is expanded by ``inline`` into one narrow struct per pair,
and the partial hash aggregate right behind the generator collapses them
before the shuffle.  The shuffle therefore carries one row per map task and
group, no matter how skewed the surveys are.  Weights are summed as raw
integers (millionths) so results do not depend on partitioning; the division
by 1e6 happens once, after the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.functions.recode import flagged_count, suppression_flag
from surveyspark.plans.populations import weight_column
from surveyspark.plans.spec import PopulationSpec, StratifierSpec
from surveyspark.sources.codebook import variable_labels

GROUP = ["survey_id", "population", "outcome", "stratifier"]


def _pct(part, total, digits: int = 2):
    return F.bround(F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double")), digits)


def _units(raw, digits: int = 0):
    """Raw millionths to rounded units, as bigint."""
    return F.bround(raw.cast("double") / F.lit(1e6), digits).cast("long")


def outcome_pairs(
    pop_df: DataFrame,
    pop: PopulationSpec,
    stratifiers: tuple[StratifierSpec, ...] | None = None,
    outcomes: list[str] | None = None,
    surveys: list[str] | None = None,
) -> list[Column]:
    """A narrow struct for each outcome and stratifier that the population has.

    Every outcome is weighted by its own weight column.  In surveys other than
    ``surveys`` the outcome is NULL, so they give no counts.
    """
    cols = set(pop_df.columns)
    mine = F.lit(True) if surveys is None else F.col("survey_id").isin(surveys)
    return [
        F.struct(
            F.lit(m.outcome).alias("outcome"),
            F.when(mine, F.col(m.outcome).cast("int")).alias("y"),
            F.lit(s.name).alias("stratifier"),
            F.col(s.name).cast("int").alias("code"),
            weight_column(pop_df, pop, m).alias("w"),
        )
        for m in pop.models if m.outcome in cols and (outcomes is None or m.outcome in outcomes)
        for s in (pop.stratifiers if stratifiers is None else stratifiers) if s.name in cols
    ]


def count_cells(pop_df: DataFrame, population: str, pairs: list[Column]) -> DataFrame:
    """Counts and raw weight sums of outcome 0 and 1 by stratifier code.

    Rows with a NULL outcome or NULL stratifier are excluded; duplicates count
    each time.
    """
    if not pairs:
        raise ValueError(f"no outcome/stratifier pair present for {population}")
    y = F.col("y")
    return (
        pop_df.select("survey_id", F.inline(F.array(*pairs)))
        .where(y.isNotNull() & F.col("code").isNotNull())
        .groupBy("survey_id", "outcome", "stratifier", "code")
        .agg(
            F.count_if(y == 0).alias("no_n"),
            F.count_if(y == 1).alias("yes_n"),
            F.coalesce(F.sum(F.when(y == 0, F.col("w"))), F.lit(0)).cast("long").alias("no_raw"),
            F.coalesce(F.sum(F.when(y == 1, F.col("w"))), F.lit(0)).cast("long").alias("yes_raw"),
        )
        .withColumn("population", F.lit(population))
    )


def crosstab_cells(
    pop_df: DataFrame,
    pop: PopulationSpec,
    stratifiers: tuple[StratifierSpec, ...] | None = None,
    outcomes: list[str] | None = None,
) -> DataFrame:
    """The cells of every outcome and stratifier of a population; see :func:`count_cells`."""
    return count_cells(pop_df, pop.name, outcome_pairs(pop_df, pop, stratifiers, outcomes))


def crosstab_unweighted(cells: DataFrame) -> DataFrame:
    total = F.col("no_n") + F.col("yes_n")
    return cells.select(
        *GROUP,
        F.col("code"),
        F.col("no_n"),
        F.col("yes_n"),
        total.alias("total_n"),
        _pct(F.col("no_n"), total).alias("no_pct"),
        _pct(F.col("yes_n"), total).alias("yes_pct"),
    )


def crosstab_weighted(cells: DataFrame) -> DataFrame:
    total = F.col("no_raw") + F.col("yes_raw")
    return cells.select(
        *GROUP,
        F.col("code"),
        _units(F.col("no_raw")).alias("no_w"),
        _units(F.col("yes_raw")).alias("yes_w"),
        _units(total).alias("total_w"),
        _pct(F.col("no_raw"), total).alias("no_pct_w"),
        _pct(F.col("yes_raw"), total).alias("yes_pct_w"),
    )


def crosstab_totals(cells: DataFrame) -> DataFrame:
    """One Total row per survey, population, outcome and stratifier."""
    t = cells.groupBy(*GROUP).agg(
        F.sum("no_n").alias("no_n"),
        F.sum("yes_n").alias("yes_n"),
        F.sum("no_raw").alias("no_raw"),
        F.sum("yes_raw").alias("yes_raw"),
    )
    total = F.col("no_n") + F.col("yes_n")
    raw_total = F.col("no_raw") + F.col("yes_raw")
    return t.select(
        *GROUP,
        F.col("no_n").cast("long").alias("no_n"),
        F.col("yes_n").cast("long").alias("yes_n"),
        total.cast("long").alias("total_n"),
        _pct(F.col("yes_n"), total).alias("yes_pct"),
        _units(F.col("no_raw")).alias("no_w"),
        _units(F.col("yes_raw")).alias("yes_w"),
        _pct(F.col("yes_raw"), raw_total).alias("yes_pct_w"),
    )


def stratifier_levels(
    pop_df: DataFrame,
    pop: PopulationSpec,
    codebook: DataFrame,
    stratifiers: tuple[StratifierSpec, ...] | None = None,
) -> DataFrame:
    """Levels of every stratifier per survey: labelled codes plus unlabelled
    codes present in the population, with the display label."""
    stratifiers = [s for s in (pop.stratifiers if stratifiers is None else stratifiers) if s.name in pop_df.columns]
    labels = None
    for s in stratifiers:
        own = variable_labels(codebook, s.label_variable)
        if s.code_map:
            mapping = F.create_map(*[F.lit(v) for pair in s.code_map for v in pair])
            own = own.select(
                "survey_id", mapping[F.col("code")].alias("code"), "label"
            ).where(F.col("code").isNotNull())
        own = own.withColumn("stratifier", F.lit(s.name))
        labels = own if labels is None else labels.unionByName(own)
    # One pass over the population finds the codes of all stratifiers.
    present = pop_df.select("survey_id", F.inline(F.array(*[
        F.struct(F.lit(s.name).alias("stratifier"), F.col(s.name).cast("int").alias("code")) for s in stratifiers
    ]))).where(F.col("code").isNotNull())
    key = ["survey_id", "stratifier", "code"]
    codes = labels.select(*key).unionByName(present.distinct()).distinct()
    out = codes.join(labels, key, "left").select(
        *key, F.coalesce(F.col("label"), F.col("code").cast("string")).alias("label"))
    return out.withColumn("population", F.lit(pop.name))


REPORT_COLUMNS = (
    "survey_id", "population", "outcome", "Stratifier", "Variable", "level_order",
    "No_N_unwtd", "No_Pct_unwtd", "Yes_N_unwtd", "Yes_Pct_unwtd",
    "No_N_wtd", "No_Pct_wtd", "Yes_N_wtd", "Yes_Pct_wtd",
    "Total_N_unwtd", "Total_N_wtd",
)


def _report_values(df: DataFrame) -> DataFrame:
    no_n, yes_n = F.col("no_n"), F.col("yes_n")
    no_raw, yes_raw = F.col("no_raw"), F.col("yes_raw")
    flag = suppression_flag(yes_n)
    return df.select(
        "survey_id",
        "population",
        "outcome",
        F.col("stratifier").alias("Stratifier"),
        F.col("label").alias("Variable"),
        F.col("level_order").cast("int").alias("level_order"),
        no_n.cast("long").alias("No_N_unwtd"),
        _pct(no_n, no_n + yes_n).alias("No_Pct_unwtd"),
        flagged_count(yes_n, flag).alias("Yes_N_unwtd"),
        _pct(yes_n, no_n + yes_n).alias("Yes_Pct_unwtd"),
        _units(no_raw).alias("No_N_wtd"),
        _pct(no_raw, no_raw + yes_raw).alias("No_Pct_wtd"),
        flagged_count(_units(yes_raw), flag).alias("Yes_N_wtd"),
        _pct(yes_raw, no_raw + yes_raw).alias("Yes_Pct_wtd"),
        (no_n + yes_n).cast("long").alias("Total_N_unwtd"),
        _units(no_raw + yes_raw).alias("Total_N_wtd"),
    )


def crosstab_report(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Stacked blocks: every level of each stratifier, then a Total row.

    A block exists only when both outcome values occur among rows with the
    stratifier present.  Levels without rows get zero counts and NULL
    percentages.  ``level_order`` follows the code, Total comes last.
    """
    blocks = (
        cells.groupBy(*GROUP)
        .agg(F.sum("no_n").alias("_no"), F.sum("yes_n").alias("_yes"))
        .where((F.col("_no") > 0) & (F.col("_yes") > 0))
        .select(*GROUP)
    )
    grid = blocks.join(levels, ["survey_id", "population", "stratifier"], "inner")
    rows = grid.join(cells, GROUP + ["code"], "left").select(
        *GROUP,
        "code",
        "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("no_n", "yes_n", "no_raw", "yes_raw")],
    )
    order = Window.partitionBy(*GROUP).orderBy("code")
    rows = rows.withColumn("level_order", F.row_number().over(order))
    totals = rows.groupBy(*GROUP).agg(
        *[F.sum(c).alias(c) for c in ("no_n", "yes_n", "no_raw", "yes_raw")],
        (F.count(F.lit(1)) + 1).alias("level_order"),
    ).withColumn("label", F.lit("Total"))
    body = _report_values(rows.drop("code"))
    return body.unionByName(_report_values(totals))


def weighted_prevalence(
    pop_df: DataFrame, outcome: str, by: str, weight: str
) -> DataFrame:
    """Counts, exact raw weight sums and weighted prevalence of a binary outcome
    by one stratifier per survey, plus a per-survey total row (``by`` NULL)."""
    y = F.col(outcome)
    w = F.col(weight).cast("long")
    base = pop_df.where(y.isNotNull() & F.col(by).isNotNull())
    agg = base.rollup("survey_id", F.col(by).cast("int").alias(by)).agg(
        F.count_if(y == 0).alias("no_n"),
        F.count_if(y == 1).alias("yes_n"),
        F.coalesce(F.sum(F.when(y == 0, w)), F.lit(0)).cast("long").alias("no_raw_w"),
        F.coalesce(F.sum(F.when(y == 1, w)), F.lit(0)).cast("long").alias("yes_raw_w"),
        F.grouping_id().alias("_g"),
    )
    return agg.where(F.col("_g") < 3).select(
        "survey_id",
        by,
        "no_n",
        "yes_n",
        "no_raw_w",
        "yes_raw_w",
        _pct(F.col("yes_raw_w"), F.col("no_raw_w") + F.col("yes_raw_w")).alias("yes_pct_w"),
    )
