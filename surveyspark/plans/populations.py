"""Building the analysis populations from the linked record tables.

``apply_schema`` turns an ordered list of :class:`VariableSpec` into one
projection: each spec becomes a composed ``Column``, so a later spec that reads
an earlier result simply nests its expression and Catalyst folds the whole
schema into a single code-generated ``Project``.  Factor variables look their
code up in their survey's labels, which a join to the codebook brings as one map
a survey.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.functions import recode as R
from surveyspark.operators import link
from surveyspark.plans.spec import CHILDREN, WOMEN, ModelSpec, PopulationSpec, VariableSpec
from surveyspark.sources.codebook import factor_levels, ingest_codebook
from surveyspark.sources.storage import write_and_read
from surveyspark.sources.tables import SurveyTables

REGISTRY_PREFIX = "registry_"
WEIGHT_CANDIDATES = ("v005", "hv005", "hv028")
# A column <weight>_norm holds that weight in units, ready to use.
NORMALISED = "_norm"


def level_column(name: str) -> str:
    """Name of the helper column holding a factor's level position."""
    return f"{name}_level"


def _spec_column(spec: VariableSpec, src: Column, exprs: dict[str, Column]) -> Column | None:
    kind = spec.kind
    if kind == "recode":
        return R.recode_binary(src, spec.yes, spec.no, prefer=spec.prefer)
    if kind == "scale":
        return R.scale_variable(src, spec.factor)
    if kind == "age_group":
        return R.age_group(src, spec.breaks, spec.labels, right=spec.right)
    if kind == "passthrough":
        return src.cast(spec.dtype) if spec.dtype else src
    if kind == "constant":
        return F.lit(spec.value).cast(spec.dtype or "int")
    if kind == "child_anemia":
        if spec.age_source not in exprs:
            return None
        return R.child_anemia(src, exprs[spec.age_source], spec.min_months, spec.max_months)
    if kind == "low_birthweight":
        if spec.flag_source not in exprs:
            return None
        return R.low_birthweight(src, exprs[spec.flag_source], spec.threshold, spec.valid_flags)
    warnings.warn(f"unknown variable type {kind!r} for {spec.name}; skipped", stacklevel=3)
    return None


def apply_schema(
    df: DataFrame,
    specs: tuple[VariableSpec, ...] | list[VariableSpec],
    codebook: DataFrame | None = None,
) -> DataFrame:
    """Apply variable specs in order, keeping the raw columns.

    A spec whose source column is absent warns and is skipped.  A spec with
    ``registry_source`` reads, per survey, the column named by
    ``registry_<registry_source>`` (which the caller joins in).  Factor specs
    add ``<name>_level``, the level position with the baseline first.
    """
    for spec in specs:
        if spec.kind == "factor":
            if codebook is None:
                raise ValueError(f"factor variable {spec.name} needs a codebook")
            level = F.struct("code", F.struct("label", "level_index"))
            labels = (
                factor_levels(codebook, spec.labels_of or spec.source, spec.ref)
                .groupBy(F.col("survey_id").alias("_fs"))
                .agg(F.map_from_entries(F.collect_list(level)).alias(f"_labels_{spec.name}"))
            )
            df = df.join(labels, df["survey_id"] == labels["_fs"], "left").drop("_fs")

    exprs: dict[str, Column] = {c: F.col(c) for c in df.columns}
    helper = [c for c in df.columns if c.startswith("_labels_")]
    for spec in specs:
        if spec.registry_source:
            reg = f"{REGISTRY_PREFIX}{spec.registry_source}"
            present = [c for c in spec.candidates if c in exprs]
            if reg not in exprs or not present:
                warnings.warn(f"no source column for {spec.name}; skipped", stacklevel=2)
                continue
            src = None
            for c in present:
                cond = exprs[reg] == F.lit(c)
                src = F.when(cond, exprs[c]) if src is None else src.when(cond, exprs[c])
            src = src.otherwise(F.lit(None).cast("int"))
        elif spec.kind == "constant":
            src = F.lit(None)
        else:
            if spec.source not in exprs:
                warnings.warn(
                    f"source column {spec.source} not found for {spec.name}; skipped",
                    stacklevel=2,
                )
                continue
            src = exprs[spec.source]
        if spec.kind == "factor":
            level = F.try_element_at(exprs[f"_labels_{spec.name}"], src.cast("int"))
            exprs[spec.name] = level["label"]
            exprs[level_column(spec.name)] = level["level_index"]
            continue
        col = _spec_column(spec, src, exprs)
        if col is not None:
            exprs[spec.name] = col
    return df.select(*[e.alias(n) for n, e in exprs.items() if n not in helper])


def _registry(tables: SurveyTables) -> DataFrame:
    reg = tables.survey_registry
    cols = [c for c in ("hypertension_var", "weight_var") if c in reg.columns]
    return reg.select(
        F.col("survey_id").alias("_rs"),
        *[F.col(c).alias(f"{REGISTRY_PREFIX}{c}") for c in cols],
    )


def _with_registry(df: DataFrame, tables: SurveyTables) -> DataFrame:
    reg = _registry(tables)
    return df.join(reg, df["survey_id"] == reg["_rs"], "left").drop("_rs")


def _design(df: DataFrame, pop: PopulationSpec) -> DataFrame:
    return df.withColumns(
        {
            "survey_weight": F.col(pop.weight).cast("double") / F.lit(1e6),
            "cluster": F.col(pop.cluster).cast("long"),
            "strata": F.col(pop.strata).cast("int"),
        }
    )


def weight_columns(pop: PopulationSpec) -> list[str]:
    """Weight columns that some outcome may use, and their normalised forms."""
    named = [*WEIGHT_CANDIDATES, pop.weight, *(m.weight for m in pop.models if m.weight)]
    return [c for w in dict.fromkeys(named) for c in (w, f"{w}{NORMALISED}")]


def _needed(pop: PopulationSpec, extra: tuple[str, ...]) -> set[str]:
    cols = set(extra) | {pop.cluster, pop.strata, *weight_columns(pop)}
    for v in pop.variables:
        cols.update(v.source_columns())
    return cols


def women_frame(tables: SurveyTables, pop: PopulationSpec = WOMEN) -> DataFrame:
    """De facto members joined to women's interviews, with registry columns."""
    need = _needed(pop, link.MEMBER_KEY + link.WOMAN_KEY)
    members = link.own_columns_first(link.de_facto_filter(tables.members), need)
    women = tables.women.select(*[c for c in tables.women.columns if c in need])
    shared = (set(members.columns) & set(women.columns)) - {"survey_id"}
    members = members.drop(*shared)
    return _with_registry(link.link_women(members, women), tables)


def children_frame(tables: SurveyTables, pop: PopulationSpec = CHILDREN) -> DataFrame:
    """De facto members linked to their birth records, under five years.

    A population whose variables read further columns of the birth records gets them too.
    """
    need = _needed(pop, link.MEMBER_KEY)
    members = link.own_columns_first(link.de_facto_filter(tables.members), need)
    more = [c for c in tables.children.columns
            if c in need and c not in link.CHILD_COLUMNS and c not in tables.members.columns]
    kids = link.child_record_filter(tables.children, (*link.CHILD_COLUMNS, *more))
    linked = link.under_five_filter(link.link_children(members, kids))
    return _with_registry(linked, tables)


def population_frame(tables: SurveyTables, pop: PopulationSpec) -> DataFrame:
    if pop.name == "women":
        return women_frame(tables, pop)
    if pop.name == "children":
        return children_frame(tables, pop)
    raise KeyError(f"no record linkage defined for population {pop.name!r}")


def build_population(
    tables: SurveyTables,
    pop: PopulationSpec,
    codebook: DataFrame | None = None,
    write: bool = True,
) -> DataFrame:
    """The analysis table of one population, all surveys together.

    Besides the derived variables it keeps the raw weight columns and the
    registry's ``weight_var`` so that per-outcome weights can be chosen
    later.  With ``write`` it is written below the shared directory and read
    back, because every analysis reads it several times: the records are linked
    once, and each analysis reads only its columns.  ``storage.discard`` deletes
    it.
    """
    codebook = codebook if codebook is not None else ingest_codebook(tables.value_labels)
    linked = population_frame(tables, pop)
    if write:
        # The rows of a PSU lie together: sums by PSU collapse before they are shuffled.
        # Codes as recorded are narrower than the variables and labels derived from them.
        linked = linked.repartition("survey_id", pop.cluster)
    df = _design(linked, pop)
    if pop.name == "women":
        df = df.withColumn("male", F.lit(0).cast("int"))
    df = apply_schema(df, pop.variables, codebook)
    # Keep only what the analyses read, so the written copy stays narrow:
    # keys, derived variables, factor level positions, design and weights.
    keep = ["survey_id", *pop.key, *[v.name for v in pop.variables], "male",
            *[level_column(v.name) for v in pop.variables if v.kind == "factor"],
            "survey_weight", "cluster", "strata", *weight_columns(pop),
            f"{REGISTRY_PREFIX}weight_var", f"{REGISTRY_PREFIX}hypertension_var"]
    seen: list[str] = []
    for c in keep:
        if c in df.columns and c not in seen:
            seen.append(c)
    df = df.select(*seen)
    return write_and_read(df, f"{pop.name}-population") if write else df


def weight_sql(pop_df: DataFrame, pop: PopulationSpec, model: ModelSpec | None) -> str:
    """SQL for the raw integer weight (millionths) of a model's outcome, per row.

    The model's own weight or else the population's, unless the model follows
    the registry's ``weight_var`` and the population has the column it names.
    Where the population has a normalised form of the column, that one counts.
    """
    def raw(column: str) -> str:
        if f"{column}{NORMALISED}" in pop_df.columns:
            return f"CAST(ROUND(`{column}{NORMALISED}` * 1e6) AS BIGINT)"
        return f"CAST(`{column}` AS BIGINT)"

    default = raw((model and model.weight) or pop.weight)
    reg = f"{REGISTRY_PREFIX}weight_var"
    if model is None or not model.registry_weight or reg not in pop_df.columns:
        return default
    present = [c for c in WEIGHT_CANDIDATES if c in pop_df.columns]
    if not present:
        return default
    arms = " ".join(f"WHEN `{reg}` = '{c}' THEN {raw(c)}" for c in present)
    return f"CASE {arms} ELSE {default} END"


def weight_name_sql(pop_df: DataFrame, pop: PopulationSpec, model: ModelSpec | None) -> str:
    """SQL for the name of the column :func:`weight_sql` picks, per row."""
    default = f"'{(model and model.weight) or pop.weight}'"
    reg = f"{REGISTRY_PREFIX}weight_var"
    if model is None or not model.registry_weight or reg not in pop_df.columns:
        return default
    present = ", ".join(f"'{c}'" for c in WEIGHT_CANDIDATES if c in pop_df.columns)
    return f"CASE WHEN `{reg}` IN ({present}) THEN `{reg}` ELSE {default} END"


def weight_column(pop_df: DataFrame, pop: PopulationSpec, model: ModelSpec | None) -> Column:
    """Raw integer weight (millionths) for a model's outcome, per row."""
    return F.expr(weight_sql(pop_df, pop, model))


def weight_name(pop_df: DataFrame, pop: PopulationSpec, model: ModelSpec | None) -> Column:
    """Name of the weight column :func:`weight_column` picks, per row."""
    return F.expr(weight_name_sql(pop_df, pop, model))


WOMEN_COLUMNS = (
    "survey_id", "v001", "v002", "v003", "anemic", "pregterm", "hypertension",
    "dirtyfuel", "elec", "outsidecook", "smoking_frequent", "wealth_factor",
    "male_head", "urban", "male", "age", "age_group", "region", "wealth",
    "survey_weight", "cluster", "strata",
)
CHILDREN_COLUMNS = (
    "survey_id", "hv001", "hv002", "hvidx", "anemic", "cough", "low_birthweight",
    "dirtyfuel", "elec", "outsidecook", "smoking_frequent", "wealth_factor",
    "male_head", "urban", "male", "age", "age_group", "region", "wealth",
    "survey_weight", "cluster", "strata",
)
