"""Logistic regression, plain and design-based, for many models in one pass.

Plan
----
1. Every model (survey x population x outcome x predictor set x row filter)
   is a *unit*.  The rows of a population first collapse to *patterns*: equal
   answers in all predictors of its models, with counts and raw weight sums
   for every outcome.  Each pattern is expanded with ``inline`` into one
   narrow row per model it belongs to, and listwise deletion is a filter on
   that row.
2. The expanded patterns collapse to *cells*: ``groupBy(survey, model,
   covariates)``.  All predictors of the default study are discrete, so
   patterns and cells are bounded by the possible answers, not by the rows,
   and the number of models multiplies patterns, never rows.
3. The cells are written once and packed into *blocks*: a row holds some
   thousand cells of one model as matrices of its own terms.  Each Newton
   (IRLS) iteration is one pass over the blocks: every partition computes,
   with NumPy (``mapInPandas``), partial scores ``U``, information ``A`` and
   deviances for all coefficient vectors of a unit at once; Spark sums the
   partials by unit.  Only these p x p numbers per unit reach the driver,
   where the Newton step is taken.  Weighted and unweighted fits, univariable
   screens and sensitivity refits share the same passes, so the number of
   Spark jobs follows the iterations, not the number of models.
4. Profile-likelihood intervals are more units of the same pass: for each
   coefficient and side one vector with that coefficient held fixed,
   solved jointly for the interval end (Venzon and Moolgavkar, 1988).
5. Design-based variances go back to the rows once, at the solution: every
   PSU's rows lie together in one partition, where NumPy sums the scores of
   all models by PSU and reduces them to per-stratum count, sum and
   cross-products.  A stratum spans a bounded number of partitions, so only
   these partial sums are shuffled; per-stratum sums (a fixed number per
   unit) are collected.

Weights are the raw integers divided by 1e6; rescaling all weights changes
neither coefficients nor design standard errors.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyspark.functions.distributions import (
    normal_two_sided_p,
    t_quantile,
    t_two_sided_p,
)
from surveyspark.plans.populations import level_column, weight_name_sql, weight_sql
from surveyspark.plans.spec import ModelSpec, PopulationSpec
from surveyspark.sources.storage import discard, write_and_read

INTERCEPT = "(Intercept)"
UNWEIGHTED, WEIGHTED = 0, 1
SECTION_NAMES = {UNWEIGHTED: "Unweighted", WEIGHTED: "Weighted"}
CHI2_95 = 3.841459
LONELY_RULES = ("adjust", "certainty", "remove")

MAX_ITER = 100
PROFILE_MAX_ITER = 60
# Longest step of an interval search, and the distance after which a profile that
# is still flat has no end on that side.  Both are log-odds of the term's largest
# value, so a predictor's unit doesn't matter.
PROFILE_STEP, FLAT_DISTANCE = 2.0, 30.0

# A coefficient that still moves this far when the deviance has settled has no
# finite estimate: where a term separates the outcome, each step adds about one.
DRIFT = 0.1

# Partitions one stratum's PSUs may span.
UNIT_SPREAD = 8

# A cell's rows, those with the outcome, and the raw weights of both.
SUMS = ("n", "ny", "sw", "swy")

# Cells that one block holds, and those of one model that one task may get.
BLOCK_CELLS, TASK_CELLS = 1 << 12, 1 << 16


@dataclass(frozen=True)
class FitSpec:
    """One model to fit for every survey it applies to.

    ``condition`` is an optional SQL predicate on population rows;
    ``surveys`` restricts the model to some surveys; ``tags`` is carried to
    the output rows (run keys, exposures, ...).
    """

    spec_id: int
    population: PopulationSpec
    model: ModelSpec
    predictors: tuple[str, ...]
    condition: str | None = None
    surveys: tuple[str, ...] | None = None
    tags: tuple[tuple[str, str], ...] = ()
    weighted: bool = True
    unweighted: bool = True
    profile: bool = True


@dataclass
class _Unit:
    survey_id: str
    spec: FitSpec
    section: int
    terms: list[int]
    order: list[int] = field(default_factory=list)
    weight_var: str | None = None
    n: int = 0
    n_weighted: float = 0.0
    beta: np.ndarray | None = None
    aliased: list[int] = field(default_factory=list)
    prev_dev: float | None = None
    dev: float | None = None
    A: np.ndarray | None = None
    converged: bool = False
    failed: str | None = None
    iterations: int = 0
    drifting: list[int] = field(default_factory=list)
    profile: dict = field(default_factory=dict)
    design: dict = field(default_factory=dict)


# ----------------------------------------------------------------------------
# Frame and cells
# ----------------------------------------------------------------------------

@dataclass(frozen=True)
class Covariate:
    name: str
    factor: bool


def covariates_of(specs: list[FitSpec]) -> list[Covariate]:
    seen: dict[str, Covariate] = {}
    for s in specs:
        kinds = {v.name: v.kind for v in s.population.variables}
        for p in s.predictors:
            if p not in seen:
                seen[p] = Covariate(p, kinds.get(p) == "factor")
    return list(seen.values())


def _present(pop_df: DataFrame, spec: FitSpec) -> list[str]:
    return [p for p in spec.predictors if p in pop_df.columns]


def _quoted(values) -> str:
    """Texts as a list of SQL literals."""
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in sorted(values))


def unasked_variables(pop_df: DataFrame, specs: list[FitSpec]) -> dict[str, set[str]]:
    """For each survey the outcomes and predictors without a single value there.

    Such a survey never asked the question.  One row a survey reaches the driver.
    """
    used = {c for s in specs for c in (s.model.outcome, *s.predictors)} & set(pop_df.columns)
    if not used:
        return {}
    counts = pop_df.groupBy("survey_id").agg(*[F.count(c).alias(c) for c in sorted(used)]).collect()
    return {r["survey_id"]: {c for c in used if not r[c]} for r in counts}


@dataclass(frozen=True)
class _ModelColumns:
    """SQL over :func:`model_rows` for one model: rows with all predictors, outcome, weight and weight's name."""

    spec: FitSpec
    predictors: tuple[str, ...]
    complete: str
    y: str
    w: str
    wname: str

    @property
    def keep(self) -> str:
        return f"{self.y} IS NOT NULL AND {self.complete}"


@dataclass
class ModelRows:
    """The rows of one population with only what its models read, and where each model finds it.

    Columns: survey_id, strata, cluster, the covariates, outcomes (``y0``...),
    row filters (``c0``...), raw weights (``w0``...) and their columns' names
    (``wname0``...).
    """

    rows: DataFrame
    covariates: list[Covariate]
    models: list[_ModelColumns]

    def weights(self) -> list[str]:
        return list(dict.fromkeys(m.w for m in self.models))


def model_rows(
    pop_df: DataFrame, specs: list[FitSpec], covs: list[Covariate],
    unasked: dict[str, set[str]] | None = None,
) -> ModelRows | None:
    """What the models of one population read, per row; None without any model.

    A survey does without the predictors that it never asked for (``unasked``).
    """
    cols = set(pop_df.columns)
    without = {p: [s for s, names in (unasked or {}).items() if p in names] for p in cols}
    named: dict[tuple[str, str], str] = {}

    def column(prefix: str, sql: str) -> str:
        return named.setdefault((prefix, sql), f"{prefix}{sum(p == prefix for p, _ in named)}")

    models = []
    for s in specs:
        if s.model.outcome not in cols:
            warnings.warn(f"outcome {s.model.outcome} missing for {s.population.name}; "
                          "model skipped", stacklevel=2)
            continue
        for survey in without[s.model.outcome]:
            if s.surveys is None or survey in s.surveys:
                warnings.warn(f"outcome {s.model.outcome} missing for {s.population.name} of {survey}; "
                              "model skipped", stacklevel=2)
        preds = _present(pop_df, s)
        y = column("y", f"CAST(`{s.model.outcome}` AS INT)")
        complete = [f"(`{p}` IS NOT NULL" + (f" OR survey_id IN ({_quoted(without[p])}))" if without[p] else ")")
                    for p in preds]
        if s.condition:
            complete.append(column("c", f"COALESCE(({s.condition}), false)"))
        if s.surveys is not None:
            complete.append(f"survey_id IN ({_quoted(s.surveys)})")
        models.append(_ModelColumns(
            s, tuple(preds), " AND ".join(complete) or "true", y, column("w", weight_sql(pop_df, s.population, s.model)),
            column("wname", weight_name_sql(pop_df, s.population, s.model))))
    if not models:
        return None
    own = [c for c in covs if any(c.name in m.predictors for m in models)]
    covariates = []
    for c in own:
        if c.factor:
            lvl = level_column(c.name)
            covariates += [f"CAST(`{c.name}` AS STRING) AS `{c.name}`",
                           (f"CAST(`{lvl}` AS INT)" if lvl in cols else "CAST(NULL AS INT)") + f" AS `{lvl}`"]
        else:
            covariates.append(f"CAST(`{c.name}` AS DOUBLE) AS `{c.name}`")
    rows = pop_df.selectExpr(
        "survey_id", "CAST(strata AS INT) AS strata", "CAST(cluster AS BIGINT) AS cluster", *covariates,
        *(f"{sql} AS {name}" for (_, sql), name in named.items()))
    return ModelRows(rows, own, models)


def model_frame(population: ModelRows, covs: list[Covariate]) -> DataFrame:
    """Patterns of every model of one population, complete cases only.

    Columns: survey_id, spec_id, wname, n (rows), ny (those with the outcome),
    sw and swy (their sums of raw weights) and one column per covariate
    (0 / NULL when the model does not use it).
    """
    outcomes = list(dict.fromkeys((m.y, m.w) for m in population.models))
    apart = {"strata", "cluster", *(c for pair in outcomes for c in pair)}
    sums = []
    for y, w in outcomes:
        known = f"FILTER (WHERE {y} IS NOT NULL)"
        sums += [f"count({y}) AS {y}{w}_n", f"sum({y}) AS {y}{w}_ny", f"sum({w}) {known} AS {y}{w}_sw",
                 f"sum({w}) FILTER (WHERE {y} = 1) AS {y}{w}_swy"]
    patterns = population.rows.groupBy(*(c for c in population.rows.columns if c not in apart)).agg(*map(F.expr, sums))
    structs = []
    for m in population.models:
        of = f"{m.y}{m.w}"
        fields = [f"'spec_id', {m.spec.spec_id}", f"'wname', {m.wname}", f"'n', {of}_n",
                  *(f"'{x}', coalesce({of}_{x}, 0L)" for x in SUMS[1:]),
                  f"'keep', {of}_n > 0 AND {m.complete}"]
        for c in covs:
            used = c.name in m.predictors
            if c.factor:
                lvl = level_column(c.name)
                fields += [f"'{c.name}', " + (f"`{c.name}`" if used else "CAST(NULL AS STRING)"),
                           f"'{lvl}', " + (f"`{lvl}`" if used else "CAST(NULL AS INT)")]
            else:
                fields.append(f"'{c.name}', " + (f"COALESCE(`{c.name}`, 0.0D)" if used else "0.0D"))
        structs.append("named_struct(" + ", ".join(fields) + ")")
    return (
        patterns.selectExpr("survey_id", f"inline(array({', '.join(structs)}))")
        .where(F.col("keep"))
        .drop("keep")
    )


def _cov_columns(covs: list[Covariate]) -> list[str]:
    out = []
    for c in covs:
        out.append(c.name)
        if c.factor:
            out.append(level_column(c.name))
    return out


def model_cells(frame: DataFrame, covs: list[Covariate]) -> DataFrame:
    """Collapse the models' patterns to cells of equal covariates with both fits' sufficient sums."""
    return frame.groupBy("survey_id", "spec_id", "wname", *_cov_columns(covs)).agg(
        *(F.sum(x).cast("long").alias(x) for x in SUMS))


def _sections(cells: DataFrame) -> DataFrame:
    """Two rows per cell: section 0 counts, section 1 weights in units."""
    sec = F.inline(F.array(
        F.struct(
            F.lit(UNWEIGHTED).alias("section"),
            F.col("n").cast("double").alias("N"),
            F.col("ny").cast("double").alias("Y"),
        ),
        F.struct(
            F.lit(WEIGHTED).alias("section"),
            (F.col("sw").cast("double") / F.lit(1e6)).alias("N"),
            (F.col("swy").cast("double") / F.lit(1e6)).alias("Y"),
        ),
    ))
    keep = [c for c in cells.columns if c not in ("n", "ny", "sw", "swy")]
    return cells.select(*keep, sec)


# ----------------------------------------------------------------------------
# Terms
# ----------------------------------------------------------------------------

@dataclass(frozen=True)
class Term:
    name: str
    covariate: str | None
    level: str | None = None

    def column(self) -> Column:
        if self.covariate is None:
            return F.lit(1.0)
        if self.level is None:
            return F.col(self.covariate).cast("double")
        return F.when(F.col(self.covariate) == F.lit(self.level), F.lit(1.0)).otherwise(F.lit(0.0))


def _factor_levels(cells: DataFrame, covs: list[Covariate]) -> dict:
    """(survey, spec, factor) -> [(level_index, label)] present in the cells."""
    out: dict = {}
    for c in covs:
        if not c.factor:
            continue
        lvl = level_column(c.name)
        rows = (
            cells.where(F.col(c.name).isNotNull())
            .groupBy("survey_id", "spec_id", c.name, lvl)
            .agg(F.sum("n").alias("n"))
            .collect()
        )
        for r in rows:
            out.setdefault((r["survey_id"], r["spec_id"], c.name), []).append(
                (r[lvl] if r[lvl] is not None else 10**9, r[c.name])
            )
    for v in out.values():
        v.sort()
    return out


def _unit_terms(
    survey_id: str, spec: FitSpec, known: set, covs: dict, levels: dict,
    catalogue: dict[str, int], terms: list[Term],
) -> list[int]:
    def idx(term: Term) -> int:
        if term.name not in catalogue:
            catalogue[term.name] = len(terms)
            terms.append(term)
        return catalogue[term.name]

    out = [idx(Term(INTERCEPT, None))]
    for p in spec.predictors:
        if p not in known:
            continue
        if covs[p].factor:
            present = levels.get((survey_id, spec.spec_id, p), [])
            for pos, label in present:
                if pos == 1:
                    continue
                out.append(idx(Term(f"{p}{label}", p, label)))
        else:
            out.append(idx(Term(p, p)))
    return out


# ----------------------------------------------------------------------------
# The aggregate pass
# ----------------------------------------------------------------------------

_PARTIAL_SCHEMA = T.StructType([
    T.StructField("survey_id", T.StringType()),
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("stats", T.ArrayType(T.DoubleType())),
])


def _summed(partial: DataFrame, *key: str) -> DataFrame:
    """One row per key with the element-wise sum of its ``stats``; a key has at most one row a partition."""
    total = "aggregate(slice(parts, 2, size(parts)), parts[0], (s, x) -> zip_with(s, x, (a, b) -> a + b)) AS stats"
    return partial.groupBy(*key).agg(F.collect_list("stats").alias("parts")).selectExpr(*key, total)


def design_cells(sec_cells: DataFrame, terms: list[Term]) -> DataFrame:
    """Cells with their model-matrix row ``X`` (one double per term)."""
    return sec_cells.select(
        "survey_id", "spec_id", "section", "N", "Y",
        F.array(*[t.column() for t in terms]).alias("X"),
    )


_BLOCK_SCHEMA = "survey_id string, spec_id int, x binary, sums binary"


def _packed(columns: dict[int, list[int]], size: int):
    """Cells as matrices: ``x`` has a model's own terms for each cell, ``sums`` its counts and weights.

    Self-contained (numpy and pandas only) so that Python workers need not
    import this package.  ``columns`` has the terms of every model.
    """
    def run(batches):
        import numpy as np
        import pandas as pd

        waiting: dict = {}

        def block(key):
            x, sums = (np.concatenate(parts) for parts in zip(*waiting.pop(key), strict=True))
            return (*key, x.tobytes(), sums.tobytes())

        def frame(rows):
            return pd.DataFrame(rows, columns=["survey_id", "spec_id", "x", "sums"])

        for pdf in batches:
            full = []
            for (survey, spec), g in pdf.groupby(["survey_id", "spec_id"], sort=False):
                key = survey, int(spec)
                x = g[[f"x{j}" for j in columns[key[1]]]].to_numpy(dtype=float)
                waiting.setdefault(key, []).append((x, g[["n", "ny", "sw", "swy"]].to_numpy(dtype=float)))
                if sum(len(part) for part, _ in waiting[key]) >= size:
                    full.append(block(key))
            if full:
                yield frame(full)
        yield frame([block(key) for key in list(waiting)])

    return run


def cell_blocks(cells: DataFrame, terms: list[Term], columns: dict[int, list[int]], largest: int) -> DataFrame:
    """The cells packed for the passes; ``largest`` is the number of cells of the largest model.

    A model's cells lie in as few partitions as their number allows, so a pass
    emits few partial sums for each coefficient vector.
    """
    x = [t.column().alias(f"x{j}") for j, t in enumerate(terms)]
    part = F.pmod(F.xxhash64(*(f"x{j}" for j in range(len(terms)))), F.lit(1 + largest // TASK_CELLS))
    return (cells.select("survey_id", "spec_id", *SUMS, *x).repartition("survey_id", "spec_id", part)
            .mapInPandas(_packed(columns, BLOCK_CELLS), _BLOCK_SCHEMA))


def _partial_sums(vectors: dict):
    """Per-partition score, information and deviance of every coefficient vector.

    Self-contained like :func:`_packed`.  ``vectors`` maps (survey_id, spec_id)
    to a list of (section, ids, coefficients with one column per id); it holds a
    few numbers per model, never data.
    """
    def run(batches):
        import numpy as np
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            for survey, spec, x, sums in pdf.itertuples(index=False):
                for section, _, b in vectors.get((survey, int(spec)), ()):
                    X = np.frombuffer(x).reshape(-1, len(b))
                    N, Y = np.frombuffer(sums).reshape(-1, 4)[:, 2 * section:2 * section + 2].T
                    if section:  # raw weights are millionths
                        N, Y = N / 1e6, Y / 1e6
                    eta = X @ b
                    small = np.exp(-np.abs(eta))
                    mu = np.where(eta >= 0, 1.0, small) / (1.0 + small)
                    log_mu = np.minimum(eta, 0.0) - np.log1p(small)
                    dev = -2.0 * (N @ log_mu - (N - Y) @ eta)
                    U = X.T @ (Y[:, None] - N[:, None] * mu)
                    i, j = np.triu_indices(len(b))
                    A = (X[:, i] * X[:, j]).T @ (N[:, None] * small / (1.0 + small) ** 2)
                    part = np.concatenate([U, A, dev[None, :]])
                    key = survey, int(spec), section
                    acc[key] = acc[key] + part if key in acc else part
        rows = [(survey, spec, section, pid, stats)
                for (survey, spec), asked in vectors.items() for section, pids, _ in asked
                if (survey, spec, section) in acc
                for pid, stats in zip(pids, acc[survey, spec, section].T.tolist(), strict=True)]
        yield pd.DataFrame(rows, columns=["survey_id", "spec_id", "section", "pid", "stats"])

    return run


def _score_pass(m: ModelCells, betas: list[tuple]) -> dict:
    """U, A and deviance of every (survey, spec, section, pid) vector in ``betas``.

    One Spark job: each partition of the blocks turns into partial sums per
    vector, Spark sums them, and only the p + p(p+1)/2 + 1 totals per vector
    reach the driver.
    """
    if not betas:
        return {}
    k = len(m.terms)
    asked: dict = {}
    for survey_id, spec_id, section, pid, b in betas:
        asked.setdefault((survey_id, int(spec_id), int(section)), []).append((int(pid), b))
    vectors: dict = {}
    for (survey_id, spec_id, section), found in asked.items():
        b = np.array([b for _, b in found], dtype=float)[:, m.columns[spec_id]].T
        vectors.setdefault((survey_id, spec_id), []).append((section, [pid for pid, _ in found], b))
    wanted = F.col("spec_id").isin(sorted({spec_id for _, spec_id in vectors}))
    partial = m.blocks.where(wanted).mapInPandas(_partial_sums(vectors), _PARTIAL_SCHEMA)
    out = {}
    for r in _summed(partial, "survey_id", "spec_id", "section", "pid").collect():
        own = np.array(m.columns[r["spec_id"]])
        v, p = np.array(r["stats"]), len(own)
        U, A = np.zeros(k), np.zeros((k, k))
        U[own] = v[:p]
        i, j = np.triu_indices(p)
        A[own[i], own[j]] = A[own[j], own[i]] = v[p:-1]
        out[r["survey_id"], r["spec_id"], r["section"], r["pid"]] = (U, A, float(v[-1]))
    return out


def _independent(A: np.ndarray, order: list[int], tol: float = 1e-9) -> tuple[list[int], list[int]]:
    """Split ``order`` into kept and aliased columns, earlier columns first."""
    kept: list[int] = []
    aliased: list[int] = []
    for j in order:
        ajj = A[j, j]
        if ajj <= 0:
            aliased.append(j)
            continue
        if kept:
            S = A[np.ix_(kept, kept)]
            v = A[kept, j]
            try:
                resid = ajj - v @ np.linalg.solve(S, v)
            except np.linalg.LinAlgError:
                resid = 0.0
        else:
            resid = ajj
        if resid <= tol * ajj:
            aliased.append(j)
        else:
            kept.append(j)
    return kept, aliased


# ----------------------------------------------------------------------------
# Driver of the fits
# ----------------------------------------------------------------------------

@dataclass
class FitOutput:
    coefficients: DataFrame
    lonely: DataFrame
    units: list
    cells: ModelCells | None = None


@dataclass
class ModelCells:
    """What every pass over some models reads: populations, terms, units and design cells.

    ``written`` holds the cells as they were counted, ``blocks`` the same packed
    for the passes, and ``columns`` each model's own terms.
    """

    populations: list[ModelRows]
    terms: list[Term]
    units: dict[tuple, _Unit]
    written: DataFrame
    blocks: DataFrame
    columns: dict[int, list[int]]

    @property
    def cells(self) -> DataFrame:
        """A row for each survey, model, section and covariate pattern with its
        weight ``N``, that of its events ``Y`` and its model-matrix row ``X``."""
        return design_cells(_sections(self.written), self.terms)

    def release(self) -> None:
        """Free the blocks and delete the written cells."""
        self.blocks.unpersist()
        discard(self.written)


def cell_models(populations: dict[str, DataFrame], specs: list[FitSpec]) -> ModelCells | None:
    """Complete cases of every spec for every survey, collapsed to cells; None without any."""
    covs = covariates_of(specs)
    cov_by_name = {c.name: c for c in covs}
    rows, unasked = [], {}
    for name, pop_df in populations.items():
        mine = [s for s in specs if s.population.name == name]
        if mine:
            unasked[name] = unasked_variables(pop_df, mine)
            found = model_rows(pop_df, mine, covs, unasked[name])
            if found is not None:
                rows.append(found)
    if not rows:
        return None
    frame = reduce(lambda a, b: a.unionByName(b), (model_frame(r, covs) for r in rows))
    cells = write_and_read(model_cells(frame, covs), "model-cells")

    levels = _factor_levels(cells, covs)
    sizes = cells.groupBy("survey_id", "spec_id", "wname").agg(
        F.sum("n").alias("n"), F.sum("sw").alias("sw"), F.count(F.lit(1)).alias("cells")
    ).collect()
    spec_by_id = {s.spec_id: s for s in specs}
    catalogue: dict[str, int] = {}
    terms: list[Term] = []
    units: dict[tuple, _Unit] = {}
    for r in sizes:
        spec = spec_by_id[r["spec_id"]]
        name = spec.population.name
        known = set(populations[name].columns) - unasked[name].get(r["survey_id"], set())
        t_idx = _unit_terms(r["survey_id"], spec, known, cov_by_name, levels, catalogue, terms)
        for section in (UNWEIGHTED, WEIGHTED):
            if section == WEIGHTED and not spec.weighted:
                continue
            if section == UNWEIGHTED and not spec.unweighted:
                continue
            u = _Unit(r["survey_id"], spec, section, list(t_idx), list(t_idx))
            u.n = int(r["n"])
            u.n_weighted = float(r["sw"]) / 1e6
            u.weight_var = r["wname"] if section == WEIGHTED else None
            units[(u.survey_id, spec.spec_id, section)] = u
    k = len(terms)
    for u in units.values():
        u.beta = np.zeros(k)

    columns = {s.spec_id: [j for j, t in enumerate(terms) if t.covariate is None or t.covariate in s.predictors]
               for s in specs}
    blocks = cell_blocks(cells, terms, columns, max((r["cells"] for r in sizes), default=0))
    return ModelCells(rows, terms, units, cells, blocks.persist(StorageLevel.MEMORY_AND_DISK), columns)


def fit_models(
    spark: SparkSession,
    populations: dict[str, DataFrame],
    specs: list[FitSpec],
    lonely_psu: str = "adjust",
    keep_cells: bool = False,
) -> FitOutput:
    """Fit every spec for every survey; see the module docstring for the plan.

    A predictor that a survey never asked for is dropped there.  An outcome
    that it never asked for and a fit that fails or does not converge give a
    warning and no rows.  With ``keep_cells`` the cells stay in memory for
    further passes; the caller releases them.
    """
    m = cell_models(populations, specs)
    if m is None:
        return _empty_output(spark)
    _newton(m)
    _profile(m)
    for population in m.populations:
        _design_variance(population, m.terms, m.units)
    coef = _coefficient_rows(spark, m.terms, m.units, lonely_psu)
    lonely = _lonely_rows(spark, m.terms, m.units)
    if not keep_cells:
        m.release()
    return FitOutput(coef, lonely, list(m.units.values()), m if keep_cells else None)


def cross_products(m: ModelCells) -> dict[tuple, np.ndarray]:
    """Sum of x x' over the complete cases of every unit, intercept included.

    That is four times the information matrix where all coefficients are zero.
    """
    zero = [0.0] * len(m.terms)
    betas = [(survey, spec, section, 0, zero) for survey, spec, section in m.units]
    found = _score_pass(m, betas)
    return {key[:3]: 4 * A for key, (_, A, _) in found.items()}


def _newton(m: ModelCells) -> None:
    units = m.units
    for it in range(MAX_ITER):
        todo = [u for u in units.values() if not u.converged and u.failed is None]
        if not todo:
            return
        betas = [(u.survey_id, u.spec.spec_id, u.section, -1, u.beta.tolist()) for u in todo]
        stats = _score_pass(m, betas)
        for u in todo:
            key = (u.survey_id, u.spec.spec_id, u.section, -1)
            if key not in stats:
                u.failed = "no complete cases"
                continue
            U, A, dev = stats[key]
            u.iterations += 1
            if it == 0 or u.A is None:
                kept, aliased = _independent(A, u.terms)
                u.aliased = aliased
                u.terms = kept
            act = u.terms
            try:
                step = np.linalg.solve(A[np.ix_(act, act)], U[act])
            except np.linalg.LinAlgError:
                u.failed = "singular information matrix"
                continue
            if not np.all(np.isfinite(step)) or dev is None or not math.isfinite(dev):
                u.failed = "non-finite Newton step"
                continue
            u.A = A
            u.prev_dev, u.dev = u.dev, dev
            u.beta[act] += step
            u.drifting = [j for j, x in zip(act, step, strict=True) if abs(x) > DRIFT]
            small = np.max(np.abs(step)) < 1e-8 * (1.0 + np.max(np.abs(u.beta[act])))
            if u.prev_dev is not None:
                rel = abs(u.dev - u.prev_dev) / (abs(u.dev) + 0.1)
                # Newton converges quadratically: once the deviance has settled
                # to 1e-10, the step just taken brings beta to machine precision.
                if rel < 1e-10 or small:
                    u.converged = True
    for u in units.values():
        if not u.converged and u.failed is None:
            u.failed = "it did not converge"


def _profile(m: ModelCells) -> None:
    """Profile-likelihood interval ends for the unweighted fits."""
    q = CHI2_95
    root_q = math.sqrt(q)
    wanted = [u for u in m.units.values() if u.section == UNWEIGHTED and u.spec.profile]
    if not wanted:
        return
    largest = m.written.agg(*[F.max(F.abs(t.column())) for t in m.terms]).first()
    longest = [PROFILE_STEP / x if x else PROFILE_STEP for x in largest]
    problems = []
    for u in wanted:
        if u.failed or u.A is None:
            continue
        act = u.terms
        Aa = u.A[np.ix_(act, act)]
        try:
            V = np.linalg.inv(Aa)
        except np.linalg.LinAlgError:
            continue
        for pos, j in enumerate(act):
            se = math.sqrt(max(V[pos, pos], 0.0))
            for side in (-1, 1):
                beta = u.beta.copy()
                dc = side * min(root_q * se, longest[j])
                shift = V[:, pos] / V[pos, pos] * dc if V[pos, pos] > 0 else np.zeros(len(act))
                beta[act] = u.beta[act] + shift
                problems.append({
                    "unit": u, "j": j, "side": side, "beta": beta,
                    "pid": len(problems), "done": False, "value": None,
                    "b_hat": u.beta[j], "se": se,
                })
    for _ in range(PROFILE_MAX_ITER):
        todo = [p for p in problems if not p["done"]]
        if not todo:
            break
        betas = [
            (p["unit"].survey_id, p["unit"].spec.spec_id, UNWEIGHTED, p["pid"], p["beta"].tolist())
            for p in todo
        ]
        stats = _score_pass(m, betas)
        for p in todo:
            u = p["unit"]
            key = (u.survey_id, u.spec.spec_id, UNWEIGHTED, p["pid"])
            if key not in stats:
                p["done"] = True
                continue
            U, A, dev = stats[key]
            j = p["j"]
            others = [t for t in u.terms if t != j]
            try:
                if others:
                    Aoo = A[np.ix_(others, others)]
                    sol_u = np.linalg.solve(Aoo, U[others])
                    sol_a = np.linalg.solve(Aoo, A[others, j])
                    d_prof = dev - U[others] @ sol_u
                    s_eff = U[j] - A[j, others] @ sol_u
                else:
                    sol_u = sol_a = np.zeros(0)
                    d_prof = dev
                    s_eff = U[j]
            except np.linalg.LinAlgError:
                p["done"] = True
                continue
            c = p["beta"][j]
            excess = max(d_prof - u.dev, 1e-300)
            r = math.copysign(math.sqrt(excess), c - p["b_hat"])
            target = p["side"] * root_q
            # Converged when the profile equation holds and the Newton
            # decrement of the other coefficients (the deviance a further step
            # would still gain) is negligible; a coefficient drifting along a
            # flat, separated direction gains nothing and does not block it.
            decrement = float(U[others] @ sol_u) if others else 0.0
            if abs(excess - q) < 1e-8 * q and abs(decrement) < 1e-9:
                p["done"], p["value"] = True, c
                continue
            if excess < 1e-3 * q and abs(c - p["b_hat"]) > FLAT_DISTANCE / PROFILE_STEP * longest[j]:
                p["done"] = True  # separated: the deviance never reaches the cut-off
                continue
            deriv = -s_eff / r if r != 0 else 0.0
            if not math.isfinite(deriv) or deriv < 1e-12:
                dc = p["side"] * longest[j]
            else:
                limit = min(5 * max(p["se"], 0.1 * longest[j]), longest[j])
                dc = max(-limit, min(limit, (target - r) / deriv))
            beta = p["beta"].copy()
            if others:
                beta[others] += sol_u - sol_a * dc
            beta[j] = c + dc
            if not np.all(np.isfinite(beta)):
                p["done"] = True
                continue
            p["beta"] = beta
    for p in problems:
        u = p["unit"]
        u.profile[(p["j"], p["side"])] = p["value"]


def _design_variance(population: ModelRows, terms: list[Term], units: dict) -> None:
    """Per-stratum sums of PSU score totals for the weighted fits of one population."""
    models: dict[str, list[tuple]] = {}
    for i, m in enumerate(population.models):
        for u in units.values():
            if u.spec.spec_id == m.spec.spec_id and u.section == WEIGHTED and u.failed is None and u.A is not None:
                models.setdefault(u.survey_id, []).append(
                    (m.spec.spec_id, f"keep{i}", m.y, m.w, list(u.terms), u.beta[u.terms]))
    if not models:
        return
    own = {c.name for c in population.covariates}
    # A stratum's PSUs grow with the data: spread them over at most
    # UNIT_SPREAD partitions so each stratum yields that many partial sums.
    spread = F.pmod(F.xxhash64("cluster"), F.lit(UNIT_SPREAD))
    design = ["survey_id", "strata", "cluster"]
    named = [c for c in population.rows.columns if c.startswith("wname")]
    rows = population.rows.drop(*named).where(F.col("survey_id").isin(list(models)))
    rows = rows.repartition("survey_id", "strata", spread).sortWithinPartitions(*design).select(
        *design, *dict.fromkeys(m.y for m in population.models), *population.weights(),
        *(F.expr(m.keep).alias(f"keep{i}") for i, m in enumerate(population.models)),
        *(F.coalesce(t.column() if t.covariate is None or t.covariate in own else F.lit(0.0), F.lit(0.0)).alias(f"x{i}")
          for i, t in enumerate(terms)))
    partial = rows.mapInPandas(_stratum_sums(models, len(terms)), _STRATUM_SCHEMA)
    for r in _summed(partial, "survey_id", "spec_id", "strata", "null_psu").collect():
        u = units[r["survey_id"], r["spec_id"], WEIGHTED]
        if r["null_psu"]:
            u.failed = "NULL stratum or PSU among complete cases"
            continue
        v, act = np.array(r["stats"]), u.terms
        S, Q = np.zeros(len(terms)), np.zeros((len(terms), len(terms)))
        S[act] = v[1:1 + len(act)]
        i, j = np.triu_indices(len(act))
        at = np.array(act)
        Q[at[i], at[j]] = Q[at[j], at[i]] = v[1 + len(act):]
        u.design.setdefault("strata", []).append((int(round(v[0])), S, Q))


_STRATUM_SCHEMA = T.StructType([
    T.StructField("survey_id", T.StringType()),
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("strata", T.IntegerType()),
    T.StructField("null_psu", T.BooleanType()),
    T.StructField("stats", T.ArrayType(T.DoubleType())),
])


def _stratum_sums(models: dict, k: int):
    """Per-partition PSU count, sum and cross-product sum of PSU score totals
    by (survey, model, stratum); self-contained for the Python workers.

    Rows come sorted by survey, stratum and PSU.  ``models`` has for every
    survey its models' id, columns, terms and coefficients.  The last PSU of a
    batch stays open, because the next batch may go on with it.
    """
    def run(batches):
        import numpy as np
        import pandas as pd

        sums: dict = {}
        incomplete = set()
        open_psu, totals = None, {}
        upper = {p: np.triu_indices(p) for p in {len(at) for found in models.values() for *_, at, _ in found}}

        def add(survey, spec, stratum, Z):
            if len(Z):
                part = np.concatenate([[len(Z)], Z.sum(axis=0), (Z.T @ Z)[upper[Z.shape[1]]]])
                key = (survey, spec, stratum)
                sums[key] = sums[key] + part if key in sums else part

        def close():
            for spec, (z, n) in totals.items():
                if n:
                    add(open_psu[0], spec, open_psu[1], z[None, :])

        for pdf in batches:
            for survey, g in pdf.groupby("survey_id", sort=False):
                missing = (g["strata"].isna() | g["cluster"].isna()).to_numpy()
                for spec, keep, *_ in models[survey]:
                    if missing.any() and (missing & g[keep].to_numpy(dtype=bool)).any():
                        incomplete.add((survey, spec))
                g = g[~missing]
                if g.empty:
                    continue
                strata, psu = g["strata"].to_numpy(dtype="int64"), g["cluster"].to_numpy(dtype="int64")
                starts = np.flatnonzero(np.r_[True, (strata[1:] != strata[:-1]) | (psu[1:] != psu[:-1])])
                stratum_of = strata[starts]
                first, last = ((survey, int(strata[i]), int(psu[i])) for i in (0, -1))
                goes_on = first == open_psu
                if not goes_on:
                    close()
                X = g[[f"x{i}" for i in range(k)]].to_numpy(dtype=float)
                found = {}
                for spec, keep, y, w, at, beta in models[survey]:
                    used = g[keep].to_numpy(dtype=bool)
                    x = X[:, at]
                    r = g[w].to_numpy(dtype=float) / 1e6 * (g[y].to_numpy(dtype=float) - 1 / (1 + np.exp(-(x @ beta))))
                    Z = np.add.reduceat(x * np.where(used, np.nan_to_num(r), 0.0)[:, None], starts)
                    n = np.add.reduceat(used.astype("int64"), starts)
                    if goes_on:
                        Z[0] += totals[spec][0]
                        n[0] += totals[spec][1]
                    found[spec] = Z[-1], n[-1]
                    done = n > 0
                    done[-1] = False
                    for stratum in np.unique(stratum_of[done]):
                        add(survey, spec, int(stratum), Z[done & (stratum_of == stratum)])
                open_psu, totals = last, found
        close()
        rows = [(*key, False, v.tolist()) for key, v in sums.items()]
        rows += [(*key, None, True, [0.0]) for key in incomplete]
        out = pd.DataFrame(rows, columns=["survey_id", "spec_id", "strata", "null_psu", "stats"])
        yield out.astype({"strata": "Int64"})

    return run


def _meat(strata: list, k: int, rule: str) -> np.ndarray:
    total_psu = sum(n for n, _, _ in strata)
    grand = sum((S for _, S, _ in strata), np.zeros(k)) / max(total_psu, 1)
    B = np.zeros((k, k))
    for n_h, S, Q in strata:
        if n_h > 1:
            B += n_h / (n_h - 1.0) * (Q - np.outer(S, S) / n_h)
        elif rule == "adjust":
            B += Q - np.outer(grand, S) - np.outer(S, grand) + np.outer(grand, grand)
    return B


def _design_cov(u: _Unit, k: int, rule: str):
    strata = u.design.get("strata")
    if not strata:
        return None
    act = u.terms
    Ainv = np.linalg.inv(u.A[np.ix_(act, act)])
    B = _meat(strata, k, rule)[np.ix_(act, act)]
    return Ainv @ B @ Ainv


def _df(u: _Unit) -> int | None:
    strata = u.design.get("strata")
    if not strata:
        return None
    return sum(n for n, _, _ in strata) - len(strata) + 1 - len(u.terms)


COEF_SCHEMA = T.StructType([
    T.StructField("survey_id", T.StringType()),
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("term_order", T.IntegerType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("conf_low", T.DoubleType()),
    T.StructField("conf_high", T.DoubleType()),
    T.StructField("df", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_weighted", T.DoubleType()),
    T.StructField("weight_var", T.StringType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("finite", T.BooleanType()),
])

LONELY_SCHEMA = T.StructType([
    T.StructField("survey_id", T.StringType()),
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("std_error", T.DoubleType()),
])


def _num(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return x if math.isfinite(x) else None


def _coefficient_rows(spark, terms, units: dict, rule: str) -> DataFrame:
    k = len(terms)
    rows = []
    for u in units.values():
        if u.failed is not None or u.A is None:
            if u.failed:
                warnings.warn(
                    f"fit of {u.spec.model.outcome} ({u.survey_id}, "
                    f"{SECTION_NAMES[u.section]}) failed: {u.failed}", stacklevel=3,
                )
            continue
        act = u.terms
        df = None
        if u.section == UNWEIGHTED:
            cov = np.linalg.inv(u.A[np.ix_(act, act)])
        else:
            cov = _design_cov(u, k, rule)
            df = _df(u)
            if cov is None:
                warnings.warn(f"no design for {u.spec.model.outcome} ({u.survey_id})", stacklevel=3)
                continue
        order = [j for j in u.order if j in act or j in u.aliased]
        for pos_order, j in enumerate(order, start=1):
            est = se = stat = p = lo = hi = None
            if j in act:
                pos = act.index(j)
                est = float(u.beta[j])
                var = cov[pos, pos]
                se = math.sqrt(var) if var > 0 else None
                stat = est / se if se else None
                if u.section == UNWEIGHTED:
                    p = normal_two_sided_p(stat) if stat is not None else None
                    lo = u.profile.get((j, -1))
                    hi = u.profile.get((j, 1))
                elif df is not None and df > 0 and se is not None:
                    p = t_two_sided_p(stat, df)
                    tq = t_quantile(0.975, df)
                    lo, hi = est - tq * se, est + tq * se
            rows.append((
                u.survey_id, u.spec.spec_id, SECTION_NAMES[u.section], terms[j].name, pos_order,
                _num(est), _num(se), _num(stat), _num(p), _num(lo), _num(hi),
                None if df is None else int(df), int(u.n),
                u.n_weighted if u.section == WEIGHTED else None,
                u.weight_var, bool(u.converged), j in act and j not in u.drifting,
            ))
    return spark.createDataFrame(rows, COEF_SCHEMA)


def _lonely_rows(spark, terms, units: dict) -> DataFrame:
    k = len(terms)
    rows = []
    for u in units.values():
        if u.section != WEIGHTED or u.failed is not None or u.A is None:
            continue
        for rule in LONELY_RULES:
            cov = _design_cov(u, k, rule)
            if cov is None:
                continue
            variances = dict(zip(u.terms, np.diag(cov), strict=True))
            for j in u.order:  # aliased terms have no standard error
                var = variances.get(j, 0.0)
                rows.append((u.survey_id, u.spec.spec_id, terms[j].name, rule,
                             math.sqrt(var) if var > 0 else None))
    return spark.createDataFrame(rows, LONELY_SCHEMA)


def _empty_output(spark) -> FitOutput:
    return FitOutput(
        spark.createDataFrame([], COEF_SCHEMA), spark.createDataFrame([], LONELY_SCHEMA), []
    )
