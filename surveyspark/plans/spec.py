"""Declarative description of a study: variables, populations, models, runs.

A study is plain data.  The builders in :mod:`surveyspark.plans.populations`
turn a :class:`PopulationSpec` into one ``select`` over the linked record
tables; the analyses read the model and stratifier lists from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from surveyspark.functions.recode import RECODE_PRESETS

OUTCOME, PREDICTOR, STRATIFIER = "outcome", "predictor", "stratifier"


@dataclass(frozen=True)
class VariableSpec:
    """One derived variable.

    kind is one of ``recode`` (yes/no code sets), ``scale`` (times ``factor``),
    ``age_group`` (``breaks``/``labels``), ``factor`` (code decoded to its label,
    ``ref`` first), ``passthrough``, ``constant`` (``value``), ``child_anemia``
    (``source`` is the anemia code, ``age_source`` the age in months) and
    ``low_birthweight`` (``source`` grams, ``flag_source`` the weight's source).
    When ``registry_source`` is set, the source column differs by survey and is
    named by that column of the survey registry; ``candidates`` lists the
    columns it may name.  A factor takes its labels from the codebook variable
    ``labels_of``, by default the one named like its source.
    """

    name: str
    source: str | None
    role: str
    kind: str = "passthrough"
    yes: tuple[int, ...] = ()
    no: tuple[int, ...] = ()
    prefer: str = "yes"
    factor: float = 1.0
    breaks: tuple[float, ...] = ()
    labels: tuple[str, ...] = ()
    right: bool = False
    ref: str | None = None
    value: int | None = None
    age_source: str | None = None
    flag_source: str | None = None
    min_months: int = 6
    max_months: int = 59
    threshold: int = 2500
    valid_flags: tuple[int, ...] = (1,)
    registry_source: str | None = None
    candidates: tuple[str, ...] = ()
    dtype: str | None = None
    labels_of: str | None = None

    def source_columns(self) -> list[str]:
        cols = [c for c in (self.source, self.age_source, self.flag_source) if c]
        return cols + list(self.candidates)


def recode(name: str, source: str, role: str = PREDICTOR, **kw) -> VariableSpec:
    """A recode using the standard code lists for ``name``."""
    yes, no = RECODE_PRESETS[name]
    prefer = "no" if name == "dirtyfuel" else "yes"
    return VariableSpec(name, source, role, "recode", yes=yes, no=no, prefer=prefer, **kw)


@dataclass(frozen=True)
class ModelSpec:
    """A logistic model: outcome on predictors (in this order), with intercept.

    ``weight`` names the weight column of the fit and of the weighted
    crosstabs; by default it is the population's.  ``registry_weight`` makes
    it the one the survey registry's ``weight_var`` names, where the
    population has that column.
    """

    outcome: str
    predictors: tuple[str, ...]
    label: str | None = None
    registry_weight: bool = False
    weight: str | None = None


@dataclass(frozen=True)
class StratifierSpec:
    """A crosstab stratifier and where its level labels come from.

    ``label_variable`` is the codebook variable holding the labels; ``code_map``
    maps a codebook code to the stratifier's own code (for recoded
    stratifiers such as urban = 1 / rural = 0).
    """

    name: str
    label_variable: str
    code_map: tuple[tuple[int, int], ...] = ()


@dataclass(frozen=True)
class PopulationSpec:
    name: str
    label: str
    key: tuple[str, str, str]
    weight: str
    cluster: str
    strata: str
    variables: tuple[VariableSpec, ...]
    models: tuple[ModelSpec, ...]
    stratifiers: tuple[StratifierSpec, ...]

    def names(self, role: str) -> list[str]:
        return [v.name for v in self.variables if v.role == role]

    def model_predictors(self) -> list[str]:
        """Every predictor of some model, in the models' order."""
        return list(dict.fromkeys(p for m in self.models for p in m.predictors))

    def variable(self, name: str) -> VariableSpec:
        for v in self.variables:
            if v.name == name:
                return v
        raise KeyError(name)

    def with_stratifiers(self, stratifiers: tuple[StratifierSpec, ...]) -> PopulationSpec:
        return replace(self, stratifiers=stratifiers)


@dataclass(frozen=True)
class SensitivityRun:
    """A user-defined refit: per population an optional SQL row condition and
    predictors to drop."""

    key: str
    label: str
    filters: dict[str, str | None] = field(default_factory=dict)
    drop: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def populations(self) -> list[str]:
        return sorted(set(self.filters) | set(self.drop))


WEALTH_LEVELS_REF = "richest"

WOMEN_AGE_BREAKS = (15, 20, 25, 30, 35, 40, 45, 50)
WOMEN_AGE_LABELS = ("15-19", "20-24", "25-29", "30-34", "35-39", "40-44", "45-49")
CHILD_AGE_BREAKS = (0, 6, 12, 24, 36, 48, 60)
CHILD_AGE_LABELS = ("<6", "6-11", "12-23", "24-35", "36-47", "48-59")

WOMEN_VARIABLES = (
    recode("anemic", "v457", OUTCOME),
    recode("pregterm", "v228", OUTCOME),
    recode(
        "hypertension",
        None,
        OUTCOME,
        registry_source="hypertension_var",
        candidates=("s1110a", "chd02"),
    ),
    recode("dirtyfuel", "hv226"),
    recode("elec", "v119"),
    recode("outsidecook", "hv241"),
    recode("smoking_frequent", "hv252"),
    VariableSpec("wealth_factor", "hv270", PREDICTOR, "factor", ref=WEALTH_LEVELS_REF),
    recode("male_head", "v151"),
    recode("urban", "v025"),
    VariableSpec("age", "v012", PREDICTOR, "passthrough", dtype="int"),
    VariableSpec(
        "age_group", "v012", PREDICTOR, "age_group",
        breaks=WOMEN_AGE_BREAKS, labels=WOMEN_AGE_LABELS,
    ),
    VariableSpec("region", "v024", STRATIFIER, "passthrough", dtype="int"),
    VariableSpec("wealth", "hv270", STRATIFIER, "passthrough", dtype="int"),
)

CHILDREN_VARIABLES = (
    VariableSpec("anemic", "hc57", OUTCOME, "child_anemia", age_source="b19"),
    recode("cough", "h31", OUTCOME),
    VariableSpec("low_birthweight", "m19", OUTCOME, "low_birthweight", flag_source="m19a"),
    recode("dirtyfuel", "hv226"),
    recode("elec", "hv206"),
    recode("outsidecook", "hv241"),
    recode("smoking_frequent", "hv252"),
    VariableSpec("wealth_factor", "hv270", PREDICTOR, "factor", ref=WEALTH_LEVELS_REF),
    recode("male_head", "hv219"),
    recode("urban", "hv025"),
    VariableSpec("age", "b19", PREDICTOR, "scale", factor=1 / 12),
    VariableSpec(
        "age_group", "b19", PREDICTOR, "age_group",
        breaks=CHILD_AGE_BREAKS, labels=CHILD_AGE_LABELS,
    ),
    recode("male", "hv104"),
    VariableSpec("region", "hv024", STRATIFIER, "passthrough", dtype="int"),
    VariableSpec("wealth", "hv270", STRATIFIER, "passthrough", dtype="int"),
)

WOMEN_PREDICTORS = (
    "dirtyfuel", "elec", "outsidecook", "smoking_frequent", "wealth_factor",
    "male_head", "urban", "age",
)
CHILDREN_PREDICTORS = (
    "dirtyfuel", "elec", "outsidecook", "smoking_frequent", "wealth_factor",
    "male_head", "urban", "male", "age",
)

WOMEN_MODELS = (
    ModelSpec("anemic", WOMEN_PREDICTORS, "Anemia (women)"),
    ModelSpec("pregterm", WOMEN_PREDICTORS, "Pregnancy terminated"),
    ModelSpec("hypertension", WOMEN_PREDICTORS, "Hypertension"),
)
CHILDREN_MODELS = (
    ModelSpec("anemic", CHILDREN_PREDICTORS, "Anemia (children 6-59mo)", registry_weight=True),
    ModelSpec("cough", CHILDREN_PREDICTORS, "Cough (past 2 weeks)"),
    ModelSpec("low_birthweight", CHILDREN_PREDICTORS[:-1], "Low birth weight (<2500g)"),
)

WOMEN = PopulationSpec(
    name="women",
    label="Women",
    key=("v001", "v002", "v003"),
    weight="v005",
    cluster="v021",
    strata="v023",
    variables=WOMEN_VARIABLES,
    models=WOMEN_MODELS,
    stratifiers=(StratifierSpec("region", "v024"), StratifierSpec("wealth", "hv270")),
)

CHILDREN = PopulationSpec(
    name="children",
    label="Children",
    key=("hv001", "hv002", "hvidx"),
    weight="hv005",
    cluster="hv021",
    strata="hv023",
    variables=CHILDREN_VARIABLES,
    models=CHILDREN_MODELS,
    stratifiers=(StratifierSpec("region", "hv024"), StratifierSpec("wealth", "hv270")),
)

URBAN_FROM = ((1, 1), (2, 0))

EXTRA_STRATIFIERS = {
    "women": WOMEN.stratifiers + (StratifierSpec("urban", "v025", URBAN_FROM),),
    "children": CHILDREN.stratifiers
    + (StratifierSpec("urban", "hv025", URBAN_FROM), StratifierSpec("male", "hv104", URBAN_FROM)),
}

# Exposures screened one at a time against every outcome.
EXPOSURES = ("dirtyfuel", "elec", "outsidecook", "smoking_frequent")

# Predictor pairs at or above this rounded |r| are flagged as collinear.
COLLINEARITY_THRESHOLD = 0.5

# Rule for strata with a single PSU: adjust, certainty or remove.
LONELY_PSU = "adjust"


@dataclass(frozen=True)
class Study:
    populations: tuple[PopulationSpec, ...] = (WOMEN, CHILDREN)
    exposures: tuple[str, ...] = EXPOSURES
    collinearity_threshold: float = COLLINEARITY_THRESHOLD
    lonely_psu: str = LONELY_PSU
    sensitivity_runs: tuple[SensitivityRun, ...] = ()
    crosstabs: bool = True
    collinearity: bool = True
    regression: bool = True
    univariable: bool = True
    sensitivity: bool = True
    forest: bool = True

    def population(self, name: str) -> PopulationSpec:
        for p in self.populations:
            if p.name == name:
                return p
        raise KeyError(name)


DEFAULT_STUDY = Study()


# User-defined runs: are the odds of solid fuel the same where nobody smokes at
# home, and for mothers in the middle of their childbearing years?
SMOKE_FREE_HOMES = SensitivityRun(
    key="smoke_free_homes",
    label="Homes without regular smoking",
    filters={"women": "smoking_frequent = 0", "children": "smoking_frequent = 0"},
    drop={"women": ("smoking_frequent",), "children": ("smoking_frequent",)},
)
AGED_20_TO_34 = SensitivityRun(
    key="aged_20_to_34", label="Women aged 20 to 34", filters={"women": "age BETWEEN 20 AND 34"},
)
EXAMPLE_RUNS = (SMOKE_FREE_HOMES, AGED_20_TO_34)
