"""Column builders that turn raw answer codes into analysis variables.

Every function returns a Spark ``Column`` so that a whole variable schema can be
applied in one ``select`` and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _member(c: Column, codes: Iterable[int]) -> Column:
    codes = list(codes)
    if not codes:
        return F.lit(False)
    return c.isin(codes)


def recode_binary(
    source: str | Column,
    yes_values: Iterable[int],
    no_values: Iterable[int],
    prefer: str = "yes",
) -> Column:
    """1 when the code is in ``yes_values``, 0 when in ``no_values``, else NULL.

    ``prefer`` decides which set wins when a code is in both (``"yes"`` by
    default; the fuel preset lets the clean, ``"no"``, set win).
    """
    c = as_col(source)
    yes = _member(c, yes_values)
    no = _member(c, no_values)
    if prefer == "yes":
        expr = F.when(yes, F.lit(1)).when(no, F.lit(0))
    elif prefer == "no":
        expr = F.when(no, F.lit(0)).when(yes, F.lit(1))
    else:
        raise ValueError(f"prefer must be 'yes' or 'no', not {prefer!r}")
    return expr.otherwise(F.lit(None)).cast("int")


# Code lists of the standard recodes: derived name -> (yes codes, no codes).
RECODE_PRESETS: dict[str, tuple[tuple[int, ...], tuple[int, ...]]] = {
    "dirtyfuel": ((5, 6, 7, 8, 9, 10, 11), (1, 2, 3, 4, 12)),
    "elec": ((1,), (0,)),
    "outsidecook": ((3,), (1, 2)),
    "smoking_frequent": ((1, 2, 3), (0, 4)),
    "male_head": ((1,), (2,)),
    "urban": ((1,), (2,)),
    "male": ((1,), (2,)),
    "anemic": ((1, 2, 3), (4,)),
    "pregterm": ((1,), (0,)),
    "hypertension": ((1,), (0,)),
    "cough": ((1, 2), (0,)),
}

# The fuel recode lets the clean codes win on overlap; all others let yes win.
_PRESET_PREFER = {"dirtyfuel": "no"}


def recode_preset(name: str, source: str | Column) -> Column:
    yes, no = RECODE_PRESETS[name]
    return recode_binary(source, yes, no, prefer=_PRESET_PREFER.get(name, "yes"))


def child_anemia(
    anemia_code: str | Column,
    age_months: str | Column,
    min_months: int = 6,
    max_months: int = 59,
) -> Column:
    """Anemia indicator defined only for children aged min..max months inclusive."""
    age = as_col(age_months)
    return F.when(
        age.between(min_months, max_months), recode_preset("anemic", anemia_code)
    ).cast("int")


def low_birthweight(
    birth_weight: str | Column,
    weight_source: str | Column,
    threshold: int = 2500,
    valid_sources: Iterable[int] = (1,),
) -> Column:
    """1 below ``threshold`` grams, 0 otherwise, NULL unless the source is accepted.

    There is deliberately no upper bound: a sentinel such as 9998 with an
    accepted source counts as a normal weight.
    """
    bw = as_col(birth_weight)
    ok = bw.isNotNull() & _member(as_col(weight_source), valid_sources)
    return F.when(ok, (bw < F.lit(threshold)).cast("int")).cast("int")


def age_group(
    source: str | Column,
    breaks: Sequence[float],
    labels: Sequence[str],
    right: bool = False,
) -> Column:
    """Bin a value into ``[b_i, b_i+1)`` (or ``(b_i, b_i+1]`` if ``right``).

    Values outside every bin and NULL give NULL.  Unlike ``Bucketizer`` the
    last bin is not closed on both sides.
    """
    if len(labels) != len(breaks) - 1:
        raise ValueError(
            f"age_group needs {len(breaks) - 1} labels for {len(breaks)} breaks, "
            f"got {len(labels)}"
        )
    c = as_col(source)
    expr = None
    for lo, hi, label in zip(breaks[:-1], breaks[1:], labels):
        cond = (c > lo) & (c <= hi) if right else (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None)).cast("string")


def scale_variable(source: str | Column, factor: float) -> Column:
    """Multiply by a constant, as a double."""
    return (as_col(source).cast("double") * F.lit(float(factor))).cast("double")


def suppression_flag(n: str | Column) -> Column:
    """``*`` below 25, ``()`` for 25-49, otherwise the empty string."""
    c = as_col(n)
    return F.when(c < 25, F.lit("*")).when(c < 50, F.lit("()")).otherwise(F.lit(""))


def flagged_count(n: str | Column, flag: str | Column) -> Column:
    """Render a count with its flag: ``12*``, ``(37)`` or ``80``."""
    text = as_col(n).cast("long").cast("string")
    f = as_col(flag)
    return (
        F.when(f == "*", F.concat(text, F.lit("*")))
        .when(f == "()", F.concat(F.lit("("), text, F.lit(")")))
        .otherwise(text)
    )
