"""Text renderings of results: stars, interval text and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_binary(x: Column, digits: int = 2) -> Column:
    """Round half-even on the binary value, as C's ``printf`` does.

    ``bround`` on a double rounds its shortest decimal text, so 2.675 (stored
    as 2.67499999...) would go up; scaling first keeps it at 2.67.
    """
    k = 10.0 ** digits
    return F.bround(x * F.lit(k), 0) / F.lit(k)


def fixed(x: Column, digits: int = 2) -> Column:
    """Exactly ``digits`` decimals: 1.5 -> '1.50'."""
    return F.format_string(f"%.{digits}f", round_binary(x, digits))


def trimmed(x: Column, digits: int = 2) -> Column:
    """Round half-even to ``digits`` decimals and drop trailing zeros: 0.50 -> '0.5'."""
    return F.regexp_replace(fixed(x, digits), r"\.?0+$", "")


def stars(p: Column) -> Column:
    """``***``, ``**`` or ``*`` for p strictly below 0.001, 0.01, 0.05; else empty."""
    return (
        F.when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
        .otherwise(F.lit(""))
    )


def ci_text(lo: Column, hi: Column) -> Column:
    """``(lo, hi)`` with trailing zeros dropped, as ``(0.5, 2)``."""
    return F.when(
        lo.isNotNull() & hi.isNotNull(),
        F.concat(F.lit("("), trimmed(lo), F.lit(", "), trimmed(hi), F.lit(")")),
    )


# Chart labels of the standard terms, in model order.
TERM_LABELS = {
    "dirtyfuel": "Unclean fuel use",
    "elec": "Electricity access",
    "outsidecook": "Outdoor cooking",
    "smoking_frequent": "Indoor smoker (frequent)",
    "wealth_factorpoorest": "  Wealth: poorest",
    "wealth_factorpoorer": "  Wealth: poorer",
    "wealth_factormiddle": "  Wealth: middle",
    "wealth_factorricher": "  Wealth: richer",
    "male_head": "Male household head",
    "urban": "Urban residence",
    "age": "Age",
    "male": "Male sex (child)",
}


def term_label(term: Column) -> Column:
    """Fixed label, else underscores to spaces with only the first letter upper-cased."""
    fixed_labels = F.create_map(*[F.lit(v) for kv in TERM_LABELS.items() for v in kv])
    spaced = F.regexp_replace(term, "_", " ")
    generic = F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))
    return F.coalesce(fixed_labels[term], generic)


def or_text(est: Column, lo: Column, hi: Column) -> Column:
    """``1.50 (1.10–2.05)`` with exactly two decimals; a missing value prints NA."""
    def part(c: Column) -> Column:
        return F.coalesce(fixed(c), F.lit("NA"))

    return F.concat(part(est), F.lit(" ("), part(lo), F.lit("–"), part(hi), F.lit(")"))
