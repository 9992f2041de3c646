"""Filters and joins that link household members to women and children.

All joins match ``survey_id``, cluster, household and line.  Rows are shuffled
by household: that key has very high cardinality, so they spread evenly even
when one survey holds a large share of them, and the members of a household,
who share most answers, stay side by side and compress well.  Duplicates on
either side multiply as in any relational join, and a NULL key matches nothing.
Interviews and birth records are a fraction of the members: each task hashes
its share of them and streams the members past, which need no sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_KEY = ("survey_id", "hv001", "hv002", "hvidx")
WOMAN_KEY = ("survey_id", "v001", "v002", "v003")

# Columns of the children's records that the child analysis uses.
CHILD_COLUMNS = ("survey_id", "v001", "v002", "b16", "b19", "h31", "m19", "m19a")

# Columns in which the members of one household differ.
OWN_COLUMNS = ("hvidx", "hv103", "hv104", "hv105", "hc1", "hc57")


def _same_line(line: Column, other: Column) -> Column:
    """Equality that Spark checks within a household instead of shuffling by it."""
    return line.between(other, other)


def merge_keys(members: DataFrame) -> DataFrame:
    """Copy the member key under the women's names (cluster, household, line)."""
    return members.withColumns(
        {"v001": F.col("hv001"), "v002": F.col("hv002"), "v003": F.col("hvidx")}
    )


def de_facto_filter(members: DataFrame, column: str = "hv103") -> DataFrame:
    """Members who slept in the household the night before; NULL is dropped."""
    return members.where(F.col(column) == 1)


def own_columns_first(members: DataFrame, columns) -> DataFrame:
    """Those of ``columns`` that the members have, a member's own before the household's.

    The answers that a household's rows share then form one long run of equal
    bytes, which compresses best when the rows are shuffled.
    """
    found = [c for c in members.columns if c in columns]
    return members.select(*sorted(found, key=lambda c: c not in OWN_COLUMNS))


def child_record_filter(children: DataFrame, columns=CHILD_COLUMNS) -> DataFrame:
    """Children's records naming the child's household line (``b16 >= 1``)."""
    return children.where(F.col("b16").isNotNull() & (F.col("b16") >= 1)).select(*columns)


def link_children(members_de_facto: DataFrame, child_records: DataFrame) -> DataFrame:
    """Left join of members to their own birth record (``hvidx = b16``)."""
    kids = child_records.withColumnsRenamed({"v001": "_k1", "v002": "_k2", "b16": "_k3"})
    kids = kids.withColumnRenamed("survey_id", "_ks")
    m = members_de_facto
    cond = (
        (m["survey_id"] == kids["_ks"])
        & (m["hv001"] == kids["_k1"])
        & (m["hv002"] == kids["_k2"])
        & _same_line(m["hvidx"], kids["_k3"])
    )
    return m.join(kids.hint("shuffle_hash"), cond, "left").drop("_ks", "_k1", "_k2", "_k3")


def under_five_filter(linked: DataFrame, months: int = 60) -> DataFrame:
    """Rows with a child record and ``b19 < months``; unmatched rows drop out."""
    return linked.where(F.col("b19") < months)


def link_women(members_de_facto: DataFrame, women: DataFrame) -> DataFrame:
    """Inner join of de facto members to women's interviews on the member key."""
    w = women.withColumnRenamed("survey_id", "_ws")
    m = members_de_facto
    cond = (
        (m["survey_id"] == w["_ws"])
        & (m["hv001"] == w["v001"])
        & (m["hv002"] == w["v002"])
        & _same_line(m["hvidx"], w["v003"])
    )
    return m.join(w.hint("shuffle_hash"), cond, "inner").drop("_ws")
