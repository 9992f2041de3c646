"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A document is taken as many whole times
as its expected number of copies allows; what is left of the expectation is
its chance of one more copy.  Those chances are met by order sampling: each
document gets the rank value ``odds(random) / odds(chance)``, and the
documents with the smallest values are taken until the source's target is
reached.  A source's words therefore miss their target by less than one
document.  Random numbers come from a hash of ``doc_id``, so reruns agree.

Everything here is DataFrame work.  Only one row a source is ever sorted in a
single task; the cut in a source's order is found from sums over bins of the
rank, then inside one bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.sources.storage import write_and_read

#: Weights by the sources' order, repeating.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
#: Bins of the rank order; a bin's documents of one source are sorted together.
BINS = 16384


def word_count(text: str):
    """Number of runs without ASCII white space in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_copies: float = MAX_COPIES) -> DataFrame:
    """Target words for each row of ``sizes(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words by them.  No target exceeds ``max_copies``
    times its source; what is cut off goes to the others by weight, until none
    is above.  That is the same as one common level times each weight, capped:
    sources are capped in the order of size over weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(named) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.lit(float(max_copies)) * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        (F.lit(float(total_share)) * F.sum("source_size").over(everything)
         - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    )
    # The first source in this order that stays below its cap sets the level for all.
    levels = weighted.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"),
                              F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return levels.withColumn("common", open_level["level"]).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("cap"), F.col("common") * F.col("weight")), F.col("cap"))
        .alias("target"))


def mix_sources(docs: DataFrame, seed: str = "mix", carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for each row of ``docs``.

    Reads ``doc_id``, ``text`` and ``source``.  ``size`` counts words (null
    text: 0), ``target`` belongs to the row's source, ``copies`` says how often
    the mix takes the row (0 to 2) and ``taken`` how many words that makes.
    Null is a source of its own.  Rows without words are never taken.  Rows
    with the same ``doc_id`` get the same rank; the tie is broken by size, and
    rows equal in both are taken together or not at all.  The columns named in
    ``carry`` follow the others.
    """
    sized = write_and_read(
        docs.select("doc_id", F.col("source").cast("string").alias("source"),
                    word_count("text").alias("size"), *carry), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = write_and_read(targets, "targets")

    # 52 random bits: strictly between 0 and 1.
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    uniform = (F.shiftrightunsigned(draw, 12).cast("double") + 0.5) / F.lit(float(1 << 52))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    whole = F.floor(expected + 1e-12).cast("int")
    chance = F.greatest(expected - whole, F.lit(0.0))
    odds_ratio = (F.col("uniform") / (1 - F.col("uniform"))) / (F.col("chance") / (1 - F.col("chance")))
    s, t = sized.alias("s"), targets.alias("t")
    ranked = (
        s.join(t, F.expr("s.source <=> t.source"))
        .select("s.*", "t.source_size", "t.target", whole.alias("whole"), chance.alias("chance"),
                uniform.alias("uniform"))
        .withColumn("rank", F.when((F.col("chance") > 1e-12) & (F.col("size") > 0), odds_ratio))
        # r / (1 + r) spreads the ranks over 0 to 1 and keeps their order.
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS).cast("int"))
        .drop("uniform", "chance")
    )
    left = F.col("target") - F.col("whole") * F.col("source_size")
    bins = (
        ranked.filter("bin IS NOT NULL").groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.first(left).alias("wanted"))
    )
    up_to = Window.partitionBy("source").orderBy("bin")
    bins = bins.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
    last = bins.filter("before < wanted AND before + words >= wanted").select(
        F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before", "wanted")
    r, c = ranked.alias("r"), last.alias("c")
    placed = r.join(c, F.expr("r.source <=> c.cut_source"), "left").select("r.*", "cut_bin",
                                                                          "before", "wanted")
    in_cut = F.col("bin") == F.col("cut_bin")
    inside = Window.partitionBy("source", "bin").orderBy("rank", "size", "doc_id")
    cut = (
        placed.filter(in_cut)
        .withColumn("reached", F.col("before") + F.sum("size").over(inside))
        # The document that crosses the target is taken if that ends nearer to it.
        .withColumn("extra", (F.col("reached") - F.col("size") / 2 <= F.col("wanted")).cast("int"))
        .drop("reached")
    )
    rest = placed.filter(~F.coalesce(in_cut, F.lit(False))).withColumn(
        "extra", F.coalesce(F.col("bin") < F.coalesce("cut_bin", F.lit(BINS + 1)), F.lit(False))
        .cast("int"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0)
    return cut.union(rest).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
        copies.cast("int").alias("copies"), *carry)


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it; all columns stay."""
    # Ids may be null or repeated, so rows are numbered; written, they keep their numbers.
    rows = write_and_read(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    taken = mix_sources(rows, carry=("_row",)).filter("copies > 0").select(
        "_row", F.col("copies").alias("_copies"))
    many = rows.join(taken, "_row")
    return many.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(
        docs.columns)
