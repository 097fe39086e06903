"""Mixing sources to target weights by entropy balancing, in built-in functions only.

A mix drops or repeats documents so that each source gives a wanted number of
words. Of all ways to do so it takes the one closest to the corpus as it is:
document rates between 0 and ``most`` with the least relative entropy to 1 under
which each source's words meet its target. A document counts in that entropy
with the square root of its size, halfway between treating every document and
every word alike.

The dual of this convex problem has one multiplier ``t`` for each source and
tilts the rates exponentially: ``most / (1 + (most - 1) * exp(-t * x))``, where
``x`` is the root of a document's size relative to its source. Newton steps over
the whole corpus find all multipliers together; then rates become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlake.session import shared_dir

#: How far a source's expected words may be from its target when Newton stops.
TOLERANCE = 1e-7
#: Multipliers are looked for between minus and plus this.
WIDEST = 1e4
#: Documents of each source that gain or lose a copy after rounding.
CORRECTIONS = 3


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Add ``target`` to sources with ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the words of all. No target exceeds ``most`` times its source's size; what
    is over goes to the others by weight, until none is above. That is the
    level at which sources, filled in proportion to weight, hold all words.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    return (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
            .withColumn("cap", F.col("source_size") * most)
            .withColumn("level", (F.sum("source_size").over(everywhere)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest))
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(
                F.col("cap") / F.col("weight"), "level"))).over(everywhere)["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).cast("double"))
            .drop("weight", "cap", "level"))


def mix_sources(docs: DataFrame, weights: list[int], most: int = 3, seed: int = 0) -> DataFrame:
    """How many copies of each document a mix of the given source weights takes.

    ``docs`` needs an integer ``doc_id``, ``source`` and ``text``; other columns
    are ignored. Returns one row per input row: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (both of its source), ``rate``,
    ``copies`` (0 to ``most``) and ``taken`` (words, copies counted). Null texts
    have size 0 and null is a source like others. The same input gives the same
    copies again. Rows that repeat a ``doc_id`` are rounded alike.

    Sums are combined before any shuffle, so a source with a third of all
    documents costs no more than others. Tables with a row for each source are
    ordered in one task.
    """
    sized = _checkpoint(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    sources = _checkpoint(targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), weights, most)
        .withColumn("k", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    known = _checkpoint(sized.join(sources, sized.source.eqNullSafe(sources.source)).select(
        "doc_id", sized.source, "size", "source_size", "target", "k",
        F.sqrt(F.col("size") * F.col("n") / F.greatest("source_size", F.lit(1))).alias("x")))
    tilted = known.join(_multipliers(known, sources, most), "k").withColumn("rate", F.round(_rate(most), 9))
    chance = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    rounded = _checkpoint(tilted.drop("t", "x").withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))
    changes = _corrections(rounded, most)
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return rounded.join(changes, ["k", "doc_id"], "left").select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _rate(most: int) -> Column:
    """The tilted rate; without tilt it is 1."""
    return most / (1 + (most - 1) * F.exp(-F.col("t") * F.col("x")))


def _multipliers(known: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """``(k, t)``: Newton's method on the dual, for all sources at once.

    A source's expected words only rise with ``t``, so every step also narrows
    the range that holds the solution, and a step that leaves it is halved.
    """
    groups = _checkpoint(known.groupBy("k", "size", "x").count())
    state = sources.select("k", "target", "source_size", F.lit(0.0).alias("t"),
                           F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"))
    words = F.col("count") * F.col("size") * _rate(most)
    while True:
        sums = groups.join(state.select("k", "t"), "k").groupBy("k").agg(
            F.sum(words).alias("words"),
            F.sum(words * F.col("x") * (1 - _rate(most) / most)).alias("slope"))
        over = F.col("words") > F.col("target")
        state = _checkpoint(
            state.join(sums, "k")
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("t")))
            .withColumn("high", F.when(over, F.col("t")).otherwise(F.col("high")))
            .withColumn("off", F.abs(F.col("words") - F.col("target")) / F.greatest("target", F.lit(1.0)))
            .withColumn("step", F.col("t") - F.try_divide(F.col("words") - F.col("target"), F.col("slope")))
            .withColumn("t", F.when(F.col("off") <= TOLERANCE, F.col("t"))
                        .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .drop("words", "slope", "step"))
        open_ = (F.col("off") > TOLERANCE) & (F.col("high") - F.col("low") > 1e-9)
        if state.where(open_).isEmpty():
            return state.select("k", "t")
        state = state.drop("off")


def _corrections(rounded: DataFrame, most: int) -> DataFrame:
    """``(k, doc_id, change)``: rounding leaves each source some words off its
    target; the document whose size is closest to that gains or loses a copy."""
    missing = _checkpoint(rounded.groupBy("k").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")))
    changes = None
    for _ in range(CORRECTIONS):
        free = rounded if changes is None else rounded.join(changes, ["k", "doc_id"], "left_anti")
        fits = F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("missing") - F.col("size"))
        chosen = _checkpoint(free.join(missing, "k").where(fits & (left < F.abs("missing"))).groupBy("k").agg(
            F.min(F.struct(left.alias("left"), "doc_id", "size", "missing")).alias("c"))
            .select("k", "c.*", F.signum("missing").cast("int").alias("change")))
        missing = _checkpoint(missing.join(chosen.select("k", "change", "size"), "k", "left").select(
            "k", (F.col("missing") - F.coalesce(F.col("change") * F.col("size"), F.lit(0))).alias("missing")))
        new = chosen.select("k", "doc_id", "change")
        changes = new if changes is None else changes.union(new)
    return changes
