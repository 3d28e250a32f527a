"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of all words. A source whose share exceeds its size is
read in complete epochs first; the rest of its share is drawn by exponential
keys, ``-ln(u) / weight``: in ascending key order, documents are taken until
the words are used up. A key's rank is never needed for all rows. Keys fall into
65,536 ranges; sums per range show which single range of each source holds the
cut, and only that range is sorted. The outcome is one cut for each source, with
which every document is decided where it lies; no text is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.llm.linking import if_small
from pulsewire.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight from 1 to 4: highest where words have the length usual in prose (about 6 characters with the gap)."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.coalesce(F.lit(4.0) - F.least(F.lit(3.0), F.abs(mean - 6.5)), F.lit(1.0))


def source_targets(sizes: DataFrame, cycle: int = 3, most_epochs: int = 3) -> DataFrame:
    """Target words of each source from its ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, ... ``cycle``, repeating.
    Targets share the sum of all sizes by weight, but none exceeds ``most_epochs``
    times its source; the excess is shared again by weight. With sources in order
    of the share at which they are full, those that are full come first, which one pass shows.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = sizes.withColumn("share", rank % cycle + 1).withColumn("limit", F.col("source_size") * most_epochs)
    fill = Window.orderBy(F.col("limit") / F.col("share"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rows = limits.select(
        "*",
        F.coalesce(F.sum("limit").over(before), F.lit(0)).alias("full_words"),
        (F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0))).alias("shares_left"),
        F.sum("source_size").over(everything).alias("words"),
    )
    full = F.col("full_words") + F.col("limit") / F.col("share") * F.col("shares_left") <= F.col("words")
    left = F.col("words") - F.sum(F.when(full, F.col("limit")).otherwise(0)).over(everything)
    shares = F.sum(F.when(~full, F.col("share"))).over(everything)
    target = F.when(full, F.col("limit").cast("double")).otherwise(left * F.col("share") / shares)
    return rows.select("source", "source_size", target.alias("target"))


def source_cuts(drawn: DataFrame, cycle: int, most_epochs: int) -> DataFrame:
    """What the mix takes of each source: one row for each ``source`` of ``drawn`` (source, size, key).

    Every document is taken ``epochs`` times, those with a key below ``cut_key`` once more.
    The ``tied`` rows at that key share ``room`` words; the key is null if nothing is drawn.
    """
    measured = materialize(drawn.withColumn("range", F.least(((1 - F.exp(-F.col("key"))) * RANGES).cast("int"), F.lit(RANGES - 1))))
    ranges = materialize(measured.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), cycle, most_epochs)
    epochs = F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0)).cast("bigint")
    plan = materialize(targets.withColumn("epochs", epochs).withColumn("budget", F.round("target").cast("bigint") - F.col("epochs") * F.col("source_size")))

    def reached(rows: DataFrame, by: str, limits: DataFrame) -> DataFrame:
        """The row of each source at which the running sum of words passes its budget, with what is left of that."""
        before = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        running = rows.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        limits = limits.select(F.col("source").alias("of"), "budget")
        passed = running.join(limits, F.col("source").eqNullSafe(F.col("of")))
        passed = passed.where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
        return passed.withColumn("budget", F.col("budget") - F.col("before")).drop("before", "of")

    cuts = materialize(reached(ranges, "range", plan).select("source", "range", "budget"))
    within = cuts.select(F.col("source").alias("of"), F.col("range").alias("cut_range"))
    # Rows that tie are summed first, so copies of one row never fill a task.
    near = measured.join(if_small(within), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
    keys = near.groupBy("source", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("tied"))
    last = reached(keys, "key", cuts).select(F.col("source").alias("of"), F.col("key").alias("cut_key"), F.col("budget").alias("room"), "tied")
    return materialize(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "budget"))


def mix(docs: DataFrame, weight: Column | None = None, seed: int = 17, cycle: int = 3, most_epochs: int = 3) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` has doc_id, text and source. ``weight`` is a quality weight of 1 or
    more over its columns (smaller and null count as 1; it must give a row the same value each time);
    the default judges word lengths. Returns ``document`` (a struct of all columns of ``docs``, whatever
    their names), size, source_size, target and taken. A source's taken words add
    up to its target, rounded: full epochs of every document, and then the drawn
    ones, of which the last may be taken in part. The draw depends on doc_id, text
    and ``seed`` alone, so reruns agree; rows that repeat both tie and are
    interchangeable. Null and empty texts have size 0 and are never taken.
    """
    uniform = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    given = F.lit(None).cast("double") if weight is None else F.coalesce(weight, F.lit(1.0))
    sized = docs.select(
        F.struct("*").alias("document"), "source", F.col("text").alias("text"), word_count(F.col("text")).alias("size"), uniform.alias("uniform"), given.alias("given")
    )
    quality = F.greatest(F.coalesce("given", prose_weight(F.col("text"), F.col("size"))), F.lit(1.0))
    drawn = sized.select("document", "source", "size", (-F.log("uniform") / quality).alias("key"))

    cuts = source_cuts(drawn.select("source", "size", "key"), cycle, most_epochs)
    several = not cuts.where("tied > 1").isEmpty()
    decided = drawn.join(if_small(cuts.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    at_cut = F.coalesce(F.col("key") == F.col("cut_key"), F.lit(False))
    columns = ["document", "size", "source_size", "target"]
    full = F.col("size") * (F.col("epochs") + F.coalesce((F.col("key") < F.col("cut_key")).cast("int"), F.lit(0)))
    if not several:
        return decided.select(*columns, (full + F.when(at_cut, F.col("room")).otherwise(0)).alias("taken"))
    # Tied rows are equal, so it does not matter which of them come first.
    order = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("room") - F.coalesce(F.sum("size").over(order), F.lit(0))
    split = decided.where(at_cut).select(*columns, (full + F.greatest(F.lit(0), F.least(F.col("size"), room))).alias("taken"))
    return decided.where(~at_cut).select(*columns, full.alias("taken")).union(split)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Texts stay whole: the one document of a source that is taken in part is there
    once more if at least half of it is taken. Null and empty texts have no words and are left out.
    """
    mixed = mix(docs, **options)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), times)).alias("_")).select("document.*")
