"""Ordered scans per key that do not sort a whole key in one task.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, which breaks down when one node or user holds a large share of the rows.
These helpers cut each key's timeline into coarse buckets (a time bucket or an
id range): rows are ordered only within ``(key, bucket)``, and a small summary
table with one row per ``(key, bucket)`` carries values across bucket
boundaries. The result is exact.

The rows are shuffled once, into ``(key, bucket)`` partitions, and the
windowed rows are checkpointed to the shared checkpoint folder. A checkpoint
keeps its partitioning, so the per-bucket summary is aggregated from it and
joined back to it without moving the rows again (only the small summary is
shuffled), and the lineage is cut at that point. Keys are carried as a null
flag plus a non-null value so that null keys form one group and plain
equi-joins apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from pulsewire.functions.times import bucket_index, duration_us
from pulsewire.sources.store import materialize

_B = "_bucket"


def time_bucket(ts: str, size: str) -> Column:
    """Index of the epoch-aligned time bucket of length ``size`` holding ``ts``."""
    return bucket_index(F.unix_micros(F.col(ts)), duration_us(size))


def _keyed(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """Add internal key columns (null flag and non-null value per key) and the bucket."""
    cols, names = [F.col(c) for c in df.columns], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, StringType):
            filler = F.lit("")
        elif isinstance(dtype, NumericType):
            filler = F.lit(0).cast(dtype)
        else:
            raise TypeError(f"ordered scans need string or numeric keys, got {dtype} for {k}")
        cols += [F.col(k).isNull().alias(f"_kn{i}"), F.coalesce(F.col(k), filler).alias(f"_kv{i}")]
        names += [f"_kn{i}", f"_kv{i}"]
    return df.select(*cols, bucket.alias(_B)), names


def _across(kcols: Sequence[str]) -> Window:
    """Buckets of one key in order (the summary has one row per key and bucket)."""
    return (Window.partitionBy(*kcols) if kcols else Window).orderBy(_B)


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    carry: Sequence[str] = (),
    prev: str | None = "prev",
    next_: str | None = "next",
) -> DataFrame:
    """Add the previous and next value of ``order`` within each key.

    Rows must be distinct on ``(keys, order)``. ``bucket`` must not decrease
    along ``order``. ``carry`` columns of the previous row are added as
    ``prev_<name>``. Null keys form one group of their own.
    """
    b, kcols = _keyed(df, keys, bucket)
    within = Window.partitionBy(*kcols, _B).orderBy(order)
    extra = []
    if prev:
        extra.append(F.lag(order).over(within).alias("_lp"))
        extra += [F.lag(c).over(within).alias(f"_lp_{c}") for c in carry]
    if next_:
        extra.append(F.lead(order).over(within).alias("_ln"))
    local = materialize(b.select("*", *extra))

    aggs = [F.min(order).alias("_bmin"), F.max(order).alias("_bmax")]
    aggs += [F.max_by(c, order).alias(f"_blast_{c}") for c in carry]
    summary = local.groupBy(*kcols, _B).agg(*aggs)
    scols = [*kcols, _B]
    if prev:
        scols.append(F.lag("_bmax").over(_across(kcols)).alias("_cp"))
        scols += [F.lag(f"_blast_{c}").over(_across(kcols)).alias(f"_cp_{c}") for c in carry]
    if next_:
        scols.append(F.lead("_bmin").over(_across(kcols)).alias("_cn"))
    joined = local.join(summary.select(*scols), [*kcols, _B], "left")

    out = []
    if prev:
        first = F.col("_lp").isNull()
        out.append(F.coalesce(F.col("_lp"), F.col("_cp")).alias(prev))
        out += [F.when(first, F.col(f"_cp_{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}") for c in carry]
    if next_:
        out.append(F.coalesce(F.col("_ln"), F.col("_cn")).alias(next_))
    return joined.select(*df.columns, *out)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    bucket: Column,
    out: str,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows up to this one in ``order``.

    Rows tied on ``order`` see each other (a range frame); with ``exclusive``
    the row itself is left out (rows strictly before it, for a unique order).
    ``bucket`` must not decrease along ``order``; ``keys`` may be empty for one
    global order, in which case only the per-bucket summary is ordered as a
    whole.
    """
    b, kcols = _keyed(df, keys, bucket)
    within = Window.partitionBy(*kcols, _B).orderBy(order)
    if exclusive:
        within = within.rowsBetween(Window.unboundedPreceding, -1)
    else:
        within = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = materialize(b.withColumn("_local", F.max(value).over(within)))
    summary = local.groupBy(*kcols, _B).agg(F.max(value).alias("_bmax"))
    before = _across(kcols).rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(*kcols, _B, F.max("_bmax").over(before).alias("_carry"))
    joined = local.join(edges, [*kcols, _B], "left")
    return joined.select(*df.columns, F.greatest(F.col("_local"), F.col("_carry")).alias(out))


def row_index(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, out: str = "idx") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its key's ``order``.

    Positions are the rows of earlier buckets (a running sum over the small
    per-bucket summary) plus the row number within the bucket.
    """
    b, kcols = _keyed(df, keys, bucket)
    within = Window.partitionBy(*kcols, _B).orderBy(order)
    local = materialize(b.withColumn("_rn", F.row_number().over(within) - 1))
    summary = local.groupBy(*kcols, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = _across(kcols).rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(*kcols, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = local.join(edges, [*kcols, _B], "left")
    return joined.select(*df.columns, (F.col("_before") + F.col("_rn")).cast("bigint").alias(out))


def sessionize(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, gap_us: int, out: str) -> DataFrame:
    """Add ``out``: the start of the session each row belongs to, per key.

    A session continues while each row follows the previous one by less than
    ``gap_us`` microseconds (``order`` is a timestamp); a pause of ``gap_us``
    or more starts a new one. Rows tied on ``order`` share a session. Both
    steps (finding starts, then the latest start at or before each row) run
    on the same checkpointed ``(key, bucket)`` partitions.
    """
    b, kcols = _keyed(df, keys, bucket)
    rows = Window.partitionBy(*kcols, _B).orderBy(order)
    local = materialize(b.select("*", F.lag(order).over(rows).alias("_lp")))
    last = local.groupBy(*kcols, _B).agg(F.max(order).alias("_bmax"))
    edges = last.select(*kcols, _B, F.lag("_bmax").over(_across(kcols)).alias("_cp"))
    prev = F.coalesce(F.col("_lp"), F.col("_cp"))
    starts = local.join(edges, [*kcols, _B], "left").withColumn(
        "_start",
        F.when(prev.isNull() | (F.unix_micros(order) - F.unix_micros(prev) >= gap_us), F.col(order)),
    )
    upto = rows.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local2 = starts.withColumn("_local", F.max("_start").over(upto))
    latest = starts.groupBy(*kcols, _B).agg(F.max("_start").alias("_bstart"))
    before = _across(kcols).rowsBetween(Window.unboundedPreceding, -1)
    edges2 = latest.select(*kcols, _B, F.max("_bstart").over(before).alias("_carry"))
    joined = local2.join(edges2, [*kcols, _B], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_local"), F.col("_carry")).alias(out))
