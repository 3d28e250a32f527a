"""Node liveness from heartbeats: last contact, failures, outages and uptime.

Liveness is judged by arrival time (``received_at``); the heartbeat's status
and payload time are ignored. A node fails when its next arrival comes, or has
not come by the cut-off ``as_of``, strictly more than ``timeout`` after its
last one; the alert's ``failed_at`` is ``last_seen + timeout``. Null node ids
form one group of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.config import HEARTBEAT_TIMEOUT
from pulsewire.functions.times import duration_us, floor_time, micros_between, plus, utc_date
from pulsewire.operators.ordered import row_index, time_bucket, with_neighbors

# Heartbeats of one node are ordered in buckets of this length (see ordered.py).
SCAN_BUCKET = "1 hour"


def heartbeat_route(heartbeats: DataFrame) -> DataFrame:
    """Send each heartbeat unchanged to its collector's topic (``clientHeartbeat`` ...)."""
    return heartbeats.select(F.concat(F.col("origin"), F.lit("Heartbeat")).alias("topic"), *heartbeats.columns)


def latest_arrival(heartbeats: DataFrame) -> Column:
    """Scalar subquery: the greatest arrival time, the default cut-off."""
    return heartbeats.select(F.max("received_at")).scalar()


def node_last_seen(heartbeats: DataFrame) -> DataFrame:
    """Each node's latest arrival and its number of distinct arrival times."""
    return heartbeats.groupBy("node_id").agg(
        F.max("received_at").alias("last_seen"),
        F.count_distinct("received_at").alias("beat_count"),
    )


def arrivals(heartbeats: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Distinct ``(node_id, received_at)`` up to ``as_of``."""
    df = heartbeats.select("node_id", "received_at").where(F.col("received_at").isNotNull())
    if as_of is not None:
        df = df.where(F.col("received_at") <= as_of)
    return df.distinct()


def arrival_gaps(heartbeats: DataFrame, as_of: Column | None = None, bucket: str = SCAN_BUCKET) -> DataFrame:
    """Each distinct arrival with the node's previous and next arrival (null at the ends)."""
    return with_neighbors(
        arrivals(heartbeats, as_of), ["node_id"], "received_at", time_bucket("received_at", bucket)
    )


def node_failures(
    heartbeats: DataFrame,
    timeout: str = HEARTBEAT_TIMEOUT,
    as_of: Column | None = None,
    bucket: str = SCAN_BUCKET,
) -> DataFrame:
    """Every outage: ``node_id, last_seen, failed_at`` (plus ``rejoined_at``).

    A gap of exactly ``timeout`` is no failure. ``rejoined_at`` is the next
    arrival, null when none came by ``as_of``.
    """
    as_of = latest_arrival(heartbeats) if as_of is None else as_of
    gaps = arrival_gaps(heartbeats, as_of, bucket)
    until = F.coalesce(F.col("next"), as_of)
    return gaps.where(micros_between(until, "received_at") > duration_us(timeout)).select(
        "node_id",
        F.col("received_at").alias("last_seen"),
        plus("received_at", timeout).alias("failed_at"),
        F.col("next").alias("rejoined_at"),
    )


def zone_outages(heartbeats: DataFrame, registry: DataFrame, timeout: str = HEARTBEAT_TIMEOUT) -> DataFrame:
    """Per zone and hour with an outage: outages, failed nodes and active nodes of the zone.

    A node is active in an hour if it was heard from within ``timeout`` before its start or
    during it, so that every node that fails in an hour is active in it. Only registered nodes count.
    """
    hour = lambda ts: F.date_trunc("hour", ts)
    outages = node_failures(heartbeats, timeout).join(registry, "node_id").groupBy("zone", hour(F.col("failed_at")).alias("hour_start"))
    failed = outages.agg(F.count(F.lit(1)).alias("outages"), F.count_distinct("node_id").alias("failed_nodes"))
    at = F.array_distinct(F.array(hour(F.col("received_at")), hour(plus("received_at", timeout))))
    heard = heartbeats.select("node_id", F.explode(at).alias("hour_start")).distinct().join(registry, "node_id")
    active = heard.groupBy("zone", "hour_start").agg(F.count(F.lit(1)).alias("active_nodes"))
    return failed.join(active, ["zone", "hour_start"]).select("zone", "hour_start", "outages", "failed_nodes", "active_nodes")


def live_nodes(heartbeats: DataFrame, timeout: str = HEARTBEAT_TIMEOUT, as_of: Column | None = None) -> DataFrame:
    """Nodes heard from within ``timeout`` of ``as_of``, with microseconds of silence."""
    as_of = latest_arrival(heartbeats) if as_of is None else as_of
    last = (
        heartbeats.where(F.col("received_at") <= as_of)
        .groupBy("node_id")
        .agg(F.max("received_at").alias("last_seen"))
        .withColumn("silent_us", micros_between(as_of, "last_seen"))
    )
    return last.where(F.col("silent_us") <= duration_us(timeout))


def uptime_daily(
    heartbeats: DataFrame,
    timeout: str = HEARTBEAT_TIMEOUT,
    as_of: Column | None = None,
    bucket: str = SCAN_BUCKET,
) -> DataFrame:
    """Microseconds each node counted as up per UTC day.

    A node is up from each arrival until the earlier of its next arrival and
    ``arrival + timeout``, never past ``as_of``. These intervals are disjoint,
    so the union's length is their sum; an interval crossing midnight is split.
    """
    as_of = latest_arrival(heartbeats) if as_of is None else as_of
    known = heartbeats.where(F.col("node_id").isNotNull())
    gaps = arrival_gaps(known, as_of, bucket)
    end = F.least(F.coalesce(F.col("next"), as_of), plus("received_at", timeout), as_of)
    spans = gaps.select("node_id", F.col("received_at").alias("s"), end.alias("e")).where(F.col("e") > F.col("s"))
    last_us = F.unix_micros("e") - 1
    per_day = spans.select(
        "node_id",
        "s",
        "e",
        F.explode(F.sequence(utc_date("s"), utc_date(F.timestamp_micros(last_us)))).alias("day"),
    )
    day_us = F.unix_date("day").cast("bigint") * duration_us("1 day")
    piece = F.least(F.unix_micros("e"), day_us + duration_us("1 day")) - F.greatest(F.unix_micros("s"), day_us)
    return (
        per_day.groupBy("node_id", "day")
        .agg(F.sum(piece).alias("up_us"))
        .where(F.col("up_us") > 0)
    )


def gap_stats(heartbeats: DataFrame, long_gap: str = HEARTBEAT_TIMEOUT, bucket: str = SCAN_BUCKET) -> DataFrame:
    """Per node: distinct arrivals and mean, max, 95th percentile and long gaps in seconds."""
    known = heartbeats.where(F.col("node_id").isNotNull())
    gaps = with_neighbors(
        arrivals(known), ["node_id"], "received_at", time_bucket("received_at", bucket), next_=None
    ).withColumn("gap_us", micros_between("received_at", "prev"))
    stats = gaps.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("beats"),
        F.count("gap_us").alias("n_gaps"),
        (F.avg("gap_us") / 1e6).alias("mean_gap_s"),
        (F.max("gap_us") / 1e6).alias("max_gap_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY gap_us)").alias("p95_us"),
        F.count_if(F.col("gap_us") > duration_us(long_gap)).alias("long_gaps"),
    )
    return stats.where(F.col("n_gaps") >= 1).select(
        "node_id", "beats", "mean_gap_s", "max_gap_s", (F.col("p95_us") / 1e6).alias("p95_gap_s"), "long_gaps"
    )


def restarts(heartbeats: DataFrame, bucket: str = SCAN_BUCKET) -> DataFrame:
    """Arrivals whose payload start-time text differs from the node's previous arrival."""
    rows = (
        heartbeats.where(F.col("node_id").isNotNull() & F.col("received_at").isNotNull())
        .groupBy("node_id", "received_at")
        .agg(F.min("timestamp").alias("start_text"))
    )
    seq = with_neighbors(
        rows, ["node_id"], "received_at", time_bucket("received_at", bucket), carry=["start_text"], next_=None
    )
    changed = seq.where(F.col("prev").isNotNull() & ~F.col("start_text").eqNullSafe(F.col("prev_start_text")))
    return changed.select(
        "node_id",
        F.col("received_at").alias("restarted_at"),
        F.col("prev_start_text").alias("old_start"),
        F.col("start_text").alias("new_start"),
    )


def live_per_minute(heartbeats: DataFrame, timeout: str = HEARTBEAT_TIMEOUT) -> DataFrame:
    """Distinct ``(minute, node_id)`` where the node had an arrival in ``[minute - timeout, minute]``.

    Each arrival makes its node live at the minute boundaries in
    ``[arrival, arrival + timeout]``, a short run of minutes.
    """
    first_us = F.unix_micros(floor_time("received_at", "1 minute"))
    minute = duration_us("1 minute")
    start = F.when(F.unix_micros("received_at") == first_us, first_us).otherwise(first_us + minute)
    end_us = F.unix_micros("received_at") + duration_us(timeout)
    stop = end_us - F.pmod(end_us, F.lit(minute))
    return (
        heartbeats.where(F.col("node_id").isNotNull() & F.col("received_at").isNotNull())
        .select("node_id", F.explode(F.when(start <= stop, F.sequence(start, stop, F.lit(minute)))).alias("m_us"))
        .select(F.timestamp_micros("m_us").alias("minute"), "node_id")
        .distinct()
    )


def abnormal_gaps(
    heartbeats: DataFrame,
    history: int = 10,
    min_std_s: float = 0.1,
    threshold: float = 5.0,
    bucket: str = SCAN_BUCKET,
) -> DataFrame:
    """Gaps that are abnormal for the node itself: z-score above ``threshold``.

    Each gap with at least ``history`` earlier gaps is compared with the mean
    and population standard deviation (at least ``min_std_s``) of the
    ``history`` gaps just before it. Gaps are numbered per node; every gap is
    copied to the ``history`` positions after it and an equi-join on (node,
    position) gathers each gap's predecessors, so no node is sorted in one task.
    """
    known = heartbeats.where(F.col("node_id").isNotNull())
    seq = with_neighbors(arrivals(known), ["node_id"], "received_at", time_bucket("received_at", bucket), next_=None)
    gaps = seq.where(F.col("prev").isNotNull()).select(
        "node_id",
        F.col("prev").alias("last_seen"),
        F.col("received_at").alias("next_seen"),
        (micros_between("received_at", "prev") / 1e6).alias("gap_s"),
    )
    numbered = row_index(gaps, ["node_id"], "next_seen", time_bucket("next_seen", bucket))
    earlier = numbered.select(
        "node_id",
        F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + history)).alias("idx"),
        F.col("gap_s").alias("g"),
    )
    stats = earlier.groupBy("node_id", "idx").agg(
        F.count(F.lit(1)).alias("k"), F.avg("g").alias("m"), F.stddev_pop("g").alias("s")
    )
    scored = numbered.join(stats.where(F.col("k") == history), ["node_id", "idx"]).withColumn(
        "z", (F.col("gap_s") - F.col("m")) / F.greatest(F.col("s"), F.lit(min_std_s))
    )
    return scored.where(F.col("z") > threshold).select("node_id", "last_seen", "next_seen", "gap_s", "z")
