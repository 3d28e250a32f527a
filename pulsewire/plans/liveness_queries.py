"""Queries over heartbeats: routing, failures, outages, uptime and node reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import prepare_session
from pulsewire.functions.times import bucket_index, duration_us, floor_time, utc_date
from pulsewire.operators import liveness as V
from pulsewire.operators import logs as L
from pulsewire.operators.ordered import time_bucket
from pulsewire.sources import tables as T

DEFAULT_TIMEOUT = "9 seconds"


def _hb(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    prepare_session(spark)
    return T.heartbeat_msgs(spark, base_dir, *columns)


def _time(as_of: dt.datetime | str | None) -> Column | None:
    """A cut-off given as a UTC time or its text; None is the latest arrival."""
    return None if as_of is None else F.lit(as_of).cast("timestamp")


def _alerts(spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT, as_of: dt.datetime | str | None = None) -> DataFrame:
    return V.node_failures(_hb(spark, base_dir, "node_id", "received_at"), timeout, _time(as_of))


def heartbeat_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every heartbeat with its collector's topic."""
    return V.heartbeat_route(_hb(spark, base_dir))


def node_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each node's latest arrival and distinct arrival count."""
    return V.node_last_seen(_hb(spark, base_dir, "node_id", "received_at"))


def node_failures(
    spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Every outage up to ``as_of``, by default the latest arrival."""
    return _alerts(spark, base_dir, timeout, as_of).drop("rejoined_at")


def node_zone_outages(spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT) -> DataFrame:
    """Per registry zone and hour, outages beside the zone's active nodes."""
    registry = T.node_registry(spark, base_dir, "node_id", "zone")
    return V.zone_outages(_hb(spark, base_dir, "node_id", "received_at"), registry, timeout)


def live_nodes(
    spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Nodes live at ``as_of``, by default the latest arrival, with microseconds of silence."""
    return V.live_nodes(_hb(spark, base_dir, "node_id", "received_at"), timeout, _time(as_of))


def node_outages(spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT) -> DataFrame:
    """Each outage with when the node came back and how long it was silent."""
    alerts = _alerts(spark, base_dir, timeout)
    silent = F.unix_micros("rejoined_at") - F.unix_micros("last_seen")
    return alerts.select("node_id", "last_seen", "failed_at", "rejoined_at", silent.alias("silent_us"))


def node_uptime_daily(spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT) -> DataFrame:
    """Microseconds each node counted as up per UTC day."""
    return V.uptime_daily(_hb(spark, base_dir, "node_id", "received_at"), timeout)


def heartbeat_gap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node statistics of gaps between distinct arrivals."""
    return V.gap_stats(_hb(spark, base_dir, "node_id", "received_at"))


def flapping_nodes(spark: SparkSession, base_dir: str, threshold: int = 3) -> DataFrame:
    """Nodes with at least ``threshold`` failures declared within one UTC hour."""
    alerts = _alerts(spark, base_dir).where(F.col("node_id").isNotNull())
    return (
        alerts.groupBy("node_id", floor_time("failed_at", "1 hour").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("failure_count"))
        .where(F.col("failure_count") >= threshold)
    )


def node_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals whose start-time text changed from the node's previous arrival."""
    return V.restarts(_hb(spark, base_dir, "node_id", "received_at", "timestamp"))


def unregistered_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node ids seen in heartbeats or logs but absent from the registry."""
    prepare_session(spark)
    beats = (
        T.heartbeat_msgs(spark, base_dir, "node_id")
        .where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("beat_rows"))
    )
    logs = (
        T.log_msgs(spark, base_dir, "node_id", "log_id")
        .where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.count_distinct("log_id").alias("log_records"))
    )
    registry = T.node_registry(spark, base_dir, "node_id")
    seen = beats.join(logs, "node_id", "full").join(registry, "node_id", "left_anti")
    return seen.select(
        "node_id",
        F.coalesce("beat_rows", F.lit(0)).alias("beat_rows"),
        F.coalesce("log_records", F.lit(0)).alias("log_records"),
    )


def silent_registered_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered nodes that never sent a heartbeat."""
    prepare_session(spark)
    registry = T.node_registry(spark, base_dir, "node_id", "service_name", "registered_at", "retired_at")
    beats = T.heartbeat_msgs(spark, base_dir, "node_id").where(F.col("node_id").isNotNull())
    return registry.join(beats, "node_id", "left_anti")


def failures_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily failures and failing nodes per service."""
    alerts = _alerts(spark, base_dir).where(F.col("node_id").isNotNull())
    registry = T.node_registry(spark, base_dir, "node_id", "service_name")
    joined = alerts.join(registry, "node_id", "left")
    return joined.groupBy(utc_date("failed_at").alias("day"), "service_name").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("node_id").alias("nodes")
    )


def live_node_timeline(spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT) -> DataFrame:
    """Live nodes per minute and service."""
    hb = _hb(spark, base_dir, "node_id", "received_at")
    last = V.latest_arrival(hb.where("node_id is not null"))
    live = V.live_per_minute(hb, timeout).where(F.col("minute") <= last)
    registry = T.node_registry(spark, base_dir, "node_id", "service_name")
    return (
        live.join(registry, "node_id", "left")
        .groupBy("minute", "service_name")
        .agg(F.count(F.lit(1)).alias("live_count"))
    )


def errors_before_failure(spark: SparkSession, base_dir: str, lookback: str = "60 seconds") -> DataFrame:
    """ERROR logs of the failing node in the ``lookback`` before each failure.

    Both sides are keyed by node and minute bucket, so a hot node's alerts meet
    only the errors of nearby minutes, never all of its errors.
    """
    alerts = _alerts(spark, base_dir).where(F.col("node_id").isNotNull()).select("node_id", "failed_at")
    back = duration_us(lookback)
    minute = duration_us("1 minute")
    lo = F.unix_micros("failed_at") - back
    hi = F.unix_micros("failed_at")
    spans = alerts.select(
        "node_id",
        "failed_at",
        F.explode(F.sequence(bucket_index(lo, minute), bucket_index(hi, minute))).alias("_m"),
    )
    # Copies are identical, so records are selected before copies are compared.
    records = T.log_msgs(spark, base_dir, "log_id", "node_id", "log_level", "message", "timestamp")
    errors = (
        L.with_event_time(L.dedup(records.where((F.col("log_level") == "ERROR") & F.col("node_id").isNotNull())))
        .where(F.col("event_time").isNotNull())
        .select("node_id", "log_id", "event_time", "message", time_bucket("event_time", "1 minute").alias("_m"))
    )
    joined = spans.join(errors, ["node_id", "_m"]).where(
        (F.unix_micros("event_time") >= F.unix_micros("failed_at") - back) & (F.col("event_time") <= F.col("failed_at"))
    )
    return joined.select("node_id", "failed_at", "log_id", "event_time", "message")


def adaptive_failure_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeat gaps far outside the node's own recent gap history (z-score above 5)."""
    return V.abnormal_gaps(_hb(spark, base_dir, "node_id", "received_at"))


ADAPTIVE_FAILURE_DETECTION_SQL = """
WITH arr AS (SELECT DISTINCT node_id, received_at::TIMESTAMP AS t FROM heartbeat_msgs WHERE node_id IS NOT NULL),
g AS (
  SELECT node_id, lag(t) OVER (PARTITION BY node_id ORDER BY t) AS last_seen, t AS next_seen,
         (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY node_id ORDER BY t))) / 1e6 AS gap_s
  FROM arr
), w AS (
  SELECT *, avg(gap_s) OVER h AS m, stddev_pop(gap_s) OVER h AS s, count(gap_s) OVER h AS k
  FROM g WHERE gap_s IS NOT NULL
  WINDOW h AS (PARTITION BY node_id ORDER BY next_seen ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT node_id, last_seen, next_seen, gap_s, (gap_s - m) / greatest(s, 0.1) AS z
FROM w WHERE k = 10 AND (gap_s - m) / greatest(s, 0.1) > 5
"""


def node_health_report(spark: SparkSession, base_dir: str, timeout: str = DEFAULT_TIMEOUT) -> DataFrame:
    """One line per node: service, heartbeats, outages, last contact, logs and errors."""
    hb = _hb(spark, base_dir, "node_id", "received_at").where(F.col("node_id").isNotNull())
    beats = hb.groupBy("node_id").agg(
        F.count_distinct("received_at").alias("beats"), F.max("received_at").alias("last_seen")
    )
    outages = (
        V.node_failures(_hb(spark, base_dir, "node_id", "received_at"), timeout)
        .where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("outages"))
    )
    logs = (
        T.log_msgs(spark, base_dir, "node_id", "log_id", "log_level")
        .where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(
            F.count_distinct("log_id").alias("logs"),
            F.count_distinct(F.when(F.col("log_level") == "ERROR", F.col("log_id"))).alias("errors"),
        )
    )
    registry = T.node_registry(spark, base_dir, "node_id", "service_name")
    nodes = (
        registry.select("node_id")
        .union(beats.select("node_id"))
        .union(logs.select("node_id"))
        .distinct()
    )
    report = (
        nodes.join(registry, "node_id", "left")
        .join(beats, "node_id", "left")
        .join(outages, "node_id", "left")
        .join(logs, "node_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return report.select(
        "node_id",
        "service_name",
        F.coalesce("beats", zero).alias("beats"),
        F.coalesce("outages", zero).alias("outages"),
        "last_seen",
        F.coalesce("logs", zero).alias("logs"),
        F.coalesce("errors", zero).alias("errors"),
    )


# Reference SQL (DuckDB). Distinct arrivals up to the latest one, with the next arrival.
ARRIVALS_CTE_SQL = """
WITH cut AS (SELECT max(received_at)::TIMESTAMP AS as_of FROM heartbeat_msgs),
arr AS (SELECT DISTINCT node_id, received_at::TIMESTAMP AS received_at FROM heartbeat_msgs WHERE received_at IS NOT NULL),
gaps AS (
  SELECT node_id, received_at,
         lag(received_at) OVER (PARTITION BY node_id ORDER BY received_at) AS prv,
         lead(received_at) OVER (PARTITION BY node_id ORDER BY received_at) AS nxt
  FROM arr
)
"""

# Every outage as CTE `alerts` (timeout 9 s, cut-off at the latest arrival).
ALERTS_CTE_SQL = ARRIVALS_CTE_SQL + """
, alerts AS (
  SELECT node_id, received_at AS last_seen, received_at + INTERVAL 9 SECOND AS failed_at, nxt AS rejoined_at
  FROM gaps, cut WHERE epoch_us(coalesce(nxt, as_of)) - epoch_us(received_at) > 9000000
)
"""

NODE_FAILURES_SQL = ALERTS_CTE_SQL + """
SELECT node_id, last_seen, failed_at FROM alerts
"""

NODE_ZONE_OUTAGES_SQL = ALERTS_CTE_SQL + """
, failed AS (
  SELECT zone, date_trunc('hour', failed_at) AS hour_start, count(*) AS outages, count(DISTINCT node_id) AS failed_nodes
  FROM alerts JOIN node_registry USING (node_id) GROUP BY ALL
)
SELECT f.*, (
  SELECT count(DISTINCT h.node_id) FROM heartbeat_msgs h JOIN node_registry r USING (node_id)
  WHERE r.zone = f.zone AND h.received_at >= f.hour_start - INTERVAL 9 SECOND AND h.received_at < f.hour_start + INTERVAL 1 HOUR
) AS active_nodes
FROM failed f
"""

NODE_OUTAGES_SQL = ALERTS_CTE_SQL + """
SELECT node_id, last_seen, failed_at, rejoined_at, epoch_us(rejoined_at) - epoch_us(last_seen) AS silent_us
FROM alerts
"""

NODE_LAST_SEEN_SQL = """
SELECT node_id, max(received_at) AS last_seen, count(DISTINCT received_at) AS beat_count
FROM heartbeat_msgs GROUP BY node_id
"""

LIVE_NODES_SQL = ARRIVALS_CTE_SQL + """
SELECT node_id, max(received_at) AS last_seen, epoch_us(any_value(as_of)) - epoch_us(max(received_at)) AS silent_us
FROM arr, cut GROUP BY node_id HAVING epoch_us(any_value(as_of)) - epoch_us(max(received_at)) <= 9000000
"""

NODE_UPTIME_DAILY_SQL = ARRIVALS_CTE_SQL + """
, spans AS (
  SELECT node_id, received_at AS s,
         least(coalesce(nxt, as_of), received_at + INTERVAL 9 SECOND, as_of) AS e
  FROM gaps, cut WHERE node_id IS NOT NULL
), days AS (
  SELECT node_id, s, e, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d
  FROM spans WHERE e > s
)
SELECT node_id, d::DATE AS day,
       sum(least(epoch_us(e), epoch_us(d) + 86400000000) - greatest(epoch_us(s), epoch_us(d)))::BIGINT AS up_us
FROM days GROUP BY ALL HAVING up_us > 0
"""

HEARTBEAT_GAP_STATS_SQL = ARRIVALS_CTE_SQL + """
, g AS (SELECT node_id, epoch_us(received_at) - epoch_us(prv) AS gap FROM gaps WHERE node_id IS NOT NULL),
ranked AS (
  SELECT node_id, gap, row_number() OVER (PARTITION BY node_id ORDER BY gap) AS rn,
         count(gap) OVER (PARTITION BY node_id) AS n
  FROM g WHERE gap IS NOT NULL
)
SELECT g.node_id, count(*) AS beats, avg(g.gap) / 1e6 AS mean_gap_s, max(g.gap) / 1e6 AS max_gap_s,
       (SELECT r.gap FROM ranked r WHERE r.node_id = g.node_id AND r.rn = (95 * r.n + 99) // 100) / 1e6 AS p95_gap_s,
       count(*) FILTER (WHERE g.gap > 9000000) AS long_gaps
FROM g GROUP BY g.node_id HAVING count(g.gap) >= 1
"""

FLAPPING_NODES_SQL = ALERTS_CTE_SQL + """
SELECT node_id, time_bucket(INTERVAL 1 HOUR, failed_at) AS hour_start, count(*) AS failure_count
FROM alerts WHERE node_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""

LIVE_NODE_TIMELINE_SQL = ARRIVALS_CTE_SQL + """
, bounds AS (SELECT min(received_at) AS lo, max(received_at) AS hi FROM arr),
minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', lo + INTERVAL 59999999 MICROSECOND), date_trunc('minute', hi), INTERVAL 1 MINUTE)) AS minute
  FROM bounds
), live AS (
  SELECT DISTINCT m.minute, a.node_id FROM minutes m JOIN arr a
    ON a.received_at BETWEEN m.minute - INTERVAL 9 SECOND AND m.minute
  WHERE a.node_id IS NOT NULL
)
SELECT l.minute, r.service_name, count(*) AS live_count
FROM live l LEFT JOIN node_registry r USING (node_id) GROUP BY ALL
"""

NODE_RESTARTS_SQL = """
WITH b AS (
  SELECT node_id, received_at::TIMESTAMP AS received_at, min(timestamp) AS t
  FROM heartbeat_msgs WHERE node_id IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL
), s AS (SELECT *, lag(t) OVER (PARTITION BY node_id ORDER BY received_at) AS pt,
                   row_number() OVER (PARTITION BY node_id ORDER BY received_at) AS rn FROM b)
SELECT node_id, received_at AS restarted_at, pt AS old_start, t AS new_start
FROM s WHERE rn > 1 AND t IS DISTINCT FROM pt
"""

UNREGISTERED_NODES_SQL = """
WITH ids AS (
  SELECT node_id FROM heartbeat_msgs WHERE node_id IS NOT NULL
  UNION SELECT node_id FROM log_msgs WHERE node_id IS NOT NULL
)
SELECT i.node_id,
       (SELECT count(*) FROM heartbeat_msgs h WHERE h.node_id = i.node_id) AS beat_rows,
       (SELECT count(DISTINCT log_id) FROM log_msgs l WHERE l.node_id = i.node_id) AS log_records
FROM ids i WHERE i.node_id NOT IN (SELECT node_id FROM node_registry)
"""

SILENT_REGISTERED_NODES_SQL = """
SELECT node_id, service_name, registered_at, retired_at FROM node_registry
WHERE node_id NOT IN (SELECT node_id FROM heartbeat_msgs WHERE node_id IS NOT NULL)
"""

FAILURES_BY_SERVICE_SQL = ALERTS_CTE_SQL + """
SELECT a.failed_at::DATE AS day, r.service_name, count(*) AS failures, count(DISTINCT a.node_id) AS nodes
FROM alerts a LEFT JOIN node_registry r USING (node_id) WHERE a.node_id IS NOT NULL GROUP BY ALL
"""

HEARTBEAT_ROUTE_SQL = """
SELECT origin || 'Heartbeat' AS topic, node_id, origin, message_type, status, timestamp, received_at FROM heartbeat_msgs
"""

ERRORS_BEFORE_FAILURE_SQL = ALERTS_CTE_SQL + """
, errors AS (
  SELECT log_id, node_id, message,
         CASE WHEN timestamp IS NULL OR isnan(timestamp) OR isinf(timestamp) OR timestamp < 0
                   OR timestamp >= 253402300800 THEN NULL
              ELSE make_timestamp(round(timestamp * 1000000)::BIGINT) END AS event_time
  FROM log_msgs WHERE log_level = 'ERROR'
  QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY log_id) = 1
)
SELECT a.node_id, a.failed_at, e.log_id, e.event_time, e.message
FROM alerts a JOIN errors e ON e.node_id = a.node_id
 AND e.event_time BETWEEN a.failed_at - INTERVAL 60 SECOND AND a.failed_at
WHERE a.node_id IS NOT NULL
"""

NODE_HEALTH_REPORT_SQL = ALERTS_CTE_SQL + """
, ids AS (
  SELECT node_id FROM node_registry UNION SELECT node_id FROM heartbeat_msgs WHERE node_id IS NOT NULL
  UNION SELECT node_id FROM log_msgs WHERE node_id IS NOT NULL
), b AS (SELECT node_id, count(DISTINCT received_at) AS beats, max(received_at) AS last_seen FROM heartbeat_msgs GROUP BY 1),
o AS (SELECT node_id, count(*) AS outages FROM alerts GROUP BY 1),
l AS (
  SELECT node_id, count(DISTINCT log_id) AS logs, count(DISTINCT log_id) FILTER (WHERE log_level = 'ERROR') AS errors
  FROM log_msgs GROUP BY 1
)
SELECT i.node_id, r.service_name, coalesce(b.beats, 0) AS beats, coalesce(o.outages, 0) AS outages, b.last_seen,
       coalesce(l.logs, 0) AS logs, coalesce(l.errors, 0) AS errors
FROM ids i LEFT JOIN node_registry r USING (node_id) LEFT JOIN b USING (node_id) LEFT JOIN o USING (node_id)
LEFT JOIN l USING (node_id)
"""
