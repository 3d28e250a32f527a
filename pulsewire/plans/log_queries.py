"""Queries over service logs: routing, alerts, reports, search and the day store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import LOG_ROUTES, prepare_session
from pulsewire.functions.times import floor_time
from pulsewire.operators import logs as L
from pulsewire.sources import store as S
from pulsewire.sources import tables as T

STORE_COLUMNS = (
    "log_date",
    "log_id",
    "node_id",
    "log_level",
    "message",
    "service_name",
    "error_details",
    "timestamp",
    "event_time",
)


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return T.log_msgs(spark, base_dir)


def _distinct_timed(spark: SparkSession, base_dir: str, only: Column | None = None) -> DataFrame:
    """Each record once, with its event time. Copies are identical, so ``only`` selects before they are compared."""
    logs = _logs(spark, base_dir)
    return L.with_event_time(L.dedup(logs if only is None else logs.where(only)))


def log_route(spark: SparkSession, base_dir: str, routes: Mapping[str, str] = LOG_ROUTES) -> DataFrame:
    """Every row routed by exact level to its topic in ``routes``; other levels dropped."""
    return L.route(_logs(spark, base_dir), routes)


def log_route_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log level (null included), the rows that no route accepts."""
    logs = _logs(spark, base_dir).select("log_level")
    dropped = logs.where(~F.coalesce(F.col("log_level").isin(list(L.LOG_ROUTES)), F.lit(False)))
    return dropped.groupBy("log_level").agg(F.count(F.lit(1)).alias("dropped"))


def error_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every routed ERROR row with its details flattened."""
    return L.error_alerts(_logs(spark, base_dir))


def log_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's event time and UTC day from its float epoch seconds."""
    logs = L.with_event_time(_logs(spark, base_dir))
    return logs.select("log_id", "timestamp", "event_time", "log_date")


def log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct log id."""
    return L.dedup(_logs(spark, base_dir))


def log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record that breaks a rule, with the first rule it breaks.

    Valid records and failing ones (with their reason) are written in one pass
    to a clean log table and a quarantine table; the quarantine is read back.
    """
    checked = L.validate(L.dedup(_logs(spark, base_dir)), T.node_registry(spark, base_dir, "node_id"))
    failing = S.quarantine(checked, S.run_dir(spark, "log_quarantine"))
    return failing.select("log_id", "reason", "node_id", "log_level", "timestamp")


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly record counts by normalised service and level."""
    logs = _distinct_timed(spark, base_dir).where(F.col("event_time").isNotNull())
    return logs.groupBy(
        floor_time("event_time", "1 hour").alias("hour_start"),
        L.norm("service_name").alias("service_name"),
        L.norm("log_level").alias("log_level"),
    ).agg(F.count(F.lit(1)).alias("log_count"))


def error_rate_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly share of ERROR records per normalised service."""
    logs = _distinct_timed(spark, base_dir).where(F.col("event_time").isNotNull())
    level = L.norm("log_level")
    logs = logs.where(level.isin("INFO", "ERROR"))
    return (
        logs.groupBy(floor_time("event_time", "1 hour").alias("hour_start"), L.norm("service_name").alias("service_name"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(level == "ERROR").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("total"))
    )


def error_code_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERROR records by service and error message: count, nodes, first and last seen."""
    logs = _distinct_timed(spark, base_dir, F.col("log_level") == "ERROR")
    return logs.groupBy("service_name", F.col("error_details.error_message").alias("error_message")).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.count_distinct("node_id").alias("node_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def latest_logs_per_node(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The n newest routed records of every node."""
    logs = L.routed(_distinct_timed(spark, base_dir)).where(
        F.col("node_id").isNotNull() & F.col("event_time").isNotNull()
    )
    best = L.top_n(logs, n, partition=["node_id"])
    return best.select("node_id", F.col("rank").cast("int"), "log_id", "log_level", "message", "timestamp")


def log_message_search(spark: SparkSession, base_dir: str, term: str = "timeout") -> DataFrame:
    """Every distinct record whose message contains ``term``, ignoring case."""
    hits = _logs(spark, base_dir).where(F.lower(F.col("message")).contains(term.lower()))
    return L.dedup(hits).select("log_id", "node_id", "service_name", "log_level", "timestamp")


def log_term_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverted index of message terms: records containing each term and its occurrences."""
    logs = L.dedup(_logs(spark, base_dir).select("log_id", "message"))
    words = logs.select(F.inline(L.marked_terms(F.col("message"))))
    return words.groupBy("term").agg(F.count_if("first").alias("log_count"), F.count(F.lit(1)).alias("occurrences"))


def log_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message templates of first lines, with record, error and node counts."""
    logs = L.dedup(_logs(spark, base_dir).select("log_id", "message", "log_level", "node_id"))
    return logs.groupBy(L.first_line_template(F.col("message")).alias("template")).agg(
        F.count(F.lit(1)).alias("log_count"),
        F.count_if(F.col("log_level") == "ERROR").alias("error_count"),
        F.count_distinct("node_id").alias("node_count"),
    )


def error_bursts(spark: SparkSession, base_dir: str, size: str = "60 seconds", threshold: int = 5) -> DataFrame:
    """Nodes with at least ``threshold`` ERROR records in one epoch-aligned window."""
    errors = F.col("node_id").isNotNull() & (L.norm("log_level") == "ERROR")
    logs = _distinct_timed(spark, base_dir, errors).where(F.col("event_time").isNotNull())
    return (
        logs.groupBy("node_id", floor_time("event_time", size).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("error_count"))
        .where(F.col("error_count") >= threshold)
    )


def latest_logs(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The n newest routed rows over all days (copies are separate rows)."""
    logs = L.with_event_time(L.routed(_logs(spark, base_dir))).where(F.col("event_time").isNotNull())
    best = L.top_n(logs, n)
    return best.select(
        F.col("rank").cast("int"), "log_id", "node_id", "log_level", "message", "service_name", "timestamp"
    )


def build_log_store(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write routed logs to a store partitioned by the UTC day of their own timestamp."""
    logs = L.with_event_time(L.routed(_logs(spark, base_dir)))
    S.write_partitioned(logs.select(*STORE_COLUMNS), path, "log_date")


def log_daily_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day-partitioned store of routed logs, read back."""
    path = S.run_dir(spark, "log_store")
    build_log_store(spark, base_dir, path)
    return S.read_days(spark, path, "log_date").select(*STORE_COLUMNS)


def log_store_scan(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Stored logs of the days in ``[start_date, end_date]``, read by partition."""
    path = S.run_dir(spark, "log_store")
    build_log_store(spark, base_dir, path)
    df = S.read_days(spark, path, "log_date", start_date, end_date)
    return df.select("log_date", "log_id", "node_id", "log_level", "message", "service_name", "timestamp")


def search_store(spark: SparkSession, store: str, start_date=None, end_date=None, n: int = 3) -> DataFrame:
    """The n newest logs of a range of days in the log store at ``store``, ranked from the newest.

    A log's day follows from its timestamp, so the newest days are read first, twice as many
    each time, and older ones only while fewer than n logs were found.
    """
    days = S.stored_days(spark, store, "log_date")
    days = [d for d in days if str(start_date or d) <= d <= str(end_date or d)]
    logs = S.read_days(spark, store, "log_date").where(F.col("event_time").isNotNull())
    within, width = logs.where("false"), 1
    while days:
        within = logs.where(F.col("log_date").between(*(F.lit(d).cast("date") for d in (days[-width:][0], days[-1]))))
        if width >= len(days) or within.limit(n).count() == n:
            break
        width *= 2
    best = L.top_n(within, n)
    return best.select(
        F.col("rank").cast("int"), "log_id", "node_id", "log_level", "message", "service_name", "timestamp", "log_date"
    )


def log_search(spark: SparkSession, base_dir: str, start_date=None, end_date=None, n: int = 3) -> DataFrame:
    """The n newest stored logs of a range of days."""
    path = S.run_dir(spark, "log_store")
    build_log_store(spark, base_dir, path)
    return search_store(spark, path, start_date, end_date, n)


# Reference SQL (DuckDB). Log rows with event time and UTC day, as CTE `timed`;
# distinct records as CTE `records`.
TIMED_LOGS_CTE_SQL = """
WITH timed AS (
  SELECT *,
         CASE WHEN timestamp IS NULL OR isnan(timestamp) OR isinf(timestamp) OR timestamp < 0
                   OR timestamp >= 253402300800 THEN NULL
              ELSE make_timestamp(round(timestamp * 1000000)::BIGINT) END AS event_time
  FROM log_msgs
), records AS (
  SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY log_id) = 1
)
"""

LOG_EVENT_TIME_SQL = TIMED_LOGS_CTE_SQL + """
SELECT log_id, timestamp, event_time, event_time::DATE AS log_date FROM timed
"""

LOG_ROUTE_SQL = """
SELECT CASE log_level WHEN 'INFO' THEN 'info_log' ELSE 'error_log' END AS topic, *
FROM log_msgs WHERE log_level IN ('INFO', 'ERROR')
"""

ERROR_ALERTS_SQL = TIMED_LOGS_CTE_SQL + """
SELECT log_id, node_id, service_name, message, error_details.error_code AS error_code,
       error_details.error_message AS error_message, timestamp, event_time
FROM timed WHERE log_level = 'ERROR'
"""

LOG_LEVEL_COUNTS_SQL = TIMED_LOGS_CTE_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, upper(trim(service_name)) AS service_name,
       upper(trim(log_level)) AS log_level, count(*) AS log_count
FROM records WHERE event_time IS NOT NULL GROUP BY ALL
"""

ERROR_RATE_BY_SERVICE_SQL = TIMED_LOGS_CTE_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, upper(trim(service_name)) AS service_name,
       count(*) AS total, count(*) FILTER (WHERE upper(trim(log_level)) = 'ERROR') AS errors,
       count(*) FILTER (WHERE upper(trim(log_level)) = 'ERROR') / count(*) AS error_rate
FROM records WHERE event_time IS NOT NULL AND upper(trim(log_level)) IN ('INFO', 'ERROR') GROUP BY ALL
"""

ERROR_CODE_SUMMARY_SQL = TIMED_LOGS_CTE_SQL + """
SELECT service_name, error_details.error_message AS error_message, count(*) AS error_count,
       count(DISTINCT node_id) AS node_count, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM records WHERE log_level = 'ERROR' GROUP BY ALL
"""

LATEST_LOGS_PER_NODE_SQL = TIMED_LOGS_CTE_SQL + """
SELECT node_id, rank::INT AS rank, log_id, log_level, message, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC, log_id) AS rank
  FROM records WHERE log_level IN ('INFO', 'ERROR') AND node_id IS NOT NULL AND event_time IS NOT NULL
) WHERE rank <= 3
"""

LATEST_LOGS_SQL = TIMED_LOGS_CTE_SQL + """
SELECT rank::INT AS rank, log_id, node_id, log_level, message, service_name, timestamp FROM (
  SELECT *, row_number() OVER (ORDER BY timestamp DESC, log_id) AS rank
  FROM timed WHERE log_level IN ('INFO', 'ERROR') AND event_time IS NOT NULL
) WHERE rank <= 3
"""

LOG_MESSAGE_SEARCH_SQL = TIMED_LOGS_CTE_SQL + """
SELECT log_id, node_id, service_name, log_level, timestamp FROM records
WHERE contains(lower(message), 'timeout')
"""

LOG_TEMPLATES_SQL = TIMED_LOGS_CTE_SQL + """
SELECT regexp_replace(regexp_replace(regexp_extract(message, '^[^\\r\\n]*'), '[^\\x00-\\x7F]+', '<*>', 'g'),
                      '[0-9]+', '<#>', 'g') AS template,
       count(*) AS log_count, count(*) FILTER (WHERE log_level = 'ERROR') AS error_count,
       count(DISTINCT node_id) AS node_count
FROM records GROUP BY ALL
"""

ERROR_BURSTS_SQL = TIMED_LOGS_CTE_SQL + """
SELECT node_id, make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS window_start, count(*) AS error_count
FROM records WHERE node_id IS NOT NULL AND event_time IS NOT NULL AND upper(trim(log_level)) = 'ERROR'
GROUP BY ALL HAVING count(*) >= 5
"""

LOG_QUARANTINE_SQL = TIMED_LOGS_CTE_SQL + """
SELECT log_id, reason, node_id, log_level, timestamp FROM (
  SELECT *, CASE
    WHEN node_id IS NULL THEN 'no_node'
    WHEN node_id NOT IN (SELECT node_id FROM node_registry) THEN 'unknown_node'
    WHEN log_level IS NULL OR log_level NOT IN ('INFO', 'ERROR') THEN 'bad_level'
    WHEN message_type IS NULL OR message_type <> 'LOG' THEN 'bad_type'
    WHEN service_name IS NULL OR service_name NOT IN ('CLIENT', 'SERVER', 'PUBLISHER') THEN 'bad_service'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN log_level = 'ERROR' AND (error_details IS NULL OR error_details.error_code IS NULL) THEN 'missing_details'
    WHEN log_level = 'INFO' AND error_details IS NOT NULL THEN 'stray_details'
  END AS reason FROM records
) WHERE reason IS NOT NULL
"""

LOG_ROUTE_DROPS_SQL = """
SELECT log_level, count(*) AS dropped FROM log_msgs
WHERE log_level IS NULL OR log_level NOT IN ('INFO', 'ERROR') GROUP BY log_level
"""

LOG_DEDUP_SQL = """
SELECT * FROM log_msgs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY log_id) = 1
"""

LOG_DAILY_STORE_SQL = TIMED_LOGS_CTE_SQL + """
SELECT event_time::DATE AS log_date, log_id, node_id, log_level, message, service_name, error_details,
       timestamp, event_time
FROM timed WHERE log_level IN ('INFO', 'ERROR')
"""

LOG_STORE_SCAN_SQL = TIMED_LOGS_CTE_SQL + """
SELECT event_time::DATE AS log_date, log_id, node_id, log_level, message, service_name, timestamp
FROM timed WHERE log_level IN ('INFO', 'ERROR')
"""

LOG_SEARCH_SQL = TIMED_LOGS_CTE_SQL + """
SELECT rank::INT AS rank, log_id, node_id, log_level, message, service_name, timestamp, log_date FROM (
  SELECT *, event_time::DATE AS log_date, row_number() OVER (ORDER BY timestamp DESC, log_id) AS rank
  FROM timed WHERE log_level IN ('INFO', 'ERROR') AND event_time IS NOT NULL
) WHERE rank <= 3
"""

LOG_TERM_INDEX_SQL = TIMED_LOGS_CTE_SQL + """
, terms AS (SELECT log_id, unnest(regexp_extract_all(message, '[\\p{L}\\p{Nd}]+')) AS t FROM records),
per_log AS (SELECT log_id, lower(t) AS term, count(*) AS n FROM terms GROUP BY ALL)
SELECT term, count(*) AS log_count, sum(n) AS occurrences FROM per_log GROUP BY term
"""
