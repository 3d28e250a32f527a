"""Structured service logs: routing, alerts, event time, validation and search.

Routing is exact: only the levels named by a route (``INFO``, ``ERROR``) reach a
topic, case and spaces included. Reports normalise level and service by
trimming and upper-casing instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.config import LOG_ROUTES
from pulsewire.functions.times import epoch_double_to_time, utc_date

LOG_COLUMNS = (
    "log_id",
    "node_id",
    "log_level",
    "message_type",
    "message",
    "service_name",
    "error_details",
    "timestamp",
)
SERVICES = ("CLIENT", "SERVER", "PUBLISHER")


def route(logs: DataFrame, routes: Mapping[str, str] = LOG_ROUTES) -> DataFrame:
    """Add ``topic`` by exact level; rows of any other level (or null) are dropped."""
    topic: Column = F.lit(None).cast("string")
    for level, name in reversed(list(routes.items())):
        topic = F.when(F.col("log_level") == level, F.lit(name)).otherwise(topic)
    return logs.select(topic.alias("topic"), *logs.columns).where(F.col("topic").isNotNull())


def routed(logs: DataFrame) -> DataFrame:
    """Only the rows that a route accepts (level exactly ``INFO`` or ``ERROR``)."""
    return logs.where(F.col("log_level").isin(list(LOG_ROUTES)))


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add ``event_time`` (microsecond UTC) and ``log_date`` from float epoch ``timestamp``."""
    return logs.withColumn("event_time", epoch_double_to_time("timestamp")).withColumn(
        "log_date", utc_date("event_time")
    )


def dedup(logs: DataFrame) -> DataFrame:
    """One row per ``log_id``; rows sharing an id are identical copies."""
    return logs.dropDuplicates(["log_id"])


def error_alerts(logs: DataFrame) -> DataFrame:
    """Every ERROR row as an alert with its details flattened."""
    errors = logs.where(F.col("log_level") == "ERROR")
    return errors.select(
        "log_id",
        "node_id",
        "service_name",
        "message",
        F.col("error_details.error_code").alias("error_code"),
        F.col("error_details.error_message").alias("error_message"),
        "timestamp",
        epoch_double_to_time("timestamp").alias("event_time"),
    )


def norm(c: str) -> Column:
    """Level or service trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(F.col(c)))


def quarantine_reason(registered: Column) -> Column:
    """The first validation rule a log record breaks, or null when it passes all.

    ``registered`` tells whether the record's node is in the node registry.
    """
    level, details = F.col("log_level"), F.col("error_details")
    checks = [
        (F.col("node_id").isNull(), "no_node"),
        (~registered, "unknown_node"),
        (~F.coalesce(level.isin("INFO", "ERROR"), F.lit(False)), "bad_level"),
        (~F.coalesce(F.col("message_type") == "LOG", F.lit(False)), "bad_type"),
        (~F.coalesce(F.col("service_name").isin(*SERVICES), F.lit(False)), "bad_service"),
        (epoch_double_to_time("timestamp").isNull(), "bad_time"),
        ((level == "ERROR") & (details.isNull() | details["error_code"].isNull()), "missing_details"),
        ((level == "INFO") & details.isNotNull(), "stray_details"),
    ]
    reason: Column = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def validate(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Each record with ``reason``: the first rule it breaks, null when clean."""
    known = registry.select("node_id").distinct().withColumn("_registered", F.lit(True))
    joined = logs.join(known, "node_id", "left")
    return joined.withColumn("reason", quarantine_reason(F.coalesce(F.col("_registered"), F.lit(False)))).drop(
        "_registered"
    )


def top_n(df: DataFrame, n: int, partition: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows with the largest ``timestamp`` (ties by ``log_id``), ranked 1..n.

    With a partition the filter on ``row_number`` lets Spark keep a partial
    top-n per task before the shuffle, so a hot node never moves all its rows.
    """
    order = [F.col("timestamp").desc(), F.col("log_id").asc()]
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    # Global top-n: TakeOrderedAndProject keeps n rows per task, then ranks n rows.
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def first_line_template(message: Column) -> Column:
    """Mask a message's first line: non-ASCII runs become ``<*>``, then digit runs ``<#>``."""
    first = F.regexp_extract(message, r"^[^\r\n]*", 0)
    return F.regexp_replace(F.regexp_replace(first, r"[^\x00-\x7F]+", "<*>"), r"[0-9]+", "<#>")


def terms(message: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(message, F.lit(r"([\p{L}\p{Nd}]+)"), 1), lambda t: F.lower(t))


def marked_terms(message: Column) -> Column:
    """The message's terms as (term, first), where ``first`` marks one occurrence of each.

    So records and occurrences are both counted per term, and no table of the terms of each record is needed.
    """
    ordered = F.sort_array(terms(message))
    # Beside each term the one before it; equal terms stand together.
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), ordered), F.lit(1), F.greatest(F.size(ordered), F.lit(0)))
    return F.zip_with(ordered, before, lambda term, last: F.struct(term.alias("term"), (~term.eqNullSafe(last)).alias("first")))


# Log texts of the three services, as they write them: node id, INFO message,
# ERROR message and the error details' message; %s stands for the emoji.
SERVICE_TEMPLATES = {
    "CLIENT": (1, "SENT EMOJI TO SERVER [%s]", "[FAILED TO SEND EMOJI %s]", "[FAILED TO SEND EMOJI %s]"),
    "SERVER": (2, "RECIEVED & SENT EMOJI FROM CLIENT [%s]", "FAILED TO FORWARD EMOJI [%s]", "Service Unavailable"),
    "PUBLISHER": (3, "[PUBLISHED EMOJI %s]", "[FAILED TO PUBLISH EMOJI %s]", "[FAILED TO SEND EMOJI %s]"),
}


def stable_id(*parts: Column) -> Column:
    """A UUID-shaped id from the MD5 of ``parts``: equal inputs, equal ids."""
    h = F.md5(F.concat_ws("\u001f", *parts))
    pieces = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *pieces)


def outcome_logs(
    outcomes: DataFrame,
    service: str,
    ok: str = "ok",
    emoji: str = "emoji",
    at: str = "at",
    source_id: str = "source_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One structured log per outcome of a service's send, forward or publish step, with the columns ``keep``.

    ``ok`` outcomes give an INFO log, the others an ERROR log with nested
    details, in the service's own wording (``SERVICE_TEMPLATES``). ``at`` is
    the outcome's time; ``log_id`` and ``error_code`` are hashes of the
    service and ``source_id``, so a retried job writes the same ids.
    """
    node_id, info, error, detail = SERVICE_TEMPLATES[service]
    text = F.coalesce(F.col(emoji), F.lit(""))
    sid = F.col(source_id).cast("string")
    good = F.coalesce(F.col(ok), F.lit(False))
    return outcomes.select(
        stable_id(F.lit(service), F.lit("log"), sid).alias("log_id"),
        F.lit(node_id).cast("bigint").alias("node_id"),
        F.when(good, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("log_level"),
        F.lit("LOG").alias("message_type"),
        F.when(good, F.format_string(info, text)).otherwise(F.format_string(error, text)).alias("message"),
        F.lit(service).alias("service_name"),
        F.when(
            ~good,
            F.struct(
                stable_id(F.lit(service), F.lit("error"), sid).alias("error_code"),
                F.format_string(detail, text).alias("error_message"),
            ),
        ).alias("error_details"),
        (F.unix_micros(at) / 1e6).alias("timestamp"),
        F.col(source_id).alias(source_id),
        *keep,
    )
