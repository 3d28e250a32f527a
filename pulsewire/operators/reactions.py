"""Reaction records: admission, decoding, event time, window counts and winners.

The path from a broker record to a window winner is

    reaction_msgs -> decode -> with_event_time -> dedup -> window_counts -> window_winners

Decoding happens before de-duplication so that the de-duplication shuffle moves
only the few decoded columns, not the message bodies. Copies of a record are
identical, so decoding a copy gives the same row as decoding the original.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.config import WINDOW_SIZE
from pulsewire.functions.json_fields import node_string, node_text, object_field, with_parsed
from pulsewire.functions.times import with_epoch_time
from pulsewire.operators.logs import outcome_logs as service_logs


FIELDS = ("user_id", "emoji_type", "timestamp")


def _with_nodes(msgs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, the body, its validity flags (parsed once) and one variant node per field."""
    cols = list(dict.fromkeys([*keep, "value"]))
    parsed = with_parsed(msgs.select(*cols))
    return parsed.select(*cols, "_valid", "_object", *[object_field(k).alias(f"_n_{k}") for k in FIELDS])


def decode(msgs: DataFrame, keep: Sequence[str] = ("record_id", "received_at")) -> DataFrame:
    """Decode each body into ``user_id``, ``emoji_type`` and ``ts_text``.

    Only a valid JSON object yields fields; anything else gives three nulls.
    Strings give their content with escapes resolved (so raw and escaped emoji
    are equal), numbers their literal text, null or a missing key null.
    """
    nodes = _with_nodes(msgs, keep)
    return nodes.select(
        *keep,
        node_text("_n_user_id", "value", "user_id").alias("user_id"),
        node_text("_n_emoji_type", "value", "emoji_type").alias("emoji_type"),
        node_text("_n_timestamp", "value", "timestamp").alias("ts_text"),
    )


def with_event_time(decoded: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add whole-second UTC ``event_time`` from ``ts_text`` (null when unusable)."""
    out = with_epoch_time(decoded, "ts_text", "event_time")
    return out if keep_text else out.drop("ts_text")


def dedup(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Keep one row per ``key``; rows sharing the key are identical copies.

    The other columns become aggregate outputs (``first``), which also keeps
    later filters on decoded columns above this point: a filter on a grouping
    column would be pushed down through the decoding projections and repeat
    the JSON parse inside the filter.
    """
    return df.dropDuplicates([key])


def timed_reactions(msgs: DataFrame, keep: Sequence[str] = ("record_id", "received_at")) -> DataFrame:
    """One row per distinct record: ``keep`` columns, user, emoji and event time."""
    return dedup(with_event_time(decode(msgs, keep)))


def admission(msgs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ingest's decision for each posted body, with its ``record_id`` and the columns ``keep``.

    ``forwarded`` is true for any valid JSON value; ``status_code`` is 200 when
    the body is an object with an ``emoji_type`` key (whatever its value), else
    500; ``emoji`` is that value when it is a JSON string and the code is 200.
    The two decisions are independent: a valid body without the key is still
    forwarded.
    """
    nodes = _with_nodes(msgs, ("record_id", *keep))
    acknowledged = F.col("_n_emoji_type").isNotNull()
    return nodes.select(
        "record_id",
        *keep,
        F.col("_valid").alias("forwarded"),
        F.when(acknowledged, 200).otherwise(500).cast("int").alias("status_code"),
        F.when(acknowledged, node_string("_n_emoji_type")).alias("emoji"),
    )


def window_counts(
    reactions: DataFrame,
    size: str = WINDOW_SIZE,
    time_col: str = "event_time",
    key: str = "emoji_type",
) -> DataFrame:
    """Reactions per ``key`` in epoch-aligned tumbling windows ``[start, start + size)``.

    Rows with a null time fall in no window; a null key is a group of its own.
    Works on streams too (apply a watermark first for append mode).
    """
    return (
        reactions.groupBy(F.window(time_col, size).alias("window"), key)
        .agg(F.count(F.lit(1)).alias("reaction_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            key,
            "reaction_count",
        )
    )


def best_of(count_col: str, label_col: str) -> Column:
    """Aggregate picking the non-null label with the largest count.

    Ties go to the label that is smallest in binary (UTF-8 byte) order. The
    result is a struct ``(neg, label)``; ``-neg`` is the winning count.
    """
    return F.min(
        F.when(
            F.col(label_col).isNotNull(),
            F.struct((-F.col(count_col)).alias("neg"), F.col(label_col).alias("label")),
        )
    )


def window_winners(counts: DataFrame, group: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """One winner per window: the most reacted non-null emoji and its count.

    The null-emoji group never wins and never supplies the count, so a window
    holding only null emoji has no row.
    """
    return (
        counts.groupBy(*group)
        .agg(best_of("reaction_count", "emoji_type").alias("best"))
        .where(F.col("best").isNotNull())
        .select(*group, F.col("best.label").alias("max_emoji"), (-F.col("best.neg")).alias("max_count"))
    )


def bound_text(ts: Column | str) -> Column:
    """A window bound as ``yyyy-MM-dd HH:mm:ss`` text (in the session zone, UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def winner_payload(winners: DataFrame, topic: str = "main_topic") -> DataFrame:
    """Encode each winner as the JSON message for the main topic."""
    start, end = bound_text("window_start"), bound_text("window_end")
    return winners.select(
        F.lit(topic).alias("topic"),
        start.alias("window_start"),
        F.to_json(
            F.struct(
                F.col("max_emoji"),
                F.col("max_count"),
                start.alias("window_start"),
                end.alias("window_end"),
            )
        ).alias("value"),
    )


def cluster_fanout(messages: DataFrame, clusters: Sequence[str] = ("c1", "c2", "c3")) -> DataFrame:
    """Copy every message unchanged to every cluster topic; a narrow Generate, no shuffle."""
    others = [c for c in messages.columns if c != "topic"]
    return messages.select(F.explode(F.array(*[F.lit(c) for c in clusters])).alias("topic"), *others)


def subscriber_fanout(
    cluster_messages: DataFrame,
    subscribers: Sequence[str] = ("s1", "s2", "s3"),
    only_clusters: Sequence[str] | None = None,
) -> DataFrame:
    """Copy each cluster message to each subscriber leaf of its cluster (``c2`` -> ``c2s3``)."""
    df = cluster_messages
    if only_clusters is not None:
        df = df.where(F.col("topic").isin(list(only_clusters)))
    leaves = F.transform(F.array(*[F.lit(s) for s in subscribers]), lambda s: F.concat(F.col("topic"), s))
    return df.select(F.explode(leaves).alias("topic"), *[c for c in df.columns if c != "topic"])


def leaf_of(user_id: Column | str, leaves: Sequence[str]) -> Column:
    """Stable leaf for a user: the first 8 hex digits of MD5(user_id) modulo the leaf count."""
    user_id = F.col(user_id) if isinstance(user_id, str) else user_id
    h = F.conv(F.substring(F.md5(user_id), 1, 8), 16, 10).cast("bigint")
    return F.get(F.array(*[F.lit(x) for x in leaves]), (h % len(leaves)).cast("int"))


def subscriber_assign(users: DataFrame, leaves: Sequence[str]) -> DataFrame:
    """Assign every distinct non-null ``user_id`` to one leaf topic."""
    distinct_users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return distinct_users.select("user_id", leaf_of("user_id", leaves).alias("topic"))


def validate(msgs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct record with ``reason``: the first check it fails, null when clean.

    Checks in order: ``not_json``, ``not_object``, ``no_user``, ``no_emoji``,
    ``unknown_emoji`` (not exactly an active catalog emoji) and ``bad_time``.
    """
    nodes = _with_nodes(msgs, msgs.columns)
    decoded = nodes.select(
        *msgs.columns,
        "_valid",
        "_object",
        node_text("_n_user_id", "value", "user_id").alias("user_id"),
        node_text("_n_emoji_type", "value", "emoji_type").alias("emoji_type"),
        node_text("_n_timestamp", "value", "timestamp").alias("_ts_text"),
    )
    decoded = with_epoch_time(decoded, "_ts_text", "event_time").drop("_ts_text")
    active = catalog.where(F.col("active")).select(F.col("emoji").alias("emoji_type"), F.lit(True).alias("_active"))
    joined = decoded.join(active, "emoji_type", "left")
    checks = [
        (~F.col("_valid"), "not_json"),
        (~F.col("_object"), "not_object"),
        (F.col("user_id").isNull(), "no_user"),
        (F.col("emoji_type").isNull(), "no_emoji"),
        (F.col("_active").isNull(), "unknown_emoji"),
        (F.col("event_time").isNull(), "bad_time"),
    ]
    reason: Column = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return joined.withColumn("reason", reason).drop("_active", "_valid", "_object")


def outcome_logs(msgs: DataFrame, service: str = "SERVER") -> DataFrame:
    """One structured log per ingest outcome of a posted body, with its ``record_id``.

    Acknowledged bodies (status 200) give an INFO log; the rest an ERROR log
    with nested details, in the ingest service's wording.
    """
    outcomes = _with_nodes(msgs, ("record_id", "received_at")).select(
        "record_id",
        F.col("received_at").alias("at"),
        F.col("_n_emoji_type").isNotNull().alias("ok"),
        node_text("_n_emoji_type", "value", "emoji_type").alias("emoji"),
    )
    logs = service_logs(outcomes, service, source_id="record_id")
    return logs.select("record_id", *[c for c in logs.columns if c != "record_id"])
