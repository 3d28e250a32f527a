"""What became of winner messages on their way from the main topic to the leaves.

Relay records are ``record_id, topic, value, received_at``; a repeated record_id is one record. A message's
bounds are the strings under ``window_start`` and ``window_end`` in its JSON object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.config import LEAVES, MAIN_TOPIC
from pulsewire.functions.json_fields import node_string, object_field, with_parsed

BOUND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def bound_time(text: Column) -> Column:
    """The time of a window bound in its usual form; null for any other text or a time that does not exist."""
    return F.when(text.rlike(BOUND), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def missing_deliveries(messages: DataFrame, leaves: Sequence[str] = LEAVES) -> DataFrame:
    """Winners that the main topic has and a leaf has not: topic (the leaf), window_start, last_topic and value.

    ``last_topic`` is the last topic on the way to the leaf that the window reached, and ``value`` the
    newest main-topic message of the window, by record_id. When and how often messages
    arrived, and how a relay wrote its JSON, do not matter.
    """
    parsed = with_parsed(messages.select("record_id", "topic", "value"))
    windows = parsed.select("record_id", "topic", "value", node_string(object_field("window_start")).alias("window_start"))
    # One row per window: the tree has a dozen topics, so the set stays small.
    main = F.col("topic") == MAIN_TOPIC
    reached = windows.where("window_start is not null").groupBy("window_start").agg(
        F.collect_set("topic").alias("reached"), F.max_by(F.when(main, F.col("value")), F.when(main, F.coalesce("record_id", F.lit(-1)))).alias("value")
    )
    lost = F.array_except(F.array(*[F.lit(leaf) for leaf in leaves]), F.col("reached"))
    rows = reached.where(F.array_contains("reached", MAIN_TOPIC)).select("window_start", "reached", "value", F.explode(lost).alias("topic"))
    cluster = F.substring("topic", 1, 2)
    return rows.select(
        "topic",
        "window_start",
        F.when(F.array_contains("reached", cluster), cluster).otherwise(F.lit(MAIN_TOPIC)).alias("last_topic"),
        "value",
    )


def missing_winners(winners: DataFrame, messages: DataFrame) -> DataFrame:
    """The ``winners`` of all windows for which the main topic never got a message."""
    parsed = with_parsed(messages.where(F.col("topic") == MAIN_TOPIC).select("value"))
    published = parsed.select(bound_time(node_string(object_field("window_start"))).alias("window_start"))
    return winners.join(published, "window_start", "left_anti")


def delivery_lag(messages: DataFrame, leaves: Sequence[str] = LEAVES) -> DataFrame:
    """Per leaf and arrival hour, the delay from a window's end to the arrival of its winner, in microseconds.

    Percentiles are exact delays: the least one that at least that share of the messages keeps. An hour has
    1,800 windows, so what one task sorts stays small.
    """
    delivered = messages.where(F.col("topic").isin(list(leaves))).dropDuplicates(["record_id"])
    parsed = with_parsed(delivered.select("topic", "value", "received_at"))
    end = bound_time(node_string(object_field("window_end")))
    lags = parsed.select("topic", "received_at", (F.unix_micros("received_at") - F.unix_micros(end)).alias("lag"))
    return lags.where("lag is not null").groupBy("topic", F.date_trunc("hour", "received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        *(F.expr(f"cast(percentile_disc({p}) within group (order by lag) as bigint)").alias(name) for p, name in ((0.5, "p50_us"), (0.95, "p95_us"))),
        F.max("lag").alias("max_us"),
    )
