"""Queries and repair jobs on the relayed winner messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import LEAVES, MAIN_TOPIC, prepare_session
from pulsewire.operators import relays
from pulsewire.operators.reactions import winner_payload
from pulsewire.plans.reaction_queries import WINNERS_CTE_SQL, window_winner
from pulsewire.sources import store as S
from pulsewire.sources import tables as T
from pulsewire.sources.topics import Topics, publish, topic_source


def _with_repairs(spark: SparkSession, stored: DataFrame, topics: Topics) -> DataFrame:
    """Stored relay records and the messages that repair jobs have sent since."""
    sent = topic_source(spark, topics, [MAIN_TOPIC, *LEAVES], stream=False).withColumn("record_id", F.lit(None).cast("bigint"))
    return stored.select(*sent.columns).unionByName(sent)


def redeliver_winners(spark: SparkSession, stored: DataFrame, topics: Topics) -> DataFrame:
    """Send every winner again to the leaves that it never reached; returns what was sent.

    ``stored`` are the relay records so far. A second run finds the repaired leaves complete and sends nothing.
    """
    missing = S.materialize(relays.missing_deliveries(_with_repairs(spark, stored, topics)))
    publish(missing.select("topic", "value"), topics, "repairs")
    return missing


def publish_missing_winners(spark: SparkSession, winners: DataFrame, stored: DataFrame, topics: Topics) -> DataFrame:
    """Publish the winner of every window that the main topic never got; returns the published winners."""
    missing = S.materialize(relays.missing_winners(winners, _with_repairs(spark, stored, topics)))
    publish(winner_payload(missing, MAIN_TOPIC).select("topic", "value"), topics, "repairs")
    return missing


def winner_redelivery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winners that never reached a leaf, the last topic they reached, and the message that was sent again."""
    prepare_session(spark)
    topics = Topics(S.run_dir(spark, "winner_redelivery_job"))
    return redeliver_winners(spark, T.read_table(spark, base_dir, "relay_msgs"), topics)


def winner_gap_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winners of the windows that the main topic never got, as published by the repair."""
    prepare_session(spark)
    topics = Topics(S.run_dir(spark, "winner_gap_repair_job"))
    stored = T.read_table(spark, base_dir, "relay_msgs")
    missing = publish_missing_winners(spark, window_winner(spark, base_dir), stored, topics)
    return missing.select("window_start", "window_end", "max_emoji", "max_count")


def winner_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per leaf and hour, how long after its window's end a winner arrived."""
    prepare_session(spark)
    return relays.delivery_lag(T.read_table(spark, base_dir, "relay_msgs"))


# Reference SQL (DuckDB): each relay record once, with the text of its window bounds, as CTE `relayed`.
RELAYED_CTE_SQL = """
WITH objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS o
  FROM (SELECT * FROM relay_msgs QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
), relayed AS (
  SELECT *, CASE WHEN json_type(o, '$.window_start') = 'VARCHAR' THEN o->>'$.window_start' END AS ws,
            CASE WHEN json_type(o, '$.window_end') = 'VARCHAR' THEN o->>'$.window_end' END AS we
  FROM objects
)
"""

WINNER_REDELIVERY_SQL = RELAYED_CTE_SQL + """
, leaves AS (SELECT c || s AS leaf, c FROM (VALUES ('c1'), ('c2'), ('c3')) a(c), (VALUES ('s1'), ('s2'), ('s3')) b(s)),
main AS (SELECT ws, arg_max(value, record_id) AS value FROM relayed WHERE topic = 'main_topic' AND ws IS NOT NULL GROUP BY ws)
SELECT leaf AS topic, ws AS window_start,
       CASE WHEN EXISTS (SELECT 1 FROM relayed r WHERE r.topic = l.c AND r.ws = m.ws) THEN l.c ELSE 'main_topic' END AS last_topic, m.value
FROM main m, leaves l WHERE NOT EXISTS (SELECT 1 FROM relayed r WHERE r.topic = l.leaf AND r.ws = m.ws)
"""

WINNER_GAP_REPAIR_SQL = WINNERS_CTE_SQL + RELAYED_CTE_SQL.replace("WITH", ",", 1) + """
SELECT window_start, window_end, max_emoji, max_count FROM winners
WHERE strftime(window_start, '%Y-%m-%d %H:%M:%S') NOT IN (SELECT ws FROM relayed WHERE topic = 'main_topic' AND ws IS NOT NULL)
"""

WINNER_DELIVERY_LAG_SQL = RELAYED_CTE_SQL + """
, lags AS (
  SELECT topic, date_trunc('hour', received_at::TIMESTAMP) AS hour_start,
         epoch_us(received_at) - epoch_us(try_strptime(we, '%Y-%m-%d %H:%M:%S')) AS lag
  FROM relayed WHERE topic SIMILAR TO 'c[123]s[123]' AND we SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'
)
SELECT topic, hour_start, count(*) AS messages, quantile_disc(lag, 0.5) AS p50_us, quantile_disc(lag, 0.95) AS p95_us, max(lag) AS max_us
FROM lags WHERE lag IS NOT NULL GROUP BY ALL
"""
