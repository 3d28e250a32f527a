"""Queries about the audience: volumes, users, latency, lateness, trends and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.config import LEAVES, prepare_session
from pulsewire.functions.times import floor_time, utc_date
from pulsewire.operators import audience as A
from pulsewire.operators import delivery as D
from pulsewire.operators import liveness as V
from pulsewire.operators import logs as L
from pulsewire.operators import reactions as R
from pulsewire.operators import scoring as SC
from pulsewire.plans.reaction_queries import REACTIONS_CTE_SQL, WINNERS_CTE_SQL
from pulsewire.sources import store as S
from pulsewire.sources import tables as T


def _timed(spark: SparkSession, base_dir: str, *keep: str) -> DataFrame:
    prepare_session(spark)
    cols = ["record_id", "value", *[k for k in keep if k not in ("record_id", "value")]]
    return R.timed_reactions(T.reaction_msgs(spark, base_dir, *cols), keep=["record_id", *cols[2:]])


def emoji_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly records per emoji and the emoji's share of the hour."""
    return A.hourly_shares(_timed(spark, base_dir))


def top_reactors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most active users of each UTC day."""
    return A.top_users_per_day(_timed(spark, base_dir), k)


def reaction_flood_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users sending more than 5 reactions in one 2-second window."""
    return A.flood_users(_timed(spark, base_dir))


def distinct_reactors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per UTC hour."""
    return A.distinct_users_hourly(_timed(spark, base_dir))


def approx_distinct_reactors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per UTC hour estimated with HyperLogLog++ (about 1% error)."""
    return A.distinct_users_hourly(_timed(spark, base_dir), approximate=True)


def ingest_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly delivery delay percentiles from event time to broker arrival."""
    return A.latency_percentiles(_timed(spark, base_dir, "received_at"))


def late_reaction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records arriving too late for their 2-second window under a 1-second watermark."""
    return A.late_records(_timed(spark, base_dir, "received_at"))


def trending_emoji_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading emoji of 10-second windows sliding by 2 seconds."""
    return A.sliding_leaders(_timed(spark, base_dir))


def winner_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of at least 5 back-to-back 2-second windows won by the same emoji."""
    return A.winner_streaks(A.winners(_timed(spark, base_dir)))


def user_reaction_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, bursts of reactions separated by 30 seconds of quiet, at least 10 long."""
    return A.user_bursts(_timed(spark, base_dir))


def emoji_share_ewma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially smoothed hourly share of each active emoji."""
    catalog = T.emoji_catalog(spark, base_dir, "emoji", "active")
    return A.share_ewma(_timed(spark, base_dir), catalog)


def unknown_emoji_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions with an emoji the service does not offer: retired catalog emoji or unknown text."""
    prepare_session(spark)
    decoded = R.dedup(R.decode(T.reaction_msgs(spark, base_dir, "record_id", "value"), keep=("record_id",)))
    catalog = T.emoji_catalog(spark, base_dir, "emoji", "active").withColumnRenamed("emoji", "emoji_type")
    joined = decoded.where(F.col("emoji_type").isNotNull()).join(catalog, "emoji_type", "left")
    candidates = joined.where(~F.coalesce(F.col("active"), F.lit(False)))
    kind = F.when(F.col("active").isNotNull(), F.lit("retired")).otherwise(F.lit("unknown"))
    return candidates.groupBy("emoji_type", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("user_id").alias("users")
    )


def heavy_hitter_users(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Top k users by records over the whole history.

    Counts are exact (a partially aggregated group-by, so each task keeps only
    its own users' counters) and the top k is taken per task before one final
    merge of k rows per task.
    """
    prepare_session(spark)
    decoded = R.dedup(R.decode(T.reaction_msgs(spark, base_dir, "record_id", "value"), keep=("record_id",)))
    counts = decoded.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("est_count"))
    best = counts.orderBy(F.col("est_count").desc(), F.col("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("est_count").desc(), F.col("user_id")))
    return best.select(rank.cast("int").alias("rank"), "user_id", "est_count")


def bot_user_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users scored as likely automated senders from volume and timing regularity."""
    return SC.bot_scores(_timed(spark, base_dir, "received_at"))


def reaction_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour reaction volume per emoji by Holt's linear smoothing of the hourly series."""
    return SC.volume_forecast(_timed(spark, base_dir))


def reaction_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record that fails validation, with the first reason.

    Clean reactions and quarantined records are written in one pass to a
    reactions table and a quarantine table; the quarantine is read back.
    """
    prepare_session(spark)
    msgs = R.dedup(T.reaction_msgs(spark, base_dir, "record_id", "value", "received_at"))
    checked = R.validate(msgs, T.emoji_catalog(spark, base_dir, "emoji", "active"))
    failing = S.quarantine(checked, S.run_dir(spark, "reaction_quarantine"))
    return failing.select("record_id", "reason", F.col("value").alias("raw"), "received_at")


def outcome_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One structured log per ingest outcome: INFO when acknowledged, ERROR with details when not."""
    prepare_session(spark)
    msgs = R.dedup(T.reaction_msgs(spark, base_dir, "record_id", "value", "received_at"))
    return R.outcome_logs(msgs)


def _feed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    winners = S.materialize(A.winners(_timed(spark, base_dir)))
    sessions = T.client_sessions(spark, base_dir, "session_id", "user_id", "leaf_topic", "joined_at", "left_at")
    return winners, D.session_feed(winners, sessions, LEAVES)


def session_feed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: winners received, distinct emoji and the emoji seen winning most."""
    _, feed = _feed(spark, base_dir)
    per_emoji = feed.groupBy("session_id", "max_emoji").agg(F.count(F.lit(1)).alias("n"))
    per_session = per_emoji.groupBy("session_id").agg(
        F.sum("n").alias("received"),
        F.count(F.lit(1)).alias("distinct_emoji"),
        R.best_of("n", "max_emoji").alias("best"),
    )
    sessions = T.client_sessions(spark, base_dir, "session_id", "user_id", "leaf_topic")
    joined = sessions.join(per_session, "session_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "session_id",
        "user_id",
        "leaf_topic",
        F.coalesce("received", zero).alias("received"),
        F.coalesce("distinct_emoji", zero).alias("distinct_emoji"),
        F.col("best.label").alias("top_emoji"),
    )


def leaf_delivery_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per leaf and UTC day: winners sent, session deliveries and sessions reached."""
    winners, feed = _feed(spark, base_dir)
    sent = winners.groupBy(utc_date("window_end").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    sent = sent.select(F.explode(F.array(*[F.lit(x) for x in LEAVES])).alias("leaf_topic"), "day", "messages")
    delivered = feed.groupBy("leaf_topic", utc_date("window_end").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("session_id").alias("sessions")
    )
    zero = F.lit(0).cast("bigint")
    return sent.join(delivered, ["leaf_topic", "day"], "left").select(
        "leaf_topic",
        "day",
        "messages",
        F.coalesce("deliveries", zero).alias("deliveries"),
        F.coalesce("sessions", zero).alias("sessions"),
    )


def session_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected sessions and distinct users per leaf at each whole UTC minute."""
    prepare_session(spark)
    sessions = T.client_sessions(spark, base_dir, "session_id", "user_id", "leaf_topic", "joined_at", "left_at")
    return D.connected_per_minute(sessions)


def incident_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC minute: reactions, ERROR logs, node failures and failing nodes."""
    reactions = (
        _timed(spark, base_dir)
        .where(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", "1 minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("reactions"))
    )
    errors = (
        L.with_event_time(L.dedup(T.log_msgs(spark, base_dir, "log_id", "log_level", "timestamp").where(L.norm("log_level") == "ERROR")))
        .where(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", "1 minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("error_logs"))
    )
    alerts = (
        V.node_failures(T.heartbeat_msgs(spark, base_dir, "node_id", "received_at"))
        .groupBy(floor_time("failed_at", "1 minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("node_id").alias("failing_nodes"))
    )
    joined = reactions.join(errors, "minute", "full").join(alerts, "minute", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "minute",
        *[F.coalesce(c, zero).alias(c) for c in ("reactions", "error_logs", "failures", "failing_nodes")],
    )


# Reference SQL (DuckDB), built on the decoded reactions CTE of reaction_queries.
EMOJI_HOURLY_COUNTS_SQL = REACTIONS_CTE_SQL + """
, c AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, emoji_type, count(*) AS reaction_count
  FROM reactions WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, sum(reaction_count) OVER (PARTITION BY hour_start) AS hour_total,
       reaction_count / sum(reaction_count) OVER (PARTITION BY hour_start) AS share
FROM c
"""

TOP_REACTORS_SQL = REACTIONS_CTE_SQL + """
, c AS (
  SELECT event_time::DATE AS day, user_id, count(*) AS reaction_count
  FROM reactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT day, rank::INT AS rank, user_id, reaction_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY reaction_count DESC, encode(user_id)) AS rank FROM c
) WHERE rank <= 10
"""

REACTION_FLOOD_USERS_SQL = REACTIONS_CTE_SQL + """
SELECT user_id, make_timestamp(epoch_us(event_time) // 2000000 * 2000000) AS window_start, count(*) AS reaction_count
FROM reactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 5
"""

DISTINCT_REACTORS_HOURLY_SQL = REACTIONS_CTE_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS reactions, count(DISTINCT user_id) AS users
FROM reactions WHERE event_time IS NOT NULL GROUP BY ALL
"""

LATE_REACTION_AUDIT_SQL = REACTIONS_CTE_SQL + """
, w AS (
  SELECT record_id, event_time, received_at,
         make_timestamp(epoch_us(event_time) // 2000000 * 2000000 + 2000000) AS window_end,
         max(event_time) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 SECOND AS watermark
  FROM reactions
)
SELECT record_id, event_time, window_end, watermark, received_at FROM w
WHERE event_time IS NOT NULL AND watermark IS NOT NULL AND window_end <= watermark
"""

TRENDING_EMOJI_SLIDING_SQL = REACTIONS_CTE_SQL + """
, exploded AS (
  SELECT emoji_type, (epoch_us(event_time) // 2000000 - k) * 2000000 AS s
  FROM reactions, range(0, 5) t(k) WHERE event_time IS NOT NULL
), c AS (SELECT s, emoji_type, count(*) AS n FROM exploded GROUP BY ALL),
totals AS (SELECT s, sum(n) AS total FROM c GROUP BY s),
leaders AS (
  SELECT s, emoji_type AS leader, n AS leader_count FROM c WHERE emoji_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s ORDER BY n DESC, encode(emoji_type)) = 1
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, leader, leader_count, total
FROM leaders JOIN totals USING (s)
"""

WINNER_STREAKS_SQL = WINNERS_CTE_SQL + """
, runs AS (
  SELECT *, epoch_us(window_start) // 2000000
            - row_number() OVER (PARTITION BY max_emoji ORDER BY window_start) AS grp
  FROM winners
)
SELECT min(window_start) AS streak_start, max(window_end) AS streak_end, max_emoji,
       count(*) AS windows, sum(max_count) AS reactions
FROM runs GROUP BY max_emoji, grp HAVING count(*) >= 5
"""

USER_REACTION_BURSTS_SQL = REACTIONS_CTE_SQL + """
, r AS (SELECT user_id, emoji_type, event_time FROM reactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                   OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) >= INTERVAL 30 SECOND
                 THEN 1 ELSE 0 END AS starts
  FROM r
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM flagged
), per_emoji AS (
  SELECT user_id, burst, emoji_type, count(*) AS n FROM numbered WHERE emoji_type IS NOT NULL GROUP BY ALL
), top AS (
  SELECT user_id, burst, emoji_type AS top_emoji FROM per_emoji
  QUALIFY row_number() OVER (PARTITION BY user_id, burst ORDER BY n DESC, encode(emoji_type)) = 1
)
SELECT b.user_id, min(b.event_time) AS burst_start, max(b.event_time) AS burst_last, count(*) AS reactions,
       any_value(t.top_emoji) AS top_emoji
FROM numbered b LEFT JOIN top t USING (user_id, burst)
GROUP BY b.user_id, b.burst HAVING count(*) >= 10
"""

UNKNOWN_EMOJI_COUNTS_SQL = REACTIONS_CTE_SQL + """
SELECT r.emoji_type, CASE WHEN c.emoji IS NOT NULL THEN 'retired' ELSE 'unknown' END AS kind,
       count(*) AS records, count(DISTINCT r.user_id) AS users
FROM reactions r LEFT JOIN emoji_catalog c ON c.emoji = r.emoji_type
WHERE r.emoji_type IS NOT NULL AND r.emoji_type NOT IN (SELECT emoji FROM emoji_catalog WHERE active)
GROUP BY ALL
"""

HEAVY_HITTER_USERS_SQL = REACTIONS_CTE_SQL + """
SELECT rank::INT AS rank, user_id, est_count FROM (
  SELECT user_id, count(*) AS est_count, row_number() OVER (ORDER BY count(*) DESC, encode(user_id)) AS rank
  FROM reactions WHERE user_id IS NOT NULL GROUP BY user_id
) WHERE rank <= 20
"""

SESSION_FEED_SUMMARY_SQL = WINNERS_CTE_SQL + """
, feed AS (
  SELECT c.session_id, w.max_emoji
  FROM client_sessions c JOIN winners w
    ON w.window_end >= c.joined_at::TIMESTAMP AND (c.left_at IS NULL OR w.window_end < c.left_at::TIMESTAMP)
  WHERE c.leaf_topic IN ('c1s1','c1s2','c1s3','c2s1','c2s2','c2s3','c3s1','c3s2','c3s3')
), per_emoji AS (SELECT session_id, max_emoji, count(*) AS n FROM feed GROUP BY ALL),
agg AS (
  SELECT session_id, sum(n) AS received, count(*) AS distinct_emoji,
         arg_min(max_emoji, (-n, encode(max_emoji))) AS top_emoji
  FROM per_emoji GROUP BY session_id
)
SELECT c.session_id, c.user_id, c.leaf_topic, coalesce(a.received, 0) AS received,
       coalesce(a.distinct_emoji, 0) AS distinct_emoji, a.top_emoji
FROM client_sessions c LEFT JOIN agg a USING (session_id)
"""

SESSION_CONCURRENCY_SQL = """
WITH s AS (
  SELECT session_id, user_id, leaf_topic, joined_at::TIMESTAMP AS j, left_at::TIMESTAMP AS l FROM client_sessions
  WHERE leaf_topic IS NOT NULL AND (left_at IS NULL OR left_at >= joined_at)
), b AS (
  SELECT date_trunc('minute', min(j) + INTERVAL 59999999 MICROSECOND) AS lo,
         date_trunc('minute', max(greatest(j, coalesce(l, j)))) AS hi FROM s
), m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM b)
SELECT m.minute, s.leaf_topic, count(*) AS sessions, count(DISTINCT s.user_id) AS users
FROM m JOIN s ON s.j <= m.minute AND (s.l IS NULL OR m.minute < s.l)
GROUP BY ALL
"""

LEAF_DELIVERY_COUNTS_SQL = WINNERS_CTE_SQL + """
, leaves AS (SELECT unnest(['c1s1','c1s2','c1s3','c2s1','c2s2','c2s3','c3s1','c3s2','c3s3']) AS leaf_topic),
sent AS (SELECT window_end::DATE AS day, count(*) AS messages FROM winners GROUP BY 1),
feed AS (
  SELECT c.session_id, c.leaf_topic, w.window_end::DATE AS day
  FROM client_sessions c JOIN winners w
    ON w.window_end >= c.joined_at::TIMESTAMP AND (c.left_at IS NULL OR w.window_end < c.left_at::TIMESTAMP)
  WHERE c.leaf_topic IN (SELECT leaf_topic FROM leaves)
), delivered AS (
  SELECT leaf_topic, day, count(*) AS deliveries, count(DISTINCT session_id) AS sessions FROM feed GROUP BY ALL
)
SELECT l.leaf_topic, s.day, s.messages, coalesce(d.deliveries, 0) AS deliveries, coalesce(d.sessions, 0) AS sessions
FROM leaves l CROSS JOIN sent s LEFT JOIN delivered d ON d.leaf_topic = l.leaf_topic AND d.day = s.day
"""

REACTION_QUARANTINE_SQL = REACTIONS_CTE_SQL + """
SELECT record_id, reason, value AS raw, received_at FROM (
  SELECT *, CASE
    WHEN NOT coalesce(json_valid(value), false) THEN 'not_json'
    WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
    WHEN user_id IS NULL THEN 'no_user'
    WHEN emoji_type IS NULL THEN 'no_emoji'
    WHEN emoji_type NOT IN (SELECT emoji FROM emoji_catalog WHERE active) THEN 'unknown_emoji'
    WHEN event_time IS NULL THEN 'bad_time'
  END AS reason FROM reactions
) WHERE reason IS NOT NULL
"""

INCIDENT_TIMELINE_SQL = REACTIONS_CTE_SQL + """
, r AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS minute, count(*) AS reactions
        FROM reactions WHERE event_time IS NOT NULL GROUP BY 1),
logs AS (
  SELECT log_level, CASE WHEN timestamp IS NULL OR isnan(timestamp) OR isinf(timestamp) OR timestamp < 0
                              OR timestamp >= 253402300800 THEN NULL
                         ELSE make_timestamp(round(timestamp * 1000000)::BIGINT) END AS event_time
  FROM log_msgs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY log_id) = 1
), e AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS minute, count(*) AS error_logs
         FROM logs WHERE event_time IS NOT NULL AND upper(trim(log_level)) = 'ERROR' GROUP BY 1),
cut AS (SELECT max(received_at)::TIMESTAMP AS as_of FROM heartbeat_msgs),
arr AS (SELECT DISTINCT node_id, received_at::TIMESTAMP AS t FROM heartbeat_msgs WHERE received_at IS NOT NULL),
gaps AS (SELECT node_id, t, lead(t) OVER (PARTITION BY node_id ORDER BY t) AS nxt FROM arr),
alerts AS (SELECT node_id, t + INTERVAL 9 SECOND AS failed_at FROM gaps, cut
           WHERE epoch_us(coalesce(nxt, as_of)) - epoch_us(t) > 9000000),
f AS (SELECT time_bucket(INTERVAL 1 MINUTE, failed_at) AS minute, count(*) AS failures,
             count(DISTINCT node_id) AS failing_nodes FROM alerts GROUP BY 1)
SELECT coalesce(r.minute, e.minute, f.minute) AS minute, coalesce(r.reactions, 0) AS reactions,
       coalesce(e.error_logs, 0) AS error_logs, coalesce(f.failures, 0) AS failures,
       coalesce(f.failing_nodes, 0) AS failing_nodes
FROM r FULL JOIN e ON r.minute = e.minute FULL JOIN f ON f.minute = coalesce(r.minute, e.minute)
"""

