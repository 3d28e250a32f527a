"""Winners tables: a day-partitioned backfill and an incrementally merged table.

``backfill_winners`` recomputes winners from stored records and replaces only
the days it recomputed (dynamic partition overwrite), so reruns are
idempotent. ``start_winner_upsert`` keeps a table current from a stream: each
micro-batch's records are added to a records table partitioned by event day,
the windows the batch touches are recounted from all records seen so far
(reading only those days), and the recounted winners replace their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.config import WINDOW_SIZE
from pulsewire.functions.times import floor_time, utc_date
from pulsewire.operators import reactions as R
from pulsewire.sources import store as S
from pulsewire.streaming.runner import batch_folder, run

WINNER_SCHEMA = (
    "window_start timestamp, window_end timestamp, max_emoji string, max_count bigint, updated_record bigint"
)


def backfill_winners(
    msgs: DataFrame, table: str, size: str = WINDOW_SIZE, days: Sequence[str] | None = None
) -> None:
    """Recompute winners (optionally only for ``days``) and replace those days in ``table``."""
    reactions = R.timed_reactions(msgs, keep=("record_id",))
    if days is not None:
        reactions = reactions.where(utc_date("event_time").isin([F.lit(d).cast("date") for d in days]))
    winners = R.window_winners(R.window_counts(reactions, size))
    S.write_partitioned(winners.withColumn("win_date", utc_date("window_start")), table, "win_date", replace_days=True)


def recount(records: DataFrame, windows: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Winners of ``windows`` from ``records``, with the largest contributing record id."""
    touched = records.withColumn("window_start", floor_time("event_time", size)).join(windows, "window_start", "left_semi")
    counts = R.window_counts(touched, size)
    winners = R.window_winners(counts)
    latest = touched.groupBy(floor_time("event_time", size).alias("window_start")).agg(
        F.max("record_id").alias("updated_record")
    )
    return winners.join(latest, "window_start")


def start_winner_upsert(
    msgs: DataFrame, records: str, table: str, checkpoint: str, size: str = WINDOW_SIZE, once: bool = True
):
    """Standing job: merge each micro-batch's recounted windows into the winners table.

    The table is kept in buckets by UTC day, so a micro-batch rewrites only the days that it changes.
    """

    def replace(current: DataFrame, changes: DataFrame) -> DataFrame:
        return current.join(changes, "window_start", "left_anti").unionByName(changes)

    winners = S.KeyedTable(table, WINNER_SCHEMA, replace, utc_date("window_start").cast("string"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        timed = R.timed_reactions(batch, keep=("record_id",)).where(F.col("event_time").isNotNull())
        timed = timed.withColumn("day", utc_date("event_time"))
        timed.write.mode("overwrite").partitionBy("day").parquet(batch_folder(records, batch_id))
        windows = timed.select(floor_time("event_time", size).alias("window_start")).distinct()
        days = [r[0] for r in timed.select("day").distinct().collect()]
        seen = (
            spark.read.parquet(records)
            .where((F.col("batch") <= batch_id) & F.col("day").isin(days))
            .select("record_id", "emoji_type", "event_time")
            .dropDuplicates(["record_id"])
        )
        fresh = recount(seen, windows, size).select(*[c.split()[0] for c in WINNER_SCHEMA.split(", ")])
        winners.apply(fresh, batch_id)

    writer = msgs.writeStream.queryName("winner_upsert").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run(writer, once)
