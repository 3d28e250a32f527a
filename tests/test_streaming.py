"""Standing jobs: late data, stream equals batch on closed windows, restarts, alerts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulsewire.operators import liveness as V
from pulsewire.plans import stream_queries as sq
from pulsewire.sources.tables import SCHEMAS
from pulsewire.sources.topics import Topics
from pulsewire.streaming import liveness_jobs as LJ
from pulsewire.streaming import reaction_jobs as RJ
from pulsewire.streaming.runner import dropped_by_watermark
from tests.conftest import data_dir, reaction_rows, spark_rows, ts


def append_file(spark, folder, rows):
    """Add one Parquet file of reaction records to ``folder`` (a new file per call)."""
    spark.createDataFrame(rows, SCHEMAS["reaction_msgs"]).coalesce(1).write.mode("append").parquet(folder)


def reaction_stream(spark, folder, per_trigger=1):
    return spark.readStream.schema(SCHEMAS["reaction_msgs"]).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def test_late_rows_across_batches(spark, tmp_path):
    src = str(tmp_path / "src")
    batches = [[("a", 0), ("a", 1), ("b", 5)], [("c", 1), ("b", 6)], [("d", 1), ("b", 10)]]
    record = 0
    for batch in batches:
        rows = []
        for emoji, sec in batch:
            record += 1
            (row,) = reaction_rows([(emoji, sec)])
            rows.append((record, 0, row[2], ts(sec)))
        append_file(spark, src, rows)
    query = RJ.start_window_counts(reaction_stream(spark, src), str(tmp_path / "out"), str(tmp_path / "ck"))
    got = sorted((r.window_start, r.emoji_type, r.reaction_count) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [(ts(0), "a", 2), (ts(0), "c", 1), (ts(4), "b", 1), (ts(6), "b", 1)]
    assert dropped_by_watermark(query) >= 1  # d@1 came after the watermark passed its window


def test_failure_stream_equals_batch(spark, tmp_path):
    base = data_dir("sf0.01")
    alerts = sq.node_failure_stream(spark, base)
    hb = spark.read.parquet(os.path.join(base, "heartbeat_msgs.parquet"))
    as_of = F.lit(hb.select(F.max("received_at")).first()[0]).cast("timestamp") - F.expr("INTERVAL 1 SECOND")
    batch = V.node_failures(hb, "9 seconds", as_of).select("node_id", "last_seen", "failed_at")
    assert spark_rows(alerts.select(*batch.columns)) == spark_rows(batch)


def test_failure_stream_timeout_edge(spark, tmp_path):
    plan = [(1, range(0, 31, 3)), (2, [0, 9, 19, 21]), (3, [0, 3])]
    rows = [(n, "client", "HEARTBEAT", "UP", "s", ts(s)) for n, secs in plan for s in secs]
    topics = Topics(str(tmp_path / "topics"))
    hb = spark.createDataFrame(rows, SCHEMAS["heartbeat_msgs"])
    LJ.start_heartbeat_routing(_as_stream(spark, hb, str(tmp_path / "src")), topics, str(tmp_path / "ck1"))
    LJ.start_failure_alerts(spark, topics, str(tmp_path / "alerts"), str(tmp_path / "ck2"))
    got = sorted((r.node_id, r.last_seen, r.failed_at) for r in spark.read.parquet(str(tmp_path / "alerts")).collect())
    assert got == [(2, ts(9), ts(18)), (3, ts(3), ts(12))]


def _as_stream(spark, df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.readStream.schema(df.schema).parquet(folder)
