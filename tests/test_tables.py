"""Maintained tables: day-replacing backfill and upserts independent of batch boundaries (made-up rows)."""

from __future__ import annotations

from pulsewire.sources import store as S
from pulsewire.sources.tables import SCHEMAS
from pulsewire.streaming import liveness_jobs as LJ
from pulsewire.streaming import winner_tables as WT
from tests.conftest import reaction_rows, spark_rows, ts, write_tables

DAY = 86400


def test_quarantine_split_keeps_every_record_once(spark, tmp_path):
    from pulsewire.operators import reactions as R
    from tests.conftest import data_dir

    base = data_dir("odd")
    msgs = R.dedup(spark.read.parquet(f"{base}/reaction_msgs.parquet"))
    checked = R.validate(msgs, spark.read.parquet(f"{base}/emoji_catalog.parquet"))
    clean, quarantine = S.write_checked(checked, str(tmp_path / "checked"))
    clean_ids = [r.record_id for r in spark.read.parquet(clean).select("record_id").collect()]
    bad_ids = [r.record_id for r in spark.read.parquet(quarantine).select("record_id").collect()]
    assert spark.read.parquet(quarantine).where("reason IS NULL").count() == 0
    assert sorted(clean_ids + bad_ids) == sorted(r.record_id for r in msgs.select("record_id").collect())


def test_replayed_batch_replaces_its_output(spark, tmp_path):
    from pulsewire.streaming.runner import idempotent_writer

    out = str(tmp_path / "out")
    write = idempotent_writer({out: lambda b: b.select("id")})
    batch = spark.range(5)
    write(batch, 3)
    write(batch, 3)  # the same micro-batch after a restart
    write(spark.range(5, 7), 4)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(7))


def _table(spark, path):
    return spark.read.parquet(path).select("win_date", "window_start", "max_emoji", "max_count")


def test_backfill_replaces_only_recomputed_days(spark, tmp_path):
    items = [("🔥", 0), ("🔥", 1), ("😂", DAY), ("😂", DAY + 1)]
    base = write_tables(spark, str(tmp_path / "v1"), reaction_msgs=reaction_rows(items))
    table = str(tmp_path / "winners")
    WT.backfill_winners(spark.read.parquet(f"{base}/reaction_msgs.parquet"), table)
    first = spark_rows(_table(spark, table))
    WT.backfill_winners(spark.read.parquet(f"{base}/reaction_msgs.parquet"), table)
    assert spark_rows(_table(spark, table)) == first  # a rerun gives the same table

    # New data for both days, but only the second day is recomputed.
    items2 = items + [("🐐", DAY), ("🐐", DAY), ("🐐", DAY), ("🐐", 0), ("🐐", 0), ("🐐", 0)]
    base2 = write_tables(spark, str(tmp_path / "v2"), reaction_msgs=reaction_rows(items2))
    WT.backfill_winners(spark.read.parquet(f"{base2}/reaction_msgs.parquet"), table, days=[str(ts(DAY).date())])
    got = {(r.win_date, r.max_emoji) for r in _table(spark, table).collect()}
    assert got == {(ts(0).date(), "🔥"), (ts(DAY).date(), "🐐")}


def _stream_in_batches(spark, folder, rows, size):
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start : start + size], SCHEMAS["reaction_msgs"]).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
    return spark.readStream.schema(SCHEMAS["reaction_msgs"]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_winner_upsert_is_independent_of_batches(spark, tmp_path):
    items = [("🔥", s) for s in range(0, 20)] + [("😂", s) for s in range(0, 20, 2)] + [("😂", 1), ("😂", 1)]
    rows = reaction_rows(items)
    rows = rows + rows[:3]  # repeated deliveries
    results = []
    for size in (7, 50):
        work = tmp_path / f"b{size}"
        stream = _stream_in_batches(spark, str(work / "src"), rows, size)
        WT.start_winner_upsert(stream, str(work / "records"), str(work / "winners"), str(work / "ck"))
        results.append(spark_rows(S.read_keyed(spark, str(work / "winners"), WT.WINNER_SCHEMA)))
    assert results[0] == results[1]
    by_start = {r[0]: r for r in results[0]}
    assert len(by_start) == len(results[0]) == 10
    assert by_start[ts(0).isoformat()][2:4] == ("😂", 3)  # 😂 at 0 and twice at 1 beat 🔥's two


def test_status_upsert_is_independent_of_batches(spark, tmp_path):
    beats = [(n, "client", "HEARTBEAT", "UP", "s", ts(s)) for n in (1, 2) for s in range(0, 60, 3)]
    beats = beats[::-1] + [(None, "client", "HEARTBEAT", "UP", "s", ts(5))]  # out of order, one without node
    results = []
    for size in (5, 100):
        folder = str(tmp_path / f"src{size}")
        for start in range(0, len(beats), size):
            spark.createDataFrame(beats[start : start + size], SCHEMAS["heartbeat_msgs"]).coalesce(1).write.mode(
                "append"
            ).parquet(folder)
        stream = spark.readStream.schema(SCHEMAS["heartbeat_msgs"]).option("maxFilesPerTrigger", 1).parquet(folder)
        table = str(tmp_path / f"status{size}")
        LJ.start_status_upsert(stream, table, str(tmp_path / f"ck{size}"))
        results.append(spark_rows(S.read_keyed(spark, table, LJ.STATUS_SCHEMA)))
    assert results[0] == results[1]
    assert [r[0] for r in results[0]] == [1, 2]
    assert all(r[1] == ts(0).isoformat() and r[2] == ts(57).isoformat() and r[3] == 20 for r in results[0])
