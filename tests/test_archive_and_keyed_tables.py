"""The reaction archive, erasure of users, and tables that merge batches by key (made-up rows)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulsewire.sources import store as S
from pulsewire.sources.tables import SCHEMAS
from pulsewire.streaming import liveness_jobs as LJ
from pulsewire.streaming import reaction_archive as RA
from tests.conftest import forget_last_commit, ts

DAY = 86400


def post(i, user, day=0, raw=None):
    return (i, i % 3, raw or f'{{"user_id": "{user}", "emoji_type":"a"}}', ts(day * DAY + i))


def archived(spark, tmp_path, *batches):
    source, archive = str(tmp_path / "source"), str(tmp_path / "archive")
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["reaction_msgs"]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["reaction_msgs"]).parquet(source)
        RA.start_topic_archive(stream, archive, str(tmp_path / "ck"))
    return archive


def files(archive):
    found = {}
    for folder, _, names in os.walk(archive):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


def test_archive_holds_repeated_and_late_records_once(spark, tmp_path):
    first = [post(i, "user_1", day=i % 2) for i in range(10)]
    archive = archived(spark, tmp_path, first, first[3:5] + [post(20, "user_2")], [post(21, "user_3", day=-5), *first[:2]])
    forget_last_commit(str(tmp_path / "ck"))
    archived(spark, tmp_path, [post(22, "user_3")])
    ids = [r.record_id for r in RA.read_reaction_archive(spark, archive).collect()]
    assert sorted(ids) == [*range(10), 20, 21, 22]


def test_erasure_leaves_no_trace_and_other_days_untouched(spark, tmp_path):
    rows = [
        post(1, "user_7"), post(2, "user_70"), post(3, "user_1"), post(4, "", raw='{"user_id":"user_7","emoji'),
        post(5, "", raw='"user_7"'), post(6, "", raw='{"user_id":"user_1","friend":"user_7"}'), post(7, "", raw='{"user_id":"user_70","emo'),
        post(8, "", raw='{"user_id":"user\\u005f7"}'), post(9, "user_1", day=1), post(10, "user_7", day=2), post(11, "", raw="[user_7]"),
    ]
    archive = archived(spark, tmp_path, rows, [post(12, "user_1"), post(13, "user_7", day=3)])
    before = files(archive)
    values = {r.record_id: r.value for r in RA.read_reaction_archive(spark, archive).collect()}
    report = {str(r.arrival_date): (r.erased, r.kept) for r in RA.erase_users(spark, archive, ["user_7"]).collect()}
    assert report == {"2024-01-01": (5, 5), "2024-01-02": (0, 1), "2024-01-03": (1, 0), "2024-01-04": (1, 0)}
    left = {r.record_id: r.value for r in RA.read_reaction_archive(spark, archive).collect()}
    assert left == {i: values[i] for i in (2, 3, 6, 7, 9, 12)}
    after = files(archive)
    raw = spark.read.schema("value string").option("recursiveFileLookup", "true").parquet(archive)
    assert raw.count() == len(left)
    assert {p: t for p, t in before.items() if "2024-01-02" in p}.items() <= after.items()
    assert RA.erase_users(spark, archive, ["user_7"]).agg(F.sum("erased")).first()[0] == 0
    assert files(archive) == after


def test_keyed_table_rewrites_only_touched_buckets(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "node_id bigint, last_seen timestamp, beat_count bigint"
    table = S.KeyedTable(path, schema, LJ.merge_last_seen, S.bucket_of("node_id"))

    def changes(*nodes):
        return spark.createDataFrame([(n, ts(1), 1) for n in nodes], schema)

    def counts():
        return {r.node_id: r.beat_count for r in S.read_keyed(spark, path, schema).collect()}

    table.apply(changes(*range(200), None), 0)
    table.apply(changes(5), 1)
    assert len(os.listdir(f"{path}/v=1")) <= 3  # one bucket and the marker
    table.apply(changes(5, None), 2)
    table.apply(changes(5, None), 2)  # the same batch again
    assert counts() == dict.fromkeys(range(200), 1) | {5: 3, None: 2}
    for version in range(3, 8):
        table.apply(changes(5), version)
    assert counts()[5] == 8
    # Versions 0 and 2 hold other nodes' buckets; of the rest only the last two stay.
    assert sorted(os.listdir(path)) == ["v=0", "v=2", "v=6", "v=7"]
    table.apply(spark.createDataFrame([], schema), 8)
    assert counts()[5] == 8


def test_last_seen_counts_late_beats_and_repeats_once(spark, tmp_path):
    source = str(tmp_path / "beats")
    for beats in ([(1, 50), (2, 10)], [(1, 20), (1, 50)], [(1, 1), (2, 10), (None, 3)]):
        rows = [(n, "client", "HEARTBEAT", "UP", "s", ts(s * 3600)) for n, s in beats]
        spark.createDataFrame(rows, SCHEMAS["heartbeat_msgs"]).coalesce(1).write.mode("append").parquet(source)
        LJ.start_last_seen(spark.readStream.schema(SCHEMAS["heartbeat_msgs"]).parquet(source), str(tmp_path / "table"), str(tmp_path / "ck"))
    got = {r.node_id: (r.last_seen, r.beat_count) for r in S.read_keyed(spark, str(tmp_path / "table"), LJ.LAST_SEEN_SCHEMA).collect()}
    assert got == {1: (ts(50 * 3600), 3), 2: (ts(10 * 3600), 1), None: (ts(3 * 3600), 1)}
