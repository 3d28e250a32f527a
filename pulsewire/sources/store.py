"""Day-partitioned stores and working folders on the shared file system.

Stores are Parquet tables partitioned by a date column, so a read for a range
of days lists and scans only those partitions. Working folders for job outputs
and streaming checkpoints live below the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.config import WORK_SUBDIR, checkpoint_root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    For results that a plan uses more than once (a scalar bound and a join,
    or both sides of a self-join): without this the whole upstream pipeline
    runs once per use. The data goes to the shared checkpoint folder, so a
    lost executor does not lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_checked(checked: DataFrame, path: str, reason: str = "reason") -> tuple[str, str]:
    """Write validated records in one pass: ``status=clean`` and ``status=quarantine`` folders.

    Rows with a null ``reason`` are clean. Returns the two folders; together
    they hold every input row exactly once.
    """
    status = F.when(F.col(reason).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    return f"{path}/status=clean", f"{path}/status=quarantine"


def quarantine(checked: DataFrame, path: str) -> DataFrame:
    """Write validated records with ``write_checked`` and return the failing ones, which may be none."""
    write_checked(checked, path)
    stored = checked.sparkSession.read.schema(checked.schema.add("status", "string")).parquet(path)
    return stored.where("status = 'quarantine'").drop("status")


def write_partitioned(df: DataFrame, path: str, date_col: str, replace_days: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``date_col``.

    With ``replace_days`` only the days present in ``df`` are overwritten and
    all other days are left untouched (dynamic partition overwrite); otherwise
    rows are appended.
    """
    # A large day is written by several tasks; small ones are not scattered over many files.
    writer = df.hint("rebalance", F.col(date_col)).write.partitionBy(date_col)
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def read_days(
    spark: SparkSession,
    path: str,
    date_col: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Read a day-partitioned store, only the days in ``[start, end]``.

    Without bounds every row is returned, null days included; with any bound
    null days are left out. The filter is on the partition column, so Spark
    prunes partitions before listing files.
    """
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stored_days(spark: SparkSession, path: str, date_col: str) -> list[str]:
    """The days that a day-partitioned store holds, in order; found from its folders alone."""
    fs, hpath = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    days = [n.removeprefix(f"{date_col}=") for n in names if n.startswith(f"{date_col}=")]
    return sorted(d for d in days if not d.startswith("__"))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it is there."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


# Keyed tables are split into this many buckets; a merge rewrites only those it touches.
BUCKETS = 64


def bucket_of(*keys: str) -> Column:
    """The bucket of a key in a keyed table."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string")


def current_buckets(spark: SparkSession, path: str, before: int | None = None) -> dict[str, int]:
    """The version that holds each bucket's current state in the keyed table at ``path``.

    A table keeps version ``n`` of its changed buckets in ``<path>/v=<n>/bucket=<b>``. A
    version counts once its ``_SUCCESS`` marker exists, so a half-written one is never
    read. With ``before``, only versions below it count: a repeated batch ``n``
    merges into what was there before it, never into its own earlier attempt.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    current: dict[str, int] = {}
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith("v=")]
    for folder in sorted(folders, key=lambda f: int(f.getName()[2:])):
        version = int(folder.getName()[2:])
        inside = [s.getPath().getName() for s in fs.listStatus(folder)]
        if "_SUCCESS" in inside and (before is None or version < before):
            current |= {name.removeprefix("bucket="): version for name in inside if name.startswith("bucket=")}
    return current


def read_keyed(
    spark: SparkSession, path: str, schema: str, before: int | None = None, buckets: Sequence[str] | None = None
) -> DataFrame:
    """The current rows of a keyed table (empty with ``schema`` when none), or those of some ``buckets``."""
    current = current_buckets(spark, path, before)
    wanted = [f"{path}/v={v}/bucket={b}" for b, v in current.items() if buckets is None or b in buckets]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*wanted)


class KeyedTable:
    """A table that a job keeps current by merging batches of changes into it, by key.

    ``merge`` combines current rows and changes into the new rows of their keys. ``bucket``
    assigns rows to buckets by their key. Only buckets that a batch touches are read and
    written anew, so its work does not grow with the table. Superseded
    versions are removed one batch later, if this job wrote them since it was started.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame], bucket: Column):
        self.path, self.schema, self.merge, self.bucket = path, schema, merge, bucket
        self.written: list[int] = []

    def apply(self, changes: DataFrame, version: int) -> None:
        """Merge ``changes`` as batch ``version``; doing it again replaces the first attempt."""
        spark = changes.sparkSession
        changes = changes.persist()
        try:
            touched = [r[0] for r in changes.select(self.bucket).distinct().collect()]
            if not touched:
                return
            current = read_keyed(spark, self.path, self.schema, before=version, buckets=touched)
            merged = self.merge(current, changes).withColumn("bucket", self.bucket)
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/v={version}")
        finally:
            changes.unpersist()
        self._remove_superseded(spark, version)
        self.written.append(version)

    def _remove_superseded(self, spark: SparkSession, version: int) -> None:
        # A repeated batch needs the state before it, which stays until the next one.
        needed = set(current_buckets(spark, self.path, before=version).values()) | {version}
        for old in [v for v in self.written if v not in needed]:
            fs, folder = _fs(spark, f"{self.path}/v={old}")
            fs.delete(folder, True)
            self.written.remove(old)
