"""Starting, draining and measuring streaming queries; idempotent batch writers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a query. With ``once`` it reads all available input and stops.

    ``once`` uses ``availableNow``: the input present at start is processed in
    one or more micro-batches (respecting per-trigger limits) and the query
    stops, which suits scheduled runs and replays. Otherwise the query keeps
    running with a processing-time trigger of ``interval``.
    """
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
        return query
    return writer.trigger(processingTime=interval or "2 seconds").start()


def first_deliveries(rows: DataFrame, keys: Sequence[str], remember: str = "1 day") -> DataFrame:
    """The first of all rows of a stream that share ``keys``.

    Keys are remembered for ``remember`` of the time at which they were processed, which
    bounds the state. That time never runs behind, so a row that has not
    been seen before passes however old its own timestamps are.
    """
    timed = rows.withColumn("_processed_at", F.current_timestamp()).withWatermark("_processed_at", remember)
    return timed.dropDuplicatesWithinWatermark(list(keys)).drop("_processed_at")


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows that stateful operators dropped as late, over the query's recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output below ``path``."""
    return f"{path}/batch={batch_id:012d}"


def idempotent_writer(
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    fmt: str = "parquet",
    partition_by: dict[str, str] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several outputs of each micro-batch.

    ``outputs`` maps a target folder to a transform of the batch. Each output
    goes to ``<folder>/batch=<id>`` in overwrite mode, so a replayed batch
    replaces its own earlier attempt instead of adding rows. Empty batches
    write nothing.
    """
    partition_by = partition_by or {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            for path, transform in outputs.items():
                writer = transform(batch).write.mode("overwrite")
                if path in partition_by:
                    writer = writer.partitionBy(partition_by[path])
                writer.format(fmt).save(batch_folder(path, batch_id))
        finally:
            batch.unpersist()

    return write_batch
