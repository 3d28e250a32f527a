"""Joins that survive hot keys, samples, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.sources.store import materialize

# Links that one task can contract at once; a worker takes about 200 bytes for each.
LINKS_PER_TASK = 100_000


def lookup(rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which holds each key once, when a key may hold many rows.

    A table that was just grouped by the key is already partitioned by it, and
    Spark would then send all rows of a hot key to one task. Joining on a hash
    of the key as well makes Spark shuffle both sides for this join alone, and
    so adaptive execution can split the hot partition.
    """
    key = F.xxhash64(*on)
    joined = rows.withColumn("_key_hash", key).join(table.withColumn("_key_hash", key), ["_key_hash", *on], how)
    return joined.drop("_key_hash")


def if_small(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """``table``, marked to be sent to all tasks if it has at most ``rows`` rows; larger ones are shuffled.

    The rows should be short, and the table cheap to read or materialized, as it is counted first.
    """
    return F.broadcast(table) if table.count() <= rows else table


def hash_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """One row for each of the ``size`` lowest distinct values of ``key``, a 64-bit hash.

    The values are chosen first and sent to all tasks, so only chosen rows are
    moved. A text with very many copies takes one place, not all of them.
    """
    chosen = rows.select(key.alias("_sampled")).distinct().orderBy("_sampled").limit(size)
    return rows.withColumn("_sampled", key).join(F.broadcast(chosen), "_sampled", "left_semi").dropDuplicates(["_sampled"]).drop("_sampled")


def left_out(docs: DataFrame, content: Column, others: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the rows named in ``others``, and with one row for each name in ``repeated``.

    Rows are named by ``id`` (their doc_id, which may be null) and ``content``, a hash of
    the text. While few rows are named, the names go to the documents and no text is moved.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), content.alias("content"))

    def joined(rows: DataFrame, names: DataFrame, how: str) -> DataFrame:
        names = names.select(F.col("id").alias("other_id"), F.col("content").alias("other"))
        return rows.join(names, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("content") == F.col("other")), how)

    rest = joined(rows, if_small(materialize(others)), "left_anti")
    repeated = materialize(repeated)
    if not repeated.isEmpty():
        repeated = if_small(repeated)
        once = joined(rest, repeated, "left_semi").dropDuplicates(["id", "content"])
        rest = joined(rest, repeated, "left_anti").union(once)
    return rest.select("document.*")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links from each node to its smallest connected node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while parent.get(x, x) != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i : i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([root(x) for x in part], pa.int64())], names=["node", "to"]
        )


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node`` and ``component``, its smallest node.

    ``links`` holds two bigint columns in any order; copies and self-links do no
    harm, and links with a null are ignored. Nodes that are the smallest of
    their component are not listed. An empty table gives an empty result.

    Each round contracts the links within partitions, points every node to the
    smallest neighbour, and then to that neighbour's own; the paths halve, so
    the rounds grow with the logarithm of the longest chain. As soon as the links
    left fit in one task, it contracts them all, which ends the search.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    while True:
        links = materialize(links.mapInArrow(_forest, "node bigint, to bigint"))
        if links.count() <= LINKS_PER_TASK:
            rest = links.coalesce(1).mapInArrow(_forest, "node bigint, to bigint")
            return materialize(rest).select("node", F.col("to").alias("component"))
        up = links.groupBy("node").agg(F.min("to").alias("up"))
        rest = lookup(links, up, ["node"]).where(F.col("to") != F.col("up"))
        sideways = rest.select(F.greatest("to", "up").alias("node"), F.least("to", "up").alias("to"), F.lit(1).alias("moved"))
        above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jumped = lookup(up, above, ["up"], "left").select(
            "node", F.coalesce("top", "up").alias("to"), F.col("top").isNotNull().cast("int").alias("moved")
        )
        step = materialize(sideways.union(jumped).groupBy("node", "to").agg(F.max("moved").alias("moved")))
        if not step.agg(F.max("moved")).first()[0]:
            return step.select("node", F.col("to").alias("component"))
        links = step.select("node", "to")
