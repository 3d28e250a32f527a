"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's method over all vectors. Parts live in
partitions by (position, entry, salt). An entry's owners add up the parts that
reside with them; only the sums leave the partition. When an entry has moved,
parts that are now nearest to another one migrate there in the next shuffle, and
all others stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.linking import lookup
from pulsewire.sources.store import materialize

# Whole-number components beyond this are set to it, so that squared distances fit in 64 bits.
LARGEST = 1 << 26


def nearest(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find each part's nearest entry (ties: the lower one), its squared distance, and whether the entry changed."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before = (batch.column(name).to_numpy() for name in ("position", "entry"))
            parts = batch.column("part").flatten().to_numpy().reshape(len(position), -1).astype(np.int64)
            entry, error = np.zeros(len(position), np.int32), np.zeros(len(position), np.int64)
            for place in np.unique(position):
                rows, book = np.flatnonzero(position == place), codebooks[place]
                own = parts[rows]
                # Squared distance less the part's own square, which is the same for all entries.
                distance = (book * book).sum(1) - 2 * (own @ book.T)
                entry[rows] = distance.argmin(1)
                error[rows] = distance[np.arange(len(rows)), entry[rows]] + (own * own).sum(1)
            columns = [batch.column(name) for name in ("row", "vector", "position", "part")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(entry), pa.array(error), pa.array(entry != before)],
                names=["row", "vector", "position", "part", "entry", "error", "moved"],
            )

    return assign


def updated(codebooks: np.ndarray, members: DataFrame) -> np.ndarray:
    """Each entry as the mean of its members, rounded down; entries without members stay."""
    width = codebooks.shape[2]
    sums = members.groupBy("position", "entry").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.get("part", F.lit(i)).cast("bigint")) for i in range(width))).alias("total")
    )
    fresh = codebooks.copy()
    for row in sums.collect():  # one row per codebook entry at most
        fresh[row.position, row.entry] = [total // row.n for total in row.total]
    return fresh


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding and any other columns), and the codebooks they refer to.

    Rows whose vector is null or holds a null or non-finite component are left
    out. A component x becomes the whole number ``floor(scale * x)``. Shorter
    vectors are filled up with zeros, so that all fall into ``parts`` parts of
    equal width. The codebooks start from the ``entries`` smallest vec_ids (null
    last, ties by vector; fewer if there are fewer rows). Repeated rows count as
    often as they are there. An empty table gives no codes.

    Returns ``vector`` (a struct of all columns but the embedding), ``code`` (the
    parts' entries as hex digits) and ``error`` (squared distances added up); the
    codebooks have the axes part, entry and component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    width = max(1, -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("embedding")))

    # The smallest ids are found first, so that only few vectors are sorted whole.
    ids = [r.vec_id for r in kept.select("vec_id").orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).collect()]
    known = [i for i in ids if i is not None]
    low = F.col("vec_id") <= F.lit(max(known, default=None))
    first = kept.where(F.coalesce(low, F.lit(len(known) < len(ids)))).select("vec_id", filled.alias("whole"))
    start = [r.whole for r in first.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)

    others = [F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("whole", i * width + 1, F.lit(width)))
    rows = kept.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("vector"), filled.alias("whole"))
    rows = rows.select("row", "vector", F.posexplode(cut).alias("position", "part"))
    # A vector's other columns travel with its first part only.
    rows = rows.select("row", F.when(F.col("position") == 0, F.col("vector")).alias("vector"), "position", "part", F.lit(-1).alias("entry"))
    schema = rows.select("row", "vector", "position", "part", "entry", F.lit(0).cast("bigint").alias("error"), F.lit(True).alias("moved")).schema

    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("row"), F.lit(-(-4 * partitions // parts)))

    def settled(parts_to_move: DataFrame) -> DataFrame:
        return materialize(parts_to_move.repartition("position", "entry", salt))

    members = settled(rows.mapInArrow(nearest(codebooks), schema))
    for _ in range(rounds - 1):
        codebooks = updated(codebooks, members)
        marked = materialize(members.mapInArrow(nearest(codebooks), schema))
        members = marked.where(~F.col("moved")).union(settled(marked.where("moved")))
    if rounds > 0:
        codebooks = updated(codebooks, members)
    final = members.mapInArrow(nearest(codebooks), schema)
    digits = max(2, len(f"{entries - 1:x}"))
    joined = final.groupBy("row").agg(
        F.first("vector", ignorenulls=True).alias("vector"),
        F.array_sort(F.collect_list(F.struct("position", "entry"))).alias("places"),
        F.sum("error").alias("error"),
    )
    code = F.array_join(F.transform("places", lambda p: F.lower(F.lpad(F.hex(p.entry), digits, "0"))), "")
    return joined.select("vector", code.alias("code"), "error"), codebooks


def code_digests(vectors: DataFrame) -> DataFrame:
    """Code and error of each vector, the error of all vectors with its label, and a digest of the codebooks.

    Null labels count as one label; rows that :func:`compress` leaves out are not listed.
    """
    coded, codebooks = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    label = F.col("vector.label")
    keyed = coded.select("vector.vec_id", "code", "error", label.isNull().alias("unlabelled"), F.coalesce(label.cast("string"), F.lit("")).alias("label"))
    keyed = materialize(keyed)
    totals = keyed.groupBy("unlabelled", "label").agg(F.sum("error").alias("label_error"))
    found = lookup(keyed, totals, ["unlabelled", "label"])
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
