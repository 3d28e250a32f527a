"""Near-duplicate vectors: exact cosine links within a label, compared tile by tile.

Unit vectors are turned so that their leading dimensions hold most of the
variance (principal components). A tile pair first adds up the leading
dimensions. What the rest can still add is at most the product of the two
remaining norms, so pairs that cannot reach the threshold drop out early and
the rest go on with the next dimensions. Tiles whose first components lie too
far apart for any link are never paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.linking import components, lookup
from pulsewire.sources.store import materialize

TILE_ROWS = 2048


def principal_axes(vectors: DataFrame, fit_rows: int) -> dict[int, np.ndarray]:
    """An orthogonal basis for each vector length, leading axes first.

    Fitted on the ``fit_rows`` vectors with the lowest id hash. The basis decides
    only how early pairs drop out, never which are linked.
    """
    sample = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(fit_rows).select("embedding").toArrow()
    by_size: dict[int, list] = {}
    for row in sample.column(0).to_pylist():
        by_size.setdefault(len(row), []).append(row)
    axes = {}
    for size, rows in by_size.items():
        x = np.array(rows, np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled by their largest value first, so that no square over- or underflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_component(axes: dict[int, np.ndarray], width: float):
    """Adds ``cell``: the place of each vector on the first axis, in steps no link can span twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(len(batch), np.int32)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                of = np.flatnonzero(sizes == size)
                rows = np.array(batch.column("embedding").take(pa.array(of)).to_pylist(), np.float64)
                if size in axes:
                    cells[of] = np.floor((_unit(rows) @ axes[size][:, 0] + 1) / width)
            yield batch.append_column("cell", pa.array(cells))

    return run


def linked(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``x`` and ``y`` whose cosine reaches ``threshold``."""
    ux, uy = _unit(x), _unit(y)
    px, py = ux @ axes, uy @ axes
    size, slack = px.shape[1], 1e-9
    first = min(size, 16)
    rest = lambda p, k: np.sqrt(np.maximum(0, 1 - np.square(p[:, :k]).sum(axis=1)))
    partial = px[:, :first] @ py[:, :first].T
    i, j = np.nonzero(partial + np.outer(rest(px, first), rest(py, first)) >= threshold - slack)
    dots = partial[i, j]
    while first < size and len(i):
        last = min(size, 2 * first)
        dots = dots + np.einsum("ij,ij->i", px[i, first:last], py[j, first:last])
        keep = dots + rest(px, last)[i] * rest(py, last)[j] >= threshold - slack
        i, j, dots, first = i[keep], j[keep], dots[keep], last
    # The decision itself is made on the vectors as they came.
    keep = np.einsum("ij,ij->i", ux[i], uy[j]) >= threshold
    return i[keep], j[keep]


def _compare(axes: dict[int, np.ndarray], threshold: float):
    """Links within one pair of tiles, reduced to a count and the smallest connected row of each row."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.column("row").to_numpy()
        left = table.column("left").to_numpy(zero_copy_only=False)
        vectors = np.array(table.column("embedding").to_pylist(), np.float64)
        same = table.column("same")[0].as_py()
        a = np.flatnonzero(left)
        b = a if same else np.flatnonzero(~left)
        size = vectors.shape[1]
        counts, lowest = np.zeros(len(rows), np.int64), rows.copy()
        if len(a) and len(b):
            i, j = linked(vectors[a], vectors[b], axes.get(size, np.eye(size)), threshold)
            i, j = a[i], b[j]
            if same:
                i, j = i[i < j], j[i < j]
            counts = np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
            while True:
                low = np.minimum(lowest[i], lowest[j])
                if (low == lowest[i]).all() and (low == lowest[j]).all():
                    break
                np.minimum.at(lowest, i, low)
                np.minimum.at(lowest, j, low)
        met = counts > 0
        return pa.table({"row": rows[met], "n": counts[met], "to": lowest[met]})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, fit_rows: int = 4000, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more, and group them.

    Takes vec_id, embedding and label (other columns are ignored) and returns for
    each row vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable by links) and kept (vec_id equals component_id). Rows with a
    null label, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing, nor do vectors of different length. Repeated
    rows are separate vectors and link with each other.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = materialize(
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label")).select(
            F.monotonically_increasing_id().alias("row"), "vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding")
        )
    )
    good = rows.where("embedding is not null").select("row", "vec_id", "label", "embedding", F.size("embedding").alias("size"))
    axes = principal_axes(good, fit_rows)
    width = math.sqrt(2 - 2 * threshold) + 1e-6
    schema = "row bigint, label string, embedding array<double>, size int, cell int"
    placed = good.select("row", "label", "embedding", "size").mapInArrow(_first_component(axes, width), schema)
    key = ["label", "size", "cell"]
    counts = materialize(placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles")))
    tiles = counts.select(*key, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    # Each tile meets itself, later tiles of its cell and all tiles of the next cell.
    other = tiles.select("label", "size", F.col("cell").alias("cell_b"), F.col("tile").alias("tile_b"))
    pairs = tiles.withColumn("cell_b", F.explode(F.array("cell", F.col("cell") + 1))).join(other, ["label", "size", "cell_b"])
    pairs = materialize(
        pairs.where("cell_b > cell or tile_b >= tile").select("*", F.monotonically_increasing_id().alias("pair"))
    ).withColumn("same", F.expr("cell = cell_b and tile = tile_b"))
    sides = pairs.select(*key, "tile", "pair", "same", F.lit(True).alias("left")).union(
        pairs.where("not same").select("label", "size", "cell_b", "tile_b", "pair", "same", F.lit(False))
    )
    dealt = lookup(placed, counts, key).withColumn("tile", F.expr("cast(pmod(xxhash64(row), tiles) as int)"))
    met = materialize(
        dealt.join(sides, [*key, "tile"])
        .select("pair", "same", "left", "row", "embedding")
        .groupBy("pair")
        .applyInArrow(_compare(axes, threshold), "row bigint, n bigint, to bigint")
    )
    groups = components(met.select("row", "to")).withColumnRenamed("node", "row")
    links = met.groupBy("row").agg(F.sum("n").alias("n_links"))
    named = lookup(lookup(rows.select("row", "vec_id"), links, ["row"], "left"), groups, ["row"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return lookup(named, lowest, ["component"]).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
