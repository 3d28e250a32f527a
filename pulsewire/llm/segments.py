"""Text columns as flat byte buffers, cut into segments that are looked up once each.

Python workers receive text in Arrow batches. Handling every word in Python
would be slow, so a batch is cut into segments with array operations, each
distinct segment is handled once, and the outcome is gathered for all places
where the segment occurs. Whole texts are covered; nothing is cut off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text that are worked on at once; a longer text is one block of its own.
BLOCK_BYTES = 2 << 20
# ASCII white space: tab to carriage return, and space.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each text (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each; every row is in one range."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield start, i
            pa.default_memory_pool().release_unused()
            start, held = i, 0
        held += int(n)
    if start < len(lengths):
        yield start, len(lengths)


def word_starts(data: np.ndarray) -> np.ndarray:
    """True where a run of white space begins, so that a word carries the white space before it."""
    white = WHITE[data]
    starts = white.copy()
    starts[1:] &= ~white[:-1]
    return starts


def cut(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts at ``starts`` and at their own beginnings.

    Returns the distinct segments, the number of the distinct segment at each
    place, and for each text the range of its places (as offsets).
    """
    starts = starts.copy()
    begins = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[begins] = True
    places = np.append(np.flatnonzero(starts), len(data)).astype(np.int64)
    flat = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))]
    )
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(places, offsets)


def gather(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the value lists named by ``codes``; returns them in a row and the offset of each."""
    lengths = np.diff(offsets)[codes]
    out = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    shift = np.repeat(offsets[:-1][codes] - out[:-1], lengths)
    return values[shift + np.arange(out[-1])], out


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each range of ``offsets``; 0 for an empty range."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class SegmentIds:
    """Remembers the token ids of segments, so that each is encoded about once per worker.

    ``encode`` turns a list of distinct segments into their ids, each as packed
    uint32. At most about ``keep_bytes`` of memory are used: when they are
    full, all segments are forgotten and looked up anew, and segments of more
    than ``longest`` bytes, which hardly repeat, are never kept. Neither changes a result.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], keep_bytes: int = 32 << 20, longest: int = 64):
        self.encode, self.keep_bytes, self.longest = encode, keep_bytes, longest
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def lookup(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``segments`` in a row, and the offset of each segment's ids."""
        wanted = segments.to_pylist()
        lists = list(map(self.known.get, wanted))
        missing = [i for i, ids in enumerate(lists) if ids is None]
        new = [wanted[i] for i in missing]
        encoded = self.encode(new)
        for i, ids in zip(missing, encoded, strict=True):
            lists[i] = ids
        self._remember(new, encoded)
        offsets = np.zeros(len(lists) + 1, np.int64)
        np.cumsum([len(x) // 4 for x in lists], out=offsets[1:])
        return np.frombuffer(b"".join(lists), np.uint32), offsets

    def _remember(self, new: list[bytes], encoded: list[bytes]) -> None:
        if max(map(len, new), default=0) > self.longest:
            short = [(s, ids) for s, ids in zip(new, encoded, strict=True) if len(s) <= self.longest]
            new, encoded = [s for s, _ in short], [ids for _, ids in short]
        # Besides its bytes, a pair takes about 200 bytes for two objects and their place in the table.
        size = sum(map(len, new)) + sum(map(len, encoded)) + 200 * len(new)
        if self.held + size > self.keep_bytes:
            self.known, self.held = {}, 0
        if size <= self.keep_bytes:
            self.known.update(zip(new, encoded, strict=True))
            self.held += size


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python workers in batches of at most ``rows`` rows, for the session from now on.

    Spark's usual 10,000 long texts take much memory on both sides, and texts are worked on in small blocks anyway.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(name))
    if not 0 < current <= rows:
        spark.conf.set(name, rows)
