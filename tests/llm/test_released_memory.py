"""Python workers are used again for later tasks, so they must let go of the data they have passed on."""

from __future__ import annotations

import gc
import tracemalloc

import numpy as np
import pyarrow as pa

from pulsewire.llm import shingle_join, token_store


def held_after(run) -> int:
    """Bytes of Python memory that calls of ``run`` after the first leave behind."""
    run()
    gc.collect()
    tracemalloc.start()
    try:
        for _ in range(20):
            run()
        gc.collect()
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()


def test_reading_a_token_store_keeps_no_ids():
    ids = np.arange(50_000, dtype=np.uint32)
    columns = [[0], [0], [[1, 2]], [[20_000, 30_000]], [token_store.encode_segment(ids)]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "segment", "doc_ids", "lengths", "payload"])

    def read():
        (docs,) = token_store._read_segments(iter([batch]))
        assert b"".join(docs.column("ids").to_pylist()) == ids.tobytes()

    assert held_after(read) < ids.nbytes


def test_indexing_shingles_keeps_no_entries():
    texts = [" ".join(f"w{i}" for i in range(k, k + 20_000)) for k in (0, 50_000)]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([1, 2]), pa.array(texts)], names=["doc_id", "node", "text"])
    index = shingle_join._index(4, 85, np.zeros(0, np.uint64))
    sizes = []

    def run():
        (docs,) = index(iter([batch]))
        sizes.append(sum(map(len, docs.column("content").to_pylist())))

    held = held_after(run)
    assert min(sizes) > 30_000
    assert held < min(sizes)
