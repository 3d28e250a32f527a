"""Families of documents are paired only if they share rare shingles, and then always."""

from __future__ import annotations

import random

import numpy as np

from pulsewire.llm import shingle_join


def test_similar_sets_share_one_of_their_rarest_shingles():
    rng = np.random.default_rng(3)
    draw = lambda n: rng.integers(1, 2**63, n).astype(np.uint64)
    for i in range(2000):
        percent, size = (80, 85)[i % 2], int(rng.choice([1, 3, 8, 10, 20, 60, 200]) * rng.uniform(1, 1.3))
        a = draw(size)
        kept = rng.permutation(a)[int(rng.integers(0, size * (100 - percent) // 100 + 1)) :]
        b = np.concatenate([kept, draw(100 * len(kept) // percent - size)])
        frequent = np.unique(np.concatenate([a[: size // 2], b[len(b) // 2 :]]))
        sets, ends = np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])
        values, owners = shingle_join.rarest(sets, ends, percent, frequent, rng.integers(8, 99, len(frequent)))
        assert len(np.intersect1d(values[owners == 0], values[owners == 1])), (percent, len(a), len(b), len(kept))


def test_unrelated_short_texts_and_shared_passages_make_no_pairs(spark, monkeypatch):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = words(30)
    texts = [" ".join(words(40)) for _ in range(1200)] + [" ".join(passage + words(60)) for _ in range(200)]
    paired = []
    possible_pairs = shingle_join.possible_pairs

    def counted(pairs, *rest):
        paired.append(pairs.count())
        return possible_pairs(pairs, *rest)

    monkeypatch.setattr(shingle_join, "possible_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = shingle_join.similar_documents(docs, words=5, percent=80).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == len(texts)
    assert len(paired) == 1 and paired[0] <= len(texts) // 10
