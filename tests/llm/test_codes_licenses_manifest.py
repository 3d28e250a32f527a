"""Vector codes, licence statements and the dataset manifest against plain Python versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from pulsewire.llm import licenses, manifest, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's method on whole numbers, one part at a time."""
    width = -(-max(len(v) for _, v, _ in rows) // parts)
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    x = np.array([[np.floor(256 * c) for c in v] + [0] * (parts * width - len(v)) for _, v, _ in rows], np.int64)
    x = x.reshape(len(rows), parts, width)
    books = [x[:entries, p].copy() for p in range(parts)]

    def assign(p):
        distance = ((x[:, p, None] - books[p][None]) ** 2).sum(-1)
        return distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        for p in range(parts):
            nearest, _ = assign(p)
            for k in range(len(books[p])):
                if (nearest == k).any():
                    books[p][k] = x[nearest == k, p].sum(0) // (nearest == k).sum()
    found = [assign(p) for p in range(parts)]
    return {
        row[0]: ("".join(f"{found[p][0][i]:02x}" for p in range(parts)), int(sum(found[p][1][i] for p in range(parts))))
        for i, row in enumerate(rows)
    }, books


VECTORS = "vec_id bigint, embedding array<float>, label int, code string"


def vector_rows(count, dims):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, dims))
    rows = [(i, (centres[i % 5] + rng.normal(size=dims) * 0.2).astype(np.float32).tolist(), i % 3 or None) for i in range(count)]
    # A short vector, copies of one vector, and a missing id.
    return [*rows, (900, rows[0][1][:3], 1), *((1000 + i, rows[7][1], 2) for i in range(40)), (None, rows[3][1], 1)]


@pytest.mark.parametrize("parts,entries,rounds", [(4, 6, 3), (16, 64, 2), (2, 500, 1), (4, 5, 0)])
def test_codes_match_plain_lloyd(spark, parts, entries, rounds):
    rows = vector_rows(150, 32)
    odd = [(2000, None, 1), (2001, [1.0, None], 1), (2002, [float("nan")] * 32, 1), (2003, [float("inf")] * 32, None)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], VECTORS).repartition(5)
    coded, books = vector_codes.compress(vectors, parts, entries, rounds)
    expected, plain_books = plain_codes(rows, parts, entries, rounds)
    got = {r.vector.vec_id: (r.code, r.error) for r in coded.collect()}
    if entries <= 256:
        assert got == expected
    assert {i: e for i, (_, e) in got.items()} == {i: e for i, (_, e) in expected.items()}
    assert (np.array(plain_books) == books).all()


def test_code_digests_add_errors_by_label(spark):
    rows = vector_rows(100, 32)
    got = vector_codes.code_digests(spark.createDataFrame([(*r, "x") for r in rows], VECTORS)).collect()
    expected, books = plain_codes(rows, 16, 64, 2)
    totals = {}
    for vec_id, _, label in rows:
        totals[label] = totals.get(label, 0) + expected[vec_id][1]
    digest = sha(",".join(str(c) for book in books for entry in book for c in entry))
    labels = {vec_id: label for vec_id, _, label in rows}
    assert len(got) == len(rows)
    for r in got:
        assert (r.code, r.error, r.label_error, r.codebooks_sha256) == (*expected[r.vec_id], totals[labels[r.vec_id]], digest)


def test_codes_of_no_vectors(spark):
    assert vector_codes.code_digests(spark.createDataFrame([], VECTORS)).count() == 0
    assert vector_codes.code_digests(spark.createDataFrame([(1, None, 1, "")], VECTORS)).count() == 0
    empty_vector = vector_codes.code_digests(spark.createDataFrame([(1, [], 1, "")], VECTORS)).collect()
    assert [(r.code, r.error) for r in empty_vector] == [("00" * 16, 0)]


# Made-up texts: notices, fixed phrases that overlap others, and words that only look like a notice.
LICENSE_TEXTS = {
    1: (None, ""),
    2: ("", ""),
    3: (" \n-", ""),
    4: ("Released under the MIT License.", "mit"),
    5: ("Some code. Licensed under CC BY-NC 4.0. All RIGHTS reserved; all rights reserved!", "cc-by,cc-by-nc,reserved"),
    6: ("the license mit under released a b c", ""),
    7: ("GNU General Public License", "gpl"),
    8: ("cc by cc by", "cc-by"),
    9: ("words here " * 3000 + "Licensed under the Apache License, Version 2.0", "apache-2.0"),
    10: ("rights all reserved éall rights reserved ccby", ""),
    11: ("Released under the Elm License, not the MIT one", ""),
    12: ("Released under the MIT License. " * 50, "mit"),
}


def test_licenses_match_plain_search(spark):
    rows = [(i, text, 0) for i, (text, _) in LICENSE_TEXTS.items()] + [(4, LICENSE_TEXTS[4][0], 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    got = licenses.license_digests(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text, labels = LICENSE_TEXTS[r.doc_id]
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert r.labels == labels and 0 <= r.score <= 1 and (r.score > 0) == (labels != "")
    assert licenses.license_digests(docs.where("false")).count() == 0


def plain_tree(digests):
    """The digest above ``digests`` and each one's siblings, level by level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i // 16 * 16
            path.append(("".join(digests[run:i]), "".join(digests[i + 1 : run + 16])))
        digests = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
        at = [i // 16 for i in at]
    return digests[0], paths


def test_manifest_matches_plain_tree(spark):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "É": 300, "z": 1}
    rows = [(n * 1000 + i, s, None if i % 7 == 0 else "de", i, None if i % 11 == 3 else f"Text é {i}") for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(9000 + i, f"s{i:02}", "fr", 1, "") for i in range(20)]
    docs = spark.createDataFrame([(*r, None if r[4] is None else r[4].replace("7", "x"), "clash") for r in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, now string, node string")
    got = {r.doc_id: r for r in manifest.verify_manifest(docs.repartition(6), "now").collect()}
    assert len(got) == len(rows)

    def leaf(values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = {}
    for r in sorted(rows):
        sources.setdefault(r[1], []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sources[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    for s, upper in zip(order, above, strict=True):
        for r, path in zip(sources[s], trees[s][1], strict=True):
            path, now = path + upper, leaf((*r[:4], None if r[4] is None else r[4].replace("7", "x")))
            for before, after in path:
                now = sha(before + now + after)
            g = got[r[0]]
            assert (g.leaf, g.subroot, g.root) == (leaf(r), trees[s][0], root)
            assert (g.proof_sha256, g.folded_root, g.verified) == (sha("".join(b + a for b, a in path)), now, now == root)
    assert {g.verified for g in got.values()} == {True, False}


def test_manifest_of_few_and_repeated_rows(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    assert manifest.verify_manifest(spark.createDataFrame([], schema)).count() == 0
    alone = manifest.verify_manifest(spark.createDataFrame([(1, None, None, None, None)], schema)).first()
    assert alone.leaf == alone.subroot == alone.root == sha("1:1----") and alone.verified and alone.proof_sha256 == sha("")
    repeated = manifest.verify_manifest(spark.createDataFrame([(None, "a", "b", 1, "c")] * 40, schema)).collect()
    assert len(repeated) == 40 and all(r.verified for r in repeated)


def test_segment_memory_is_bounded_by_bytes():
    import pyarrow as pa

    from pulsewire.llm.segments import SegmentIds

    # Long texts without spaces are one segment each and must not pile up.
    memory = SegmentIds(lambda segments: [np.frombuffer(s.ljust(-(-len(s) // 4) * 4), np.uint32).tobytes() for s in segments], keep_bytes=20_000)
    for i in range(200):
        words = [b"%d" % (i * 50 + k) for k in range(50)] + [("字" * 3000 + str(i)).encode(), b"again"]
        ids, offsets = memory.lookup(pa.array(words, pa.large_binary()))
        assert [ids[a:b].tobytes().rstrip(b" ") for a, b in zip(offsets, offsets[1:], strict=False)] == words
        assert memory.held <= 20_000 and sum(len(k) + len(v) for k, v in memory.known.items()) <= 20_000
