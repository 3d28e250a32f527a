"""Subword pieces with the places they come from in the original text.

A model first normalizes text: at each place the longest entry of its compiled
character map that fits is replaced, white space is marked, and a mark may be
put in front. Each byte of the normalized text remembers the original bytes it
stands for, so every piece leads back to a byte span of the original text.
"""

from __future__ import annotations

import hashlib
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.segments import SegmentIds, blocks, cut, gather, small_batches, text_bytes

SPACE_MARK = "▁".encode()


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The entries of a compiled character map: original bytes to their replacement.

    The map is a trie in a double array of 32-bit units, followed by the
    replacements, each ended by a zero byte. An empty map changes nothing.
    """
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
    texts = compiled[4 + size :]
    entries: dict[bytes, bytes] = {}

    def base(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    todo = [(base(units[0]), b"")]
    while todo:
        node, key = todo.pop()
        for label in range(1, 256):
            at = node ^ label
            if at < len(units) and units[at] & 0x800000FF == label:
                child = at ^ base(units[at])
                if units[at] >> 8 & 1:
                    start = units[child] & 0x7FFFFFFF
                    entries[key + bytes([label])] = texts[start : texts.index(b"\0", start)]
                todo.append((child, key + bytes([label])))
    return entries


class Normalizer:
    """Longest-prefix normalization that records where each normalized byte comes from."""

    def __init__(self, spec) -> None:
        self.entries = character_map(spec.precompiled_charsmap)
        self.front = spec.add_dummy_prefix
        self.trim = spec.remove_extra_whitespaces
        keys = sorted(self.entries, key=len, reverse=True)
        self.pattern = re.compile(b"|".join(map(re.escape, keys))) if keys else None

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalized text, and for each of its bytes (and its end) the original byte offset."""
        if not text:
            return b"", np.zeros(1, np.int64)
        data = np.frombuffer(text, np.uint8)
        source = np.arange(len(data) + 1)
        if self.pattern:
            data, source = self._mapped(text)
        if self.trim:
            data, source = self._trimmed(data, source)
        # Each space becomes the three bytes of the mark.
        sizes = np.where(data == 32, 3, 1)
        front = 3 if self.front and len(data) else 0
        origin = np.concatenate([np.full(front, source[0]), np.repeat(source[:-1], sizes), source[-1:]])
        mark = SPACE_MARK if front else b""
        return mark + data.tobytes().replace(b" ", SPACE_MARK), origin

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        parts, source, last = [], [], 0
        for m in self.pattern.finditer(text):
            new = self.entries[m[0]]
            parts += [text[last : m.start()], new]
            source += [np.arange(last, m.start()), np.full(len(new), m.start())]
            last = m.end()
        parts.append(text[last:])
        source.append(np.arange(last, len(text) + 1))
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(source)

    def _trimmed(self, data: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = data == 32
        keep = ~space
        keep[1:] |= space[1:] & ~space[:-1]
        if (solid := np.flatnonzero(~space)).size:
            keep[: solid[0]] = False
            keep[solid[-1] + 1 :] = False
        else:
            keep[:] = False
        return data[keep], np.append(source[:-1][keep], source[-1])


class PieceModel:
    """A piece model with its normalizer and a memory of encoded words."""

    _loaded: dict[str, PieceModel] = {}

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        self.normalizer = Normalizer(proto.normalizer_spec)
        pieces = [p.piece.encode() for p in proto.pieces]
        byte = [p.type == p.BYTE for p in proto.pieces]
        # Bytes of normalized text that a piece stands for; an unknown piece has no fixed size.
        self.sizes = np.array([1 if b else len(p) for p, b in zip(pieces, byte, strict=True)], np.int64)
        self.byte_fallback = any(byte)
        self.end_id = self.model.eos_id()
        # Merges by rank never reach across a place that no piece spans. Where that holds for
        # "not a space, then a space", words are encoded one by one and remembered.
        spans_words = any(re.search(b"[^\x81]" + SPACE_MARK, p) for p in pieces)
        plain = not self.normalizer.entries and not self.normalizer.trim and self.normalizer.front
        self.by_word = plain and self.byte_fallback and not spans_words and proto.trainer_spec.model_type == 2
        self.lone_space = array("I", [self.model.piece_to_id("▁")]).tobytes()
        self.memory = SegmentIds(self._encode_words)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """The model at ``path``, loaded once per worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _encode_words(self, segments: list[bytes]) -> list[bytes]:
        # The space that begins a segment is the one that the model itself puts in front.
        texts = [s[1:].decode() for s in segments]
        return [array("I", ids).tobytes() if ids else self.lone_space for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, exactly those of the model, and the offset of each text's ids."""
        data, offsets = text_bytes(texts)
        if self.by_word and SPACE_MARK not in data.tobytes():
            filled = offsets[1:] > offsets[:-1]
            # Put the model's own front space before each text that is not empty.
            begins = offsets[:-1][filled]
            marked = np.insert(data, begins, 32)
            places = offsets + np.append(0, np.cumsum(filled))
            starts = marked == 32
            starts[1:] &= marked[:-1] != 32
            segments, codes, at = cut(marked, places, starts)
            ids, ends = gather(*self.memory.lookup(segments), codes)
            return ids, ends[at]
        lists = [self.model.encode(t.as_py() or "") for t in texts]
        ends = np.zeros(len(lists) + 1, np.int64)
        np.cumsum([len(x) for x in lists], out=ends[1:])
        return np.array([i for x in lists for i in x], np.uint32), ends

    def spans(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Original byte offset at which each piece starts, and the end of the last one."""
        normalized, origin = self.normalizer(text)
        edges = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.sizes[ids], out=edges[1:])
        if edges[-1] != len(normalized):
            # Unknown pieces stand for text of any size: take the pieces' own surfaces.
            surfaces = [p.surface.encode() for p in self.model.encode(text.decode(), out_type="immutable_proto").pieces]
            edges[1:] = np.cumsum([len(x) for x in surfaces])
            return np.minimum(edges, len(text))
        return origin[edges]


def _encoded(model_file: str, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.load(model_file)
        names = np.array([str(i) for i in range(len(model.sizes))], object)
        for batch in batches:
            for i, j in blocks(batch.column("text")):
                texts = batch.column("text")[i:j]
                ids, ends = model.encode(texts)
                lists = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                raw = [(t.as_py() or "").encode() for t in texts]
                # A byte span for each piece; the end id has the empty span at the text's end.
                spans = [model.spans(t, x) for t, x in zip(raw, lists, strict=True)]
                lists = [np.append(x, model.end_id) for x in lists]
                columns = [batch.column("doc_id")[i:j], pa.array([len(x) for x in lists], pa.int64())]
                if digests:
                    decoded = model.model.decode([x.tolist() for x in lists], num_threads=1)
                    columns += [
                        pa.array([hashlib.sha256(" ".join(names[x]).encode()).hexdigest() for x in lists]),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                        pa.array([int(s[-1]) == len(t) for s, t in zip(spans, raw, strict=True)]),
                    ]
                    header = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_cover_text"]
                else:
                    columns += [
                        pa.array([x.astype(np.int32) for x in lists], pa.list_(pa.int32())),
                        pa.array([s.astype(np.int64) for s in spans], pa.list_(pa.int64())),
                    ]
                    header = ["doc_id", "n_tokens", "ids", "byte_starts"]
                yield pa.RecordBatch.from_arrays(columns, names=header)

    return run


def _texts(docs: DataFrame) -> DataFrame:
    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text; other columns are ignored) into pieces with source spans.

    Returns doc_id, n_tokens, ids (with the end id) and byte_starts: piece ``i``
    stands for the original UTF-8 bytes ``byte_starts[i]`` to ``byte_starts[i + 1]``,
    the end id for none. A null text counts as empty; repeated rows give
    repeated results. Ids are those of the model's own library.
    """
    return _texts(docs).mapInArrow(_encoded(model_file, False), "doc_id bigint, n_tokens bigint, ids array<int>, byte_starts array<bigint>")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode ``docs`` and return digests of the ids and of the decoded text."""
    return _texts(docs).mapInArrow(
        _encoded(model_file, True),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, spans_cover_text boolean",
    )
