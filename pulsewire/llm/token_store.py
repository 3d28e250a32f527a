"""Token ids in compact binary blocks: patched frame of reference.

A block holds 128 ids. Its minimum is subtracted, the differences are packed at
a width that a chosen share of them fits, and the rest go to an exception list
with their positions and full differences. A segment is a run of whole
documents in ``doc_id`` order; its header lists where each block starts, so one
block can be read without the others. Segments are rows of a Parquet dataset
(one folder per write), which gives atomic commits, retries after lost
executors and any file system that Spark can write to.

Segment layout (little-endian): uint32 number of ids, uint32 number of blocks,
uint32 start of each block in 4-byte words and the end, then the blocks. Block:
uint32 minimum, uint32 ``width | exceptions << 8``, ``4 * width`` words of packed
differences, then the exceptions as (position, difference) word pairs.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.segments import SegmentIds, blocks, cut, gather, small_batches, text_bytes
from pulsewire.sources.store import run_dir

BLOCK = 128
SEGMENT_SCHEMA = "shard int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, payload binary"


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 128 numbers below ``2**width`` into rows of ``4 * width`` words."""
    lanes = values.reshape(-1, 32, 4)
    out = np.zeros((len(lanes), width, 4), np.uint32)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        out[:, word] |= lanes[:, i] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
    return out.reshape(len(lanes), 4 * width)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of :func:`pack`."""
    lanes = words.reshape(-1, width, 4)
    out = np.zeros((len(words), 32, 4), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        value = lanes[:, word] >> np.uint32(shift)
        if shift + width > 32:
            value = value | lanes[:, word + 1] << np.uint32(32 - shift)
        out[:, i] = value & mask
    return out.reshape(len(words), BLOCK)


def encode_segment(ids: np.ndarray, fits: float = 0.95) -> bytes:
    """Encode ids into one segment; ``fits`` is the share of a block that the packed width must hold."""
    ids = np.ascontiguousarray(ids, np.uint32)
    count = -(-len(ids) // BLOCK)
    padded = np.zeros(count * BLOCK, np.uint32)
    padded[: len(ids)] = ids
    if count:
        padded[len(ids) :] = ids[-1]
    rows = padded.reshape(count, BLOCK)
    low = rows.min(axis=1) if count else np.zeros(0, np.uint32)
    rest = rows - low[:, None]
    rank = min(BLOCK - 1, int(np.ceil(fits * BLOCK)) - 1)
    pivot = np.partition(rest, rank, axis=1)[:, rank].astype(np.float64) if count else np.zeros(0)
    widths = np.ceil(np.log2(pivot + 1)).astype(np.int64)
    outlier = rest.astype(np.uint64) >> widths[:, None].astype(np.uint64) > 0
    n_out = outlier.sum(axis=1)
    starts = np.zeros(count + 1, np.int64)
    np.cumsum(2 + 4 * widths + 2 * n_out, out=starts[1:])
    words = np.zeros(starts[-1], np.uint32)
    words[starts[:-1]] = low
    words[starts[:-1] + 1] = widths | n_out << 8
    packed = np.where(outlier, 0, rest).astype(np.uint32)
    for width in np.unique(widths[widths > 0]):
        of = np.flatnonzero(widths == width)
        words[(starts[of] + 2)[:, None] + np.arange(4 * width)] = pack(packed[of], int(width))
    row, position = np.nonzero(outlier)
    nth = np.arange(len(row)) - (np.cumsum(n_out) - n_out)[row]
    at = starts[row] + 2 + 4 * widths[row] + 2 * nth
    words[at], words[at + 1] = position, rest[row, position]
    return np.concatenate([np.array([len(ids), count], np.uint32), starts.astype(np.uint32), words]).tobytes()


def decode_segment(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks ``first`` to ``last`` (exclusive) of a segment; by default all its ids."""
    words = np.frombuffer(payload, np.uint32)
    n, count = int(words[0]), int(words[1])
    starts, body = words[2 : count + 3].astype(np.int64), words[count + 3 :]
    last = count if last is None else min(last, count)
    at = starts[first:last]
    widths, n_out = (body[at + 1] & 255).astype(np.int64), (body[at + 1] >> 8).astype(np.int64)
    rest = np.zeros((len(at), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        of = np.flatnonzero(widths == width)
        rest[of] = unpack(body[(at[of] + 2)[:, None] + np.arange(4 * width)], int(width))
    row = np.repeat(np.arange(len(at)), n_out)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n_out) - n_out, n_out)
    where = at[row] + 2 + 4 * widths[row] + 2 * nth
    rest[row, body[where]] = body[where + 1]
    return (rest + body[at][:, None]).reshape(-1)[: n - first * BLOCK]


_ENCODERS: dict[tuple[str, bool], SegmentIds] = {}
# A new word begins for the tokenizer at white space and between plain letters and digits or
# most marks. The apostrophe (contractions) and the marks of special tokens are left out.
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[list(b"0123456789!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True


def token_word_starts(data: np.ndarray) -> np.ndarray:
    """Places where text may be cut without changing its token ids."""
    starts = (data == 32) | (data == 10)
    letter, mark = LETTER[data], MARK[data]
    starts[1:] |= (mark[1:] & letter[:-1]) | (letter[1:] & mark[:-1])
    return starts


def letter_symbols(tokenizer) -> dict[str, str]:
    """The symbols that the merge model of ``tokenizer`` gets for each Latin letter up to U+00FF."""
    found = {}
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return found
    for letter in filter(str.isalpha, map(chr, range(256))):
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))
        if len(pieces) == 1:
            found[letter] = pieces[0][0]
    return found


def word_encoder(path: str, special_as_text: bool) -> SegmentIds:
    """The tokenizer at ``path`` behind a memory of segments, loaded once per worker.

    Such a tokenizer drops white space and never joins characters across it,
    so the ids of a text are those of its words in a row. Plain letters pass
    its normalizer lower-cased and otherwise unchanged, and each accented Latin
    letter becomes the same symbols in every word, so words made of these go
    straight to its merge model.
    """
    if (path, special_as_text) not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = special_as_text
        merge = tokenizer.model.tokenize
        suffix = tokenizer.model.end_of_word_suffix
        ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

        latin = letter_symbols(tokenizer)
        is_latin = re.compile(f"[{''.join(latin)}]+" if latin else r"(?!)").fullmatch
        symbols = str.maketrans(latin)

        def encode_text(text: str) -> array:
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids)

        def encode_words(words: list[str]) -> list[bytes]:
            """Words of letters only, in one call: each ends with its one word-end token."""
            ids = np.frombuffer(encode_text(" ".join(words)), np.uint32)
            ends = np.flatnonzero(ends_word[ids]) + 1
            if len(ends) != len(words):
                return [encode_text(w).tobytes() for w in words]
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            return [raw[i:j] for i, j in zip([0, *ends], ends, strict=False)]

        def encode(segments: list[bytes]) -> list[bytes]:
            out: list[bytes] = [b""] * len(segments)
            letters: list[tuple[int, str]] = []
            for i, segment in enumerate(segments):
                word = segment.strip(b" \n")
                if word.isalpha():
                    out[i] = array("I", [t.id for t in merge(word.decode().lower())]).tobytes()
                elif is_latin(text := word.decode()):
                    out[i] = array("I", [t.id for t in merge(text.translate(symbols))]).tobytes()
                elif text.isalpha():
                    letters.append((i, text))
                else:
                    out[i] = encode_text(text).tobytes()
            for k in range(0, len(letters), 500):
                for (i, _), ids in zip(letters[k : k + 500], encode_words([w for _, w in letters[k : k + 500]]), strict=True):
                    out[i] = ids
            return out

        # Real vocabularies outgrow a small memory, and then most words are encoded again and again.
        _ENCODERS[path, special_as_text] = SegmentIds(encode, keep_bytes=128 << 20)
    return _ENCODERS[path, special_as_text]


def segment_writer(
    tokenizer_file: str, end_id: int, special_as_text: bool, segment_ids: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encodes sorted (shard, doc_id, text) batches into segments of about ``segment_ids`` ids."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_encoder(tokenizer_file, special_as_text)
        segment = 0
        for batch in batches:
            for i, j in blocks(batch.column("text")):
                data, offsets = text_bytes(batch.column("text")[i:j])
                segments, codes, places = cut(data, offsets, token_word_starts(data))
                ids, at = gather(*memory.lookup(segments), codes)
                lengths = at[places[1:]] - at[places[:-1]] + 1
                ends = np.cumsum(lengths)
                full = np.full(ends[-1], end_id, np.uint32)
                keep = np.ones(ends[-1], bool)
                keep[ends - 1] = False
                full[keep] = ids
                doc_ids = batch.column("doc_id")[i:j]
                rows = []
                first = 0
                while first < len(lengths):
                    begin = ends[first] - lengths[first]
                    last = max(first + 1, int(np.searchsorted(ends, begin + segment_ids, "right")))
                    part = full[begin : ends[last - 1]]
                    rows.append((segment, doc_ids[first:last].to_pylist(), lengths[first:last], len(part), encode_segment(part)))
                    segment, first = segment + 1, last
                number, docs, sizes, n, payload = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("shard")[0].as_py()] * len(rows), pa.int32()),
                        pa.array(number, pa.int32()),
                        pa.array(docs, pa.list_(pa.int64())),
                        pa.array([x.tolist() for x in sizes], pa.list_(pa.int64())),
                        pa.array(n, pa.int64()),
                        pa.array(payload, pa.binary()),
                    ],
                    names=["shard", "segment", "doc_ids", "lengths", "n_ids", "payload"],
                )

    return write


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    special_as_text: bool = False,
    segment_ids: int = 1 << 18,
) -> None:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored) and write the store at ``path``.

    Documents lie in ascending ``doc_id`` order (null first; rows that share a
    ``doc_id`` in text order), each followed by ``end_id``. A null text counts as
    empty and so yields the end id alone. An empty table gives an empty store.
    Texts are sorted before they are tokenized, so the range sampling reads
    only ids and no text is tokenized twice.
    """
    small_batches(docs.sparkSession)
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    writer = segment_writer(tokenizer_file, end_id, special_as_text, segment_ids)
    ordered.mapInArrow(writer, SEGMENT_SCHEMA).write.mode("errorifexists").parquet(path)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, segment, doc_ids, lengths, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids = decode_segment(payload).astype("<u4", copy=False)
            ends = np.cumsum(lengths)
            raw = ids.tobytes()  # slices are bytes: Arrow never releases memory views that it converts
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard] * len(ends), pa.int32()),
                    pa.array([segment] * len(ends), pa.int32()),
                    pa.array(doc_ids, pa.int64()),
                    pa.array(ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                ],
                names=["shard", "segment", "doc_id", "at", "n_tokens", "ids"],
            )


def _crc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read_segments(batches):
        crc = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column("ids")], pa.int64())
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", crc)


def read_token_store(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Documents of the store: doc_id, start, n_tokens and ``ids`` (little-endian uint32).

    ``start`` counts the ids of all documents before it in the store. With
    ``checksums`` the ids stay in the workers and ``ids_crc32`` is returned.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # Prefix sums over shards, then over the segments of each; only counts are read.
    counts = stored.select("shard", "segment", "n_ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = counts.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")
    )
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(shards, "shard").select(
        "shard", "segment", (F.col("shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("segment_start")
    )
    reader, last = (_crc, "ids_crc32 bigint") if checksums else (_read_segments, "ids binary")
    docs = stored.select("shard", "segment", "doc_ids", "lengths", "payload").mapInArrow(
        reader, f"shard int, segment int, doc_id bigint, at bigint, n_tokens bigint, {last}"
    )
    return docs.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("at")).alias("start"), "n_tokens", last.split()[0]
    )


def token_store_digests(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` to a new token store and read back each document's place, length and checksum."""
    path = run_dir(spark, "token_store")
    write_token_store(docs, path, tokenizer_file)
    return read_token_store(spark, path, checksums=True)
