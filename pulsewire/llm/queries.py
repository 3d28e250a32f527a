"""Corpus jobs over a folder of tables; each applies one operation to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulsewire.llm import (
    copies,
    licenses,
    mixing,
    near_vectors,
    pieces,
    quality,
    secrets,
    shingle_join,
    token_store,
    toxicity,
    vector_codes,
)
from pulsewire.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("document.doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return copies.find_copies(_table(spark, base_dir, "documents"))


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's place, length and checksum."""
    docs = _table(spark, base_dir, "documents")
    return token_store.token_store_digests(spark, docs, _tokenizer_file("word_bpe_49k.json"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents into subword pieces, decode them again, and return digests of both."""
    return pieces.piece_digests(_table(spark, base_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, similarity of 0.85 or more."""
    return shingle_join.similar_documents(_table(spark, base_dir, "documents"), words=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(_table(spark, base_dir, "embeddings"), threshold=0.93)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of passwords, keys and random-looking strings in all documents."""
    return secrets.secret_digests(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return quality.score_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all vectors: 16 parts, each with a codebook of 64 entries."""
    return vector_codes.code_digests(_table(spark, base_dir, "embeddings"))


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return licenses.license_digests(_table(spark, base_dir, "documents"))
