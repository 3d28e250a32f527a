"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents outside fold ``held_out``: doc_id, text and label (0.0 or 1.0).

    Those with the lowest id hash are taken, so reruns agree. Labels that are null
    or neither 0 nor 1 are left out; of several labels of one id the largest counts.
    Only the sampled ids are sent to the scan of the documents, so no text is
    shuffled; there are ``rows`` ids at most.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id")


def with_field(schema: StructType, old: str, new: str) -> StructType:
    """``schema`` with field ``old`` replaced by an array of numbers named ``new``."""
    numbers = StructField(new, ArrayType(DoubleType()))
    return StructType([numbers if f.name == old else f for f in schema])
