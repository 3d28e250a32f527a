"""Toxicity by boosted trees over dense features, with calibrated scores.

A lexicon of abusive words and word stems is learned from labelled texts and
joined to a short list of common insults. Features say how densely a text uses
it, how close such words stand to words of address, and how much the text
shouts, marks and disguises its words. An isotonic fit on documents that the trees did
not see turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.labelled import fold, training_sample, with_field
from pulsewire.llm.segments import blocks, cut, sums, text_bytes, word_starts
from pulsewire.sources.store import materialize

# Common insults, so that a small sample of labels does not leave them out.
INSULTS = {"idiot", "idiots", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown"}
# Words that address the reader, in English, German, French and Spanish.
ADDRESS = {"you", "your", "youre", "u", "ur", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "tus", "usted", "ustedes"}
# Digits and marks that stand in for letters.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "*": "", ".": "", "-": "", "_": ""})
STEM = range(5, 9)
NEAR = 5
Lexicon = dict[str, int]


def plain(word: str) -> str:
    return re.sub(r"^\W+|\W+$", "", word.lower())


def stems(word: str) -> set[str]:
    """The word and its beginnings of 5 to 8 letters (marked by a hyphen)."""
    return {word, *(f"{word[:k]}-" for k in STEM if len(word) >= k)}


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each stem occurs in two different words or as a word."""
    for batch in batches:
        counts = {0.0: Counter(), 1.0: Counter()}
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            words = {w for x in set(text.split()) if (w := plain(x))}
            counts[label].update(words)
            begun = Counter(s for w in words for s in stems(w) if s[-1] == "-")
            counts[label].update(s for s, n in begun.items() if n > 1)
        terms = [t for t in {**counts[0.0], **counts[1.0]} if counts[1.0][t]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([counts[1.0][t] for t in terms], pa.int64()), pa.array([counts[0.0][t] for t in terms], pa.int64())],
            names=["term", "toxic", "other"],
        )


def learn_lexicon(sample: DataFrame, most: int = 400) -> Lexicon:
    """Terms that toxic texts use far more often, from a sample (text, label): 2 for strong ones, 1 for others.

    A term must occur in 1 % of the toxic texts and in 5 at least, and be 6 times as frequent there.
    """
    rates = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    toxic, other = rates.toxic or 0.0, rates.other or 0.0
    counts = sample.select("text", "label").mapInArrow(_stem_counts, "term string, toxic bigint, other bigint")
    lift = (F.sum("toxic") / max(toxic, 1.0)) / ((F.sum("other") + 1) / (other + 1))
    terms = (
        counts.groupBy("term").agg(F.sum("toxic").alias("n"), lift.alias("lift"))
        .where((F.col("n") >= max(5.0, 0.01 * toxic)) & (F.col("lift") >= 6))
        .orderBy(F.desc(F.col("n") * F.log("lift")), "term").limit(most).collect()
    )
    return {r.term: 2 if r.lift >= 25 else 1 for r in terms} | dict.fromkeys(INSULTS, 2)


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Dense features of each text: lexicon counts and densities, address, shouting, marks and disguise."""
    data, offsets = text_bytes(texts)
    segments, codes, places = cut(data, offsets, word_starts(data))

    def judge(segment: bytes) -> tuple[int, bool, bool, bool, bool, bool]:
        raw = segment.strip().decode()
        word = plain(raw)
        level = max((lexicon.get(s, 0) for s in stems(word)), default=0) if word else 0
        disguised = False
        if not word.isalpha() and any(c.isalpha() for c in word):
            bare = plain(raw.lower().translate(DISGUISE))
            disguised = bare != word
            level = max(level, 2 if lexicon.get(bare) == 2 else 0)
        return level, word in ADDRESS, len(word) > 2 and raw.isupper(), "!" in raw or "?!" in raw, disguised, bool(word)

    judged = np.array([judge(s) for s in segments.to_pylist()], np.int64).reshape(-1, 6)
    level, address, shout, mark, disguise, word = judged[codes].T
    n = np.maximum(1, sums(word, places)).astype(float)
    strong, weak = (level == 2).astype(np.int64), (level == 1).astype(np.int64)
    # Lexicon words with a word of address at most NEAR words away.
    text = np.repeat(np.arange(len(n)), np.diff(places))
    spoken = np.append(0, np.cumsum(address))
    at = np.arange(len(codes))
    low, high = np.maximum(places[:-1][text], at - NEAR), np.minimum(places[1:][text], at + NEAR + 1)
    close = ((spoken[high] > spoken[low]) & (level > 0)).astype(np.int64)
    columns = []
    for hits in (strong, weak):
        count = sums(hits, places)
        columns += [count, 100 * count / n]
    columns += [sums(x, places) / n for x in (address, shout, mark, disguise)]
    return np.stack([*columns, sums(close, places), np.log1p(n)], axis=1).astype(float)


def with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` in (doc_id, text, ...) by its array of features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.schema.get_field_index("text")
            for i, j in blocks(batch.column(text)):
                part = batch.slice(i, j - i)
                yield part.set_column(text, "values", pa.array(list(text_features(part.column(text), lexicon)), pa.list_(pa.float64())))

    return texts.mapInArrow(run, with_field(texts.schema, "text", "values"))


def _score(rows: DataFrame, sample: DataFrame, keep: list[str]) -> DataFrame:
    """Fit trees and calibration on ``sample`` (doc_id, label, values) and score ``rows`` (with ``values``)."""
    apart = fold(F.concat(F.lit("calibrate"), F.col("doc_id").cast("string")), 4) == 0
    sides = {r.apart: r for r in sample.groupBy(apart.alias("apart")).agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    if len(sides) < 2 or any(r.low == r.high for r in sides.values()):
        # Too few labels to fit trees: the lexicon's density alone, squeezed to 0 to 1.
        strong = F.col("values")[1] + F.col("values")[3] / 4
        return rows.select(*keep, (strong / (strong + 0.5)).alias("score"))
    vector = array_to_vector("values").alias("features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.2, seed=7, minInstancesPerNode=5).fit(sample.where(~apart).select("label", vector))
    raw = vector_to_array("probability")[1]
    unseen = trees.transform(sample.where(apart).select("label", vector)).select("label", raw.alias("raw"))
    steps = IsotonicRegression(featuresCol="raw").fit(unseen)
    grown = trees.transform(rows.select(*keep, vector)).select(*keep, raw.alias("raw"))
    # A hundredth of the trees' own output keeps their order within a calibrated step.
    return steps.transform(grown).select(*keep, (0.99 * F.col("prediction") + 0.01 * F.col("raw")).alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, train_rows: int = 8000, threshold: float = 0.5) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for toxicity, learned from ``labels`` (doc_id, toxic).

    At most ``train_rows`` labelled documents outside the held-out fold are learned
    from. Returns doc_id, held_out, score (0 to 1, higher is likelier toxic) and
    predicted (score at ``threshold`` or above). Null texts count as empty and are scored
    like any other; repeated rows give repeated results; other columns are ignored.
    """
    scored = toxicity_scores(docs.select("doc_id", "text"), docs, labels, folds, held_out, train_rows)
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_scores(rows: DataFrame, docs: DataFrame, labels: DataFrame, folds: int, held_out: int, train_rows: int) -> DataFrame:
    """``rows`` (doc_id, text) scored by a model learned from the labelled part of ``docs``: doc_id, score."""
    sample = materialize(training_sample(docs, labels, "toxic", folds, held_out, train_rows))
    lexicon = learn_lexicon(sample)
    learned = materialize(with_features(sample, lexicon).coalesce(4))
    texts = rows.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _score(with_features(texts, lexicon), learned, ["doc_id"])


def without_toxic(docs: DataFrame, labels: DataFrame, train_rows: int = 8000, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns; no row is shuffled."""
    sample = materialize(training_sample(docs, labels, "toxic", 1, -1, train_rows))
    lexicon = learn_lexicon(sample)
    learned = materialize(with_features(sample, lexicon).coalesce(4))
    rows = docs.select(F.struct("*").alias("document"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _score(with_features(rows, lexicon), learned, ["document"]).where(F.col("score") < threshold).select("document.*")
