"""Text quality by a sparse ensemble of rules.

Trees are grown on statistics of labelled texts. Every path from a root to a node
becomes a rule, a conjunction of bounds on statistics. A logistic model with an
L1 penalty keeps the few rules that matter, and those are compiled into one
Spark column expression that scores any number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.labelled import fold, training_sample, with_field
from pulsewire.llm.segments import blocks, cut, sums, text_bytes, word_starts
from pulsewire.sources.store import materialize

STATISTICS = [
    "words", "word_length", "distinct_words", "top_word", "repeated_next", "capitals", "digits", "marks", "odd_marks",
    "lone_marks", "marked_ends", "words_per_line", "long_words", "beyond_ascii",
]
#: A rule: bounds on statistics, each as (statistic, above, bound).
Rule = tuple[tuple[int, bool, float], ...]


def _class(codes: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


CAPITAL, DIGIT = _class(bytes(range(65, 91))), _class(bytes(range(48, 58)))
MARK = _class(bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
PROSE_MARK = _class(b".,;:'\"-()?")
LINE = _class(b"\n")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text; rates lie between 0 and 1, and an empty text has zeros."""
    data, offsets = text_bytes(texts)
    segments, codes, places = cut(data, offsets, word_starts(data))
    words = [x.strip(b" \t\n\v\f\r") for x in segments.to_pylist()]
    # What depends on a word alone is worked out once for each distinct word.
    length = np.array([len(w) for w in words], np.int64)[codes]
    lone = np.array([bool(w) and not any(c > 127 or chr(c).isalnum() for c in w) for w in words], bool)[codes]
    odd_end = np.array([w[-1:] in (b"!", b"#", b"$", b"%", b"&", b"*", b"|", b"@", b"~", b"^") for w in words], bool)[codes]
    n = np.maximum(1, sums((length > 0).astype(np.int64), places)).astype(float)
    size = np.maximum(1, np.diff(offsets)).astype(float)
    text = np.repeat(np.arange(len(n)), np.diff(places))
    order = np.lexsort((codes, text))
    new = np.ones(len(order), bool)
    new[1:] = (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    top = np.zeros(len(n))
    np.maximum.at(top, text[order][new], runs)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    rate = lambda table: sums(table[data].astype(np.int64), offsets) / size
    marks, odd = rate(MARK), rate(MARK & ~PROSE_MARK)
    columns = [
        np.log1p(sums((length > 0).astype(np.int64), places)), np.minimum(50, sums(length, places) / n), np.bincount(text[order][new], minlength=len(n)) / n,
        top / n, sums(again.astype(np.int64), places) / n, rate(CAPITAL), rate(DIGIT), marks, odd,
        sums(lone.astype(np.int64), places) / n, sums(odd_end.astype(np.int64), places) / n,
        np.log1p(n / (1 + sums(LINE[data].astype(np.int64), offsets))), sums((length > 20).astype(np.int64), places) / n,
        sums((data > 127).astype(np.int64), offsets) / size,
    ]
    return np.stack(columns, axis=1)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.schema.get_field_index("text")
        for i, j in blocks(batch.column(text)):
            part = batch.slice(i, j - i)
            rows = pa.array(list(text_statistics(part.column(text))), pa.list_(pa.float64()))
            yield part.set_column(text, "statistics", rows)


def measured(texts: DataFrame) -> DataFrame:
    """Replace ``text`` in (doc_id, text, ...) by its array of statistics."""
    return texts.mapInArrow(_measured, with_field(texts.schema, "text", "statistics"))


def tree_rules(forest) -> list[Rule]:
    """All distinct paths of the trees of a fitted forest."""
    rules: set[Rule] = set()

    def walk(node, path: Rule) -> None:
        if path:
            rules.add(path)
        if node.subtreeDepth():
            split = node.split()
            for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
                walk(child, (*path, (split.featureIndex(), above, split.threshold())))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return sorted(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where the ``statistics`` keep all bounds of the rule, else 0.0."""
    held = F.lit(True)
    for statistic, above, bound in rule:
        value = F.col("statistics")[statistic]
        held = held & ((value > bound) if above else (value <= bound))
    return held.cast("double")


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[float, list[tuple[float, Rule]]]:
    """Fit the ensemble on (statistics, label); returns its intercept and its weighted rules.

    With one label only, there is nothing to tell apart: no rules, and an
    intercept for that label; without any rows the intercept is 0. Where no tree can
    split, as with few or equal texts, the intercept is that of the labels' own share.
    """
    rates = sample.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("p")).first()
    if not rates.n or rates.p in (0.0, 1.0):
        return (0.0 if not rates.n else 8.0 * rates.p - 4.0), []
    # Both labels weigh the same while trees grow.
    rows = sample.select("label", "statistics", array_to_vector("statistics").alias("features"), F.when(F.col("label") == 1, 0.5 / rates.p).otherwise(0.5 / (1 - rates.p)).alias("weight"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="weight", featureSubsetStrategy="0.5", minInstancesPerNode=5).fit(rows)
    rules = tree_rules(forest)
    if not rules:
        return math.log(rates.p / (1 - rates.p)), []
    held = rows.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features"))
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    weights = model.coefficients.toArray()
    return float(model.intercept), [(float(w), r) for w, r in zip(weights, rules, strict=True) if abs(w) > 1e-6]


def score_column(intercept: float, rules: list[tuple[float, Rule]]) -> Column:
    """The probability of label 1 as one expression over ``statistics``."""
    total = F.lit(intercept)
    for weight, rule in rules:
        total = total + F.lit(weight) * rule_column(rule)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, train_rows: int = 8000, threshold: float = 0.7) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for quality, learned from ``labels`` (doc_id, quality).

    At most ``train_rows`` labelled documents outside the held-out fold are learned
    from. Returns doc_id, held_out, score (0 to 1, higher is better) and predicted
    (score at ``threshold`` or above). Null texts count as empty and are scored like
    any other; repeated rows give repeated results; other columns are ignored.
    """
    sample = materialize(measured(training_sample(docs, labels, "quality", folds, held_out, train_rows)).select("label", "statistics").coalesce(4))
    score = score_column(*fit_rules(sample))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    scored = measured(texts).select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
