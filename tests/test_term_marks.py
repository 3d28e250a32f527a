"""Terms of a message with one occurrence of each marked."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsewire.operators.logs import marked_terms


def test_each_term_is_marked_once_per_message(spark):
    logs = spark.createDataFrame([("b A-b a b",), ("a",), ("--",), ("",), (None,)], "message string")
    words = logs.select(F.inline(marked_terms(F.col("message"))))
    counts = words.groupBy("term").agg(F.count_if("first").alias("logs"), F.count(F.lit(1)).alias("n"))
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 2, 3), ("b", 1, 3)]
