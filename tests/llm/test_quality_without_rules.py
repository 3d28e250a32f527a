"""Quality scores where the labelled texts give the trees nothing to split."""

from __future__ import annotations

import pytest

from pulsewire.llm import quality


@pytest.mark.parametrize("texts", [[f"text {i} " * (i + 1) for i in range(8)], ["the same text"] * 60])
def test_few_or_equal_texts_are_scored_by_the_share_of_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id bigint, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == len(texts) and len({r.score for r in rows}) == 1 and 0 < rows[0].score < 1
