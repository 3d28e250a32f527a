"""Small link tables are contracted at once."""

from __future__ import annotations

import random

from pulsewire.llm import linking


def test_small_link_tables_take_one_round(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(300)] + [(i, i + 7) for i in range(1000, 1200)] + [(5, None), (9, 9)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(chain, "a bigint, b bigint").repartition(12)
    expected = {i: 0 for i in range(1, 301)} | {i: 1000 + (i - 1000) % 7 for i in range(1007, 1207)}
    stored = []
    materialize = linking.materialize
    monkeypatch.setattr(linking, "materialize", lambda df: stored.append(1) or materialize(df))
    assert {r.node: r.component for r in linking.components(links).collect()} == expected
    assert len(stored) == 2
    # Larger tables take several rounds to the same result.
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 20)
    assert {r.node: r.component for r in linking.components(links).collect()} == expected
    assert len(stored) > 4
