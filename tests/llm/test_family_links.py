"""Links between families of similar sets, compared in tiles, connect what a plain comparison connects."""

from __future__ import annotations

import random

import numpy as np

from pulsewire.llm.linking import components
from pulsewire.llm.shingle_join import family_links


def test_family_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    # One large family, some small ones that share half of its elements or nearly all, and single sets.
    sets, families = {}, {}
    for node in range(90):
        family = 0 if node < 40 else 40 + (node - 40) // 3 * 3
        base = set(range(100)) if node < 40 or node % 4 else set(range(50, 150))
        sets[node] = {x if rng.random() > 0.06 else rng.randrange(1000, 9000) for x in base}
        families[node] = family
    roots = sorted(set(families.values()))
    rows = [(n, families[n], np.array(sorted(s), np.uint64).tobytes()) for n, s in sets.items()]
    apart = [(a, b) for a in roots for b in roots if a < b]
    links = family_links(
        spark.createDataFrame(rows, "node bigint, family bigint, content binary"), spark.createDataFrame(apart, "a bigint, b bigint"), 80, tile=8
    )
    found = {r.node: r.component for r in components(links).collect()}

    lowest = {n: n for n in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and 100 * len(x & y) >= 80 * len(x | y):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert {n: found.get(n, n) for n in sets} == lowest
    assert 1 < len(set(lowest.values())) < len(sets)
