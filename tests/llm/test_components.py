from __future__ import annotations

import random

from runlens.llm.components import connected_components


def test_paths_stars_and_repeated_edges(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (200, 200)]
    names = list(range(300))
    rng.shuffle(names)
    edges = [(None if a is None else names[a], names[b]) for a, b in edges] * 2
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)).collect()}
    groups = [names[:61], names[100:160]]
    assert got == {x: min(g) for g in groups for x in g}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
