from __future__ import annotations

import os

import duckdb
import numpy as np

from runlens.llm import top_k
from runlens.llm.top_k import NEAREST_VECTORS_SQL, nearest, nearest_vectors, whole_steps
from tests.compare import assert_same


def test_against_statement(spark, sf0001):
    with duckdb.connect() as con:
        con.execute(f"create view embeddings as select * from read_parquet('{os.path.join(sf0001, 'embeddings.parquet')}')")
        assert_same(nearest_vectors(spark, sf0001), con, NEAREST_VECTORS_SQL)


def test_ties_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_ROWS", 20)
    monkeypatch.setattr(top_k, "SHARD_ROWS", 50)
    vectors = np.random.default_rng(1).integers(-2, 3, (300, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, v array<bigint>")
    scores = vectors @ vectors.T
    want = {(q, k + 1, i, scores[q, i]) for q in range(0, 300, 3) for k, i in enumerate([i for i in np.lexsort((range(300), -scores[q])) if i != q][:5])}
    assert {tuple(r) for r in nearest(table.filter("vec_id % 3 = 0"), table, 5).collect()} == want


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (50, [0.5, -0.001]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, x array<double>").select("vec_id", whole_steps("x").alias("v"))
    assert {tuple(r) for r in nearest(table.filter("vec_id % 50 = 0"), table, 5).collect()} == {(0, 1, 50, 32256), (50, 1, 0, 32256)}
    assert nearest(table.limit(0), table, 5).count() == 0
