"""The quality model: held-out accuracy, its tables read one by one, and odd texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from runlens.llm.common import read
from runlens.llm.quality_model import MEASURES, document_quality, fit, learn, measures, scores


def test_held_out_documents(spark, sf001):
    found = document_quality(spark, sf001)
    assert found.count() == read(spark, sf001, "documents").count()
    both = found.filter("held_out").join(read(spark, sf001, "labels"), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in both if r.quality == q] for q in (1, 0))
    ordered = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert len(bad) > 5 and ordered > 0.97


def test_score_is_a_sum_of_table_entries():
    rng = np.random.default_rng(1)
    x = rng.random((500, 4))
    model = learn(x, (x[:, 0] > 0.5).astype(float), rounds=20)
    for row, score in zip(x[:20], model.score(x)):
        at = [sum(e <= v for e in edges) for edges, v in zip(model.edges, row)]
        points = model.start + sum(table[i] for table, i in zip(model.single, at))
        points += sum(table[at[a], at[b]] for (a, b), table in zip(model.pairs, model.double))
        assert math.isclose(score, 1 / (1 + math.exp(-points)))


def test_pairs_learn_what_single_measures_cannot():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.5)).astype(float)
    model = learn(x[:3000], y[:3000])
    assert (1, 3) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert ((learn(x[:3000], y[:3000], n_pairs=0).score(x[3000:]) > 0.5) == y[3000:]).mean() < 0.7


def test_measures():
    found = dict(zip(MEASURES, measures(pa.array(["Ab ab, AB\nab ab 12 $"]))[0]))
    assert math.isclose(found["words"], math.log(7)) and math.isclose(found["distinct words"], 6 / 7)
    assert math.isclose(found["repeats of the word before"], 1 / 7) and math.isclose(found["capitals"], 3 / 10)
    assert math.isclose(found["digits"], 2 / 14) and math.isclose(found["stops"], 1 / 14) and math.isclose(found["other signs"], 1 / 14)


def test_odd_texts(spark, docs):
    """Nulls, blanks, long texts, repeated rows and clashing column names."""
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)] + [(11, None)], "doc_id bigint, label int")
    docs = docs.withColumnRenamed("n", "label").union(docs.limit(3))
    found = scores(docs, fit(docs, labels)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)


def test_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, label int")
    assert {r.score for r in scores(docs, fit(docs, none)).collect()} == {0.5}
    assert scores(docs.limit(0), fit(docs.limit(0), none)).collect() == []
