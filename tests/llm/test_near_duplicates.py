from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest

from runlens.llm import near_duplicates
from runlens.llm.near_duplicates import Similarity, near_duplicate_groups, one_of_each_group


def by_comparison(texts: list[str | None], rule: Similarity) -> list[tuple[int, int]]:
    """Set size and group of each text, from comparing every two texts."""
    sets = []
    for t in texts:
        words = tuple((t or "").encode().lower().split())
        sets.append({words[i : i + rule.shingle] for i in range(max(1, len(words) - rule.shingle + 1))} if words else set())
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= rule.percent * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.fixture(scope="module")
def texts(odd_texts) -> list[str | None]:
    """Made-up texts: chains of small changes, copies, and a crowd around one text."""
    rng = random.Random(3)
    found = list(odd_texts)
    for size in (5, 9, 20, 30, 60, 200):
        for _ in range(4):
            words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(size)]
            for _ in range(12):
                words = list(words)
                words[rng.randrange(size)] = f"w{rng.random()}"
                found += [" ".join(words)] * rng.choice([1, 1, 2])
    crowd = [f"c{i}" for i in range(80)]
    for _ in range(60):
        near = [f"v{rng.random()}" if rng.random() < 0.03 else w for w in crowd]
        found.append(" ".join(near))
    return found


@pytest.mark.parametrize("pairs, crowd", [(3, 5), (0, 20_000)])
def test_against_comparing_all(spark, texts, monkeypatch, pairs, crowd):
    rule = Similarity(shingle=4, percent=85)
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_SET", pairs)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, rule).collect()}
    assert [got[i] for i in range(len(texts))] == by_comparison(texts, rule)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x"), (2, None)], "doc_id bigint, text string")
    assert one_of_each_group(docs).count() == 4
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_memory_of_a_task():
    """A worker keeps what it once took, so a large batch must not be worked on as a whole."""
    rng = random.Random(5)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{rng.randrange(10**6)}" for _ in range(1000)) for _ in range(600)]})
    rule = Similarity()
    tracemalloc.start()
    for _ in near_duplicates._each_block(rule, lambda block, sets: rule.signatures(sets) and None)([batch]):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * batch.nbytes
