"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from runlens.llm import collocations as tested
from runlens.llm.common import read
from tests.compare import rows_of_spark

COLUMNS = "doc_id bigint, text string, lang string, first int, word string"


def plain(docs, longest, least, covered, top):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1)} - {p}:
                around[part] = max(around[part], a)
        kept = []
        for p, a in candidates.items():
            if 100 * around[p] < covered * a:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(rows, key=repr)


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(tested, "BLOCK_BYTES", 40)


# made-up texts: repeated rows, overlapping repeats, phrases across ends of pieces, letters above ASCII, control characters
TEXTS = [
    (None, "en"), ("", "en"), (" \t ", None), ("New York city, new york. New\nYork", "en"), ("new york city new york city", "en"),
    ("new york city new york city", "en"), ("a a a a a a a", "en"), ("été à la été à la", "fr"), ("ÉTÉ à la", "fr"), ("x\x00 y\x1c x\x00 y\x1c", ""),
    ("no break no break ▁ ▁", None), ("in new york " * 300, "en"),
]


@pytest.mark.parametrize("longest, least, covered, top", [(3, 2, 50, 2000), (4, 1, 80, 5), (2, 3, 50, 100)])
def test_plain_count(spark, small_blocks, longest, least, covered, top):
    docs = spark.createDataFrame([(1, t, lang, 0, "x") for t, lang in TEXTS], COLUMNS).repartition(3)
    assert rows_of_spark(tested.collocations(docs, longest, least, covered, top)) == plain(TEXTS, longest, least, covered, top)


def test_documents(spark, sf0001):
    docs = [(r.text, r.lang) for r in read(spark, sf0001, "documents").collect()]
    assert rows_of_spark(tested.document_collocations(spark, sf0001)) == plain(docs, 3, 10, 50, 2000)


def test_empty_table(spark):
    assert tested.collocations(spark.createDataFrame([], COLUMNS)).collect() == []
