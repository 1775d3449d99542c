"""Removal of repeated bytes and passages, held against versions that look at every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from runlens.llm.phrase_dedup import without_passages
from runlens.llm.suffix_dedup import without_repeats


def unrepeated(sequences: list[bytes] | list[tuple[str, ...]], size: int) -> list[list]:
    """The symbols that no repeated window covers."""
    seen = Counter(s[i : i + size] for s in sequences for i in range(len(s) - size + 1))
    kept = []
    for s in sequences:
        last, own = -size, []  # the latest repeated window that begins at or before a symbol
        for i, x in enumerate(s):
            last = i if i + size <= len(s) and seen[s[i : i + size]] > 1 else last
            own += [x] if i - last >= size else []
        kept.append(own)
    return kept


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up words with copies, near copies, shared passages, repeats within a text, and odd texts."""
    rng = random.Random(7)

    def words(n: int) -> list[str]:
        return [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", "é", "x", "1"]) for _ in range(n)]

    shared = [words(n) for n in (34, 35, 36, 60, 150, 400)]
    found: list[str | None] = [None, "", " \t\n", "one", "a" * 3000, "ab " * 700, " ".join(words(9000))]
    for _ in range(120):
        own = [words(rng.randint(0, 90)), rng.choice(shared), words(rng.randint(0, 90)), rng.choice(shared), words(5)]
        found.append(rng.choice([" ", " ", "  ", "\n"]).join(w for part in own for w in part))
    for text in found[20:40]:
        near = text.split(" ")
        near[len(near) // 2] = "changed"
        found += [text, " ".join(near), text[:900]]
    return found


def test_repeated_bytes(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, digest string, first int")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    raw = [(t or "").encode() for t in texts]
    want = [bytes(x) for x in unrepeated(raw, 400)]
    assert [bytes(got[i].kept) for i in range(len(texts))] == want
    assert [got[i].n_removed for i in range(len(texts))] == [len(a) - len(b) for a, b in zip(raw, want)]
    assert got[4].n_spans == 1 and got[1].n_spans == 0


def test_repeated_passages(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, block string, first int")
    got = {r.doc_id: r for r in without_passages(docs, block_bytes=20_000).collect()}
    raw = [tuple((t or "").split()) for t in texts]
    want = unrepeated(raw, 35)
    assert [got[i].kept for i in range(len(texts))] == [" ".join(x) for x in want]
    assert [got[i].n_removed for i in range(len(texts))] == [len(a) - len(b) for a, b in zip(raw, want)]


@pytest.mark.parametrize("remove, size", [(without_repeats, "n_bytes"), (without_passages, "n_words")])
def test_missing_ids_repeated_rows_and_empty_tables(spark, remove, size):
    text = " ".join(map(str, range(300)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "alone " + text[:289]), (None, None)], "doc_id bigint, text string")
    rows = sorted(remove(docs).collect(), key=lambda r: (r.doc_id is None, -r[size]))
    assert [r.doc_id for r in rows] == [1, 1, None, None]
    assert rows[0].n_removed == rows[0][size] > 0 and rows[0] == rows[1]
    assert rows[2].n_removed == (0 if size == "n_bytes" else rows[2].n_words - 1)
    assert remove(docs.limit(0)).count() == 0
