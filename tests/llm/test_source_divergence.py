"""Source divergence against its statement and against a plain count."""

from __future__ import annotations

import re
from collections import Counter

import duckdb

from runlens.llm.source_divergence import SOURCE_DIVERGENCE_SQL, divergences, source_divergence
from tests.compare import rows_of_duck, rows_of_spark

COLUMNS = "doc_id bigint, text string, lang string, source string, term string, n int"
# made-up documents: nulls, a source without terms, a language that keeps none, repeated rows, letters above ASCII
DOCS = [
    (1, "Tea tea, coffee", "en", "a"), (2, "tea Coffee-milk", "en", "a"), (3, "tea milk milk", "en", "b"), (3, "tea milk milk", "en", "b"),
    (4, "Été tea été COFFEE 1x2", "en", "b"), (5, None, "en", "c"), (6, "", "en", None), (7, "solo", "fr", "a"), (8, "otro", "fr", "b"),
    (9, "x y z", None, "a"), (10, "x x İ y", None, "a"), (11, "x İy", None, None), (12, "word " * 5000 + "tea", "en", "a"),
]


def plain(docs, least, top):
    sources = sorted({(lang or "", source or "") for _, _, lang, source in docs})
    counts, in_docs = {s: Counter() for s in sources}, Counter()
    for _, text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs.update((lang or "", t) for t in set(terms))
    rows = []
    for lang, source in sources:
        kept = [t for (of, t), n in in_docs.items() if of == lang and n >= least]
        own = {s: {t: counts[of, s][t] for t in kept} for of, s in sources if of == lang}
        whole = {t: sum(n[t] for n in own.values()) for t in kept}

        def p(n, t):
            return 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept))

        def f(a, b):
            return (a - b) ** 2 // b

        pairs = [(sum(f(p(own[source], t), p(own[s], t)) for t in kept), s) for s in own if s != source]
        terms = [(f(p(own[source], t), p(whole, t)), t) for t in kept if own[source][t] and p(own[source], t) > p(whole, t)]
        for part, found in (("pair", pairs), ("term", terms)):
            found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[: top if part == "term" else None]
            rows += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows, key=repr)


def test_plain_count(spark):
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS], COLUMNS)
    for least, top in ((3, 200), (1, 2)):
        assert rows_of_spark(divergences(docs, least, top)) == plain(DOCS, least, top)


def test_empty_table(spark):
    assert divergences(spark.createDataFrame([], COLUMNS)).collect() == []


def test_statement(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf0001}/documents.parquet')")
    assert rows_of_spark(source_divergence(spark, sf0001)) == rows_of_duck(con, SOURCE_DIVERGENCE_SQL)
