from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import duckdb

from runlens.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, exact_groups, without_copies
from tests.compare import assert_same


def test_against_statement(spark, sf0001):
    with duckdb.connect() as con:
        con.execute(f"create view documents as select * from read_parquet('{os.path.join(sf0001, 'documents.parquet')}')")
        assert_same(exact_duplicates(spark, sf0001), con, EXACT_DUPLICATES_SQL)


def test_odd_texts(docs, odd_texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", "", t or "") for t in odd_texts]
    groups = defaultdict(list)
    for i, p in enumerate(plain):
        groups[p].append(i)
    for r in exact_groups(docs).collect():
        own = groups[plain[r.doc_id]]
        assert r.group_size == len(own)
        assert r.keep_id == min(own, key=lambda i: (-len(odd_texts[i] or ""), i))
        assert r.kept == (r.keep_id == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    kept = without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_no_rows(docs):
    assert exact_groups(docs.limit(0)).count() == 0
