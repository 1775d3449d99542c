from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from runlens.llm import sentencepieces
from runlens.llm.common import read
from runlens.llm.sentencepieces import decode, encode


def test_equals_the_library(spark, sf0001, docs, model):
    given = docs.select("doc_id", "text").union(read(spark, sf0001, "documents").select(F.col("doc_id") + 1000, "text"))
    texts = {r.doc_id: r.text or "" for r in given.collect()}
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    coded = encode(given, model, with_decoded=True)
    for r in coded.collect():
        want = processor.encode(texts[r.doc_id])
        assert r.ids == want, repr(texts[r.doc_id][:50])
        assert r.decoded == processor.decode(want)
    assert {r.doc_id: r.text for r in decode(coded, model).collect()} == {r.doc_id: r.decoded for r in coded.collect()}
    assert encode(docs.limit(0), model).count() == 0


def test_memory_of_a_task(model):
    """A worker keeps what it once took, so neither a large batch nor the words met so far may take much at once."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(1000)) for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "text": texts})
    tracemalloc.start()
    for _ in sentencepieces._encoded(model, False)([batch]):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * batch.nbytes
