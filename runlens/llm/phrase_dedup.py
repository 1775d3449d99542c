"""Removal of recurring passages, marked in their documents by Aho-Corasick automata.

First the recurring passages and all their places are found over all documents.  The documents are then dealt
into blocks, and each block gets an automaton of the passages that occur in it.  Every document of the
block is read by the automaton, which marks the words to remove.  An automaton holds no more than
the text of its block, however many passages recur in the corpus.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import read
from runlens.llm.hashing import WordHasher
from runlens.llm.repeats import Windows, keyed, repeated_runs

#: Text bytes of the documents that share an automaton.
BLOCK_BYTES = 2 << 20

KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept string"
DIGEST = KEPT.replace("kept string", "kept_sha256 string")


def _word_reader():
    return WordHasher(lower=False).words


def _automaton(passages: set[tuple[int, ...]]):
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage in passages:
        automaton.add_word(passage, len(passage))
    automaton.make_automaton()
    return automaton


def _covered(automaton, words: tuple[int, ...]) -> np.ndarray:
    """Which words belong to an occurrence of a passage."""
    change = np.zeros(len(words) + 1, np.int32)
    for end, size in automaton.iter(words):
        change[end + 1 - size] += 1
        change[end + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def _block_reader(size: int, digest: bool):
    """Function for one block: its documents without the passages, given one place of each passage."""

    def locate(docs: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        number: dict[bytes, int] = {}
        texts = [t.encode().split() for t in docs["text"]]
        coded = [tuple(number.setdefault(w, len(number)) for w in t) for t in texts]
        row = {key: i for i, key in enumerate(zip(docs["id"], docs["digest"]))}
        passages = {
            coded[row[doc, text]][first : last + size]
            for doc, text, first, last in zip(places["id"], places["digest"], places["first"], places["last"])
        }
        automaton = _automaton(passages) if passages else None
        kept = []
        for words, codes in zip(texts, coded):
            if automaton and len(codes) >= size:
                words = [words[i] for i in np.flatnonzero(~_covered(automaton, codes))]
            text = b" ".join(words)
            kept.append((len(codes), len(codes) - len(words), hashlib.sha256(text).hexdigest() if digest else text.decode()))
        out = pd.DataFrame(kept, columns=["n_words", "n_removed", "kept_sha256" if digest else "kept"])
        out.insert(0, "doc_id", docs["doc_id"].astype("Int64").to_numpy())
        return out

    return locate


def without_passages(docs: DataFrame, size: int = 35, digest: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each word covered by ``size`` consecutive words that also start anywhere else.

    Words are cut at ASCII white space and compared as written; null texts have none.  A passage may repeat in
    the same document, overlaps count, and passages are judged on the input.  ``size`` must be at least 16.

    ``docs`` needs doc_id (bigint) and text; other columns are not read.  Every row is a document of its own, so
    a row that stands twice loses all passages.  Returns one row for each input row: doc_id, n_words,
    n_removed and kept (the remaining words, joined by one space), or with ``digest`` kept_sha256, its
    SHA-256 in hexadecimal, instead.
    """
    texts = keyed(docs)
    runs = repeated_runs(texts, _word_reader, np.uint64, Windows(size=size, gram=8, widths=(1,)))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_bytes))
    # a missing id must not meet a number, and pandas has no whole numbers with nulls
    named = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    block: Column = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(n_blocks)).alias("block")
    place = [F.first(c).alias(c) for c in ("id", "digest", "first", "last")]
    places = runs.select(block, named, "digest", "first", "last", "span").groupBy("block", "span").agg(*place)
    return (
        texts.select(block, named, "doc_id", "digest", "text")
        .groupBy("block")
        .cogroup(places.groupBy("block"))
        .applyInPandas(_block_reader(size, digest), DIGEST if digest else KEPT)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what stays of each document without its repeated passages of 35 words."""
    return without_passages(read(spark, folder, "documents"), digest=True)
