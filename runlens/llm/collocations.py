"""Phrases whose words occur together far more often than apart, mined level by level from tables of occurrences.

The table of level k holds every occurrence of a frequent phrase of k words, in order of place.  Two
occurrences at neighbouring places are an occurrence of a phrase of k + 1 words, so merging a level with itself
gives the next one.  Its phrases are counted over the whole corpus, and only occurrences of the frequent ones
are merged further.

Texts are worked on in blocks.  A block lists its places in one array: at each place stands how far back the
first place in the block with the same phrase is, or -1 if there is no phrase.  A phrase is known everywhere by the place
where it first occurs, which is one number and never shared, so phrases are told apart exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.common import Scratch, blocks, read

#: Text bytes of a block.
BLOCK_BYTES = 16 << 20
#: Bytes that end a piece of text; no phrase reaches across them.
ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(10 if b in ENDS else b | 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands between pieces; no text in UTF-8 holds this byte.
_GAP = b"\xff"


def _words(docs: DataFrame) -> DataFrame:
    """Occurrences of words: a row (base, at, lang, word, n) for each word of a block, and one with the block's places."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        for block in blocks(batches, "text", BLOCK_BYTES):
            texts, langs = block.column("text").cast(pa.binary()).to_pylist(), block.column("lang").to_pylist()
            for lang in dict.fromkeys(langs):
                text = b"\n".join(t for t, of in zip(texts, langs) if of == lang)
                words = text.translate(_PLAIN).replace(b"\n", b" " + _GAP + b" ").split()
                if not words:  # each block has places of its own, by which it is known
                    continue
                first: dict[bytes, int] = {}
                places = np.fromiter((first.setdefault(w, i) for i, w in enumerate(words)), np.int32, len(words))
                n = np.bincount(places, minlength=1)
                places[places == first.pop(_GAP, -1)] = -1
                at = np.fromiter(first.values(), np.int32, len(first))
                keys = {"lang": pa.array([lang] * (len(at) + 1)), "word": _and_null(pa.array(list(first), pa.binary()).cast(pa.string()))}
                yield _rows(base, at, n, keys, places)
                base += len(words)

    return docs.mapInArrow(run, "base bigint, at int, n bigint, places binary, lang string, word string")


def _rows(base: int, at: np.ndarray, n: np.ndarray, keys: dict[str, pa.Array], places: np.ndarray) -> pa.RecordBatch:
    """A row for each phrase of a block, and a last one with all its places and their number."""
    columns = {
        "base": pa.array(np.full(len(at) + 1, base)),
        "at": _and_null(pa.array(at.astype(np.int32))),
        "n": pa.array(np.append(n[at], len(places)).astype(np.int64)),
        "places": pa.array([None] * len(at) + [_packed(places)], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns | keys)


def _and_null(values: pa.Array) -> pa.Array:
    return pa.concat_arrays([values, pa.nulls(1, values.type)])


def _packed(places: np.ndarray) -> bytes:
    """Distances to first places, which are mostly small, with their bytes of like weight side by side."""
    back = np.where(places < 0, -1, np.arange(len(places)) - places).astype(np.int32)
    return pa.compress(back.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    plain = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8)
    back = np.ascontiguousarray(plain.reshape(4, n).T).view(np.int32).ravel()
    return np.where(back < 0, -1, np.arange(n) - back)


def _frequent(level: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The phrases of each block that occur ``least`` times in the corpus, with their count ``a`` and their name ``id``."""
    same = Window.partitionBy(*keys)
    counted = level.filter("at is not null").select(
        "base", "at", *keys, F.sum("n").over(same).alias("a"), F.min(F.col("base") + F.col("at")).over(same).alias("id")
    )
    return counted.filter(F.col("a") >= least)


def _merged(level: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of phrases one word longer, from neighbouring occurrences of frequent ones."""

    def merge(base: int, at: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        name = np.full(len(places) + 1, -1)  # the last one is that of a place without a phrase
        name[at] = ids
        names = name[places]
        left = np.flatnonzero((names[:-1] >= 0) & (names[1:] >= 0))
        both = places[left] * len(places) + places[left + 1]
        _, first, same, n = np.unique(both, return_index=True, return_inverse=True, return_counts=True)
        at, longer, counts = left[first], np.full(len(places), -1), np.zeros(len(places), np.int64)
        longer[left], counts[at] = at[same], n
        keys = {"first": _and_null(pa.array(names[at])), "last": _and_null(pa.array(names[at + 1]))}
        return _rows(base, at, counts, keys, longer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # phrases of the block whose places come next
        for batch in batches:
            start = 0
            for end in np.flatnonzero(batch.column("places").is_valid().to_numpy(zero_copy_only=False)):
                known = pa.Table.from_batches([*waiting, batch.slice(start, end - start)])
                waiting, start = [], end + 1
                if known.num_rows:
                    places = _unpacked(batch.column("places")[end].as_py(), batch.column("n")[end].as_py())
                    yield merge(batch.column("base")[end].as_py(), known["at"].to_numpy(), known["id"].to_numpy(), places)
            waiting.append(batch.slice(start))

    known = frequent.select("base", "at", "id", F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("binary").alias("places"))
    whole = level.filter("places is not null").select("base", "at", F.lit(None).cast("bigint").alias("id"), "n", "places")
    by_block = known.union(whole).repartition("base").sortWithinPartitions("base", F.col("places").isNotNull())
    return by_block.mapInArrow(run, "base bigint, at int, n bigint, places binary, first bigint, last bigint")


def _named(frequent: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """One row for each phrase, with how often its beginnings and its endings of 1, 2, ... words occur."""
    own, count = frequent.filter("id = base + at"), F.array("a")
    if shorter is None:
        return own.select("id", "lang", "a", F.col("word").alias("phrase"), "word", count.alias("heads"), count.alias("tails"))
    start = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"), "heads")
    end = shorter.select(F.col("id").alias("last"), "word", "tails")
    return own.join(start, "first").join(end, "last").select(
        "id", "lang", "a", F.concat_ws(" ", "start", "word").alias("phrase"), "word",
        F.concat("heads", count).alias("heads"), F.concat("tails", count).alias("tails"), "first", "last",
    )


def _weakest_cut(words: int) -> Column:
    """score, cut, l and r of the cut with the lowest score, of equal ones the first."""
    a = F.col("a").cast("decimal(16,0)")
    cuts = []
    for k in range(1, words):
        l, r = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
        score = F.call_function("div", F.lit(1_000_000) * a * a, l.cast("decimal(16,0)") * r.cast("decimal(16,0)"))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("cut"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words whose parts are bound together most, for each language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs, A-Z in
    lower case.  A phrase counts if it occurs ``least`` times (``a``), overlaps included.  Cut in two, with parts that
    occur l and r times, it scores floor(10^6 a^2 / (l r)); the lowest of its cuts counts.  A phrase is left out
    if a longer one holds it in ``covered`` per cent of its occurrences or more.

    ``docs`` needs text and lang; other columns are not read, and a row that stands twice counts twice.  A null
    text is empty, a null language ``und``.  Returns lang, rank, phrase, a, l, r, n (all words of the language)
    and score, the first ``top`` of each language; ties go to the larger a, then by the phrase's bytes.
    """
    scratch = Scratch(docs.sparkSession)
    lang, text = (F.coalesce(F.col(c).cast("string"), F.lit(x)).alias(c) for c, x in (("lang", "und"), ("text", "")))
    level = scratch.write(_words(docs.select(lang, text)), "word-occurrences")
    total = scratch.write(level.filter("at is not null").groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    frequent = scratch.write(_frequent(level, ["lang", "word"], least), "frequent-words")
    phrases, found = scratch.write(_named(frequent, None), "phrases"), []
    for words in range(2, longest + 1):
        merged = scratch.write(_merged(level, frequent), "phrase-occurrences")
        scratch.remove(level, frequent)
        level, frequent = merged, scratch.write(_frequent(merged, ["first", "last"], least), "frequent-phrases")
        longer = scratch.write(_named(frequent, phrases), "phrases")
        if words > 2:
            found[-1] = _uncovered(found[-1], longer, covered)
        found.append(longer.select("id", "lang", "phrase", "a", _weakest_cut(words).alias("cut")))
        phrases = longer
    scratch.remove(level, frequent)
    every = found[0].drop("id")
    for more in found[1:]:
        every = every.union(more.drop("id"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _uncovered(phrases: DataFrame, longer: DataFrame, covered: int) -> DataFrame:
    """Leave out phrases that mostly occur in a longer one; the longest need not be looked at, as those between occur as often."""
    around = longer.select("a", F.explode(F.array("first", "last")).alias("id")).groupBy("id").agg(F.max("a").alias("around"))
    kept = phrases.join(around, "id", "left").filter(100 * F.coalesce("around", F.lit(0)) < covered * F.col("a"))
    return kept.drop("around")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of two and three words in the documents."""
    return collocations(read(spark, folder, "documents"))
