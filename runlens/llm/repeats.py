"""Finds the windows of a fixed size that occur more than once in a corpus.

A text is a sequence of symbols, such as bytes or words.  Sorting all its suffixes would move each
symbol many times, so only some places of a text stand for all windows: the place of a window is
its smallest short gram, which equal windows have in common.  Windows with the same place lie side by
side, and such a run is the unit that is put into buckets:

1. Runs go into the bucket of the gram at their place.  A run alone in its bucket holds no repeat.
2. In buckets with several runs, runs are told apart by the identifiers at later offsets.  If the whole
   stretch that a run covers occurs again, all its windows do.
3. Of each distinct stretch in a bucket with others, one run is cut into narrower ones, with longer
   grams, which are refined in the same way, down to single windows.

Identifiers come from identifiers of half the length, made once and used again at every level.  They are
64-bit numbers that depend on content only, so buckets are counted by plain aggregates, and a bucket
of any size is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import blocks
from runlens.llm.hashing import mixed
from runlens.plans.common import stage

#: Symbols of texts, one after the other, and where each text begins and the last one ends.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

#: Bytes of text worked on at once; the arrays of identifiers take some hundred times as much.
BLOCK = 1 << 20
RUN = "doc_id bigint, digest bigint, place int, first int, last int"
_ODD = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` symbols; ``gram`` is a power of two, ``widths`` end with 1."""

    size: int
    gram: int
    widths: tuple[int, ...]

    @property
    def widest(self) -> int:
        return self.size - self.gram + 1


class Identifiers:
    """Names for all stretches of a sequence, built up by doubling."""

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        self.levels = [mixed(symbols.astype(np.uint64))]
        for k in range(longest.bit_length() - 1):
            half = self.levels[-1]
            self.levels.append(mixed(half[: -(1 << k)] * _ODD + half[1 << k :]))

    def between(self, start: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
        """Names of stretches that have ``least`` symbols or up to four times as many."""
        level = least.bit_length() - 1
        known, step = self.levels[level], 1 << level
        name = (end - start).astype(np.uint64)
        for at in (start, np.minimum(start + step, end - step), np.maximum(end - 2 * step, start), end - step):
            name = mixed(name * _ODD + known[at])
        return name


def _least(x: np.ndarray, n: int) -> np.ndarray:
    """The least of every n neighbours."""
    whole = np.full(-(-len(x) // n) * n, np.iinfo(x.dtype).max, x.dtype)
    whole[: len(x)] = x
    table = whole.reshape(-1, n)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - n + 1], ahead[n - 1 : len(x)])


def _steps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count n, its number n times and the numbers from 0 to n - 1."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def _runs(ids: Identifiers, ends: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place, first and last window of each run."""
    text, at = _steps(np.maximum(np.diff(ends) - w.size + 1, 0))
    if not len(at):
        return (np.empty(0, np.int64),) * 4
    at = at + ends[text]
    gram = ids.levels[w.gram.bit_length() - 1]
    low = np.uint64(0xFFFFFFFF)
    place = (_least(gram & ~low | np.arange(len(gram), dtype=np.uint64), w.widest)[at] & low).astype(np.int64)
    begin = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return text[begin], place[begin], at[begin], at[np.concatenate([begin[1:], [len(at)]]) - 1]


def _cells(ids: Identifiers, place: np.ndarray, first: np.ndarray, last: np.ndarray, w: Windows, width: int):
    """Cut runs on a grid of ``width`` windows that starts at their place, and name what the cells hold.

    Returns run, first, last, core (common to all windows of the full cell) and span (the whole stretch).
    """
    nearest = (place - last) // width
    run, step = _steps((place - first) // width - nearest + 1)
    right = place[run] - (nearest[run] + step) * width
    lo, hi = np.maximum(first[run], right - width + 1), np.minimum(last[run], right)
    core = ids.between(right, right - width + 1 + w.size, w.size - width + 1)
    return run, lo, hi, core, ids.between(lo, hi + w.size, w.size)


def _first_cells(texts: DataFrame, reader: Callable[[], Reader], w: Windows) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        for block in blocks(batches, "text", BLOCK):
            symbols, ends = read(block.column("text"))
            if len(symbols) < w.size:
                continue
            ids = Identifiers(symbols, w.size)
            text, place, first, last = _runs(ids, ends, w)
            cell, lo, hi, core, span = _cells(ids, place, first, last, w, w.widest)
            text = text[cell]
            yield _batch(block, text, [place[cell] - ends[text], lo - ends[text], hi - ends[text]], core, span, np.ones(len(text)))

    return texts.mapInArrow(run, f"{RUN}, core bigint, span bigint, n bigint")


def _next_cells(pieces: DataFrame, kind: np.dtype, w: Windows, width: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "symbols", BLOCK // 4 * kind.itemsize):
            symbols = [np.frombuffer(x, kind) for x in block.column("symbols").to_pylist()]
            place, first, last, n = (block.column(c).to_numpy().astype(np.int64) for c in ("place", "first", "last", "n"))
            shift = np.cumsum([0, *map(len, symbols)])[:-1] - first
            ids = Identifiers(np.concatenate(symbols), w.size)
            cell, lo, hi, core, span = _cells(ids, place + shift, first + shift, last + shift, w, width)
            yield _batch(block, cell, [place[cell], lo - shift[cell], hi - shift[cell]], core, span, n[cell])

    return pieces.mapInArrow(run, f"{RUN}, core bigint, span bigint, n bigint")


def _batch(block: pa.RecordBatch, rows: np.ndarray, run: list[np.ndarray], core, span, n) -> pa.RecordBatch:
    keys = [block.column(c).take(pa.array(rows)) for c in ("doc_id", "digest")]
    numbers = [pa.array(x.astype(np.int32)) for x in run] + [pa.array(x.view(np.int64)) for x in (core, span)]
    return pa.RecordBatch.from_arrays(
        [*keys, *numbers, pa.array(n.astype(np.int64))], ["doc_id", "digest", "place", "first", "last", "core", "span", "n"]
    )


def _pieces(owners: DataFrame, reader: Callable[[], Reader] | None, kind: np.dtype, w: Windows) -> DataFrame:
    """Cut the symbols of the runs in ``runs`` out of a text, or out of a longer piece that begins at ``base``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader() if reader else None
        for block in blocks(batches, "source", BLOCK * (1 if reader else kind.itemsize)):
            if read:
                symbols, ends = read(block.column("source"))
                own = [symbols[a:b] for a, b in zip(ends, ends[1:])]
            else:
                own = [np.frombuffer(x, kind) for x in block.column("source").to_pylist()]
            rows = [
                (k, r["place"], r["first"], r["last"], r["n"], x[r["first"] - base : r["last"] - base + w.size].tobytes())
                for k, (x, base, runs) in enumerate(zip(own, block.column("base").to_pylist(), block.column("runs").to_pylist()))
                for r in runs
            ]
            owner, place, first, last, n, cut = zip(*rows)
            keys = [block.column(c).take(pa.array(owner)) for c in ("doc_id", "digest")]
            numbers = [pa.array(x, pa.int32()) for x in (place, first, last)]
            yield pa.RecordBatch.from_arrays(
                [*keys, *numbers, pa.array(n, pa.int64()), pa.array(cut, pa.binary())],
                ["doc_id", "digest", "place", "first", "last", "n", "symbols"],
            )

    return owners.mapInArrow(run, f"{RUN}, n bigint, symbols binary")


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be null, keeping the left side's."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return left.join(right, on, how).drop(*[f"_{k}" for k in keys])


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, digest and text; rows with an equal id and text have equal keys, and equal repeats."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("digest"), text.alias("text"))


def repeated_runs(texts: DataFrame, reader: Callable[[], Reader], kind: type, w: Windows) -> DataFrame:
    """Runs of windows that all occur elsewhere as well, in the same text or in another.

    ``texts`` comes from ``keyed``; ``reader`` makes a function that turns texts into symbols of the numpy
    type ``kind``.  Returns doc_id, digest, first and last window of the run, and span, which is
    equal for equal runs.  Every repeated window is in one of the runs.
    """
    spark, kind = texts.sparkSession, np.dtype(kind)
    cells, source = stage(spark, _first_cells(texts.filter(F.octet_length("text") >= w.size), reader, w), "window-runs"), None
    found = []
    for width in (*w.widths, 0):
        shared = cells.groupBy("core").agg(F.sum("n").alias("of_core")).filter("of_core > 1").select("core")
        cells = stage(spark, cells.join(shared, "core", "left_semi"), "shared-grams")
        run = [F.first(c).alias(c) for c in ("doc_id", "digest", "place", "first", "last")]
        spans = stage(spark, cells.groupBy("core", "span").agg(F.sum("n").alias("n"), *run), "distinct-stretches")
        again = spans.filter("n > 1").select("core", "span")
        found.append(cells.filter("n = 1").join(again, ["core", "span"], "left_semi").select("doc_id", "digest", "first", "last", "span"))
        if not width:
            break
        several = spans.groupBy("core").agg(F.count(F.lit(1)).alias("spans")).filter("spans > 1").select("core")
        unlike = spans.join(several, "core", "left_semi")
        keys = ["doc_id", "digest"] if source is None else ["doc_id", "digest", "place"]
        runs = unlike.groupBy(*keys).agg(F.collect_list(F.struct("place", "first", "last", "n")).alias("runs"))
        if source is None:
            owners = texts.select(*keys, F.col("text").alias("source"), F.lit(0).alias("base"))
        else:
            owners = source.select(*keys, F.col("symbols").alias("source"), F.col("first").alias("base"))
        source = stage(spark, _pieces(join_same(owners, runs, keys), reader if source is None else None, kind, w), "stretches")
        cells = stage(spark, _next_cells(source, kind, w, width), "window-runs")
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole
