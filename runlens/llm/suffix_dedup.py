"""Removal of long byte strings that occur more than once.

Two suffixes that agree on the first ``size`` bytes mark a repeat.  Suffixes are not sorted: ``repeats`` puts runs
of neighbouring windows into buckets by a short gram, and tells the runs of a bucket apart by hashes of
their content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import blocks, read
from runlens.llm.repeats import Windows, join_same, keyed, repeated_runs

CUT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
DIGEST = CUT.replace("kept binary", "kept_sha256 string")


def byte_reader():
    """Function that turns texts into their UTF-8 bytes and the places where each begins."""

    def read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        return whole[ends[0] : ends[-1]], ends - ends[0]

    return read_bytes


def _covered(size: int, runs: list[dict], length: int) -> tuple[np.ndarray, int]:
    """Which bytes the windows of ``runs`` cover, and the number of maximal stretches of them."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, [r["first"] for r in runs], 1)
    np.add.at(change, [r["last"] + length for r in runs], -1)
    covered = np.cumsum(change[:-1]) > 0
    return covered, int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))


def without_repeats(docs: DataFrame, size: int = 400, digest: bool = False) -> DataFrame:
    """Remove each byte covered by a ``size``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, null ones are empty.  A string may repeat in the same document, overlaps count,
    and strings are judged on the input.  ``size`` must be at least 128.

    ``docs`` needs doc_id (bigint) and text; other columns are not read.  Every row is a document of its own,
    so a row that stands twice loses all strings of ``size`` bytes.  Returns one row for each input row: doc_id,
    n_bytes, n_removed, n_spans (maximal removed stretches) and kept (the remaining bytes, which may cut a
    character), or with ``digest`` kept_sha256, its SHA-256 in hexadecimal, instead.
    """
    texts = keyed(docs)
    runs = repeated_runs(texts, byte_reader, np.uint8, Windows(size=size, gram=64, widths=(16, 1)))
    runs = runs.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    schema = DIGEST if digest else CUT

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows = []
            for text, own in zip(block.column("text").cast(pa.binary()).to_pylist(), block.column("runs").to_pylist()):
                kept, n_spans = text, 0
                if own:
                    covered, n_spans = _covered(len(text), own, size)
                    kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
                shown = hashlib.sha256(kept).hexdigest() if digest else kept
                rows.append((len(text), len(text) - len(kept), n_spans, shown))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string() if digest else pa.binary()])]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *columns], [c.split()[0] for c in schema.split(", ")]
            )

    both = join_same(texts, runs, ["doc_id", "digest"], "left")
    return both.select("doc_id", "text", "runs").mapInArrow(run, schema)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what stays of each document without its repeated strings of 400 bytes."""
    return without_repeats(read(spark, folder, "documents"), digest=True)
