"""Helpers shared by the corpus operations: table access and block-wise text handling in tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from runlens.plans.common import stage
from runlens.session import new_output_dir

#: Text bytes that a task works on at once, whatever the size of the incoming batch.
BLOCK_BYTES = 4 << 20
#: Rows with whole texts that Spark hands to a Python worker at once, at most.
BATCH_ROWS = 1000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``, with all their columns."""
    # once written, the ids have a known size: if they are few, documents need not be shuffled
    ids = stage(docs.sparkSession, dropped.select("doc_id").distinct(), "dropped-ids")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


class Scratch:
    """Intermediate tables of one computation, written compactly and removed once nothing reads them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.paths = spark, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new folder under the shared scratch root and read it back."""
        path = new_output_dir(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = (path, table)
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Remove tables that came from ``write``; whatever was made from them must have been written before."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table))[0])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def map_texts(docs: DataFrame, run, schema: str) -> DataFrame:
    """``mapInArrow`` for rows with whole texts.

    Spark's usual batch of 10,000 rows comes to tens of MB of text, which the executor and its Python worker
    both hold and keep reserved afterwards.  The session hands out smaller batches from here on.
    """
    conf, rows = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(rows)) <= BATCH_ROWS:
        conf.set(rows, str(BATCH_ROWS))
    return docs.mapInArrow(run, schema)


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``limit`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class DistinctTable:
    """Numbers the distinct words that a task has met, so that each is worked on once.

    The table starts anew when it holds more than ``most`` words, which bounds its memory.
    """

    def __init__(self, most: int = 100_000) -> None:
        self.most = most
        self.number: dict[str, int] = {}

    def add(self, words: list[str]) -> tuple[bool, list[str]]:
        """Register ``words``; return whether the table began anew, and the words new to it in order."""
        anew = len(self.number) > self.most
        if anew:
            self.number = {}
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        first = len(self.number)
        self.number.update(zip(new, range(first, first + len(new))))
        return anew, new

    def codes(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
