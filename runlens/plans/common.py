"""Shared plumbing for the published analyses: reading inputs and writing outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from runlens.session import ensure_utc, new_output_dir
from runlens.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_output_dir(spark, job)


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write (or rewrite) one output table as Parquet; rerunning gives the same table.

    A partitioned table is first rebalanced on its partition columns: otherwise every
    task writes one file per partition value it holds (tasks x values small files).
    Adaptive execution splits a partition value that holds much of the data, such as
    a hot session, over several tasks and merges small ones.
    """
    path = os.path.join(folder, name)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write one output table and read it back with the types it had, partition columns included."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, folder, name, partition_by))


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared scratch root and read it back.

    Used where one intermediate result feeds several branches of a plan: the branches
    read the written copy instead of each re-deriving it from the raw input (Spark
    reuses an exchange only when both branches read the same columns), and a lost
    executor costs a re-read of the copy, not a recomputation from the raw input.
    """
    path = write_table(df, new_output_dir(spark, name), "data")
    return spark.read.parquet(path)
