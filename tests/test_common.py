"""Writing shared intermediates and partitioned output tables."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from runlens.plans.common import stage, write_table
from runlens.session import checkpoint_root


def test_stage_writes_under_the_checkpoint_folder(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    staged = stage(spark, df, "common-test")
    paths = staged.inputFiles()
    root = checkpoint_root(spark).replace("file:", "")
    assert paths and all(root in p for p in paths)
    assert sorted(r[0] for r in staged.select("id").collect()) == list(range(1000))


def test_partitioned_table_has_few_files_per_value(spark):
    # one key holds most rows, as a hot session would; rows are spread over many input partitions
    df = spark.range(20000).repartition(16).withColumn(
        "session", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5).cast("string")))
    folder = tempfile.mkdtemp(prefix="run-")
    path = write_table(df, folder, "t", partition_by=["session"])
    values = {os.path.basename(p) for p in glob.glob(os.path.join(path, "session=*"))}
    assert values == {"session=hot", *{f"session={i}" for i in range(5)}}
    for v in values:
        assert len(glob.glob(os.path.join(path, v, "*.parquet"))) <= 4
    back = spark.read.parquet(path)
    assert back.count() == 20000
    assert back.where("session = 'hot'").count() == len([i for i in range(20000) if i % 3 == 0])
