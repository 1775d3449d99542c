"""Position of each row within a key, computed without sending a whole key to one task.

A plain ``row_number()`` over ``Window.partitionBy(key)`` puts every row of a key in
one task, which stalls on a hot log stream or session.  Here rows are first cut into
(key, time bucket) groups: each group is numbered by its own window, and a small table
of group sizes gives every group its starting offset within the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_within(
    df: DataFrame,
    keys: list[str],
    ts_col: str,
    tie_cols: list[str],
    out_col: str = "pos",
    bucket_seconds: int = 60,
    id_col: str = "event_id",
) -> DataFrame:
    """Add ``out_col``: 1-based position of the row in order (ts, *tie_cols) within ``keys``.

    ``ts_col`` must be a non-null timestamp; (keys, ts, tie_cols) must identify a row.  Rows that
    repeat an ``id_col`` must be copies of each other: one of them stays.  Copies fall into the same
    group, so they are removed where the group is numbered, and rows are shuffled once.
    """
    bucket_us = bucket_seconds * 1_000_000
    b = "__bucket"
    with_bucket = df.withColumn(b, F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_us)))
    # a group's size is the rank of its last id, so ids are shuffled once, by group, and kept in no hash table
    by_id = Window.partitionBy(*keys, b).orderBy(id_col)
    ranked = with_bucket.select(*keys, b, id_col).withColumns(
        {"__n": F.dense_rank().over(by_id), "__last": F.lead(F.lit(True)).over(by_id).isNull()})
    sizes = ranked.where("__last").select(*keys, b, "__n")
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, b, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    order: list[Column] = [F.col(ts_col)] + [F.col(c) for c in tie_cols]
    group = Window.partitionBy(*keys, b).orderBy(*order)
    copy = F.coalesce(F.lag(id_col).over(group) == F.col(id_col), F.lit(False))
    numbered = with_bucket.withColumns({"__local": F.dense_rank().over(group), "__copy": copy}).where("not __copy")
    return (
        numbered.join(offsets, on=[*keys, b], how="inner")
        .withColumn(out_col, (F.col("__offset") + F.col("__local")).cast("bigint"))
        .drop(b, "__local", "__copy", "__offset")
    )
