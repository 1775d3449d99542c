"""How long each interval runs alone and how many run beside it, by a sweep over starts and ends.

Every distinct start or end is a point of the sweep.  Running totals along the points give how many
intervals run between a point and the next, and how much time was spent with a single one.  A stream may
have very many points, so totals are taken within blocks of time and shifted by the totals of the blocks
before.  The largest number over an interval comes from maxima over 1, 2, 4, ... neighbouring points: a few
of them cover any stretch, and each is an ordinary join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 900


def running_totals(points: DataFrame, keys: list[str], block_seconds: int, totals: dict[str, Column]) -> DataFrame:
    """Add the totals of ``totals`` over each point and all before it, within ``keys`` in order of ``at`` (microseconds).

    Also adds ``next``, the following ``at`` of the key.  ``at`` must be unique within a key.
    """
    own = Window.partitionBy(*keys, "block").orderBy("at")
    blocks = Window.partitionBy(*keys).orderBy("block")
    points = points.withColumn("block", F.floor(F.col("at") / (block_seconds * 1_000_000)))
    sums = points.groupBy(*keys, "block").agg(F.min("at").alias("_start"), *[F.sum(c).alias(f"_{n}") for n, c in totals.items()])
    earlier = sums.select(
        *keys, "block", F.lead("_start").over(blocks).alias("_start"),
        *[F.coalesce(F.sum(f"_{n}").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_{n}") for n in totals],
    )
    added = {n: F.sum(c).over(own) + F.col(f"_{n}") for n, c in totals.items()}
    added["next"] = F.coalesce(F.lead("at").over(own), "_start")
    return points.join(earlier, [*keys, "block"]).withColumns(added).drop("block", "_start", *[f"_{n}" for n in totals])


def _levels(points: Column) -> Column:
    """Levels of stretches that fit into this many points; a stretch of level k holds 2^k of them."""
    return F.sequence(F.lit(0), F.floor(F.log2(points)).cast("int"))


def _cover(first: Column, end: Column) -> Column:
    """The fewest stretches (level, stretch) that together hold the points from ``first`` up to ``end``, that one excluded."""

    def of_level(k: Column) -> Column:
        size = F.pow(F.lit(2), k)
        low, high = F.ceil(first / size).cast("bigint"), F.floor(end / size).cast("bigint")
        return F.array(
            F.when((low < high) & (low % 2 == 1), F.struct(k.alias("level"), low.alias("stretch"))),
            F.when((low < high) & (high % 2 == 1), F.struct(k.alias("level"), (high - 1).alias("stretch"))),
        )

    return F.array_distinct(F.array_compact(F.flatten(F.transform(_levels(end), of_level))))


def _timed(intervals: DataFrame, *kept: str) -> DataFrame:
    """Intervals that last, with ``start`` and ``end`` in microseconds."""
    return intervals.where(F.col("finished_at") > F.col("started_at")).select(
        *kept, F.unix_micros("started_at").alias("start"), F.unix_micros("finished_at").alias("end"))


def sweep(intervals: DataFrame, keys: list[str], block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """The points of each key: ``at``, ``place`` in order, ``running`` until the next point, ``solo`` time before."""
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1))])
    points = _timed(intervals, *keys).select(*keys, F.inline(ends)).groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    counted = running_totals(points, keys, block_seconds, {"running": F.col("change"), "place": F.lit(1)})
    alone = F.when(F.col("running") == 1, F.col("next") - F.col("at")).otherwise(0)
    swept = running_totals(counted.withColumn("alone", alone).drop("next"), keys, block_seconds, {"solo": F.col("alone")})
    return swept.select(*keys, "at", "place", "running", (F.col("solo") - F.col("alone")).alias("solo"))


def solo_time(intervals: DataFrame, swept: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per interval: running_s, solo_s (time as the only one of its ``keys``) and max_parallel (itself included).

    An interval holds its start ``started_at`` but not its end ``finished_at``, so one that starts as another ends
    does not meet it.  Intervals that are empty, reversed or without a time give no row and do not count.
    ``swept`` is the result of ``sweep``, which is read several times.
    """
    timed = _timed(intervals, *keys, name)
    start = swept.select(*keys, F.col("at").alias("start"), F.col("place").alias("first"), F.col("solo").alias("solo_before"))
    end = swept.select(*keys, F.col("at").alias("end"), F.col("place").alias("last"), F.col("solo").alias("solo_after"))
    placed = timed.join(start, [*keys, "start"]).join(end, [*keys, "end"])
    size = swept.groupBy(*keys).agg(F.max("place").alias("size"))
    level = swept.join(size, keys).select(*keys, "place", "running", F.explode(_levels(F.col("size"))).alias("level"))
    stretch = F.floor(F.col("place") / F.pow(F.lit(2), "level")).cast("bigint").alias("stretch")
    most = level.groupBy(*keys, "level", stretch).agg(F.max("running").alias("running"))
    covered = placed.withColumn("part", F.explode(_cover(F.col("first"), F.col("last")))).select("*", "part.*").drop("part")
    seconds = F.lit(1_000_000.0)
    return covered.join(most, [*keys, "level", "stretch"]).groupBy(*keys, name).agg(
        F.first((F.col("end") - F.col("start")) / seconds).alias("running_s"),
        F.first((F.col("solo_after") - F.col("solo_before")) / seconds).alias("solo_s"),
        F.max("running").cast("bigint").alias("max_parallel"),
    )
