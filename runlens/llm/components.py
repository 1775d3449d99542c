"""Connected components of an undirected graph held in a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.plans.common import stage

#: Edges that a task contracts at once, which bounds its memory.
CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (columns a, b) the smallest node that it is connected with.

    Each task first contracts the edges that it holds, a bounded number at a time.  Large-star and small-star
    steps then link the neighbours of a node to the smallest among them, until every component is a star
    around its smallest node.  The number of steps grows with the logarithm of the graph, and a step only
    aggregates and joins, so a node with very many edges is no special case.  Every step is written
    to the shared folder.

    Edges that hold a null or link a node to itself are ignored.  Returns node, component.
    """
    spark = edges.sparkSession
    down = edges.filter("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    down = stage(spark, _contracted(down.distinct()), "components")
    while not _stars(down):
        down = stage(spark, _small_star(_large_star(down)), "components")
    stars = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _stars(down: DataFrame) -> bool:
    """Whether every node has one lower neighbour at most, which has none itself."""
    ends = down.select("a", F.lit(1).alias("lower")).union(down.select("b", F.lit(None)).distinct())
    both = ends.groupBy("a").agg(F.count("lower").alias("lower"), F.count(F.lit(1)).alias("n"))
    return both.filter("lower > 1 or lower = 1 and n > 1").isEmpty()


def _contracted(down: DataFrame) -> DataFrame:
    """Replace the edges of a chunk by stars that connect the same nodes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(x):
            while (y := above.get(x, x)) != x:
                above[x] = x = above.get(y, y)
            return x

        def stars() -> pa.RecordBatch:
            nodes = [x for x, y in above.items() if x != y]
            return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([top(x) for x in nodes], kind)], ["a", "b"])

        for batch in batches:
            kind = batch.schema.field("a").type
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = top(a), top(b)
                if a != b:
                    above[max(a, b)] = min(a, b)
            if len(above) > CHUNK:
                yield stars()
                above.clear()
        if above:
            yield stars()

    return down.mapInArrow(run, down.schema)


def _large_star(down: DataFrame) -> DataFrame:
    both = down.union(down.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(down: DataFrame) -> DataFrame:
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    lower = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.union(least.select("a", F.col("m").alias("b"))).distinct()
