"""Exact nearest vectors by inner product, computed as tiles of queries and shards."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.common import read

#: Queries and candidates of one tile; a task holds the vectors of one tile at a time.
QUERY_ROWS, SHARD_ROWS = 2048, 16384
#: Sums below this are exact in double precision.
_EXACT = 2.0**53


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component x as floor(steps * x), or null for a vector with a null or non-finite one."""
    number = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return F.when(finite, F.transform(number, lambda x: F.floor(x * steps)))


def _best_of_tile(scores: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of each row's k best; columns stand by id, so the first of equals wins."""
    rows, found = np.arange(len(scores)), []
    lowest = scores.min() - 1 if scores.size else 0
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        found.append((rows, columns[at], scores[rows, at].copy()))
        scores[rows, at] = lowest
    return tuple(np.concatenate(x) for x in zip(*found))


def tile_search(k: int):
    """Function for a tile: the k best candidates of the shard for each of its queries."""

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(shard):
            shard = shard.sort_values("vec_id", kind="stable")
            ids, q = shard["vec_id"].to_numpy(), np.stack(queries["v"].to_numpy())
            c = np.stack(shard["v"].to_numpy())
            bound = q.shape[1] * float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0))
            kind = np.float64 if bound < _EXACT else np.int64
            q, c, names = q.astype(kind), c.astype(kind).T.copy(), queries["vec_id"].to_numpy()
            for at in range(0, len(q), 256):
                own = names[at : at + 256]
                # one more than k, as the query itself may be among them
                rows, found, scores = _best_of_tile(q[at : at + 256] @ c, ids, k + 1)
                part = pd.DataFrame({"query_id": own[rows], "vec_id": found, "score": scores.astype("int64")})
                out.append(part[part["query_id"] != part["vec_id"]])
        return pd.concat(out, ignore_index=True)

    return search


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query, ties to the smaller id.

    Both tables have vec_id (bigint, without repeats) and v (array of whole numbers).  Rows without a
    vector take no part, a vector is not compared with itself, and only vectors of equal length are
    compared.  Queries and vectors are dealt into blocks by a hash of their ids; each pair of blocks is
    one tile, whose lists of k are then merged by query.  Scores must fit 64 bits.

    Returns query_id, rank (from 1), vec_id, score; fewer than k rows if there are fewer vectors.
    """
    columns = ["vec_id", "v", F.size("v").alias("length")]
    queries = queries.filter("v is not null").select(*columns)
    vectors = vectors.filter("v is not null").select(*columns)
    n_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    n_shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        ).withColumn("tile", F.concat_ws(",", "length", "block", "shard"))

    left = dealt(queries, "block", n_blocks, "shard", n_shards)
    right = dealt(vectors, "shard", n_shards, "block", n_blocks)
    tiles = (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInPandas(tile_search(k), "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = tiles.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """Nearest vectors of every ``every``-th vector by id, among all vectors."""
    vectors = read(spark, folder, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("v"))
    return nearest(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


#: DuckDB statement of the result over a view ``embeddings``.
NEAREST_VECTORS_SQL = """
with v as (
  select vec_id, [floor(256 * x::double)::bigint for x in embedding] as v from embeddings
  where embedding is not null and len([x for x in embedding if x is null or not isfinite(x)]) = 0),
s as (
  select q.vec_id as query_id, c.vec_id, list_dot_product(q.v::double[], c.v::double[])::bigint as score
  from v q join v c on q.vec_id % 50 = 0 and c.vec_id <> q.vec_id and len(c.v) = len(q.v)),
r as (
  select query_id, row_number() over (partition by query_id order by score desc, vec_id) as rank, vec_id, score from s)
select query_id, rank, vec_id, score from r where rank <= 5
"""
