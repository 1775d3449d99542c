"""Exact de-duplication of documents by content, ignoring white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import read, without
from runlens.plans.common import stage

#: Space, tab, line feed, vertical tab, form feed and carriage return do not count.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Ids lie between -2^63 and 2^63; adding this makes them positive numbers of at most 20 digits.
_SHIFT = "10000000000000000000"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _preference(n_chars: Column, doc_id: Column) -> Column:
    """One decimal that is largest for the longest text and, among equals, the smallest id.

    A plain number keeps the aggregate in a hash table; a struct would force a sort.
    """
    inverted = F.lit(_SHIFT).cast("decimal(20,0)") - doc_id.cast("decimal(19,0)")
    return n_chars.cast("decimal(10,0)") * F.lit("1" + "0" * 20).cast("decimal(21,0)") + inverted


def _preferred_id(preference: Column) -> Column:
    rest = preference % F.lit("1" + "0" * 20).cast("decimal(21,0)")
    return (F.lit(_SHIFT).cast("decimal(20,0)") - rest).cast("bigint")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents with equal text and name the one that stays.

    Texts are equal when they are identical without white space; null counts as empty, so
    null, empty and blank texts form one group.  The longest original stays, then the smallest id.

    Rows are grouped by a 128-bit hash of the text.  Only where a hash has several rows are the
    texts themselves compared, by a second aggregate on (hash, text) that keeps one row per task
    and text, so a group of any size stays small.  Should two texts share a hash, the text
    becomes part of their group's key.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are not read.  Rows that repeat
    an id are the same document and get the same answer.  A row without id is counted, but another
    row of its group stays if there is one.

    Returns doc_id, keep_id, group_size, kept, text_sha256: one row for each input row.
    """
    plain = normalised(F.col("text"))
    spark = docs.sparkSession
    keys = stage(
        spark,
        docs.select(
            "doc_id",
            F.unhex(F.md5(plain.cast("binary"))).alias("hash"),
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.sha2(plain.cast("binary"), 256).alias("text_sha256"),
        ),
        "exact-keys",
    )
    repeated = keys.groupBy("hash").count().filter("count > 1").select("hash")
    texts = (
        docs.select(F.unhex(F.md5(plain.cast("binary"))).alias("hash"), plain.alias("plain"))
        .join(repeated, "hash", "left_semi")
        .groupBy("hash", "plain")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shared = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("hash")
    shared = stage(spark, shared, "exact-shared-hashes")
    if not shared.isEmpty():
        apart = (
            docs.select("doc_id", F.unhex(F.md5(plain.cast("binary"))).alias("hash"), plain.alias("plain"))
            .join(shared, "hash", "left_semi")
            .select("doc_id", "hash", "plain")
            .distinct()
        )
        keys = keys.join(apart, ["doc_id", "hash"], "left")
    else:
        keys = keys.withColumn("plain", F.lit(None).cast("string"))
    key = [F.col("hash"), F.coalesce("plain", F.lit("")).alias("plain")]
    groups = keys.groupBy(*key).agg(
        F.count(F.lit(1)).alias("group_size"), F.max(_preference(F.col("n_chars"), F.col("doc_id"))).alias("best")
    )
    return (
        keys.withColumn("plain", F.coalesce("plain", F.lit("")))
        .join(groups, ["hash", "plain"])
        .withColumn("keep_id", _preferred_id(F.col("best")))
        .select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; rows without id stay."""
    return without(docs, exact_groups(docs).filter("not kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return exact_groups(read(spark, folder, "documents"))


#: DuckDB statement of the result over a view ``documents``.
EXACT_DUPLICATES_SQL = r"""
with t as (
  select doc_id, length(coalesce(text, '')) as n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') as plain
  from documents)
select doc_id,
       first_value(doc_id) over (partition by plain order by n_chars desc, doc_id) as keep_id,
       count(*) over (partition by plain) as group_size,
       doc_id = first_value(doc_id) over (partition by plain order by n_chars desc, doc_id) as kept,
       sha256(plain) as text_sha256
from t
"""
