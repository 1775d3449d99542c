"""Row-by-row comparison of a table with its backup, as multisets of rows.

Rows are compared through one short digest for each column, so neither side's long texts are shuffled: both
sides meet in a single aggregate on the key.  Only the rows that a backup lacks are read in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.operators.migration import DEFAULT, Fields


def _digest(name: str, kind: T.DataType, omitted: Column | None = None) -> Column:
    """Equal for equal values: null is a value of its own, NaN equals NaN and 0.0 equals -0.0."""
    c = F.col(name)
    if isinstance(kind, T.StructType):  # a null struct counts as one of nulls
        parts = [F.coalesce(F.to_json(F.struct(c[f.name].alias("v"))), F.lit("")) for f in kind.fields if f.name != omitted]
        return F.xxhash64(*parts)
    if isinstance(kind, (T.ArrayType, T.MapType)):
        return F.xxhash64(F.to_json(F.struct(c.alias("v"))), c.isNull())
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    return F.xxhash64(c, c.isNull())


def differences(source: DataFrame, backup: DataFrame, key: str, f: Fields = DEFAULT) -> DataFrame:
    """One row for each key whose rows differ in value or number between the two tables.

    The shadow field is left out.  ``difference`` is ``missing`` (not in the backup), ``extra`` (only there),
    ``changed`` (some column differs) or ``copies`` (equal rows, another number of them).  ``appended`` is how many
    rows the backup lacks; changed rows are left to people.  Rows with one key must be copies of each other.
    """
    names = [c for c in sorted(source.columns) if c != key]

    def side(df: DataFrame, is_source: bool) -> DataFrame:
        digests = [_digest(n, df.schema[n].dataType, f.shadow if n == f.struct else None).alias(n) for n in names]
        return df.select(key, F.lit(is_source).alias("_source"), F.struct(*digests).alias("_row"))

    own = F.col("_source")
    both = side(source, True).union(side(backup, False)).groupBy(key).agg(
        F.count_if(own).alias("source_rows"), F.count_if(~own).alias("backup_rows"),
        F.min(F.when(own, F.col("_row"))).alias("_here"), F.min(F.when(~own, F.col("_row"))).alias("_there"),
    )
    unlike = F.array_compact(F.array(*[F.when(F.col("_here")[n] != F.col("_there")[n], F.lit(n)) for n in names]))
    difference = (
        F.when(F.col("backup_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .when(F.size("changed_columns") > 0, "changed")
        .when(F.col("source_rows") != F.col("backup_rows"), "copies")
    )
    lacking = F.when(F.col("difference").isin("missing", "copies"), F.greatest(F.col("source_rows") - F.col("backup_rows"), F.lit(0)))
    return (
        both.withColumn("changed_columns", unlike)
        .withColumn("difference", difference)
        .where(F.col("difference").isNotNull())
        .select(key, "difference", "source_rows", "backup_rows", "changed_columns", F.coalesce(lacking, F.lit(0)).cast("bigint").alias("appended"))
    )


def lacking_rows(source: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The source rows that ``found`` says the backup lacks, each as often as it is lacking."""
    wanted = found.where("appended > 0").select(key, F.col("appended").alias("_times"))
    rows = source.join(wanted, key).dropDuplicates([key])
    return rows.withColumn("_times", F.explode(F.sequence(F.lit(1).cast("bigint"), "_times"))).select(*source.columns)
