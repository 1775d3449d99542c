"""How the words of each source differ from those of its language and of the other sources.

A term's divergence depends on two numbers only: how often the source uses it and how often what it is
compared with does.  Terms are therefore counted by these pairs of numbers, called cells.  The
divergence is worked out once for each cell, cells are ranked by it, and only the cells that reach the report
are turned back into terms.  All arithmetic is in whole numbers, so equal inputs give equal ranks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.common import blocks, read
from runlens.plans.common import stage

#: A-Z in lower case, letters and bytes above ASCII as they are, all others blank.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Distinct terms that a task counts before it passes them on.
TABLE = 400_000
#: Probabilities are whole multiples of one part in this many.
PARTS = 1_000_000_000

SOURCE_DIVERGENCE_SQL = r"""
with d as (
  select coalesce(lang, '') as lang, coalesce(source, '') as source, row_number() over () as doc,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
  from documents),
w as (select lang, source, doc, unnest(string_split_regex(text, '[\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from d),
kept as (select lang, term, count(*)::hugeint as n from w where term <> '' group by all having count(distinct doc) >= 3),
own as (select lang, source, term, count(*)::hugeint as n from w semi join kept using (lang, term) group by all),
v as (select lang, count(*)::hugeint as v, sum(n)::hugeint as total from kept group by lang),
g as (
  select lang, source, coalesce(sum(n), 0)::hugeint as total
  from (select distinct lang, source from d) left join own using (lang, source) group by all),
p as (
  select g.lang, source, term, coalesce(own.n, 0) as n, 1 + 1000000000 * (coalesce(own.n, 0) + 1) // (g.total + v) as p,
         1 + 1000000000 * (kept.n + 1) // (v.total + v) as of_lang
  from g join kept using (lang) join v using (lang) left join own using (lang, source, term)),
pairs as (
  select a.lang, a.source, b.source as item,
         coalesce((select sum((x.p - y.p) * (x.p - y.p) // y.p) from p x join p y using (lang, term)
                   where x.lang = a.lang and x.source = a.source and y.source = b.source), 0) as value
  from g a join g b on a.lang = b.lang and a.source <> b.source),
terms as (select lang, source, term as item, (p - of_lang) * (p - of_lang) // of_lang as value from p where n > 0 and p > of_lang)
select *, row_number() over (partition by lang, source order by value desc, item) as rank
from (select lang, source, 'pair' as part, item, value::bigint as value from pairs)
union all
select * from (
  select lang, source, 'term' as part, item, value::bigint as value,
         row_number() over (partition by lang, source order by value desc, item) as rank from terms)
where rank <= 200
"""


def _term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it), in parts to be added up."""

    def rows(tables: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, in_docs) in tables.items():
            names = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            counts = [pa.array(list(n.values()), pa.int64()), pa.array(map(in_docs.__getitem__, n), pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, terms, *counts], ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = defaultdict(lambda: (Counter(), Counter()))
        for block in blocks(batches, "text"):
            groups = zip(block.column("lang").to_pylist(), block.column("source").to_pylist())
            for group, text in zip(groups, block.column("text").cast(pa.binary()).to_pylist()):
                terms = text.translate(_LETTERS).split()
                n, in_docs = tables[group]
                n.update(terms)
                in_docs.update(set(terms))
            if sum(len(n) for n, _ in tables.values()) > TABLE:
                yield from rows(tables)
                tables.clear()
        yield from rows(tables)

    return docs.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def _share(n: str, total: str) -> Column:
    """A smoothed probability, in ``PARTS``; sums of counts pass 64 bits once they are multiplied."""
    above = (F.col(n) + 1).cast("decimal(19,0)") * F.lit(PARTS)
    return F.lit(1) + F.call_function("div", above, (F.col(total) + F.col("v")).cast("decimal(19,0)"))


def _divergence(p: str, q: str) -> Column:
    apart = F.col(p) - F.col(q)  # at most PARTS, so the square fits
    return F.call_function("div", apart * apart, F.col(q))


def _cell(c: str, d: str, m: Column) -> Column:
    """``m`` terms with ``c`` occurrences in the source and ``d`` in the one that it is compared with."""
    return F.struct(F.expr(f"bigint({c})").alias("c"), F.expr(f"bigint({d})").alias("d"), m.cast("bigint").alias("m"))


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each source from each other one of its language, summed over all terms."""
    key, m = ["lang", "source", "item"], F.col("m")
    many = F.count(F.lit(1)).alias("m")
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    pairs = groups.join(other, "lang").filter("source <> item")
    # terms with the same counts in the same sources are one row from here on
    both = (
        terms.filter(F.size("by_source") > 1)
        .groupBy("lang", "by_source")
        .agg(many)
        .select("lang", "m", "by_source", F.explode("by_source").alias("a"))
        .select("lang", "m", "a", F.explode("by_source").alias("b"))
        .select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), "a.n", F.col("b.n").alias("other"), "m")
        .filter("source <> item")
        .groupBy(*key, "n", "other")
        .agg(F.sum("m").alias("m"))
    )
    alone = terms.select("lang", F.inline("by_source")).groupBy("lang", "source", "n").agg(many)
    here = alone.join(pairs.select(*key), ["lang", "source"])
    there = alone.withColumnRenamed("source", "item").join(pairs.select(*key), ["lang", "item"])
    # all terms begin in the cell of no occurrences; a term of both sources counts in each alone too, and is taken out there
    moves = [
        (pairs, [_cell("0", "0", F.col("v"))]),
        (here, [_cell("n", "0", m), _cell("0", "0", -m)]),
        (there, [_cell("0", "n", m), _cell("0", "0", -m)]),
        (both, [_cell("n", "other", m), _cell("n", "0", -m), _cell("0", "other", -m), _cell("0", "0", m)]),
    ]
    cells = reduce(DataFrame.union, [of.select(*key, F.inline(F.array(*change))) for of, change in moves])
    cells = cells.groupBy(*key, "c", "d").agg(F.sum("m").alias("m")).filter("m > 0").join(pairs, key)
    cells = cells.withColumn("p", _share("c", "total")).withColumn("q", _share("d", "other_total"))
    value = F.sum(m.cast("decimal(19,0)") * _divergence("p", "q").cast("decimal(19,0)"))
    sums = cells.groupBy(*key).agg(value.cast("bigint").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.select(*key)
        .join(sums, key, "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(order))
    )


def _telling_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses more than its language does, most divergent first."""
    used = terms.select("lang", F.col("term").alias("item"), F.col("n").alias("in_lang"), F.inline("by_source"))
    cells = used.groupBy("lang", "source", "n", "in_lang").agg(F.count(F.lit(1)).alias("m")).join(groups, ["lang", "source"])
    cells = cells.withColumn("p", _share("n", "total")).withColumn("q", _share("in_lang", "lang_total")).filter("p > q")
    cells = cells.select("lang", "source", "n", "in_lang", "m", _divergence("p", "q").alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
    values = values.withColumn("before", F.sum("m").over(ranked) - F.col("m")).filter(F.col("before") < top).drop("m")
    reported = cells.drop("m").join(values, ["lang", "source", "value"])
    # the last value may have any number of terms; no more than ``top`` of them leave a task
    order = Window.partitionBy("lang", "source", "value", "before").orderBy("item")
    found = used.join(reported, ["lang", "source", "n", "in_lang"]).withColumn("place", F.row_number().over(order))
    rank = (F.col("before") + F.col("place")).cast("int")
    return (
        found.filter(F.col("place") <= top)
        .select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
        .filter(F.col("rank") <= top)
    )


def divergences(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the terms of each source with its language and with each other source.

    Terms are runs of letters and characters above ASCII, A-Z in lower case.  A language keeps the terms in at
    least ``least_docs`` of its documents.  With count c of a term in a group of N kept terms and V terms
    kept, p = 1 + floor(10^9 (c + 1) / (N + V)), and the divergence of p from q is floor((p - q)^2 / q).

    ``docs`` needs text, lang and source; nulls count as empty, other columns are not read, and a row that
    stands twice counts twice.  Returns lang, source, part, item, value and rank.  Part ``pair`` has all other
    sources of the language with the sum over all terms; part ``term`` the first ``top`` terms that the source
    uses more than its language does.  Ties go by the item's bytes.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # all parts of a term meet in one task, which adds them up by source and then as a whole
    counted = _term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    counted = counted.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_source = F.array_sort(F.collect_list(F.struct("source", "n"))).alias("by_source")
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), by_source)
    terms = stage(spark, terms.filter(F.col("docs") >= least_docs).drop("docs"), "corpus-terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("lang_total"))
    totals = terms.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stage(spark, groups.na.fill(0, ["total", "v", "lang_total"]), "corpus-sources")
    return _source_pairs(terms, groups).union(_telling_terms(terms, groups, top))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of the documents apart."""
    return divergences(read(spark, folder, "documents"))
