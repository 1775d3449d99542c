"""Allow or block web pages by address rules, carried over to the aliases of a page."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import read
from runlens.llm.components import connected_components
from runlens.plans.common import stage


@dataclass(frozen=True)
class Rule:
    """Fits the host and its subdomains, for addresses whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Targets of a canonical link and of a redirect, with the attributes in either order.
_LINKS = [
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
]
#: Address that a page gives for its relative links to start from.
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
#: How markup writes characters that addresses use; ``&`` comes last, as what it yields is not read again.
_ENTITIES = {"(?i)&(quot|#34|#x22);": '"', "(?i)&(apos|#39|#x27);": "'", "(?i)&(amp|#38|#x26);": "&"}


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """A url as it is compared with others: host in lower case, ``/`` for an empty path, no fragment."""
    origin = F.translate(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), _UPPER, _LOWER)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(origin, F.when(rest.startswith("/"), "").otherwise("/"), rest)).otherwise(url)


def _unescaped(target: Column) -> Column:
    for written, character in _ENTITIES.items():
        target = F.regexp_replace(target, written, character)
    return target


def _without_dots(path: Column) -> Column:
    """Follow the ``.`` and ``..`` segments of a path that starts with ``/``."""

    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(segment == ".", kept).when(segment == "..", parent).otherwise(F.concat(kept, F.array(segment)))

    kept = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    return F.concat(F.array_join(kept, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def resolved(target: Column, base: Column) -> Column:
    """The whole address of a link's target on the page ``base``, or null if it has no host."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    path = F.when(path_of(base) == "", "/").otherwise(path_of(base))
    own = F.regexp_extract(target, r"^[^?#]*", 0)
    absolute = F.when(own.startswith("/"), own).otherwise(F.concat(F.regexp_extract(path, r"(?s)^.*/", 0), own))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (origin == ""), None)
        .when(target.startswith("//"), F.concat(F.substring_index(base, "//", 1), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"^[^#]*", 0), target))
        .when(own == "", F.concat(origin, path, target))
        .otherwise(F.concat(origin, _without_dots(absolute), F.regexp_extract(target, r"(?s)[?#].*", 0)))
    )


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (n, rule, verdict), or null.

    The rules are part of the expression, which suits lists of up to some hundreds.
    """
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.name)).alias("n"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<n:int,rule:string,verdict:string>")


def alias_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) between a page's address and all of its redirect and canonical targets.

    Relative targets start from the page's address, or from the one in its ``base`` element.
    """
    found = F.concat(*[F.regexp_extract_all("html", F.lit(pattern), 1) for pattern in _LINKS])
    base = _unescaped(F.regexp_extract("html", _BASE, 1)).alias("base")
    marked = F.lower("html").contains("canonical") | F.lower("html").contains("refresh")
    return (
        pages.filter(marked)
        .select(F.col("url").alias("a"), base, F.explode(found).alias("target"))
        .withColumn("target", _unescaped(F.col("target")))
        .withColumn("base", F.when(F.col("base") == "", F.col("a")).otherwise(resolved(F.col("base"), F.col("a"))))
        .select("a", resolved(F.col("target"), F.coalesce("base", "a")).alias("b"))
        .filter("a <> b")
    )


def judge(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Give every page a verdict.

    A page's own rule decides.  A page without one follows its aliases, the addresses connected
    with it by ``links`` (a, b): it is allowed if a rule allows any of them, else blocked if a rule
    blocks any of them.  Pages that no rule reaches are allowed, those without an address too.
    Addresses are the same if they differ only in the case of the host, a fragment or an empty path.

    ``pages`` needs page_id and url; other columns are not read.  Every row is judged on its own,
    repeated ones as well.  Returns page_id, host, path, rule, verdict, by_alias.
    """
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("own", best_rule(F.col("host"), F.col("path"), rules))
    member = connected_components(links.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    decided = (
        member.withColumn("r", best_rule(host_of(F.col("node")), path_of(F.col("node")), rules))
        .groupBy("component")
        .agg(F.min("r.verdict").alias("alias_verdict"))  # allow sorts before block
        .filter("alias_verdict is not null")
    )
    aliases = member.join(decided, "component").select(F.col("node").alias("address"), "alias_verdict")
    return judged.withColumn("address", address(F.col("url"))).join(aliases, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        (F.col("own").isNull() & F.col("alias_verdict").isNotNull()).alias("by_alias"),
    )


def page_verdicts(spark: SparkSession, folder: str, rules: list[Rule] | None = None) -> DataFrame:
    """Judge all pages by ``rules`` and by the links found in their markup."""
    pages = read(spark, folder, "pages")
    links = stage(spark, alias_links(pages), "page-aliases")
    return judge(pages, links, RULES if rules is None else rules)


#: DuckDB statement of the first five columns over a view ``pages``, for pages without aliases.
PAGE_VERDICTS_SQL = r"""
with u as (
  select page_id, coalesce(url, '') as url from pages),
p as (
  select page_id,
         translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
         regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1) as path
  from u),
r(verdict, host, path) as (
  values ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
m as (
  select p.page_id, arg_max(r.host || r.path, length(r.host || r.path)) as rule,
         arg_max(r.verdict, length(r.host || r.path)) as verdict
  from p join r on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path)
  group by p.page_id)
select p.page_id, p.host, p.path, m.rule, coalesce(m.verdict, 'allow') as verdict
from p left join m using (page_id)
"""
