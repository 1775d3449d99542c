"""Mixing documents so that the tokens of each domain reach target weights.

Domains are known for a table of labelled documents only.  A classifier learned from them gives
every document a share in each domain, and projected gradient descent fits how often each document
should be used.  All of it is DataFrame operations.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import read
from runlens.plans.common import stage

#: Labelled documents that the classifier learns from, and words that it knows, at most.
SAMPLE, FEATURES = 20_000, 2_000
#: Log-likelihood ratio from which the numbers of documents with a word differ between domains.
LEAST_RATIO = 30.0
#: Weight of the regression's penalty on the size of its coefficients.
PENALTY = 0.0001
#: How often a document may be used at most, unless told otherwise.
MOST_USES = 4.0

#: Shares of all tokens wanted from each domain.
WEIGHTS = {"good": 0.8, "poor": 0.2, "toxic": 0.0}


def words(text: Column) -> Column:
    """Runs of letters and runs of other signs, as written."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))


def domains_of(labels: DataFrame) -> DataFrame:
    """doc_id and domain: toxic, else good or poor by quality; rows without that are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).filter("domain is not null and doc_id is not null")


def fit(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = SAMPLE) -> tuple[DataFrame, dict[str, float]]:
    """Learn what each telling word adds to the score of each domain, and the shares of a text without any.

    Uses the ``sample`` labelled documents with the smallest hash of their id.  The words whose numbers of
    documents differ most between the domains, ``FEATURES`` at most, enter a logistic regression.  It weighs them
    together, so that many common words that differ a little do not outweigh a clear one, and leaves out
    those that add nothing.  A domain without labelled documents has a share near 0 everywhere.
    """
    spark = docs.sparkSession
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).dropDuplicates(["doc_id"])
    texts = docs.join(F.broadcast(chosen), "doc_id").select("domain", F.array_distinct(words(F.col("text"))).alias("words"))
    texts = stage(spark, texts, "labelled-words")
    sizes = {r[0]: r[1] for r in texts.groupBy("domain").count().collect()}
    prior = {d: (sizes.get(d, 0) + 1) / (sum(sizes.values()) + len(domains)) for d in domains}
    known = [d for d in domains if d in sizes]
    telling = _telling_words(texts, known) if len(known) > 1 else []
    columns = [f"w{i}" for i in range(len(domains))]
    weights: list[dict[str, str | float]] = []
    if telling:
        present = CountVectorizerModel.from_vocabulary(telling, "words", "features", binary=True)
        label = (F.array_position(F.array(*map(F.lit, known)), F.col("domain")) - 1).cast("double")
        regression = LogisticRegression(
            family="multinomial", regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=50
        )
        model = regression.fit(present.transform(texts.withColumn("label", label)).select("label", "features"))
        start = np.exp(model.interceptVector.toArray() - model.interceptVector.toArray().max())
        prior |= dict(zip(known, (start / start.sum()).tolist()))
        adds = np.zeros((len(telling), len(domains)))
        adds[:, [domains.index(d) for d in known]] = model.coefficientMatrix.toArray().T
        weights = [{"word": w, **dict(zip(columns, x))} for w, x in zip(telling, adds.tolist()) if any(x)]
    row = ", ".join(["word: string", *[f"{c}: double" for c in columns]])
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(weights)), f"array<struct<{row}>>"))), prior


def _telling_words(texts: DataFrame, domains: list[str]) -> list[str]:
    """Words whose numbers of documents differ between domains by more than chance, the most telling first."""
    per_domain = [F.sum((F.col("domain") == d).cast("double")).alias(f"c{i}") for i, d in enumerate(domains)]
    counts = texts.select("domain", F.explode("words").alias("word")).groupBy("word").agg(*per_domain)
    counts = stage(texts.sparkSession, counts, "domain-words")
    totals = counts.agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0.0)) for i in range(len(domains))]).first()
    whole = max(sum(totals), 1.0)
    in_all = sum((F.col(f"c{i}") for i in range(len(domains))), F.lit(0.0))
    # unlike a chi-square test, this one does not take a word of a few documents for telling
    parts = [
        F.when(F.col(f"c{i}") > 0, 2 * F.col(f"c{i}") * F.log(F.col(f"c{i}") * whole / (in_all * t))).otherwise(0.0)
        for i, t in enumerate(totals)
    ]
    ratio = sum(parts, F.lit(0.0))
    found = counts.select("word", ratio.alias("ratio")).filter(F.col("ratio") >= LEAST_RATIO)
    return [r.word for r in found.orderBy(F.desc("ratio"), "word").limit(FEATURES).collect()]


def posteriors(docs: DataFrame, weights: DataFrame, prior: dict[str, float]) -> DataFrame:
    """Tokens of every document and its share in each domain, summing to 1.

    Returns doc_id, n_tokens and p, an array in the order of ``prior``; rows that repeat an id are
    taken together.  A text that is null, empty or without a telling word has the prior shares.
    """
    n = len(prior)
    found = docs.select("doc_id", words(F.col("text")).alias("words"))
    listed = found.select("doc_id", F.size("words").cast("bigint").alias("n"), F.explode_outer(F.array_distinct("words")).alias("word"))
    sums = [F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(n)]
    scored = listed.join(F.broadcast(weights), "word", "left").groupBy("doc_id").agg(F.max("n").alias("n_tokens"), *sums)
    score = F.array(*[F.col(f"s{i}") + F.log(F.lit(p)) for i, p in enumerate(prior.values())])
    share = F.transform("score", lambda x: F.exp(x - F.array_max("score")))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    return (
        scored.withColumn("score", score)
        .withColumn("e", share)
        .select("doc_id", "n_tokens", F.transform("e", lambda x: x / total).alias("p"))
    )


def _rate(steps: list[list[float]], most: float, size: int) -> Column:
    """The rate that a row's shares ``p`` lead to after ``steps``."""
    past = F.array(*[F.array(*map(F.lit, s)) for s in steps]).cast("array<array<double>>")

    def step(rate: Column, g: Column) -> Column:
        moved = rate - sum((g[i] * F.col("p")[i] for i in range(size)), F.lit(0.0))
        return F.least(F.lit(most), F.greatest(F.lit(0.0), moved))

    return F.aggregate(past, F.lit(1.0), step)


def fit_rates(
    shares: DataFrame, targets: list[float], most: float = MOST_USES, most_steps: int = 20, tolerance: float = 1e-4
) -> Column:
    """How often to use each row of ``shares`` (n_tokens, p), as an expression over ``p``.

    Minimises the squared distance between the expected tokens of each domain and ``targets``, over
    rates from 0 to ``most``, by projected gradient steps.  A step lowers a document's rate by its shares of
    each domain's excess and moves it back into these bounds.  The excess is first scaled by how strongly the
    domains move together, so a step that makes no rate negative meets the targets at once.  A step is
    one aggregate over all documents that returns a few numbers; rates are recomputed from the list
    of past steps, never stored.
    """
    size = len(targets)
    n, p = F.col("n_tokens"), [F.col("p")[i] for i in range(size)]
    steps: list[list[float]] = []
    best, least = 0, math.inf
    while size:
        rated = shares.select("n_tokens", "p", _rate(steps, most, size).alias("rate"))
        tokens = [F.coalesce(F.sum(F.col("rate") * n * x), F.lit(0.0)) for x in p]
        moves = [F.coalesce(F.sum(F.when(F.col("rate") > 0, n * x * y)), F.lit(0.0)) for x in p for y in p]
        found = rated.agg(*[x.alias(f"s{i}") for i, x in enumerate(tokens + moves)]).first()
        excess = np.array(found[:size]) - targets
        if np.square(excess).sum() < least * (1 - 1e-6):
            best, least = len(steps), np.square(excess).sum()
        if np.abs(excess).max() <= tolerance * max(sum(targets), 1.0) or len(steps) == most_steps or len(steps) > best + 4:
            break
        together = np.array(found[size:]).reshape(size, size)
        together += np.eye(size) * (1e-6 * np.trace(together) + 1e-9)
        steps.append(np.linalg.solve(together, excess).tolist())
    return _rate(steps[:best], most, size)


def largest_total(shares: DataFrame, weights: list[float]) -> float:
    """The most tokens that ``weights`` allow without needing any domain more than once."""
    sums = shares.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.col("p")[i]), F.lit(0.0)) for i in range(len(weights))]).first()
    return min((float(s) / w for s, w in zip(sums, weights) if w > 0), default=0.0)


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None, most: float = MOST_USES) -> DataFrame:
    """Rate and number of uses of every document for a mixture with the given domain weights.

    ``docs`` needs doc_id and text, ``labelled`` doc_id and domain; other columns are not read.
    ``weights`` are shares of ``total`` tokens, by default the most that repeats no domain, and no document has a rate above ``most``.  A
    document is used floor(rate) times, and once more if a hash of its id falls below the rest.

    Returns one row for each doc_id: doc_id, n_tokens, p_<domain> for each domain, rate, uses.
    """
    domains = list(weights)
    shares = [w / sum(weights.values()) for w in weights.values()]
    features, prior = fit(docs, labelled.filter(F.col("domain").isin(domains)), domains)
    soft = stage(docs.sparkSession, posteriors(docs, features, prior), "domain-shares")
    total = largest_total(soft, shares) if total is None else total
    draw = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return (
        soft.withColumn("rate", fit_rates(soft, [total * s for s in shares], most))
        .withColumn("uses", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("bigint"))
        .select("doc_id", "n_tokens", *[F.col("p")[i].alias(f"p_{d}") for i, d in enumerate(domains)], "rate", "uses")
    )


def document_mix(spark: SparkSession, folder: str, weights: dict[str, float] | None = None) -> DataFrame:
    return mix(read(spark, folder, "documents"), domains_of(read(spark, folder, "labels")), weights or WEIGHTS)
