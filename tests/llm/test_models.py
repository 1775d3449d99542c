"""Language identification and mixing, which learn from labelled documents."""

from __future__ import annotations

import math
import random
import tracemalloc
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from runlens.llm.common import read
from runlens.llm.language_id import Lattice, _word_scores, document_languages, fit, predict, vocabulary
from runlens.llm.mixing import fit_rates, mix


def test_languages_of_unseen_documents(spark, sf001):
    found = document_languages(spark, sf001).join(read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    unseen = found.filter("held_out and lang is not null and lang_pred <> 'und'")
    right, score_low, score_high = unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= score_low <= score_high <= 1


def test_texts_without_letters_or_languages(spark, docs, model):
    none = fit(docs.withColumn("lang", F.lit(None).cast("string")), model)
    assert {r.lang_pred for r in predict(docs, none).collect()} == {"und"}
    one = fit(docs.withColumn("lang", F.lit("xx")), model)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(docs, one).collect()}
    assert len(got) == docs.count()
    assert got[0] == got[1] == got[21] == ("und", 0.0) and got[4] == got[20] == ("xx", 1.0)
    assert predict(docs.limit(0), one).count() == 0


def test_long_words_are_summed_whole(model):
    """Made-up words: one of 151 letters, and one that is itself a piece of more than 8 letters."""
    pieces = vocabulary(model)
    longest = max(pieces, key=len)
    assert len(longest) > 9
    words, rng = ["international" * 11 + "internat", longest.removeprefix("\u2581"), "a"], np.random.default_rng(8)
    p = rng.dirichlet(np.ones(len(pieces) + 1))
    number = {x: i for i, x in enumerate(pieces)}
    want, uses = [], np.zeros(len(p))
    for word in words:
        text = "\u2581" + word
        cuts = [(i, j, number[text[i:j]]) for i in range(len(text)) for j in range(i + 1, len(text) + 1) if text[i:j] in number]
        ahead, behind = ([Fraction(0)] * (len(text) + 1) for _ in range(2))
        ahead[0] = behind[-1] = Fraction(1)
        for i, j, k in cuts:
            ahead[j] += ahead[i] * Fraction(p[k])
        for i, j, k in reversed(cuts):
            behind[i] += behind[j] * Fraction(p[k])
        want.append(math.log(ahead[-1].numerator) - math.log(ahead[-1].denominator))
        for i, j, k in cuts:
            uses[k] += 2 * float(ahead[i] * Fraction(p[k]) * behind[j] / ahead[-1])
    lattice = Lattice(pieces)
    assert np.allclose(lattice.forward(words, p[:, None])[:, 0], want)
    assert np.allclose(lattice.expected(words, np.full(3, 2), p), uses)


def test_rates_meet_the_targets(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 90), [x, 1 - x]) for x in (rng.random() for _ in range(400))]
    shares = spark.createDataFrame(rows, "n_tokens bigint, p array<double>")
    for targets in ([9000.0, 4000.0], [5000.0, 5000.0], [12000.0, 2500.0]):
        rated = shares.withColumn("rate", fit_rates(shares, targets))
        sums = rated.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[i]) for i in range(2)], F.min("rate")).first()
        assert all(math.isclose(s, t, rel_tol=1e-3) for s, t in zip(sums, targets)) and sums[2] >= 0


def test_mixing_raises_the_wanted_domain(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(("red", "rose", "the") if i % 4 else ("blue", "sea", "the")) for _ in range(50)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate([*texts, None, ""])], "doc_id bigint, text string, rate double")
    labelled = docs.filter("doc_id < 160").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "sea").otherwise("land").alias("domain"))
    mixed = mix(docs, labelled, {"sea": 0.5, "land": 0.5}).collect()
    assert len(mixed) == 202
    used = {side: sum(r.rate * r.n_tokens for r in mixed if r.doc_id < 200 and (r.doc_id % 4 == 0) == side) for side in (True, False)}
    assert math.isclose(used[True], used[False], rel_tol=0.02)
    assert mix(docs.limit(0), labelled.limit(0), {"sea": 0.5, "land": 0.5}).count() == 0


def test_one_clear_word_outweighs_many_faint_ones(spark):
    """Made-up texts: only "bane" tells the domains apart; the others differ a little in how often they occur."""
    rng = random.Random(7)

    def text(bad: bool) -> str:
        common = [f"w{k}" for k in range(60) if rng.random() < (0.6 if bad else 0.45)]
        return " ".join(["and", *common, *(["bane"] if bad else [])])

    rows = [(i, text(i % 5 == 0), "bad" if i % 5 == 0 else "fine") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string")
    mixed = mix(docs.drop("domain"), docs.filter("doc_id < 1000").drop("text"), {"fine": 1.0, "bad": 0.0, "absent": 0.0}, most=1.0)
    assert {(r.doc_id % 5 == 0, r.rate < 0.5) for r in mixed.filter("doc_id >= 1000").collect()} == {(True, True), (False, False)}
    assert mixed.agg(F.max("p_absent")).first()[0] < 0.01


def test_scoring_many_words_takes_little_memory():
    words = [f"{i:06d}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(150_000)]
    lattice = Lattice([*"abcdefghij", "ab", "abc", "de"])
    tracemalloc.start()
    try:
        _word_scores(lattice, words, np.full((14, 4), 0.05))
        assert tracemalloc.get_traced_memory()[1] < 30 * 2**20
    finally:
        tracemalloc.stop()
