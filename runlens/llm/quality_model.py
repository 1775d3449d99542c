"""Text quality from a generalised additive model with pairwise interactions.

A text is measured by a few numbers, such as the share of capitals or of repeated words.  The model has a
table of points for each measure and for some pairs of measures, and a text's score is the sum of the points
in its bins.  The tables are learned by boosting: shallow trees that see one measure each take turns, in small
steps, then trees on the pairs that explain most of what is left.  Each table can be read on its own.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import blocks, read
from runlens.llm.language_id import held_out

#: Labelled documents that the model is learned from, at most; all documents are scored.
SAMPLE = 20_000
BINS = 32
MEASURES = (
    "words", "word length", "distinct words", "repeats of the word before", "most common word", "distinct lines", "line length",
    "capitals", "digits", "stops", "other signs",
)
#: Kinds of bytes: other, capital, small letter, digit, stop, other sign, blank.
_KIND = np.array(
    [1 if c.isupper() else 2 if c.islower() else 3 if c.isdigit() else 4 if c in ".,;:!?" else 6 if c.isspace() else 5 if c.isprintable() else 0
     for c in map(chr, range(128))] + [2] * 128, np.uint8,
)


def measures(texts: pa.Array) -> np.ndarray:
    """A row for each text with the numbers named in ``MEASURES``; null counts as empty."""
    found = np.zeros((len(texts), len(MEASURES)))
    for row, text in zip(found, texts.cast(pa.binary()).to_pylist()):
        words, lines = (text or b"").split(), (text or b"").splitlines()
        if not words:
            continue
        kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=7)
        times = Counter(words)
        letters, signs = max(kinds[1] + kinds[2], 1), len(text) - kinds[6]
        row[:] = (
            np.log(len(words)), signs / len(words), len(times) / len(words), sum(map(operator.eq, words, words[1:])) / len(words),
            max(times.values()) / len(words), len(set(lines)) / len(lines), np.log(len(text) / len(lines)),
            kinds[1] / letters, kinds[3] / signs, kinds[4] / signs, kinds[5] / signs,
        )
    return found


@dataclass
class AdditiveModel:
    #: Where the bins of each measure begin, but for the first.
    edges: list[np.ndarray]
    start: float
    #: Points of each bin of each measure.
    single: np.ndarray
    pairs: list[tuple[int, int]]
    #: Points of each pair of bins, for each pair of measures.
    double: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        at = self.bins(x)
        points = self.start + self.single[np.arange(len(at))[:, None], at].sum(axis=0)
        for (a, b), table in zip(self.pairs, self.double):
            points += table[at[a], at[b]]
        return 1 / (1 + np.exp(-points))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1)


def _one_measure(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The step of a tree that cuts the bins of one measure twice."""
    s, w = np.cumsum(slope), np.cumsum(weight)
    middle = _gain(s - s[:, None], w - w[:, None])
    gain = np.triu(_gain(s, w)[:, None] + middle + _gain(s[-1] - s, w[-1] - w))
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    leaf = np.repeat([0, 1, 2], [a + 1, b - a, len(s) - b - 1])
    return (np.bincount(leaf, slope, 3) / (np.bincount(leaf, weight, 3) + 1))[leaf]


def _two_measures(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step of a tree that cuts the bins of two measures once each."""
    quarters = []
    for x in (slope, weight):
        low = x.cumsum(axis=0).cumsum(axis=1)
        quarters.append([low, low[-1] - low, low[:, -1:] - low, low[-1, -1] - low[-1] - low[:, -1:] + low])
    gain = sum(_gain(s, w) for s, w in zip(*quarters))
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    step = np.empty_like(slope)
    rows, columns = (slice(a + 1), slice(a + 1, None)), (slice(b + 1), slice(b + 1, None))
    for k, (i, j) in enumerate([(0, 0), (1, 0), (0, 1), (1, 1)]):
        step[rows[i], columns[j]] = quarters[0][k][a, b] / (quarters[1][k][a, b] + 1)
    return gain[a, b] - _gain(slope.sum(), weight.sum()), step


def learn(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 6) -> AdditiveModel:
    """Fit the tables to rows of measures and their labels (0 or 1)."""
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(v, cuts)) if len(v) else np.empty(0) for v in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, np.log(share / (1 - share)), np.zeros((x.shape[1], BINS)), [], np.zeros((0, BINS, BINS)))
    if not len(y):
        return model
    at, points = model.bins(x), np.full(len(y), model.start)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-points))
        return np.bincount(place, y - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(rounds):
        for table, place in zip(model.single, at):
            step = rate * _one_measure(*sums(place, BINS))
            table += step
            points += step[place]
    grid = {(a, b): at[a] * BINS + at[b] for a, b in combinations(range(len(at)), 2)}

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _two_measures(*(s.reshape(BINS, BINS) for s in sums(grid[pair], BINS * BINS)))

    model.pairs = sorted(grid, key=lambda pair: -tree(pair)[0])[:n_pairs]
    model.double = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(rounds):
        for pair, table in zip(model.pairs, model.double):
            step = rate * tree(pair)[1]
            table += step
            points += step.ravel()[grid[pair]]
    return model


def _measured(docs: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` of each document and its measures."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows = pa.array(list(measures(block.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), rows], [*kept, "measures"])

    docs = docs.select(*kept, F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept) + ", measures array<double>")


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Learn from the texts of labelled documents.

    ``labels`` has doc_id and label (0 or 1, null for none).  At most ``sample`` labels are used, those with the
    smallest hash of their id.  Only measures and labels come to the driver.  Without labels every score is 0.5.
    """
    chosen = labels.filter("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    known = _measured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "doc_id", "label").collect()
    known.sort(key=lambda r: (r.doc_id, r.label, r.measures))  # sums of doubles depend on the order
    x = np.array([r.measures for r in known]).reshape(-1, len(MEASURES))
    return learn(x, np.array([r.label for r in known], float))


def scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score, the probability of label 1, of every whole text.

    ``docs`` needs doc_id and text; other columns are not read.  A null, empty or blank text has a score like all
    others.  Returns one row for each input row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(model.score(measures(block.column("text"))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from four fifths of the labelled documents and score all documents."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).filter(~held_out(F.col("doc_id")))
    found = scores(docs, fit(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
