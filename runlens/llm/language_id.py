"""Language identification with piece probabilities summed over all segmentations.

Each language has a probability for every piece of a public vocabulary.  A word's probability is
the sum over all ways to cut it into pieces, which the forward algorithm gives without listing
them.  The probabilities are learned by expectation maximisation from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import DistinctTable, blocks, map_texts, read
from runlens.llm.sentencepieces import model_path
from runlens.plans.common import stage

_MARK = "▁"
#: Letters after which the sums of a word are scaled, so that long words do not run out of range.
STEP = 24
#: Letters of words worked on at once, or one word.
BATCH = 120_000
#: Bytes of letters that a prediction works on at once: a word takes some 15 times its letters while texts are scored.
BLOCK_BYTES = 1 << 19
#: Probability of a letter that no piece covers, the same in all languages.
UNKNOWN = 1e-7
#: Labelled documents of each language that the probabilities are learned from, at most.
SAMPLE_PER_LANGUAGE = 2000


def letters(text: Column) -> Column:
    """Lower-case runs of letters, one space between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "))


def vocabulary(model: str) -> list[str]:
    """Lower-case pieces of letters, with or without the mark of a word's beginning."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = {processor.id_to_piece(i) for i in range(processor.get_piece_size())}
    plain = {p for p in pieces if (p.removeprefix(_MARK) or "a").isalpha() and p == p.lower()}
    return sorted(plain | {c for p in plain for c in p})


class Lattice:
    """Finds the pieces at every place of many words at once, through a table of prefixes."""

    def __init__(self, pieces: list[str]) -> None:
        longer = [p for p in pieces if len(p) > 1]
        alphabet = sorted({c for p in longer for c in p})
        self.letter = np.zeros(0x110000, dtype=np.int32)
        self.letter[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.single = np.full(0x110000, len(pieces), dtype=np.int32)  # unknown: the number after the last piece
        self.longest = max(map(len, pieces), default=1)
        number = {p: i for i, p in enumerate(pieces)}
        for p in pieces:
            if len(p) == 1:
                self.single[ord(p)] = number[p]
        nodes = {p[:n]: 0 for p in longer for n in range(1, len(p) + 1)}
        for i, prefix in enumerate(nodes, start=1):
            nodes[prefix] = i
        self.next = np.zeros((len(nodes) + 1, len(alphabet) + 1), dtype=np.int32)
        self.piece = np.full(len(nodes) + 1, -1, dtype=np.int32)
        for prefix, i in nodes.items():
            self.next[nodes.get(prefix[:-1], 0), self.letter[ord(prefix[-1])]] = i
            if len(prefix) > 1:
                self.piece[i] = number.get(prefix, -1)

    def edges(self, chars: np.ndarray, sizes: np.ndarray, starts: range) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces) of all pieces that begin at ``starts``, in order."""
        found = []
        for start in starts:
            rows = np.flatnonzero(sizes > start)
            found.append((start, start + 1, rows, self.single[chars[rows, start]]))
            node = self.next[0, self.letter[chars[rows, start]]]
            for end in range(start + 2, min(start + self.longest, chars.shape[1]) + 1):
                alive = (node > 0) & (sizes[rows] >= end)
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break
                node = self.next[node, self.letter[chars[rows, end - 1]]]
                here = self.piece[node] >= 0
                if here.any():
                    found.append((start, end, rows[here], self.piece[node[here]]))
        return found

    def forward(self, words: list[str], p: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language; ``p`` has a row for each piece."""
        chars, sizes, steps = _marked(words)
        total = np.zeros((chars.shape[1] + 1, len(words), p.shape[1]))
        total[0] = 1
        scale = np.zeros(total.shape[1:])
        for starts in steps:
            scale += _scaled(total[starts.start : starts.start + self.longest])
            for start, end, rows, pieces in self.edges(chars, sizes, starts):
                total[end, rows] += total[start, rows] * p[pieces]
        return np.log(total[sizes, np.arange(len(words))]) + scale

    def expected(self, words: list[str], weights: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in one language, over all segmentations of the weighted words."""
        chars, sizes, steps = _marked(words)
        ahead, behind = np.zeros((2, chars.shape[1] + 1, len(words)))
        ahead[0] = 1
        behind[sizes, np.arange(len(words))] = 1
        before, after = np.zeros((len(steps) + 1, len(words))), np.zeros(len(words))
        for k, starts in enumerate(steps):
            before[k + 1] = before[k] + _scaled(ahead[starts.start : starts.start + self.longest])
            edges = self.edges(chars, sizes, starts)
            for start, end, rows, pieces in edges:
                ahead[end, rows] += ahead[start, rows] * p[pieces]
        whole = before[-1] + np.log(ahead[sizes, np.arange(len(words))])
        uses = np.zeros(len(p))
        for k, starts in reversed(list(enumerate(steps))):
            if k < len(steps) - 1:  # the edges of the last step are still there
                after += _scaled(behind[starts.stop : starts.stop + self.longest])
                edges = self.edges(chars, sizes, starts)
            for start, end, rows, pieces in reversed(edges):
                behind[start, rows] += behind[end, rows] * p[pieces]
            weight = weights * np.exp(before[k + 1] + after - whole)
            for start, end, rows, pieces in edges:
                share = ahead[start, rows] * p[pieces] * behind[end, rows]
                uses += np.bincount(pieces, share * weight[rows], minlength=len(p))
        return uses


def _marked(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[range]]:
    """Letters of the words after their mark, the words' lengths, and the places of each step."""
    chars = np.array([_MARK + w for w in words]).view(np.uint32).reshape(len(words), -1)
    longest = chars.shape[1]
    return chars, (chars != 0).sum(axis=1), [range(i, min(i + STEP, longest)) for i in range(0, longest, STEP)]


def _scaled(sums: np.ndarray) -> np.ndarray:
    """Divide the sums by the first of each word, in place, and return its logarithm; words not there keep theirs."""
    first = np.where(sums[0] > 0, sums[0], 1.0)
    sums /= first
    return np.log(first)


def _alike(words: list[str]) -> Iterator[np.ndarray]:
    """Places of words of like length, as many as are worked on at once."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(sizes, kind="stable")
    while len(order):
        n = max(1, int(np.searchsorted(sizes[order] * np.arange(1, len(order) + 1), BATCH, side="right")))
        yield order[:n]
        order = order[n:]


@dataclass
class LanguageModel:
    pieces: list[str]
    languages: list[str]
    #: A row for each piece and one for unknown letters, a column for each language.
    probabilities: np.ndarray


def fit(docs: DataFrame, model: str, per_language: int = SAMPLE_PER_LANGUAGE, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from documents with a text and a language.

    At most ``per_language`` documents of each language are used, those with the smallest hash of
    their id.  Their words are counted once; each round then runs as a job over the word counts and
    brings back one number for each language and piece.
    """
    spark, pieces = docs.sparkSession, vocabulary(model)
    labelled = docs.filter("lang is not null and text is not null")
    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    ids = labelled.select("doc_id", "lang")
    chosen = spark.createDataFrame([], "doc_id bigint")
    for lang in languages:
        own = ids.filter(F.col("lang") == lang).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language)
        chosen = chosen.union(own.select("doc_id"))
    words = (
        labelled.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
        .select("lang", F.explode(F.split(letters(F.col("text")), " ")).alias("word"))
        .filter("word <> ''")
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    words = stage(spark, words, "language-words")
    p = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    p[-1] = UNKNOWN

    def expect(p: np.ndarray):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, uses = Lattice(pieces), np.zeros(p.shape)
            for block in blocks(batches, "word", 1 << 18):
                for k, lang in enumerate(languages):
                    own = block.filter(pa.array([x == lang for x in block.column("lang").to_pylist()]))
                    found, n = own.column("word").to_pylist(), own.column("n").to_numpy()
                    for part in _alike(found):
                        uses[:, k] += lattice.expected([found[i] for i in part], n[part], p[:, k])
            piece, lang = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(uses[piece, lang])], ["piece", "lang", "uses"]
            )

        return run

    for _ in range(rounds if languages else 0):
        found = words.mapInArrow(expect(p), "piece int, lang int, uses double").groupBy("piece", "lang").agg(F.sum("uses"))
        uses = np.full(p.shape, 0.1)  # every piece stays possible
        for piece, lang, n in found.collect():
            uses[piece, lang] += n
        p = uses / uses[:-1].sum(axis=0)
        p[-1] = UNKNOWN
    return LanguageModel(pieces, languages, p)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text from its letters alone.

    ``docs`` needs doc_id (bigint) and text; other columns are not read.  A text that is null or has
    no letter is ``und`` with score 0, as is every text if no language was learned.  Ties go to the
    language first in order.  Returns doc_id, lang_pred and score, the language's share of the
    probability: one row for each input row.
    """
    names = np.array([*model.languages, "und"], dtype=object)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, table = Lattice(model.pieces), DistinctTable()
        known = np.empty((0, len(model.languages)))
        for block in blocks(batches, "letters", BLOCK_BYTES):
            parts = [t.split() for t in block.column("letters").to_pylist()]
            words = [w for p in parts for w in p]
            anew, new = table.add(words)
            known = known[:0] if anew else known
            if new and model.languages:
                known = np.concatenate([known, _word_scores(lattice, new, model.probabilities)])
            sizes = np.array([len(p) for p in parts])
            if model.languages:
                sums = np.concatenate([np.zeros((1, known.shape[1])), np.cumsum(known[table.codes(words)], axis=0)])
                ends = np.cumsum(sizes)
                scores = sums[ends] - sums[ends - sizes]
                share = np.exp(scores - scores.max(axis=1, keepdims=True))
                best = np.where(sizes > 0, share.argmax(axis=1), len(model.languages))
                score = np.where(sizes > 0, 1 / share.sum(axis=1), 0.0)
            else:
                best, score = np.zeros(len(parts), dtype=int), np.zeros(len(parts))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), letters(F.col("text")).alias("letters"))
    return map_texts(texts, run, "doc_id bigint, lang_pred string, score double")


def _word_scores(lattice: Lattice, words: list[str], p: np.ndarray) -> np.ndarray:
    """Scores of words in order; words of like length are worked on together."""
    scores = np.zeros((len(words), p.shape[1]))
    for part in _alike(words):
        scores[part] = lattice.forward([words[i] for i in part], p)
    return scores


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict the language of all."""
    docs = read(spark, folder, "documents")
    model = fit(docs.filter(~held_out(F.col("doc_id"))), model_path(tokenizer_dir))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
