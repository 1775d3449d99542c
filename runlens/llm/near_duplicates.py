"""Near-duplicate documents: an exact Jaccard join of word-shingle sets with PartEnum signatures.

Sets are put into bands of like size.  The domain of shingles is partitioned, by hash, into more
parts than two similar sets of the band can differ in, so the two agree on one whole part at
least, and the content of that part is a signature they share.  Where a signature is common to many
sets, it is combined with parts of further independent partitions, which similar sets also share.

Sets that share a signature are first compared by sketches of about one bit for each shingle.  A sketch
can only understate how far two sets differ, so this drops no similar pair, and whole sets
travel for few others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.common import blocks, map_texts, read, without
from runlens.llm.components import connected_components
from runlens.llm.hashing import BASES, Powers, WindowHash, WordHasher, mixed
from runlens.plans.common import stage

#: Bytes of text that a task works on at once: their shingles and signatures take some 15 times as much.
BLOCK_BYTES = 1 << 20
#: Signatures of each set that a first look compares.
FIRST = 4
#: A bucket with at most this many sets outside of its largest component is compared as rows of pairs.
PAIRS_PER_SET = 20
#: A bucket of at most this many sets is compared in one task, by sketches alone; larger ones are split.
CROWD = 20_000
#: Further partitions that a crowded signature is combined with, at most.
LEVELS = 4


@dataclass(frozen=True)
class Similarity:
    """Sets of ``shingle`` words are similar from ``percent`` per cent of intersection over union."""

    shingle: int = 5
    percent: int = 80

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = len(a) + len(b) - len(np.union1d(a, b))
        return 100 * common >= self.percent * (len(a) + len(b) - common)

    def may_be_similar(self, a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
        """Whether the sketches leave it open that the sets are similar."""
        x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
        y = np.bitwise_xor.reduce(y.reshape(-1, len(x)))
        return int(np.bitwise_count(x ^ y).sum()) * (100 + self.percent) <= (size_a + size_b) * (100 - self.percent)

    def band(self, size: np.ndarray) -> np.ndarray:
        """Similar sets lie in the same band or in neighbouring ones."""
        return (np.log(size) / (math.log(100 / self.percent) + 1e-9)).astype(np.int64)

    def parts(self, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of parts, and in how many of them similar sets up to this band can differ."""
        largest = np.floor(np.exp((band + 1) * (math.log(100 / self.percent) + 1e-9))).astype(np.int64)
        differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
        return differ + 1 + np.maximum(np.minimum(3, differ // 3), differ // 10), differ

    def signatures(self, sets: list[np.ndarray], level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Signatures that similar sets share, and the set that each belongs to; equal sets alone need none.

        Parts with few shingles say little, as sets that share a short passage may agree on them.  Similar
        sets agree on ``spare`` + 1 parts at least, so a set leaves out its smallest parts, up to a size
        that ``spare`` parts or fewer have.  Parts of one size are left out together: of two
        similar sets, the one that leaves out more still has a part in common with the other.
        """
        if not sets:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        sizes = np.array([len(s) for s in sets])
        shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        spread, content = (mixed(shingles, 2 * level + k) for k in (1, 2))
        found = []
        for step in (0, 1):
            band = self.band(sizes) + step
            n, differ = self.parts(band)
            start = np.cumsum(n) - n
            part = (spread % n[owner].astype(np.uint64)).astype(np.int64) + start[owner]
            whole = np.zeros(n.sum(), np.uint64)
            np.add.at(whole, part, content)
            filled = np.bincount(part, minlength=len(whole))
            of, spare = np.repeat(np.arange(len(sets)), n), n - differ - 1
            # the size of the smallest part that must stay
            least = filled[np.lexsort((filled, of))][start + spare]
            name = mixed(whole ^ mixed((np.arange(len(whole)) - start[of] << 16 | band[of]).astype(np.uint64), 1000))
            used = (filled >= least[of]) & (differ[of] > 0)
            found.append((name[used], of[used]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _shingle_sets(texts: pa.Array, hasher: WordHasher, powers: Powers, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a text shorter than a shingle is one shingle."""
    words, ends = hasher.words(texts)
    window = WindowHash(words, powers)
    every = mixed(window.all(size))
    found = []
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= size:
            shingles = np.sort(every[start : end - size + 1])
            found.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            found.append(mixed(window.between(np.array([start]), np.array([end])))[: end - start])
    return found


def _name(shingles: np.ndarray) -> int | None:
    """A number for the whole set."""
    return int(mixed(np.array([shingles.sum()]), len(shingles)).view(np.int64)[0]) if len(shingles) else None


def _sketch(shingles: np.ndarray) -> bytes:
    """For each of about as many buckets as shingles, whether it holds an odd number of them."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    # the low bits choose the bucket, so that halves of a longer sketch can be laid over each other
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _each_block(rule: Similarity, make, sizes: str = "text"):
    """Function for ``mapInArrow`` that gives ``make`` the rows of a block and their shingle sets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, powers = WordHasher(lower=True), Powers(BASES[0])
        for block in blocks(batches, sizes, BLOCK_BYTES):
            sets = _shingle_sets(block.column("text"), hasher, powers, rule.shingle)
            if "id" in block.schema.names:  # rows that repeat a doc_id may hold another set than the one asked for
                asked = [i for i, name in enumerate(block.column("id").to_pylist()) if _name(sets[i]) == name]
                block, sets = block.take(pa.array(asked, pa.int64())), [sets[i] for i in asked]
            yield make(block, sets)

    return run


def _sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """doc_id, n_shingles, the set's number, its sketch and the smallest of its signatures."""

    def make(block: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(map(len, sets), pa.int64()), pa.array(map(_name, sets), pa.int64())]
        sketches = pa.array([_sketch(s) if len(s) else None for s in sets], pa.binary())
        full = [i for i, s in enumerate(sets) if len(s)]
        signature, owner = rule.signatures([sets[i] for i in full])
        order = np.lexsort((signature, owner))
        signature, cuts = signature[order].view(np.int64), np.searchsorted(owner[order], np.arange(len(full) + 1))
        smallest: list = [None] * len(sets)
        for i, start, end in zip(full, cuts, cuts[1:]):
            smallest[i] = signature[start : min(end, start + FIRST)]
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), *columns, sketches, pa.array(smallest, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "id", "sketch", "smallest"],
        )

    return map_texts(docs, _each_block(rule, make), "doc_id bigint, n_shingles bigint, id bigint, sketch binary, smallest array<bigint>")


def _signatures(docs: DataFrame, wanted: DataFrame, rule: Similarity) -> DataFrame:
    """signature, id and component of the sets in ``wanted`` (doc_id, id, component), computed from that document."""

    def make(block: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        signature, owner = rule.signatures(sets)
        own = [block.column(c).take(pa.array(owner)) for c in ("id", "component")]
        return pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), *own], ["signature", "id", "component"])

    return map_texts(docs.join(wanted, "doc_id"), _each_block(rule, make), "signature bigint, id bigint, component bigint")


def _shingles(docs: DataFrame, wanted: DataFrame, rule: Similarity) -> DataFrame:
    """id and sorted shingle hashes, as bytes, of the sets in ``wanted`` (doc_id, id), computed from that document."""

    def make(block: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([block.column("id"), pa.array([s.tobytes() for s in found], pa.binary())], ["id", "shingles"])

    return map_texts(docs.join(wanted, "doc_id"), _each_block(rule, make), "id bigint, shingles binary")


def _compared(pairs: DataFrame, x: str, test, *columns: str) -> DataFrame:
    """The pairs (a, b) that pass a test of their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, x):
            passed = pa.array(map(test, *(block.column(c).to_pylist() for c in columns)), pa.bool_())
            yield block.select(["a", "b"]).filter(passed)

    return pairs.select("a", "b", *columns).mapInArrow(run, "a bigint, b bigint")


def _with_both(pairs: DataFrame, of_set: DataFrame) -> DataFrame:
    """Pairs (a, b) with the columns of both sets; their names end with _a and _b."""
    for side in "ab":
        pairs = pairs.join(of_set.withColumnsRenamed({c: side if c == "id" else f"{c}_{side}" for c in of_set.columns}), side)
    return pairs


def _likely(pairs: DataFrame, sketches: DataFrame, rule: Similarity) -> DataFrame:
    apart = (100 + rule.percent) * F.abs(F.col("n_a") - F.col("n_b")) <= (100 - rule.percent) * (F.col("n_a") + F.col("n_b"))
    both = _with_both(pairs.distinct(), sketches).filter(apart)
    return _compared(both, "sketch_a", rule.may_be_similar, "sketch_a", "sketch_b", "n_a", "n_b")


def _similar(pairs: DataFrame, shingles: DataFrame, rule: Similarity) -> DataFrame:
    def similar(a: bytes, b: bytes) -> bool:
        return rule.similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))

    return _compared(_with_both(pairs, shingles), "shingles_a", similar, "shingles_a", "shingles_b")


def _combined(buckets: DataFrame, shingles: DataFrame, rule: Similarity, level: int) -> DataFrame:
    """Split buckets (signature, id) by the sets' signatures in another partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "shingles", 1 << 20):
            own, at = rule.signatures([np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()], level)
            before = block.column("signature").to_numpy()[at].view(np.uint64)
            now = mixed(before ^ own, level).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(now), pa.array(block.column("id").to_numpy()[at])], ["signature", "id"])

    return buckets.join(shingles, "id").select("signature", "id", "shingles").mapInArrow(run, "signature bigint, id bigint")


def _shared(rows: DataFrame) -> DataFrame:
    """For each signature with several sets, all but the smallest id, which is their pivot."""
    order = Window.partitionBy("signature").orderBy("id")
    return (
        rows.withColumn("pivot", F.first("id").over(order))
        .withColumn("before", F.lag("id").over(order))
        .filter((F.col("pivot") < F.col("id")) & (F.col("before") < F.col("id")))
        .drop("before")
    )


def _several(rows: DataFrame) -> DataFrame:
    """Rows (signature, id, component) of the buckets that hold several components."""
    bucket = Window.partitionBy("signature")
    ends = {"low": F.min("component").over(bucket), "high": F.max("component").over(bucket)}
    return rows.withColumns(ends).filter("low < high").drop("low", "high")


def _members_of(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Rows (signature, id, component) of all sets in ``buckets``, their pivots included."""
    members = buckets.select("signature", "id").union(buckets.select("signature", "pivot").distinct())
    return _with_component(members, components)


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    found = components.select(F.col("node").alias("id"), "component")
    return sets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _sized(rows: DataFrame) -> DataFrame:
    """Add the bucket's largest component and how many of its sets lie outside of it."""
    by_component = rows.groupBy("signature", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "component"))
    sizes = by_component.groupBy("signature").agg(
        F.sum("n").alias("size"), (F.sum("n") - largest["n"]).alias("outside"), largest["component"].alias("largest"))
    return rows.join(sizes, "signature")


def _pivots(buckets: DataFrame) -> DataFrame:
    return buckets.select(F.col("pivot").alias("a"), F.col("id").alias("b"))


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def _across(members: DataFrame) -> DataFrame:
    """Pairs of sets in one bucket but in different components; one of them is always outside of the largest."""
    outside, every = members.filter("component <> largest").alias("a"), members.alias("b")
    both = outside.join(every, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.component") != F.col("b.component")))
    return both.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))


def _within_crowds(members: DataFrame, sketches: DataFrame, rule: Similarity, nearest: bool = False) -> DataFrame:
    """Pairs as in ``_across`` whose sketches leave it open that they are similar; no other pair leaves its task.

    With ``nearest``, only the pair with the least different sketch of each set outside of the largest component.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, component, n = (rows[c].to_numpy() for c in ("id", "component", "n"))
        outside, found, best = component != rows["largest"].to_numpy(), [], {}
        width = rows["sketch"].map(len).to_numpy() // 8
        table = {w: np.frombuffer(b"".join(rows["sketch"][width == w]), np.uint64).reshape(-1, w) for w in np.unique(width)}
        for w, short in table.items():
            for v in {w, 2 * w} & table.keys():  # sketches of similar sets are equally long or one is twice as long
                a, b = np.flatnonzero(width == w), np.flatnonzero(width == v)
                long = np.bitwise_xor.reduce(table[v].reshape(len(b), -1, w), axis=1)
                for one, rest, x, y in ((a, b, short, long), (b, a, long, short))[: 1 + (v > w)]:
                    for i in np.flatnonzero(outside[one]):
                        apart = np.bitwise_count(y ^ x[i]).sum(axis=1, dtype=np.int64) * (100 + rule.percent)
                        near = (apart <= (n[rest] + n[one[i]]) * (100 - rule.percent)) & (component[rest] != component[one[i]])
                        if not near.any():
                            continue
                        if nearest:
                            least = np.flatnonzero(near)[apart[near].argmin()]
                            best[one[i]] = min(best.get(one[i], (apart[least], rest[least])), (apart[least], rest[least]))
                        else:
                            found += [(min(ids[one[i]], j), max(ids[one[i]], j)) for j in ids[rest[near]]]
        found += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, (_, j) in best.items()]
        return pd.DataFrame(sorted(set(found)), columns=["a", "b"], dtype="int64")

    rows = members.select("signature", "id", "component", "largest").join(sketches, "id")
    return rows.groupBy("signature").applyInPandas(compare, "a bigint, b bigint")


def _links(docs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs (a, b) of similar sets that connect every set with all that it is similar to."""
    spark = docs.sparkSession
    some = [F.first(c).alias(n) for c, n in (("n_shingles", "n"), ("sketch", "sketch"), ("smallest", "smallest"))]
    unlike = stage(spark, sets.filter("id is not null").groupBy("id").agg(F.min("doc_id").alias("doc_id"), *some), "distinct-sets")
    sketches = unlike.select("id", "n", "sketch")

    def shingles_of(ids: DataFrame) -> DataFrame:
        # once written, the list has a known size: if it is short, texts need not be shuffled
        wanted = stage(spark, unlike.select("doc_id", "id").join(ids.distinct(), "id", "left_semi"), "wanted-sets")
        return stage(spark, _shingles(docs, wanted, rule), "candidate-sets")

    def similar(pairs: DataFrame) -> DataFrame:
        likely = stage(spark, _likely(pairs, sketches, rule), "likely-pairs")
        return stage(spark, _similar(likely, shingles_of(_members(likely)), rule), "similar-pairs")

    # most similar sets meet in a few of their signatures; all signatures then only have to find what joins two components
    first = unlike.select(F.explode("smallest").alias("signature"), "id")
    links = similar(_pivots(_shared(first)))
    owned = stage(spark, _with_component(unlike.select("doc_id", "id"), connected_components(links)), "wanted-sets")
    rows = stage(spark, _several(_signatures(docs, owned, rule)), "open-buckets")
    for level in range(1, LEVELS + 2):
        left = stage(spark, _sized(rows), "sized-buckets")
        few = (F.col("outside") <= PAIRS_PER_SET) | F.lit(level > LEVELS)
        crowd = ~few & (F.col("size") <= CROWD)
        if not left.filter(crowd).isEmpty():
            # each set's nearest one in another component joins most of them, before all that stay apart are compared
            links = links.union(similar(_within_crowds(left.filter(crowd), sketches, rule, nearest=True)))
            joined = _with_component(left.select("signature", "id"), connected_components(links))
            left = stage(spark, _sized(stage(spark, _several(joined), "open-buckets")), "sized-buckets")
        links = links.union(similar(_across(left.filter(few)).union(_within_crowds(left.filter(crowd), sketches, rule))))
        crowded = left.filter(~few & ~crowd)
        if crowded.isEmpty():
            break
        buckets = stage(spark, _shared(_combined(crowded, shingles_of(crowded.select("id")), rule, level)), "similar-buckets")
        links = links.union(similar(_pivots(buckets)))
        rows = stage(spark, _several(_members_of(buckets, connected_components(links))), "open-buckets")
    return links


def near_duplicate_groups(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Link documents with similar shingle sets and name each document's group.

    Words are cut at ASCII white space, A-Z in lower case.  A text with fewer words than a shingle is
    one shingle; a null, empty or blank text has none and is linked with nothing.  Equal sets are
    handled as one.  Sets that share one of a few signatures are first compared with one pivot of each bucket
    only.  Of the buckets of all signatures, those that hold several components are left, and only sets
    in different components are compared with each other, after splitting crowded buckets by further
    partitions.  Groups of thousands of copies never form all their pairs, and no link between two
    components is missed.

    ``docs`` needs doc_id (bigint) and text; other columns are not read.  Returns doc_id, n_shingles
    and component_id, the smallest doc_id reachable by links: one row for each input row.  Rows that
    repeat an id should repeat its text; a row without id belongs to a group only through an equal set.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = stage(docs.sparkSession, _sets(docs, rule), "shingle-sets")
    components = connected_components(_links(docs, sets, rule)).select(F.col("node").alias("id"), "component")
    own = sets.drop("sketch", "smallest").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = own.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return own.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The documents with the smallest id of their group, with all their columns; rows without id stay."""
    return without(docs, near_duplicate_groups(docs, rule).filter("doc_id <> component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 85 per cent of their four-word shingles in common."""
    return near_duplicate_groups(read(spark, folder, "documents"), Similarity(shingle=4, percent=85))
