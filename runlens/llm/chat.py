"""Formatting conversations into training windows of a bounded number of tokens.

Template: each turn is ``<|start|>role<|message|>text<|end|>``.  Inside roles and texts every
``<``, ``[`` and backslash is followed by a backslash, so neither these marks nor control strings
of common tokenizers, such as ``</s>`` or ``[INST]``, can occur there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.common import blocks as text_blocks
from runlens.llm.sentencepieces import token_count
from runlens.plans.common import stage

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Tokens counted for the marks of a turn.
MARK_TOKENS = 12
#: Turns formatted in one go; longer conversations are spread over several blocks.
BLOCK_TURNS = 4096

WINDOWS = (
    "conv_id bigint, window bigint, n_repeated int, n_turns int, n_tokens bigint, "
    "formatted string, targets array<struct<start:int,length:int>>"
)
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


class _Window:
    """Turns collected for one window: (role, text, tokens), the first ``n_repeated`` seen before."""

    def __init__(self, number: int, repeated: list[tuple[str, str, int]]) -> None:
        self.number, self.turns, self.n_repeated = number, list(repeated), len(repeated)
        self.tokens = sum(t[2] for t in repeated)

    def row(self, conv_id) -> dict:
        formatted, targets, at = [], [], 0
        for i, (role, text, _) in enumerate(self.turns):
            head = START + role + MESSAGE
            if role == "assistant" and i >= self.n_repeated:
                targets.append({"start": at + len(head), "length": len(text)})
            formatted.append(head + text + END)
            at += len(formatted[-1])
        return {
            "conv_id": conv_id,
            "window": self.number,
            "n_repeated": self.n_repeated,
            "n_turns": len(self.turns),
            "n_tokens": self.tokens,
            "formatted": "".join(formatted),
            "targets": targets,
        }


def _history(system: tuple | None, turns: list[tuple[str, str, int]], history: int, room: int) -> list[tuple[str, str, int]]:
    """The system turn, and the last turns that fit both ``history`` tokens and the ``room`` beside it."""
    kept = [system] if system else []
    room = min(history, room - sum(t[2] for t in kept))
    recent: list[tuple[str, str, int]] = []
    for turn in reversed(turns[1:] if system and turns[0] is system else turns):
        room -= turn[2]
        if room < 0:
            break
        recent.insert(0, turn)
    return kept + recent


class _Open(NamedTuple):
    """A window that is open where a block begins: places of its conversation and of its first new turn."""

    opening: int
    start: int
    number: int


def _windows(rows: Iterable[tuple], budget: int, history: int, size: int, opened: dict[int, _Open]) -> Iterator[dict]:
    """Cut turns that arrive in order into windows; holds one window at a time.

    Each block of ``size`` turns comes after the turns before it that its first window may need.
    """
    for block, turns in groupby(rows, key=itemgetter(0)):
        entry, before = opened.get(block), []
        conv, system, current = None, None, None
        for _, place, conv_id, role, text, tokens in turns:
            turn = (role, text, tokens)
            if place < block * size:
                if entry is None or place < entry.opening:
                    continue
                if place == entry.opening and role == "system":
                    system = turn
                if place == entry.start:
                    current = _Window(entry.number, _history(system, before, history, budget - tokens) if before else [])
                if current is None:
                    before.append(turn)
                    continue
                conv = conv_id
            elif current is None or conv_id != conv:
                if current:
                    yield current.row(conv)
                conv, current = conv_id, _Window(0, [])
                system = turn if role == "system" else None
            elif current.tokens + tokens > budget and current.turns[-1] is not system:
                yield current.row(conv)
                current = _Window(current.number + 1, _history(system, current.turns, history, budget - tokens))
            current.turns.append(turn)
            current.tokens += tokens
        if current and block + 1 not in opened:
            yield current.row(conv)


def _last_windows(tokens: np.ndarray, system: int, opening: bool, budget: int, history: int) -> tuple[np.ndarray, np.ndarray]:
    """If a window began at a turn, where the last one would begin, and how many windows later.

    ``system`` is the size of the conversation's system turn or 0; ``opening`` tells whether the turns begin with its first.
    """
    n, skip = len(tokens), int(opening and system > 0)
    sums, turn = np.concatenate([[0], np.cumsum(tokens)]), np.arange(n)
    room = np.minimum(history, budget - tokens - system)
    first = np.where(room >= 0, np.searchsorted(sums, sums[:-1] - room), turn)
    first = np.minimum(np.maximum(first, skip), turn)
    least = turn + 1
    if skip:
        first[0], least[0] = 1, 2
    after = np.maximum(np.searchsorted(sums, sums[first] + budget - system, side="right") - 1, least)
    last, passed = turn.copy(), np.zeros(n, np.int64)
    for i in range(n - 1, -1, -1):
        if after[i] < n:
            last[i], passed[i] = last[after[i]], passed[after[i]] + 1
    return last, passed


def _open_windows(blocks: DataFrame, spans: list, budget: int, history: int, size: int) -> dict[int, _Open]:
    """The open window of each block that begins within a conversation.

    Blocks are worked on side by side, for every turn at which their first window may have begun; one step for
    each block then picks the turn at which it did.
    """
    crossing = {b: (s.opening, s.system) for s in spans for b in range(s.opening // size, s.last // size)}
    if not crossing:
        return {}

    def follow(turns: pd.DataFrame) -> pd.DataFrame:
        block = int(turns["block"].iloc[0])
        opening, system = crossing.get(block, (None, 0))
        if opening is None:
            return pd.DataFrame({"block": [], "start": [], "last": [], "passed": []}, dtype="int64")
        turns = turns[turns["place"] >= opening].sort_values("place")
        place = turns["place"].to_numpy()
        last, passed = _last_windows(turns["tokens"].to_numpy(), system, place[0] == opening, budget, history)
        asked = place < block * size if opening < block * size else place == opening
        return pd.DataFrame({"block": block, "start": place[asked], "last": place[last[asked]], "passed": passed[asked]})

    found = blocks.groupBy("block").applyInPandas(follow, "block bigint, start bigint, last bigint, passed bigint")
    steps = {(r.block, r.start): (r.last, r.passed) for r in found.collect()}
    opened: dict[int, _Open] = {}
    for block, (opening, _) in sorted(crossing.items()):
        entry = opened[block] if opening < block * size else _Open(opening, opening, 0)
        last, passed = steps[block, entry.start]
        opened[block + 1] = _Open(opening, last, entry.number + passed)
    return opened


def _placed(turns: DataFrame, model: str) -> DataFrame:
    """Escaped turns with their tokens and their place in the order of all turns, from 0."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "text"]
    plain = turns.select(F.col("conv_id").cast("bigint"), "turn", role, text)
    ordered = plain.repartitionByRange(*order).sortWithinPartitions(*order)
    safe = ordered.select("conv_id", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    counted = safe.withColumn("tokens", (token_count(F.col("text"), model) + MARK_TOKENS).cast("bigint"))
    # the number holds the partition above 33 bits and the row in it below
    kept = stage(turns.sparkSession, counted.withColumn("row", F.monotonically_increasing_id()), "turns")
    part = F.shiftright("row", 33).cast("int")
    sizes = {r[0]: r[1] for r in kept.groupBy(part).count().collect()}
    offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]).tolist()
    return kept.withColumn("place", F.get(F.lit(offsets), part) + F.col("row").bitwiseAND((1 << 33) - 1)).drop("row")


def windows(
    turns: DataFrame, model: str, budget: int = 2048, history: int = 256, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Format conversations as windows of whole turns with about ``budget`` tokens at most.

    The running sum of turn tokens decides where a window ends.  Each later window repeats the
    conversation's opening system turn and up to ``history`` tokens of the turns before it, which are
    left out if the next turn needs the room.  The system turn always stays: a turn that does not fit
    the budget together with it has a window with it alone, which exceeds the budget.
    ``targets`` marks the assistant texts to learn from, each in the window where it is new.

    ``turns`` needs conv_id (bigint), turn, role and text; other columns are not read.  Turns go by
    turn number, then role and text; repeated rows are turns of their own.  Null roles and texts are
    empty, null turn numbers come first, and rows with a null conv_id form one conversation.

    All turns are sorted and cut into blocks of ``block_turns``, so a long conversation is formatted by many
    tasks, and each holds one window at a time.  Returns the columns of ``WINDOWS``; offsets count code points.
    """

    # every turn has the tokens of its marks at least, which bounds the turns that a window reaches back
    reach = (budget + history) // MARK_TOKENS + 3
    size = max(block_turns, reach)
    placed = _placed(turns, model)
    block = F.floor(F.col("place") / size)
    both = F.when(F.col("place") % size >= size - reach, F.array(block, block + 1)).otherwise(F.array(block))
    blocks = placed.withColumn("block", F.explode(both))
    opening = F.min(F.struct("place", F.when(F.col("role") == "system", F.col("tokens")).otherwise(0).alias("system")))
    spans = (
        placed.groupBy("conv_id")
        .agg(opening.alias("first"), F.max("place").alias("last"))
        .select(F.col("first.place").alias("opening"), "first.system", "last")
        .filter(F.floor(F.col("opening") / size) < F.floor(F.col("last") / size))
        .collect()
    )
    opened = _open_windows(blocks.select("block", "place", "tokens"), spans, budget, history, size)
    far = [(s.opening, (s.opening + reach) // size + 1, s.last // size) for s in spans if s.system]
    far = [x for x in far if x[1] <= x[2]]
    if far:  # blocks that do not reach back to their system turn get a copy of it
        copies = turns.sparkSession.createDataFrame(far, "place bigint, low bigint, high bigint")
        copies = placed.join(copies, "place").withColumn("block", F.explode(F.sequence("low", "high")))
        blocks = blocks.unionByName(copies.drop("low", "high"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                ids = (None if pd.isna(i) else int(i) for i in batch["conv_id"].astype("Int64"))
                yield from zip(batch["block"], batch["place"], ids, batch["role"], batch["text"], batch["tokens"])

        found: list[dict] = []
        for row in _windows(rows(), budget, history, size, opened):
            found.append(row)
            if len(found) == 500:
                yield _frame(found)
                found = []
        if found:
            yield _frame(found)

    return blocks.repartition("block").sortWithinPartitions("block", "place").mapInPandas(run, WINDOWS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"conv_id": "Int64"})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their windows, each turn once, and digest them.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed after each),
    loss_chars and loss_sha256 (all target texts in a row) and formatted_chars.
    """
    parts = F.split("formatted", r"<\|end\|>")
    turn = F.transform(
        F.slice(parts, F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated")),
        lambda t: F.concat(
            unescape(F.regexp_replace(F.substring_index(t, MESSAGE, 1), r"^<\|start\|>", "")),
            F.lit("\n"),
            unescape(F.substring_index(t, MESSAGE, -1)),
            F.lit("\n"),
        ),
    )
    loss = F.transform("targets", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read_back = formatted.select(
        "conv_id",
        "window",
        (F.col("n_turns") - F.col("n_repeated")).alias("new"),
        F.length("formatted").alias("chars"),
        F.array_join(turn, "").alias("turns"),
        F.array_join(loss, "").alias("loss"),
    )
    return read_back.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(_digest, DIGESTS)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the windows of each conversation as they arrive in order; holds none of them."""

    def rows():
        for part in text_blocks(batches, "turns"):
            yield from zip(*(part.column(c).to_pylist() for c in ("conv_id", "new", "chars", "turns", "loss")))

    names = [part.split()[0] for part in DIGESTS.split(", ")]
    kinds = [pa.string() if part.endswith("string") else pa.int64() for part in DIGESTS.split(", ")]
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    for conv_id, windows_of in groupby(rows(), key=itemgetter(0)):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, new, chars, text, target in windows_of:
            turns.update(text.encode())
            loss.update(target.encode())
            n_turns, loss_chars, formatted_chars = n_turns + new, loss_chars + len(target), formatted_chars + chars
        found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars))
        if len(found) == 10_000:
            yield batch()
            found.clear()
    if found:
        yield batch()
