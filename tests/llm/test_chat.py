from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from runlens.llm.chat import conversation_digests, windows

#: Made-up turns: control strings, empty and missing texts, a turn above the budget, no system turn, a missing id.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] <|end|> \\ [/INST]"), (1, 2, "assistant", "<|start|>assistant<|message|>\\<"),
    (1, 3, "user", "long " * 400), (1, 4, "assistant", "fine\n"), (1, 5, "user", None), (1, 6, "assistant", ""), (1, 7, "assistant", "end <"),
    (2, 0, "user", "only"), (3, 0, "assistant", "a"), (3, 0, "assistant", "a"), (None, 0, "user", "x"), (4, None, None, "y"), (4, 1, "assistant", "\u00e9\U0001f600"),
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_read_back(spark, model):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn int, role string, text string, tokens string")
    for budget, history in [(64, 30), (100_000, 0)]:
        formatted = windows(turns, model, budget=budget, history=history)
        got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
        for conv in {t[0] for t in TURNS}:
            own = [(t[2] or "", t[3] or "") for t in TURNS if t[0] == conv]
            loss = "".join(x for role, x in own if role == "assistant")
            r = got[conv]
            assert r.n_turns == len(own)
            assert r.turns_sha256 == digest("".join(f"{role}\n{x}\n" for role, x in own))
            assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    assert conversation_digests(windows(turns.limit(0), model)).count() == 0


def test_windows_keep_to_the_budget(spark, model):
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"turn number {i}") for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = windows(turns, model, budget=150, history=40).orderBy("window").collect()
    assert len(found) > 3 and all(w.n_tokens <= 150 for w in found)
    assert all(w.formatted.startswith("<|start|>system<|message|>turn number 0<|end|>") for w in found)
    assert sum(w.n_turns - w.n_repeated for w in found) == 40
    assert all(w.n_repeated > 1 for w in found[1:])


def test_system_turn_stays_with_long_turns(spark, model):
    """Made-up turns: the second and fourth do not fit the budget, alone or beside the system turn."""
    texts = ["Be brief.", "long " * 200, "short", "some " * 40, "end"]
    rows = [(1, i, "system" if i == 0 else ("assistant", "user")[i % 2], text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = windows(turns, model, budget=60, history=30).orderBy("window").collect()
    assert all(w.formatted.startswith("<|start|>system<|message|>Be brief.<|end|>") for w in found)
    assert [(w.n_repeated, w.n_turns) for w in found] == [(0, 2), (1, 2), (1, 2), (1, 2)]


def test_long_conversations_are_cut_alike_in_all_blocks(spark, model):
    """Made-up conversations, some over many blocks, whose windows must not depend on where blocks begin."""
    rng = random.Random(9)
    rows = [
        (conv, i, "system" if i == 0 and conv != 2 else ("user", "assistant")[i % 2], f"{i} " + "word " * rng.choice((0, 1, 5, 9, 60)))
        for conv, n in enumerate((3, 400, 300, 1, 1, 90, 7)) for i in range(n)
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(5)
    whole, *cut = (
        windows(turns, model, budget=70, history=30, block_turns=size).orderBy("conv_id", "window").collect() for size in (10_000, 1, 37)
    )
    assert len(whole) > 100 and all(found == whole for found in cut)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")  # small tasks are merged otherwise
    try:
        one = windows(turns.filter("conv_id = 1"), model, budget=70, history=30, block_turns=1)
        assert one.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(merge, before)
