"""Encoding texts to SentencePiece ids and back, one distinct marked word at a time.

SentencePiece writes a mark for every space and puts one before the text.  In models trained to
split at white space, a piece holds marks only at its start, so the text can be cut before each
run of marks: the ids of the parts, in order, are the ids of the text.  Words repeat far more
often than texts, so a task encodes each distinct word once and looks the others up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.common import DistinctTable, blocks, map_texts, read

MODEL = "piece_bpe_32k.model"
_MARK = "▁"
#: Bytes of text that a task encodes at once: their words and ids take many times as much.
BLOCK_BYTES = 1 << 20
#: A space that ends a word; any further spaces belong to the next word.
_WORD_END = re.compile(r"(?<=[^ ]) ")


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


@lru_cache(maxsize=1)
def _processor(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def marked_words(text: str) -> list[str]:
    """Cut a text so that joining the parts with one space gives it back."""
    if not text:
        return []
    text = text.replace(_MARK, " ")  # the library treats both alike
    return _WORD_END.split(text) if "  " in text or text[0] == " " else text.split(" ")


class WordEncoder:
    """Ids of texts through a table of the distinct words met so far."""

    def __init__(self, model: str) -> None:
        self.processor = _processor(model)
        self.mark = self.processor.piece_to_id(_MARK)
        self.table = DistinctTable()
        self._clear()

    def _clear(self) -> None:
        self.ids = np.empty(0, dtype=np.int32)
        self.starts = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and the last one ends."""
        parts = [marked_words(t or "") for t in texts]
        words = [w for p in parts for w in p]
        anew, new = self.table.add(words)
        if anew:
            self._clear()
        if new:
            # the library gives an empty text no mark; inside a text an empty part is one mark
            coded = [c or [self.mark] for c in self.processor.encode(new, num_threads=1)]
            sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter((i for c in coded for i in c), np.int32, int(sizes.sum()))])
        codes = self.table.codes(words)
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self.starts[codes] - (ends - sizes), sizes)
        word_ends = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
        return self.ids[at], np.concatenate([[0], ends])[word_ends]


def _encoded(model: str, with_decoded: bool):
    """Function for ``mapInArrow`` that encodes texts block by block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model)
        for block in blocks(batches, "text", BLOCK_BYTES):
            ids, at = encoder.encode(block.column("text").to_pylist())
            columns = [block.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))]
            if with_decoded:
                columns.append(pa.array(_decoded(encoder.processor, ids, at), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return run


def encode(docs: DataFrame, model: str, with_decoded: bool = False) -> DataFrame:
    """Encode every whole text exactly as the library does, without begin or end ids.

    ``docs`` needs doc_id (bigint) and text; other columns are not read.  Null and empty texts have
    no ids.  Returns doc_id and ids (array<int>), one row for each input row; ``with_decoded``
    adds the text that the library decodes from the ids.
    """
    schema = "doc_id bigint, ids array<int>" + (", decoded string" if with_decoded else "")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_texts(texts, _encoded(model, with_decoded), schema)


def _decoded(processor, ids: np.ndarray, at: np.ndarray) -> list[str]:
    flat, ends = ids.tolist(), at.tolist()
    return [processor.decode(flat[a:b]) if b > a else "" for a, b in zip(ends, ends[1:])]


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Turn doc_id and ids back into doc_id and text; null and empty ids give an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_processor(model).decode(x) if x else "" for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def token_count(text: Column, model: str) -> Column:
    """Number of ids of a text."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(np.diff(WordEncoder(model).encode(texts.tolist())[1]))

    return count(text)


def token_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the text decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode(docs, model, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    return token_digests(read(spark, folder, "documents"), model_path(tokenizer_dir))
