"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage reads what the one before it kept, written as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import exact_dedup, language_id, mixing, near_duplicates, sentencepieces
from runlens.llm.common import read, without
from runlens.plans.common import stage


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains better than all others together."""
    model = language_id.fit(docs, sentencepieces.model_path())
    found = language_id.predict(docs, model)
    return without(docs, found.filter((F.col("lang_pred") == "und") | (F.col("score") < 0.5)))


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal text."""
    return exact_dedup.without_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with at least 80 per cent of five-word shingles in common."""
    return near_duplicates.one_of_each_group(docs)


def clean_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix for clean tokens only: clean documents are used once, toxic ones not at all."""
    toxic = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean")
    labelled = read(spark, folder, "labels").select("doc_id", toxic.alias("domain")).filter("domain is not null")
    mixed = mixing.mix(docs, labelled, {"clean": 1.0, "toxic": 0.0}, most=1.0)
    return without(docs, mixed.filter("rate < 0.5"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and the SentencePiece ids of its text."""
    return sentencepieces.encode(docs, sentencepieces.model_path())


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal),
    ("near copies", one_of_similar),
    ("mixture", clean_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
