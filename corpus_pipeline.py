"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, reread from the shared
folder, so a lost executor or a restart never repeats an earlier stage.

Every stage but the last returns the columns that it was given, whatever their names.  An empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import language, packing, repeated_spans, simhash
from pitlane.llm.tables import free_name, stored, table, tokenizer_file

#: Share of a text's letter sequences that must belong to one known language.
LEAST_LANGUAGE_SCORE = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach.

    Texts that are NULL, empty or without letters go.  Repeated rows stay or go together.
    """
    name = free_name(docs, "language")
    found = language.with_language(docs, name, language.train(docs))
    return found.where((F.col(f"{name}.lang") != "und") & (F.col(f"{name}.score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; repeated rows are copies too, and rows without an id stay."""
    return simhash.one_of_each(docs, shingle_words=3, bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings that one with a smaller id has; those with nothing of their own go.

    Rows with the same id cut nothing from each other, and NULL or short texts stay as they are.
    """
    name = free_name(docs, "cut")
    cut = repeated_spans.with_repeats_cut(docs, name, size=50)
    removed = F.col(f"{name}.n_removed")
    kept = cut.where((removed == 0) | (removed < F.col(f"{name}.n_bytes"))).withColumn("text", repeated_spans.readable(f"{name}.kept"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens; a document without a text is an end mark alone."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048), capacity=2048)


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", without_near_copies),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
