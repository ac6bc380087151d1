"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last returns the packed pieces. Stages are written
as Parquet, so a run can be inspected or taken up again after any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.llm import language, mixing, near_duplicates, packing, queries, repeated_lines
from crewpay.llm.tables import in_written_order, table, written

# A text with a smaller share of known n-grams is in none of the languages, if
# it has enough n-grams to judge.
LEAST_KNOWN, ENOUGH = 0.2, 20


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``rejected``; rows without an id stay."""
    return docs.join(written(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without text or letters and those in none of the
    languages that the labelled documents are in. Without labelled documents,
    and for texts too short to judge, no language counts as foreign."""
    filters = language.learn_languages(docs)
    # Two rows may have the same id: each is judged by its own text.
    row = F.xxhash64("doc_id", "text")
    found = language.detect_languages(docs.select(row.alias("doc_id"), "text"), filters)
    rejected = F.col("n_grams") == 0
    if filters.languages:
        rejected |= (F.col("n_grams") >= ENOUGH) & (F.col("known") < LEAST_KNOWN)
    foreign = written(found.where(rejected).select(F.col("doc_id").alias("foreign_row")).distinct(), "foreign")
    return docs.join(foreign, row == F.col("foreign_row"), "left_anti").select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts line runs of 50 words or more that an earlier document has, and
    drops documents of which nothing is left."""
    return repeated_lines.without_repeated_runs(docs).where("text is null or trim(text) <> ''")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    return _without(docs, groups.where(~F.col("kept")), "copies")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts all documents in an order in which sources alternate by weight."""
    return mixing.in_mixed_order(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents, in the order in which they were written, into
    sequences of 2048 tokens."""
    return packing.pack_documents(in_written_order(docs), queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
