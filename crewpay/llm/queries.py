"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.llm import (
    collocations,
    language,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    personal_data,
    piece_counts,
    repeated_lines,
    top_scores,
    toxicity,
    warc,
    whitening,
)
from crewpay.llm.tables import table


def tokenizer_file(name: str) -> str:
    """The text of one file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens."""
    return packing.pack_documents(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = language.learn_languages(docs.where(~held_out))
    found = language.detect_languages(docs, filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "known")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-scoring other vectors for every twentieth vector."""
    return top_scores.top_scores(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"))


def piece_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Word and greedy longest-match piece counts of every document."""
    vocabulary = piece_counts.byte_pieces(tokenizer_file("byte_bpe_50k.json"))
    return piece_counts.count_pieces(table(spark, folder, "documents"), vocabulary)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a way through web archives and back."""
    return warc.archived(table(spark, folder, "pages"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an order that mixes the sources evenly."""
    placed = mixing.mixed(table(spark, folder, "documents"))
    return placed.select("doc_id", "source", "place")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    return repeated_lines.without_repeated_runs(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every embedding, at unit variance. A
    deviation that doesn't fit 64 bits is null."""
    found = whitening.whitened_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data: counts by kind, a digest of what
    plain patterns find, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*personal_data.PLAIN))
    return found.select(
        "doc_id",
        *[personal_data.count_of(kind).alias(f"n_{kind}") for kind in personal_data.PLAIN],
        F.sha2(personal_data.as_text(plain), 256).alias("base_sha256"),
        personal_data.as_text(F.col("spans")).alias("spans"),
    )
