"""Turn raw documents into training tokens: filter by quality, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the tables. All but the last
preserve the input columns, including any extra columns regardless of their names.

Every stage processes full texts, treats null text as empty, and returns an empty table for empty input. Duplicate rows
are treated identically; only near-deduplication collapses them to one. Line deduplication runs before it, so a document
with five or more copies keeps its long lines in just one copy, and a second copy with only its short lines may remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import mixing, queries
from closebook.llm.frames import transform_selected_columns
from closebook.llm.line_dedup import dedup_lines
from closebook.llm.quality import score_quality
from closebook.llm.simhash import drop_near_duplicates
from closebook.session import stage_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``."""
    model = queries.train_quality_model(spark, sf_dir)
    return transform_selected_columns(
        docs,
        ["text"],
        lambda texts_df: score_quality(texts_df, model).filter("predicted = 1"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Every document is kept, even if its text becomes empty."""

    def remove_boilerplate(texts_df: DataFrame) -> DataFrame:
        n_chars = F.when(F.size("dropped_lines") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return dedup_lines(texts_df).withColumn("n_chars", n_chars)

    return transform_selected_columns(
        docs, ["doc_id", "text", "n_chars"], remove_boilerplate
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each cluster of four-word-shingle SimHashes linked by Hamming distance <= 4."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times with its original doc_id."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.round_robin_weights(queries.SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids with digests of the ids and of the decoded text."""
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply_stage in STAGES:
        docs = stage_as_parquet(apply_stage(spark, docs, sf_dir), name)
    return docs
