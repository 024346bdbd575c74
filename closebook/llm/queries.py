"""Queries that run each corpus operator with production parameters on full tables in a ``<table>.parquet`` directory.

Texts, token ids and spans are reported as SHA-256 digests, so two runs can be compared without moving the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import mixing, tokens
from closebook.llm.approximate_search import build_index, find_nearest_neighbours
from closebook.llm.byte_bpe import read_vocabulary
from closebook.llm.exact_search import exact_top_k
from closebook.llm.language_id import fit_language_id_model, identify_languages
from closebook.llm.language_model import fit_language_model, score_texts
from closebook.llm.line_dedup import dedup_lines
from closebook.llm.periodic_runs import find_runs
from closebook.llm.prefix_trie import NODE_COLUMNS, PrefixTrie
from closebook.llm.quality import QualityModel, fit_quality, score_quality
from closebook.llm.secret_scan import BASE_KINDS, scan_secrets
from closebook.llm.simhash import find_near_duplicates
from closebook.llm.url_filter import Rule, filter_urls, url_path
from closebook.llm.vocabularies import (
    read_pieces,
    read_ranked_words,
    get_tokenizer_path,
)
from closebook.operators.relational import lookup_join

SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines of 40+ characters that appear in at least five documents."""
    return dedup_lines(
        _read_table(spark, data_dir, "documents"), min_chars=40, min_documents=5
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the k-NN quality classifier. One fifth of the documents is held out from training."""
    scored = score_quality(
        _read_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
        threshold=0.3,
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return tokenize_with_digests(_read_table(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents is held out from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_language_id_model(
        docs.filter(~held_out),
        read_pieces(get_tokenizer_path("byte_bpe_multi_50k.tiktoken")),
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = find_near_duplicates(
        _read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base detectors' findings."""
    words = read_ranked_words(get_tokenizer_path("word_bpe_49k.json"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(_read_table(spark, data_dir, "documents"), words).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with at most three copies of each."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), share=1.0, max_copies=3
    )
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )
    return mixing.copies_per_row(plan).selectExpr(*columns)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th vector by inner product, with vectors quantized to steps of 1/256."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5, scale=256)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by host reputation.

    A page's URL path ends in its doc_id. The page counts as bad if that document is labelled toxic or low quality.
    """
    pages = _read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = _read_table(spark, data_dir, "labels").filter(
        "doc_id IS NOT NULL AND coalesce(quality, toxic) IS NOT NULL"
    )
    doc_flags = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality <=> 0 OR toxic <=> 1) AS bad")
    )
    url_doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(/|\.html)?\z", 1
    ).try_cast("bigint")
    labelled_urls = lookup_join(
        pages.select("url", url_doc_id.alias("doc_id")), doc_flags, ["doc_id"], "inner"
    )
    classified = filter_urls(pages, labelled_urls, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_floor"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th vector by inner product, using the ANN index."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings, k=20), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count baseline and the language model, holding 1/7 out of both."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Summarize each row's periodic runs of 12+ words: count, longest run, and digests of the runs and collapsed text.

    Ties for the longest run are broken by earliest start. Its four columns are null for rows with no runs.
    """
    longest = "array_min(transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run.length)))"
    lines = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    return (
        find_runs(docs.select("doc_id", "text"), min_length=12)
        .withColumn("longest", F.expr(longest))
        .selectExpr(
            "doc_id",
            "CAST(size(runs) AS bigint) AS n_runs",
            *(f"longest.{name} AS {name}" for name in ("start", "length", "period")),
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def summarize_nodes(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with a digest of the sorted ids of the conversations that end there."""
    node_keys = ["conv_id", "depth"]
    id_chunks = trie.ends.selectExpr(
        *node_keys,
        "ended[0] AS first",
        "array_join(CAST(ended AS array<string>), ',') AS ids",
    )
    sorted_chunks = id_chunks.repartition(*node_keys).sortWithinPartitions(
        *node_keys, "first"
    )
    digests = sorted_chunks.mapInArrow(
        _leaf_ids_sha256, "conv_id bigint, depth bigint, digest string"
    )
    ends_sha256 = F.coalesce("digest", F.lit(sha256().hexdigest())).alias("ends_sha256")
    return trie.nodes.join(digests, node_keys, "left").select(
        *NODE_COLUMNS, ends_sha256
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fifth."""
    return fit_quality(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5)),
    )


def tokenize_with_digests(docs: DataFrame) -> DataFrame:
    """Tokenize with the standard vocabulary, returning ``ids``, their count, and digests of the ids and decoded text."""
    vocabulary = read_vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    return tokens.decode(tokens.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "shared_chunks",
        "ids",
    )


def _ids_sha256(ids: pa.Array) -> pa.Array:
    """Hash each row's ids in Python, where they are already sent for decoding. Arrow formats them without per-id objects."""
    joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), ",").cast(pa.binary())
    return pa.array(
        [sha256(line).hexdigest() for line in joined_ids.to_pylist()], pa.string()
    )


def _leaf_ids_sha256(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id chunks incrementally, so no task holds all ids of a heavily duplicated conversation in memory."""

    def hash_chunks(chunks: Iterable[dict]) -> str:
        hasher = sha256()
        for index, chunk in enumerate(chunks):
            hasher.update(f"{',' if index else ''}{chunk['ids']}".encode())
        return hasher.hexdigest()

    nodes = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: (row["conv_id"], row["depth"]),
    )
    rows = (
        {"conv_id": conv_id, "depth": depth, "digest": hash_chunks(chunks)}
        for (conv_id, depth), chunks in nodes
    )
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo ``of``, equals ``fold``. A null doc_id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
