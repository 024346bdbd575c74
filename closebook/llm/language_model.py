"""Train a language model on a corpus and score texts with it to detect outliers.

Texts are ASCII-lowercased and split into word tokens, followed by an end-of-text token. A maximum-entropy model
predicts each token's *output* from the preceding tokens. The most frequent words each have a dedicated output. All
other words share an output by suffix hash and split its probability in proportion to their add-one smoothed counts,
with one extra pseudo-count reserved for unseen words. Next-token probabilities therefore sum to one for a vocabulary
of any size.

Word counts for the full corpus stay in a DataFrame. Only the most frequent words and the weights are broadcast, and
parameters bound the size of both. Counts for rarer words come from a join, where skew is limited because none of
those words can make up a large fraction of the training text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from io import BytesIO
from itertools import groupby
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import (
    group_batches_by_size,
    get_text_buffers,
    slice_texts_by_size,
)
from closebook.llm.frames import limit_arrow_batches, map_text_batches, sanitized_text
from closebook.llm.maximum_entropy import FactoredSoftmax, hash_features
from closebook.llm.words import Tokens, tokenize_texts
from closebook.operators.relational import lookup_join, union_all
from closebook.session import create_local_df, stage_as_parquet

_SLICE_BYTES = 4 << 20
_COUNT_BUFFER_BYTES = 32 << 20
_TOKENS_PER_TASK = 1 << 24
_ROWS_PER_BLOCK = 64
_SUFFIX_BYTES = 3
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_shares double, rare array<string>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``, in descending order, for a model with ``width ** 2`` outputs."""

    words: pa.Array
    counts: np.ndarray
    width: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank (-1 if not in the lexicon) and output. A quarter of the outputs are suffix buckets."""
        ranks = (
            pc.index_in(words.cast(pa.string()), self.words).fill_null(-1).to_numpy()
        )
        data, offsets = get_text_buffers(words)
        suffix_hash = np.zeros(len(words), np.uint32)
        padded = np.append(data, np.uint8(0))
        for distance in range(1, _SUFFIX_BYTES + 1):
            positions = offsets[1:] - distance
            suffix_hash = (
                suffix_hash + padded[np.where(positions >= offsets[:-1], positions, -1)]
            ) * np.uint32(0x9E3779B1)
        n_shared = self.width**2 // 4
        n_dedicated = self.width**2 - n_shared
        return ranks, np.where(
            (ranks >= 0) & (ranks < n_dedicated),
            ranks,
            n_dedicated + (suffix_hash >> 16) % n_shared,
        ).astype(np.int32)

    def examples(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's rank, feature hashes and output. Features encode out-of-lexicon words by their output."""
        ranks, outputs = self.look_up(tokens.spellings)
        symbols = np.where(ranks >= 0, ranks, len(self.words) + outputs)
        return (
            ranks[tokens.ids],
            hash_features(symbols[tokens.ids], tokens.starts),
            outputs[tokens.ids],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by :func:`fit_language_model`.

    Attributes:
        counts: The ``count`` of every ``word`` in the training texts. The end-of-text token is the empty string.
        tokens: The total number of training tokens.
        distinct: The number of distinct words.
        masses: The sum of smoothed word counts per output, used to normalize word probabilities within it.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    masses: np.ndarray
    lexicon: Lexicon
    softmax: FactoredSoftmax


def fit_language_model(
    docs: DataFrame,
    *,
    width: int = 16,
    hash_bits: int = 18,
    listed_words: int = 1 << 18,
    rounds: int = 2,
    epochs: int = 1,
    rate: float = 1.0,
) -> LanguageModel:
    """Train a model on the ``text`` of all rows, including duplicates. Null text is treated as empty.

    Each epoch splits the texts by hash into ``rounds`` subsets. Within a round, every task runs gradient descent from
    the same weights, and a shuffle averages the updates, weighted by how often each task used a weight row. The weights
    therefore depend slightly on partitioning; the counts do not. ``width`` must be even and is both the number of
    classes and the number of outputs per class. The weights take ``4 * width * 2 ** hash_bits`` bytes. For empty input,
    all suffix buckets are equally likely.
    """
    if width < 2 or width % 2 or not 1 <= hash_bits <= 31:
        raise ValueError("width must be even and positive, and hash_bits from 1 to 31")
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    counts = stage_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_tokens, vocab_size, lexicon = _summarise_counts(counts, listed_words, width)
    lexicon_bc = spark.sparkContext.broadcast(lexicon)
    masses = _compute_output_masses(counts, lexicon_bc, width)

    softmax = FactoredSoftmax.untrained(masses.reshape(width, width), hash_bits)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(n_tokens / rounds / _TOKENS_PER_TASK),
    )
    for round_idx in range(epochs * rounds):
        round_docs = docs.filter(
            F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx % rounds
        ).coalesce(n_tasks)
        softmax_bc = spark.sparkContext.broadcast(softmax)
        train = partial(
            _train_partition,
            lexicon=lexicon_bc,
            start=softmax_bc,
            rate=rate / (1 + round_idx) ** 0.5,
        )
        updates = round_docs.select(sanitized_text().alias("text")).mapInArrow(
            train, "block int, uses binary, change binary"
        )
        softmax = replace(
            softmax,
            weights=softmax.weights + _average_updates(updates, softmax.weights.shape),
        )
        softmax_bc.destroy()
    lexicon_bc.destroy()
    return LanguageModel(counts, n_tokens, vocab_size, masses, lexicon, softmax)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and the log-likelihood of its text, without truncation.

    ``score`` is the log10 probability under the model, and ``base_score`` under an add-one smoothed unigram baseline.
    ``n_known`` is how many of the ``n_tokens`` tokens occur in the training texts. Null or blank text has only the
    end-of-text token. Duplicate rows and null ids are scored normally, extra columns are ignored, and empty input
    returns an empty result.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(
        (model.lexicon, model.softmax, model.masses)
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_partial_scores(tokens, *model_bc.value)
            for tokens in _tokenize_batches(batches)
        )

    scored = docs.select(
        "doc_id",
        map_text_batches(spark, score_batches, _PARTIAL_SCORES_SCHEMA).alias("sums"),
    )
    text_sums = stage_as_parquet(
        scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"),
        "text-sums",
    )
    rare_counts = lookup_join(
        text_sums.selectExpr("row", "explode(rare) AS word"),
        model.counts,
        ["word"],
        "inner",
    )
    partial_scores = union_all(
        [
            text_sums.drop("rare"),
            rare_counts.selectExpr(
                "row", "1L AS n_known", "log10(count + 1) AS log_counts"
            ),
        ]
    )
    return (
        partial_scores.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (
                F.sum("log_counts")
                - F.sum("n_tokens") * log10(model.tokens + model.distinct + 1)
            ).alias("base_score"),
            (F.sum("log_counts") + F.sum("log_shares")).alias("score"),
        )
        .drop("row")
    )


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save the model to a new directory for use in later sessions.

    Executors write the counts directly to Parquet. The weights are written last, so a partial save cannot be loaded.
    """
    model.counts.write.parquet(f"{path}/counts")
    buffer = BytesIO()
    np.savez(
        buffer,
        masses=model.masses,
        listed_words=len(model.lexicon.words),
        **vars(model.softmax),
    )
    content = buffer.getvalue()
    chunks = (
        (start, content[start : start + _SLICE_BYTES])
        for start in range(0, len(content), _SLICE_BYTES)
    )
    weights = create_local_df(
        model.counts.sparkSession, chunks, {"start": "bigint", "content": "binary"}
    )
    weights.write.parquet(f"{path}/weights")


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`. It produces the same scores as the original."""
    chunks = sorted(spark.read.parquet(f"{path}/weights").collect())
    arrays = np.load(BytesIO(b"".join(chunk.content for chunk in chunks)))
    softmax = FactoredSoftmax(arrays["bias"], arrays["weights"])
    counts = spark.read.parquet(f"{path}/counts")
    n_tokens, vocab_size, lexicon = _summarise_counts(
        counts, int(arrays["listed_words"]), softmax.weights.shape[1]
    )
    return LanguageModel(
        counts, n_tokens, vocab_size, arrays["masses"], lexicon, softmax
    )


def _tokenize_batches(batches: Iterable[pa.Array]) -> Iterator[Tokens]:
    for batch_group in group_batches_by_size(batches, _SLICE_BYTES):
        for texts in slice_texts_by_size(
            pa.concat_arrays(batch_group), 2 * _SLICE_BYTES
        ):
            yield tokenize_texts(pc.ascii_lower(texts))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_counts = (
        pa.record_batch({"word": tokens.spellings, "count": np.bincount(tokens.ids)})
        for tokens in _tokenize_batches(batch["text"] for batch in batches)
    )
    for batch_group in group_batches_by_size(batch_counts, _COUNT_BUFFER_BYTES):
        totals = (
            pa.Table.from_batches(batch_group)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches(1 << 16)


def _summarise_counts(
    counts: DataFrame, listed_words: int, width: int
) -> tuple[int, int, Lexicon]:
    """Return the token count, vocabulary size and lexicon of most frequent words, breaking ties by code point."""
    histogram = (
        counts.groupBy(F.expr("length(bin(count)) AS bits"))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    n_tokens, vocab_size, min_count = 0, 0, 0
    for bits, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        min_count = 1 << bits - 1 if vocab_size < listed_words else min_count
        n_tokens = n_tokens + bucket_tokens
        vocab_size = vocab_size + bucket_words
    top_words = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(listed_words)
        .toArrow()
    )
    return (
        n_tokens,
        vocab_size,
        Lexicon(
            top_words["word"].combine_chunks().cast(pa.string()),
            top_words["count"].to_numpy(),
            width,
        ),
    )


def _compute_output_masses(
    counts: DataFrame, lexicon: Broadcast, width: int
) -> np.ndarray:
    def sum_by_output(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(
            pa.concat_batches, group_batches_by_size(batches, _COUNT_BUFFER_BYTES)
        ):
            partial_masses = np.bincount(
                lexicon.value.look_up(words["word"])[1], words["count"].to_numpy() + 1
            )
            yield pa.record_batch(
                {"output": np.arange(len(partial_masses)), "mass": partial_masses}
            )

    masses = np.zeros(width**2)
    masses[-(width**2 // 4) :] = 1
    for output, mass in (
        counts.mapInArrow(sum_by_output, "output bigint, mass double")
        .groupBy("output")
        .sum("mass")
        .collect()
    ):
        masses[output] += mass
    return masses


def _train_partition(
    batches: Iterable[pa.RecordBatch], lexicon: Broadcast, start: Broadcast, rate: float
) -> Iterator[pa.RecordBatch]:
    """Run gradient descent on one partition and yield usage counts and deltas for each updated block of weight rows."""
    softmax = replace(start.value, weights=start.value.weights.copy())
    usage_counts = np.zeros(len(softmax.weights), np.int64)
    for tokens in _tokenize_batches(batch["text"] for batch in batches):
        softmax.descend(*lexicon.value.examples(tokens)[1:], usage_counts, rate)
    n_blocks = max(1, len(usage_counts) // _ROWS_PER_BLOCK)
    arrays = {
        "uses": usage_counts.astype(np.float32),
        "change": (softmax.weights - start.value.weights).astype(np.float16),
    }
    updated_blocks = np.flatnonzero(
        usage_counts.reshape(n_blocks, -1).any(axis=1)
    ).astype(np.int32)
    serialized = {
        name: [block.tobytes() for block in array.reshape(n_blocks, -1)[updated_blocks]]
        for name, array in arrays.items()
    }
    if len(updated_blocks):
        yield pa.record_batch({"block": updated_blocks, **serialized})


def _average_updates(updates: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return the usage-weighted mean of task updates. Executors aggregate them, so only one model reaches the driver."""

    def average_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        means = {}
        for block, block_updates in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["block"],
        ):
            weighted_sum = total_usage = 0
            for update in block_updates:
                usage_counts = np.frombuffer(update["uses"], np.float32).astype(
                    np.float64
                )[:, None]
                weighted_sum += usage_counts * np.frombuffer(
                    update["change"], np.float16
                ).reshape(len(usage_counts), -1)
                total_usage += usage_counts
            means[block] = (
                (weighted_sum / np.maximum(total_usage, 1)).astype(np.float32).tobytes()
            )
        if means:
            yield pa.record_batch(
                {"block": list(means), "change": list(means.values())}
            )

    by_block = updates.repartition("block").sortWithinPartitions("block")
    mean = np.zeros(shape, np.float32)
    for block, delta in by_block.mapInArrow(
        average_blocks, "block bigint, change binary"
    ).collect():
        mean[block * _ROWS_PER_BLOCK :][:_ROWS_PER_BLOCK] = np.frombuffer(
            delta, np.float32
        ).reshape(-1, shape[1])
    return mean


def _compute_partial_scores(
    tokens: Tokens, lexicon: Lexicon, softmax: FactoredSoftmax, masses: np.ndarray
) -> pa.StructArray:
    """Return each text's partial scores from the broadcast model, and the ``rare`` words whose counts need a join."""
    ranks, hashes, outputs = lexicon.examples(tokens)
    per_token = {
        "n_known": (ranks >= 0).astype(np.int64),
        "log_counts": np.log10(np.append(lexicon.counts, 0) + 1)[ranks],
        "log_shares": softmax.log_probabilities(hashes, outputs) / log(10)
        - np.log10(np.maximum(masses, 1))[outputs],
    }
    sums = {
        name: np.add.reduceat(values, tokens.starts)
        for name, values in per_token.items()
    }
    columns = {
        "n_tokens": tokens.ends + 1 - tokens.starts,
        **sums,
        "rare": tokens.grouped(np.flatnonzero(ranks < 0)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
