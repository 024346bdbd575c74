"""A k-nearest-neighbours document quality classifier over a latent semantic analysis (LSA) space.

Fitting applies feature hashing to a bounded sample of labelled documents, computes the truncated SVD of the resulting
document-term matrix, and stores the sample's latent vectors. Scoring broadcasts those vectors, computes the exact cosine
similarity of each document to all of them, one block of documents at a time, and takes the similarity-weighted mean of
the nearest neighbours' labels. Scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import to_byte_strings, get_text_buffers, slice_texts_by_size
from closebook.llm.frames import WHITE_SPACE, map_text_batches
from closebook.operators.relational import lookup_join
from closebook.session import stage_as_parquet

# Bucket counts for the four feature groups: words, word shapes (the character classes in a word), word lengths, and
# repetition (whether a word is new, ends a previously seen trigram, or repeats the preceding word).
_WORDS = 768
_SHAPES = 229
_LENGTHS = 24
_REPEATS = 3
NUM_TERMS = _WORDS + _SHAPES + _LENGTHS + _REPEATS

_BLOCK_BYTES = 1 << 19
_BLOCK_DOCUMENTS = 256


@dataclass(frozen=True)
class QualityModel:
    """The latent space (``centre``, ``basis``) and the training examples in it (unit ``vectors``, ``labels``)."""

    centre: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit the model on the full texts of at most ``max_examples`` labelled documents, sampled by a hash of doc_id.

    Regardless of corpus size, this bounds the data collected (1 KB per example) and broadcast (8 bytes per example per
    dimension). ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels and labels without a matching document
    are ignored, and multiple labels for a document are averaged. If several texts share a doc_id, the first in sort
    order is used.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_labels = lookup_join(
        mean_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sampled_labels = stage_as_parquet(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "quality-sample",
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    weights = map_text_batches(
        docs.sparkSession, _quantize_term_weights, "binary"
    ).alias("weights")
    sample = texts.select("doc_id", "label", weights).toArrow().sort_by("doc_id")
    quantized, _ = get_text_buffers(sample["weights"].combine_chunks())
    return _fit_latent_space(
        quantized.reshape(-1, NUM_TERMS), sample["label"].to_numpy(), dimensions
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= ``threshold``, else 0), computed from ``text`` only.

    Each neighbour is weighted by its cosine similarity raised to ``sharpness``. Examples tied with the k-th neighbour
    are included, so example order does not matter. Null texts are treated as empty. A text with no similar example
    gets the mean label, and a model with no examples scores every text 0.5. All rows are preserved, including
    duplicates, and empty input gives empty output. Texts are not truncated. Existing ``score`` and ``predicted``
    columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(**broadcast_model.value)
        for block in _iter_text_blocks(batches):
            yield pa.array(
                _predict_knn_scores(
                    local_model, compute_term_weights(block), neighbours, sharpness
                )
            )

    scored = docs.withColumn(
        "score", map_text_batches(docs.sparkSession, score_batches, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text of term frequencies, normalized per feature group and square-rooted to damp common terms."""
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    normalized = _FOLDED[data]
    word_starts = np.flatnonzero((normalized[:-1] == 32) & (normalized[1:] != 32)) + 1
    if not len(word_starts):
        return np.zeros((len(texts), NUM_TERMS), np.float32)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_starts, offsets))
    )
    # Hash each word by summing the hashes of its byte bigrams; bigrams that end in whitespace contribute zero.
    bigram_hashes = _mix_hash(
        normalized[:-1].astype(np.uint32) << 8 | normalized[1:]
    ) * (normalized[1:] != 32)
    word_hashes = _mix_hash(
        np.add.reduceat(bigram_hashes, word_starts - 1, dtype=np.uint32)
    )
    shapes = np.bitwise_or.reduceat(_KINDS[data], word_starts)
    lengths = np.add.reduceat(normalized != 32, word_starts, dtype=np.int32)

    def count_by_bucket(terms: np.ndarray, buckets: int) -> np.ndarray:
        flat_indices = text_indices * buckets + (terms % buckets).astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * buckets).reshape(
            -1, buckets
        )

    feature_groups = (
        count_by_bucket(word_hashes, _WORDS),
        count_by_bucket(shapes, _SHAPES),
        count_by_bucket(np.minimum(lengths, _LENGTHS), _LENGTHS),
        _count_repeats(word_hashes, text_indices, len(texts)),
    )
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in feature_groups
    ]
    return np.sqrt(np.hstack(frequencies), dtype=np.float32)


def project_to_latent_space(
    term_weights: np.ndarray, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Project rows of term weights into the latent space and L2-normalize them. Zero vectors stay zero."""
    projected = (term_weights - centre) @ basis
    return projected / np.maximum(
        np.linalg.norm(projected, axis=1, keepdims=True), 1e-12
    )


def _build_byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each byte to its lowercase form (whitespace to a space) and its character class bit."""
    normalized = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    normalized[list(WHITE_SPACE.encode())] = 32
    # Non-ASCII bytes have no character class, so a word's shape reflects its formatting rather than its language.
    char_classes = np.zeros(256, np.uint64)
    for bit, chars in enumerate(
        [
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            *string.punctuation,
        ]
    ):
        char_classes[list(chars.encode())] = 1 << bit
    return normalized, char_classes


_FOLDED, _KINDS = _build_byte_tables()


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint32(0x9E3779B1)
    return (mixed ^ mixed >> 15) * np.uint32(0x85EBCA77) >> 3


def _count_repeats(
    word_hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count, per text, new words, words that end a previously seen trigram, and consecutive duplicate words."""
    same_text = text_indices[2:] == text_indices[:-2]
    trigrams = np.sort(
        (
            text_indices[2:] << 32
            | _mix_hash(_mix_hash(word_hashes[:-2]) + word_hashes[1:-1])
            + word_hashes[2:]
        )[same_text]
    )
    trigram_repeats = np.bincount(
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 32, minlength=num_texts
    )
    word_repeats = np.bincount(
        text_indices[1:][
            (word_hashes[1:] == word_hashes[:-1])
            & (text_indices[1:] == text_indices[:-1])
        ],
        minlength=num_texts,
    )
    return np.column_stack(
        [
            np.bincount(text_indices, minlength=num_texts) - trigram_repeats,
            trigram_repeats,
            word_repeats,
        ]
    )


def _iter_text_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield from slice_texts_by_size(
            texts, _BLOCK_BYTES, _BLOCK_BYTES // _BLOCK_DOCUMENTS
        )


def _quantize_term_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each text's term weights, quantized to one byte per term."""
    for block in _iter_text_blocks(batches):
        quantized = np.rint(compute_term_weights(block) * 255).astype(np.uint8)
        yield to_byte_strings(quantized, np.arange(len(block) + 1) * NUM_TERMS).cast(
            pa.binary()
        )


def _fit_latent_space(
    quantized: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    """Fit the truncated SVD of the centred matrix, whose right singular vectors are its Gram matrix's eigenvectors."""
    centre = quantized.sum(axis=0) / 255 / max(len(quantized), 1)
    blocks = np.array_split(quantized, len(quantized) // 512 + 1)
    gram = sum(
        centred.T @ centred for centred in (block / 255 - centre for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = eigenvectors[:, np.flatnonzero(eigenvalues > 1e-9)[-dimensions:]]
    vectors = np.vstack(
        [project_to_latent_space(block / 255, centre, basis) for block in blocks]
    )
    return QualityModel(centre, basis, vectors, labels)


def _predict_knn_scores(
    model: QualityModel, term_weights: np.ndarray, neighbours: int, sharpness: float
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(term_weights), 0.5)
    similarities = (
        project_to_latent_space(term_weights, model.centre, model.basis)
        @ model.vectors.T
    )
    kth = max(len(model.labels) - neighbours, 0)
    text_indices, neighbour_indices = np.nonzero(
        similarities >= np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12
    )
    weights = np.maximum(similarities[text_indices, neighbour_indices], 0) ** sharpness
    total_weight = np.bincount(text_indices, weights, len(term_weights))
    positive_weight = np.bincount(
        text_indices, weights * model.labels[neighbour_indices], len(term_weights)
    )
    scores = np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(term_weights), model.labels.mean()),
        where=total_weight > 0,
    )
    # Round because the low-order bits of a matrix product depend on the block shape, and so on input partitioning.
    return scores.round(9)
