"""Language identification with unigram models that marginalize over all segmentations of a text.

Each language assigns a probability to every piece of a shared, fixed vocabulary. A text's likelihood is the sum, over
all segmentations into pieces, of the product of the piece probabilities, computed with the forward algorithm. No piece
spans two words, so the likelihood factorizes over words and is computed once per distinct word in a batch. A very long
word, such as a text without spaces, is further split into segments, but only at positions that no piece crosses, so no
segmentation is lost. A run with no such position stays in one segment and only takes longer to process.

Training counts every word of every labeled text, then runs expectation maximization (EM) over those counts in Spark.
Only the language-by-piece matrix is collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import (
    to_byte_strings,
    group_batches_by_size,
    find_run_starts,
    get_text_buffers,
    slice_texts_by_size,
)
from closebook.llm.frames import (
    limit_arrow_batches,
    map_text_batches,
    sanitized_text,
    with_derived_columns,
)
from closebook.llm.lattice import Lattice, find_split_points, build_suffix_trie
from closebook.session import stage_as_parquet

UNDETERMINED = "und"

# Larger batches have a lower share of distinct words, so deduplication saves more work.
_TEXT_BATCH_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 17
_LANGUAGE_BATCH_SIZE = 8
_SEGMENT_BYTES = 512
# Non-letter ASCII bytes carry little language signal, so they are treated as word separators.
_NON_LETTER_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageIdModel:
    """Log priors of the ``languages``, per-language log probabilities of the pieces, and the vocabulary trie."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie_keys: np.ndarray
    piece_at: np.ndarray


def fit_language_id_model(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 300,
) -> LanguageIdModel:
    """Fit a model on the full ``text`` of every row with a ``lang`` and at least one letter. Rows are not deduplicated.

    All single bytes are added to ``vocabulary`` so that any text can be segmented. Each language is interpolated with a
    shared background distribution with weight ``smoothing``, so unseen pieces do not favor any language. More than
    ``max_languages`` distinct labels raise ``ValueError``; this bounds the model size, at 4 bytes per language and piece.
    """
    pieces = sorted(
        {*filter(None, vocabulary), *(bytes([byte]) for byte in range(256))}
    )
    word_counts = stage_as_parquet(_count_words(docs), "language-words")
    lang_counts = (
        word_counts.groupBy("lang")
        .agg(F.sum("count"))
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    totals = np.array([total for _, total in lang_counts], float)
    uniform_log_probs = np.full(
        (len(lang_counts), len(pieces)), -np.log(len(pieces)), np.float32
    )
    model = LanguageIdModel(
        [lang for lang, _ in lang_counts],
        np.log(totals / totals.sum()),
        uniform_log_probs,
        *build_suffix_trie(pieces),
    )
    for _ in range(iterations if lang_counts else 0):
        counts = _compute_expected_counts(word_counts, model)
        lang_probs = counts / counts.sum(axis=1, keepdims=True)
        background_probs = 0.9 * lang_probs.mean(axis=0) + 0.1 / len(pieces)
        model = replace(
            model,
            log_probs=np.log(
                (1 - smoothing) * lang_probs + smoothing * background_probs
            ).astype(np.float32),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` and 0, as does every
    text if the model has no languages. All rows are preserved, including duplicates, and empty input gives empty output.
    Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageIdModel(**broadcast_model.value)
        return (
            _predict(pa.concat_arrays(texts), local_model)
            for texts in group_batches_by_size(batches, _TEXT_BATCH_BYTES)
        )

    prediction = map_text_batches(
        docs.sparkSession, predict_batches, "struct<lang_pred: string, score: double>"
    )
    return with_derived_columns(
        docs,
        prediction,
        lambda pred: {"lang_pred": pred["lang_pred"], "score": pred["score"]},
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercased words that contain a letter, and each occurrence's word index and text index."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(_NON_LETTER_TO_SPACE[data])
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    encoded_words = word_lists.flatten().dictionary_encode()
    has_letter = pc.match_substring_regex(encoded_words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_indices = encoded_words.indices.to_numpy()
    is_valid = has_letter[word_indices]
    index_map = np.cumsum(has_letter, dtype=np.int32) - 1
    return (
        encoded_words.dictionary.filter(has_letter),
        index_map[word_indices[is_valid]],
        pc.list_parent_indices(word_lists).to_numpy()[is_valid],
    )


def _split_into_segments(
    words: pa.Array, model: LanguageIdModel
) -> tuple[pa.Array, np.ndarray]:
    """Prefix each word with a space, as in running text, and split it. Return the segments and their word indices."""
    prefixed_words = pc.utf8_replace_slice(words, 0, 0, " ")
    data, offsets = get_text_buffers(prefixed_words)
    pending_indices = np.flatnonzero(np.diff(offsets) > _SEGMENT_BYTES)
    boundary_arrays = [offsets]
    trie_keys = pd.Index(model.trie_keys)
    for batch in slice_texts_by_size(
        prefixed_words.take(pending_indices), _LATTICE_BYTES
    ):
        batch_data, batch_offsets = get_text_buffers(batch)
        candidates = find_split_points(batch_data, trie_keys, model.piece_at)
        split_points = candidates[find_run_starts(candidates // _SEGMENT_BYTES)]
        word_indices = np.searchsorted(batch_offsets, split_points, "right") - 1
        boundary_arrays.append(
            (
                offsets[pending_indices[word_indices]]
                + split_points
                - batch_offsets[word_indices]
            )[split_points > batch_offsets[word_indices]]
        )
        pending_indices = pending_indices[len(batch) :]
    boundaries = np.sort(np.concatenate(boundary_arrays))
    return (
        to_byte_strings(data, boundaries),
        np.searchsorted(offsets, boundaries[:-1], "right") - 1,
    )


def _build_lattices(
    segments: pa.Array, model: LanguageIdModel
) -> Iterator[tuple[slice, Lattice]]:
    """Yield size-bounded lattices over the segments, each with the slice of segments it covers."""
    trie_keys, start = pd.Index(model.trie_keys), 0
    for batch in slice_texts_by_size(segments, _LATTICE_BYTES):
        yield slice(start, start + len(batch)), Lattice(
            batch, trie_keys, model.piece_at
        )
        start += len(batch)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, batch in _group_by_language(
            map(pa.concat_batches, group_batches_by_size(batches, _TEXT_BATCH_BYTES))
        ):
            words, word_indices, _ = _extract_words(batch["text"])
            counts = np.bincount(word_indices, minlength=len(words))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(words)),
                    "word": words.cast("string"),
                    "count": counts,
                }
            )

    limit_arrow_batches(docs.sparkSession)
    labeled_docs = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    partial_counts = labeled_docs.mapInArrow(
        count_partition_words, "lang string, word string, count bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageIdModel
) -> np.ndarray:
    """Run the E-step and return a (languages, pieces) matrix of expected counts, summed over all words."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(vars(model))

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageIdModel(**broadcast_model.value)
        local_counts = np.zeros(local_model.log_probs.shape)
        for lang, batch in _group_by_language(batches):
            segments, segment_to_word = _split_into_segments(batch["word"], local_model)
            lang_idx = local_model.languages.index(lang)
            frequencies = batch["count"].to_numpy()[segment_to_word]
            for segment_slice, lattice in _build_lattices(segments, local_model):
                local_counts[lang_idx] += lattice.expected_counts(
                    local_model.log_probs[lang_idx], frequencies[segment_slice]
                )
        nonzero_indices = np.flatnonzero(local_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": local_counts.ravel()[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partition_counts, "cell bigint, uses double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_model.unpersist()
    counts = np.bincount(
        total_counts["cell"].to_numpy(),
        total_counts["uses"].to_numpy(),
        model.log_probs.size,
    )
    return counts.reshape(model.log_probs.shape)


def _predict(texts: pa.Array, model: LanguageIdModel) -> pa.StructArray:
    words, word_indices, text_indices = _extract_words(texts)
    lang_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages and len(words):
        segments, segment_to_word = _split_into_segments(words, model)
        log_joint = np.tile(model.log_priors[:, None], len(texts))
        for start in range(0, len(model.languages), _LANGUAGE_BATCH_SIZE):
            lang_slice = slice(start, start + _LANGUAGE_BATCH_SIZE)
            segment_log_likelihoods = [
                lattice.log_likelihoods(model.log_probs[lang_slice])
                for _, lattice in _build_lattices(segments, model)
            ]
            word_log_likelihoods = np.add.reduceat(
                np.hstack(segment_log_likelihoods),
                find_run_starts(segment_to_word),
                axis=1,
            )
            log_joint[lang_slice] += [
                np.bincount(text_indices, row[word_indices], len(texts))
                for row in word_log_likelihoods
            ]
        has_letter = np.bincount(text_indices, minlength=len(texts)) > 0
        lang_indices = np.where(has_letter, log_joint.argmax(axis=0), lang_indices)
        scores = has_letter / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    return pa.StructArray.from_arrays(
        [labels.take(lang_indices), pa.array(scores)], ["lang_pred", "score"]
    )
