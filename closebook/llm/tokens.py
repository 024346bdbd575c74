"""BPE encoding and decoding. Text shared between documents is deduplicated and encoded only once.

1. Split all texts into content-defined chunks and count the documents per chunk hash.
2. Split each document that contains a shared chunk into pieces. Each distinct shared chunk is encoded once and joined
   back to its occurrences; the unshared spans in between are encoded in place.
3. Group the pieces by document and re-encode the tokens around each boundary until they match exactly.

A document without shared chunks is encoded as a single piece and is never shuffled. A size-bounded Bloom filter
distinguishes the two cases. False positives, which increase as it saturates, only send more chunks through step 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import get_text_buffers
from closebook.llm.byte_bpe import Encoder, Vocabulary
from closebook.llm.chunking import chunk_texts
from closebook.llm.frames import limit_arrow_batches, sanitized_text
from closebook.session import stage_as_parquet

# Each hash sets four bits in one 64-bit Bloom filter word. Its low bits select the bits; the rest select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24

_PIECES_SCHEMA = "row bigint, doc_id bigint, position int, digest binary, chunk binary, packed binary"
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, shared_chunks bigint"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 512,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id``, the token ``ids`` and the ``shared_chunks`` count for each input row.

    The ids match those of the tokenizers library without added special tokens, truncation or padding, regardless of
    ``chunk_bytes`` and ``max_filter_bytes``. Null or empty text yields no ids. Null and duplicate doc_ids are
    preserved; other columns are ignored. An empty input returns no rows.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    vocabulary_bc = spark.sparkContext.broadcast(vars(vocabulary))
    bloom_filter_bc = spark.sparkContext.broadcast(
        _build_bloom_filter(
            _find_shared_chunk_hashes(texts, chunk_bytes), max_filter_bytes
        )
    )

    def map_batches(
        df: DataFrame,
        transform: Callable[[_BatchTransforms, pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            transforms = _BatchTransforms(
                Encoder(Vocabulary(**vocabulary_bc.value)),
                bloom_filter_bc.value,
                chunk_bytes,
            )
            return (transform(transforms, batch) for batch in batches)

        return df.mapInArrow(process_partition, schema)

    with_row_ids = texts.withColumn("row", F.monotonically_increasing_id())
    pieces = stage_as_parquet(
        map_batches(with_row_ids, _BatchTransforms.take_apart, _PIECES_SCHEMA),
        "text-pieces",
    )
    shared_pieces = pieces.filter("digest IS NOT NULL")
    unshared_pieces = pieces.filter("digest IS NULL").drop("chunk")
    encoded_chunks = map_batches(
        shared_pieces.select("digest", "chunk").distinct(),
        _BatchTransforms.encode_chunks,
        "digest binary, packed binary",
    )
    encoded_pieces = (
        shared_pieces.drop("chunk", "packed")
        .join(encoded_chunks, "digest")
        .unionByName(unshared_pieces)
    )
    pieces_by_doc = encoded_pieces.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "packed")))["packed"].alias(
            "pieces"
        ),
        F.count("digest").alias("shared_chunks"),
    )
    return map_batches(
        texts, _BatchTransforms.encode_unshared, _ENCODED_SCHEMA
    ).unionByName(
        map_batches(pieces_by_doc, _BatchTransforms.put_together, _ENCODED_SCHEMA)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, including special tokens.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
    """
    limit_arrow_batches(encoded.sparkSession)
    vocabulary_bc = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        data, token_offsets = Vocabulary(**vocabulary_bc.value).spell(
            id_lists.flatten().fill_null(-1).to_numpy()
        )
        ends = token_offsets[
            np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise([0, *ends])
            ],
            pa.string(),
        )

    return encoded.withColumn("text", F.arrow_udf(decode_batch, "string")("ids"))


class _BatchTransforms:
    """Arrow record batch transforms that run in the Python workers."""

    def __init__(
        self, encoder: Encoder, bloom_filter: np.ndarray, chunk_bytes: int
    ) -> None:
        self._encoder = encoder
        self._filter = bloom_filter
        self._chunk_bytes = chunk_bytes

    def take_apart(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Split documents that share text into pieces: shared chunks as bytes and unshared spans as packed ids."""
        doc_indices = []
        digests = []
        chunks = []
        unshared_spans = []
        for doc_index, doc_chunks in enumerate(
            chunk_texts(docs["text"], self._chunk_bytes)
        ):
            for is_shared, piece in self._pieces(doc_chunks):
                doc_indices.append(doc_index)
                digests.append(
                    blake2b(piece, digest_size=16).digest() if is_shared else None
                )
                chunks.append(piece if is_shared else None)
                unshared_spans.append(b"" if is_shared else piece)
        packed = self._encoder.encode_all(
            pa.array(unshared_spans, pa.large_binary())
        ).cast(pa.binary())
        keys = docs.select(["row", "doc_id"]).take(pa.array(doc_indices, pa.int32()))
        payload = [
            pa.array(digests, pa.binary()),
            pa.array(chunks, pa.binary()),
            packed,
        ]
        columns = [
            *keys.columns,
            pa.array(range(len(doc_indices)), pa.int32()),
            *payload,
        ]
        return pa.record_batch(
            columns, ["row", "doc_id", "position", "digest", "chunk", "packed"]
        )

    def encode_chunks(self, chunks: pa.RecordBatch) -> pa.RecordBatch:
        """Encode each distinct shared chunk as packed ids."""
        packed = self._encoder.encode_all(chunks["chunk"]).cast(pa.binary())
        return pa.record_batch({"digest": chunks["digest"], "packed": packed})

    def put_together(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Merge each document's encoded pieces into a single list of token ids."""
        packed = pa.array(
            map(self._encoder.join, docs["pieces"].to_pylist()), pa.large_binary()
        )
        return self._result(docs["doc_id"], packed, docs["shared_chunks"])

    def encode_unshared(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Encode the documents without shared chunks, which :meth:`take_apart` skips."""
        is_unshared = [
            not any(map(self._is_shared, doc_chunks))
            for doc_chunks in chunk_texts(docs["text"], self._chunk_bytes)
        ]
        docs = docs.filter(pa.array(is_unshared, pa.bool_()))
        packed = self._encoder.encode_all(docs["text"])
        return self._result(
            docs["doc_id"], packed, pa.array(np.zeros(len(docs), np.int64))
        )

    def _is_shared(self, chunk: bytes) -> bool:
        chunk_hash = xxhash.xxh3_64_intdigest(chunk)
        word = self._filter.item((chunk_hash >> _WORD_SHIFT) % len(self._filter))
        return all(word >> (chunk_hash >> shift & 63) & 1 for shift in _BIT_SHIFTS)

    def _pieces(self, chunks: Sequence[bytes]) -> list[tuple[bool, bytes]]:
        pieces = []
        for is_shared, group in groupby(chunks, self._is_shared):
            pieces += (
                [(True, chunk) for chunk in group]
                if is_shared
                else [(False, b"".join(group))]
            )
        return pieces if any(is_shared for is_shared, _ in pieces) else []

    def _result(
        self, doc_ids: pa.Array, packed: pa.Array, shared_chunks: pa.Array
    ) -> pa.RecordBatch:
        data, offsets = get_text_buffers(packed)
        ids = data.view(self._encoder.id_type)
        id_lists = pa.ListArray.from_arrays(
            (offsets // ids.itemsize).astype(np.int32), ids.astype(np.int32)
        )
        return pa.record_batch(
            {"doc_id": doc_ids, "ids": id_lists, "shared_chunks": shared_chunks}
        )


def _find_shared_chunk_hashes(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the ``hash`` of each chunk in two or more rows, except trailing chunks too short to be worth splitting off."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes: list[int] = []
            for chunks in chunk_texts(batch["text"], chunk_bytes):
                hashes += {
                    xxhash.xxh3_64_intdigest(chunk)
                    for chunk in chunks
                    if len(chunk) >= chunk_bytes // 8
                }
            yield pa.record_batch({"hash": np.array(hashes, np.uint64).view(np.int64)})

    counts = (
        texts.select("text")
        .mapInArrow(hash_chunks, "hash bigint")
        .groupBy("hash")
        .count()
    )
    return stage_as_parquet(counts.filter("count > 1").select("hash"), "shared-chunks")


def _build_bloom_filter(hashes: DataFrame, max_bytes: int) -> np.ndarray:
    words = np.zeros(max(min(hashes.count() // 2, max_bytes // 8), 1), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = (
        (F.shiftrightunsigned("hash", _WORD_SHIFT) % len(words))
        .cast("int")
        .alias("place")
    )
    nonzero_words = (
        hashes.groupBy(word_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("word"))
        .toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return words
