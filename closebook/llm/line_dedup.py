"""Remove boilerplate lines using an LSM-style index of line hashes. Uses only built-in Spark functions.

The corpus is indexed in batches, in descending doc_id order. Each batch runs a sort-merge anti join against the
existing segments (sorted runs) to find new lines, and assigns each new line to the largest doc_id that contains it.
It then appends a segment with those assignments and its document counts. When a level is full, its segments are
compacted into one segment at the next level.

A segment is a Parquet table bucketed and sorted by line hash, so joins shuffle only the incoming batch. Lines are
partially aggregated per task before the shuffle, so even a line found in a third of the corpus is not a hot key.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    left_join_null_safe,
    with_derived_columns,
)
from closebook.operators.relational import union_all
from closebook.session import (
    new_scratch_dir,
    stage_as_parquet,
    apply_performance_defaults,
)


@dataclass(frozen=True)
class IndexSegment:
    """One row per ``line_hash``, with its ``documents`` count and, if first seen in this segment, its ``keeper`` id."""

    level: int
    entries: DataFrame


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of segments, oldest first. Adding a batch returns a new index and modifies no existing file."""

    buckets: int
    runs_per_level: int = 3
    runs: tuple[IndexSegment, ...] = ()

    def __post_init__(self) -> None:
        if self.runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not in the index."""
        for segment in self.runs:
            lines = lines.join(
                segment.entries.select("line_hash").hint("merge"),
                "line_hash",
                "left_anti",
            )
        return lines

    def add(self, lines: DataFrame) -> LineIndex:
        """Return a new index that includes a batch from :func:`hash_lines`. A doc_id must not span batches."""
        by_line = lines.select("line_hash", "doc_id").distinct().groupBy("line_hash")
        new_lines = self.unseen(by_line.agg(F.max("doc_id").alias("keeper")))
        doc_counts = by_line.agg(F.count("*").alias("documents"))
        segments = [
            *self.runs,
            self._write(
                0, doc_counts.join(new_lines.hint("merge"), "line_hash", "left")
            ),
        ]
        while (
            len(
                same_level := [
                    segment
                    for segment in segments
                    if segment.level == segments[-1].level
                ]
            )
            == self.runs_per_level
        ):
            segments[-len(same_level) :] = [
                self._write(same_level[0].level + 1, _merge_segments(same_level))
            ]
        return replace(self, runs=tuple(segments))

    def totals(self) -> DataFrame:
        """Return each line's total ``documents`` count and its ``keeper`` from the first batch that contained it."""
        return _merge_segments(self.runs)

    def _write(self, level: int, entries: DataFrame) -> IndexSegment:
        entries = entries.repartition(self.buckets, "line_hash")
        spark = entries.sparkSession
        table_name = f"closebook_line_run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(
            table_name, format="parquet", path=new_scratch_dir(spark, "line-run")
        )
        segment = IndexSegment(level, spark.table(table_name))
        # Bucketing requires a catalog table. Dropping it is safe: the DataFrame retains the bucket spec, and an
        # external table's files are not deleted.
        spark.sql(f"DROP TABLE {table_name}")
        return segment


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``line_hash`` and ``position`` of each line with at least ``min_chars`` code points once normalized.

    Lines are normalized by trimming ASCII whitespace and lowercasing ASCII letters.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    exploded = texts.select(
        "doc_id", "text_hash", F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    return trimmed.withColumn(
        "line_hash", F.unhex(F.md5(ascii_lower(F.col("line"))))
    ).drop("line")


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    batches: int = 4,
    runs_per_level: int = 3,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the one with the largest doc_id.

    Lines are normalized and filtered as in :func:`hash_lines`. Every row is returned, with ``text`` updated and with
    ``n_lines`` (the count before removal) and ``dropped_lines`` (zero-based positions) added.

    Null or empty text counts as one empty line and is unchanged; text that loses every line becomes empty. Rows that
    share a doc_id form one document: they are counted once and keep or drop a line together. Rows with a null doc_id
    also form one document, which ranks lowest. Empty input returns an empty result. Texts and lines are never
    truncated, and existing ``n_lines`` or ``dropped_lines`` columns are overwritten.
    """
    spark = docs.sparkSession
    apply_performance_defaults(spark)
    lines = stage_as_parquet(hash_lines(docs, min_chars), "line-hashes")
    index = LineIndex(
        int(spark.conf.get("spark.sql.shuffle.partitions")), runs_per_level
    )
    for batch in _split_batches_newest_first(lines, batches):
        index = index.add(batch)
    common_lines = stage_as_parquet(
        index.totals().filter(F.col("documents") >= min_documents).drop("documents"),
        "common-lines",
    )
    duplicates = lines.join(common_lines, "line_hash").filter("NOT doc_id <=> keeper")
    by_text = duplicates.groupBy(F.struct("doc_id", "text_hash").alias("text_key"))
    dropped_positions = by_text.agg(
        F.sort_array(F.collect_set("position")).alias("dropped_lines")
    )
    joined = left_join_null_safe(
        docs,
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")),
        dropped_positions,
        "text_key",
    )
    return with_derived_columns(joined, _split_lines(), _deduplicated_text_columns)


def _merge_segments(segments: Iterable[IndexSegment]) -> DataFrame:
    """Merge the segments' entries bucket by bucket, without a shuffle."""
    # The filter removes no rows but forces a row-based union. Spark 4.1 incorrectly treats a columnar union of bucketed
    # tables as bucketed, which would leave a line's entries from different segments unmerged.
    entries = union_all(segment.entries.filter("documents > 0") for segment in segments)
    return entries.groupBy("line_hash").agg(
        F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _deduplicated_text_columns(lines: Column) -> dict[str, Column]:
    dropped_positions = F.col("dropped_lines")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    deduplicated_text = F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return {
        "text": F.when(dropped_positions.isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": F.size(lines).cast("bigint"),
        "dropped_lines": F.coalesce(dropped_positions, F.array().cast("array<int>")),
    }


def _split_batches_newest_first(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split lines into descending doc_id ranges of similar size. The exact boundaries do not affect the result."""
    boundaries = (
        lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
        if batches > 1
        else []
    )
    range_key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    for upper, lower in pairwise(
        sorted({float("-inf"), *boundaries, float("inf")}, reverse=True)
    ):
        yield lines.filter((range_key >= lower) & (range_key < upper))
