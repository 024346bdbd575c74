"""Detect consecutively repeated word sequences, which are common in generated text and faulty scraper output."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.batches import slice_texts_by_size
from closebook.llm.frames import map_text_batches, with_derived_columns
from closebook.llm.synchronising import find_maximal_runs
from closebook.llm.words import tokenize_texts

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Keep slices small: the longest text sets the number of search scales for its slice, and small slices fit in CPU cache.
_SLICE_BYTES = 1 << 19


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add each text's periodic ``runs``, sorted by start and period, and a ``collapsed`` text with repeats removed.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a periodic span that cannot be
    extended in either direction and covers at least ``min_length`` words and at least twice its smallest ``period``.
    Runs may overlap or nest, and all are reported regardless of period. ``collapsed`` drops every word that falls after
    the first period of any run and joins the remaining words with single spaces.

    Rows are processed independently without a shuffle, so duplicate rows and null ids need no special handling, and
    empty input returns an empty result. Null or blank text has no runs and collapses to the empty string. Texts are
    never truncated; n words take O(n log n) time and O(n) memory. Existing ``runs`` or ``collapsed`` columns are
    overwritten.
    """

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _find_runs_in_batch(chunk, min_length)
                for chunk in slice_texts_by_size(texts, _SLICE_BYTES)
            )

    result_col = map_text_batches(docs.sparkSession, search_batches, _RESULT_SCHEMA)
    return with_derived_columns(
        docs,
        result_col,
        lambda result: {name: result[name] for name in ("runs", "collapsed")},
    )


def _find_runs_in_batch(texts: pa.Array, min_length: int) -> pa.StructArray:
    tokens = tokenize_texts(texts)
    # End each text with a unique sentinel so that runs cannot cross text boundaries.
    symbols = tokens.ids.copy()
    symbols[tokens.ends] = -1 - np.arange(len(texts))
    runs = find_maximal_runs(symbols, int((tokens.ends - tokens.starts).max()) // 2)
    runs = runs.at(runs.length >= min_length)

    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(symbols))
        for bounds in (runs.start + runs.period, runs.stop)
    )
    kept_positions = np.flatnonzero(
        (np.cumsum(start_counts - stop_counts) == 0) & (symbols >= 0)
    )
    word_offsets = runs.start - tokens.starts[np.searchsorted(tokens.ends, runs.start)]
    run_structs = pa.StructArray.from_arrays(
        [word_offsets, runs.length, runs.period], ["start", "length", "period"]
    )
    columns = {
        "runs": tokens.by_text(runs.start, run_structs),
        "collapsed": pc.binary_join(tokens.grouped(kept_positions), " "),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
