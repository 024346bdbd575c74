"""Column expressions and joins shared by the corpus operators.

Operators that add columns overwrite input columns of the same name and pass all other columns through unchanged,
regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sanitized_text() -> Column:
    """Return ``text`` sanitized for Python tasks: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a row key that works even when ``doc_id`` is null or duplicated. Only exact duplicate rows share a key.

    The key is a string because a join on a struct would not reuse the partitioning of an aggregation on it.
    """
    other_cols = (_quoted_col(name) for name in docs.columns if name != "text")
    return F.concat_ws(
        ":",
        F.hex(F.xxhash64("text", F.to_json(F.struct(*other_cols)))),
        F.col("doc_id").cast("string"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for name in map("_spare{}".format, count()) if name not in existing_names
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def left_join_null_safe(
    df: DataFrame, key: Column, lookup_df: DataFrame, on: str
) -> DataFrame:
    """Left join ``lookup_df`` where its ``on`` column equals ``key``, adding its other columns (null if unmatched).

    Null keys match each other. This also gives each side its own shuffle, so adaptive execution can split a skewed key.
    """
    key_col = unused_column_name(df)
    keyed_df = df.withColumn(key_col, key)
    lookup_col = unused_column_name(keyed_df)
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(lookup_col)),
        F.col(key_col).eqNullSafe(F.col(lookup_col)[on]),
        "left",
    )
    return joined_df.withColumns(
        {name: F.col(lookup_col)[name] for name in lookup_df.columns if name != on}
    ).drop(key_col, lookup_col)


def transform_selected_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may filter rows and modify ``columns``.

    It cannot overwrite the other columns, and any columns it adds are dropped.
    """
    passthrough_col = unused_column_name(df)
    passthrough_struct = F.struct(
        *(_quoted_col(name) for name in df.columns if name not in columns)
    ).alias(passthrough_col)
    transformed_df = transform(df.select(*columns, passthrough_struct))
    return transformed_df.select(
        *(
            name if name in columns else F.col(passthrough_col)[name].alias(name)
            for name in df.columns
        )
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python tasks to about 2 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(2 << 20))


def map_text_batches(
    spark: SparkSession,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each partition's batches of texts. Only the text column leaves the JVM."""
    limit_arrow_batches(spark)
    return F.arrow_udf(func, result_type)(sanitized_text())


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
