"""Strict JSON parsing into variant columns.

Spark's parser stops after the first value, so it would accept two concatenated pages and silently drop the second.
Each document is therefore parsed as the first element of an array whose second element is an end marker. The marker
appears at the expected position only if the text was exactly one JSON value.

Strings and numbers may be of any length. A document that exceeds Spark's limits is treated as invalid: over 128 MB once
parsed, nested over 1,000 levels deep, or with a key of over 50,000 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END_MARKER = "closebook:end-of-document"
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}


def with_parsed_json(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` into a ``document`` variant column, which is null for invalid JSON.

    Duplicate object keys are allowed, and the last value is kept. Spark only supports this through a session config,
    which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.from_json(
        F.expr(f"""concat('[', {column}, ',"{_END_MARKER}"]')"""),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        f"size(document) = 2 AND try_cast(get(document, 1) AS STRING) = '{_END_MARKER}'"
    )
    return df.withColumn("document", parsed).withColumn(
        "document", F.expr(f"IF({is_valid}, document[0], NULL)")
    )


def get_json_value(data_type: str, key: str | None = None) -> Column:
    """Extract ``document``, or its top-level ``key``, as the SQL type ``data_type``; null if missing or not castable."""
    return F.try_variant_get(
        "document", "$" if key is None else f'$["{key}"]', data_type
    )


def pushdown_barrier(*columns: Column) -> Column:
    """Project named columns through a generator to block predicate pushdown on them.

    A pushed-down filter would repeat the entire parse for each column that it references.
    """
    return F.inline(F.array(F.struct(*columns)))
