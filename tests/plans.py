"""Reading query plans in tests."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def explain_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()
