"""String column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim() removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_UNSAFE_PATH_CHARS_PATTERN = "[^A-Za-z0-9_-]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def slugify(text: Column | str) -> Column:
    """Sanitize a value for a directory name: strip it and replace each character outside ``A-Za-z0-9_-`` with ``_``."""
    return F.regexp_replace(strip(text), _UNSAFE_PATH_CHARS_PATTERN, "_")


def slugify_value(text: str) -> str:
    """Apply the rules of :func:`slugify` to a Python string."""
    return re.sub(_UNSAFE_PATH_CHARS_PATTERN, "_", text.strip(WHITE_SPACE))
