"""Text splitting helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern: runs of characters that are neither Unicode White_Space nor the
# information separators U+001C..U+001F (the characters Python's str.split() splits on).
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def tokens(text: str | Column) -> Column:
    """Whitespace tokens of a text, in order; never empty strings."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def split_literal(text: str | Column, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty pieces."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, re.escape(sep), -1)
