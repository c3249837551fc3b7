"""Tokenization of free text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all, translate


def words(text: Column | str) -> Column:
    """Return the distinct ASCII alphanumeric tokens in `text`, in lowercase.

    Only ASCII letters are lowercased, because `lower` maps a few non-ASCII characters to ASCII letters.
    """
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return array_distinct(regexp_extract_all(lowercased, lit("[a-z0-9]+"), 0))
