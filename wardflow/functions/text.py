"""Match, measure and normalize manually entered text. Only U+0020 counts as a space."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    rlike,
    rtrim,
    substring,
    trim,
    try_validate_utf8,
    when,
)

_MAX_UTF8_BYTES = 4


def matches_word(value: Column | str, *words: str) -> Column:
    """Return whether the value is in ``words``, ignoring case and trailing spaces; false if null."""
    pattern = rf"(?i)\A(?:{'|'.join(map(re.escape, words))}) *\z"
    return isnotnull(value) & rlike(value, lit(pattern))


def normalize_category(
    value: Column | str, categories: tuple[str, ...], otherwise: str | None
) -> Column:
    """Return the matching category in lowercase, or ``otherwise`` for null or unmatched values."""
    matches = [
        when(matches_word(value, category), category.lower()) for category in categories
    ]
    return coalesce(*matches, lit(otherwise))


def normalize_name(value: Column | str) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return nullif(lower(trim(value)), lit(""))


def trimmed_length(value: Column) -> Column:
    """Return the character length of a value cast to string, excluding trailing spaces."""
    return length(rtrim(value.cast("string")))


def truncate_utf8(text: Column, max_bytes: int) -> Column:
    """Encode text as UTF-8 and truncate it to at most ``max_bytes`` on a character boundary."""
    encoded = text.cast("binary")
    sizes = range(max_bytes, max_bytes - _MAX_UTF8_BYTES, -1)
    prefixes = [
        try_validate_utf8(substring(encoded, 1, size).cast("string")) for size in sizes
    ]
    return coalesce(*prefixes).cast("binary")
