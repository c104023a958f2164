"""Column expressions for trimming, matching and splitting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Characters treated as whitespace. Spark's built-in `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
MIN_PHONE_DIGITS = 8


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return whether the string contains a non-whitespace character. The result is never null."""
    return text.isNotNull() & (trim_whitespace(text) != "")


def normalize_key(text: Column) -> Column:
    """Lowercase and trim a string for use as a match key. Null becomes ''."""
    return trim_whitespace(lower(coalesce(text, lit(""))))


def blank_to_default(text: Column, default: str) -> Column:
    """Replace null or blank strings with the default. Other values are returned untrimmed."""
    return when(has_text(text), text).otherwise(default)


def first_non_empty(*texts: Column) -> Column:
    """Return the first value that is neither null nor '', falling back to the last value unchanged."""
    return coalesce(*(when(text != "", text) for text in texts[:-1]), texts[-1])


def split_tags(text: Column, separator: str = ",") -> Column:
    """Split a string into trimmed, non-empty tags, preserving order and duplicates. Null becomes [].

    Uses a single regex because, unlike higher-order array functions, it keeps the projection in whole-stage codegen.
    """
    escaped_separator = f"\\x{{{ord(separator):x}}}"
    tag_char = f"[^{escaped_separator}{WHITE_SPACE}]"
    return regexp_extract_all(
        coalesce(text, lit("")),
        lit(f"{tag_char}(?:[^{escaped_separator}]*{tag_char})?"),
        0,
    )


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to its digits. Placeholders (too short or all zeros) become null."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(digits.rlike(f"^(?!0*$)[0-9]{{{MIN_PHONE_DIGITS}}}"), digits)
