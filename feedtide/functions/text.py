"""Title cleaning, normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
)

# Shorter titles are mostly navigation labels, which cause false matches.
MIN_WORDS = 4

# Unicode whitespace (the highest code point is U+3000) and the separators U+001C to U+001F.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_WORD = r"[\p{L}\p{N}]+"


def clean_title(text: Column) -> Column:
    """Trim leading and trailing whitespace, then replace each line feed with a space."""
    return replace(btrim(text, lit(_WHITESPACE)), lit("\n"), lit(" "))


def normalize_title(title: Column | str) -> Column:
    """Return a title's alphanumeric tokens, lowercased and joined by single spaces.

    Titles that differ only in case, spacing or punctuation normalize to the same string.
    """
    return lower(array_join(regexp_extract_all(title, lit(_WORD), 0), " "))


def words(title: Column | str) -> Column:
    """Tokenize a title into normalized words, preserving order and duplicates."""
    return array_remove(split(normalize_title(title), " "), "")


def is_headline(normalized_title: Column | str) -> Column:
    """Check whether a normalized title has enough words to identify a headline."""
    return size(split(normalized_title, " ", MIN_WORDS)) == MIN_WORDS
