"""Unicode-aware text normalization and tokenization that runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are delimited by Unicode whitespace; punctuation stays attached.
_TOKEN_PATTERN = r"(?U)\S+"
_LONG_TOKEN_PATTERN = r"(?U)\S{2,}"
# A word is a sequence of two or more letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def concat_lowercase(*cols: Column) -> Column:
    """Concatenate columns with spaces and lowercase the result, treating nulls as empty strings."""
    return F.lower(F.concat_ws(" ", *(F.coalesce(col, F.lit("")) for col in cols)))


def strip_accents(text: Column) -> Column:
    """Normalize to Unicode NFD and remove nonspacing marks. Nulls become empty strings.

    Spark SQL has no built-in normalizer, so non-ASCII text is handled by Spark's bundled ICU library.
    """
    text = F.coalesce(text, F.lit(""))
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, text).otherwise(
        F.regexp_replace(decomposed, r"\p{Mn}+", "")
    )


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return F.coalesce(text.rlike(_TOKEN_PATTERN), F.lit(False))


def text_length(text: Column) -> Column:
    """Return the character count, or 0 for null."""
    return F.coalesce(F.char_length(text), F.lit(0))


def tokens(text: Column) -> Column:
    """Extract whitespace-delimited tokens in order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    """Extract words in order, including stop words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_in_word_list(word: Column, word_list: Collection[str]) -> Column:
    """Return whether the word is in `word_list`."""
    return word.isin(sorted(word_list))


def terms(text: Column, stop_words: Collection[str]) -> Column:
    """Extract words and remove stop words, preserving order and duplicates."""
    return F.filter(words(text), lambda word: ~is_in_word_list(word, stop_words))


def content_token_count(text: Column, stop_words: Collection[str]) -> Column:
    """Count tokens longer than one character, excluding stop words and including duplicates."""
    candidates = F.regexp_extract_all(text, F.lit(_LONG_TOKEN_PATTERN), 0)
    return F.size(
        F.filter(candidates, lambda token: ~is_in_word_list(token, stop_words))
    )
