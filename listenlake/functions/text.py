"""Search term extraction: lowercasing, stop word removal and stemming, applied to both texts and queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    forall,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
)

# Stop words to exclude, and suffixes to strip when stemming (longest match first).
STOP_WORDS = (
    "a",
    "an",
    "and",
    "for",
    "in",
    "is",
    "it",
    "of",
    "on",
    "the",
    "this",
    "to",
    "with",
)
STEM_SUFFIXES = ("ing", "ed", "es", "e", "s")
_MIN_STEM_LENGTH = 3


def extract_search_terms(text: Column) -> Column:
    """Return the text's distinct terms, sorted by code point. A word is a sequence of Unicode letters and digits."""
    words = split(lower(regexp_replace(text, r"[^\p{L}\p{Nd} ]+", " ")), " ")
    content_words = array_except(words, lit(["", *STOP_WORDS]))
    stem_pattern = f"^(.{{{_MIN_STEM_LENGTH},}}?)(?:{'|'.join(STEM_SUFFIXES)})$"
    return sort_array(
        array_distinct(
            transform(
                content_words, lambda word: regexp_replace(word, stem_pattern, "$1")
            )
        )
    )


def has_terms(text: Column, query: str) -> Column:
    """Check whether the text contains every query term.

    Each term is a word prefix, so a substring prefilter rejects most texts before tokenization.
    Terms with a Greek sigma bypass the prefilter, because its lowercase form depends on what follows it.
    """
    query_terms = extract_search_terms(lit(query))
    may_match = forall(
        query_terms, lambda term: lower(text).contains(term) | term.rlike("[σς]")
    )
    return may_match & (
        array_size(array_except(query_terms, extract_search_terms(text))) == 0
    )
