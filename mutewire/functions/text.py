"""Text expressions: block-list splitting and literal word masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator between blocked authors in a stored block list.
LIST_SEPARATOR = ";"
# What each occurrence of a banned word becomes.
MASK = "*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_block_list(value: Column | str) -> Column:
    """Splits a stored block list on ';' into its tokens.

    Trailing empty tokens are dropped and other empty tokens are kept; nothing
    is trimmed.  "" gives [""], ";;" gives [], "a;;b" gives [a, "", b].  A null
    list gives null.
    """
    value = _col(value)
    trimmed = F.regexp_replace(value, r";+\z", "")
    return (
        F.when(value.isNull(), F.lit(None).cast("array<string>"))
        .when(value == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, LIST_SEPARATOR, -1))
    )


def mask_text(text: Column | str, words: Column | str, mask: str = MASK) -> Column:
    """Replaces every occurrence of each word, in array order, with the mask.

    Each word applies to the result of the previous one; occurrences are found
    left to right without overlap and matching is literal and case-sensitive.
    A null word list leaves the text unchanged.
    """
    words = F.coalesce(_col(words), F.array().cast("array<string>"))
    return F.aggregate(words, _col(text), lambda acc, w: F.replace(acc, w, F.lit(mask)))


def find_words(text: Column | str, words: Column | str) -> Column:
    """The words of the array that occur in the text as literal substrings, in array order."""
    text = _col(text)
    return F.filter(F.coalesce(_col(words), F.array().cast("array<string>")), lambda w: F.contains(text, w))


def count_occurrences(text: Column | str, word: Column | str) -> Column:
    """Non-overlapping occurrences of a non-empty word, counted left to right."""
    text, word = _col(text), _col(word)
    removed = F.char_length(F.replace(text, word, F.lit("")))
    return F.floor((F.char_length(text) - removed) / F.char_length(word)).cast("bigint")
