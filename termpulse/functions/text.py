"""Text cleaning, tokenizing and sentence splitting as Spark column expressions.

Cleaning strips the longest leading and trailing runs of anything but the
ASCII letters a to z and leaves the interior alone. Text is not lower-cased
unless asked, so capitals at the edges are stripped too ("Kiwi is good"
becomes "iwi is good") and an all-capital post becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: ASCII space, tab, line feed, vertical tab,
# form feed and carriage return. A no-break space is not one of them.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
ASCII_SPACE_RUN = ASCII_SPACE_CLASS + "+"

# Leading or trailing run of anything but a to z.
EDGE_NON_LETTERS = "^[^a-z]+|[^a-z]+\\z"

# A sentence ends at '.', '!' or '?' directly followed by ASCII white space.
SENTENCE_BREAK = "(?<=[.!?])" + ASCII_SPACE_RUN


def clean_text(text: Column | str) -> Column:
    """Strip leading and trailing characters other than a-z; null stays null."""
    return F.regexp_replace(_col(text), EDGE_NON_LETTERS, "")


def fold_case(text: Column | str) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(_col(text))


def split_words(text: Column | str) -> Column:
    """Split on runs of ASCII white space, dropping empty pieces; order and repeats kept."""
    return F.array_remove(F.split(_col(text), ASCII_SPACE_RUN, -1), "")


def token_set(text: Column | str) -> Column:
    """Distinct tokens of a text, sorted by code point."""
    return F.sort_array(F.array_distinct(split_words(text)))


def split_sentences(text: Column | str) -> Column:
    """Ordered sentences of a text; the punctuation stays, the white space after it goes."""
    return F.array_remove(F.split(_col(text), SENTENCE_BREAK, -1), "")


def longest_sentence(sentences: Column | str) -> Column:
    """Struct (pos, sentence) of the longest sentence; the first wins a tie.

    Length is counted in code points. The array is reduced in place, so a
    post's sentences never leave its row.
    """
    ranked = F.transform(
        _col(sentences),
        lambda s, i: F.struct(F.length(s).alias("n"), (-i).alias("neg_pos"), i.alias("pos"), s.alias("sentence")),
    )
    best = F.array_max(ranked)
    return F.when(F.size(_col(sentences)) > 0, F.struct(best["pos"].alias("pos"), best["sentence"].alias("sentence")))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
