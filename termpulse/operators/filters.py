"""Row filters and the cleaning step that every rating path shares."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse import config
from termpulse.functions.sets import sql_in
from termpulse.functions.text import clean_text, fold_case
from termpulse.operators.once import with_columns_once

# Characters of a keyword's beginning that a text is first searched for.
BEGINNING = 4


def filter_language(posts: DataFrame, lang: str | None = "en") -> DataFrame:
    """Keep posts whose ``lang`` equals ``lang`` exactly; None keeps every post."""
    if lang is None:
        return posts
    return posts.where(F.col("lang") == F.lit(lang))


def cleaned(posts: DataFrame, case_fold: bool = False, out: str = "cleaned") -> DataFrame:
    """Add the cleaned text. With ``case_fold`` the text is lower-cased first."""
    text = fold_case("text") if case_fold else F.col("text")
    return with_columns_once(posts, **{out: clean_text(text)})


def drop_empty(posts: DataFrame, lang: str | None = "en", case_fold: bool = False) -> DataFrame:
    """Posts of the language whose cleaned text is not empty, with ``cleaned`` added."""
    c = cleaned(filter_language(posts, lang), case_fold)
    return c.where(F.length("cleaned") > 0)


def keyword_filter(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keep posts whose lower-cased text contains some ``keyword`` as a substring.

    A source-side prefilter: a post that can match a synonym contains it
    (lower-cased) as a substring, so this never drops a post that matching
    keeps. Keywords must already be lower-cased. Most texts with a keyword have
    it as a word of its own, found by a hashed lookup of their words. In the
    others, the characters from each position on are looked up among the
    keywords' beginnings and, after a hit, among the keywords. Too many
    keywords for a plan are joined instead.
    """
    keywords = keywords.where(F.length("keyword") > 0).distinct()
    words = [r["keyword"] for r in keywords.limit(config.MAX_INLINE_WORDS + 1).collect()]
    if len(words) <= config.MAX_INLINE_WORDS:
        if not words:
            return posts.where(F.lit(False))
        as_word = F.expr(f"exists(split(lower(text), '[^a-z]+'), w -> {sql_in('w', words)})")
        begins = f"({_begins_with({w[:BEGINNING] for w in words})}) AND ({_begins_with(words)})"
        anywhere = F.expr(f"exists({_stretches(1, max(map(len, words)))}, s -> {begins})")
        return posts.where(as_word | anywhere)
    lengths = [r["n"] for r in keywords.select(F.length("keyword").alias("n")).distinct().collect()]
    parts = F.array_distinct(F.flatten(F.array(*[F.expr(_stretches(n, n)) for n in lengths])))
    found = posts.select("text", F.explode(parts).alias("keyword")).join(keywords, "keyword", "left_semi")
    return posts.join(found.select("text").distinct(), "text", "left_semi").select(*posts.columns)


def _stretches(least: int, most: int) -> str:
    """SQL for what follows each position of the lower-cased text, from ``least`` up to ``most`` characters."""
    return f"regexp_extract_all(lower(text), '(?s)(?=(.{{{least},{most}}})).', 1)"


def _begins_with(words: Iterable[str]) -> str:
    """SQL for whether ``s`` begins with one of the words."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    return " OR ".join(sql_in(f"substring(s, 1, {n})", same) for n, same in sorted(by_length.items()))
