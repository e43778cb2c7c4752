"""Matching posts to catalogue terms.

A term matches a post once when any of its lower-cased synonyms equals one of
the post's tokens. Tokens are not lower-cased (unless the post was case
folded), so "Kiwi" never matches, and punctuation stays on a token, so
"kiwi," and "#kiwi" do not equal "kiwi".

The plan never regroups posts. Each post keeps only the tokens that equal
some synonym (a hashed IN-set, inlined when the catalogue is small); those
few candidates are exploded and joined to the broadcast synonym table; and of
the rows a term gets from several of its synonyms, only the one whose token is
the smallest candidate of that term is kept. The output is one row per post
row and term, built in a single pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termpulse.functions.text import split_words
from termpulse.functions.sets import sql_in
from termpulse.operators.dims import Catalogue
from termpulse.operators.once import with_columns_once


def candidates(catalogue: Catalogue, tokens: Column, phrases: bool = False, words: Column | None = None) -> Column:
    """The post's tokens (or, with ``phrases``, its n-grams) that equal some synonym."""
    grams = tokens if not phrases else ngrams(words, catalogue.max_words)
    inline = catalogue.phrase_set if phrases else catalogue.synonym_set
    if inline is None:
        return grams
    if not inline:
        return F.array().cast("array<string>")
    return keep_listed(grams, inline)


def keep_listed(values: Column, keep: list[str]) -> Column:
    """Elements of the array column ``values`` that are in ``keep`` (a hashed IN-set)."""
    return F.call_function("filter", values, F.expr(f"t -> {sql_in('t', keep)}"))


def ngrams(words: Column, max_n: int) -> Column:
    """Distinct runs of 1..max_n consecutive words, each joined by one space."""
    max_n = max(1, max_n)
    parts = []
    for n in range(1, max_n + 1):
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        parts.append(
            F.when(F.size(words) >= n, F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))).otherwise(
                F.array().cast("array<string>")
            )
        )
    return F.array_distinct(F.flatten(F.array(*parts)))


def with_candidates(posts: DataFrame, catalogue: Catalogue, phrases: bool = False) -> DataFrame:
    """Add ``_cand``: the post's tokens (or n-grams) that equal some synonym."""
    if not phrases:
        return with_columns_once(posts, _cand=candidates(catalogue, F.col("tokens")))
    x = with_columns_once(posts, _words=split_words("cleaned"))
    return with_columns_once(x, _cand=candidates(catalogue, F.col("tokens"), True, F.col("_words"))).drop("_words")


def matching_rows(posts: DataFrame) -> DataFrame:
    """Posts (with ``_cand``) that mention at least one term: a semi join without a join."""
    return posts.where(F.size("_cand") > 0)


def explode_terms(posts: DataFrame, catalogue: Catalogue, phrases: bool = False) -> DataFrame:
    """One row per post row and matched term, from posts carrying ``_cand``.

    Keeps every input column and adds ``term_id``.
    """
    cols = [c for c in posts.columns if c != "_cand"]
    e = posts.select(*cols, "_cand", F.explode("_cand").alias("_tok"))
    syn = catalogue.match_table(phrases).select(
        F.col("synonym").alias("_syn"), "term_id", F.col("term_synonyms").alias("_term_syns")
    )
    j = e.join(syn, e["_tok"] == syn["_syn"])
    first = F.array_min(F.array_intersect("_cand", "_term_syns"))
    return j.where(F.col("_tok") == first).select(*cols, "term_id")
