"""Scoring posts with the lexicon.

A post's token set is looked up in the lexicon; unknown tokens score 0. By
default a post scores the sum of the **distinct score values** found: the
looked-up values form a set too, so two different words both scoring 3 add
3, not 6. ``mode="distinct_tokens"`` sums the scores of the distinct tokens
instead. Scores are not clamped.

When the lexicon is small enough (it is counted first) the words are inlined
as one hashed IN-set per score value and the score is computed within the
post's row: no explode, no join, no shuffle. A larger lexicon takes the
join-and-regroup path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termpulse.functions.sets import sql_ident, sql_in
from termpulse.operators.dims import Lexicon
from termpulse.operators.once import with_columns_once
from termpulse.schemas import ROW_KEY

MODES = ("distinct_scores", "distinct_tokens")


def score_expr(lexicon: Lexicon, tokens: str = "tokens", mode: str = "distinct_scores") -> Column:
    """The score of the token-set column ``tokens`` as one expression (needs ``lexicon.groups``).

    One hashed IN-set probe per token keeps the known words (usually a
    handful); only those are mapped to their values, by a CASE over the
    per-value IN-sets, and summed.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if lexicon.groups is None:
        raise ValueError("lexicon too large to inline; use score_posts")
    if not lexicon.groups:
        return F.lit(0).cast("bigint")
    all_words = [w for _, words in lexicon.groups for w in words]
    cases = " ".join(f"WHEN {sql_in('t', words)} THEN {int(v)}" for v, words in lexicon.groups)
    known = f"filter({sql_ident(tokens)}, t -> {sql_in('t', all_words)})"
    values = f"transform({known}, t -> CAST(CASE {cases} ELSE 0 END AS BIGINT))"
    if mode == "distinct_scores":
        values = f"array_distinct({values})"
    return F.expr(f"aggregate({values}, CAST(0 AS BIGINT), (acc, v) -> acc + v)")


def score_posts(posts: DataFrame, lexicon: Lexicon, mode: str = "distinct_scores", out: str = "score") -> DataFrame:
    """Add ``out`` (bigint) to posts carrying ``tokens``."""
    if lexicon.groups is not None:
        return with_columns_once(posts, **{out: score_expr(lexicon, "tokens", mode)})
    # Unbounded lexicon: look tokens up with a join, then regroup by post.
    tokens = posts.select(*ROW_KEY, F.explode("tokens").alias("word")).distinct()
    hits = tokens.join(lexicon.broadcast_words(), "word")
    agg = F.sum_distinct("score") if mode == "distinct_scores" else F.sum("score")
    per_row = hits.groupBy(*ROW_KEY).agg(agg.cast("bigint").alias(out))
    scored = posts.join(per_row, list(ROW_KEY), "left").withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint")))
    return scored.select(*posts.columns, out)


def token_scores(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per post row and distinct token, with the token's lexicon score (0 if unknown)."""
    cols = [c for c in posts.columns if c != "tokens"]
    e = posts.select(*cols, F.explode("tokens").alias("token"))
    words = lexicon.broadcast_words().select(F.col("word").alias("token"), F.col("score").alias("_s"))
    return e.join(words, "token", "left").select(
        *cols, "token", F.coalesce(F.col("_s"), F.lit(0)).cast("int").alias("score")
    )
