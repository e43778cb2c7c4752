"""Which sentiment words drive a term's rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termpulse.functions.rating import sigmoid_rating
from termpulse.operators.dims import Lexicon
from termpulse.operators.matching import keep_listed


def with_sentiment_words(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``words``: the tokens that the lexicon scores other than 0, or all tokens if it is too large to inline."""
    if lexicon.groups is None:
        return posts.withColumn("words", F.col("tokens"))
    return posts.withColumn("words", keep_listed(F.col("tokens"), [w for _, words in lexicon.groups for w in words]))


def rating_drivers(mentions: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per term and word: how many mentions use the word, the term's rating, and its rating without those mentions.

    ``mentions`` has ``term_id``, ``score`` and ``words``. They are aggregated
    once: a mention counts for each of its words and for the term as a whole
    (the row without a word). A word's share is then taken off the whole.
    """
    each = mentions.select("term_id", "score", F.explode(F.array_append("words", F.lit(None))).alias("word"))
    sums = each.groupBy("term_id", "word").agg(F.sum("score").alias("s"), F.count("*").alias("n"))
    term = Window.partitionBy("term_id")
    whole = {f"all_{c}": F.max(F.when(F.col("word").isNull(), F.col(c))).over(term) for c in ("s", "n")}
    scored = lexicon.broadcast_words().where("score != 0").select("word", F.col("score").alias("word_score"))
    without = F.when(F.col("n") < F.col("all_n"), sigmoid_rating(F.col("all_s") - F.col("s"), F.col("all_n") - F.col("n")))
    return sums.withColumns(whole).join(scored, "word").select(
        "term_id", "word", "word_score", F.col("n").alias("mentions"), sigmoid_rating("all_s", "all_n").alias("rating"), without.alias("rating_without")
    )
