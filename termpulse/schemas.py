"""Explicit schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweet_of", T.LongType()),
    ]
)

# A raw text file as a table: one row per line, numbered from 1.
LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TERMS = T.StructType(
    [
        T.StructField("term_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("synonyms", T.ArrayType(T.StringType())),
        T.StructField("image_url", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]
)

QUARANTINE_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One element of a feed payload, as the dashboard reads it. The key
# "occurence" keeps the wire format's spelling.
RESULT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("displayName", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("occurence", T.LongType()),
        T.StructField("image", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("occurence", T.LongType()),
        T.StructField("image", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
    ]
)

LABELED_SENTENCES = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)

# Post rows that are equal in these columns are copies of each other.
ROW_KEY = ("post_id", "received_at")
