"""Jobs that watch over result feeds and explain their ratings, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse import config
from termpulse.functions.rating import instant_micros
from termpulse.operators import drivers, feed_checks, reigns
from termpulse.plans import jobs, pipeline
from termpulse.session import new_run_dir
from termpulse.sources.feeds import read_feed
from termpulse.sources.tables import table_path


def leader_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which term led each feed's leaderboard, from when until when."""
    return reigns.leader_reigns(jobs.results(spark, data_dir))


def feed_gap_report(
    spark: SparkSession, data_dir: str, window_s: int = config.WINDOW_LENGTH_S, as_of: dt.datetime | None = None
) -> DataFrame:
    """Stretches in which a feed stayed silent although posts mentioned its terms: a stalled rating job.

    A mention counts if no record followed within the window after it was
    received. ``as_of`` defaults to the latest arrival of a post.
    """
    as_of_us = instant_micros(as_of)
    if as_of_us is None:
        as_of_us = jobs.posts(spark, data_dir).agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    gaps = feed_checks.quiet_stretches(jobs.feed_table(spark, data_dir), window_s, as_of_us)
    terms = jobs.results(spark, data_dir).select("feed", F.col("name").alias("term_id")).distinct()
    return feed_checks.unreported_mentions(gaps, jobs.match_terms(spark, data_dir), terms)


def compact_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feeds anew with only the records that their leaderboards still need.

    The result is the table ``feed_results`` of the folder ``out_dir``, which all feed jobs read as they read
    the original.
    """
    path = table_path(out_dir or new_run_dir(spark, "compact-feed"), "feed_results")
    feed_checks.needed_records(jobs.feed_table(spark, data_dir)).write.parquet(path)
    return read_feed(spark, path)


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, how many results agree with ratings recomputed from the stored posts."""
    expected = jobs.sliding_ratings(spark, data_dir)
    return feed_checks.audit(jobs.feed_table(spark, data_dir), expected, config.WINDOW_SLIDE_S)


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment words in each term's posts, with the rating it would have without the posts that use them."""
    d = jobs.dims(spark, data_dir)
    extend = lambda scored: drivers.with_sentiment_words(scored, d.lexicon)
    return drivers.rating_drivers(pipeline.full_mentions(jobs.posts(spark, data_dir), d, extend=extend), d.lexicon)
