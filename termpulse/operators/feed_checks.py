"""Keeping result feeds healthy: gaps, compaction and an audit against recomputed ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termpulse.functions.rating import utc_day
from termpulse.sources.feeds import decode_records

US = 1_000_000
# Mentions are counted by stretches of this many microseconds, of which only a gap's first and last are looked into.
CELL_US = 600 * US


def quiet_stretches(records: DataFrame, window_s: int, as_of_us: int) -> DataFrame:
    """``feed, start, end, last``: after a mention received from ``start`` to ``last``, no record came within the window.

    Instants are in epoch microseconds. ``end`` is null if the feed is silent to this day.
    """
    times = records.select("feed", F.unix_micros("emitted_at").alias("start")).distinct()
    gaps = times.withColumn("end", F.lead("start").over(Window.partitionBy("feed").orderBy("start")))
    last = F.least(F.col("end") - 1, F.lit(as_of_us)) - window_s * US  # least() skips nulls
    return gaps.withColumn("last", last).where("last >= start")


def unreported_mentions(gaps: DataFrame, matches: DataFrame, feed_terms: DataFrame) -> DataFrame:
    """``feed, gap_start, gap_end, mentions`` for the gaps with mentions of the feed's terms.

    ``matches`` has a row per mention (``term_id``, ``received_at``). They are counted once, both
    by cell and by instant. Cells inside a gap join by their counts, so a long gap meets few rows.
    """
    cell = lambda us: F.floor(us / F.lit(CELL_US))
    arrived = matches.select("term_id", F.unix_micros("received_at").alias("_at"))
    arrived = arrived.select("term_id", cell(F.col("_at")).alias("cell"), F.explode(F.array("_at", F.lit(None))).alias("at"))
    counts = arrived.groupBy("term_id", "cell", "at").agg(F.count("*").alias("n")).withColumn("by_instant", F.col("at").isNotNull())

    first, final = cell(F.col("start")), cell(F.col("last"))
    cells = gaps.select("*", F.explode(F.sequence(first, final)).alias("cell"))
    cells = cells.withColumn("by_instant", (F.col("cell") == first) | (F.col("cell") == final))
    met = cells.join(counts, ["cell", "by_instant"]).where("at IS NULL OR at BETWEEN start AND last")
    known = met.join(feed_terms, ["feed", "term_id"], "left_semi")
    return known.groupBy("feed", "start", "end").agg(F.sum("n").alias("mentions")).select(
        "feed", F.timestamp_micros("start").alias("gap_start"), F.timestamp_micros("end").alias("gap_end"), "mentions"
    )


def needed_records(records: DataFrame) -> DataFrame:
    """The records that hold one of the two latest results of some name, each once.

    The latest result gives a name's rating, the one before it the change; nothing else is ever read again.
    """
    results, _ = decode_records(records)
    recent = F.row_number().over(Window.partitionBy("feed", "name").orderBy(F.desc("seq"), F.desc("pos")))
    needed = results.withColumn("_recent", recent).where("_recent <= 2").select("feed", "seq").distinct()
    return records.dropDuplicates(["feed", "seq"]).join(needed, ["feed", "seq"], "left_semi")


def audit(records: DataFrame, expected: DataFrame, slide_s: int, tolerance: float = 1e-6) -> DataFrame:
    """Per feed and UTC day: results that ``expected`` confirms, contradicts or does not have, and those missing.

    ``expected`` has ``window_end``, ``term_id``, ``mentions`` and ``rating``. A result belongs to the
    window that ended last when it was written; of several for one window and name, the last one counts.
    """
    end = F.timestamp_micros(F.floor(F.unix_micros("emitted_at") / F.lit(slide_s * US)) * F.lit(slide_s * US))
    latest = F.max_by(F.struct("sentiment", "occurence"), F.struct("seq", "pos")).alias("r")
    found = decode_records(records)[0].groupBy("feed", end.alias("window_end"), F.col("name").alias("term_id")).agg(latest)
    pairs = found.join(expected.select("window_end", "term_id", "mentions", "rating"), ["window_end", "term_id"], "left")
    right = F.coalesce((F.col("r.occurence") == F.col("mentions")) & (F.abs(F.col("r.sentiment") - F.col("rating")) <= tolerance), F.lit(False))
    paired = F.col("mentions").isNotNull()
    by_day = pairs.groupBy("feed", utc_day("window_end").alias("day")).agg(
        F.count_if(paired & right).alias("confirmed"), F.count_if(paired & ~right).alias("wrong"), F.count_if(~paired).alias("unfounded")
    )
    # One row per day and one per feed: every feed is held against every day on which something is expected.
    days = expected.groupBy(utc_day("window_end").alias("day")).agg(F.count("*").alias("n"))
    every = F.explode(F.col("days"))
    feeds = records.select("feed").distinct().join(days.agg(F.collect_list(F.struct("day", "n")).alias("days")))
    due = feeds.select("feed", every.alias("d")).select("feed", "d.day", "d.n")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    full = by_day.join(due, ["feed", "day"], "full_outer")
    counts = [zero(c).alias(c) for c in ("confirmed", "wrong", "unfounded")]
    return full.select("feed", "day", *counts, (zero("n") - zero("confirmed") - zero("wrong")).alias("missing"))
