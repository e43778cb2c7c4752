"""Folding result feeds into leaderboards.

Each feed is independent. For every name a feed has ever reported, the
latest result (greatest (seq, pos)) gives the rating and count; its change is
measured against the name's previous result in (seq, pos) order, however long
ago; silent names keep their last values for ever.

The fold is kept as a small state table: per feed and name, the latest two
results. Merging a batch of results into it takes the top two of the union,
which is associative, commutative and idempotent, so the final state does not
depend on batch sizes, arrival order or replays. Batch jobs fold the whole
feed in one merge; the streaming leaderboard merges each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termpulse.functions.rating import rating_band, round_half_away

STATE_COLUMNS = [
    "feed",
    "term_id",
    "display_name",
    "image_url",
    "rating",
    "mentions",
    "last_seq",
    "last_pos",
    "last_update",
    "prev_seq",
    "prev_pos",
    "prev_rating",
]

_ENTRY = ["feed", "term_id", "seq", "pos", "rating", "mentions", "display_name", "image_url", "emitted_at"]


def _entries_from_results(results: DataFrame) -> DataFrame:
    return results.select(
        "feed",
        F.col("name").alias("term_id"),
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("sentiment").alias("rating"),
        F.col("occurence").alias("mentions"),
        "display_name",
        F.col("image").alias("image_url"),
        "emitted_at",
    )


def _entries_from_state(state: DataFrame) -> DataFrame:
    latest = state.select(
        "feed",
        "term_id",
        F.col("last_seq").alias("seq"),
        F.col("last_pos").alias("pos"),
        "rating",
        "mentions",
        "display_name",
        "image_url",
        F.col("last_update").alias("emitted_at"),
    )
    prev = state.where(F.col("prev_seq").isNotNull()).select(
        "feed",
        "term_id",
        F.col("prev_seq").alias("seq"),
        F.col("prev_pos").alias("pos"),
        F.col("prev_rating").alias("rating"),
        F.lit(None).cast("bigint").alias("mentions"),
        F.lit(None).cast("string").alias("display_name"),
        F.lit(None).cast("string").alias("image_url"),
        F.lit(None).cast("timestamp").alias("emitted_at"),
    )
    return latest.unionByName(prev)


def merge_state(state: DataFrame | None, results: DataFrame) -> DataFrame:
    """Fold decoded results into the per-(feed, term) state of the latest two results.

    Entries are ranked from the latest. Spark keeps only the first two ranks
    of each key on the map side, so a hot term's history is never shuffled,
    and the aggregate that follows needs no shuffle of its own. Entries that
    repeat a place in the feed share its rank; the one with the most mentions
    counts.
    """
    entries = _entries_from_results(results)
    if state is not None:
        entries = entries.unionByName(_entries_from_state(state))
    place = F.dense_rank().over(Window.partitionBy("feed", "term_id").orderBy(F.desc("seq"), F.desc("pos")))
    recent = entries.withColumn("_place", place).where("_place <= 2")
    entry = F.struct("mentions", "seq", "pos", "rating", "display_name", "image_url", "emitted_at")
    folded = recent.groupBy("feed", "term_id").agg(
        F.max(F.when(F.col("_place") == 1, entry)).alias("l"), F.max(F.when(F.col("_place") == 2, entry)).alias("p")
    )
    return folded.select(
        "feed",
        "term_id",
        F.col("l.display_name").alias("display_name"),
        F.col("l.image_url").alias("image_url"),
        F.col("l.rating").alias("rating"),
        F.col("l.mentions").alias("mentions"),
        F.col("l.seq").alias("last_seq"),
        F.col("l.pos").alias("last_pos"),
        F.col("l.emitted_at").alias("last_update"),
        F.col("p.seq").alias("prev_seq"),
        F.col("p.pos").alias("prev_pos"),
        F.col("p.rating").alias("prev_rating"),
    )


def state_change(state: DataFrame) -> Column:
    return F.coalesce(F.col("rating") - F.col("prev_rating"), F.lit(0.0))


def latest_ratings(results: DataFrame) -> DataFrame:
    """Per feed and name, the latest result: an aggregate with partial aggregation, no sort."""
    k = F.struct("seq", "pos")
    latest = F.max_by(F.struct("sentiment", "occurence", "display_name", "image", "seq", "emitted_at"), k)
    return results.groupBy("feed", "name").agg(latest.alias("l")).select(
        "feed",
        F.col("name").alias("term_id"),
        F.col("l.display_name").alias("display_name"),
        F.col("l.image").alias("image_url"),
        F.col("l.sentiment").alias("rating"),
        F.col("l.occurence").alias("mentions"),
        F.col("l.seq").alias("last_seq"),
        F.col("l.emitted_at").alias("last_update"),
    )


def rating_changes(results: DataFrame) -> DataFrame:
    """Every result with its change against the same name's previous result in its feed.

    A window per (feed, name) ordered by (seq, pos); a name's rows are its
    emitted results, one per reported window, so the partitions stay small.
    """
    w = Window.partitionBy("feed", "name").orderBy("seq", "pos")
    return results.select(
        "feed",
        "seq",
        "pos",
        F.col("name").alias("term_id"),
        F.col("sentiment").alias("rating"),
        F.coalesce(F.col("sentiment") - F.lag("sentiment").over(w), F.lit(0.0)).alias("change"),
    )


def rank_within(partition: str | list[str], rating: str = "rating") -> Column:
    """1 + the number of rows in the partition with a strictly greater rating."""
    parts = [partition] if isinstance(partition, str) else partition
    return F.rank().over(Window.partitionBy(*parts).orderBy(F.desc(rating))).cast("int")


def age_seconds(as_of: Column, last_update: Column | str) -> Column:
    lu = F.col(last_update) if isinstance(last_update, str) else last_update
    return (F.unix_micros(as_of) - F.unix_micros(lu)) / F.lit(1_000_000.0)


LEADERBOARD_COLUMNS = [
    "feed",
    "rank",
    "term_id",
    "display_name",
    "image_url",
    "rating",
    "mentions",
    "change",
    "band",
    "last_update",
    "age_seconds",
]


def leaderboard_from_state(state: DataFrame, as_of: Column) -> DataFrame:
    """The dashboard's leaderboard rows of every feed, from the folded state."""
    return state.select(
        "feed",
        rank_within("feed").alias("rank"),
        "term_id",
        "display_name",
        "image_url",
        "rating",
        "mentions",
        state_change(state).alias("change"),
        rating_band("rating").alias("band"),
        "last_update",
        age_seconds(as_of, "last_update").alias("age_seconds"),
    )


def snapshot(board: DataFrame, newer_than: int = 0) -> DataFrame:
    """Per feed: version (latest update in epoch ms) and entries ordered by rank, then term_id.

    Only feeds whose version is greater than ``newer_than`` are returned. The
    entry list holds one element per name of the feed.
    """
    entry = F.struct(
        F.col("rank").cast("int").alias("rank"),
        "term_id",
        "display_name",
        "rating",
        F.col("mentions").cast("bigint").alias("mentions"),
        "change",
        "band",
    )
    s = board.groupBy("feed").agg(
        F.unix_millis(F.max("last_update")).alias("version"), F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return s.where(F.col("version") > F.lit(newer_than))


def report(board: DataFrame) -> DataFrame:
    """The dashboard's columns: ratings and changes to 2 decimals, age in whole seconds."""
    return board.select(
        "feed",
        "rank",
        "term_id",
        "image_url",
        "mentions",
        "display_name",
        "band",
        round_half_away("rating", 2).alias("rating_2"),
        round_half_away("change", 2).alias("change_2"),
        round_half_away("age_seconds", 0).cast("bigint").alias("age_0"),
    )


def divergence(latest: DataFrame, feed_a: str, feed_b: str) -> DataFrame:
    """Latest ratings of two feeds side by side, per name present in either."""
    a = latest.where(F.col("feed") == feed_a).select("term_id", F.col("rating").alias("rating_a"))
    b = latest.where(F.col("feed") == feed_b).select("term_id", F.col("rating").alias("rating_b"))
    j = a.join(b, "term_id", "full_outer")
    return j.select("term_id", "rating_a", "rating_b", (F.col("rating_a") - F.col("rating_b")).alias("diff"))
