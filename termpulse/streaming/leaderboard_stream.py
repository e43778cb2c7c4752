"""The streaming leaderboard: keep every feed's leaderboard current as records arrive.

Feed records are read as a stream in any order. Each micro-batch decodes its
records and merges them into the state table (per feed and name, the latest
two results), writing a new version of the state under the batch's id. The
merge is idempotent and order-free, so a record seen again changes nothing
and a replayed batch rewrites the same version. A batch reads only the version
before it, and the last few versions are kept. The leaderboard is ranked on
read, over the latest stored row of every name.

``live_leaderboard`` chains this stream to the rating stream: it follows the
feed while posts still arrive there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termpulse.functions.rating import instant, instant_micros
from termpulse.operators import leaderboard
from termpulse.session import new_run_dir
from termpulse.sources.feeds import decode_records, read_feed
from termpulse.sources.tables import table_path
from termpulse.streaming import rating_stream, store

STATE = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("term_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("last_pos", T.IntegerType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("prev_seq", T.LongType()),
        T.StructField("prev_pos", T.IntegerType()),
        T.StructField("prev_rating", T.DoubleType()),
    ]
)
AS_OF = T.StructType([T.StructField("as_of", T.TimestampType())])


# Versions of the state that stay on disk.
KEPT_VERSIONS = 3


def start_leaderboard_stream(
    spark: SparkSession, records: DataFrame, out_dir: str, trigger: dict | None = None, revised: bool = False
) -> StreamingQuery:
    """Start the job over streaming feed records. With ``revised``, a record may come again with more mentions, which then count."""
    state_dir, as_of_dir = f"{out_dir}/state", f"{out_dir}/as_of"
    made: set[int] = set()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        results, _ = decode_records(batch, dedupe=not revised)
        if revised:
            results = results.withColumn("pos", F.lit(0))  # a name occurs once in a record, but its place may change
        before = [batch_id - 1] if batch_id else []
        prior = store.read_batch_ids(spark, state_dir, STATE, before)
        store.write_batch(leaderboard.merge_state(prior, results), state_dir, batch_id)
        as_of = batch.select(F.col("emitted_at").alias("as_of")).union(store.read_batch_ids(spark, as_of_dir, AS_OF, before))
        store.write_batch(as_of.agg(F.max("as_of").alias("as_of")), as_of_dir, batch_id)
        made.add(batch_id)
        if (old := batch_id - KEPT_VERSIONS) in made:
            made.remove(old)
            for base in (state_dir, as_of_dir):
                store.drop_batch(spark, base, old)

    writer = records.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_leaderboard(spark: SparkSession, out_dir: str, as_of=None) -> DataFrame:
    """The ranked leaderboard of every feed from the latest state version."""
    last = store.batch_ids(spark, f"{out_dir}/as_of")[-1:]
    state = store.read_batch_ids(spark, f"{out_dir}/state", STATE, last)
    us = instant_micros(as_of)
    if us is None:
        us = store.read_batch_ids(spark, f"{out_dir}/as_of", AS_OF, last).agg(F.max(F.unix_micros("as_of"))).first()[0]
    return leaderboard.leaderboard_from_state(state, instant(us))


def streaming_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the leaderboard stream over the feed table until drained; return the stored leaderboard."""
    out_dir = out_dir or new_run_dir(spark, "leaderboard-stream")
    stream = read_feed(spark, table_path(data_dir, "feed_results"), stream=True, max_files_per_trigger=max_files_per_trigger)
    start_leaderboard_stream(spark, stream, out_dir, trigger={"availableNow": True}).awaitTermination()
    return current_leaderboard(spark, out_dir)


def start_live_board(spark: SparkSession, layout: rating_stream.RatingStream, trigger: dict | None = None) -> StreamingQuery:
    """Keep a leaderboard of a rating stream's feed, under ``board`` in its folder, while the feed grows."""
    store.make_folder(spark, layout.feed_path)
    # The records of open windows may be overwritten before they are read; they come again.
    options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
    written = spark.readStream.schema(rating_stream.FEED_RECORDS).options(**options).parquet(layout.feed_path)
    records = written.select(F.lit(layout.feed).alias("feed"), "*")
    return start_leaderboard_stream(spark, records, f"{layout.out_dir}/board", trigger, revised=True)


def live_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int = 64
) -> DataFrame:
    """Rate the posts as a stream and keep the leaderboard of its feed, until all posts are read.

    A second run with the same ``out_dir`` goes on with the posts that are new.
    """
    layout = rating_stream.RatingStream(out_dir or new_run_dir(spark, "live-leaderboard"), "live")
    board = start_live_board(spark, layout)
    try:
        rating_stream.stream_term_ratings(spark, data_dir, layout.out_dir, max_files_per_trigger=max_files_per_trigger, feed=layout.feed)
        board.processAllAvailable()
    finally:
        board.stop()
    return current_leaderboard(spark, f"{layout.out_dir}/board").drop("feed", "age_seconds")
