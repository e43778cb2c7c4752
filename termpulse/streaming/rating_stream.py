"""The streaming rating job: posts in, one feed record per closed window out.

Posts are read as a stream in arrival order. A row is late, and counts
nowhere, when its event time is more than the allowed lateness before the
largest event time of the rows that arrived strictly before it. Every other
row with an event time counts, repeated deliveries included.

Each micro-batch (``foreachBatch``):

1. gives every row its watermark: the running maximum of earlier event times
   (the carried maximum of earlier batches, then within the batch in arrival
   order), minus the lateness; late rows are dropped;
2. turns the rest into mentions (clean, match, score, fan out; no shuffle),
   sums them per window and term and adds them to the totals of the windows
   that the batch before left open;
3. closes every window whose end is at or before the watermark of whatever
   may still arrive, and appends one feed record for it (or prints it, in
   console mode).

A batch reads only what the one before it left: one row of progress and the
totals of open windows. Rows that arrive at the same instant may lie in two
batches, so the progress also has the largest event time before that instant.
Batches must come in arrival order; one that goes back in time is logged, and
its rows are judged like those of the latest instant.

A window closed this way can receive no further row: any later row with an
event time inside it is late by definition. Batch outputs are keyed by batch
id, so a restart from the checkpoint replays the unfinished batch and
overwrites its outputs: no feed record is lost or repeated.

When posts stop, no later one closes the last windows. ``emit_open_windows``
then writes their records in the place of the next batch. If posts go on after
all, that batch overwrites them, and the windows are written when they close.
So the feed has each window once at any time.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termpulse import config
from termpulse.config import MatchOptions, WindowSpec
from termpulse.operators.feed import console_lines, feed_records, print_lines
from termpulse.operators.windows import arrival_cuts, on_time, window_totals, with_rating
from termpulse.plans import pipeline
from termpulse.session import new_run_dir
from termpulse.sources.posts import read_posts
from termpulse.sources.tables import table_path
from termpulse.streaming import store

log = logging.getLogger(__name__)

TOTALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("term_id", T.StringType()),
        T.StructField("score_sum", T.LongType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("closed", T.BooleanType()),
    ]
)
# One row per batch, in epoch microseconds: the latest arrival so far, and the
# largest event time of all rows and of those that arrived before it.
PROGRESS = T.StructType(
    [
        T.StructField("last_arrival", T.LongType()),
        T.StructField("max_ts", T.LongType()),
        T.StructField("max_ts_before", T.LongType()),
    ]
)
FEED_RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


@dataclass
class RatingStream:
    """Folders of one rating stream under ``out_dir``."""

    out_dir: str
    feed: str = "stream"
    # Held while records are written, so that batches and open windows take turns.
    turn: threading.Lock = field(default_factory=threading.Lock, repr=False, compare=False)

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/checkpoint"

    @property
    def totals(self) -> str:
        return f"{self.out_dir}/state/totals"

    @property
    def progress(self) -> str:
        return f"{self.out_dir}/state/progress"

    @property
    def feed_path(self) -> str:
        return f"{self.out_dir}/feed/feed={self.feed}"


def _largest(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


def _advance(before: Row, posts: DataFrame, last: int | None, max_ts: int | None) -> Row:
    """Progress after a batch with this latest arrival and largest event time."""
    if last is None:
        return before
    if before.last_arrival is not None and last < before.last_arrival:
        return Row(**{**before.asDict(), "max_ts": _largest(before.max_ts, max_ts)})
    earlier = posts.where(F.unix_micros("received_at") < F.lit(last)).agg(F.max(F.unix_micros("ts"))).first()[0]
    carried = before.max_ts_before if last == before.last_arrival else before.max_ts
    return Row(last_arrival=last, max_ts=_largest(before.max_ts, max_ts), max_ts_before=_largest(carried, earlier))


def start_rating_stream(
    spark: SparkSession,
    posts: DataFrame,
    dims: pipeline.Dimensions,
    layout: RatingStream,
    spec: WindowSpec = WindowSpec(),
    lateness_s: int = config.ALLOWED_LATENESS_S,
    options: MatchOptions = MatchOptions(),
    scorer: pipeline.Scorer | None = None,
    console: bool = False,
    trigger: dict | None = None,
    publisher: Callable[[Iterable[Row]], None] | None = None,
    by_arrival: bool = False,
) -> StreamingQuery:
    """Start the job over a streaming posts DataFrame. ``trigger`` as for ``DataStreamWriter.trigger``.

    ``publisher``, if given, receives each partition of every batch's new
    feed records (feed, seq, emitted_at, payload) after they are written,
    for a caller's queue client; delivery to it is at least once, so it
    should treat (feed, seq) as an idempotency key. ``by_arrival`` windows
    posts by ``received_at`` instead of ``ts``, as processing-time windows
    do; arrival time only grows, so nothing is late.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with layout.turn:
            rate(batch, batch_id)

    def rate(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = Row(last_arrival=None, max_ts=None, max_ts_before=None)
            left_open = spark.createDataFrame([], TOTALS)
            if batch_id > 0:
                before = spark.read.schema(PROGRESS).parquet(f"{layout.progress}/batch={batch_id - 1}").first()
                left_open = store.read_batch_ids(spark, layout.totals, TOTALS, [batch_id - 1]).where("NOT closed")
            posts = batch.withColumn("ts", F.col("received_at")) if by_arrival else batch
            # One pass for the scalars: arrivals, the largest event time and the arrival-range cuts.
            stats = posts.where("ts IS NOT NULL").agg(
                F.min(F.unix_micros("received_at")).alias("first"),
                F.max(F.unix_micros("received_at")).alias("last"),
                F.max(F.unix_micros("ts")).alias("max_ts"),
                arrival_cuts(F.col("received_at")).alias("cuts"),
            ).first()
            if None not in (stats["first"], before.last_arrival) and stats["first"] < before.last_arrival:
                log.warning("batch %d has posts that arrived before those of earlier batches", batch_id)
            kept = pipeline.mentions(posts, dims, "en", options, scorer)
            if not by_arrival:
                carried = None
                if before.last_arrival is not None:
                    newer = F.col("_ra") > F.lit(before.last_arrival)
                    carried = F.when(newer, F.lit(before.max_ts)).otherwise(F.lit(before.max_ts_before).cast("bigint"))
                kept = on_time(posts, kept, lateness_s, prior_max_ts=carried, cuts=stats["cuts"] or [])
            now = _advance(before, posts, stats["last"], stats["max_ts"])
            lateness = lateness_s * 1_000_000
            close_lo, close_hi = (None if p.max_ts_before is None else p.max_ts_before - lateness for p in (before, now))
            end_us = F.unix_micros("window_end")
            is_closed = F.lit(False) if close_hi is None else end_us <= F.lit(close_hi)
            totals = _summed(left_open.drop("closed").unionByName(window_totals(kept, spec))).withColumn("closed", is_closed)
            store.write_batch(totals, layout.totals, batch_id, "closed")
            store.write_batch(spark.createDataFrame([now], PROGRESS), layout.progress, batch_id)
            closing = store.read_batch_ids(spark, layout.totals, TOTALS, [batch_id]).where("closed")
            if close_lo is not None:
                closing = closing.where(end_us > F.lit(close_lo))
            _emit(spark, layout, _final(closing, dims), batch_id, console)
            if publisher is not None and not console:
                emitted = spark.read.schema(FEED_RECORDS).parquet(f"{layout.feed_path}/batch={batch_id}")
                emitted.select(F.lit(layout.feed).alias("feed"), "*").foreachPartition(publisher)
        finally:
            batch.unpersist()

    writer = posts.writeStream.foreachBatch(on_batch).option("checkpointLocation", layout.checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _emit(spark: SparkSession, layout: RatingStream, ratings: DataFrame, batch_id: int, console: bool) -> None:
    """Write the ratings as the batch's feed records, or print them."""
    if not console:
        store.write_batch(feed_records(ratings), layout.feed_path, batch_id)
        return
    print_lines(console_lines(ratings))


def _left_open(spark: SparkSession, layout: RatingStream, last: list[int]) -> DataFrame:
    return store.read_batch_ids(spark, layout.totals, TOTALS, last).where("NOT closed")


def emit_open_windows(spark: SparkSession, layout: RatingStream, dims: pipeline.Dimensions, console: bool = False) -> None:
    """Write the feed records of the windows that the last batch left open, as no post may come to close them."""
    with layout.turn:
        last = store.batch_ids(spark, layout.progress)[-1:]
        if last:
            _emit(spark, layout, _final(_left_open(spark, layout, last), dims), last[0] + 1, console)


def follow(spark: SparkSession, query: StreamingQuery, layout: RatingStream, dims: pipeline.Dimensions, idle_s: float = config.WINDOW_LENGTH_S) -> None:
    """Stay with a live rating stream until it ends, and write the open windows whenever posts stop for ``idle_s`` seconds."""
    before = done = None
    while not query.awaitTermination(idle_s):
        progress = query.lastProgress
        now = None if progress is None or query.status["isTriggerActive"] else progress["batchId"]
        if now is not None and now == before != done:
            emit_open_windows(spark, layout, dims)
            done = now
        before = now


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("window_start", "window_end", "term_id").agg(
        F.sum("score_sum").cast("bigint").alias("score_sum"), F.sum("mentions").cast("bigint").alias("mentions")
    )


def _final(totals: DataFrame, dims: pipeline.Dimensions) -> DataFrame:
    r = with_rating(_summed(totals))
    return pipeline.enrich(r, dims.catalogue).select(
        "window_start", "window_end", "term_id", "display_name", "image_url", "score_sum", "mentions", "rating"
    )


def final_ratings(spark: SparkSession, layout: RatingStream, dims: pipeline.Dimensions) -> DataFrame:
    """Every window rated so far, closed or still open: the stream's result when its input ends."""
    closed = store.read_batches(spark, layout.totals, TOTALS).where("closed")
    return _final(closed.union(_left_open(spark, layout, store.batch_ids(spark, layout.totals)[-1:])), dims)


def emitted_feed(spark: SparkSession, layout: RatingStream) -> DataFrame:
    """The feed records appended so far."""
    return store.read_batches(spark, layout.feed_path, FEED_RECORDS).select(F.lit(layout.feed).alias("feed"), "*")


def write_quarantines(dims: pipeline.Dimensions, layout: RatingStream) -> str:
    """Keep the catalogue and lexicon lines the job could not use, with line number and reason.

    Each start of the job writes a fresh folder under ``quarantine/``; earlier ones are left alone.
    """
    base = f"{layout.out_dir}/quarantine/run-{uuid.uuid4().hex[:12]}"
    dims.term_quarantine.write.parquet(f"{base}/terms")
    if dims.lexicon_quarantine is not None:
        dims.lexicon_quarantine.write.parquet(f"{base}/lexicon")
    return base


def stream_term_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    console: bool = False,
    max_files_per_trigger: int = 64,
    feed: str = "stream",
) -> DataFrame:
    """Run the rating stream over the posts table until it is drained; return every window's rating."""
    layout = RatingStream(out_dir or new_run_dir(spark, "rating-stream"), feed)
    dims = pipeline.load_dimensions(spark, data_dir)
    write_quarantines(dims, layout)
    stream = read_posts(spark, table_path(data_dir, "posts"), stream=True, max_files_per_trigger=max_files_per_trigger)
    q = start_rating_stream(spark, stream, dims, layout, console=console, trigger={"availableNow": True})
    q.awaitTermination()
    emit_open_windows(spark, layout, dims, console)
    return final_ratings(spark, layout, dims)
