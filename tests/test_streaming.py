"""The streaming jobs equal their batch counterparts, across restarts, reorders and replays."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termpulse.operators import leaderboard
from termpulse.operators.windows import on_time_rows, window_totals, with_rating
from termpulse.plans import jobs, pipeline
from termpulse.sources.feeds import decode_records, read_feed
from termpulse.sources.posts import read_posts
from termpulse.streaming import leaderboard_stream, rating_stream

from .compare import rows_of_spark


def _split(table, out_dir, parts, order=None):
    os.makedirs(out_dir, exist_ok=True)
    n = table.num_rows
    idx = list(range(n)) if order is None else order
    step = max(1, -(-n // parts))
    names = []
    for i, start in enumerate(range(0, n, step)):
        name = os.path.join(out_dir, f"chunk-{i:04d}.parquet")
        pq.write_table(table.take(idx[start : start + step]), name)
        os.utime(name, (i + 1, i + 1))  # streams read files by age
        names.append(name)
    return names


@pytest.fixture(scope="module")
def posts_by_arrival(data_dir):
    t = pq.read_table(os.path.join(data_dir, "posts.parquet"))
    return t.take(pc.sort_indices(t, sort_keys=[("received_at", "ascending")]))


def _batch_expectation(spark, data_dir, dims):
    p = jobs.posts(spark, data_dir)
    m = pipeline.mentions(on_time_rows(p, 300), dims)
    r = with_rating(window_totals(m))
    return pipeline.enrich(r, dims.catalogue).select(*jobs.ENRICHED_COLUMNS)


def test_stream_equals_batch_with_per_row_lateness(spark, data_dir, posts_by_arrival, scratch):
    src = os.path.join(scratch, "posts")
    _split(posts_by_arrival, src, 6)
    dims = pipeline.load_dimensions(spark, data_dir)
    layout = rating_stream.RatingStream(os.path.join(scratch, "job"), feed="primary")
    stream = read_posts(spark, src, stream=True, max_files_per_trigger=1)
    rating_stream.start_rating_stream(spark, stream, dims, layout, trigger={"availableNow": True}).awaitTermination()
    got = rating_stream.final_ratings(spark, layout, dims)
    cols = jobs.ENRICHED_COLUMNS
    assert rows_of_spark(got, cols) == rows_of_spark(_batch_expectation(spark, data_dir, dims), cols)
    feed = rating_stream.emitted_feed(spark, layout)
    assert feed.count() > 0
    assert feed.groupBy("seq").count().where("count > 1").count() == 0


def test_posts_of_one_instant_in_two_batches_do_not_make_each_other_late(spark, data_dir, scratch):
    # Made-up posts (seconds of ts and of arrival): the third arrives with the second, the last one after both.
    times = [(0, 0), (1000, 10), (100, 10), (100, 11)]
    src = os.path.join(scratch, "posts")
    for i, (ts, arrival) in enumerate(times):
        row = spark.range(1).select(
            F.lit(i).cast("long").alias("post_id"), F.timestamp_seconds(F.lit(ts)).alias("ts"), F.timestamp_seconds(F.lit(arrival)).alias("received_at"),
            F.lit(1).cast("long").alias("user_id"), F.lit("en").alias("lang"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("retweet_of"),
        )
        text = pq.read_table(os.path.join(data_dir, "term_lines.parquet"))["line"].to_pylist()
        synonym = next(w for line in text if line and line.count("\t") == 3 and line.split("\t")[3] for w in line.split("\t")[2].split(",") if w.isalpha() and w.isascii() and w.islower())
        row.withColumn("text", F.lit(synonym)).coalesce(1).write.mode("append").parquet(src)
    dims = pipeline.load_dimensions(spark, data_dir)
    layout = rating_stream.RatingStream(os.path.join(scratch, "job"))
    stream = read_posts(spark, src, stream=True, max_files_per_trigger=1)
    rating_stream.start_rating_stream(spark, stream, dims, layout, trigger={"availableNow": True}).awaitTermination()
    got = rating_stream.final_ratings(spark, layout, dims).groupBy("term_id").agg(F.sum("mentions").alias("n")).collect()
    assert {r.n for r in got} == {15}  # three posts that are not late, in five windows each


def test_stream_resumes_without_lost_or_repeated_records(spark, data_dir, posts_by_arrival, scratch):
    src = os.path.join(scratch, "posts")
    files = _split(posts_by_arrival, os.path.join(scratch, "all"), 6)
    os.makedirs(src)
    dims = pipeline.load_dimensions(spark, data_dir)
    layout = rating_stream.RatingStream(os.path.join(scratch, "job"))

    def run():
        stream = read_posts(spark, src, stream=True, max_files_per_trigger=1)
        rating_stream.start_rating_stream(spark, stream, dims, layout, trigger={"availableNow": True}).awaitTermination()

    for i, f in enumerate(files[:3]):
        os.link(f, os.path.join(src, f"chunk-{i:04d}.parquet"))
    run()
    first = rating_stream.emitted_feed(spark, layout).count()
    for i, f in enumerate(files[3:], start=3):
        os.link(f, os.path.join(src, f"chunk-{i:04d}.parquet"))
    run()
    feed = rating_stream.emitted_feed(spark, layout)
    assert feed.count() >= first
    assert feed.groupBy("seq").count().where("count > 1").count() == 0
    cols = jobs.ENRICHED_COLUMNS
    got = rating_stream.final_ratings(spark, layout, dims)
    assert rows_of_spark(got, cols) == rows_of_spark(_batch_expectation(spark, data_dir, dims), cols)
    # Closed windows in the feed hold exactly the final totals of those windows.
    decoded, _ = decode_records(feed)
    closed = decoded.select(F.col("emitted_at").alias("window_end"), F.col("name").alias("term_id"), "occurence")
    final = got.select("window_end", "term_id", F.col("mentions").alias("occurence"))
    assert closed.exceptAll(final).count() == 0


def test_leaderboard_stream_ignores_order_and_repeats(spark, data_dir, scratch):
    t = pq.read_table(os.path.join(data_dir, "feed_results.parquet"))
    n = t.num_rows
    order = list(range(n - 1, -1, -1))
    src = os.path.join(scratch, "feed")
    _split(t, src, 5, order)
    # The first records delivered a second time.
    pq.write_table(t.take(list(range(min(10, n)))), os.path.join(src, "chunk-9999.parquet"))
    out = os.path.join(scratch, "board")
    stream = read_feed(spark, src, stream=True, max_files_per_trigger=1)
    leaderboard_stream.start_leaderboard_stream(spark, stream, out, trigger={"availableNow": True}).awaitTermination()
    got = leaderboard_stream.current_leaderboard(spark, out)
    want = jobs.feed_leaderboard(spark, data_dir)
    cols = leaderboard.LEADERBOARD_COLUMNS
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_arrival_time_stream_and_publisher(spark, data_dir, posts_by_arrival, scratch):
    src = os.path.join(scratch, "posts")
    _split(posts_by_arrival, src, 4)
    dims = pipeline.load_dimensions(spark, data_dir)
    layout = rating_stream.RatingStream(os.path.join(scratch, "job"), feed="arrival")
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)

    def publish(rows):
        import uuid

        with open(os.path.join(sent, uuid.uuid4().hex), "w") as fh:
            for r in rows:
                fh.write(f"{r.feed}\t{r.seq}\n")

    stream = read_posts(spark, src, stream=True, max_files_per_trigger=1)
    q = rating_stream.start_rating_stream(
        spark, stream, dims, layout, trigger={"availableNow": True}, publisher=publish, by_arrival=True
    )
    q.awaitTermination()
    got = rating_stream.final_ratings(spark, layout, dims)
    m = pipeline.mentions(jobs.posts(spark, data_dir), dims)
    want = pipeline.enrich(with_rating(window_totals(m, time_col="received_at")), dims.catalogue).select(*jobs.ENRICHED_COLUMNS)
    cols = jobs.ENRICHED_COLUMNS
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)
    published = set()
    for name in os.listdir(sent):
        with open(os.path.join(sent, name)) as fh:
            published |= {tuple(line.rstrip("\n").split("\t")) for line in fh}
    emitted = {(r.feed, str(r.seq)) for r in rating_stream.emitted_feed(spark, layout).collect()}
    assert emitted and published == emitted


def test_json_lines_stream_source(spark, data_dir, scratch):
    src = os.path.join(scratch, "json")
    jobs.posts(spark, data_dir).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(src)
    batch = read_posts(spark, src, fmt="json")
    stream = read_posts(spark, src, stream=True, fmt="json")
    q = stream.writeStream.format("memory").queryName("json_posts").trigger(availableNow=True).start()
    q.awaitTermination()
    cols = batch.columns
    assert rows_of_spark(spark.table("json_posts"), cols) == rows_of_spark(batch, cols)
    assert rows_of_spark(batch, cols) == rows_of_spark(jobs.posts(spark, data_dir), cols)


def test_watermarked_stream_emits_every_window_once_closed(spark, scratch):
    from termpulse.streaming.watermarked import start_watermarked_stream, watermarked_ratings

    from .helpers import dimensions, posts

    dims = dimensions(spark)
    src = os.path.join(scratch, "posts")
    # Made-up posts: four rated ones, then an unmatched post far later that closes every window.
    first = posts(spark, [(1, 1, "kiwi good"), (2, 8, "kiwi melon bad"), (3, 17, "kiwi fine"), (4, 40, "melon fine")])
    first.coalesce(1).write.parquet(f"{src}/a")
    posts(spark, [(5, 200, "tick")]).coalesce(1).write.parquet(f"{src}/b")
    stream = read_posts(spark, src + "/*", stream=True, max_files_per_trigger=1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = start_watermarked_stream(watermarked_ratings(stream, dims, lateness_s=0), out, ck, {"availableNow": True})
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 16
    assert got.where("term_id = 'kiwi'").count() == 7


def test_stream_survives_an_empty_batch(spark, data_dir, posts_by_arrival, scratch):
    src = os.path.join(scratch, "posts")
    os.makedirs(src)
    pq.write_table(posts_by_arrival.slice(0, 0), os.path.join(src, "chunk-0000.parquet"))
    n = posts_by_arrival.num_rows
    pq.write_table(posts_by_arrival.slice(0, n // 2), os.path.join(src, "chunk-0001.parquet"))
    pq.write_table(posts_by_arrival.slice(n // 2, 1), os.path.join(src, "chunk-0002.parquet"))
    pq.write_table(posts_by_arrival.slice(n // 2 + 1), os.path.join(src, "chunk-0003.parquet"))
    dims = pipeline.load_dimensions(spark, data_dir)
    layout = rating_stream.RatingStream(os.path.join(scratch, "job"))
    stream = read_posts(spark, src, stream=True, max_files_per_trigger=1)
    rating_stream.start_rating_stream(spark, stream, dims, layout, trigger={"availableNow": True}).awaitTermination()
    cols = jobs.ENRICHED_COLUMNS
    got = rating_stream.final_ratings(spark, layout, dims)
    assert rows_of_spark(got, cols) == rows_of_spark(_batch_expectation(spark, data_dir, dims), cols)


def test_leaderboard_stream_resumes_from_checkpoint(spark, data_dir, scratch):
    t = pq.read_table(os.path.join(data_dir, "feed_results.parquet"))
    files = _split(t, os.path.join(scratch, "all"), 4)
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    out = os.path.join(scratch, "board")

    def run():
        stream = read_feed(spark, src, stream=True, max_files_per_trigger=1)
        leaderboard_stream.start_leaderboard_stream(spark, stream, out, trigger={"availableNow": True}).awaitTermination()

    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(src, f"chunk-{i:04d}.parquet"))
    run()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(src, f"chunk-{i:04d}.parquet"))
    run()
    cols = leaderboard.LEADERBOARD_COLUMNS
    got = leaderboard_stream.current_leaderboard(spark, out)
    assert rows_of_spark(got, cols) == rows_of_spark(jobs.feed_leaderboard(spark, data_dir), cols)


def test_stream_job_keeps_quarantined_lines(spark, data_dir, scratch):
    out = os.path.join(scratch, "job")
    rating_stream.stream_term_ratings(spark, data_dir, out_dir=out)
    (run,) = os.listdir(f"{out}/quarantine")
    terms = spark.read.parquet(f"{out}/quarantine/{run}/terms")
    lexicon = spark.read.parquet(f"{out}/quarantine/{run}/lexicon")
    assert terms.count() == jobs.term_quarantine(spark, data_dir).count()
    assert lexicon.count() == jobs.lexicon_quarantine(spark, data_dir).count()
    assert set(terms.columns) == {"line_no", "line", "reason"}
