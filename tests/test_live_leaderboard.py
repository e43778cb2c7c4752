"""The rating stream and the leaderboard that follows its feed, also when posts stop and go on."""

import os
import threading

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from termpulse.plans import jobs, pipeline
from termpulse.sources.posts import read_posts
from termpulse.streaming import leaderboard_stream, rating_stream

from .compare import rows_of_spark

BOARD = ["rank", "term_id", "display_name", "image_url", "rating", "mentions", "change", "band", "last_update"]


def folder_with(data_dir, scratch, parts):
    """A folder of tables whose posts arrive in files, and a function that adds the next file."""
    posts = pq.read_table(os.path.join(data_dir, "posts.parquet"))
    posts = posts.take(pc.sort_indices(posts, sort_keys=[("received_at", "ascending")]))
    os.makedirs(f"{scratch}/in/posts.parquet")
    for name in ("term_lines", "lexicon_lines"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), f"{scratch}/in/{name}.parquet")
    step = -(-posts.num_rows // parts)
    files = iter(range(parts))

    def add():
        k = next(files)
        pq.write_table(posts.slice(k * step, step), f"{scratch}/in/posts.parquet/.new")
        os.rename(f"{scratch}/in/posts.parquet/.new", f"{scratch}/in/posts.parquet/{k}.parquet")

    return f"{scratch}/in", add


def assert_each_window_once(spark, layout, dims):
    feed = rating_stream.emitted_feed(spark, layout)
    rated = rating_stream.final_ratings(spark, layout, dims).select("window_end").distinct().count()
    assert feed.count() == feed.select("seq").distinct().count() == rated > 0


def test_restarts_do_not_change_the_board_or_repeat_windows(spark, data_dir, scratch):
    tables, add = folder_with(data_dir, scratch, 3)
    layout = rating_stream.RatingStream(f"{scratch}/live", "live")
    for _ in range(3):  # each run ends with its windows written, the next one goes on
        add()
        board = leaderboard_stream.live_leaderboard(spark, tables, layout.out_dir)
        assert_each_window_once(spark, layout, pipeline.load_dimensions(spark, tables))
    once = leaderboard_stream.live_leaderboard(spark, tables)
    assert board.columns == BOARD and rows_of_spark(board, BOARD) == rows_of_spark(once, BOARD)
    ratings = rating_stream.final_ratings(spark, layout, pipeline.load_dimensions(spark, tables))
    latest = ratings.groupBy("term_id").agg(F.max(F.struct("window_end", "rating", "mentions")).alias("l")).select("term_id", "l.rating", "l.mentions")
    assert rows_of_spark(board, latest.columns) == rows_of_spark(latest, latest.columns)


def test_the_last_windows_are_written_when_posts_stop(spark, data_dir, scratch):
    tables, add = folder_with(data_dir, scratch, 2)
    add()
    dims = pipeline.load_dimensions(spark, data_dir)
    layout = rating_stream.RatingStream(f"{scratch}/live")
    posts = read_posts(spark, f"{tables}/posts.parquet", stream=True)
    query = rating_stream.start_rating_stream(spark, posts, dims, layout)
    watcher = threading.Thread(target=rating_stream.follow, args=(spark, query, layout, dims, 1.0))
    watcher.start()
    try:
        query.processAllAvailable()
        watcher.join(8)  # the stream stays on, without posts
        assert query.isActive
        assert_each_window_once(spark, layout, dims)
        add()
        query.processAllAvailable()
        watcher.join(8)
        assert_each_window_once(spark, layout, dims)
    finally:
        query.stop()
        watcher.join()
