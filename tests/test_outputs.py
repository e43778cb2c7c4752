"""JSON outputs decode to the rated windows; results do not depend on partitioning."""

import json

from pyspark.sql import functions as F

from termpulse.operators.windows import window_totals, with_rating
from termpulse.operators.feed import console_lines, print_lines, write_feed
from termpulse.plans import jobs, pipeline
from termpulse.streaming import rating_stream

from .compare import rows_of_spark


def _backfill_rows(spark, data_dir):
    r = jobs.rated_windows(spark, data_dir).collect()
    return {(x.window_end, x.term_id): x for x in r}


def test_result_json_objects_and_lines(spark, data_dir):
    want = _backfill_rows(spark, data_dir)
    objs = jobs.result_json(spark, data_dir).collect()
    lines = {(x.window_end, x.term_id): x.line for x in jobs.console_window_ratings(spark, data_dir).collect()}
    assert len(objs) == len(want) == len(lines)
    for o in objs:
        w = want[(o.window_end, o.term_id)]
        d = json.loads(o.json)
        assert list(d) == ["name", "displayName", "sentiment", "occurence", "image"]
        assert (d["name"], d["displayName"], d["occurence"], d["image"]) == (w.term_id, w.display_name, w.mentions, w.image_url)
        assert abs(d["sentiment"] - w.rating) <= 1e-9 * abs(w.rating)
        assert json.loads(lines[(o.window_end, o.term_id)]) == [d]


def test_result_json_batches(spark, data_dir):
    want = _backfill_rows(spark, data_dir)
    per_window: dict = {}
    for (end, term), w in want.items():
        per_window.setdefault(end, []).append(w)
    recs = jobs.result_json_batches(spark, data_dir).collect()
    assert len(recs) == len(per_window)
    for r in recs:
        items = json.loads(r.payload)
        expect = sorted(per_window[r.emitted_at], key=lambda w: w.term_id)
        assert [i["name"] for i in items] == [w.term_id for w in expect]
        assert r.seq == int(round(r.emitted_at.timestamp() * 1000))


def test_backfill_rerun_replaces_feed(spark, data_dir, scratch):
    jobs.backfill_term_ratings(spark, data_dir, feed="f", out_dir=scratch)
    first = spark.read.parquet(f"{scratch}/feed").count()
    jobs.backfill_term_ratings(spark, data_dir, feed="f", out_dir=scratch)
    jobs.backfill_term_ratings(spark, data_dir, feed="g", out_dir=scratch)
    feed = spark.read.parquet(f"{scratch}/feed")
    assert feed.where("feed = 'f'").count() == first
    assert feed.where("feed = 'g'").count() == first


def test_feed_without_records_replaces_the_earlier_one(spark, scratch):
    records = spark.createDataFrame([(1, "[]")], "seq long, payload string")
    write_feed(records, scratch, "a=b")
    write_feed(records, scratch, "other")
    assert {r.feed for r in spark.read.parquet(scratch).collect()} == {"a=b", "other"}
    write_feed(records.limit(0), scratch, "a=b")
    assert {r.feed for r in spark.read.parquet(scratch).collect()} == {"other"}


def test_snapshot_entries_are_the_leaderboard(spark, data_dir):
    board = jobs.feed_leaderboard(spark, data_dir)
    snaps = jobs.leaderboard_snapshot(spark, data_dir).collect()
    by_feed: dict = {}
    for b in board.collect():
        by_feed.setdefault(b.feed, []).append(b)
    assert {s.feed for s in snaps} == set(by_feed)
    for s in snaps:
        expect = sorted(by_feed[s.feed], key=lambda b: (b.rank, b.term_id))
        assert [(e.rank, e.term_id) for e in s.entries] == [(b.rank, b.term_id) for b in expect]
        assert s.version == max(int(round(b.last_update.timestamp() * 1000)) for b in expect)


def test_ratings_do_not_depend_on_partitioning(spark, data_dir):
    dims = pipeline.load_dimensions(spark, data_dir)
    cols = ["window_start", "window_end", "term_id", "score_sum", "mentions", "rating"]
    base = jobs.posts(spark, data_dir)
    want = rows_of_spark(with_rating(window_totals(pipeline.mentions(base, dims))), cols)
    for n, seed in ((1, 0), (7, 3), (13, 11)):
        shuffled = base.orderBy(F.rand(seed)).repartition(n)
        got = rows_of_spark(with_rating(window_totals(pipeline.mentions(shuffled, dims))), cols)
        assert got == want


def test_console_lines_print_untruncated(spark, data_dir, capsys):
    lines = jobs.console_window_ratings(spark, data_dir, echo=True)
    printed = [x for x in capsys.readouterr().out.splitlines() if x.startswith("[{")]
    assert sorted(printed) == sorted(r.line for r in lines.collect())


def test_console_lines_reach_the_driver_compressed(spark, capsys, monkeypatch):
    sent = []
    frame = type(spark.range(1))
    stream = frame.toLocalIterator

    def watched(df, *args, **kwargs):
        for row in stream(df, *args, **kwargs):
            sent.append(sum(len(v) for v in row if isinstance(v, (str, bytes, bytearray))))
            yield row

    monkeypatch.setattr(frame, "toLocalIterator", watched)
    ratings = spark.range(20_000).selectExpr(
        "timestamp_seconds(8 * (id div 20)) AS window_end",
        "format_string('t%02d', id % 20) AS term_id",
        "concat('Größe \\n \"', id % 20, '\"') AS display_name",
        "concat('https://img.example.net/', id % 20, '.png') AS image_url",
        "1 / (1 + exp(-sin(id))) AS rating",
        "id % 7 AS mentions",
    )
    lines = console_lines(ratings)
    want = [r.line for r in lines.orderBy("window_end", "term_id").collect()]
    print_lines(lines.repartition(5))
    assert capsys.readouterr().out.splitlines() == want
    assert 0 < sum(sent) < sum(map(len, want)) / 4


def test_rating_stream_prints_every_window(spark, data_dir, capsys):
    ratings = rating_stream.stream_term_ratings(spark, data_dir, console=True)
    printed = [x for x in capsys.readouterr().out.splitlines() if x.startswith("[{")]
    assert sorted(printed) == sorted(r.line for r in console_lines(ratings).collect())


def test_upsert_twice_changes_nothing(spark, data_dir, scratch):
    cols = ["feed", "term_id", "rating", "mentions", "change", "last_seq", "last_update"]
    first = rows_of_spark(jobs.upsert_leaderboard_state(spark, data_dir, state_dir=scratch), cols)
    second = rows_of_spark(jobs.upsert_leaderboard_state(spark, data_dir, state_dir=scratch), cols)
    assert first == second
