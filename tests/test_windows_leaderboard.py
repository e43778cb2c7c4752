"""Windows, ratings, bands, change and leaderboards on made-up posts and feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termpulse.config import WindowSpec
from termpulse.functions.rating import rating_band, sigmoid_rating
from termpulse.operators import analytics, leaderboard
from termpulse.operators.windows import late_rows, on_time_rows, window_totals, with_rating
from termpulse.plans import pipeline
from termpulse.schemas import RESULTS

from .helpers import at, dimensions, posts

# (term, start s, end s, score_sum, mentions, rating, change)
EXPECTED = [
    ("kiwi", -32, 8, 3, 1, 0.997527, 0.0),
    ("kiwi", -24, 16, 0, 2, 0.5, -0.497527),
    ("kiwi", -16, 24, 1, 3, 0.660756, 0.160756),
    ("kiwi", -8, 32, 1, 3, 0.660756, 0.0),
    ("kiwi", 0, 40, 1, 3, 0.660756, 0.0),
    ("kiwi", 8, 48, -2, 2, 0.119203, -0.541553),
    ("kiwi", 16, 56, 1, 1, 0.880797, 0.761594),
    ("melon", -24, 16, -3, 1, 0.002473, 0.0),
    ("melon", -16, 24, -3, 1, 0.002473, 0.0),
    ("melon", -8, 32, -3, 1, 0.002473, 0.0),
    ("melon", 0, 40, -3, 1, 0.002473, 0.0),
    ("melon", 8, 48, -2, 2, 0.119203, 0.116730),
    ("melon", 16, 56, 1, 1, 0.880797, 0.761594),
    ("melon", 24, 64, 1, 1, 0.880797, 0.0),
    ("melon", 32, 72, 1, 1, 0.880797, 0.0),
    ("melon", 40, 80, 1, 1, 0.880797, 0.0),
]


@pytest.fixture(scope="module")
def mentions(spark):
    # Made-up posts at 1, 8, 17 and 40 seconds.
    p = posts(spark, [(1, 1, "kiwi good"), (2, 8, "kiwi melon bad"), (3, 17, "kiwi fine"), (4, 40, "melon fine")])
    return pipeline.mentions(p, dimensions(spark)).cache()


def _secs(ts):
    """Seconds after 2024-01-01 UTC; collected timestamps are naive in the process zone."""
    if ts.tzinfo is None:
        ts = ts.astimezone(dt.timezone.utc)
    return int((ts - at(0)).total_seconds())


@pytest.mark.parametrize("panes", [False, True])
def test_sliding_windows_and_change(mentions, panes):
    r = with_rating(window_totals(mentions, WindowSpec(40, 8), panes=panes))
    h = analytics.rating_history(r).collect()
    got = sorted(
        (x.term_id, _secs(x.window_start), _secs(x.window_end), x.rating, x.change) for x in h
    )
    want = sorted((t, s, e, rt, ch) for t, s, e, _ss, _n, rt, ch in EXPECTED)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert g[3] == pytest.approx(w[3], abs=1e-6) and g[4] == pytest.approx(w[4], abs=1e-6)
    sums = sorted((x.term_id, _secs(x.window_start), x.score_sum, x.mentions) for x in r.collect())
    assert sums == sorted((t, s, ss, n) for t, s, _e, ss, n, _r, _c in EXPECTED)


def test_tumbling_and_gapped_windows(mentions):
    tumbling = sorted((x.term_id, _secs(x.window_start), x.mentions) for x in window_totals(mentions, WindowSpec(40, 40)).collect())
    assert tumbling == [("kiwi", 0, 3), ("melon", 0, 1), ("melon", 40, 1)]
    # Slide 60 s, length 20 s: only mentions in [0, 20) and [60, 80) count.
    gapped = sorted((x.term_id, _secs(x.window_start), x.mentions) for x in window_totals(mentions, WindowSpec(20, 60)).collect())
    assert gapped == [("kiwi", 0, 3), ("melon", 0, 1)]


def test_null_time_counts_nowhere(spark):
    p = posts(spark, [(1, None, "kiwi good", "en", 5)])
    m = pipeline.mentions(p, dimensions(spark))
    assert m.count() == 1
    assert window_totals(m).count() == 0


def test_bands_at_the_boundaries(spark):
    rows = [(-7, 10, "danger"), (-2, 3, "warning"), (-1, 4, "warning"), (-1, 5, "info"), (1, 5, "info"), (1, 4, "success")]
    df = spark.createDataFrame([(s, n) for s, n, _ in rows], "s long, n long")
    got = [r.b for r in df.select(rating_band(sigmoid_rating("s", "n")).alias("b")).collect()]
    assert got == [b for *_x, b in rows]
    exact = spark.createDataFrame([(0.2,), (0.4,), (0.6,)], "r double").select(rating_band("r").alias("b"))
    assert [r.b for r in exact.collect()] == ["danger", "warning", "success"]


def test_sigmoid_symmetry(spark):
    df = spark.createDataFrame([(s, n) for s in range(-6, 7) for n in (1, 3, 7)], "s long, n long")
    for r in df.select("s", "n", sigmoid_rating("s", "n").alias("a"), sigmoid_rating(-F.col("s"), "n").alias("b")).collect():
        assert r.a == pytest.approx(1 - r.b, abs=1e-12)
        if r.s == 0:
            assert r.a == 0.5


def _results(spark, rows):
    """rows: (feed, seq, pos, name, sentiment, occurence)."""
    data = [
        (f, seq, dt.datetime.fromtimestamp(seq / 1000, dt.timezone.utc), pos, n, n.title(), s, o, f"https://example.org/{n}.png", None)
        for f, seq, pos, n, s, o in rows
    ]
    return spark.createDataFrame(data, RESULTS)


def test_leaderboard_from_feed(spark):
    # Fixture 5's windows as one feed: kiwi last reported at 56 s, melon at 80 s.
    rows = [("f", int(at(e).timestamp()) * 1000, 0 if t == "kiwi" else 1, t, r, n) for t, _s, e, _ss, n, r, _c in EXPECTED]
    res = _results(spark, rows)
    state = leaderboard.merge_state(None, res)
    board = leaderboard.leaderboard_from_state(state, F.lit(at(100)).cast("timestamp")).collect()
    got = sorted((b.rank, b.term_id, round(b.rating, 6), b.mentions, round(b.change, 6), b.band, b.age_seconds) for b in board)
    assert got == [(1, "kiwi", 0.880797, 1, 0.761594, "success", 44.0), (1, "melon", 0.880797, 1, 0.0, "success", 20.0)]


def test_state_merge_ignores_order_and_replays(spark):
    rows = [("f", 1000 * i, 0, "kiwi", i / 10, i) for i in range(1, 8)] + [("g", 5000, 0, "kiwi", 0.9, 1)]
    whole = leaderboard.merge_state(None, _results(spark, rows)).collect()
    state = None
    for batch in ([rows[5], rows[1]], [rows[6], rows[0], rows[5]], rows[2:5], [rows[7], rows[3]]):
        state = leaderboard.merge_state(state, _results(spark, batch)).cache()
    assert sorted(map(tuple, state.collect()), key=repr) == sorted(map(tuple, whole), key=repr)
    f = [r for r in whole if r.feed == "f"][0]
    assert (f.rating, f.prev_rating, f.last_seq) == (0.7, 0.6, 7000)


def test_snapshot_versions(spark):
    res = _results(spark, [("f", 1000, 0, "kiwi", 0.7, 1), ("f", 1000, 1, "melon", 0.9, 2), ("g", 3000, 0, "kiwi", 0.1, 1)])
    board = leaderboard.leaderboard_from_state(leaderboard.merge_state(None, res), F.lit(at(10)).cast("timestamp"))
    snaps = {r.feed: r for r in leaderboard.snapshot(board, 0).collect()}
    assert snaps["f"].version == 1000 and [e.term_id for e in snaps["f"].entries] == ["melon", "kiwi"]
    assert [r.feed for r in leaderboard.snapshot(board, 2000).collect()] == ["g"]


def test_late_rows_follow_arrival_order(spark):
    # received seconds decide the order; the third post arrives after a post 10 minutes newer.
    p = posts(spark, [(1, 0, "a", "en", 1), (2, 600, "b", "en", 2), (3, 100, "c", "en", 3), (4, 400, "d", "en", 4), (5, None, "e", "en", 5)])
    assert sorted(r.post_id for r in late_rows(p, 300).collect()) == [3]
    assert sorted(r.post_id for r in on_time_rows(p, 300).collect()) == [1, 2, 4]
