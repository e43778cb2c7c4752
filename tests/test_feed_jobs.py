"""Jobs over result feeds, against plain loops on feeds made up for the tests."""

import json
import random

from pyspark.sql import functions as F

from termpulse.operators import analytics, feed_checks, leaderboard, reigns
from termpulse.plans import feed_jobs, jobs
from termpulse.schemas import FEED
from termpulse.sources.feeds import decode_records

from .compare import rows_of_spark
from .helpers import at


def feed(spark, records):
    """records: (feed, second, [(name, sentiment), ...] or a payload)."""
    rows = []
    for name, second, results in records:
        made = results if isinstance(results, str) else json.dumps([{"name": n, "sentiment": s, "occurence": 1} for n, s in results])
        rows.append((name, int(at(second).timestamp() * 1000), at(second), made))
    return spark.createDataFrame(rows, FEED)


def random_feed(seed=4, n=150):
    rng = random.Random(seed)
    draw = lambda: (rng.choice("abcdef"), rng.randrange(6) / 5)
    return [(f, 7 * i, [draw() for _ in range(rng.randrange(4))]) for f in ("x", "y") for i in range(n)]


def plain_reigns(records):
    out = []
    for name in sorted({r[0] for r in records}):
        board, leading = {}, {}
        for _, second, results in (r for r in records if r[0] == name):
            board.update(results)
            best = max(board.values(), default=0)
            now = {n for n, s in board.items() if s == best}
            out += [(name, n, leading.pop(n), second) for n in sorted(leading.keys() - now)]
            leading.update({n: second for n in now if n not in leading})
        out += [(name, n, start, None) for n, start in leading.items()]
    return sorted(out, key=repr)


def test_leader_reigns_equal_a_plain_loop(spark):
    records = random_feed()
    shuffled = feed(spark, random.Random(1).sample(records, len(records)) + records[:9])  # any order, some twice
    for size in (10, 10**6):  # many ranges and a single one
        got = reigns.leader_reigns(decode_records(shuffled)[0], size).collect()
        second = lambda t: None if t is None else round(t.timestamp() - at(0).replace(tzinfo=None).timestamp())
        assert sorted(((r.feed, r.term_id, second(r.led_from), second(r.led_until)) for r in got), key=repr) == plain_reigns(records)
        assert all(r.from_seq == int(at(second(r.led_from)).timestamp() * 1000) for r in got)


def test_long_gaps_count_each_mention_once(spark):
    records = [("x", s, [("a", 0.5)]) for s in (0, 30, 5000)] + [("x", 5000, "null"), ("y", 10, [("b", 0.5)]), ("z", 10, [])]
    arrivals = [(t, s) for t in "ab" for s in (-5, 0, 29, 30, 700, 700, 4959.5, 4960, 4999, 5001, 8960, 8961)]
    matches = spark.createDataFrame([(t, at(s)) for t, s in arrivals], "term_id string, received_at timestamp")
    table = feed(spark, records)
    as_of = int(at(9000).timestamp()) * 1_000_000
    terms = decode_records(table)[0].select("feed", F.col("name").alias("term_id")).distinct()
    gaps = feed_checks.quiet_stretches(table, 40, as_of)
    got = rows_of_spark(feed_checks.unreported_mentions(gaps, matches, terms), ["feed", "gap_start", "gap_end", "mentions"])
    us = lambda s: int(at(s).timestamp() * 1_000_000)
    # 4960 + 40 is the time of the next record, so that mention is reported; 8961 is too recent to tell.
    assert got == [("x", us(30), us(5000), 4), ("x", us(5000), None, 2), ("y", us(10), None, 9)]


def test_compacted_feeds_give_the_same_leaderboard(spark, data_dir, scratch):
    compacted = feed_jobs.compact_feed(spark, data_dir, f"{scratch}/once")
    again = feed_jobs.compact_feed(spark, f"{scratch}/once", f"{scratch}/twice")
    columns = ["feed", "seq", "emitted_at", "payload"]
    assert 0 < compacted.count() < jobs.feed_table(spark, data_dir).count()
    assert rows_of_spark(again, columns) == rows_of_spark(compacted, columns)
    as_of = at(0)
    boards = [jobs.feed_leaderboard(spark, d, as_of) for d in (data_dir, f"{scratch}/once")]
    assert rows_of_spark(boards[0], leaderboard.LEADERBOARD_COLUMNS) == rows_of_spark(boards[1], leaderboard.LEADERBOARD_COLUMNS)


def test_a_backfilled_feed_is_confirmed(spark, data_dir, scratch):
    ratings = jobs.backfill_term_ratings(spark, data_dir, out_dir=scratch)
    audit = feed_checks.audit(spark.read.parquet(f"{scratch}/feed"), ratings, 8).collect()
    assert audit and sum(r.confirmed for r in audit) == ratings.count()
    assert not any(r.wrong or r.unfounded or r.missing for r in audit)


def test_payloads_that_close_brackets_or_repeat_keys(spark):
    payloads = ['[{"name":"a","sentiment":0.5}],5] junk', '[{"name":"a","sentiment":0.1,"sentiment":0.7}]', '[1],"b":[2]', "[] ", '{"name":"a"}']
    results, quarantine = decode_records(feed(spark, [("x", i, p) for i, p in enumerate(payloads)]))
    assert [(r.seq, r.sentiment) for r in results.collect()] == [(int(at(1).timestamp() * 1000), 0.7)]
    reasons = {round(r.seq / 1000 - at(0).timestamp()): r.reason for r in quarantine.collect()}
    assert reasons == {0: "invalid_json", 2: "invalid_json", 4: "not_array"}


def test_frequent_tokens_keep_their_error_bounds(spark):
    rng = random.Random(2)
    lists = [list({f"t{min(int(rng.expovariate(0.02)), 5000)}" for _ in range(12)} | {f"rare{i}"}) for i in range(4000)]
    exact = {}
    for tokens in lists:
        for t in tokens:
            exact[t] = exact.get(t, 0) + 1
    total = sum(exact.values())
    table = spark.createDataFrame([(x,) for x in lists], "tokens array<string>").repartition(7)
    got = {r.token: r.count_approx for r in analytics.heavy_tokens(table).collect()}
    assert {t for t, n in exact.items() if n >= 0.001 * total} <= got.keys()
    assert all(exact[t] >= 0.0005 * total and abs(exact[t] - n) <= 0.0005 * total for t, n in got.items())
    assert analytics.heavy_tokens(table.limit(0)).isEmpty()
