"""Catalogue and lexicon parsing, feed decoding and the JSON result format."""

import datetime as dt
import json

from pyspark.sql import functions as F

from termpulse.functions.results import result_json, result_json_line
from termpulse.operators.feed import feed_records
from termpulse.schemas import FEED
from termpulse.sources.catalogue import parse_lexicon, parse_terms, read_text_lines
from termpulse.sources.feeds import decode_records

from .helpers import lines


def test_terms_loader_cases(spark):
    # Made-up catalogue lines covering the loader's rules.
    rows = [
        "kiwi\tKiwi\tkiwi,gooseberry\thttps://example.org/kiwi.jpg",
        "",
        "melon\tMelon\tx,y,,\thttps://example.org/melon.jpg\textra",
        "fig\tFig\tx, y\thttps://example.org/fig.jpg",
        "short\tShort",
        "noimg\tNo image\tnoimg\t",
        "\tNo id\tx\thttps://example.org/x.jpg",
        "kiwi\tKiwi 2\tkiwi\thttps://example.org/kiwi2.jpg",
    ]
    terms, quarantine = parse_terms(lines(spark, rows))
    t = {r.term_id: r for r in terms.collect()}
    assert sorted(t) == ["fig", "kiwi", "melon"]
    assert t["kiwi"].display_name == "Kiwi 2" and t["kiwi"].line_no == 8
    assert t["melon"].synonyms == ["x", "y"]
    assert t["fig"].synonyms == ["x", " y"]
    q = sorted((r.line_no, r.reason) for r in quarantine.collect())
    assert q == [(5, "too_few_fields"), (6, "empty_image_url"), (7, "empty_term_id")]


def test_lexicon_loader_cases(spark):
    rows = ["good\t3", "bad\t-3", "good\t1", "nice\tx", "word", "", "Good\t2", "big\t99999999999", "extra\t2\tnote"]
    last, quarantine = parse_lexicon(lines(spark, rows))
    first, _ = parse_lexicon(lines(spark, rows), keep="first")
    assert {r.word: r.score for r in last.collect()} == {"good": 1, "bad": -3, "Good": 2, "extra": 2}
    assert {r.word: r.score for r in first.collect()}["good"] == 3
    assert sorted((r.line_no, r.reason) for r in quarantine.collect()) == [(4, "bad_score"), (5, "too_few_fields"), (8, "bad_score")]


def test_raw_text_lines(spark, scratch):
    path = f"{scratch}/terms.tsv"
    with open(path, "w") as fh:
        fh.write("a\tA\ta\thttps://example.org/a.png\n\nb\tB\tb\thttps://example.org/b.png")
    got = [(r.line_no, r.line) for r in read_text_lines(spark, path).orderBy("line_no").collect()]
    assert got == [(1, "a\tA\ta\thttps://example.org/a.png"), (2, ""), (3, "b\tB\tb\thttps://example.org/b.png")]


def _ratings(spark):
    # Made-up window ratings, with a quoted and a non-ASCII display name.
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 40), "kiwi", 'The "Kiwi" Club', "https://example.org/kiwi.jpg", 0.5, 2),
        (dt.datetime(2024, 1, 1, 0, 0, 40), "apple", "Äpfel", "https://example.org/a.jpg", 0.25, 1),
        (dt.datetime(2024, 1, 1, 0, 0, 48), "kiwi", 'The "Kiwi" Club', "https://example.org/kiwi.jpg", 0.75, 3),
    ]
    return spark.createDataFrame(rows, "window_end timestamp, term_id string, display_name string, image_url string, rating double, mentions long")


def test_result_json_key_order_and_escaping(spark):
    r = _ratings(spark).select(result_json().alias("j"), result_json_line().alias("l")).collect()
    obj = json.loads(r[0].j)
    assert list(obj) == ["name", "displayName", "sentiment", "occurence", "image"]
    assert obj["displayName"] == 'The "Kiwi" Club'
    assert json.loads(r[0].l) == [obj]


def test_feed_round_trip_and_independent_feeds(spark):
    recs = feed_records(_ratings(spark), "primary").unionByName(feed_records(_ratings(spark).where("term_id = 'kiwi'"), "secondary"))
    decoded, quarantine = decode_records(recs.select("feed", "seq", "emitted_at", "payload"))
    assert quarantine.count() == 0
    got = sorted((r.feed, r.seq, r.pos, r.name, r.display_name, r.sentiment, r.occurence, r.retweets) for r in decoded.collect())
    assert got[0] == ("primary", got[0][1], 0, "apple", "Äpfel", 0.25, 1, None)
    assert ("primary", got[1][1], 1, "kiwi", 'The "Kiwi" Club', 0.5, 2, None) in got
    assert sum(1 for g in got if g[0] == "secondary") == 2


def test_feed_decoding_quarantines_and_skips(spark):
    # Made-up feed records: good, duplicate, truncated, unescaped quote, not an array, null, odd elements.
    t = dt.datetime(2024, 1, 1)
    payloads = [
        ("f", 1, '[{"name":"a","sentiment":0.5,"occurence":1,"image":"i"}]'),
        ("f", 1, '[{"name":"a","sentiment":0.5,"occurence":1,"image":"i"}]'),
        ("f", 2, '[{"name":"a","sentiment":0.5'),
        ("f", 3, '[{"name":"The "A" Club","sentiment":0.5}]'),
        ("f", 4, '{"name":"a","sentiment":0.5}'),
        ("f", 5, None),
        ("f", 6, '[3, {"name":5,"sentiment":0.1}, {"name":"b","sentiment":"x"}, {"name":"c","sentiment":1,"retweets":7}]'),
        ("f", 7, "[]"),
    ]
    df = spark.createDataFrame([(f, s, t, p) for f, s, p in payloads], FEED)
    decoded, quarantine = decode_records(df)
    assert sorted((r.seq, r.pos, r.name, r.retweets) for r in decoded.collect()) == [(1, 0, "a", None), (6, 3, "c", 7)]
    assert sorted((r.seq, r.reason) for r in quarantine.collect()) == [
        (2, "invalid_json"), (3, "invalid_json"), (4, "not_array"), (5, "null_payload")
    ]
