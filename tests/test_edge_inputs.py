"""Malformed lines and records, a class without training rows, and posts without times."""

import datetime as dt

import pytest

from termpulse.operators import model
from termpulse.operators.analytics import stale_terms
from termpulse.schemas import FEED
from termpulse.sources.catalogue import parse_lexicon
from termpulse.sources.feeds import decode_records

from .helpers import lines


def test_a_score_ends_with_its_digits(spark):
    words, bad = parse_lexicon(lines(spark, ["good\t3", "bad\t-3\r", "odd\t3\n"]))
    assert [r.word for r in words.collect()] == ["good"]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3]


# Payloads made up for the test: one is whole, the others are damaged.
@pytest.mark.parametrize(
    "payload, reason",
    [
        ('[{"name":"a","sentiment":0.5}]', None),
        ("[]", None),
        ("[] trailing", "invalid_json"),
        ("[1][2]", "invalid_json"),
        ("[1],[2]", "invalid_json"),
        ("", "invalid_json"),
        ('{"name":"a"}', "not_array"),
        (None, "null_payload"),
    ],
)
def test_a_payload_is_one_array(spark, payload, reason):
    row = [("f", 1, dt.datetime(2024, 1, 1), payload)]
    _, bad = decode_records(spark.createDataFrame(row, FEED))
    assert [r.reason for r in bad.collect()] == ([reason] if reason else [])


def test_classes_are_predicted_as_themselves(spark):
    words = {0: "awful", 2: "table", 3: "nice", 4: "superb"}  # nothing is labelled 1
    rows = [(5 * i + k, f"{word} {word}", label) for i in range(20) for k, (label, word) in enumerate(words.items(), 1)]
    labeled = spark.createDataFrame(rows, "sentence_id long, text string, label int")
    predicted = model.predict(model.train(labeled), labeled).select("label", "predicted").distinct().collect()
    assert sorted(map(tuple, predicted)) == [(k, k) for k in words]


def test_without_training_rows_every_sentence_is_neutral(spark):
    none = spark.createDataFrame([], "sentence_id long, text string, label int")
    some = spark.createDataFrame([("awful",)], "text string")
    assert [r.predicted for r in model.predict(model.train(none), some).collect()] == [2]


def test_terms_are_stale_when_no_post_has_a_time(spark):
    terms = spark.createDataFrame([("kiwi",)], "term_id string")
    mentions = spark.createDataFrame([], "term_id string, ts timestamp")
    assert [tuple(r) for r in stale_terms(terms, mentions, None, 60).collect()] == [("kiwi", None, None)]
