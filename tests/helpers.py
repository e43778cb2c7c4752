"""Small made-up catalogues, lexicons and posts for the tests."""

from __future__ import annotations

import datetime as dt

from termpulse.operators.dims import Catalogue, Lexicon
from termpulse.plans.pipeline import Dimensions
from termpulse.schemas import LINES, POSTS
from termpulse.sources.catalogue import parse_lexicon, parse_terms

# A made-up catalogue: several synonyms for one term, a multi-word synonym, one name inside another.
TERM_LINES = [
    "kiwi\tKiwi\tkiwi,gooseberry\thttps://example.org/kiwi.jpg",
    "pitaya\tPitaya\tdragon fruit,pitaya\thttps://example.org/pitaya.jpg",
    "melon\tMelon\tmelon\thttps://example.org/melon.jpg",
    "watermelon\tWatermelon\twatermelon\thttps://example.org/watermelon.jpg",
]

# A made-up lexicon, including a multi-word entry that can never equal a token.
LEXICON_LINES = ["good\t3", "nice\t3", "fine\t1", "meh\t-1", "not good\t-2", "bad\t-3", "awful\t-4"]

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def lines(spark, rows):
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(rows)], LINES)


def dimensions(spark, term_lines=TERM_LINES, lexicon_lines=LEXICON_LINES) -> Dimensions:
    terms, tq = parse_terms(lines(spark, term_lines))
    words, lq = parse_lexicon(lines(spark, lexicon_lines))
    return Dimensions(Catalogue.build(terms.cache()), Lexicon.build(words.cache()), tq, lq)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def posts(spark, rows):
    """rows: (post_id, seconds after 2024-01-01, text[, lang[, received seconds[, user_id]]])."""
    out = []
    for r in rows:
        pid, sec, text = r[0], r[1], r[2]
        lang = r[3] if len(r) > 3 else "en"
        recv = r[4] if len(r) > 4 else sec
        user = r[5] if len(r) > 5 else 1
        out.append((pid, None if sec is None else at(sec), at(recv), user, lang, text, None))
    return spark.createDataFrame(out, POSTS)
