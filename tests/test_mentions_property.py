"""Mentions equal a plain-Python reading of the rules on random texts."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from termpulse.plans import pipeline

from .helpers import LEXICON_LINES, TERM_LINES, dimensions, posts

EDGE = re.compile(r"^[^a-z]+|[^a-z]+\Z")
SPACE = re.compile(r"[ \t\n\x0b\f\r]+")
WORDS = ["kiwi", "Kiwi", "KIWI", "gooseberry", "melon", "watermelon", "dragon", "fruit", "good", "nice", "bad",
         "not", "meh", "awful", "fine", "#kiwi", "kiwi,", "x", "é", "1"]
SEPARATORS = [" ", "  ", "\t", "\n", "\x0b", "\xa0", ". ", "! ", ""]


def _catalogue():
    syns = {}
    for line in TERM_LINES:
        f = line.split("\t")
        syns[f[0]] = {s.lower() for s in f[2].split(",") if s}
    return syns


def _lexicon():
    return {line.split("\t")[0]: int(line.split("\t")[1]) for line in LEXICON_LINES}


def expected(texts):
    syns, lex = _catalogue(), _lexicon()
    out = []
    for i, text in enumerate(texts):
        cleaned = EDGE.sub("", text)
        if not cleaned:
            continue
        tokens = {t for t in SPACE.split(cleaned) if t}
        terms = sorted(term for term, ss in syns.items() if ss & tokens)
        score = sum({lex[t] for t in tokens if t in lex})
        out.extend((i, term, score) for term in terms)
    return sorted(out)


TEXT = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=8).map(
    lambda parts: "".join(w + s for w, s in parts)
)


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=12))
def test_mentions_match_plain_reading(spark, texts):
    dims = dimensions(spark)
    # Made-up posts built from catalogue words, sentiment words and odd separators.
    df = posts(spark, [(i, 10, t) for i, t in enumerate(texts)])
    got = sorted((r.post_id, r.term_id, r.score) for r in pipeline.mentions(df, dims).collect())
    assert got == expected(texts)
