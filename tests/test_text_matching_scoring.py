"""Cleaning, tokenizing, matching and lexicon scoring on made-up posts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termpulse.config import MatchOptions
from termpulse.functions.text import clean_text, token_set
from termpulse.plans import pipeline

from .helpers import dimensions, posts

# text, cleaned, matched terms (None: dropped before matching), score by distinct values, score by distinct tokens
CASES = [
    ("kiwi good", "kiwi good", ["kiwi"], 3, 3),
    ("kiwi", "kiwi", ["kiwi"], 0, 0),
    ("Kiwi is good", "iwi is good", [], None, None),
    ("kiwi is GOOD", "kiwi is", ["kiwi"], 0, 0),
    ("KIWI 123", "", None, None, None),
    ("my Kiwi is good", "my Kiwi is good", [], None, None),
    ("a kiwi, good", "a kiwi, good", [], None, None),
    ("a #kiwi good", "a #kiwi good", [], None, None),
    ("#kiwi good!!!", "kiwi good", ["kiwi"], 3, 3),
    ("dragon fruit good", "dragon fruit good", [], None, None),
    ("kiwi not good", "kiwi not good", ["kiwi"], 3, 3),
    ("kiwi good nice", "kiwi good nice", ["kiwi"], 3, 6),
    ("kiwi good good", "kiwi good good", ["kiwi"], 3, 3),
    ("kiwi gooseberry fine", "kiwi gooseberry fine", ["kiwi"], 1, 1),
    ("kiwi melon bad", "kiwi melon bad", ["kiwi", "melon"], -3, -3),
    ("watermelon awful", "watermelon awful", ["watermelon"], -4, -4),
    ("kiwi\tgood\nmeh\n", "kiwi\tgood\nmeh", ["kiwi"], 2, 2),
    ("kiwi\xa0good", "kiwi\xa0good", [], None, None),
    ("", "", None, None, None),
]


@pytest.fixture(scope="module")
def dims(spark):
    return dimensions(spark)


@pytest.fixture(scope="module")
def case_posts(spark):
    return posts(spark, [(i, 10, text) for i, (text, *_rest) in enumerate(CASES)] + [(99, 10, None)])


def test_clean(case_posts):
    got = {r.post_id: r.c for r in case_posts.select("post_id", clean_text("text").alias("c")).collect()}
    for i, (_text, cleaned, *_rest) in enumerate(CASES):
        assert got[i] == cleaned, CASES[i]
    assert got[99] is None


def test_match_and_score(case_posts, dims):
    for mode, col in (("distinct_scores", 3), ("distinct_tokens", 4)):
        m = pipeline.mentions(case_posts, dims, mode=mode).collect()
        terms: dict[int, list[str]] = {}
        scores: dict[int, int] = {}
        for r in m:
            terms.setdefault(r.post_id, []).append(r.term_id)
            scores[r.post_id] = r.score
        for i, case in enumerate(CASES):
            want = case[2] or []
            assert sorted(terms.get(i, [])) == sorted(want), case
            if want:
                assert scores[i] == case[col], (mode, case)


def test_language_filter_drops_other_and_null_lang(spark, dims):
    p = posts(spark, [(1, 1, "kiwi good", "en"), (2, 1, "kiwi good", "fr"), (3, 1, "kiwi good", None), (4, 1, "kiwi good", "EN")])
    assert [r.post_id for r in pipeline.mentions(p, dims).collect()] == [1]


def test_repeated_rows_are_kept(spark, dims):
    p = posts(spark, [(1, 1, "kiwi good"), (1, 1, "kiwi good")])
    assert pipeline.mentions(p, dims).count() == 2


def test_case_folding_counts_capitals(spark, dims):
    p = posts(spark, [(1, 1, "Kiwi is GOOD")])
    rows = pipeline.mentions(p, dims, options=MatchOptions(case_fold=True)).collect()
    assert [(r.term_id, r.score) for r in rows] == [("kiwi", 3)]


def test_phrases_match_multi_word_synonyms(spark, dims):
    p = posts(spark, [(1, 1, "dragon fruit good"), (2, 1, "dragon  fruit"), (3, 1, "fruit dragon"), (4, 1, "kiwi good")])
    rows = pipeline.mentions(p, dims, options=MatchOptions(phrases=True)).collect()
    assert sorted((r.post_id, r.term_id) for r in rows) == [(1, "pitaya"), (2, "pitaya"), (4, "kiwi")]


def test_synonym_with_a_space_never_matches_as_a_word(spark):
    # A made-up catalogue line whose second synonym starts with a space.
    d = dimensions(spark, ["najun\tNajun\tnajun, najuns\thttps://example.org/n.png"])
    p = posts(spark, [(1, 1, "these najuns"), (2, 1, "one najun")])
    assert [r.post_id for r in pipeline.mentions(p, d).collect()] == [2]
    rows = pipeline.mentions(p, d, options=MatchOptions(phrases=True)).collect()
    assert sorted(r.post_id for r in rows) == [1, 2]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abcXYZ .!#\t\n\xa0é1")), max_size=30))
def test_clean_is_idempotent_and_edges_are_letters(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    once = df.select(clean_text("text").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    a, b = once.first().c, twice.first().c
    assert a == b
    if a:
        assert "a" <= a[0] <= "z" and "a" <= a[-1] <= "z"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["kiwi", "good", "bad", "melon", "x"]), min_size=1, max_size=6))
def test_repeating_a_token_changes_nothing(spark, words):
    dims = dimensions(spark)
    text = " ".join(words)
    doubled = " ".join(words + words[:1])
    p = posts(spark, [(1, 1, text), (2, 1, doubled)])
    rows = pipeline.mentions(p, dims).collect()
    one = sorted((r.term_id, r.score) for r in rows if r.post_id == 1)
    two = sorted((r.term_id, r.score) for r in rows if r.post_id == 2)
    assert one == two


def test_token_set_is_sorted_and_distinct(spark):
    df = spark.createDataFrame([("b a b\tc",)], "text string")
    assert df.select(token_set("text").alias("t")).first().t == ["a", "b", "c"]
