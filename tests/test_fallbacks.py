"""Beyond the size bounds, the join-and-regroup paths give the same results."""

from termpulse import config
from termpulse.config import MatchOptions
from termpulse.plans import jobs, pipeline
from termpulse.operators.analytics import co_mentions
from termpulse.operators.windows import window_totals

from .compare import rows_of_spark
from .helpers import dimensions, posts


def test_unbounded_dimensions_give_the_same_mentions(spark, data_dir, monkeypatch):
    base = pipeline.load_dimensions(spark, data_dir)
    p = jobs.posts(spark, data_dir)
    cols = pipeline.MENTION_COLUMNS
    want = rows_of_spark(pipeline.mentions(p, base), cols)
    want_phrases = rows_of_spark(pipeline.mentions(p, base, options=MatchOptions(phrases=True)), cols)
    want_pairs = rows_of_spark(co_mentions(pipeline.term_sets(p, base)), ["term_a", "term_b", "posts", "score_sum"])
    hint = "ResolvedHint"
    assert hint in pipeline.mentions(p, base)._jdf.queryExecution().analyzed().toString()
    monkeypatch.setattr(config, "MAX_INLINE_WORDS", 1)
    monkeypatch.setattr(config, "MAX_BROADCAST_BYTES", 0)
    big = pipeline._load_dimensions(spark, data_dir, True, "last")
    assert big.catalogue.synonym_set is None and big.lexicon.groups is None
    got = pipeline.mentions(p, big)
    assert hint not in got._jdf.queryExecution().analyzed().toString()
    assert rows_of_spark(got, cols) == want
    assert rows_of_spark(pipeline.mentions(p, big, options=MatchOptions(phrases=True)), cols) == want_phrases
    assert rows_of_spark(pipeline.mentions(p.repartition(7), big), cols) == want
    pairs = ["term_a", "term_b", "posts", "score_sum"]
    assert rows_of_spark(co_mentions(pipeline.term_sets(p, big)), pairs) == want_pairs
    totals = ["window_start", "window_end", "term_id", "score_sum", "mentions"]
    assert rows_of_spark(window_totals(got), totals) == rows_of_spark(window_totals(pipeline.mentions(p, base)), totals)


def test_distinct_token_mode_beyond_the_bound(spark, monkeypatch):
    monkeypatch.setattr(config, "MAX_INLINE_WORDS", 1)
    dims = dimensions(spark)
    # Made-up post with two different words of the same score.
    p = posts(spark, [(1, 1, "kiwi good nice"), (2, 1, "kiwi good nice")])
    a = sorted((r.post_id, r.score) for r in pipeline.mentions(p, dims).collect())
    b = sorted((r.post_id, r.score) for r in pipeline.mentions(p, dims, mode="distinct_tokens").collect())
    assert a == [(1, 3), (2, 3)] and b == [(1, 6), (2, 6)]
