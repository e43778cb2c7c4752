"""The sentence classifier, sentence helpers, approximate reports and plan shape."""

import math

import pytest
from pyspark.sql import functions as F

from termpulse.operators import analytics
from termpulse.operators import model as model_ops
from termpulse.plans import jobs, pipeline

from .helpers import LEXICON_LINES, TERM_LINES, dimensions, lines, posts


def test_longest_sentence_rules(spark):
    # Made-up cleaned posts.
    df = spark.createDataFrame(
        [("kiwi is good. kiwi is awful today. ok",), ("kiwi good. awful one. x",), ("no break here",), ("a.b! c? d",)], "cleaned string"
    )
    got = [(r.pos, r.sentence) for r in model_ops.with_longest_sentence(df).collect()]
    assert got == [(1, "kiwi is awful today."), (0, "kiwi good."), (0, "no break here"), (0, "a.b!")]


def test_classifier_accuracy_and_range(spark, data_dir_sf001):
    labeled = jobs.labeled_sentences(spark, data_dir_sf001)
    model = model_ops.train(labeled)
    report = model_ops.accuracy_report(model, labeled).first()
    assert report.test_rows > 0
    if model_ops.training_rows(labeled).count() >= 1000:
        assert report.accuracy >= 0.45
    preds = model_ops.predict(model, labeled.where(model_ops.has_text()).select("sentence_id", "text"))
    assert preds.where(~F.col("predicted").between(0, 4)).count() == 0
    # Equal texts get equal predictions.
    assert preds.groupBy("text").agg(F.count_distinct("predicted").alias("n")).where("n > 1").count() == 0


def test_classifier_without_a_label_stays_in_range(spark):
    # Made-up labelled sentences with labels 1 to 3 only.
    rows = [(i, f"word{i % 3} shared text", i % 3 + 1) for i in range(1, 60)]
    labeled = spark.createDataFrame(rows, "sentence_id long, text string, label int")
    model = model_ops.train(labeled)
    counts = {r.label: r.train_rows for r in model_ops.label_counts(labeled).collect()}
    assert counts[0] == 0 and counts[4] == 0
    p = model_ops.predict(model, labeled.select("text")).select("predicted").distinct().collect()
    assert all(0 <= r.predicted <= 4 for r in p)


def test_approximate_reports_within_bounds(spark, data_dir_sf001):
    dims = pipeline.load_dimensions(spark, data_dir_sf001)
    m = pipeline.mentions(jobs.posts(spark, data_dir_sf001), dims).cache()
    exact = {(r.day, r.term_id): r.authors for r in analytics.daily_summary(m).collect()}
    approx = {(r.day, r.term_id): r.authors_approx for r in analytics.approx_daily_authors(m).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 2)
    scores = {}
    for r in m.select("term_id", "score").collect():
        scores.setdefault(r.term_id, []).append(r.score)
    for r in analytics.approx_quantiles(m).collect():
        s = sorted(scores[r.term_id])
        n = len(s)
        assert r.mentions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(s) if x == v)


def test_heavy_tokens_thresholds(spark, data_dir_sf001):
    dims = pipeline.load_dimensions(spark, data_dir_sf001, with_lexicon=False)
    matched = pipeline.matched_posts(pipeline.prepare(jobs.posts(spark, data_dir_sf001)), dims.catalogue)
    counts = {}
    for r in matched.select(F.explode("tokens").alias("t")).collect():
        counts[r.t] = counts.get(r.t, 0) + 1
    total = sum(counts.values())
    got = {r.token: r.count_approx for r in analytics.heavy_tokens(matched.select("tokens")).collect()}
    for tok, c in counts.items():
        if c >= 0.001 * total:
            assert tok in got
    for tok, c in got.items():
        assert counts[tok] >= 0.0005 * total and abs(c - counts[tok]) <= 0.0005 * total


def test_lexicon_path_has_no_python_and_no_shuffle_before_windows(spark):
    dims = dimensions(spark)
    p = posts(spark, [(1, 1, "kiwi good")])
    plan = pipeline.mentions(p, dims)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    # The posts side is printed before the broadcast (dimension) side.
    posts_side = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in posts_side
    assert "Exchange" not in posts_side


def test_co_mentions_count_copies(spark):
    dims = dimensions(spark)
    # Made-up posts; the first is delivered twice.
    p = posts(spark, [(1, 1, "kiwi melon bad"), (1, 1, "kiwi melon bad"), (2, 2, "kiwi melon watermelon good")])
    got = sorted(tuple(r) for r in analytics.co_mentions(pipeline.term_sets(p, dims)).collect())
    assert got == [("kiwi", "melon", 3, -3), ("kiwi", "watermelon", 1, 3), ("melon", "watermelon", 1, 3)]


def test_posts_score_by_the_class_of_their_longest_sentence(spark, scratch):
    # Made-up labelled sentences and posts; the short sentences hold only lexicon words of the other sign.
    texts = {0: "awful dreadful thing", 2: "plain table", 4: "superb great stuff"}
    labelled = [(5 * i + k + 1, text, label) for i in range(6) for k, (label, text) in enumerate(texts.items())]
    told = [(1, 1, "kiwi superb great stuff. bad"), (2, 2, "kiwi awful dreadful thing. good nice"), (3, 3, "kiwi plain table"), (4, 4, "superb")]
    tables = {
        "posts": posts(spark, told),
        "term_lines": lines(spark, TERM_LINES),
        "lexicon_lines": lines(spark, LEXICON_LINES),
        "labeled_sentences": spark.createDataFrame(labelled, "sentence_id long, text string, label int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    scores = lambda df: {r.post_id: r.score for r in df.collect()}
    assert scores(jobs.model_score(spark, scratch)) == {1: 2, 2: -2, 3: 0, 4: 2}
    assert scores(jobs.score_posts(spark, scratch, scorer="model")) == {1: 2, 2: -2, 3: 0}
    assert scores(jobs.score_posts(spark, scratch)) == {1: -3, 2: -1, 3: 0}
    assert {r.score_sum for r in jobs.model_term_ratings(spark, scratch).where("mentions = 3").collect()} == {0}
    with pytest.raises(ValueError):
        jobs.score_posts(spark, scratch, scorer="other")
    funnel = jobs.filter_funnel_counts(spark, scratch).first()
    assert tuple(funnel) == (4, 4, 4, 3, 3, 0, 2)
