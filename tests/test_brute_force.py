"""Jobs without reference SQL, checked against plain Python over the same rows."""

import re
from collections import Counter

from pyspark.sql import functions as F

from termpulse import config
from termpulse.plans import jobs

SENTENCE_BREAK = re.compile(r"(?<=[.!?])[ \t\n\x0b\f\r]+")


def test_filter_keywords_brute_force_and_law(spark, data_dir):
    terms = jobs.read_terms(spark, data_dir)
    keywords = {r.k for r in terms.select(F.explode(F.transform("synonyms", lambda s: F.lower(s))).alias("k")).collect() if r.k}
    rows = jobs.posts(spark, data_dir).select("post_id", "received_at", F.lower("text").alias("low")).collect()
    want = Counter((r.post_id, r.received_at) for r in rows if r.low is not None and any(k in r.low for k in keywords))
    got = Counter((r.post_id, r.received_at) for r in jobs.filter_keywords(spark, data_dir).collect())
    assert got == want
    matched = Counter((r.post_id, r.received_at) for r in jobs.matching_posts(spark, data_dir).collect())
    assert not (matched - got)


def test_filter_keywords_joins_a_long_list(spark, data_dir, monkeypatch):
    want = jobs.filter_keywords(spark, data_dir)
    rows = Counter((r.post_id, r.received_at) for r in want.collect())
    monkeypatch.setattr(config, "MAX_INLINE_WORDS", 1)
    got = jobs.filter_keywords(spark, data_dir)
    assert got.columns == want.columns and Counter((r.post_id, r.received_at) for r in got.collect()) == rows


def test_split_and_longest_sentence_brute_force(spark, data_dir):
    posts = jobs.drop_empty(spark, data_dir).collect()
    want_split = Counter()
    want_longest = Counter()
    for p in posts:
        pieces = [x for x in SENTENCE_BREAK.split(p.cleaned) if x != ""]
        for i, s in enumerate(pieces):
            want_split[(p.post_id, p.received_at, i, s)] += 1
        best = max(range(len(pieces)), key=lambda i: (len(pieces[i]), -i))
        want_longest[(p.post_id, p.received_at, best, pieces[best])] += 1
    got_split = Counter(tuple(r) for r in jobs.split_sentences(spark, data_dir).collect())
    got_longest = Counter(tuple(r) for r in jobs.longest_sentence(spark, data_dir).collect())
    assert got_split == want_split
    assert got_longest == want_longest


def test_quarantines_match_the_rules(spark, data_dir):
    tq = {r.line_no for r in jobs.term_quarantine(spark, data_dir).collect()}
    lines = jobs.read_terms(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir}/term_lines.parquet").collect()
    for r in raw:
        f = r.line.split("\t")
        bad = r.line != "" and (len(f) < 4 or f[0] == "" or f[3] == "")
        assert (r.line_no in tq) == bad
    assert lines.count() == len({r.line.split("\t")[0] for r in raw if r.line != "" and r.line_no not in tq})
