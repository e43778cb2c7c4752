"""Operations on small tables made up for the tests, against brute force."""

import hashlib
import itertools
import math

import pytest
from pyspark.sql import functions as F

from termpulse.llm import exact_dedup, host_rules, language_id, ngram_join, repeated_text, source_mix, web_archive

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[:80])
TEXTS = [
    None, "", " \n", "one", "One", "a  b", "ab", LONG, LONG, LONG.replace("w40 ", "x "), LONG.upper(),
    " ".join(WORDS[100:200]), " ".join(WORDS[150:260]), "na " * 200, " ".join(WORDS[100:200]) + " end",
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Odd texts, with null sources and a column named like one that the operations use."""
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    rows = [(i, t, "s" if i % 3 else None, "en", "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, digest string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def by_id(df, column="doc_id"):
    return {r[column]: r.asDict() for r in df.collect()}


def test_exact_duplicates(docs):
    def plain(t):
        return "".join((t or "").split())

    for digest in (exact_dedup.sha256, lambda content: F.length(content).cast("string")):  # the second one clashes
        found = by_id(exact_dedup.exact_duplicates(docs, digest=digest))
        for i, text in enumerate(TEXTS):
            equal = [j for j, other in enumerate(TEXTS) if plain(other) == plain(text)]
            keep = min(equal, key=lambda j: (-len(TEXTS[j] or ""), j))
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (keep, len(equal), keep == i)
    assert found.keys() == set(range(len(TEXTS)))
    kept = exact_dedup.first_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({plain(t) for t in TEXTS})


def test_exact_duplicates_in_batches(spark, tmp_path):
    batches = [TEXTS[:8], ["a b", "ab ", "xy", None], [LONG + "  ", "yx", "one", "xy"]]
    tables = []
    for n, texts in enumerate(batches):
        path = str(tmp_path / f"part [{n}]" / "documents")  # a name that would be a pattern
        rows = [(10 * n + i, t) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, "doc_id long, text string").repartition(2).write.parquet(path)
        tables.append(spark.read.parquet(path.replace("[", "\\[").replace("]", "\\]")))
    texts = {10 * n + i: t or "" for n, batch in enumerate(batches) for i, t in enumerate(batch)}
    equal = {i: [j for j in texts if "".join(texts[j].split()) == "".join(t.split())] for i, t in texts.items()}
    keep = {i: min(same, key=lambda j: (-len(texts[j]), j)) for i, same in equal.items()}
    short = F.length("content") < 5  # short texts clash, others don't
    for table in [*tables, tables[-1]]:  # the last batch comes again, as after a failure
        rows = exact_dedup.exact_duplicates(
            table, str(tmp_path / "state"), digest=lambda c: F.when(short, F.length(c).cast("string")).otherwise(F.sha2(c, 256))
        ).collect()
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert len(rows) == len(texts)
    assert found == {i: (keep[i], len(equal[i]), keep[i] == i) for i in texts}


def test_similar_documents(docs):
    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words)} if 0 < len(words) < 4 else set(zip(words, words[1:], words[2:], words[3:])))
    root = list(range(len(TEXTS)))
    for a, b in itertools.combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = by_id(ngram_join.similar_documents(docs, 4, 85))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(TEXTS))] == [(len(s), r) for s, r in zip(sets, root)]


def test_repeated_passages(docs):
    seen = set()
    found = by_id(repeated_text.without_repeats(docs))
    for i, text in enumerate(TEXTS):
        content = (text or "").encode()
        gone = bytearray(len(content))
        for at in range(len(content) - 99):
            part = content[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(c for c, g in zip(content, gone) if not g)
        assert (found[i]["n_removed"], found[i]["kept_sha256"]) == (sum(gone), hashlib.sha256(kept).hexdigest()), i


def test_rows_that_share_an_id_keep_their_passages(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (3, None), (3, LONG), (4, LONG + " end")]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = len(LONG)
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in found) == [
        (1, size, 0), (1, size, 0), (2, size, 0), (3, 0, 0), (3, size, 0), (4, size + 4, size),
    ]


def test_host_rules(spark, docs):
    hosts = ["bad"] * 40 + ["good"] * 40 + [None] * 2
    texts = [LONG if i in (0, 81) or 40 <= i < 80 else "short" for i in range(82)]
    rows = spark.createDataFrame(list(zip(range(82), texts, hosts)), "doc_id long, text string, source string")
    found = by_id(host_rules.rate_documents(rows))
    assert found[0]["kept"] is False and found[0]["base_failed"] is False  # nearly all texts of its host fail
    assert sorted(i for i in found if found[i]["kept"]) == [*range(40, 80), 81]
    assert sorted(r["doc_id"] for r in host_rules.accepted(rows).collect()) == [*range(40, 80), 81]
    assert host_rules.accepted(docs).columns == docs.columns


def test_source_mix_repeats_by_weight(spark, docs):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    counts = {r[0]: r[1] for r in source_mix.mix(many, {"a": 1, "b": 1}).groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(10000, rel=0.05) and counts["b"] == pytest.approx(10000, rel=0.05)
    assert source_mix.mix(many, {"a": 1}).where("source = 'b'").isEmpty()
    assert set(docs.columns) < set(source_mix.mix(docs).columns)


def test_small_sources_reach_their_weight(spark):
    source = F.when(F.col("id") % 100 == 0, "a").when(F.col("id") == 1, "empty").otherwise("b")
    text = F.when(F.col("id") == 1, "").otherwise("text")
    many = spark.range(20000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"))
    weights = {"a": 1, "b": 1, "empty": 1}
    counts = {r[0]: r[1] for r in source_mix.mix(many, weights).groupBy("source").count().collect()}
    assert counts == {"a": pytest.approx(10000, rel=0.05), "b": pytest.approx(10000, rel=0.05)}
    assert source_mix.mix(many, weights, max_repetitions=4).where("source = 'a'").count() == pytest.approx(800, rel=0.2)


def test_poisson_quantiles_of_small_and_large_means(spark):
    cases = [(m, u) for m in (0.0, 0.3, 4.0, 499.0, 501.0, 800.0, 90000.0) for u in (0.0001, 0.3, 0.5, 0.97, 0.99999)]
    found = spark.createDataFrame(cases, "mean double, u double").select("mean", "u", source_mix.poisson_quantile(F.col("mean"), F.col("u")))
    for mean, u, count in found.collect():
        def below(n):
            return math.fsum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(n)) if mean else float(n > 0)

        assert below(count) <= u < below(count + 1)


def test_archived_pages_refer_to_their_first_copy(spark):
    pages = [(1, None, None), (2, "http://a.example/b c", "x" * 150), (3, "u", "x" * 150), (4, "u", "y"), (5, "u", "y")]
    found = by_id(web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert [(found[i]["record_type"], found[i]["refers_to"], found[i]["payload_bytes"]) for i in range(1, 6)] == [
        ("response", None, 0), ("response", None, 150), ("revisit", 2, 150), ("response", None, 1), ("response", None, 1),
    ]


def test_languages_without_letters_or_labels(docs):
    found = by_id(language_id.identify(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r["lang_pred"] for r in found.values()} == {"und"}


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (host_rules.rate_documents(none), ngram_join.similar_documents(none), repeated_text.without_repeats(none), source_mix.mix(none), language_id.identify(none)):
        assert result.count() == 0
