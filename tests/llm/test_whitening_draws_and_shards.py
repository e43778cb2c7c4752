"""Whitening, draws by importance and shards on small tables made up for the tests, against plain versions."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from termpulse.llm import sharding, target_sampling, whitening

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TEXTS = [None, "", " .,\n", "One two two", "ÄÖ 北京 É7-x", "a" * 5000, *["same words here again"] * 6, *[f"w{i} w{i % 7} tail of {i}" for i in range(40)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(3)


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return words, [crc32(run.encode()) for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_a_plain_version(spark, docs, longest):
    target = ["w1 w2 tail", None, "two two"]
    found = target_sampling.draw_like(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=3, seed=7, longest=longest, buckets=50
    )
    have, want = (Counter(h % 50 for t in texts for h in features(t, longest)[1]) for texts in (TEXTS, target))
    n_have, n_want = have.total() + 50, want.total() + 50
    gain = [math.floor(1000 * math.log((want[b] + 1) * n_have / ((have[b] + 1) * n_want))) for b in range(50)]
    expected = []
    for i, text in enumerate(TEXTS):
        words, runs = features(text, longest)
        weight = sum(gain[h % 50] for h in runs) // len(runs) if runs else 0
        u = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([i, len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(u)))])
    drawn = sorted((-row[4], row[0]) for row in expected if row[1] >= 3)
    ranks = {i: k + 1 for k, (_, i) in enumerate(drawn[: 30 * len(drawn) // 100])}
    assert sorted(map(list, found.collect())) == [[*row, ranks.get(row[0])] for row in expected]
    kept = target_sampling.drawn_documents(docs, docs.limit(0), percent=100, least_words=1)
    assert kept.columns == docs.columns and kept.count() == sum(bool(features(t, 1)[0]) for t in TEXTS)
    assert target_sampling.draw_like(docs.limit(0), docs).isEmpty()


def test_shards_hold_every_document_once_in_random_order(docs, scratch):
    twice = docs.union(docs.where("doc_id < 4"))
    found = sharding.write_shards(twice, f"{scratch}/a", shards=5, bucket_bytes=300)
    rows = found.collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter({(i, t): 1 + (i < 4) for i, t in enumerate(TEXTS)})
    slots = {k: sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(5)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.5
    again = sharding.write_shards(twice, f"{scratch}/b", shards=5, bucket_bytes=300).collect()
    assert sorted((r["doc_id"], r["shard"], r["slot"]) for r in again) == sorted((r["doc_id"], r["shard"], r["slot"]) for r in rows)
    few = sharding.write_shards(docs.limit(2), f"{scratch}/c", shards=5)
    assert few.count() == 2 and few.agg(F.max("slot")).first()[0] == 0
    assert sharding.write_shards(docs.limit(0), f"{scratch}/d").isEmpty()


def plain_axes(vectors, count):
    x = np.floor(64 * np.array(vectors, "f4").astype("f8"))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return centred, values[::-1][:count], axes[:, ::-1][:, :count]


def test_whitened_vectors_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 40)) * np.linspace(1, 3, 40)).astype("f4").tolist()
    odd = [None, [], [None] * 40, [math.nan] * 40, [math.inf] * 40, [1.0] * 3]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>").repartition(4)
    found = whitening.whitened(rows, components=5).toPandas()  # a block of 21 vectors, less than the 40 dimensions
    centred, values, axes = plain_axes(vectors, 5)
    assert len(found) == 300 * 5 and found["identity_error"].max() < 1e-9
    got = np.zeros((300, 5))
    got[found["vec_id"], found["component"] - 1] = found["whitened"]
    expected = centred @ axes / np.sqrt(values)
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-8
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    first = found[found["component"] == 1].set_index("vec_id").sort_index()
    assert np.allclose(first["deviation"], 300**2 * (centred**2).sum(axis=1), rtol=1e-12)
    assert np.allclose(first["explained"], values[0] / (centred**2).sum() * 300)


def test_equal_vectors_and_ties(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).isEmpty()
    assert whitening.whitened(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], schema)).isEmpty()
    corners = [(i, [float(k == i % 30) for k in range(30)]) for i in range(60)]  # 29 equal eigenvalues and one of 0
    found = whitening.whitened(spark.createDataFrame(corners, schema), components=4).toPandas()
    assert len(found) == 240 and found["identity_error"].max() < 1e-6
    assert np.allclose(found["explained"], 1 / 29)
