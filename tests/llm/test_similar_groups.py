"""Large groups of near copies made up for the test, against brute force."""

import itertools
import random

from termpulse.llm import ngram_join


def test_group_of_near_copies_with_near_misses(spark):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(120)]
    texts = []
    for i in range(220):
        words = list(base)
        for _ in range(rng.randrange(7)):  # up to 2 changed words make two texts similar, more may not
            words[rng.randrange(120)] = f"x{rng.randrange(400)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"{i}-{k}" for k in range(60)) for i in range(5)] + [texts[0], texts[0] + " end"]
    sets = [set(zip(w, w[1:], w[2:], w[3:])) for w in (t.split() for t in texts)]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = 0
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high], links = low, links + 1
    assert links > 1000 and len({find(i) for i in root}) > 20  # both links and texts left alone
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_documents(docs, 4, 85).collect()}
    assert found == {i: find(i) for i in range(len(texts))}
    kept = ngram_join.one_per_group(docs, 4, 85)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(found.values()))
