"""Drawing documents that resemble a target text collection.

Every run of words is a feature, and features share buckets by a checksum. How
much more often a bucket occurs in the target than in the documents is its
gain. A document weighs the mean gain of its features. A Gumbel number added to
the weight turns the highest scores into a random draw, in which a document's
chance grows with its weight.

Words are found on bytes: one table of 256 bytes puts A to Z in lower case and
turns all separators into spaces. It leaves bytes of other scripts alone. The
checksum of a run is extended word by word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termpulse.llm.tables import written

#: Buckets that features share, and the most words in a feature.
BUCKETS, LONGEST = 10_000, 1
#: Least words of a document that can be drawn, percent of such documents drawn, and the seed of the draw.
LEAST_WORDS, PERCENT, SEED = 20, 10, 2024

WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def feature_hashes(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """The number of words, and the checksum of every run of up to ``longest`` words, joined by spaces."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = list(runs)
    more = [b" " + word for word in words] if longest > 1 else []
    for size in range(1, longest):
        runs = list(map(crc32, more[size:], runs))
        found += runs
    return len(words), found


def bucket_counts(texts: DataFrame, text: str, buckets: int, longest: int) -> Counter:
    """How often features of the texts fall in each bucket. There are at most ``buckets`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for content in batch.column(0):
                total.update([h % buckets for h in feature_hashes(content.as_py(), longest)[1]])
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    counts = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket int, n long")
    return Counter(dict(counts.groupBy("bucket").agg(F.sum("n")).collect()))


def gains(have: Counter, want: Counter, buckets: int) -> list[int]:
    """By how much each bucket is more frequent in ``want``, as a logarithm in thousandths, rounded down."""
    n_have, n_want = float(have.total() + buckets), float(want.total() + buckets)
    return [math.floor(1000 * math.log((want[b] + 1) * n_have / ((have[b] + 1) * n_want))) for b in range(buckets)]


def weights(docs: DataFrame, gain: list[int], longest: int, id_column: str, text: str) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of a document's features, rounded down; 0 without any."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, buckets = shared.value, len(shared.value)
        for batch in batches:
            sizes, numbers, means = [], [], []
            for content in batch.column(1):
                n_words, found = feature_hashes(content.as_py(), longest)
                sizes.append(n_words)
                numbers.append(len(found))
                means.append(sum([table[h % buckets] for h in found]) // max(len(found), 1))
            columns = [batch.column(0), *[pa.array(c, pa.int64()) for c in (sizes, numbers, means)]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    narrow = docs.select(F.col(id_column).cast("long"), F.col(text).cast("binary"))
    return narrow.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel(seed: int, id_column: str) -> F.Column:
    """A Gumbel number in thousandths, rounded down, that the seed and the id determine."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256), 1, 8)
    u = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(u)))


def highest(rows: DataFrame, eligible: F.Column, percent: int) -> DataFrame:
    """``rank`` (from 1) for the highest ``score`` among ``percent`` percent of the eligible rows, ties to the smaller id.

    Rows are counted by score first. Scores are whole numbers of a narrow range,
    so there are few of them, and only rows with one high enough are ordered.
    """
    levels = rows.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = written(levels.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))), "score-levels")
    drawn = percent * (levels.agg(F.sum("n")).first()[0] or 0) // 100
    levels = levels.where(F.col("above") < drawn).select("score", "above")
    least = levels.agg(F.min("score")).first()[0]
    high = eligible & (F.col("score") >= F.lit(least)) if least is not None else F.lit(False)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = rows.where(high).join(levels, "score").withColumn("rank", place)
    first = first.select(*rows.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return first.unionByName(rows.where(~high).withColumn("rank", F.lit(None).cast("long")))


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    ``rank`` numbers the documents drawn, the highest score first; it is null
    for others. Of the documents with ``least_words`` words, ``percent`` percent
    are drawn. A null text has no words and weighs 0. An empty target makes rare
    words weigh more. Rows that repeat an id are drawn together, one rank each.
    """
    have, want = (bucket_counts(t, c, buckets, longest) for t, c in ((docs, text), (target, target_text)))
    weighed = weights(docs, gains(have, want, buckets), longest, id_column, text)
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel(seed, "doc_id")), "importance-scores")
    return highest(scored, F.col("n_words") >= least_words, percent)


def drawn_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents drawn, with all their columns."""
    ids = draw_like(docs, target, id_column=id_column, **options).where("rank IS NOT NULL")
    ids = written(ids.select(F.col("doc_id").alias("__id")).distinct(), "drawn-ids")
    return docs.join(ids, docs[id_column] == ids["__id"], "left_semi")
