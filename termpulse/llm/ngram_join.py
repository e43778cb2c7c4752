"""Documents that share most of their word n-grams, without comparing all with all.

Each text becomes its set of n-gram hashes, and texts with equal sets are one
from then on. The n-grams of a set are ordered from rare to common. If two sets
are similar enough, they share an n-gram among the first few of each, so only
those are joined. A pair found is dropped at once if the sizes are too far
apart, if too little can follow the shared n-gram, or if what follows must
differ too much. For that last filter, the n-grams are parted by ranges of
their hashes: the parities, then the counts of two sets within the ranges tell
how many n-grams only one of them has, at least. What is left is verified once,
on the whole sets.

A group of many near copies would make a pair of any two of them. So each
document is first compared with a few others only, those in the middle of the
groups it may belong to. After that, pairs are only made between documents not
yet connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termpulse.llm.components import components
from termpulse.llm.shingles import shingle_set
from termpulse.llm.tables import join_counted, written

#: Words in an n-gram and the least similarity, in percent of the union.
WORDS = 5
PERCENT = 80

#: Counters for how many documents have an n-gram; n-grams share them by hash, which only affects the order.
COUNTERS = 1 << 20
PARTS = 64
#: Ranges of hashes over which sets are compared by counts.
RANGES = 64
#: Ranges of hashes for which the join itself knows whether a set has an odd number of n-grams there.
PARITIES = 256
#: How many others a document is compared with before all pairs that are left.
PIVOTS = 8

_SKETCH_SHIFT = np.uint64(64 - 20)
_RANGE_SHIFT = np.uint64(64 - 6)
_PARITY_SHIFT = np.uint64(64 - 8)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for doc_id, text in zip(*batch.columns):
        yield doc_id.as_py(), shingle_set(text.as_py(), words)


def document_counts(docs: DataFrame, words: int) -> np.ndarray:
    """About how many documents have the n-grams of each counter, on a logarithmic scale from 0 to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, "i8")
        for batch in batches:
            for _, grams in _sets(batch, words):
                np.add.at(totals, (grams >> _SKETCH_SHIFT).astype("i8"), 1)
        parts = np.minimum(totals, 65535).astype("<u2").reshape(PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS)), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*batch.columns):
                values = np.frombuffer(counts.as_py(), "<u2").astype("i8")
                totals[part.as_py()] = totals.get(part.as_py(), 0) + values
        scaled = [np.minimum(8 * np.log2(1 + t), 255).astype("u1").tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), pa.array(scaled, pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    parts = docs.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    scale = np.zeros((PARTS, COUNTERS // PARTS), "u1")
    for part, counts in parts:
        scale[part] = np.frombuffer(counts, "u1")
    return scale.ravel()


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, digest of the set, its rarest n-grams in order, and counts and parities over ranges of hashes."""
    scale = docs.sparkSession.sparkContext.broadcast(document_counts(docs, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_digest", "prefix", "spread", "parity"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for doc_id, grams in _sets(batch, words):
                n = len(grams)
                first = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((grams, scale.value[(grams >> _SKETCH_SHIFT).astype("i8")]))[:first]
                spread = np.bincount((grams >> _RANGE_SHIFT).astype("i8"), minlength=RANGES).astype("<u4")
                odd = np.bincount((grams >> _PARITY_SHIFT).astype("i8"), minlength=PARITIES) & 1
                digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                rows.append((doc_id, n, digest, grams[order].view("i8"), spread.tobytes(), np.packbits(odd.astype("u1")).view("i8")))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, n_shingles long, set_digest binary, prefix array<long>, spread binary, parity array<long>"
    return docs.mapInArrow(sign, schema)


def _needed(n_a: Column, n_b: Column, percent: int) -> Column:
    """Shared n-grams from which two sets of these sizes are similar."""
    return F.ceil(percent * (n_a + n_b) / (100 + percent))


def _plausible(a: str, b: str, percent: int) -> Column:
    """Sizes close enough, enough n-grams from the shared one on, and few parities that differ.

    Every n-gram that only one of two sets has changes one parity, so no more of them can differ.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    needed = _needed(n_a, n_b, percent)
    words = [F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITIES // 64)]
    close = 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)
    return close & (rest >= needed) & (sum(words[1:], words[0]) <= n_a + n_b - 2 * needed)


def _similar(pairs: DataFrame, docs: DataFrame, spreads: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""

    @F.pandas_udf("long")
    def most_shared(a: pd.Series, b: pd.Series) -> pd.Series:
        counts = [np.frombuffer(b"".join(x), "<u4").reshape(-1, RANGES) for x in (a, b)]
        return pd.Series(np.minimum(*counts).sum(axis=1, dtype="i8"))

    @F.pandas_udf("long")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [len(np.intersect1d(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8"), True)) for x, y in zip(a, b)], dtype="i8"
        )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([g.tobytes() for _, g in _sets(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), grams], ["id", "grams"])

    def both(table: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return rows

    enough = _needed(F.col("n_a"), F.col("n_b"), percent)
    near = both(spreads, pairs, "n", "spread").where(most_shared("spread_a", "spread_b") >= enough)
    near = written(near.select("a", "b", "n_a", "n_b"), "candidate-pairs")
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = join_counted(docs, written(ids, "candidate-ids"), "doc_id", "left_semi")
    grams = written(texts.mapInArrow(sets, "id long, grams binary"), "candidate-sets")
    return written(both(grams, near, "grams").where(shared("grams_a", "grams_b") >= enough).select("a", "b"), "similar-pairs")


def _central_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Up to ``PIVOTS`` pairs per document: with those pivots of its n-grams that it shares most of them with.

    An n-gram's pivot is the document in whose order it comes first. That one
    has the fewest rare n-grams of its own, so it lies in the middle of a group
    of near copies, and all that are similar to anything there tend to be
    similar to it.
    """
    pivots = entries.groupBy("gram").agg(F.min(F.struct("place", "id", "n", "parity")).alias("pivot"))
    pivots = written(pivots.select("gram", "pivot.*"), "pivots")
    met = entries.alias("x").join(pivots.alias("y"), "gram").where(F.col("x.id") != F.col("y.id"))
    met = met.where(_plausible("x", "y", percent)).groupBy(F.col("x.id").alias("id"), F.col("y.id").alias("pivot")).count()
    ranked = F.sort_array(F.collect_list(F.struct("count", "pivot")), asc=False)
    best = met.groupBy("id").agg(F.slice(ranked, 1, PIVOTS).alias("best")).select("id", F.explode("best.pivot").alias("pivot"))
    return best.select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()


def _remaining_pairs(entries: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All pairs from different components that share an n-gram.

    Each n-gram's documents outside its largest component meet all others, so
    a large component is never paired with itself.
    """
    rooted = entries.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    rooted = written(rooted.select(*entries.columns, "root"), "rooted-entries")
    sizes = rooted.groupBy("gram", "root").count().groupBy("gram")
    sizes = sizes.agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("roots"))
    open_ = written(rooted.join(sizes.where("roots > 1").drop("roots"), "gram"), "open-entries")
    met = open_.where("root != main").alias("x").join(open_.alias("y"), "gram").where(F.col("x.root") != F.col("y.root"))
    met = met.where(_plausible("x", "y", percent)).select(F.col("x.id").alias("x"), F.col("y.id").alias("y"))
    return met.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def similar_documents(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if the n-grams they share are at least ``percent``
    percent of those that either has. ``component_id`` is the smallest id
    reachable by links. A text of fewer words is one n-gram; an empty or null
    one has none and is linked with nothing. Rows that repeat an id count as
    one document of several texts.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = written(signatures(docs, words, percent), "signatures")
    first = F.min(F.struct("doc_id", "n_shingles", "prefix", "spread", "parity")).alias("first")
    distinct = signed.where("n_shingles > 0").groupBy("set_digest").agg(first)
    id_and_size = F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n")
    distinct = written(distinct.select("set_digest", *id_and_size, "first.prefix", "first.spread", "first.parity"), "distinct-sets")
    spreads = distinct.select("id", "n", "spread")

    entries = distinct.select("id", F.posexplode("prefix").alias("place", "gram"))
    met = written(entries.groupBy("gram").count().where("count > 1").select("gram"), "shared-grams")
    entries = written(entries.join(met, "gram").join(distinct.select("id", "n", "parity"), "id"), "gram-entries")
    tried = written(_central_pairs(entries, percent), "central-pairs")
    links = _similar(tried, docs, spreads, words, percent)
    roots = components(links).withColumnRenamed("member", "id")
    left = written(_remaining_pairs(entries, roots, percent).join(tried, ["a", "b"], "left_anti"), "remaining-pairs")
    if not left.isEmpty():
        links = links.union(_similar(left, docs, spreads, words, percent))
        roots = components(links).withColumnRenamed("member", "id")

    classes = distinct.select("set_digest", "id").join(roots, "id", "left")
    classes = written(classes.select("set_digest", F.coalesce("root", "id").alias("root")), "set-components")
    return (
        signed.select("doc_id", "n_shingles", "set_digest")
        .join(classes, "set_digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    )


def one_per_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of their component, with all their columns."""
    others = similar_documents(docs, words, percent, id_column, text).where("doc_id != component_id")
    others = written(others.select(F.col("doc_id").alias("__id")).distinct(), "near-copies")
    return join_counted(docs.withColumn("__id", F.col(id_column)), others, "__id", "left_anti").select(*docs.columns)
