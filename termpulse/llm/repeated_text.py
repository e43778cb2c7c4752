"""Passages that occur earlier in the corpus, found with merged Burrows-Wheeler transforms.

A string of ``LENGTH`` bytes can only repeat where a shorter anchor inside it
does: the one with the smallest hash, which the string alone decides. So each
text is first cut into stretches whose strings have one anchor in common, and
only stretches whose anchor occurs elsewhere, too, go on. Equal stretches are reduced to their
first occurrence. All different ones around an anchor meet in one task.

There, shards of stretches are sorted into Burrows-Wheeler transforms of their
own and merged without sorting suffixes again: starting from the shards side by
side, each round puts all suffixes in order of one more byte, by following
every row to that of the byte before. Rows that a round leaves in one interval
have a common prefix of as many bytes as there were rounds. A row alone in its
interval is settled, and so is the one before it in the next round, so only
the others go on; after ``LENGTH`` rounds, they are the repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse.llm.shingles import rolling_sums, span_hashes
from termpulse.llm.tables import join_counted, written

#: Bytes of a string that counts as repeated.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 48
#: Bytes in a transform that is sorted by itself, and bytes merged together unless one anchor has more.
SHARD_BYTES, MERGED_BYTES = 32 << 10, 128 << 10

#: Ends a stretch; no UTF-8 text has this byte.
END = 255


def stretches(content: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first string and number of strings of each stretch of a text."""
    if len(content) < LENGTH:
        return (np.empty(0, "u8"), np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8"))
    sums = rolling_sums(content)
    places = np.arange(len(content) - ANCHOR + 1)
    anchors = span_hashes(sums, places, places + ANCHOR)
    least = anchors
    window, span = LENGTH - ANCHOR + 1, 1
    while span < window:  # minima over twice as many anchors each time
        step = min(span, window - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    passed = anchors[: len(least) - 1] == least[:-1]  # the next string begins behind this one's anchor
    starts = np.flatnonzero(np.concatenate([[True], passed | (least[1:] != least[:-1])]))
    counts = np.diff(np.append(starts, len(least)))
    return least[starts], span_hashes(sums, starts, starts + counts - 1 + LENGTH), starts, counts


class Transform:
    """The Burrows-Wheeler transform of some stretches: for each suffix in order, where it begins, the byte before it and the row of that byte's suffix."""

    def __init__(self, text: np.ndarray) -> None:
        ends = np.flatnonzero(text == END)
        rank = text.astype("i8")
        rank[ends] = END + np.arange(len(ends))  # every end is another symbol
        reach = 1
        while True:
            after = np.full(len(text), -1, "i8")
            after[:-reach] = rank[reach:]
            key = rank * (len(text) + END + 1) + after + 1
            self.begins = np.argsort(key, kind="stable")
            ordered = key[self.begins]
            rank[self.begins] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if rank.max() == len(text) - 1 or reach >= len(text):
                break
            reach *= 2
        self.before = text[self.begins - 1]
        self.row_before = rank[self.begins - 1]


def repeated_intervals(shards: list[np.ndarray], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes that the shards have twice or more: their offsets into the concatenated shards, and interval numbers."""
    transforms = [Transform(s) for s in shards]
    offsets = np.cumsum([0, *map(len, shards)])[:-1]
    before = np.concatenate([t.before for t in transforms])
    row_before = np.concatenate([t.row_before + o for t, o in zip(transforms, offsets)])
    begins = np.concatenate([t.begins + o for t, o in zip(transforms, offsets)])
    order = np.arange(len(before))
    interval = np.zeros(len(before), "i8")
    for _ in range(length):
        symbols = before[order]
        by_symbol = np.argsort(symbols, kind="stable")  # a counting sort, for bytes
        by_symbol = by_symbol[: len(order) - np.count_nonzero(symbols == END)]  # no common prefix goes beyond an end
        symbols, interval = symbols[by_symbol], interval[by_symbol]
        new = np.ones(len(by_symbol) + 1, bool)
        new[1:-1] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        shared = np.flatnonzero(~(new[1:] & new[:-1]))
        order = row_before[order[by_symbol[shared]]]
        interval = np.cumsum(new[:-1])[shared]
    return begins[order], interval


def repeats(found: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first byte and end of what repeats an earlier string, in stretches (document, start, strings, content)."""
    shards, parts, size = [], [], 0
    for *_, content in found:
        parts.append(content + b"\xff")
        size += len(content) + 1
        if size >= SHARD_BYTES:
            shards.append(np.frombuffer(b"".join(parts), "u1"))
            parts, size = [], 0
    if parts:
        shards.append(np.frombuffer(b"".join(parts), "u1"))
    place, interval = repeated_intervals(shards)
    doc, start, strings, sizes = (np.array(c, "i8") for c in zip(*[(d, s, n, len(c) + 1) for d, s, n, c in found]))
    first = np.cumsum(sizes) - sizes
    owner = np.searchsorted(first, place, side="right") - 1
    own = place - first[owner] < strings[owner]
    owner, interval, at = owner[own], interval[own], (place - first[owner])[own]
    doc, at = doc[owner], at + start[owner]
    order = np.lexsort((at, doc, interval))
    later = order[1:][interval[order[1:]] == interval[order[:-1]]]
    order = later[np.lexsort((at[later], doc[later]))]
    doc, at = doc[order], at[order]
    breaks = np.flatnonzero((doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1))
    heads = np.concatenate([[0], breaks + 1])[: len(doc)]
    tails = np.concatenate([breaks, [len(doc) - 1]])[: len(doc)]
    return doc[heads], at[heads], at[tails] + LENGTH


def _stretch_rows(docs: DataFrame) -> DataFrame:
    names, kinds = ["anchor", "content", "doc_id", "start", "strings"], [pa.int64()] * 3 + [pa.int64(), pa.int32()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [stretches(np.frombuffer((t.as_py() or "").encode(), "u1")) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(p[0]) for p in parts])
            anchor, content, start, strings = (np.concatenate(c) for c in zip(*parts))
            columns = [anchor.view("i8"), content.view("i8"), ids, start, strings]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.mapInArrow(rows, "anchor long, content long, doc_id long, start long, strings int")


def _with_content(stretch: DataFrame, docs: DataFrame) -> DataFrame:
    """The stretches with their bytes, cut from the documents that have any."""
    per_doc = written(stretch.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("cuts")), "cuts")
    texts = join_counted(docs, per_doc.select("doc_id"), "doc_id", "left_semi")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(*batch.columns):
                content = text.as_py().encode()
                for c in cuts.as_py():
                    end = c["start"] + c["strings"] - 1 + LENGTH
                    rows.append((c["anchor"], doc_id.as_py(), c["start"], c["strings"], content[c["start"] : end]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            names = ["anchor", "doc_id", "start", "strings", "bytes"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], names)

    joined = texts.join(per_doc, "doc_id").select("doc_id", "text", "cuts")
    return joined.mapInArrow(cut, "anchor long, doc_id long, start long, strings int, bytes binary")


def _merged(stretch: DataFrame) -> DataFrame:
    """``doc_id, begin, end`` of what repeats an earlier string, with all stretches of an anchor in one merge."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, last = [], 0, None
        names = ["doc_id", "begin", "end"]
        for batch in batches:
            for anchor, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if size >= MERGED_BYTES and anchor != last:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, repeats(found))), names)
                    found, size = [], 0
                found.append(tuple(row))
                size += len(row[-1])
                last = anchor
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, repeats(found))), names)

    sorted_ = stretch.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_.mapInArrow(merge, "doc_id long, begin long, end long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, begin, end`` of all bytes in strings that start earlier, too; passages may overlap.

    Earlier is a smaller id, or a smaller place in the same document.
    """
    rows = _stretch_rows(docs)
    again = written(rows.groupBy("anchor").count().where("count > 1").select("anchor"), "recurring-anchors")
    rows = written(rows.join(again, "anchor"), "repeated-anchors")
    first = F.min(F.struct("doc_id", "start", "strings")).alias("first")
    classes = written(rows.groupBy("anchor", "content").agg(first, F.count(F.lit(1)).alias("times")), "different-stretches")
    copies = rows.join(classes.where("times > 1").select("anchor", "content", "first"), ["anchor", "content"])
    copies = copies.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
    copies = copies.select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("strings") - 1 + LENGTH).alias("end"))
    several = classes.groupBy("anchor").count().where("count > 1").select("anchor")
    open_ = classes.join(several, "anchor").select("anchor", "first.*")
    return copies.union(_merged(_with_content(open_, docs)))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document without its repeated passages.

    A null text is empty. Strings are judged on the texts as given, not on what
    is left of them. Ids should be unique. Rows that share an id keep all their
    bytes, and no others lose any because of them.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shared = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    single = docs if shared.isEmpty() else join_counted(docs, shared, "doc_id", "left_anti")
    passages = repeated_passages(single).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("passages"))
    passages = written(passages, "passages")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def remaining(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text_, begin, end in zip(texts, begins, ends):
            content = np.frombuffer((text_ or "").encode(), "u1")
            removed = np.zeros(len(content) + 1, "i4")
            if begin is not None:
                np.add.at(removed, begin, 1)
                np.add.at(removed, end, -1)
            gone = np.cumsum(removed)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(content), int(gone.sum()), spans, hashlib.sha256(content[~gone].tobytes()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.join(passages, "doc_id", "left")
    return joined.select("doc_id", remaining("text", "passages.begin", "passages.end").alias("r")).select("doc_id", "r.*")
