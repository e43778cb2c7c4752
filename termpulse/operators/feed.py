"""Result feeds: encoding window ratings as feed records, and writing them.

A feed record holds one window: seq is the window end in epoch milliseconds,
emitted_at the window end, and payload a JSON array of that window's results
ordered by name. Windows without mentions give no record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse.functions.results import result_json, result_json_line, result_struct


def result_objects(ratings: DataFrame) -> DataFrame:
    """window_end, term_id, json: one result object per window rating."""
    return ratings.select("window_end", "term_id", result_json().alias("json"))


def console_lines(ratings: DataFrame) -> DataFrame:
    """window_end, term_id, line: each rating as a one-element JSON array."""
    return ratings.select("window_end", "term_id", result_json_line().alias("line"))


def print_lines(lines: DataFrame) -> None:
    """Print console lines to standard output, untruncated, in window order.

    The lines stream to the driver one partition at a time, so it never holds
    all of them. Tasks compress them first: lines repeat keys, names and image
    addresses, so little of their size is sent.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 9)
        for batch in batches:
            if batch.num_rows:
                text = b"\n".join(batch.column(0).to_pylist())
                yield pa.record_batch([pa.array([codec.compress(text, asbytes=True)], pa.binary())], ["packed"])

    ordered = lines.orderBy("window_end", "term_id").select(F.col("line").cast("binary"))
    for row in ordered.mapInArrow(pack, "packed binary").toLocalIterator():
        with pa.input_stream(pa.py_buffer(row["packed"]), compression="zstd") as text:
            print(text.read().decode(), flush=True)


def feed_records(ratings: DataFrame, feed: str | None = None) -> DataFrame:
    """One record per window: (feed,) seq, emitted_at, payload.

    The per-window list is bounded by the catalogue's size, one element per
    rated term, so collecting it within its group is safe.
    """
    packed = ratings.groupBy("window_end").agg(
        F.to_json(F.sort_array(F.collect_list(result_struct()))).alias("payload")
    )
    out = packed.select(
        F.unix_millis("window_end").alias("seq"), F.col("window_end").alias("emitted_at"), "payload"
    )
    if feed is not None:
        out = out.select(F.lit(feed).alias("feed"), "*")
    return out


def write_feed(records: DataFrame, path: str, feed: str) -> None:
    """Write a feed's records as its partition of the feed table at ``path``.

    What an earlier run wrote for the feed is replaced, also when there are no
    records now; other feeds in the table are untouched.
    """
    records.write.mode("overwrite").parquet(f"{path}/feed={quote(feed, safe=' ')}")
