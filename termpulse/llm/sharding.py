"""Dealing documents into shards in random order, by a shuffle in two passes.

The first pass scatters the documents into buckets by a seeded hash of their
id. The second gives each bucket an order by a Fisher-Yates shuffle of the
places in it, small enough for memory, and writes the documents. One bucket
follows the other, so all of them together form one random order, which is cut
into shards of equal length.

Only places are shuffled in memory. The documents themselves are sorted, which
spills to disk where it must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termpulse.llm.tables import written

SHARDS = 16
#: Bytes of text that a bucket has on average.
BUCKET_BYTES = 32 << 20
#: Buckets whose orders one task draws.
ORDERS_PER_TASK = 64


def text_bytes(text: str) -> F.Column:
    """Bytes of the text in UTF-8; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def bucket_orders(sizes: DataFrame, seed: int) -> DataFrame:
    """``bucket, first, order`` from ``bucket, rows``.

    ``first`` counts the rows of all earlier buckets. ``order`` has the numbers
    from 0 to ``rows`` - 1, shuffled. It is written once, so that a lost task
    that runs again finds the same order.
    """
    # One row for each bucket, thus for each 32 MB of text: few enough for one ordered partition.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written(sizes.withColumn("first", F.coalesce(F.sum("rows").over(earlier), F.lit(0))), "bucket-sizes")
    tasks = max(1, sizes.count() // ORDERS_PER_TASK)
    dealt = sizes.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    places = F.sequence(F.lit(0), (F.col("rows") - 1).cast("int"))
    return written(dealt.select("bucket", "first", F.shuffle(places, seed).alias("order")), "bucket-orders")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the documents to ``path`` as Parquet, a folder for each shard, and return them as read from there.

    The columns are those of ``docs``, then ``slot`` and ``shard``; columns of
    these names in ``docs`` are replaced. Shards differ by one row at most, and
    the slots of each run from 0 without a gap. Files are sorted by slot. Rows
    with a null text count like others. Rows that repeat an id share a bucket.
    Without rows there are no shards, and the result is empty.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(text_bytes(text) + 1).alias("bytes")).first()
    rows, buckets = max(size["rows"], 1), -(-(size["bytes"] or 1) // bucket_bytes)
    scattered = docs.select(*columns, F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(buckets)).alias("__bucket"))

    sizes = scattered.groupBy(F.col("__bucket").alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    orders = bucket_orders(sizes, seed).select(*[F.col(c).alias(f"__{c}") for c in ("bucket", "first", "order")])
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy(id_column, F.xxhash64(text)))
    placed = scattered.withColumn("__place", place).join(orders, "__bucket")
    placed = placed.withColumn("__position", F.col("__first") + F.element_at("__order", F.col("__place")))
    placed = placed.withColumn("shard", F.expr(f"int(__position * {shards} div {rows})"))
    slot = F.col("__position") - F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    cut = placed.select(*columns, slot.alias("slot"), "shard").sortWithinPartitions("shard", "slot")
    cut.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(cut.schema).parquet(path)


def shard_places(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write the shards and list where each document lies: size, checksum of the text, shard and slot."""
    dealt = write_shards(docs, path, shards)
    return dealt.select(
        "doc_id",
        (text_bytes("text") + 1).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
