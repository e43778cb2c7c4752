"""Exact deduplication with keyed state that lives on disk and never expires.

Documents arrive in batches. A batch is first logged: the digest of each text
without its white space, the document's id and length, and a locator (file and
row) of its content. A streaming aggregation reads the log and keeps one state
entry per digest in RocksDB: how many documents had it and which of them stays,
with its locator. Digests that were hit more than once are then checked on the
full texts, those of earlier batches through their locators, and texts that only
share a digest are told apart.

All of it is Spark SQL; no text passes through Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termpulse.llm.tables import join_counted, written
from termpulse.session import new_run_dir
from termpulse.streaming import store

#: State on disk, in stores that take no more space than they fill.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Order in which equal texts are preferred: longest, then smallest id, then first locator.
PREFERENCE = ("less_chars", "doc_id", "file", "row")


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _located(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Id, length, content and locator of each document, whatever other columns ``docs`` has."""
    where = docs.metadataColumn("_metadata")
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.negative(F.length(F.coalesce(F.col(text), F.lit("")))).cast("long").alias("less_chars"),
        where["file_path"].alias("file"),
        where["row_index"].alias("row"),
        normalised(F.col(text)).alias("content"),
    )


def _classes(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min(F.struct(*PREFERENCE)).alias("keep"), F.count(F.lit(1)).alias("group_size"))


def log_digests(docs: DataFrame, folder: str, id_column: str = "doc_id", text: str = "text", digest=sha256) -> int:
    """Log a batch of documents, read from files, under ``folder``; return the batch's number.

    Rows that are in the log already are left out, so a batch can be given again after a failure.
    """
    before = store.batch_ids(docs.sparkSession, f"{folder}/log")
    rows = _located(docs, id_column, text)
    rows = rows.withColumn("digest", digest(F.col("content"))).drop("content")
    if before:
        known = docs.sparkSession.read.parquet(f"{folder}/log").select("file", "row")
        rows = join_counted(rows, known, ["file", "row"], "left_anti").select(rows.columns)
    batch = max(before, default=-1) + 1
    store.write_batch(rows, f"{folder}/log", batch)
    return batch


def update_state(spark: SparkSession, folder: str) -> None:
    """Bring the keyed state up to date with the log; batches it has seen are not read again."""
    schema = spark.read.parquet(f"{folder}/log").schema
    log = spark.readStream.schema(schema).parquet(f"{folder}/log")

    def changed(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, f"{folder}/changes", batch_id)

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            _classes(log, "digest")
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(changed)
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def current_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per digest, the document that stays and the number of documents, as of the last update."""
    changes = spark.read.parquet(f"{folder}/changes")
    return changes.groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("last")).select("digest", "last.*")


def exact_duplicates(
    docs: DataFrame,
    folder: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``, and its ``file`` and ``row``.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. Of equal texts the longest original stays, then the
    smallest id, then the first row in file order, so of repeated rows one
    stays. ``docs`` must be read from files and have their texts unchanged.

    A folder keeps the state for later batches: give each call the documents
    that are new, and it returns the rows of all batches so far, the same as
    if they had come at once. The files of earlier batches must still be
    there, as equal digests are checked on their texts. Without a folder, a
    new one is used.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "exact-dedup")
    batch = log_digests(docs, folder, id_column, text, digest)
    update_state(spark, folder)
    log, classes = spark.read.parquet(f"{folder}/log"), current_classes(spark, folder)

    hits = written(classes.where("group_size > 1"), "repeated-digests")
    contents = _located(docs, id_column, text).withColumn("digest", digest(F.col("content"))).select("digest", "content")
    compared = join_counted(contents, hits.select("digest"), "digest", "left_semi")
    if batch:
        compared = compared.unionByName(_earlier_contents(log.where(F.col("batch") < batch), compared, text))
    differing = compared.groupBy("digest").agg((F.min("content") != F.max("content")).alias("clash")).where("clash")
    store.write_batch(differing.select("digest"), f"{folder}/clashes", batch)
    clashing = spark.read.parquet(f"{folder}/clashes").select("digest").distinct()
    if clashing.isEmpty():
        return _verdicts(_with_classes(log, hits))
    mixed = _with_content(log.join(clashing, "digest", "left_semi"), text)
    told_apart = mixed.join(_classes(mixed, "digest", "content"), ["digest", "content"]).drop("content")
    return _verdicts(_with_classes(log.join(clashing, "digest", "left_anti"), hits).unionByName(told_apart))


def _earlier_contents(earlier: DataFrame, compared: DataFrame, text: str) -> DataFrame:
    """One text of earlier batches for each digest in ``compared``.

    The first batch with a digest has been checked, and later ones against it, so one text stands for all.
    """
    digests = written(compared.select("digest").distinct(), "digests-hit")
    first = join_counted(earlier, digests, "digest", "left_semi").groupBy("digest").agg(F.min(F.struct("batch", "file", "row")).alias("at"))
    return _with_content(first.select("digest", "at.file", "at.row"), text).select("digest", "content")


def _with_content(logged: DataFrame, text: str) -> DataFrame:
    """Rows of the log with their normalised texts, read through their locators."""
    spark = logged.sparkSession
    logged = written(logged, "texts-to-read")
    names = [r["file"] for r in logged.select("file").distinct().toLocalIterator()]
    if not names:
        return logged.withColumn("content", F.lit(""))
    literal = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(name)) for name in names]  # the reader takes patterns
    docs = spark.read.schema(T.StructType([T.StructField(text, T.StringType())])).parquet(*literal)
    where = docs.metadataColumn("_metadata")
    found = docs.select(where["file_path"].alias("file"), where["row_index"].alias("row"), normalised(F.col(text)).alias("content"))
    return join_counted(found, logged, ["file", "row"]).select(*logged.columns, "content")


def _with_classes(log: DataFrame, hits: DataFrame) -> DataFrame:
    """Each document with the one that stays of its class; a class of one needs no lookup."""
    found = join_counted(log, hits, "digest", "left")
    itself = F.struct(*PREFERENCE)
    return found.withColumns({"keep": F.coalesce("keep", itself), "group_size": F.coalesce("group_size", F.lit(1))})


def _verdicts(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "file",
        "row",
    )


def first_copies(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns."""
    dropped = exact_duplicates(docs, folder, id_column, text).where(~F.col("kept"))
    dropped = dropped.select(F.col("file").alias("__file"), F.col("row").alias("__row")).checkpoint()
    where = docs.metadataColumn("_metadata")
    rows = docs.select("*", where["file_path"].alias("__file"), where["row_index"].alias("__row"))
    return join_counted(rows, dropped, ["__file", "__row"], "left_anti").select(*docs.columns)
