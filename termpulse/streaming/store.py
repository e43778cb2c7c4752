"""Per-batch tables for ``foreachBatch`` jobs.

A micro-batch writes its output under ``<base>/batch=<id>`` in overwrite
mode. Spark replays an unfinished batch with the same id and the same input,
so a replay replaces what the failed attempt wrote: the tables are exactly
once even though ``foreachBatch`` itself is at least once. Readers ask for
the batches before or up to a given id, which partition pruning resolves
from the folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_ids(spark: SparkSession, base: str) -> list[int]:
    """Ids of the batches written under ``base`` (committed folders only)."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            sub = st.getPath()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sub, "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder unless it is there, so that a stream can watch it before its first file."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def drop_batch(spark: SparkSession, base: str, batch_id: int) -> None:
    """Delete a batch's folder. For batches that the caller wrote itself in this run."""
    p, fs = _fs(spark, f"{base}/batch={batch_id}")
    fs.delete(p, True)


def write_batch(df: DataFrame, base: str, batch_id: int, *partition_by: str) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{base}/batch={batch_id}")


def read_batches(
    spark: SparkSession, base: str, schema: T.StructType, below: int | None = None, upto: int | None = None
) -> DataFrame:
    """Rows of the committed batches with id < ``below`` and/or <= ``upto``."""
    ids = [
        i for i in batch_ids(spark, base) if (below is None or i < below) and (upto is None or i <= upto)
    ]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{base}/batch={i}" for i in ids]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(
        *[F.col(f.name) for f in schema.fields]
    )


def read_batch_ids(spark: SparkSession, base: str, schema: T.StructType, ids: list[int]) -> DataFrame:
    """Rows of the given batches only."""
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{base}/batch={i}" for i in sorted(set(ids))]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(
        *[F.col(f.name) for f in schema.fields]
    )
