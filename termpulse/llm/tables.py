"""Helpers shared by the operations: the input tables and joins with small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse.session import new_run_dir
from termpulse.sources.tables import table_path

#: Most rows of a table that is sent whole to every executor.
BROADCAST_ROWS = 200_000
#: Most documents handed to a Python worker at once. Spark's own default is meant for short rows.
BATCH_DOCUMENTS = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to hand few rows at a time to Python workers, as whole texts take much memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
    return docs


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to the cluster's shared folder and read again.

    The files outlive the executors that wrote them, and later plans start from them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(left: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a table that is cheap to count: sent to all executors up to ``BROADCAST_ROWS``, else shuffled.

    ``small`` must have few bytes in a row. Both ways give the same rows.
    """
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return left.join(F.broadcast(small) if few else small, on, how)
