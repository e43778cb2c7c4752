"""Reading a named table with a declared schema, as a batch or as a stream.

A table is a parquet file or a folder of parquet files. The same reader is
used for the batch backfill and for the stream, so both see the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of the table ``name`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


FORMATS = ("parquet", "json", "orc")
# ISO-8601 instants with up to microsecond fractions, for text formats.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table with an explicit schema; ``stream=True`` gives a streaming DataFrame.

    ``fmt`` is parquet (default), json (JSON lines; timestamps in ISO-8601)
    or orc. A stream over a single file watches its folder and picks up that
    file name only; a stream over a folder picks up every new file in it.
    """
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}")
    opts = {"timestampFormat": ISO_MICROS} if fmt == "json" else {}
    if not stream:
        return spark.read.schema(schema).format(fmt).options(**opts).load(path)
    reader = spark.readStream.schema(schema).format(fmt).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(parent or "/")
    return reader.load(path)
