"""Decoding result feeds.

A feed record's payload is a JSON array of result objects. Records repeated
with the same (feed, seq) count once. A payload that is null, not JSON or not
an array goes to the quarantine. Array elements that are not objects, or lack
a string ``name`` or a numeric ``sentiment``, are skipped. Payloads are parsed
into Spark's variant type, which keeps the JSON type of every value, so these
checks are exact and stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse.schemas import FEED
from termpulse.sources.tables import read_table

NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def read_feed(
    spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    return read_table(spark, path, FEED, stream=stream, max_files_per_trigger=max_files_per_trigger, fmt=fmt)


def _parsed(records: DataFrame) -> DataFrame:
    # An object that repeats a key is valid JSON; its last value counts.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. Inside an array, anything behind it is an error or one more element,
    # unless the payload closes that array itself. It cannot close both an array and an object.
    alone = F.try_parse_json(F.concat(F.lit('{"a":'), F.col("payload"), F.lit("}"))).isNotNull()
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(",0]"))), "$", "array<variant>")
    return records.withColumn("_arr", F.try_variant_get(F.get(both, 0), "$", "array<variant>")).withColumn(
        "_reason",
        F.when(F.col("payload").isNull(), "null_payload")
        .when(both.isNull() | (F.size(both) != 2) | ~alone, "invalid_json")
        .when(F.col("_arr").isNull(), "not_array"),
    )


def decode_records(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """(results, quarantine) from feed records (feed, seq, emitted_at, payload).

    Results: feed, seq, emitted_at, pos, name, display_name, sentiment,
    occurence, image, retweets; one row per kept array element.
    Quarantine: feed, seq, emitted_at, reason.
    """
    if dedupe:
        records = records.dropDuplicates(["feed", "seq"])
    p = _parsed(records)
    quarantine = p.where(F.col("_reason").isNotNull()).select("feed", "seq", "emitted_at", F.col("_reason").alias("reason"))
    e = p.where(F.col("_reason").isNull()).select("feed", "seq", "emitted_at", F.posexplode("_arr").alias("pos", "e"))
    e = e.where(
        F.schema_of_variant("e").startswith("OBJECT")
        & (F.schema_of_variant(F.variant_get("e", "$.name", "variant")) == "STRING")
        & F.schema_of_variant(F.variant_get("e", "$.sentiment", "variant")).rlike(NUMERIC_VARIANT)
    )
    results = e.select(
        "feed",
        "seq",
        "emitted_at",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("e", "$.name", "string").alias("name"),
        F.try_variant_get("e", "$.displayName", "string").alias("display_name"),
        F.try_variant_get("e", "$.sentiment", "double").alias("sentiment"),
        F.try_variant_get("e", "$.occurence", "bigint").alias("occurence"),
        F.try_variant_get("e", "$.image", "string").alias("image"),
        F.try_variant_get("e", "$.retweets", "int").alias("retweets"),
    )
    return results, quarantine
