"""The post stream: reading, validation and de-duplication of redelivered posts.

Posts are read with the declared schema; ``ts`` (event time) and
``received_at`` (arrival time) are UTC instants. Nothing about the text is
altered on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse.schemas import POSTS
from termpulse.sources.tables import read_table

POST_COLUMNS = [f.name for f in POSTS.fields]


def read_posts(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Posts as a batch or streaming DataFrame, one row per stored row, repeats kept."""
    return read_table(spark, path, POSTS, stream=stream, max_files_per_trigger=max_files_per_trigger, fmt=fmt)


def quarantine_reason() -> F.Column:
    """Why a post cannot be rated: no event time, or no text. Null if usable."""
    return F.when(F.col("ts").isNull(), "missing_ts").when(F.col("text").isNull(), "missing_text")


def validate_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into (usable rows, quarantine with a reason).

    Empty text, an unknown language and late arrival are not reasons: those
    rows are usable and simply produce no mention later.
    """
    reason = quarantine_reason()
    clean = posts.where(reason.isNull())
    quarantine = posts.where(reason.isNotNull()).select("post_id", "received_at", reason.alias("reason"))
    return clean, quarantine


def write_validated(posts: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write usable rows and the quarantine to two tables under ``out_dir``."""
    clean, quarantine = validate_posts(posts)
    clean_path, quarantine_path = f"{out_dir}/posts_clean", f"{out_dir}/posts_quarantine"
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return clean_path, quarantine_path


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy that arrived first.

    An aggregate rather than a window: the partial aggregate collapses copies
    before the shuffle, and no partition ever holds all copies of a hot id.
    Copies tied on (post_id, received_at) are identical, so any one will do.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in POST_COLUMNS]), F.col("received_at"))
    return posts.groupBy("post_id").agg(first.alias("p")).select("p.*")
