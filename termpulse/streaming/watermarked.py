"""The rating stream on Spark's own event-time watermark.

This variant declares the whole job as one streaming query: mentions,
``withWatermark``, a windowed aggregation in append mode, and a file sink.
Spark judges lateness per micro-batch (the watermark is the largest event
time of earlier batches minus the delay), which is coarser than the per-row
rule of ``rating_stream``: within one batch nothing is late. Use it when that
is acceptable; it needs no per-batch code at all.

Catalyst would push the "mentions a term" filter below the watermark, so
posts that match nothing would no longer advance it and windows would stay
open; an ``observe`` placed right after ``withWatermark`` keeps every post
counting towards the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termpulse import config
from termpulse.config import MatchOptions, WindowSpec
from termpulse.functions.rating import sigmoid_rating
from termpulse.plans import pipeline


def watermarked_ratings(
    posts: DataFrame,
    dims: pipeline.Dimensions,
    spec: WindowSpec = WindowSpec(),
    lateness_s: int = config.ALLOWED_LATENESS_S,
    options: MatchOptions = MatchOptions(),
) -> DataFrame:
    """A streaming DataFrame of window ratings (with name and image), emitted once per closed window."""
    if spec.slide_s > spec.length_s:
        raise ValueError("the watermarked stream needs slide <= length")
    marked = posts.withWatermark("ts", f"{lateness_s} seconds").observe("ingest", F.count(F.lit(1)).alias("posts"))
    m = pipeline.mentions(marked, dims, "en", options)
    w = F.window("ts", f"{spec.length_s} seconds", f"{spec.slide_s} seconds")
    totals = m.groupBy(w.alias("w"), "term_id").agg(
        F.sum("score").cast("bigint").alias("score_sum"), F.count("score").alias("mentions")
    )
    rated = totals.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "term_id",
        "score_sum",
        "mentions",
        sigmoid_rating("score_sum", "mentions").alias("rating"),
    )
    return pipeline.enrich(rated, dims.catalogue).select(
        "window_start", "window_end", "term_id", "display_name", "image_url", "score_sum", "mentions", "rating"
    )


def start_watermarked_stream(
    ratings: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append closed windows to a parquet table; the file sink is exactly once with its checkpoint."""
    writer = ratings.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(out_path)
