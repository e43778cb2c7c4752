"""Per-term totals and ratings over epoch-aligned time windows.

Windows are half-open, [k*slide, k*slide + length), aligned to the Unix
epoch; a term with no mention in a window gives no row for it.

Two plans give the same rows:

- ``F.window``: each mention is expanded into its length/slide windows, then
  aggregated (partial aggregation before the shuffle absorbs hot terms).
- panes: when the slide divides the length, mentions are first summed per
  slide-sized pane and term, and only those few pane rows are expanded into
  windows. This hashes each mention once instead of length/slide times.

A slide longer than the length (gapped windows) is computed by arithmetic:
each mention falls in at most one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from termpulse import config
from termpulse.config import WindowSpec
from termpulse.functions.rating import sigmoid_rating

US = 1_000_000
# Above this length/slide ratio, summing slide-sized panes first beats
# expanding every mention into all of its windows (measured: at 5 windows per
# mention the extra shuffle stage costs more than the expansion saves).
PANE_MIN_RATIO = 8
TOTAL_COLUMNS = ["window_start", "window_end", "term_id", "score_sum", "mentions"]


def window_totals(
    mentions: DataFrame,
    spec: WindowSpec = WindowSpec(),
    time_col: str = "ts",
    keys: tuple[str, ...] = ("term_id",),
    panes: bool | None = None,
) -> DataFrame:
    """score_sum and mentions per window and key; rows with a null time count nowhere."""
    m = mentions.where(F.col(time_col).isNotNull())
    length, slide = spec.length_s, spec.slide_s
    if slide > length:
        return _gapped(m, length, slide, time_col, keys)
    if panes is None:
        panes = length % slide == 0 and length // slide > PANE_MIN_RATIO
    if panes and length % slide == 0:
        return _by_panes(m, length, slide, time_col, keys)
    w = F.window(time_col, f"{length} seconds", f"{slide} seconds")
    agg = m.groupBy(w.alias("w"), *keys).agg(
        F.sum("score").cast("bigint").alias("score_sum"), F.count("score").alias("mentions")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "score_sum", "mentions")


def _by_panes(m: DataFrame, length: int, slide: int, time_col: str, keys: tuple[str, ...]) -> DataFrame:
    ratio = length // slide
    pane = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide * US)).cast("bigint")
    per_pane = m.groupBy(pane.alias("pane"), *keys).agg(
        F.sum("score").cast("bigint").alias("s"), F.count("score").alias("n")
    )
    # Pane p lies in the windows starting at panes p - ratio + 1 .. p.
    k = F.explode(F.sequence(F.col("pane") - (ratio - 1), F.col("pane")))
    per_window = per_pane.select(k.alias("k"), *keys, "s", "n").groupBy("k", *keys).agg(
        F.sum("s").cast("bigint").alias("score_sum"), F.sum("n").cast("bigint").alias("mentions")
    )
    start = F.timestamp_micros(F.col("k") * F.lit(slide * US))
    end = F.timestamp_micros(F.col("k") * F.lit(slide * US) + F.lit(length * US))
    return per_window.select(start.alias("window_start"), end.alias("window_end"), *keys, "score_sum", "mentions")


def _gapped(m: DataFrame, length: int, slide: int, time_col: str, keys: tuple[str, ...]) -> DataFrame:
    us = F.unix_micros(F.col(time_col))
    k = F.floor(us / F.lit(slide * US)).cast("bigint")
    inside = m.withColumn("k", k).where(us - F.col("k") * F.lit(slide * US) < F.lit(length * US))
    agg = inside.groupBy("k", *keys).agg(F.sum("score").cast("bigint").alias("score_sum"), F.count("score").alias("mentions"))
    start = F.timestamp_micros(F.col("k") * F.lit(slide * US))
    end = F.timestamp_micros(F.col("k") * F.lit(slide * US) + F.lit(length * US))
    return agg.select(start.alias("window_start"), end.alias("window_end"), *keys, "score_sum", "mentions")


def with_rating(totals: DataFrame) -> DataFrame:
    return totals.withColumn("rating", sigmoid_rating("score_sum", "mentions"))


def with_watermark_of(
    posts: DataFrame,
    rows: DataFrame | None = None,
    lateness_s: int = config.ALLOWED_LATENESS_S,
    buckets: int = config.ARRIVAL_BUCKETS,
    prior_max_ts: F.Column | None = None,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Add ``watermark`` to ``rows`` (default: the posts themselves), measured against ``posts``.

    A row's watermark is the largest ts among posts that arrived strictly
    before it (by ``received_at``), minus the lateness; posts with a null ts
    neither get nor give one. ``rows`` must carry ``ts`` and ``received_at``
    (mentions derived from the posts do).

    The running maximum over arrival order never sees a whole post: only
    (bucket, received_at, ts) of every post, plus the rows asked about, are
    sorted. Arrival buckets are ranges of received_at cut at approximate
    quantiles, so each holds about the same number of posts however bursty
    the arrivals: only posts received at the very same instant must share
    one. Each bucket's maximum is prefixed over the buckets (one small row
    per bucket), and within a bucket a window ordered by arrival time
    finishes the job. ``prior_max_ts`` (epoch microseconds) adds a maximum
    carried over from earlier input, as a stream does.
    """
    narrow = posts.where(F.col("ts").isNotNull()).select(
        F.unix_micros("received_at").alias("_ra"), F.unix_micros("ts").alias("_tu")
    )
    target = posts if rows is None else rows
    cols = target.columns
    asked = target.where(F.col("ts").isNotNull()).select(
        F.unix_micros("received_at").alias("_ra"),
        F.lit(None).cast("bigint").alias("_tu"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    to_bucket = arrival_buckets(narrow, buckets, cuts)
    narrow = to_bucket(narrow)
    u = to_bucket(narrow.drop("_b").withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType)).unionByName(asked))
    within = Window.partitionBy("_b").orderBy("_ra").rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_in", F.max("_tu").over(within)).where(F.col("_row").isNotNull())
    per_bucket = narrow.groupBy("_b").agg(F.max("_tu").alias("_bmax"))
    # One row per arrival bucket (a bounded number), so one ordered partition is fine.
    prefix = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    # At most ``buckets`` rows: a proven bound, so the broadcast is safe at any scale.
    j = u.join(F.broadcast(prefix), "_b", "left")
    best = F.greatest(F.col("_in"), F.col("_before"))
    if prior_max_ts is not None:
        best = F.greatest(best, prior_max_ts)
    wm = F.timestamp_micros(best - F.lit(lateness_s * US))
    return j.select("_row.*", wm.alias("watermark"))


def quantile_probs(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def arrival_cuts(received_at: F.Column, buckets: int = config.ARRIVAL_BUCKETS) -> F.Column:
    """An aggregate: approximate quantiles of arrival time (epoch microseconds) cutting it into ranges."""
    return F.percentile_approx(F.unix_micros(received_at), quantile_probs(buckets), 4 * buckets)


def arrival_buckets(narrow: DataFrame, buckets: int, cuts: list[float] | None = None):
    """A function adding ``_b``: the index of the arrival-time range holding ``_ra``.

    The ranges are cut at approximate quantiles of ``_ra`` (at most
    ``buckets - 1`` split points reach the driver; pass ``cuts`` when already
    computed) and assigned by binary search in the JVM.
    """
    from pyspark.ml.feature import Bucketizer

    probs = quantile_probs(buckets)
    if cuts is None:
        cuts = narrow.approxQuantile("_ra", probs, 1.0 / (4 * buckets)) if probs else []
    inner = sorted({float(c) for c in cuts if c is not None})
    if not inner:
        return lambda df: df.withColumn("_b", F.lit(0))
    bucketizer = Bucketizer(splits=[float("-inf")] + inner + [float("inf")], inputCol="_ra_d", outputCol="_bd")

    def add(df: DataFrame) -> DataFrame:
        out = bucketizer.transform(df.withColumn("_ra_d", F.col("_ra").cast("double")))
        return out.withColumn("_b", F.col("_bd").cast("int")).drop("_ra_d", "_bd")

    return add


def per_row_watermark(posts: DataFrame, lateness_s: int = config.ALLOWED_LATENESS_S, **kw) -> DataFrame:
    """Posts with a ts, plus their ``watermark``."""
    return with_watermark_of(posts, None, lateness_s, **kw)


def late_rows(posts: DataFrame, lateness_s: int = config.ALLOWED_LATENESS_S, **kw) -> DataFrame:
    """Rows whose ts is earlier than their watermark: what an event-time stream must drop."""
    return per_row_watermark(posts, lateness_s, **kw).where(F.col("ts") < F.col("watermark"))


def on_time(posts: DataFrame, rows: DataFrame, lateness_s: int = config.ALLOWED_LATENESS_S, **kw) -> DataFrame:
    """The ``rows`` (derived from ``posts``, with ts and received_at) that are not late; null ts dropped."""
    w = with_watermark_of(posts, rows, lateness_s, **kw)
    return w.where(F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark"))).drop("watermark")


def on_time_rows(posts: DataFrame, lateness_s: int = config.ALLOWED_LATENESS_S, **kw) -> DataFrame:
    """Posts with a ts that is not late."""
    return on_time(posts, posts, lateness_s, **kw)
