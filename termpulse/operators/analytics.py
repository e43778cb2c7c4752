"""Reports over mentions and window ratings.

Every report aggregates with partial (map-side) aggregation before its
shuffle, so a hot term or author is collapsed early. Window functions are
used only over already aggregated rows (one per window and term), whose
partitions are bounded by the number of windows or terms, never by posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termpulse.functions.rating import BANDS, rating_band, sigmoid_rating, utc_day, utc_hour_start
from termpulse.operators.leaderboard import rank_within


def term_totals(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("term_id").agg(
        F.sum("score").cast("bigint").alias("score_sum"), F.count("score").alias("mentions")
    )


def with_sigmoid(totals: DataFrame) -> DataFrame:
    return totals.withColumn("rating", sigmoid_rating("score_sum", "mentions"))


def score_histogram(scored: DataFrame) -> DataFrame:
    return scored.groupBy("score").agg(F.count("*").alias("posts"))


def co_mentions(term_sets: DataFrame) -> DataFrame:
    """Unordered pairs of terms matched by the same post row, with posts and score sums.

    ``term_sets`` has the posts counted by the terms they mention (``terms,
    posts, score_sum``), so pairs are formed once per set, not once per post.
    """
    pairs = F.flatten(
        F.transform(
            "terms",
            lambda a, i: F.transform(F.slice("terms", i + 2, F.size("terms")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    exploded = term_sets.select(F.explode(pairs).alias("p"), "posts", "score_sum")
    return exploded.groupBy(F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b")).agg(
        F.sum("posts").cast("bigint").alias("posts"), F.sum("score_sum").cast("bigint").alias("score_sum")
    )


def mention_volume(mentions: DataFrame) -> DataFrame:
    m = mentions.where(F.col("ts").isNotNull())
    return m.groupBy(utc_hour_start("ts").alias("hour_start"), "term_id").agg(
        F.count("*").alias("mentions"),
        F.count_distinct("user_id").alias("authors"),
        F.count_if(F.col("retweet_of").isNotNull()).alias("reposts"),
        F.sum("score").cast("bigint").alias("score_sum"),
    )


def daily_summary(mentions: DataFrame) -> DataFrame:
    m = mentions.where(F.col("ts").isNotNull())
    d = m.groupBy(utc_day("ts").alias("day"), "term_id").agg(
        F.count("*").alias("mentions"),
        F.sum("score").cast("bigint").alias("score_sum"),
        F.count_if(F.col("score") > 0).alias("positive"),
        F.count_if(F.col("score") < 0).alias("negative"),
        F.count_distinct("user_id").alias("authors"),
    )
    return d.withColumn("rating", sigmoid_rating("score_sum", "mentions"))


def approx_daily_authors(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per day and term (mergeable, fixed memory)."""
    m = mentions.where(F.col("ts").isNotNull())
    return m.groupBy(utc_day("ts").alias("day"), "term_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("authors_approx")
    )


def approx_quantiles(mentions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of mention scores per term, rank error <= n/accuracy."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return mentions.groupBy("term_id").agg(F.count("*").alias("mentions"), q.alias("q")).select(
        "term_id", "mentions", F.get("q", 0).cast("bigint").alias("p50"), F.get("q", 1).cast("bigint").alias("p90")
    )


def heavy_tokens(matched: DataFrame, support: float = 0.001) -> DataFrame:
    """Tokens occurring in at least ``support`` of all (post row, distinct token) occurrences.

    A frequent-items sketch of fixed size counts them: partitions are sketched
    and merged, so no token is shuffled. Its counts are off by less than a
    twentieth of the threshold. Tokens under half the threshold never appear.
    """
    tracked = int(100 / support)
    top = F.call_function("approx_top_k", F.col("token"), F.lit(int(2 / support)), F.lit(tracked))
    sketch = matched.select(F.explode("tokens").alias("token")).agg(F.count("*").alias("n"), top.alias("top"))
    found = sketch.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= 0.75 * support * F.col("n"))
    return found.select(F.col("t.item").alias("token"), F.col("t.count").alias("count_approx"))


def rating_history(ratings: DataFrame) -> DataFrame:
    w = Window.partitionBy("term_id").orderBy("window_start")
    change = F.coalesce(F.col("rating") - F.lag("rating").over(w), F.lit(0.0))
    return ratings.select("window_start", "window_end", "term_id", "rating", "mentions", change.alias("change"))


def window_ranks(ratings: DataFrame) -> DataFrame:
    per_window = Window.partitionBy("window_start")
    return ratings.select(
        "window_start",
        "term_id",
        "rating",
        "mentions",
        rank_within("window_start").alias("rank"),
        F.count("*").over(per_window).alias("terms_in_window"),
    )


def band_transitions(ratings: DataFrame) -> DataFrame:
    w = Window.partitionBy("term_id").orderBy("window_start")
    b = ratings.withColumn("band", rating_band("rating")).withColumn("from_band", F.lag("band").over(w))
    return b.where(F.col("from_band").isNotNull() & (F.col("from_band") != F.col("band"))).select(
        "term_id", "window_start", "from_band", F.col("band").alias("to_band"), "rating"
    )


def band_counts(ratings: DataFrame) -> DataFrame:
    b = ratings.withColumn("band", rating_band("rating"))
    return b.groupBy("window_start").agg(*[F.count_if(F.col("band") == x).alias(x) for x in BANDS])


def stale_terms(terms: DataFrame, mentions: DataFrame, as_of_us: int | None, threshold_s: int) -> DataFrame:
    """Catalogue terms with no mention within ``threshold_s`` before ``as_of_us`` (epoch µs), or none at all.

    Without an instant (no post has a time), no term has a mention and all are listed.
    """
    last = mentions.where(F.col("ts").isNotNull()).groupBy("term_id").agg(F.max("ts").alias("last_mention"))
    t = terms.select("term_id").join(last, "term_id", "left")
    as_of = F.lit(as_of_us).cast("bigint")
    cutoff = F.timestamp_micros(as_of - int(threshold_s) * 1_000_000)
    silent = (as_of - F.unix_micros("last_mention")) / F.lit(1_000_000.0)
    return t.where(F.col("last_mention").isNull() | (F.col("last_mention") < cutoff)).select(
        "term_id", "last_mention", silent.alias("silent_seconds")
    )


def rating_drift(daily: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Each term's daily rating against its rating over the preceding ``trailing_days`` calendar days.

    The trailing rating pools the score sums and mention counts of those days
    (the logistic of twice the pooled mean, like every rating); drift is
    today's rating minus it, null when the term had no mention in the
    trailing days. The window runs over one row per term and day.
    """
    w = Window.partitionBy("term_id").orderBy(F.unix_date("day")).rangeBetween(-trailing_days, -1)
    t = daily.withColumn("trailing_sum", F.sum("score_sum").over(w)).withColumn("trailing_mentions", F.sum("mentions").over(w))
    trailing = F.when(F.col("trailing_mentions") > 0, sigmoid_rating("trailing_sum", "trailing_mentions"))
    return t.select(
        "day",
        "term_id",
        "rating",
        "mentions",
        trailing.alias("trailing_rating"),
        F.coalesce(F.col("trailing_mentions"), F.lit(0)).cast("bigint").alias("trailing_mentions"),
        (F.col("rating") - trailing).alias("drift"),
    )


def author_concentration(mentions: DataFrame) -> DataFrame:
    """Per UTC day and term: mentions, the most active author, and that author's share.

    Two aggregations, each combined on the map side: mentions per (day, term,
    author), then the top author per (day, term) (ties go to the smallest
    user id). A flooding account shows up as a share near one.
    """
    m = mentions.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    per_author = m.groupBy(utc_day("ts").alias("day"), "term_id", "user_id").agg(F.count("*").alias("n"))
    top = per_author.groupBy("day", "term_id").agg(
        F.sum("n").alias("mentions"),
        F.max_by(F.struct("n", (-F.col("user_id")).alias("neg_user")), F.struct("n", (-F.col("user_id")).alias("neg_user"))).alias("top"),
    )
    return top.select(
        "day",
        "term_id",
        F.col("mentions").cast("bigint").alias("mentions"),
        (-F.col("top.neg_user")).alias("top_user_id"),
        F.col("top.n").cast("bigint").alias("top_user_mentions"),
        (F.col("top.n") / F.col("mentions")).alias("top_share"),
    )
