"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is a folder holding the input tables as parquet, named
``posts``, ``term_lines``, ``lexicon_lines``, ``feed_results`` and
``labeled_sentences`` (``<data_dir>/<name>.parquet``). Jobs that write tables
(feeds, state, models, quarantines) write them under a fresh folder inside
the session's ``spark.checkpoint.dir``, unless given an explicit path.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse import config
from termpulse.config import MatchOptions, WindowSpec
from termpulse.functions import rating as rating_fns
from termpulse.functions import text as text_fns
from termpulse.functions.text import ASCII_SPACE_CLASS, fold_case
from termpulse.operators import analytics, leaderboard, matching
from termpulse.operators import model as model_ops
from termpulse.operators.feed import console_lines, feed_records, print_lines, result_objects, write_feed
from termpulse.operators.filters import drop_empty as drop_empty_rows
from termpulse.operators.filters import filter_language as filter_language_rows
from termpulse.operators.filters import keyword_filter
from termpulse.operators.scoring import score_posts as add_scores
from termpulse.operators.scoring import token_scores as token_score_rows
from termpulse.operators.windows import late_rows, window_totals, with_rating
from termpulse.plans import pipeline
from termpulse.session import new_run_dir, shared_dir
from termpulse.sources.feeds import decode_records, read_feed
from termpulse.sources.posts import dedupe_posts as dedupe_post_rows
from termpulse.sources.posts import read_posts as read_post_table
from termpulse.sources.posts import write_validated
from termpulse.sources.tables import read_table, table_path
from termpulse.schemas import LABELED_SENTENCES

DEFAULT_WINDOW = WindowSpec(config.WINDOW_LENGTH_S, config.WINDOW_SLIDE_S)
RATING_COLUMNS = ["window_start", "window_end", "term_id", "score_sum", "mentions", "rating"]
ENRICHED_COLUMNS = ["window_start", "window_end", "term_id", "display_name", "image_url", "score_sum", "mentions", "rating"]


# ---------------------------------------------------------------- inputs

def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table with its declared schema."""
    return read_post_table(spark, table_path(data_dir, "posts"))


def dims(spark: SparkSession, data_dir: str, with_lexicon: bool = True, keep: str = "last") -> pipeline.Dimensions:
    """The parsed catalogue and lexicon, loaded once per session and file version."""
    return pipeline.load_dimensions(spark, data_dir, with_lexicon, keep)


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw result-feed records."""
    return read_feed(spark, table_path(data_dir, "feed_results"))


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded result-feed elements, one row per array element."""
    return decode_records(feed_table(spark, data_dir))[0]


def labeled_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences labelled 0 (very negative) to 4 (very positive)."""
    return read_table(spark, table_path(data_dir, "labeled_sentences"), LABELED_SENTENCES)


# ---------------------------------------------------------------- sources

def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored post row, unchanged, with event and arrival time as UTC instants."""
    return posts(spark, data_dir)


def validate_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write usable posts and the quarantine to their own tables; return the quarantine."""
    out_dir = out_dir or new_run_dir(spark, "validated-posts")
    _clean_path, quarantine_path = write_validated(posts(spark, data_dir), out_dir)
    return spark.read.parquet(quarantine_path)


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: the copy that arrived first."""
    return dedupe_post_rows(posts(spark, data_dir))


def read_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: one record per term id, its last valid line winning."""
    return pipeline.load_terms(spark, data_dir)[0]


def term_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that cannot be used, with line number and reason."""
    return pipeline.load_terms(spark, data_dir)[1]


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon: one score per word, its last valid line winning."""
    return pipeline.load_lexicon(spark, data_dir, "last")[0]


def read_lexicon_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon with the first valid line of a repeated word winning."""
    return pipeline.load_lexicon(spark, data_dir, "first")[0]


def lexicon_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon lines that cannot be used, with line number and reason."""
    return pipeline.load_lexicon(spark, data_dir, "last")[1]


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result feeds decoded to one row per result, repeated records counted once."""
    return results(spark, data_dir)


def result_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records whose payload is null, not JSON or not an array."""
    return decode_records(feed_table(spark, data_dir))[1]


# ---------------------------------------------------------------- catalogue checks

def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every synonym of every term, as the keyword list of a source-side filter."""
    return read_terms(spark, data_dir).select("term_id", F.explode("synonyms").alias("keyword"))


def normalize_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's synonyms lower-cased for matching, order and spaces kept."""
    t = read_terms(spark, data_dir)
    return t.select("term_id", F.transform("synonyms", lambda s: F.lower(s)).alias("synonyms_lower"))


def synonym_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased synonyms shared by several terms, or containing white space (never a token)."""
    t = normalize_synonyms(spark, data_dir).select("term_id", F.explode("synonyms_lower").alias("synonym"))
    g = t.groupBy("synonym").agg(F.sort_array(F.collect_set("term_id")).alias("term_ids"))
    kind = F.when(F.size("term_ids") >= 2, "shared").when(F.col("synonym").rlike(ASCII_SPACE_CLASS), "unmatchable")
    return g.select("synonym", kind.alias("kind"), "term_ids").where(F.col("kind").isNotNull())


# ---------------------------------------------------------------- text

def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text with leading and trailing non a-z runs stripped."""
    return posts(spark, data_dir).select("post_id", "received_at", text_fns.clean_text("text").alias("cleaned"))


def clean_text_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_text, after lower-casing, so capitals at the edges survive."""
    cleaned = text_fns.clean_text(fold_case("text"))
    return posts(spark, data_dir).select("post_id", "received_at", cleaned.alias("cleaned"))


def filter_language(spark: SparkSession, data_dir: str, lang: str | None = config.DEFAULT_LANG) -> DataFrame:
    """Posts of one language code, compared exactly; None keeps all."""
    return filter_language_rows(posts(spark, data_dir), lang)


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts whose cleaned text is not empty, with that text."""
    return drop_empty_rows(posts(spark, data_dir)).select("post_id", "ts", "received_at", "cleaned")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned English post's distinct tokens, sorted."""
    return pipeline.prepare(posts(spark, data_dir)).select("post_id", "received_at", "tokens")


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose lower-cased text contains a lower-cased synonym: a prefilter that never drops a match."""
    d = dims(spark, data_dir, with_lexicon=False)
    keywords = d.catalogue.terms.select(F.explode(F.transform("synonyms", lambda s: F.lower(s))).alias("keyword"))
    return keyword_filter(posts(spark, data_dir), keywords)


# ---------------------------------------------------------------- matching

def _match(spark: SparkSession, data_dir: str, options: MatchOptions = MatchOptions()) -> DataFrame:
    d = dims(spark, data_dir, with_lexicon=False)
    m = pipeline.matched_posts(pipeline.prepare(posts(spark, data_dir), "en", options), d.catalogue, options)
    return matching.explode_terms(m, d.catalogue, options.phrases).select("post_id", "received_at", "term_id")


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per English post row and term one of whose lower-cased synonyms equals a token."""
    return _match(spark, data_dir)


def match_terms_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """As match_terms, with posts lower-cased before cleaning."""
    return _match(spark, data_dir, MatchOptions(case_fold=True))


def match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """As match_terms, letting multi-word synonyms match consecutive tokens."""
    return _match(spark, data_dir, MatchOptions(phrases=True))


def matching_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English post rows that mention at least one term, before scoring."""
    d = dims(spark, data_dir, with_lexicon=False)
    m = pipeline.matched_posts(pipeline.prepare(posts(spark, data_dir)), d.catalogue)
    return m.select("post_id", "ts", "received_at", "cleaned")


# ---------------------------------------------------------------- scoring

def token_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token of every English post with its lexicon score (0 if unknown)."""
    d = dims(spark, data_dir)
    p = pipeline.prepare(posts(spark, data_dir)).select("post_id", "received_at", "tokens")
    return token_score_rows(p, d.lexicon)


def _lexicon_scores(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    d = dims(spark, data_dir)
    p = pipeline.prepare(posts(spark, data_dir)).select("post_id", "received_at", "tokens")
    return add_scores(p, d.lexicon, mode).select("post_id", "received_at", "score")


def lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English post's score: the sum of the distinct score values of its tokens."""
    return _lexicon_scores(spark, data_dir, "distinct_scores")


def lexicon_score_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English post's score: the sum of its distinct tokens' scores."""
    return _lexicon_scores(spark, data_dir, "distinct_tokens")


def score_posts(spark: SparkSession, data_dir: str, scorer: str = "lexicon") -> DataFrame:
    """Each matching post scored once, by the lexicon (default) or the sentence classifier."""
    d = dims(spark, data_dir, with_lexicon=(scorer == "lexicon"))
    m = pipeline.matched_posts(pipeline.prepare(posts(spark, data_dir)), d.catalogue)
    if scorer == "lexicon":
        scored = add_scores(m, d.lexicon)
    elif scorer == "model":
        scored = model_ops.model_scorer(_trained(spark, data_dir))(m)
    else:
        raise ValueError("scorer must be 'lexicon' or 'model'")
    return scored.select("post_id", "ts", "received_at", "score")


def mentions(spark: SparkSession, data_dir: str, options: MatchOptions = MatchOptions()) -> DataFrame:
    """One row per post row and matched term, carrying the post's score."""
    return pipeline.mentions(posts(spark, data_dir), dims(spark, data_dir), "en", options)


def emit_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mentions: each matched post fanned out to its terms with the whole post's score."""
    return mentions(spark, data_dir).select("post_id", "ts", "received_at", "user_id", "term_id", "score")


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sum and mention count per term over all mentions."""
    return analytics.term_totals(mentions(spark, data_dir))


def sigmoid_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's rating from its totals: the logistic of twice the mean score."""
    return analytics.with_sigmoid(term_totals(spark, data_dir))


def post_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many matching posts have each score."""
    return analytics.score_histogram(score_posts(spark, data_dir))


def filter_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage, from raw posts to mentions, in one result row."""
    p = posts(spark, data_dir)
    post_level = p.agg(
        F.count("*").alias("input_rows"), F.count_if(F.col("lang") == F.lit(config.DEFAULT_LANG)).alias("english_rows")
    )
    prepared_level = drop_empty_rows(p).agg(F.count("*").alias("nonempty_rows"))
    matched_level = pipeline.term_sets(p, dims(spark, data_dir)).agg(
        F.sum("posts").alias("matched_rows"),
        F.sum(F.col("posts") * F.size("terms")).alias("mention_rows"),
        F.sum("positive").alias("positive_rows"),
        F.sum("negative").alias("negative_rows"),
    )
    cols = ["input_rows", "english_rows", "nonempty_rows", "matched_rows", "mention_rows", "positive_rows", "negative_rows"]
    u = post_level
    for level in (prepared_level, matched_level):
        u = u.unionByName(level, allowMissingColumns=True)
    return u.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# ---------------------------------------------------------------- windows

def _ratings(spark, data_dir, spec=DEFAULT_WINDOW, time_col="ts", options=MatchOptions()) -> DataFrame:
    totals = window_totals(mentions(spark, data_dir, options), spec, time_col=time_col)
    return with_rating(totals).select(*RATING_COLUMNS)


def sliding_ratings(spark: SparkSession, data_dir: str, length_s: int = 40, slide_s: int = 8) -> DataFrame:
    """Score sum, mentions and rating per term and sliding event-time window."""
    return _ratings(spark, data_dir, WindowSpec(length_s, slide_s))


def tumbling_ratings(spark: SparkSession, data_dir: str, length_s: int = 40) -> DataFrame:
    """Ratings over non-overlapping windows (slide equal to length)."""
    return _ratings(spark, data_dir, WindowSpec(length_s, length_s))


def gapped_window_ratings(spark: SparkSession, data_dir: str, length_s: int = 40, slide_s: int = 60) -> DataFrame:
    """Ratings when the slide exceeds the length; mentions between windows count nowhere."""
    return _ratings(spark, data_dir, WindowSpec(length_s, slide_s))


def arrival_time_ratings(spark: SparkSession, data_dir: str, length_s: int = 40, slide_s: int = 8) -> DataFrame:
    """Sliding-window ratings placed by arrival time, as processing-time windows are."""
    return _ratings(spark, data_dir, WindowSpec(length_s, slide_s), time_col="received_at")


def late_posts(spark: SparkSession, data_dir: str, lateness_s: int = config.ALLOWED_LATENESS_S) -> DataFrame:
    """Post rows an event-time stream with the given lateness must drop, with their watermark."""
    narrow = posts(spark, data_dir).select("post_id", "ts", "received_at")
    return late_rows(narrow, lateness_s).select("post_id", "ts", "received_at", "watermark")


def enrich_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window ratings with each term's display name and image, joined after aggregation."""
    d = dims(spark, data_dir)
    r = window_totals(pipeline.mentions(posts(spark, data_dir), d), DEFAULT_WINDOW)
    return pipeline.enrich(with_rating(r), d.catalogue).select(
        "window_start", "term_id", "display_name", "image_url", "rating", "mentions"
    )


def rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window rating with the dashboard's colour band."""
    r = sliding_ratings(spark, data_dir)
    return r.select("window_start", "term_id", "rating", rating_fns.rating_band("rating").alias("band"))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's window ratings with the change from its previous rated window."""
    return analytics.rating_history(sliding_ratings(spark, data_dir))


def window_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms ranked by rating within every window."""
    return analytics.window_ranks(sliding_ratings(spark, data_dir))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a term's band from its previous rated window."""
    return analytics.band_transitions(sliding_ratings(spark, data_dir))


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many terms fall in each band, per window."""
    return analytics.band_counts(sliding_ratings(spark, data_dir))


# ---------------------------------------------------------------- rating jobs

def rated_windows(
    spark: SparkSession,
    data_dir: str,
    spec: WindowSpec = DEFAULT_WINDOW,
    options: MatchOptions = MatchOptions(),
    scorer=None,
    mode: str = "distinct_scores",
) -> DataFrame:
    """Window ratings with display name and image (ENRICHED_COLUMNS).

    ``mode`` picks the lexicon scoring ("distinct_scores" or "distinct_tokens");
    ``scorer`` replaces the lexicon altogether (e.g. the sentence classifier).
    """
    d = dims(spark, data_dir, with_lexicon=scorer is None)
    m = pipeline.mentions(posts(spark, data_dir), d, "en", options, scorer=scorer, mode=mode)
    r = with_rating(window_totals(m, spec))
    return pipeline.enrich(r, d.catalogue).select(*ENRICHED_COLUMNS)


def backfill_term_ratings(
    spark: SparkSession,
    data_dir: str,
    feed: str = "backfill",
    out_dir: str | None = None,
    options: MatchOptions = MatchOptions(),
    scorer=None,
    mode: str = "distinct_scores",
) -> DataFrame:
    """Rate every window of the whole post table and write the feed records.

    The ratings are written once, to a new folder of each run; the feed
    records (``<out_dir>/feed``, partitioned by feed name) are derived from
    that table, so the pipeline runs once. Without ``out_dir``, the feeds of
    one ``data_dir`` share a folder. A rerun replaces the feed's records.
    """
    out_dir = out_dir or f"{shared_dir(spark)}/backfill/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    ratings = rated_windows(spark, data_dir, DEFAULT_WINDOW, options, scorer, mode)
    path = new_run_dir(spark, "backfill-ratings")
    ratings.write.parquet(path)
    written = spark.read.parquet(path)
    write_feed(feed_records(written), f"{out_dir}/feed", feed)
    return written


def backfill_ratings_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill with case folding, written as its own feed."""
    return backfill_term_ratings(spark, data_dir, feed="backfill.case_folded", options=MatchOptions(case_fold=True))


def result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window rating as one JSON result object."""
    return result_objects(rated_windows(spark, data_dir))


def result_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON array per window: the payload of one feed record."""
    return feed_records(rated_windows(spark, data_dir))


def console_window_ratings(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Each window rating as a one-element JSON array line, the console form.

    The lines are also printed, untruncated, in window order, unless ``echo``
    is off. For that they are first written to the shared folder.
    """
    lines = console_lines(rated_windows(spark, data_dir))
    if echo:
        path = new_run_dir(spark, "console-lines")
        lines.write.parquet(path)
        lines = spark.read.parquet(path)
        print_lines(lines)
    return lines


def current_best_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms are rated best right now: the latest window of each term, ranked."""
    from pyspark.sql import Window

    r = rated_windows(spark, data_dir)
    w = Window.partitionBy("term_id").orderBy("window_end")
    r = r.withColumn("change", F.coalesce(F.col("rating") - F.lag("rating").over(w), F.lit(0.0)))
    latest = r.groupBy("term_id").agg(
        F.max_by(F.struct("display_name", "image_url", "rating", "mentions", "change", "window_end"), "window_end").alias("l")
    ).select("term_id", "l.*")
    # One row per rated term: bounded by the catalogue, so one ordered partition is fine.
    rank = F.rank().over(Window.orderBy(F.desc("rating"))).cast("int")
    return latest.select(
        rank.alias("rank"),
        "term_id",
        "display_name",
        "image_url",
        "rating",
        "mentions",
        "change",
        rating_fns.rating_band("rating").alias("band"),
        F.col("window_end").alias("last_update"),
    )


# ---------------------------------------------------------------- reports over mentions

def term_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of terms mentioned by the same post rows, with counts and score sums."""
    return analytics.co_mentions(pipeline.term_sets(posts(spark, data_dir), dims(spark, data_dir)))


def term_mention_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mentions, distinct authors, reposts and score sum per term."""
    return analytics.mention_volume(mentions(spark, data_dir))


def term_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions, rating, positive and negative mentions and authors per term."""
    d = dims(spark, data_dir)
    s = analytics.daily_summary(pipeline.mentions(posts(spark, data_dir), d))
    return s.join(d.catalogue.broadcast_terms("term_id", "display_name"), "term_id", "left").select(
        "day", "term_id", "display_name", "mentions", "score_sum", "rating", "positive", "negative", "authors"
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors per day and term (HyperLogLog++)."""
    return analytics.approx_daily_authors(mentions(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of mention scores per term."""
    return analytics.approx_quantiles(mentions(spark, data_dir))


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens frequent among matching posts, to spot new synonyms and lexicon gaps."""
    d = dims(spark, data_dir, with_lexicon=False)
    m = pipeline.matched_posts(pipeline.prepare(posts(spark, data_dir)), d.catalogue)
    return analytics.heavy_tokens(m.select("tokens"))


def stale_terms(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, threshold_s: int = 3600
) -> DataFrame:
    """Catalogue terms with no mention within the threshold before as_of, or none at all."""
    d = dims(spark, data_dir)
    as_of_us = rating_fns.instant_micros(as_of)
    if as_of_us is None:
        as_of_us = posts(spark, data_dir).agg(F.max(F.unix_micros("ts"))).first()[0]
    m = pipeline.mentions(posts(spark, data_dir), d)
    return analytics.stale_terms(d.catalogue.terms, m, as_of_us, threshold_s)


# ---------------------------------------------------------------- model scorer

def _trained(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """The classifier fitted on ``data_dir``'s labelled sentences, trained once and kept.

    The fitted pipeline is saved under the shared folder, keyed by the
    labelled table's version (path, modification time, size); later jobs load
    it instead of training again. ``out_dir`` forces a fresh fit saved there.
    """
    from pyspark.ml import PipelineModel

    if out_dir is not None:
        model = model_ops.train(labeled_sentences(spark, data_dir))
        model.write().save(out_dir)
        return model
    stamp = pipeline._file_stamp(spark, table_path(data_dir, "labeled_sentences"))
    key = hashlib.sha1(repr((stamp, model_ops.NUM_FEATURES)).encode()).hexdigest()[:16]
    path = f"{shared_dir(spark).rstrip('/')}/models/sentence-{key}"
    if _exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    model = model_ops.train(labeled_sentences(spark, data_dir))
    try:
        model.write().save(path)
    except Exception:
        # Another job saved the same fit first; theirs is equal to ours.
        if not _exists(spark, f"{path}/metadata"):
            raise
    return model


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def train_sentence_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and persist the classifier (or find it persisted); return the training rows per label."""
    _trained(spark, data_dir, out_dir)
    return model_ops.label_counts(labeled_sentences(spark, data_dir))


def classify_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted class 0..4 for every non-blank labelled sentence."""
    model = _trained(spark, data_dir)
    rows = labeled_sentences(spark, data_dir).where(model_ops.has_text())
    return model_ops.predict(model, rows.select("sentence_id", "text")).select("sentence_id", "predicted")


def evaluate_sentence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy next to the majority-class share."""
    model = _trained(spark, data_dir)
    return model_ops.accuracy_report(model, labeled_sentences(spark, data_dir))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned English post's sentences, in order."""
    p = drop_empty_rows(posts(spark, data_dir)).select("post_id", "received_at", "cleaned")
    return model_ops.sentences(p).select("post_id", "received_at", F.col("pos").cast("int").alias("pos"), "sentence")


def longest_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned English post's longest sentence (first on ties)."""
    p = drop_empty_rows(posts(spark, data_dir)).select("post_id", "received_at", "cleaned")
    return model_ops.with_longest_sentence(p).select("post_id", "received_at", "pos", "sentence")


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English post's model score: its longest sentence's class minus 2."""
    model = _trained(spark, data_dir)
    p = drop_empty_rows(posts(spark, data_dir)).select("post_id", "received_at", "cleaned")
    x = model_ops.with_longest_sentence(p)
    pred = model_ops.predict(model, x, text_col="sentence", out="_class")
    score = F.when(F.col("_class").between(0, 4), F.col("_class") - 2).cast("int")
    return pred.select("post_id", "received_at", "sentence", score.alias("score"))


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the lexicon and the classifier find the sign of held-out sentences, per label."""
    return model_ops.scorer_hits(
        labeled_sentences(spark, data_dir),
        pipeline.prepare,
        lambda p: add_scores(p, dims(spark, data_dir).lexicon),
        model_ops.model_scorer(_trained(spark, data_dir)),
    )


def model_term_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window ratings with the model scorer in place of the lexicon."""
    model = _trained(spark, data_dir)
    return rated_windows(spark, data_dir, scorer=model_ops.model_scorer(model))


# ---------------------------------------------------------------- feeds and leaderboards

def _as_of(spark: SparkSession, data_dir: str, as_of) -> F.Column:
    """``as_of`` as a timestamp column; by default the latest emitted_at of the feed table."""
    us = rating_fns.instant_micros(as_of)
    if us is None:
        us = feed_table(spark, data_dir).agg(F.max(F.unix_micros("emitted_at"))).first()[0]
    return rating_fns.instant(us)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the latest result of every name ever reported."""
    return leaderboard.latest_ratings(results(spark, data_dir))


def rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result with its change from the same name's previous result in its feed."""
    return leaderboard.rating_changes(results(spark, data_dir))


def leaderboard_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known term of a feed ranked by its latest rating; ties share a rank."""
    l = latest_ratings(spark, data_dir)
    return l.select("feed", leaderboard.rank_within("feed").alias("rank"), "term_id", "rating")


def rating_age(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Seconds since each term's latest result, as of an instant."""
    l = latest_ratings(spark, data_dir)
    age = leaderboard.age_seconds(_as_of(spark, data_dir, as_of), "last_update")
    return l.select("feed", "term_id", "last_update", age.alias("age_seconds"))


def feed_leaderboard(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each feed's current leaderboard: latest rating, change, band, age and rank per term."""
    state = leaderboard.merge_state(None, results(spark, data_dir))
    return leaderboard.leaderboard_from_state(state, _as_of(spark, data_dir, as_of))


def leaderboard_snapshot(spark: SparkSession, data_dir: str, newer_than: int = 0) -> DataFrame:
    """Per feed, the ranked leaderboard as one versioned snapshot newer than v."""
    return leaderboard.snapshot(feed_leaderboard(spark, data_dir), newer_than)


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's columns, rounded half away from zero."""
    return leaderboard.report(feed_leaderboard(spark, data_dir))


def feed_rating_divergence(
    spark: SparkSession, data_dir: str, feed_a: str = "primary.r000", feed_b: str = "secondary.r000"
) -> DataFrame:
    """Two feeds' latest ratings side by side, per term."""
    return leaderboard.divergence(latest_ratings(spark, data_dir), feed_a, feed_b)


def orphan_feed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result names in the feeds that the catalogue does not know."""
    r = results(spark, data_dir)
    known = dims(spark, data_dir, with_lexicon=False).catalogue.broadcast_terms("term_id").withColumnRenamed("term_id", "name")
    o = r.join(known, "name", "left_anti")
    return o.groupBy("feed", F.col("name").alias("term_id")).agg(
        F.count("*").alias("results"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def upsert_leaderboard_state(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the decoded feed into the state table keyed by feed and term; return the merged state.

    The state folder keeps one version per merge (``batch=<n>``). A merge
    reads the latest version, folds the new results in and writes the next
    version, so merging the same results again leaves the state unchanged.
    """
    from termpulse.streaming import store
    from termpulse.streaming.leaderboard_stream import STATE

    state_dir = state_dir or new_run_dir(spark, "leaderboard-state")
    versions = store.batch_ids(spark, state_dir)
    prior = spark.read.schema(STATE).parquet(f"{state_dir}/batch={versions[-1]}") if versions else None
    merged = leaderboard.merge_state(prior, results(spark, data_dir))
    version = versions[-1] + 1 if versions else 0
    store.write_batch(merged, state_dir, version)
    s = spark.read.schema(STATE).parquet(f"{state_dir}/batch={version}")
    return s.select(
        "feed", "term_id", "rating", "mentions", leaderboard.state_change(s).alias("change"), "last_seq", "last_update"
    )


def term_rating_drift(spark: SparkSession, data_dir: str, trailing_days: int = 7) -> DataFrame:
    """Daily rating of each term against its trailing week, to flag sudden swings."""
    return analytics.rating_drift(analytics.daily_summary(mentions(spark, data_dir)), trailing_days)


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each term's daily mentions written by its most active author."""
    return analytics.author_concentration(mentions(spark, data_dir))
