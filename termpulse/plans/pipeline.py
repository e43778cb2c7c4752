"""From posts to term mentions: the stateless half of every rating job.

    posts -> language filter -> clean edges -> drop empty -> token set
          -> keep posts that mention a term -> score each post once
          -> fan out: one mention per (post row, term), carrying the post's score

Every step is a per-row expression or a broadcast join, so this half runs in
one pipelined stage with no shuffle, the same way in batch and in a stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse.config import MatchOptions
from termpulse.functions.text import token_set
from termpulse.operators import matching
from termpulse.operators.dims import Catalogue, Lexicon
from termpulse.operators.filters import drop_empty
from termpulse.operators.once import with_columns_once
from termpulse.operators.scoring import score_posts
from termpulse.schemas import ROW_KEY
from termpulse.sources.catalogue import parse_lexicon, parse_terms, read_lines
from termpulse.sources.tables import table_path

MENTION_COLUMNS = ["post_id", "ts", "received_at", "user_id", "retweet_of", "term_id", "score"]

# A scorer adds a nullable bigint ``score`` to posts carrying ``cleaned`` and ``tokens``.
Scorer = Callable[[DataFrame], DataFrame]


@dataclass
class Dimensions:
    catalogue: Catalogue
    lexicon: Lexicon | None
    term_quarantine: DataFrame
    lexicon_quarantine: DataFrame | None


def load_terms(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_terms(read_lines(spark, table_path(data_dir, "term_lines")))


def load_lexicon(spark: SparkSession, data_dir: str, keep: str = "last") -> tuple[DataFrame, DataFrame]:
    return parse_lexicon(read_lines(spark, table_path(data_dir, "lexicon_lines")), keep=keep)


_LOADED: dict[tuple, Dimensions] = {}


def _file_stamp(spark: SparkSession, path: str) -> tuple:
    """(path, modification time, length) of a table, so a changed file is loaded again."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return (path, None, None)
    summary = fs.getContentSummary(hpath)
    return (path, fs.getFileStatus(hpath).getModificationTime(), summary.getLength(), summary.getFileCount())


def load_dimensions(spark: SparkSession, data_dir: str, with_lexicon: bool = True, keep: str = "last") -> Dimensions:
    """Parse the catalogue and lexicon once per session and file version.

    Both tables are small and reused by every job of a session, so the parsed
    tables stay cached and the inlined sets are kept; a changed file (new
    modification time or size) is parsed again.
    """
    key = (
        spark.sparkContext.applicationId,
        _file_stamp(spark, table_path(data_dir, "term_lines")),
        _file_stamp(spark, table_path(data_dir, "lexicon_lines")),
        keep,
    )
    hit = _LOADED.get(key)
    if hit is None or (with_lexicon and hit.lexicon is None):
        if len(_LOADED) > 16:
            _LOADED.clear()
        hit = _LOADED[key] = _load_dimensions(spark, data_dir, with_lexicon, keep)
    return hit


def _load_dimensions(spark: SparkSession, data_dir: str, with_lexicon: bool, keep: str) -> Dimensions:
    terms, tq = load_terms(spark, data_dir)
    catalogue = Catalogue.build(terms.cache())
    lexicon = lq = None
    if with_lexicon:
        words, lq = load_lexicon(spark, data_dir, keep)
        lexicon = Lexicon.build(words.cache())
    return Dimensions(catalogue, lexicon, tq, lq)


def prepare(posts: DataFrame, lang: str | None = "en", options: MatchOptions = MatchOptions()) -> DataFrame:
    """Posts of the language with non-empty cleaned text, plus ``cleaned`` and ``tokens``."""
    return with_columns_once(drop_empty(posts, lang, options.case_fold), tokens=token_set("cleaned"))


def matched_posts(prepared: DataFrame, catalogue: Catalogue, options: MatchOptions = MatchOptions()) -> DataFrame:
    """Prepared posts that mention at least one term, carrying their match candidates."""
    x = matching.with_candidates(prepared, catalogue, options.phrases)
    inline = catalogue.phrase_set if options.phrases else catalogue.synonym_set
    if inline is not None:
        return matching.matching_rows(x)
    hit = matching.explode_terms(x, catalogue, options.phrases).select(*ROW_KEY).distinct()
    return x.join(hit, list(ROW_KEY), "left_semi").select(*x.columns)


def lexicon_scorer(lexicon: Lexicon, mode: str = "distinct_scores") -> Scorer:
    return lambda df: score_posts(df, lexicon, mode)


def mentions(
    posts: DataFrame,
    dims: Dimensions,
    lang: str | None = "en",
    options: MatchOptions = MatchOptions(),
    scorer: Scorer | None = None,
    mode: str = "distinct_scores",
) -> DataFrame:
    """One row per post row and matched term with the post's score (MENTION_COLUMNS)."""
    return full_mentions(posts, dims, lang, options, scorer, mode).select(*MENTION_COLUMNS)


def full_mentions(
    posts: DataFrame,
    dims: Dimensions,
    lang: str | None = "en",
    options: MatchOptions = MatchOptions(),
    scorer: Scorer | None = None,
    mode: str = "distinct_scores",
    extend: Scorer | None = None,
) -> DataFrame:
    """The mentions with all columns of their post, ``cleaned`` and ``tokens`` included.

    Each post is scored once, before the fan-out; ``extend`` may add columns
    there. A null score (the model scorer's "no answer") drops the mention.
    """
    if scorer is None:
        if dims.lexicon is None:
            raise ValueError("no lexicon loaded and no scorer given")
        scorer = lexicon_scorer(dims.lexicon, mode)
    m = matched_posts(prepare(posts, lang, options), dims.catalogue, options)
    scored = scorer(m).where(F.col("score").isNotNull())
    return matching.explode_terms(extend(scored) if extend else scored, dims.catalogue, options.phrases)


def term_sets(posts: DataFrame, dims: Dimensions) -> DataFrame:
    """How many posts mention exactly the same terms, and how they score.

    Columns: terms (sorted), posts, positive, negative, score_sum. Posts are
    counted by their matching words before any term is looked up, so they are
    read once and never regrouped by post. Equal sets of terms can come from
    several sets of words, each with a row of its own.
    """
    scored = lexicon_scorer(dims.lexicon)(matched_posts(prepare(posts), dims.catalogue))
    by_words = scored.groupBy(F.sort_array("_cand").alias("_cand")).agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("score") > 0).alias("positive"),
        F.count_if(F.col("score") < 0).alias("negative"),
        F.sum("score").alias("score_sum"),
    )
    totals = F.struct("posts", "positive", "negative", "score_sum").alias("totals")
    per_term = matching.explode_terms(by_words.select("_cand", F.col("_cand").alias("words"), totals), dims.catalogue)
    per_set = per_term.groupBy("words").agg(F.sort_array(F.collect_list("term_id")).alias("terms"), F.first("totals").alias("totals"))
    return per_set.select("terms", "totals.*")


def enrich(rows: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Attach display_name and image_url after aggregation (a broadcast join on term_id)."""
    return rows.join(catalogue.broadcast_terms("term_id", "display_name", "image_url"), "term_id", "left")
