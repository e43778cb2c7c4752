"""Parsing the term catalogue and the sentiment lexicon from their text lines.

Both files are headerless and TAB-separated, one record per line:

- terms: ``term_id<TAB>display_name<TAB>syn1,syn2,...<TAB>image_url``
- lexicon: ``word<TAB>integer score``

Empty lines are skipped and fields beyond the last one used are ignored.
Malformed lines go to a quarantine with their line number and a reason and
are never used. A repeated key keeps its last valid line (or, for the
lexicon, optionally its first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse.schemas import LINES
from termpulse.sources.tables import read_table

# An optional minus sign followed by ASCII digits, and no line break after them.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of numbered lines (line_no, line), as stored by the ingest."""
    return read_table(spark, path, LINES)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of a small raw text file: (line_no, line), line_no from 1.

    The file is read whole, which keeps line order without a global sort; use
    it for dimension files only.
    """
    whole = spark.read.text(path, wholetext=True)
    pieces = F.split(F.col("value"), "\n", -1)
    # A final line break ends the last line; it does not start a new one.
    pieces = F.when(F.col("value").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    lines = whole.select(F.posexplode(pieces).alias("i", "line"))
    return lines.select((F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def _fields(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line") != "").withColumn("_f", F.split(F.col("line"), "\t", -1))


def parse_terms(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(terms, quarantine). Terms: term_id, display_name, synonyms, image_url, line_no.

    Synonyms are the third field split on commas with empty pieces dropped;
    the others are kept exactly as written, in order, repeats included.
    """
    f = _fields(lines)
    n = F.size("_f")
    reason = (
        F.when(n < 4, "too_few_fields")
        .when(F.get("_f", 0) == "", "empty_term_id")
        .when(F.get("_f", 3) == "", "empty_image_url")
    )
    f = f.withColumn("reason", reason)
    quarantine = f.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    valid = f.where(F.col("reason").isNull()).select(
        F.get("_f", 0).alias("term_id"),
        F.get("_f", 1).alias("display_name"),
        F.filter(F.split(F.get("_f", 2), ",", -1), lambda s: s != "").alias("synonyms"),
        F.get("_f", 3).alias("image_url"),
        "line_no",
    )
    last = F.max_by(F.struct("display_name", "synonyms", "image_url", "line_no"), "line_no")
    terms = valid.groupBy("term_id").agg(last.alias("t")).select("term_id", "t.*")
    return terms, quarantine


def parse_lexicon(lines: DataFrame, keep: str = "last") -> tuple[DataFrame, DataFrame]:
    """(lexicon, quarantine). Lexicon: word, score, line_no; one row per word.

    ``keep="last"`` lets the last valid line of a repeated word win;
    ``keep="first"`` the first. Words are kept exactly as written.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    f = _fields(lines)
    raw_score = F.get("_f", 1)
    score = F.when(raw_score.rlike(INTEGER_PATTERN), raw_score.try_cast("int"))
    f = f.withColumn("score", score)
    reason = (
        F.when(F.size("_f") < 2, "too_few_fields")
        .when(F.get("_f", 0) == "", "empty_word")
        .when(F.col("score").isNull(), "bad_score")
    )
    f = f.withColumn("reason", reason)
    quarantine = f.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    valid = f.where(F.col("reason").isNull()).select(F.get("_f", 0).alias("word"), "score", "line_no")
    pick = F.max_by if keep == "last" else F.min_by
    lexicon = (
        valid.groupBy("word")
        .agg(pick(F.struct("score", "line_no"), "line_no").alias("w"))
        .select("word", "w.score", "w.line_no")
    )
    return lexicon, quarantine
