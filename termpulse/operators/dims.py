"""The two dimension tables, prepared for matching and scoring.

Both are small and of fixed size in practice, but nothing here assumes it:
each is inlined into a plan (as hashed IN-sets) or broadcast only after a
bounded collect or its measured size shows it fits, and a table over the bound takes
the join-and-regroup path, which shuffles but has no size limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse import config
from termpulse.functions.text import ASCII_SPACE_CLASS, ASCII_SPACE_RUN


def sized_broadcast(df: DataFrame, size: int) -> DataFrame:
    """Broadcast ``df`` only if its measured size in bytes is within the bound."""
    return F.broadcast(df) if size <= config.MAX_BROADCAST_BYTES else df


def row_bytes(df: DataFrame) -> F.Column:
    """About how many bytes a row takes in memory: the bytes of its strings and 16 for every value."""
    size = F.lit(16 * len(df.columns)).cast("bigint")
    for name, kind in df.dtypes:
        if kind == "string":
            size += F.coalesce(F.octet_length(name), F.lit(0))
        elif kind == "array<string>":
            size += F.coalesce(F.octet_length(F.array_join(name, "")) + 16 * F.size(name), F.lit(0))
    return size


def measured_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


@dataclass
class Catalogue:
    """Terms plus their match tables.

    terms: term_id, display_name, synonyms, image_url, line_no (one row per term).
    words: synonym (lower-cased, exactly as written), term_id, term_synonyms
      (all such synonyms of the term). Only synonyms without ASCII white
      space are kept: no other can ever equal a token. Unique on (synonym, term_id).
    phrases: synonym (lower-cased, split on white space runs and joined by one
      space), term_id, term_synonyms, words (its word count), for phrase matching.
    synonym_set / phrase_set: the distinct synonyms of each table when few
      enough to inline, else None.
    """

    terms: DataFrame
    words: DataFrame
    phrases: DataFrame
    word_bytes: int
    phrase_bytes: int
    synonym_set: list[str] | None
    phrase_set: list[str] | None
    max_words: int
    term_bytes: int = 0

    @classmethod
    def build(cls, terms: DataFrame) -> "Catalogue":
        lower = F.transform("synonyms", lambda s: F.lower(s))
        single = F.filter(lower, lambda s: (s != "") & ~s.rlike(ASCII_SPACE_CLASS))
        # The phrase form: words of the lower-cased synonym joined by one space.
        phrase = F.transform(lower, lambda s: F.array_join(F.array_remove(F.split(s, ASCII_SPACE_RUN, -1), ""), " "))
        per_term = terms.select(
            "term_id",
            F.array_distinct(single).alias("word_syns"),
            F.array_distinct(F.filter(phrase, lambda s: s != "")).alias("phrase_syns"),
        )
        words = per_term.select(
            F.explode("word_syns").alias("synonym"), "term_id", F.col("word_syns").alias("term_synonyms")
        )
        phrases = per_term.select(
            F.explode("phrase_syns").alias("synonym"), "term_id", F.col("phrase_syns").alias("term_synonyms")
        ).withColumn("words", F.size(F.split("synonym", " ")))
        word_set, word_bytes, _ = _bounded_keys(words)
        phrase_set, phrase_bytes, max_words = _bounded_keys(phrases)
        return cls(terms, words, phrases, word_bytes, phrase_bytes, word_set, phrase_set, max_words, measured_bytes(terms))

    def broadcast_terms(self, *cols: str) -> DataFrame:
        """The terms (selected columns), broadcast when their size allows."""
        t = self.terms.select(*cols) if cols else self.terms
        return sized_broadcast(t, self.term_bytes)

    def match_table(self, phrases: bool = False) -> DataFrame:
        """The broadcast side of the match join: synonym, term_id, term_synonyms."""
        if phrases:
            return sized_broadcast(self.phrases.drop("words"), self.phrase_bytes)
        return sized_broadcast(self.words, self.word_bytes)


def _bounded_keys(table: DataFrame) -> tuple[list[str] | None, int, int]:
    """(distinct synonyms or None if over the bound, bytes of the table, largest word count).

    One bounded collect: at most MAX_INLINE_WORDS + 1 distinct synonyms reach the driver.
    """
    bound = config.MAX_INLINE_WORDS
    counted = table.groupBy("synonym").agg(F.sum(row_bytes(table)).alias("size"))
    rows = counted.limit(bound + 1).collect()
    if len(rows) <= bound:
        keys = sorted(r["synonym"] for r in rows)
        return keys, sum(r["size"] for r in rows), max((len(k.split(" ")) for k in keys), default=0)
    stats = table.agg(F.sum(row_bytes(table)).alias("size"), F.max(F.size(F.split("synonym", " "))).alias("w")).first()
    return None, int(stats["size"] or 0), int(stats["w"] or 0)


@dataclass
class Lexicon:
    """Word scores plus, when small enough, the words grouped by score value.

    words: word, score (one row per word).
    groups: [(score, [words])] over words that can equal a token (no ASCII
      white space) and have a non-zero score; None if too large to inline.
    """

    words: DataFrame
    groups: list[tuple[int, list[str]]] | None
    _bytes: int | None = None

    @classmethod
    def build(cls, words: DataFrame) -> "Lexicon":
        usable = words.where(~F.col("word").rlike(ASCII_SPACE_CLASS) & (F.col("score") != 0))
        # One bounded collect: at most MAX_INLINE_WORDS + 1 words reach the driver.
        bound = config.MAX_INLINE_WORDS
        rows = usable.select("word", "score").limit(bound + 1).collect()
        by_value: dict[int, list[str]] = {}
        for r in rows:
            by_value.setdefault(int(r["score"]), []).append(r["word"])
        groups = None
        if len(rows) <= bound and len(by_value) <= config.MAX_INLINE_SCORE_VALUES:
            groups = sorted((v, sorted(ws)) for v, ws in by_value.items())
        return cls(words.select("word", "score"), groups)

    def broadcast_words(self) -> DataFrame:
        if self._bytes is None:
            self._bytes = measured_bytes(self.words)
        return sized_broadcast(self.words, self._bytes)
