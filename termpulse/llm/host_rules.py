"""Quality rules for documents, and a verdict on the hosts they come from.

Every text is measured once (words, symbols, repeated lines, repeated word
windows). The share of a host's documents that break a rule is shrunk towards
the share of all hosts by a beta prior fitted to them, so a host with a few
documents is not condemned by one bad page. Documents of a host whose shrunk
share is too high are rejected with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termpulse.llm.tables import join_counted, written

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

MIN_WORDS = 50
#: Percentage of the words that may stand in repeated three-word windows.
MAX_REPEATED_WORDS = 50
#: Shrunk share of failing documents above which a host is rejected.
MAX_HOST_FAILURES = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated three-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()  # of bytes: ASCII white space only
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered[i : i + 3] = b"\1\1\1"
        repeated_words = sum(covered)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines,
        repeated_words,
    )


def measures(text: Column) -> Column:
    """The measures of each text as a struct."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([measure_text(t) for t in batch], columns=MEASURES)

    return measured(text)


def breaks_rules(m: Column) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_WORDS * m["n_words"])


def host_verdicts(rated: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """Per host: documents, failures, the shrunk share of failures and whether the host is rejected.

    The prior's mean and spread come from all hosts by the method of moments.
    Rows without a host have no verdict.
    """
    hosts = rated.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col(failed)).alias("n_failed")
    )
    share = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.sum("n_docs").alias("docs"),
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(share).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("noise"),
    ).first()
    alpha, beta = beta_prior(moments["mean"], moments["spread"], moments["noise"])
    shrunk = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumn("failure_rate", shrunk).withColumn(
        "host_rejected", F.col("failure_rate") > MAX_HOST_FAILURES
    )


def beta_prior(mean: float | None, spread: float | None, noise: float | None) -> tuple[float, float]:
    """A beta distribution with the hosts' mean share and their spread beyond counting noise.

    Its weight stays between 2 and 1000 documents; without any host it is even.
    """
    if mean is None:
        return 1.0, 1.0
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    within = mean * (1 - mean)
    between = (spread or 0.0) - within * (noise or 0.0)
    weight = within / between - 1 if between > 0 else 1000.0
    weight = min(max(weight, 2.0), 1000.0)
    return mean * weight, (1 - mean) * weight


def rate_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its id, its measures, ``base_failed``, its host's ``failure_rate`` and ``kept``.

    A null text has no words and fails. A document without a host is judged by
    its text alone. Repeated rows are rated one by one.
    """
    rated = written(
        docs.select(F.col(id_column), F.col(host).alias("host"), measures(F.col(text)).alias("m")).select(
            id_column, "host", "m.*", breaks_rules(F.col("m")).alias("base_failed")
        ),
        "text-measures",
    )
    hosts = host_verdicts(rated, "host").select("host", "failure_rate", "host_rejected")
    return join_counted(rated, written(hosts, "host-verdicts"), "host", "left").select(
        id_column,
        *MEASURES,
        "base_failed",
        "failure_rate",
        (~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
    )


def accepted(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass the rules and whose host does, with all their columns.

    Texts are measured twice, which costs less than shuffling them.
    """
    failed = breaks_rules(F.col("__measures"))
    hosts = host_verdicts(
        docs.select(F.col(host).alias("host"), measures(F.col(text)).alias("__measures")).select("host", failed.alias("failed")),
        "host",
        "failed",
    )
    rejected = written(hosts.where("host_rejected").select(F.col("host").alias("__host")), "rejected-hosts")
    passing = docs.withColumns({"__host": F.col(host), "__measures": measures(F.col(text))}).where(~failed)
    return join_counted(passing, rejected, "__host", "left_anti").select(*docs.columns)
