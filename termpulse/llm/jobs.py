"""The operations applied to a folder of tables.

Each job takes (spark, data_dir) and covers every row and the whole text of
its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termpulse.llm import (
    byte_bpe,
    exact_dedup,
    host_rules,
    language_id,
    main_text,
    ngram_join,
    packing,
    repeated_text,
    sharding,
    source_mix,
    target_sampling,
    web_archive,
    whitening,
)
from termpulse.llm.tables import read
from termpulse.session import new_run_dir


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts, forms and comments."""
    return main_text.page_texts(read(spark, data_dir, "pages"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, by their text and by the record of their host."""
    return host_rules.rate_documents(read(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of them stays."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents")).drop("file", "row")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the text they decode to."""
    return byte_bpe.round_trip(read(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that small sources weigh more, in random order."""
    return source_mix.mix(read(spark, data_dir, "documents"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of token ids for training."""
    return packing.packed_tokens(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What compressed web archives of all pages hold, read back from them."""
    return web_archive.archive_pages(read(spark, data_dir, "pages"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network trained on part of their labels."""
    return language_id.identify(read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 percent of their four-word shingles."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_text.without_repeats(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the 32 strongest directions of all of them, in standard deviations."""
    return whitening.whitened(read(spark, data_dir, "embeddings"))


def target_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and which tenth of them is drawn by that."""
    drawn = target_sampling.draw_like(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written in random order to shards of equal length, and where each of them lies."""
    return sharding.shard_places(read(spark, data_dir, "documents"), new_run_dir(spark, "shards"))
