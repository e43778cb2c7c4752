"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``member, root`` for every id in ``links`` (columns ``a``, ``b``) but the roots, the smallest of each component.

    Each round first ties the larger neighbours of every id to its smallest
    one, then the smaller neighbours. Rounds grow with the logarithm of the
    graph. Minima are combined before they are shuffled, so an id with very
    many links is no burden.
    """
    tied = links.select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("root"))
    tied = written(tied.where("member != root").distinct(), "links")
    before = None
    while (state := tied.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("member", "root"))).first()) != before:
        before = state
        both = tied.union(tied.select("root", "member")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        least = written(least.select("id", F.least("id", "least").alias("least")), "least-neighbours")
        large = both.join(least, "id").where("other > id").select(F.col("other").alias("member"), F.col("least").alias("root"))
        large = written(large.distinct(), "links")
        least = written(large.groupBy("member").agg(F.min("root").alias("least")), "least-neighbours")
        small = large.join(least, "member").where("root != least").select(F.col("root").alias("member"), F.col("least").alias("root"))
        tied = written(small.union(least).distinct(), "links")
    return tied
