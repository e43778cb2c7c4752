"""Mixing sources to target weights by repeating documents a Poisson number of times.

A source's share of the mix is set by its weight. The weight and the source's
size give a mean number of repetitions. Each document draws its own number from
the Poisson distribution with that mean: a hash of its text and id, spread over
0 to 1, is looked up in the cumulative distribution. The draws need no shared
random state, so a lost task draws the same again. The copies are then dealt
out over all partitions by another hash.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termpulse.llm.tables import join_counted, written

#: Exponent by which a source's share grows with its size when no weights are given; 1 keeps the shares.
TEMPERATURE = 0.7
#: Means up to this one have probabilities summed from a count of 0, which are too small for a double above about 700.
SMALL_MEAN = 500.0


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that the columns' values and the seed determine."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_quantile(mean: Column, u: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``u``.

    Terms are summed up to 12 standard deviations (and 30) above the mean,
    beyond which no double below 1 reaches. For means above ``SMALL_MEAN`` they
    begin 12 standard deviations below, with a term from Stirling's series.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    first = F.when(mean > SMALL_MEAN, F.floor(mean - 12 * F.sqrt(mean))).otherwise(0).cast("int")
    k = F.greatest(first, F.lit(1)).cast("double")
    log_term = k * F.log(mean / k) + k - mean - F.log(2 * math.pi * k) / 2 - 1 / (12 * k)
    term = F.exp(F.when(mean > SMALL_MEAN, log_term).otherwise(-mean))
    start = F.struct(term.alias("term"), term.alias("sum"), first.alias("count"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(
            term.alias("term"),
            (state["sum"] + term).alias("sum"),
            (state["count"] + F.when(state["sum"] <= u, 1).otherwise(0)).alias("count"),
        )

    return F.aggregate(F.sequence(first + 1, last), start, step, lambda state: state["count"])


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    source: str = "source",
    text: str = "text",
    max_repetitions: float | None = None,
) -> DataFrame:
    """Per source, its characters and the mean repetitions that give it its weight in a mix of the same size.

    Without weights a source weighs its size to the power ``TEMPERATURE``. A
    source missing from ``weights`` weighs nothing. A null source is a source of
    its own, which only the default weights include. A source without any
    characters weighs nothing, as no repetition gives it a share. With
    ``max_repetitions`` no mean is larger, so small sources may miss their weight
    and the mix may be smaller.
    """
    sizes = docs.groupBy(F.col(source).alias("mix_source")).agg(
        F.sum(F.length(F.coalesce(F.col(text), F.lit("")))).alias("n_chars")
    )
    if weights is None:
        weight = F.pow(F.col("n_chars").cast("double"), F.lit(TEMPERATURE))
    else:
        listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(listed[F.col("mix_source")], F.lit(0.0)) if weights else F.lit(0.0)
    weight = F.when(F.col("n_chars") > 0, weight).otherwise(0.0)
    sizes = written(sizes.withColumn("weight", weight), "source-sizes")
    whole = sizes.agg(F.sum("n_chars").alias("n"), F.sum("weight").alias("w")).first()
    share = F.col("weight") / F.lit(float(whole["w"] or 1.0))
    mean = share * F.lit(float(whole["n"] or 0)) / F.greatest("n_chars", F.lit(1))
    if max_repetitions is not None:
        mean = F.least(mean, F.lit(float(max_repetitions)))
    return sizes.select("mix_source", "n_chars", mean.alias("repetitions"))


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repetitions: float | None = None,
) -> DataFrame:
    """The documents repeated and shuffled, with ``mix_copy`` (from 0) and ``mix_order`` besides their columns.

    Rows of a partition are sorted by ``mix_order``, a random number of each
    copy. Equal rows draw the same count. Columns of these names in ``docs``
    are replaced. ``max_repetitions`` is that of ``repetition_rates``.
    """
    rates = repetition_rates(docs, weights, source, text, max_repetitions).select("mix_source", "repetitions")
    key = F.coalesce(F.col(source), F.lit("")).alias("__source")
    missing = F.col(source).isNull()
    rates = rates.select(
        F.coalesce("mix_source", F.lit("")).alias("__source"),
        F.col("mix_source").isNull().alias("__missing"),
        F.col("repetitions").alias("__repetitions"),
    )
    columns = [c for c in docs.columns if c not in ("mix_copy", "mix_order")]
    counted = join_counted(docs.select(*columns, key, missing.alias("__missing")), rates, ["__source", "__missing"])
    draw = uniform(seed, F.col(id_column), F.col(text))
    times = poisson_quantile(F.col("__repetitions"), draw)
    copies = (
        counted.withColumn("__times", times)
        .where("__times > 0")
        .select(*columns, F.explode(F.sequence(F.lit(0), F.col("__times") - 1)).alias("mix_copy"))
    )
    order = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col("mix_copy"), F.col(text))
    return copies.withColumn("mix_order", order).repartition(F.col("mix_order")).sortWithinPartitions("mix_order")
