"""Computing expensive columns exactly once.

Catalyst inlines a projected expression into every consumer when it collapses
projections or pushes a filter below them: a token set used by a filter, a
lookup and a join would be tokenized three times. Producing such columns
through a one-row ``inline`` generator stops both rewrites, so each is
computed once per row, in whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **named: Column) -> DataFrame:
    """``df`` plus the named columns, each evaluated once per row."""
    gen = F.inline(F.array(F.struct(*[c.alias(n) for n, c in named.items()])))
    return df.select("*", gen)
