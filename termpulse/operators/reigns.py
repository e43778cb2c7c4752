"""Who led each feed's leaderboard, from when until when.

Leadership depends on every name's latest result, so records are swept in
order. A long feed is cut into ranges of records that are swept side by side:
each range starts from the board carried into it, the latest result of every
name before the range. Runs that cross a border are joined afterwards.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Results that a range has on average.
RANGE_ROWS = 50_000


def _with_ranges(results: DataFrame, range_rows: int) -> DataFrame:
    """Add ``range``: an equal slice of the feed's span of seq, as many as its results fill."""
    span = results.groupBy("feed").agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"), F.count("*").alias("_n"))
    width = F.ceil((F.col("_last") - F.col("_first") + 1) / F.ceil(F.col("_n") / F.lit(range_rows)))
    placed = results.join(span.select("feed", "_first", width.alias("_width")), "feed")
    return placed.withColumn("range", F.floor((F.col("seq") - F.col("_first")) / F.col("_width"))).drop("_first", "_width")


def _carried_boards(ranged: DataFrame) -> DataFrame:
    """The board before each range: feed, range, name and the latest sentiment of an earlier range."""
    latest = ranged.groupBy("feed", "range", "name").agg(F.max_by("sentiment", F.struct("seq", "pos")).alias("sentiment"))
    ranges = latest.select("feed", "range").distinct()
    known = latest.groupBy("feed", "name").agg(F.min("range").alias("known"))
    every = known.join(ranges, "feed").where("range >= known").join(latest, ["feed", "range", "name"], "left")
    before = Window.partitionBy("feed", "name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return every.select("feed", "range", "name", F.last("sentiment", True).over(before).alias("sentiment"), "known").where("range > known").drop("known")


def _leaders(board: dict[str, float]) -> tuple[float, set[str]]:
    best = max(board.values(), default=-math.inf)
    return best, {name for name, value in board.items() if value == best}


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of leadership within one range. A run carried into it has no start, one that goes on has no end."""
    feed, range_ = rows["feed"].iloc[0], rows["range"].iloc[0]
    carried = rows["seq"].isna()
    board = dict(zip(rows.loc[carried, "name"], rows.loc[carried, "sentiment"]))
    best, leaders = _leaders(board)
    leading: dict[str, tuple] = dict.fromkeys(leaders, (None, None))
    runs = []
    for (seq, at), record in rows[~carried].sort_values(["seq", "pos"]).groupby(["seq", "at"], sort=True):
        new = dict(zip(record["name"], record["sentiment"]))
        board.update(new)
        top = max(new.values())
        if top > best:
            best, leaders = top, {name for name, value in new.items() if value == top}
        elif stay := {name for name in leaders if board[name] == best}:
            leaders = stay | {name for name, value in new.items() if value == best}
        else:
            best, leaders = _leaders(board)
        runs += [(name, *leading.pop(name), at) for name in sorted(leading.keys() - leaders)]
        leading.update(dict.fromkeys(leaders - leading.keys(), (seq, at)))
    runs += [(name, *start, None) for name, start in leading.items()]
    out = pd.DataFrame(runs, columns=["term_id", "from_seq", "led_from", "led_until"])
    out = out.astype({"from_seq": "Int64", "led_from": "Int64", "led_until": "Int64"})
    return out.assign(feed=feed, range=range_, place=range(len(out)))


def leader_reigns(results: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per feed, name and unbroken run of records after each of which the name has the highest rating.

    Tied names lead together. ``led_until`` is the time of the record that
    ended the run, null if the name still leads.
    """
    ranged = _with_ranges(results.select("feed", "seq", F.unix_micros("emitted_at").alias("at"), "pos", "name", "sentiment"), range_rows)
    rows = ranged.unionByName(_carried_boards(ranged), allowMissingColumns=True)
    schema = "feed string, range long, place long, term_id string, from_seq long, led_from long, led_until long"
    runs = rows.groupBy("feed", "range").applyInPandas(_sweep, schema)
    on = Window.partitionBy("feed", "term_id").orderBy("range", "place").rowsBetween(0, Window.unboundedFollowing)
    return (
        runs.withColumn("led_until", F.first("led_until", True).over(on))
        .where("from_seq IS NOT NULL")
        .select("feed", "term_id", "from_seq", F.timestamp_micros("led_from").alias("led_from"), F.timestamp_micros("led_until").alias("led_until"))
    )
