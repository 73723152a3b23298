"""Figures over all tickers together: the market day by day, closest peers and signal sequences."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.history import BENCHMARK, EQUAL
from candela.operators.indicators import ticker_window

# Tickers whose returns one task multiplies with those of as many others, and the days that it takes at a time.
BLOCK, BLOCK_DAYS = 2560, 1024


def daily_returns(prices: DataFrame) -> DataFrame:
    """``ticker``, ``date``, ``previous`` date and ``own`` return, but for days without a linked day before."""
    w = ticker_window()
    moves = prices.select("ticker", "date", "unlinked", F.lag("date").over(w).alias("previous"),
                          (F.col("close") / F.lag("close").over(w) - 1).alias("own"))
    return moves.where("own IS NOT NULL AND NOT unlinked").drop("unlinked")


def market_overview(prices: DataFrame, benchmark: str = BENCHMARK, period: int = 50) -> DataFrame:
    """Per trading day how many tickers rose, fell and closed above their average, with an equal-weight index.

    A ticker takes part when its day before is the market's own.  Both levels start at 100.
    """
    w = ticker_window()
    # One row per trading day, so the order over all of them is a small task.
    calendar = Window.orderBy("date")
    market = prices.select("date").distinct().withColumn("market_before", F.lag("date").over(calendar))
    above = prices.select("ticker", "date", (F.col("close") > F.avg("close").over(w.rowsBetween(1 - period, 0)) * (1 + EQUAL)).alias("above"))
    members = daily_returns(prices).join(above, ["ticker", "date"]).join(F.broadcast(market), "date").where("previous = market_before")
    own = F.when(F.abs("own") <= EQUAL, 0.0).otherwise(F.col("own"))
    days = members.withColumn("own", own).groupBy("date").agg(
        F.count("*").alias("members"), F.count_if(F.col("own") > 0).alias("rising"), F.count_if(F.col("own") < 0).alias("falling"),
        F.count_if("above").alias("above_sma50"), F.avg("own").alias("mean_return"),
        F.max(F.when(F.col("ticker") == benchmark, F.col("own"))).alias("benchmark"))
    so_far = calendar.rowsBetween(Window.unboundedPreceding, 0)
    return days.select("date", "members", "rising", "falling", "above_sma50", "mean_return",
                       (100 * F.product(1 + F.col("mean_return")).over(so_far)).alias("index_level"),
                       (100 * F.product(1 + F.coalesce("benchmark", F.lit(0.0))).over(so_far)).alias("benchmark_level"))


def _grid(side, days: np.ndarray):
    """The line, the column among ``days`` and the value of every return of a block, about each ticker's mean."""
    lines = np.repeat(np.arange(len(side)), [len(cells) for cells in side["days"]])
    # Correlations do not depend on a ticker's mean, but sums of squares are exact only near it.
    return lines, np.searchsorted(days, np.concatenate([*side["days"]])), np.concatenate([own - own.mean() for own in side["own"]])


def _closest(part, peers: int, least_days: int):
    """Each ticker's closest peers among two blocks of tickers, from products of matrices."""
    import pandas as pd

    first, second = part["first"].iloc[0], part["second"].iloc[0]
    # By name, so that of equal correlations the earlier name comes first.
    part = part.sort_values("ticker")
    left, right = (part[part["block"] == block] for block in (first, second))
    found = [pd.DataFrame(columns=["ticker", "peer", "correlation", "common_days"])]
    if not (len(left) and len(right)):
        return found[0]
    days = np.unique(np.concatenate([*part["days"]]))
    grids = [_grid(side, days) for side in (left, right)]
    n, x, y, xx, yy, xy = sums = np.zeros((6, len(left), len(right)))
    for start in range(0, len(days), BLOCK_DAYS):
        cells = []
        for side, (lines, at, own) in zip((left, right), grids, strict=True):
            here = (at >= start) & (at < start + BLOCK_DAYS)
            known, values = np.zeros((2, len(side), BLOCK_DAYS))
            known[lines[here], at[here] - start], values[lines[here], at[here] - start] = 1, own[here]
            cells.append((known, values, values * values))
        (a, b, bb), (c, d, dd) = cells
        for total, (one, other) in zip(sums, ((a, c), (b, c), (a, d), (bb, c), (a, dd), (b, d)), strict=True):
            total += one @ other.T
    with np.errstate(all="ignore"):
        spread_x, spread_y, flat = xx - x * x / n, yy - y * y / n, n * EQUAL**2
        counts = (n >= least_days) & (spread_x > flat) & (spread_y > flat)
        correlation = np.where(counts, (xy - x * y / n) / np.sqrt(spread_x * spread_y), -np.inf)
    if first == second:
        correlation = np.triu(correlation, 1) + np.tril(correlation.T, -1)
        np.fill_diagonal(correlation, -np.inf)
    for own, others, table, number in ((left, right, correlation, n), (right, left, correlation.T, n.T))[:1 + (first != second)]:
        best = np.argsort(-table, axis=1, kind="stable")[:, :peers]
        lines = np.arange(len(own))[:, None]
        found.append(pd.DataFrame({
            "ticker": np.repeat(own["ticker"].to_numpy(), best.shape[1]), "peer": others["ticker"].to_numpy()[best].ravel(),
            "correlation": table[lines, best].ravel(), "common_days": number[lines, best].ravel().astype(int)}))
    result = pd.concat(found[1:])
    return result[result["correlation"] > -np.inf]


def closest_peers(prices: DataFrame, peers: int = 5, least_days: int = 50) -> DataFrame:
    """Per ticker the others whose daily returns correlate most with its own, over their common days.

    Returns are multiplied as matrices, block of tickers by block of tickers.  A task
    hands on only each ticker's closest peers of its two blocks, so pairs never move.
    Pairs with fewer than ``least_days`` common days, or with a return that never changes, do not count.
    """
    blocks = max(1, -(-prices.select("ticker").distinct().count() // BLOCK))
    # Two tickers share a day if both its date and the date before are the same; one number stands for the two.
    day = (F.unix_date("date").cast("long") * 2**24 + F.date_diff("date", "previous")).alias("day")
    histories = daily_returns(prices).groupBy("ticker").agg(F.collect_list(F.struct(day, "own")).alias("moves")).select(
        "ticker", F.col("moves.day").alias("days"), F.col("moves.own").alias("own"),
        F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int").alias("block"))
    dealt = histories.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "ticker", "days", "own", "block", F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"))
    found = dealt.groupBy("first", "second").applyInPandas(
        lambda part: _closest(part, peers, least_days), "ticker string, peer string, correlation double, common_days long")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers).select(
        "ticker", "rank", "peer", "correlation", "common_days")


def signal_sequences(events: DataFrame, support: float = 0.05, longest: int = 3) -> DataFrame:
    """The patterns of up to ``longest`` signals that stand in at least ``support`` of all months of a ticker with a signal.

    ``pattern`` joins the signals of one day by ' + ' and later days by ' > '.
    """
    days = events.groupBy("ticker", "date").agg(F.sort_array(F.collect_set(F.concat_ws(" ", "line", "direction"))).alias("names"))
    months = days.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct("date", "names")))["names"].alias("sequence")).select("sequence")
    number = months.count()
    if not number:
        return months.select(F.lit("").alias("pattern"), F.lit(0).alias("events"), F.lit(0).cast("long").alias("support"),
                             F.lit(0).cast("long").alias("sequences"))
    found = PrefixSpan(minSupport=support, maxPatternLength=longest).findFrequentSequentialPatterns(months)
    steps = F.transform("sequence", lambda names: F.array_join(F.sort_array(names), " + "))
    return found.select(F.array_join(steps, " > ").alias("pattern"), F.size(F.flatten("sequence")).alias("events"),
                        F.col("freq").alias("support"), F.lit(number).cast("long").alias("sequences"))
