"""Per-ticker technical indicators, all as Spark window functions.

RSI and MACD rest on exponential means, where each value depends on the one before
it.  ``exponential_means`` computes them without Python by cutting a ticker's rows
into blocks: running sums give the means within a block, and each block starts from
the state that the blocks before it leave behind, so no history is ever dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import pct_change, round_half_away, round_half_even

KEY = "ticker"
ORDER = "date"
# Bars that one task sorts and scans, give or take a ticker.
TASK_BARS = 200_000


def ticker_window(key: str = KEY, order: str = ORDER):
    return Window.partitionBy(key).orderBy(order)


def dealt_by_ticker(bars: DataFrame, number: int) -> DataFrame:
    """The bars, at most ``number``, in partitions of whole tickers that do not grow with the table.

    Indicators sort a ticker's bars several times in one task and hold every order in
    memory, so partitions sized by their shuffled bytes would be too large for them.
    """
    return bars.repartition(max(bars.sparkSession.sparkContext.defaultParallelism, math.ceil(number / TASK_BARS)), KEY)


# ---------------------------------------------------------------------------
# Window measures
# ---------------------------------------------------------------------------


def moving_averages(
    df: DataFrame,
    price_periods=(20, 50),
    volume_periods=(20,),
    price_name="sma_{n}",
    volume_name="avg_volume_{n}d",
) -> DataFrame:
    """Trailing means over this and up to ``n - 1`` earlier rows, no warm-up.

    Price means round to 4 places and volume means to 2 (halves away from
    zero); a partial frame averages the rows it has, and NULL volumes are
    skipped.  All frames share one ordering, so Spark computes them in one
    window operator after one shuffle.
    """
    w = ticker_window()
    cols = {}
    for n in price_periods:
        cols[price_name.format(n=n)] = round_half_away(F.avg("close").over(w.rowsBetween(1 - n, 0)), 4)
    for n in volume_periods:
        cols[volume_name.format(n=n)] = round_half_away(F.avg("volume").over(w.rowsBetween(1 - n, 0)), 2)
    return df.withColumns(cols)


def close_changes(df: DataFrame, column: str = "close") -> DataFrame:
    """Add ``change`` since the previous row, split into a non-negative ``gain`` and ``loss``.

    All three are NULL on a ticker's first row or when either close is NULL; a
    flat day gives gain 0 and loss 0.
    """
    moved = df.withColumn("change", F.col(column) - F.lag(column).over(ticker_window()))
    return moved.withColumns({
        "gain": F.when(F.col("change").isNotNull(), F.greatest("change", F.lit(0.0))),
        "loss": F.when(F.col("change").isNotNull(), F.greatest(-F.col("change"), F.lit(0.0))),
    })


def gain_loss(df: DataFrame, column: str = "close") -> DataFrame:
    """Key columns with the change, gain and loss of every row."""
    return close_changes(df, column).select(KEY, ORDER, "change", "gain", "loss")


def silver_windows(bronze: DataFrame) -> DataFrame:
    """Return, range, 20-bar volume mean and 20/50-bar price means over rows with a close.

    Rows without a close stay in the output (the recurrences need them) but
    are invisible to every measure: each row gets the count of closes up to
    it, and the means use a RANGE frame over that count, so a frame always
    spans the last 20 or 50 closes.  Both windows partition by ticker, so the
    whole step costs one shuffle.
    """
    w = ticker_window()
    counted = bronze.select(
        *bronze.columns,
        F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_close"),
        F.count("close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_closes"),
    )
    wk = Window.partitionBy(KEY).orderBy("_closes")
    kept_volume = F.when(F.col("close").isNotNull(), F.col("volume"))
    return counted.select(
        *bronze.columns,
        round_half_away(pct_change(F.col("close"), F.col("_prev_close")), 4).alias("daily_return_pct"),
        round_half_away(F.col("high") - F.col("low"), 4).alias("daily_range"),
        round_half_away(F.avg(kept_volume).over(wk.rangeBetween(-19, 0)), 2).alias("avg_volume_20d"),
        round_half_away(F.avg("close").over(wk.rangeBetween(-19, 0)), 4).alias("sma_20"),
        round_half_away(F.avg("close").over(wk.rangeBetween(-49, 0)), 4).alias("sma_50"),
    )


# ---------------------------------------------------------------------------
# Exponential means
# ---------------------------------------------------------------------------

# Running sums hold factors up to e to the power of twice this, within a double's range.
LARGEST_EXPONENT = 300.0


def exponential_means(df: DataFrame, means: dict[str, tuple[str, float]]) -> DataFrame:
    """Add exponential means per ticker; ``means`` maps a new column to (input column, weight of a new value).

    A mean is NULL before the first value and starts there.  A missing input repeats
    it.  After k missing inputs the old mean weighs ``(1 - weight) ** (k + 1)`` against
    ``weight`` for the new value.

    Every row thus turns the mean y into ``decay * y + push``.  Over a block of rows
    the mean is the product of the decays times (the mean before the block + the sum
    of each push divided by the product so far): two running sums.  Whole blocks
    combine in the same way, and a ticker has one for some hundreds of rows.
    """
    inputs = sorted({column for column, _ in means.values()})
    steepest = max(-math.log1p(-weight) for _, weight in means.values())
    size = max(1, int(LARGEST_EXPONENT / steepest))
    own = [*df.columns, *means]

    every, earlier = ticker_window(), ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_row", F.row_number().over(every) - 1)
    rows = rows.withColumns({
        "_block": F.floor(F.col("_row") / size),
        **{f"_{c}_at": F.last(F.when(F.col(c).isNotNull(), F.col("_row")), True).over(earlier) for c in inputs},
    })
    decay, push = {}, {}
    for name, (column, weight) in means.items():
        value, before = F.col(column), F.col(f"_{column}_at")
        kept = F.pow(F.lit(1.0 - weight), F.col("_row") - before)
        # Where the old mean has faded beyond a double's range, the exponent's limit stands for it.
        fade = F.greatest(F.log(kept / (kept + weight)), F.lit(-LARGEST_EXPONENT))
        decay[name] = F.when(value.isNull() | before.isNull(), 0.0).otherwise(fade)
        push[name] = F.when(value.isNull(), 0.0).when(before.isNull(), value).otherwise(weight * value / (kept + weight))

    so_far = Window.partitionBy(KEY, "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"_{m}_decay": F.sum(decay[m]).over(so_far) for m in means})
    rows = rows.withColumns({f"_{m}_push": F.sum(push[m] * F.exp(-F.col(f"_{m}_decay"))).over(so_far) for m in means})

    full = F.when(F.col("_row") % size == size - 1, F.struct(*[f"_{m}_{part}" for m in means for part in ("decay", "push")]))
    blocks = Window.partitionBy(KEY).orderBy("_block").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_blocks", F.collect_list(full).over(blocks))
    results = {}
    for m, (column, _) in means.items():
        start = _after_blocks(f"_{m}_decay", f"_{m}_push")
        seen = F.col(column).isNotNull() | F.col(f"_{column}_at").isNotNull()
        results[m] = F.when(seen, F.exp(F.col(f"_{m}_decay")) * (start + F.col(f"_{m}_push")))
    return rows.withColumns(results).select(*own)


def _after_blocks(decay: str, push: str) -> Column:
    """The mean that the earlier blocks of a ticker leave behind, 0 before the first."""
    return F.aggregate("_blocks", F.lit(0.0), lambda mean, block: F.exp(block[decay]) * (mean + block[push]))


def ema_series(df: DataFrame, column: str = "close", span=None, com=None, out: str = "ema") -> DataFrame:
    """Unrounded exponential mean per row, with a new value's weight 2 / (span + 1) or 1 / (com + 1)."""
    if (span is None) == (com is None):
        raise ValueError("give exactly one of span or com")
    weight = 2 / (span + 1) if com is None else 1 / (com + 1)
    return exponential_means(df.select(KEY, ORDER, column), {out: (column, weight)}).select(KEY, ORDER, out)


def relative_strength(gain: Column, loss: Column) -> Column:
    """RSI of a mean gain and loss, to 4 places: 100 without any loss, NULL without any movement."""
    return F.when(gain + loss > 0, round_half_even(F.when(loss == 0, 100.0).otherwise(
        100 - 100 / (1 + gain / F.nullif(loss, F.lit(0.0)))), 4))


def technical_indicators(df: DataFrame, rsi_period: int = 14, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Append ``rsi_14``, ``macd``, ``macd_signal`` and ``macd_hist`` over every row, gaps included.

    The signal line is the mean of the rounded MACD line; all four are rounded to 4
    places, halves to even.
    """
    moved = exponential_means(close_changes(df), {
        "_gains": ("gain", 1 / rsi_period), "_losses": ("loss", 1 / rsi_period),
        "_fast": ("close", 2 / (fast + 1)), "_slow": ("close", 2 / (slow + 1))})
    lines = moved.withColumns({"rsi_14": relative_strength(F.col("_gains"), F.col("_losses")),
                               "macd": round_half_even(F.col("_fast") - F.col("_slow"), 4)})
    signalled = exponential_means(lines, {"_signal": ("macd", 2 / (signal + 1))})
    done = signalled.withColumn("macd_signal", round_half_even(F.col("_signal"), 4)).withColumn(
        "macd_hist", round_half_even(F.col("macd") - F.col("macd_signal"), 4))
    return done.select(*df.columns, "rsi_14", "macd", "macd_signal", "macd_hist")


def rsi(df: DataFrame, period: int = 14) -> DataFrame:
    """RSI of the close over every row."""
    means = exponential_means(close_changes(df.select(KEY, ORDER, "close")), {
        "_gains": ("gain", 1 / period), "_losses": ("loss", 1 / period)})
    return means.select(KEY, ORDER, relative_strength(F.col("_gains"), F.col("_losses")).alias("rsi"))


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line, signal line and histogram of the close over every row."""
    full = technical_indicators(df.select(KEY, ORDER, "close"), fast=fast, slow=slow, signal=signal)
    return full.select(KEY, ORDER, "macd", "macd_signal", "macd_hist")
