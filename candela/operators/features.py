"""Gold operators: model features, labels and per-ticker summaries of Silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import flag, pct_change, round_half_away
from candela.operators.indicators import ticker_window


def above_sma(df: DataFrame, periods=(20, 50), name="above_sma{n}", sma="sma_{n}") -> DataFrame:
    """1 when the close is strictly above the (rounded) average, else 0; NULL gives 0."""
    return df.withColumns({name.format(n=n): flag(F.col("close") > F.col(sma.format(n=n))) for n in periods})


def distance_to_sma(df: DataFrame, periods=(20, 50), name="dist_sma{n}_pct", sma="sma_{n}") -> DataFrame:
    """``RA((close - sma) / sma * 100, 4)`` from the rounded average, NULL when it is 0."""
    return df.withColumns(
        {name.format(n=n): round_half_away(pct_change(F.col("close"), F.col(sma.format(n=n))), 4) for n in periods}
    )


def next_day_label(df: DataFrame, unknown_as_null: bool = False, out: str = "target_up_tomorrow") -> DataFrame:
    """1 when the next stored bar closes strictly higher, else 0.

    The last bar of each ticker has no next bar: it is labelled 0 (down) by
    default, or NULL with ``unknown_as_null``.
    """
    nxt = F.lead("close").over(ticker_window())
    up = F.when(nxt > F.col("close"), F.lit(1)).otherwise(F.lit(0))
    if unknown_as_null:
        up = F.when(nxt.isNull(), F.lit(None).cast("int")).otherwise(up)
    return df.withColumn(out, up)


def ml_features(silver: DataFrame, keep=()) -> DataFrame:
    """The Gold feature table: Silver measures, flags, distances and the next-day label.

    ``keep`` carries extra Silver columns along (the flags, distances and
    label need one window over the same ticker ordering, so one shuffle).
    """
    base = silver.where(F.col("sma_50").isNotNull())
    out = next_day_label(distance_to_sma(above_sma(base)))
    cols = [
        "date", "ticker", "close", "daily_return_pct", "daily_range", "avg_volume_20d",
        "sma_20", "sma_50", "above_sma20", "above_sma50", "dist_sma20_pct", "dist_sma50_pct",
        "target_up_tomorrow",
    ]
    return out.select(*cols, *[c for c in keep if c not in cols])


def ticker_summary(silver: DataFrame) -> DataFrame:
    """Per-ticker summary over the rows that have a daily return.

    Each ticker's first bar has no return and is left out of every measure.
    Mean volume divides the exact (DECIMAL) sum of known volumes by all rows,
    so a missing volume still counts in the divisor.
    """
    rows = silver.where(F.col("daily_return_pct").isNotNull())
    n = F.count(F.lit(1))
    volume_sum = F.sum(F.col("volume").cast("decimal(38,0)")).cast("double")
    return (
        rows.groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            n.alias("total_days"),
            round_half_away(F.min("close"), 2).alias("min_price"),
            round_half_away(F.max("close"), 2).alias("max_price"),
            round_half_away(F.avg("close"), 2).alias("avg_price"),
            round_half_away(F.avg("daily_return_pct"), 4).alias("avg_daily_return"),
            round_half_away(F.stddev_samp("daily_return_pct"), 4).alias("volatility"),
            round_half_away(volume_sum / n.cast("double"), 0).alias("avg_daily_volume"),
        )
    )


def list_tickers(df: DataFrame) -> DataFrame:
    """Distinct tickers as stored, ascending by code point."""
    return df.select("ticker").distinct().orderBy("ticker")


def date_bounds(df: DataFrame) -> DataFrame:
    """One row: the least and greatest date over all tickers."""
    return df.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def rsi_zone(rsi: Column, low: float = 30.0, high: float = 70.0) -> Column:
    """'overbought' above ``high``, 'oversold' below ``low``, else 'neutral'; NULL stays NULL."""
    return (
        F.when(rsi > F.lit(high), F.lit("overbought"))
        .when(rsi < F.lit(low), F.lit("oversold"))
        .when(rsi.isNotNull(), F.lit("neutral"))
    )


def latest_snapshot(silver: DataFrame) -> DataFrame:
    """Each ticker at its latest Silver bar, with the RSI zone and above-average flags.

    ``max_by`` keyed by date picks the latest row in one hash aggregation with
    partial aggregation, rather than ranking every row in a window.
    """
    cols = ["close", "daily_return_pct", "sma_20", "sma_50", "rsi_14", "macd_hist"]
    last = silver.groupBy("ticker").agg(
        F.max("date").alias("date"), *[F.max_by(c, "date").alias(c) for c in cols]
    )
    return last.select(
        "ticker",
        "date",
        *cols[:5],
        rsi_zone(F.col("rsi_14")).alias("rsi_zone"),
        "macd_hist",
        flag(F.col("close") > F.col("sma_20")).alias("above_sma20"),
        flag(F.col("close") > F.col("sma_50")).alias("above_sma50"),
    )


def period_return(first, last) -> Column:
    """Change from the first to the last close in percent, to 2 places, halves to even."""
    # rint keeps the sign of zero: a small fall reads -0.0, as the labels show it
    return F.rint(pct_change(last, first) * F.lit(100.0)) / F.lit(100.0)


def period_figures(df: DataFrame, keys=("ticker",)) -> DataFrame:
    """Header figures of a set of bars per key: endpoints, return, volatility, mean volume.

    ``period_return = RE((last - first) / first * 100, 2)`` from the closes on
    the least and greatest dates; volatility is the sample standard deviation
    of the stored daily returns; mean volume skips NULLs.
    """
    agg = df.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("latest_close"),
        F.count(F.lit(1)).alias("bars"),
        F.stddev_samp("daily_return_pct").alias("volatility"),
        F.avg("volume").alias("avg_volume"),
    )
    return agg.select(
        *keys,
        "first_date",
        "first_close",
        "last_date",
        "latest_close",
        "bars",
        period_return("first_close", "latest_close").alias("period_return"),
        "volatility",
        "avg_volume",
    )


def full_history_kpis(silver: DataFrame) -> DataFrame:
    figs = period_figures(silver)
    return figs.select(
        "ticker", "first_date", "last_date", "bars", "latest_close", "period_return", "volatility", "avg_volume"
    )


def rsi_zone_days(silver: DataFrame, low: float = 30.0, high: float = 70.0) -> DataFrame:
    """Per ticker, Silver days overbought, oversold, neutral and without RSI."""
    r = F.col("rsi_14")
    return silver.groupBy("ticker").agg(
        F.count_if(r > F.lit(high)).alias("overbought"),
        F.count_if(r < F.lit(low)).alias("oversold"),
        F.count_if((r >= F.lit(low)) & (r <= F.lit(high))).alias("neutral"),
        F.count_if(r.isNull()).alias("no_rsi"),
    )


def return_vs_volatility(summary: DataFrame) -> DataFrame:
    return summary.select("ticker", "avg_daily_return", "volatility")


# Days the exchange is closed besides weekends, as (month, day).
HOLIDAYS = ((1, 1), (12, 25))


def calendar_gaps(bronze: DataFrame, holidays=HOLIDAYS) -> DataFrame:
    """Trading days missing between two neighbouring bars with a close, one row per gap.

    Trading days are weekdays other than ``holidays``.  ``gap_start`` and ``gap_end`` are
    the first and last missing ones, ``missing_days`` their number, and
    ``null_close_days`` how many of them do have a Bronze row, but without a close.
    These are the gaps a daily return and the moving averages bridge.
    """
    def trading(day: Column) -> Column:
        closed = [(F.month(day) == month) & (F.dayofmonth(day) == of_month) for month, of_month in holidays]
        return reduce(lambda open_, shut: open_ & ~shut, closed, F.dayofweek(day).between(2, 6))

    kept, day = F.col("close").isNotNull(), F.col("date")
    so_far, before = (ticker_window().rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    rows = bronze.select("ticker", "date", "close", F.count_if(~kept & trading(day)).over(so_far).alias("nulls"))
    rows = rows.withColumn("since", F.last(F.when(kept, F.struct("date", "nulls")), True).over(before))
    gaps = rows.where(kept & (F.datediff("date", "since.date") > 1)).withColumn(
        "days", F.filter(F.sequence(F.date_add("since.date", 1), F.date_sub("date", 1)), trading))
    return gaps.where(F.size("days") > 0).select(
        "ticker", F.get("days", F.lit(0)).alias("gap_start"), F.element_at("days", -1).alias("gap_end"),
        F.size("days").cast("long").alias("missing_days"), (F.col("nulls") - F.col("since.nulls")).alias("null_close_days"))
