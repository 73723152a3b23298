"""Whole price histories on one adjustment day, and what is read off them.

``rebased_prices`` is the base of the long-range reports: weekly and monthly bars,
signal backtests and risk figures.  All windows partition by ticker, or by run and
ticker, and are bounded by the trading calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import nan_to_null, pct_change, round_half_away, whole_shares
from candela.operators.indicators import ticker_window

PRICES = ("open", "high", "low", "close")
# Relative difference within which two prices count as equal.
EQUAL = 1e-9
BENCHMARK = "QXTM"


def rebased_prices(landed: DataFrame) -> DataFrame:
    """One row per ticker-day, its newest prices scaled to the adjustment of the ticker's last day.

    Two neighbouring days are linked by the newest delivery that holds both: its change
    in ``adj_close / close`` is the split or dividend between them.  ``factor`` is the
    product of all later changes.  A day that no delivery links with the one before is
    ``unlinked`` and taken as unadjusted.  Rows without a positive close and adjusted
    close are left out.
    """
    close, adjusted = nan_to_null("close"), nan_to_null("adj_close")
    rows = landed.where((close > 0) & (adjusted > 0)).select(
        "run_id", "ticker", "date", "fetched_at", *[nan_to_null(c).alias(c) for c in PRICES],
        whole_shares("volume").alias("volume"), (adjusted / close).alias("ratio"))
    # Earlier days of the same delivery; a frame over days passes over copies of the row.
    earlier = Window.partitionBy("run_id", "ticker").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    linked = rows.withColumns({"before": F.last("date").over(earlier), "step": F.last("ratio").over(earlier) / F.col("ratio")})
    days = linked.groupBy("ticker", "date").agg(
        F.max(F.struct("fetched_at", "run_id", *PRICES, "volume")).alias("bar"),
        # No delivery holds a day between a ticker's neighbouring ones, so the latest day before is the neighbour if any has it.
        F.max(F.when(F.col("before").isNotNull(), F.struct("before", "fetched_at", "run_id", "step"))).alias("link"))
    back = Window.partitionBy("ticker").orderBy(F.desc("date"))
    stepped = days.withColumn("previous", F.lead("date").over(back)).withColumn(
        "step", F.when(F.col("link.before") == F.col("previous"), F.col("link.step")))
    later = F.product(F.coalesce("step", F.lit(1.0))).over(back.rowsBetween(Window.unboundedPreceding, -1))
    scaled = stepped.withColumn("factor", F.coalesce(later, F.lit(1.0)))
    return scaled.select(
        "ticker", "date", *[(F.col(f"bar.{c}") * F.col("factor")).alias(c) for c in PRICES], "bar.volume", "factor",
        (F.col("previous").isNotNull() & F.col("step").isNull()).alias("unlinked"))


def calendar_bars(prices: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars per ticker, each with its return since the bar before."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(unit).alias("unit"), F.trunc("date", unit).alias("start_date")) for unit in ("week", "month")]))
    bars = prices.select("*", periods.alias("period")).groupBy("ticker", "period.unit", "period.start_date").agg(
        F.count("*").alias("days"),
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
        F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"))
    before = F.lag("close").over(Window.partitionBy("ticker", "unit").orderBy("start_date"))
    return bars.withColumn("return_pct", round_half_away(pct_change(F.col("close"), before), 4))


def signal_backtest(prices: DataFrame, periods=(20, 50)) -> DataFrame:
    """Per moving-average signal and ticker: growth from holding only after days with the signal on, and always.

    The signal is on when a close is above the mean of this and the ``n - 1`` closes
    before it, and earns the change to the next close.
    """
    w = ticker_window()
    days = prices.select("ticker", (F.lead("close").over(w) / F.col("close")).alias("growth"), *[
        (F.col("close") > F.avg("close").over(w.rowsBetween(1 - n, 0)) * (1 + EQUAL)).alias(f"sma_{n}") for n in periods])
    signals = F.explode(F.array(*[F.struct(F.lit(f"sma_{n}").alias("signal"), F.col(f"sma_{n}").alias("on")) for n in periods]))
    rows = days.where("growth IS NOT NULL").select("ticker", "growth", signals.alias("s"))
    held = F.when(F.col("s.on"), F.col("growth"))
    return rows.groupBy("ticker", F.col("s.signal").alias("signal")).agg(
        F.count("*").alias("days"), F.count(held).alias("days_in"), F.count_if(held > 1 + EQUAL).alias("wins"),
        F.coalesce(F.product(held), F.lit(1.0)).alias("signal_growth"), F.product("growth").alias("hold_growth"))


def deepest_falls(prices: DataFrame) -> DataFrame:
    """Per ticker the greatest fall from a peak in percent, with the dates of peak, trough and recovery."""
    whole = Window.partitionBy("ticker")
    so_far = ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    rows = prices.select("ticker", "date", "close", F.max("close").over(so_far).alias("peak"))
    rows = rows.withColumn("fall", (F.col("peak") - F.col("close")) / F.col("peak") * 100)
    rows = rows.withColumn("worst", F.max("fall").over(whole))
    rows = rows.withColumn("trough", F.min(F.when(
        (F.col("worst") > EQUAL) & (F.col("fall") >= F.col("worst") - EQUAL), F.col("date"))).over(whole))
    rows = rows.withColumn("top", F.max(F.when(F.col("date") == F.col("trough"), F.col("peak"))).over(whole))
    at_top = F.col("close") >= F.col("top") * (1 - EQUAL)
    return rows.groupBy("ticker").agg(
        F.max(F.when(F.col("trough").isNull(), 0.0).otherwise(F.col("worst"))).alias("max_fall_pct"),
        F.min(F.when(at_top, F.col("date"))).alias("peak_date"),
        F.max("trough").alias("trough_date"),
        F.min(F.when(at_top & (F.col("date") > F.col("trough")), F.col("date"))).alias("recovery_date"))


def _varies(value: Column) -> Column:
    return (F.count("*") >= 2) & (F.max(value) - F.min(value) > EQUAL)


def market_moves(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Per ticker its beta and correlation with the benchmark, over the days on which both moved since the same day."""
    w = ticker_window()
    moves = prices.select("ticker", "date", F.lag("date").over(w).alias("previous"),
                          (F.col("close") / F.lag("close").over(w) - 1).alias("own")).where("own IS NOT NULL")
    market = moves.where(F.col("ticker") == benchmark).select("date", "previous", F.col("own").alias("market"))
    varies = _varies(F.col("market"))
    return moves.join(market, ["date", "previous"]).groupBy("ticker").agg(
        F.count("*").alias("common_days"),
        F.when(varies, F.covar_samp("own", "market") / F.var_samp("market")).alias("beta"),
        F.when(varies & _varies(F.col("own")), F.corr("own", "market")).alias("correlation"))


def ticker_risk_report(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Each ticker's deepest fall and how strongly it moves with the benchmark."""
    return deepest_falls(prices).join(market_moves(prices, benchmark), "ticker", "left").select(
        "ticker", "max_fall_pct", "peak_date", "trough_date", "recovery_date",
        F.coalesce("common_days", F.lit(0)).cast("long").alias("common_days"), "beta", "correlation")


def signal_events(silver: DataFrame) -> DataFrame:
    """The days on which a price, MACD or RSI crossed one of the dashboard's lines, and in which direction.

    Days on the line, or without a value, have no side and are passed over.
    """
    lines = {"sma_20": ("close", F.col("sma_20")), "sma_50": ("close", F.col("sma_50")),
             "macd_signal": ("macd", F.col("macd_signal")), "rsi_30": ("rsi_14", F.lit(30.0)), "rsi_70": ("rsi_14", F.lit(70.0))}
    before = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    sides = silver.withColumns({
        f"_{name}": F.nullif(F.signum(F.col(value) - level), F.lit(0.0)) for name, (value, level) in lines.items()})
    sides = sides.withColumns({f"_{name}_was": F.last(f"_{name}", True).over(before) for name in lines})
    crossings = sides.select("ticker", "date", F.explode(F.array(*[
        F.struct(F.lit(name).alias("line"), F.col(f"_{name}").alias("side"), F.col(f"_{name}_was").alias("was"),
                 F.col(value).alias("value"), level.alias("level"))
        for name, (value, level) in lines.items()])).alias("c")).where("c.side != c.was")
    return crossings.select("ticker", "date", "c.line", F.when(F.col("c.side") > 0, "up").otherwise("down").alias("direction"),
                            "c.value", "c.level")
