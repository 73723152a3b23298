"""Long-range reports over each ticker's whole history, rebased to one adjustment day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import history, market, quality
from candela.plans.layers import Layers
from candela.sources import read_source, replace_table, table_dir


def rebased_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's history on the adjustment of its last day, free of jumps from splits between deliveries."""
    return history.rebased_prices(read_source(spark, root, "landed_bars"))


def calendar_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars per ticker with their returns."""
    return history.calendar_bars(rebased_prices(spark, root))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Growth from following the moving-average signals, against always holding the ticker."""
    return history.signal_backtest(rebased_prices(spark, root))


def ticker_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's deepest fall with its dates, and its beta and correlation with the market benchmark."""
    return history.ticker_risk_report(rebased_prices(spark, root))


def signal_events(spark: SparkSession, root: str) -> DataFrame:
    """Days on which price, MACD or RSI crossed the lines drawn on the dashboard."""
    return history.signal_events(Layers(spark, root).silver())


def bar_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days whose newest delivery is faulty, stored with the newest sound delivery that can replace each."""
    rows = quality.bar_repairs(read_source(spark, root, "landed_bars"))
    return replace_table(rows, f"{table_dir(spark, root)}/bar_repairs")


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """The market day by day: rising and falling tickers, and an equal-weight index beside the benchmark."""
    return market.market_overview(rebased_prices(spark, root))


def closest_peers(spark: SparkSession, root: str) -> DataFrame:
    """The five tickers whose daily returns move most closely with each ticker's own."""
    return market.closest_peers(rebased_prices(spark, root))


def signal_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which signals follow each other within a month, and how often."""
    return market.signal_sequences(signal_events(spark, root))
