"""Batch jobs over the landed tables under ``root``: Bronze, Silver, Gold and indicators.

Each job takes a session and the folder holding the landed tables and returns
a DataFrame.  Jobs named after a layer build it, replace its stored table and
return that; the others read stored layers while they are current.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.operators import features as feat
from candela.operators import indicators as ind
from candela.operators import ingest
from candela.plans.layers import BRONZE_COLUMNS, Layers
from candela.sources import read_panel, read_source, replace_table, table_dir, with_load_time
from candela.sources.tables import load_time

WATCHLIST_START = date(2018, 1, 1)
WATCHLIST_END = date(2027, 1, 1)


# --- Bronze -----------------------------------------------------------------


def bronze_prices(spark: SparkSession, root: str) -> DataFrame:
    """Bronze from every landed bar: newest delivery per ticker-day, adjusted, conformed, stored."""
    return Layers(spark, root).rebuild("bronze_prices")


def watchlist_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze for the eight-symbol watchlist from 2018-01-01 onward, as a full refresh."""
    return Layers(spark, root, tickers=schemas.WATCHLIST, start=WATCHLIST_START, end=WATCHLIST_END).rebuild("bronze_prices")


def bronze_from_panels(spark: SparkSession, root: str) -> DataFrame:
    """Bronze from the wide watchlist panels: newest run per ticker-day, already adjusted."""
    wide = read_panel(spark, root, schemas.WATCHLIST)
    runs = read_source(spark, root, "download_runs")
    rows = with_load_time(ingest.bronze_from_wide(wide, runs), load_time()).select(*BRONZE_COLUMNS)
    return replace_table(rows, f"{table_dir(spark, root)}/bronze_from_panels")


def load_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Landed watchlist bars dated in [2018-01-01, 2027-01-01), as landed."""
    landed = read_source(spark, root, "landed_bars")
    return ingest.load_price_history(landed, schemas.WATCHLIST, WATCHLIST_START, WATCHLIST_END)


def adjust_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row adjusted for splits and dividends by its own adjusted close."""
    landed = read_source(spark, root, "landed_bars")
    return ingest.adjust_ohlc(landed).select("run_id", "ticker", "date", "open", "high", "low", "close", "volume")


def unpivot_prices(spark: SparkSession, root: str) -> DataFrame:
    """The wide panel as one row per run, date and ticker, empty slots dropped."""
    return ingest.unpivot_prices(read_panel(spark, root, schemas.WATCHLIST))


def unpivot_prices_keep_empty(spark: SparkSession, root: str) -> DataFrame:
    """The wide panel as one row per run, date and ticker, empty slots kept."""
    return ingest.unpivot_prices(read_panel(spark, root, schemas.WATCHLIST), keep_empty=True)


def conform_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row cast to the Bronze columns: NaN to NULL, whole-share volumes."""
    return ingest.conform_prices(read_source(spark, root, "landed_bars"))


# --- Silver and indicators --------------------------------------------------


def silver_prices(spark: SparkSession, root: str) -> DataFrame:
    """Silver: Bronze bars with a close, plus return, range, moving averages, RSI and MACD."""
    return Layers(spark, root).rebuild("silver_prices")


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close change of every Bronze row split into gain and loss."""
    return ind.gain_loss(Layers(spark, root).bronze_rows())


def ema_series(spark: SparkSession, root: str) -> DataFrame:
    """Exponential mean of the close with span 10 over every Bronze row."""
    return ind.ema_series(Layers(spark, root).bronze_rows(), "close", span=10)


def rsi_custom(spark: SparkSession, root: str) -> DataFrame:
    """RSI with period 7 over every Bronze row."""
    return ind.rsi(Layers(spark, root).bronze_rows(), period=7)


def macd_custom(spark: SparkSession, root: str) -> DataFrame:
    """MACD 8/17 with a 9-bar signal over every Bronze row."""
    return ind.macd(Layers(spark, root).bronze_rows(), fast=8, slow=17, signal=9)


def moving_averages_custom(spark: SparkSession, root: str) -> DataFrame:
    """10- and 200-bar price means, 50-bar volume mean, with flags and distances."""
    kept = Layers(spark, root).bronze_rows().where(F.col("close").isNotNull())
    ma = ind.moving_averages(kept, (10, 200), (50,), price_name="sma_{n}", volume_name="avg_volume_{n}")
    ma = feat.above_sma(ma, (10, 200), name="above_sma_{n}")
    ma = feat.distance_to_sma(ma, (10, 200), name="dist_sma_{n}_pct")
    return ma.select(
        "ticker", "date", "sma_10", "sma_200", "avg_volume_50",
        "above_sma_10", "above_sma_200", "dist_sma_10_pct", "dist_sma_200_pct",
    )


def indicators_truncated(spark: SparkSession, root: str) -> DataFrame:
    """RSI and MACD of Silver rows alone, without building the other Silver columns."""
    bars = Layers(spark, root).bronze_rows().select("ticker", "date", "close")
    return ind.technical_indicators(bars).where(F.col("close").isNotNull()).select("ticker", "date", *schemas.INDICATOR_COLUMNS)


def next_day_label_unknown_null(spark: SparkSession, root: str) -> DataFrame:
    """Next-day label per Silver bar; the last bar of each ticker is unknown (NULL)."""
    silver = Layers(spark, root).silver()
    return feat.next_day_label(silver, unknown_as_null=True).select("ticker", "date", "close", "target_up_tomorrow")


# --- Gold and Silver reports ------------------------------------------------


def gold_ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker summary over full history, stored as the Gold summary table."""
    return Layers(spark, root).rebuild("gold_ticker_summary")


def gold_ml_features(spark: SparkSession, root: str) -> DataFrame:
    """The Gold model-feature table, stored."""
    return Layers(spark, root).rebuild("gold_ml_features")


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild Bronze, Silver and both Gold tables in order; one row count per table."""
    counts = Layers(spark, root).refresh()
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def refresh_if_changed(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored tables only if the landed files have changed since; to be run on a schedule."""
    updated, counts = Layers(spark, root).keep_current()
    return spark.createDataFrame([(name, updated, n) for name, n in counts.items()], "table_name string, updated boolean, rows bigint")


def return_vs_volatility(spark: SparkSession, root: str) -> DataFrame:
    return feat.return_vs_volatility(Layers(spark, root).gold_summary())


def list_tickers(spark: SparkSession, root: str) -> DataFrame:
    return feat.list_tickers(Layers(spark, root).silver())


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return feat.date_bounds(Layers(spark, root).silver())


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return feat.latest_snapshot(Layers(spark, root).silver())


def full_history_kpis(spark: SparkSession, root: str) -> DataFrame:
    return feat.full_history_kpis(Layers(spark, root).silver())


def rsi_zone_days(spark: SparkSession, root: str) -> DataFrame:
    return feat.rsi_zone_days(Layers(spark, root).silver())


def ticker_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading days without a bar with a close, inside each ticker's Bronze span."""
    return feat.calendar_gaps(Layers(spark, root).bronze_rows())
