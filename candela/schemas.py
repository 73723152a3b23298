"""Declared schemas of the landed inputs and of the stored layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight-symbol watchlist, in the column order of the wide panel; QXTM is
# the market benchmark.
WATCHLIST = ("QXTM", "QXTC", "ZQAL", "XQBN", "ZQCR", "XQDV", "ZQEM", "XQFT")

# Price fields of one bar, and the field order of one ticker's slot in the
# wide panel.
PRICE_FIELDS = ("open", "high", "low", "close")
PANEL_FIELDS = ("close", "high", "low", "open", "volume")

D = T.DoubleType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDED_BARS = _struct(
    ("run_id", L),
    ("ticker", T.StringType()),
    ("date", T.DateType()),
    ("open", D),
    ("high", D),
    ("low", D),
    ("close", D),
    ("adj_close", D),
    ("volume", D),
    ("fetched_at", T.TimestampType()),
)


def panel_schema(tickers=WATCHLIST) -> T.StructType:
    """Schema of a wide panel: run, date, then five fields per ticker."""
    fields = [("run_id", L), ("date", T.DateType())]
    for t in tickers:
        fields += [(f"{f}_{t}", D) for f in PANEL_FIELDS]
    return _struct(*fields)


PANEL_DOWNLOADS = panel_schema()

DOWNLOAD_RUNS = _struct(
    ("run_id", L),
    ("feed", T.StringType()),
    ("requested_at", T.TimestampType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("tickers", T.ArrayType(T.StringType(), True)),
    ("attempt", T.IntegerType()),
    ("status", T.StringType()),
    ("message", T.StringType()),
)

REPORT_REQUESTS = _struct(
    ("request_id", L),
    ("requested_at", T.TimestampType()),
    ("ticker", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

BARS = _struct(
    ("date", T.DateType()),
    ("ticker", T.StringType()),
    ("open", D),
    ("high", D),
    ("low", D),
    ("close", D),
    ("volume", L),
)

BRONZE = T.StructType(BARS.fields + [T.StructField("loaded_at", T.TimestampType(), True)])

INDICATOR_COLUMNS = ("rsi_14", "macd", "macd_signal", "macd_hist")
SILVER_EXTRA = (
    "daily_return_pct",
    "daily_range",
    "avg_volume_20d",
    "sma_20",
    "sma_50",
) + INDICATOR_COLUMNS

SILVER = T.StructType(BARS.fields + [T.StructField(c, D, True) for c in SILVER_EXTRA])

# Model inputs in their fixed order; the two flags enter as 0.0 or 1.0.
FEATURES = (
    "daily_return_pct",
    "daily_range",
    "avg_volume_20d",
    "dist_sma20_pct",
    "dist_sma50_pct",
    "above_sma20",
    "above_sma50",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
)
LABEL = "target_up_tomorrow"

SOURCES = {
    "landed_bars": LANDED_BARS,
    "panel_downloads": PANEL_DOWNLOADS,
    "download_runs": DOWNLOAD_RUNS,
    "report_requests": REPORT_REQUESTS,
}
