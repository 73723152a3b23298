"""Dashboard request jobs: header figures, chart series and rejections.

``answer_requests`` is the bulk entry point: it answers every request in
``report_requests`` against Silver, stores the answers keyed by request id and
the unanswerable requests with their reason as a side table, and never fails
on a bad request.  The other jobs return one chart or figure per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import functions as fn
from candela.operators import follow_up, history
from candela.operators import requests as req
from candela.plans.layers import Layers
from candela.sources import read_source, replace_table


def _inputs(spark: SparkSession, root: str):
    layers = Layers(spark, root)
    return read_source(spark, root, "report_requests"), layers.silver(), layers


def answer_requests(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Store answers and rejections next to each other; return both stored tables."""
    requests, silver, layers = _inputs(spark, root)
    answers = req.period_kpis(requests, silver)
    stored = replace_table(answers, layers.path("period_kpis"), sort_keys=("request_id", "ticker"))
    rejected = req.request_rejections(requests, silver, stored)
    return stored, replace_table(rejected, layers.path("request_rejections"), sort_keys=("request_id",))


def period_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Latest close, period return, volatility and mean volume per request and matched ticker."""
    return answer_requests(spark, root)[0]


def request_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Requests without an answer and the first reason that applies."""
    return answer_requests(spark, root)[1]


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    """The four header figures of each answered request as display labels."""
    answers = period_kpis(spark, root)
    return answers.select(
        "request_id",
        "ticker",
        fn.price_label("latest_close").alias("price_label"),
        fn.return_label("period_return").alias("return_label"),
        fn.percent_label("volatility").alias("volatility_label"),
        fn.volume_label("avg_volume").alias("volume_label"),
    )


def price_sma_series(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    rows = req.slice_rows(requests, silver, ["date", "close", "sma_20", "sma_50"])
    return rows.select("request_id", "ticker", "date", "close", "sma_20", "sma_50")


def rsi_zones(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    return req.rsi_zones(requests, silver)


def macd_series(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    rows = req.slice_rows(requests, silver, ["date", "macd", "macd_signal", "macd_hist"])
    return rows.select("request_id", "ticker", "date", "macd", "macd_signal", "macd_hist")


def latest_close(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    ends = req.period_endpoints(requests, silver)
    return ends.select("request_id", "ticker", "last_date", F.col("last_close").alias("latest_close"))


def period_return(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    return req.period_kpis(requests, silver).select("request_id", "ticker", "period_return")


def period_volatility(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    return req.period_kpis(requests, silver).select("request_id", "ticker", "volatility")


def period_avg_volume(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    return req.period_kpis(requests, silver).select("request_id", "ticker", "avg_volume")


def period_endpoints(spark: SparkSession, root: str) -> DataFrame:
    requests, silver, _ = _inputs(spark, root)
    return req.period_endpoints(requests, silver)


def ticker_period_slice(spark: SparkSession, root: str) -> DataFrame:
    """Each request's Silver bars within its period, every Silver column unchanged."""
    requests, silver, _ = _inputs(spark, root)
    rows = req.slice_rows(requests, silver)
    return rows.select("request_id", *silver.columns)


def period_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """A typical and a bad day of each request's period: the median and the 5 % quantile of its daily returns."""
    requests, silver, _ = _inputs(spark, root)
    return req.return_quantiles(requests, silver)


def request_replay(spark: SparkSession, root: str) -> DataFrame:
    """Each answered request beside the answer from the bars landed by the time it was made."""
    requests, silver, layers = _inputs(spark, root)
    return follow_up.replay(requests, layers.landed(), silver)


def request_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """How each asset has moved since a user asked about it."""
    prices = history.rebased_prices(read_source(spark, root, "landed_bars"))
    return follow_up.price_at_request(read_source(spark, root, "report_requests"), prices)
