"""Dashboard requests answered in bulk against Silver.

A request names a ticker as typed and a period.  The ticker matches Silver
tickers after trimming Unicode white space and ignoring case; missing period
ends default to the Silver date bounds.  The slice of a request is the matched
ticker's Silver bars within the period, with indicators from full history.

Joining requests to bars on the ticker alone would pair every request of a
popular ticker with every bar of that ticker in one task.  Instead each
request is expanded into the calendar years its period covers (clamped to the
Silver bounds, so at most one bucket per year of data) and the join is an
equi-join on (ticker, year) plus the date range: every join key holds at most
one year of bars, the work equals the slice sizes, and a hot key is left to
adaptive skew-join splitting of the request side.

Figures of a period do not read its slice.  Each distinct period is put together from
one summary per whole year and ticker, and joined with bars only in the years that it
covers in part, at most two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators.features import date_bounds, period_return, rsi_zone

# Unicode-aware white space at either end of the typed ticker.
_EDGE_SPACE = "(?U)^\\s+|\\s+$"
# What identifies a distinct period of a ticker.
PERIOD = ("silver_ticker", "start_date", "end_date")
# Items that a quantile sketch keeps; its error in rank is about a third of a percent.
SKETCH_SIZE = 1000


def ticker_key(col: Column) -> Column:
    """Matching key of a typed ticker: trimmed of Unicode white space, lower case; '' becomes NULL."""
    trimmed = F.regexp_replace(col, _EDGE_SPACE, "")
    return F.when(F.length(trimmed) > 0, F.lower(trimmed))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id, with the matching key.

    Rows sharing a request id are exact copies, so a plain ``distinct`` over the
    used columns removes them as a hash aggregate with map-side combining.
    """
    used = requests.select("request_id", "ticker", "start_date", "end_date").distinct()
    return used.withColumn("_key", ticker_key(F.col("ticker")))


def resolve_periods(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Fill missing period ends with the earliest and latest Silver dates.

    The bounds are one aggregated row of two dates, read once and applied as
    literals, so the request rows need no join for them.
    """
    bounds = date_bounds(silver).first()
    first = F.lit(bounds["first_date"]).cast("date")
    last = F.lit(bounds["last_date"]).cast("date")
    return requests.select(
        *[c for c in requests.columns if c not in ("start_date", "end_date")],
        F.coalesce("start_date", first).alias("start_date"),
        F.coalesce("end_date", last).alias("end_date"),
        first.alias("_data_first"),
        last.alias("_data_last"),
    )


def matched_requests(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Requests paired with every Silver ticker they match, periods resolved."""
    resolved = resolve_periods(distinct_requests(requests), silver)
    tickers = silver.select(F.col("ticker").alias("silver_ticker")).distinct()
    tickers = tickers.withColumn("_key", F.lower("silver_ticker"))
    return resolved.where(F.col("_key").isNotNull()).join(tickers, "_key", "inner")


def _years(periods: DataFrame) -> DataFrame:
    """Each period once per calendar year with data that it touches, and whether it holds all of that year's data."""
    first, last = F.col("_data_first"), F.col("_data_last")
    covered = periods.where("start_date <= end_date AND start_date <= _data_last AND end_date >= _data_first")
    years = covered.withColumn("_year", F.explode(F.sequence(
        F.year(F.greatest("start_date", first)), F.year(F.least("end_date", last)))))
    whole = (F.col("start_date") <= F.greatest(F.make_date("_year", F.lit(1), F.lit(1)), first)) & (
        F.col("end_date") >= F.least(F.make_date("_year", F.lit(12), F.lit(31)), last))
    return years.withColumn("_whole", whole).drop("_data_first", "_data_last")


def slice_rows(requests: DataFrame, silver: DataFrame, columns=None) -> DataFrame:
    """Every (request, matched ticker, Silver bar in the period) row.

    Output columns: ``request_id``, ``ticker`` (the Silver ticker),
    ``start_date``, ``end_date`` and the requested Silver ``columns``.
    """
    columns = [c for c in (columns or silver.columns) if c not in ("ticker",)]
    if "date" not in columns:
        columns = ["date", *columns]
    matched = matched_requests(requests, silver).select("request_id", *PERIOD, "_data_first", "_data_last")
    buckets = _years(matched).drop("_whole")
    bars = silver.select(F.col("ticker").alias("silver_ticker"), F.year("date").alias("_year"), *columns)
    joined = buckets.join(bars, ["silver_ticker", "_year"], "inner").where(
        F.col("date").between(F.col("start_date"), F.col("end_date"))
    )
    return joined.select(
        "request_id",
        F.col("silver_ticker").alias("ticker"),
        "start_date",
        "end_date",
        *columns,
    )


def _summaries(bars: DataFrame, *keys: str) -> DataFrame:
    """What the figures of a period need to know about a group of bars."""
    returns = F.col("daily_return_pct")
    return bars.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.min_by("close", "date").alias("first_close"),
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"),
        F.struct(F.count(returns).alias("n"), F.coalesce(F.avg(returns), F.lit(0.0)).alias("mean"),
                 F.coalesce(F.var_pop(returns) * F.count(returns), F.lit(0.0)).alias("squares")).alias("returns"),
        F.count("volume").alias("volumes"), F.sum(F.col("volume").cast("double")).alias("volume"))


def period_figures(periods: DataFrame, silver: DataFrame) -> DataFrame:
    """Endpoints, volatility and mean volume of each distinct period (``PERIOD`` and the data's bounds) with bars."""
    years = _years(periods)
    bars = silver.select(F.col("ticker").alias("silver_ticker"), F.year("date").alias("_year"),
                         "date", "close", "daily_return_pct", "volume")
    whole = years.where("_whole").join(_summaries(bars, "silver_ticker", "_year"), ["silver_ticker", "_year"])
    partly = years.where("NOT _whole").join(bars, ["silver_ticker", "_year"]).where("date BETWEEN start_date AND end_date")
    pieces = whole.drop("_whole").unionByName(_summaries(partly, *PERIOD, "_year"))
    # A period has one piece per year.
    merged = pieces.groupBy(*PERIOD).agg(
        F.min("first_date").alias("first_date"), F.min_by("first_close", "first_date").alias("first_close"),
        F.max("last_date").alias("last_date"), F.max_by("last_close", "last_date").alias("last_close"),
        F.collect_list("returns").alias("returns"), F.sum("returns.n").alias("n"),
        (F.sum(F.col("returns.n") * F.col("returns.mean")) / F.nullif(F.sum("returns.n"), F.lit(0))).alias("mean"),
        F.try_divide(F.sum("volume"), F.sum("volumes")).alias("avg_volume"))
    squares = F.aggregate("returns", F.lit(0.0), lambda total, r: total + r["squares"] + r["n"] * F.pow(
        r["mean"] - F.col("mean"), F.lit(2)))
    return merged.withColumn("volatility", F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))))


def return_quantiles(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """The number, the median and the 5 % quantile of the daily returns in each request's period.

    Quantiles come from mergeable sketches: one per ticker and whole year, and one for
    each year that a period covers in part.  They are values of the period, off by less
    than 1 % of its returns in rank.
    """
    matched = matched_requests(requests, silver)
    years = _years(matched.select(*PERIOD, "_data_first", "_data_last").distinct())
    bars = silver.where("daily_return_pct IS NOT NULL").select(
        F.col("ticker").alias("silver_ticker"), F.year("date").alias("_year"), "date", "daily_return_pct")
    sketch = F.kll_sketch_agg_double("daily_return_pct", SKETCH_SIZE).alias("sketch")
    whole = years.where("_whole").join(bars.groupBy("silver_ticker", "_year").agg(sketch), ["silver_ticker", "_year"])
    partly = years.where("NOT _whole").join(bars, ["silver_ticker", "_year"]).where("date BETWEEN start_date AND end_date")
    pieces = whole.select(*PERIOD, "sketch").unionByName(partly.groupBy(*PERIOD, "_year").agg(sketch).drop("_year"))
    merged = pieces.groupBy(*PERIOD).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    figures = merged.select(*PERIOD, F.kll_sketch_get_n_double("sketch").alias("returns"), *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("median_return", 0.5), ("bad_day_return", 0.05))])
    return matched.select("request_id", *PERIOD).join(figures, list(PERIOD)).select(
        "request_id", F.col("silver_ticker").alias("ticker"), "returns", "median_return", "bad_day_return")


def request_figures(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Endpoints, volatility and mean volume per request and matched ticker with bars in the period."""
    matched = matched_requests(requests, silver)
    figures = period_figures(matched.select(*PERIOD, "_data_first", "_data_last").distinct(), silver)
    return matched.select("request_id", *PERIOD).join(figures, list(PERIOD)).withColumnRenamed("silver_ticker", "ticker")


def period_kpis(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Latest close, period return, volatility and mean volume per request and matched ticker."""
    return request_figures(requests, silver).select(
        "request_id", "ticker", "start_date", "end_date", F.col("last_close").alias("latest_close"),
        period_return("first_close", "last_close").alias("period_return"), "volatility", "avg_volume")


def period_endpoints(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Dates and closes of the first and last bar of each request's period."""
    return request_figures(requests, silver).select(
        "request_id", "ticker", "first_date", "first_close", "last_date", "last_close")


def request_rejections(requests: DataFrame, silver: DataFrame, answered: DataFrame | None = None) -> DataFrame:
    """Requests that get no answer, with the first reason that applies.

    Reasons in order: ``no_ticker``, ``unknown_ticker``, ``reversed_period``,
    ``no_bars``.
    """
    answered = answered if answered is not None else period_kpis(requests, silver)
    resolved = resolve_periods(distinct_requests(requests), silver)
    keys = silver.select(F.lower("ticker").alias("_key")).distinct().withColumn("_known", F.lit(True))
    ok = answered.select("request_id").distinct().withColumn("_answered", F.lit(True))
    flagged = resolved.join(keys, "_key", "left").join(ok, "request_id", "left")
    reason = (
        F.when(F.col("_key").isNull(), F.lit("no_ticker"))
        .when(F.col("_known").isNull(), F.lit("unknown_ticker"))
        .when(F.col("start_date") > F.col("end_date"), F.lit("reversed_period"))
        .when(F.col("_answered").isNull(), F.lit("no_bars"))
    )
    return flagged.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def rsi_zones(requests: DataFrame, silver: DataFrame, low: float = 30.0, high: float = 70.0) -> DataFrame:
    rows = slice_rows(requests, silver, ["date", "rsi_14"])
    return rows.select("request_id", "ticker", "date", "rsi_14", rsi_zone(F.col("rsi_14"), low, high).alias("zone"))
