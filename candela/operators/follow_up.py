"""What became of dashboard requests: prices since they were made, and answers as they were then.

Both need the state of a ticker at a request's time.  Requests are many and may all ask
for one ticker, so they are never sorted beside its history.  They join on the few
distinct days or landings that they refer to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import nan_to_null
from candela.operators.features import period_return
from candela.operators.requests import PERIOD, period_figures, request_figures, ticker_key


def price_at_request(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Per request and matched ticker the last close dated before the day of ``requested_at``, and the latest close.

    ``prices`` has one row per ``ticker`` and ``date`` on one adjustment day.  Requests made
    before a ticker's second day have no earlier close and no row.
    """
    asked = requests.select("request_id", F.to_date("requested_at").alias("day"), ticker_key(F.col("ticker")).alias("_key")).distinct()
    known = prices.select("ticker").distinct().withColumn("_key", F.lower("ticker"))
    asked = asked.join(known, "_key").select("request_id", "ticker", "day")
    # An as-of join: the distinct days asked for are sorted among the ticker's own days.
    days = asked.select("ticker", F.col("day").alias("at")).distinct()
    bars = prices.select("ticker", F.col("date").alias("at"), F.struct("date", "close").alias("bar"))
    before = Window.partitionBy("ticker").orderBy(F.unix_date("at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = bars.unionByName(days, allowMissingColumns=True).withColumn("asked", F.last("bar", True).over(before))
    at_day = seen.where("bar IS NULL AND asked IS NOT NULL").select("ticker", F.col("at").alias("day"), "asked")
    latest = prices.groupBy("ticker").agg(F.max(F.struct("date", "close")).alias("latest"))
    return asked.join(at_day, ["ticker", "day"]).join(latest, "ticker").select(
        "request_id", "ticker", F.col("asked.date").alias("asked_date"), F.col("asked.close").alias("asked_close"),
        F.col("latest.date").alias("latest_date"), F.col("latest.close").alias("latest_close"),
        period_return("asked.close", "latest.close").alias("return_since"))


def bar_versions(landed: DataFrame) -> DataFrame:
    """Every delivered close of a ticker-day with the landings of its ticker during which it was the newest.

    Landings are numbered per ticker from 1 by ``fetched_at``.  A version is valid from
    landing ``since`` until just before landing ``until``, which is NULL for the present one.
    """
    rows = landed.select("ticker", "date", "fetched_at", "run_id", nan_to_null("adj_close").alias("close"))
    landings = rows.select("ticker", "fetched_at").distinct().withColumn(
        "since", F.row_number().over(Window.partitionBy("ticker").orderBy("fetched_at")))
    newer = Window.partitionBy("ticker", "date").orderBy("since", "run_id")
    versions = rows.join(landings, ["ticker", "fetched_at"]).withColumn("until", F.lead("since").over(newer))
    return versions.select("ticker", "date", "close", "since", "until").where("until IS NULL OR until > since")


def replay(requests: DataFrame, landed: DataFrame, silver: DataFrame) -> DataFrame:
    """Each answered request beside the answer from the bars landed by the time it was made.

    A ticker's closes are put together once for each of its landings that some request
    saw last, and not for every request.  ``changed`` tells whether the last date, the
    last close or the return of the period differ.
    """
    now = request_figures(requests, silver).select("request_id", "ticker", "start_date", "end_date", "first_close", "last_date", "last_close")
    made = requests.select("request_id", "requested_at").distinct()
    times = landed.groupBy("ticker").agg(F.collect_set("fetched_at").alias("times"))
    asked = now.join(made, "request_id").join(times, "ticker").withColumn(
        "landing", F.size(F.filter("times", lambda at: at <= F.col("requested_at")))).drop("times", "requested_at")

    # The state a request saw is named by ticker and landing, which stands for the ticker in the figures of periods.
    state = F.concat_ws("@", "ticker", "landing")
    seen = asked.groupBy("ticker").agg(F.collect_set("landing").alias("landings"))
    lasting = F.filter("landings", lambda n: (n >= F.col("since")) & (F.col("until").isNull() | (n < F.col("until"))))
    closes = bar_versions(landed).where("close IS NOT NULL").join(seen, "ticker").select(
        "ticker", "date", "close", F.explode(lasting).alias("landing"))
    bars = closes.select(state.alias("ticker"), "date", "close", F.lit(None).cast("double").alias("daily_return_pct"),
                         F.lit(None).cast("long").alias("volume"))
    bounds = landed.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    periods = asked.select(state.alias("silver_ticker"), "start_date", "end_date").distinct().select(
        "*", F.lit(bounds["first"]).cast("date").alias("_data_first"), F.lit(bounds["last"]).cast("date").alias("_data_last"))
    then = period_figures(periods, bars).select(
        *PERIOD, F.col("last_date").alias("then_date"), F.col("last_close").alias("then_close"),
        period_return("first_close", "last_close").alias("then_return"))
    both = asked.withColumn("silver_ticker", state).join(then, list(PERIOD), "left").select(
        "request_id", "ticker", F.col("last_date").alias("now_date"), F.col("last_close").alias("now_close"),
        period_return("first_close", "last_close").alias("now_return"), "then_date", "then_close", "then_return")
    same = [F.col(f"now_{c}").eqNullSafe(F.col(f"then_{c}")) for c in ("date", "close", "return")]
    return both.withColumn("changed", ~(same[0] & same[1] & same[2]))
