"""Bronze and Silver tables that take in later deliveries by appending rows.

A Bronze table keeps every delivery it was given, with its ``run_id`` and ``fetched_at``.
Reading takes the newest delivery of each ticker-day, so deliveries may arrive in any
order, and a merge that stopped halfway or ran twice changes nothing when it is repeated.
Rows are partitioned by year of the bar: a daily load adds to the latest year only, and
looking up what it changed reads only the years it holds.

A Silver table gets all rows of a changed ticker again, because every indicator depends
on the whole history.  Their refresh counts once the ticker is listed with it, which
happens after its rows are written; reading takes each ticker's last listed refresh.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela import schemas
from candela.operators import ingest
from candela.operators.indicators import dealt_by_ticker
from candela.sources.tables import load_time

BRONZE_COLUMNS = schemas.BRONZE.fieldNames()
STORED_BRONZE = T.StructType(
    [*schemas.BRONZE.fields, T.StructField("run_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
)
KEYS = ["ticker", "date"]


def delivered_bronze(landed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Bronze rows with the winning delivery of each (``run_id``, ``fetched_at``) and their year."""
    picked = ingest.newest_delivery(
        landed, values=("open", "high", "low", "close", "adj_close", "volume", "run_id", "fetched_at")
    )
    conformed = ingest.conform_prices(ingest.adjust_ohlc(picked), keep=("run_id", "fetched_at"))
    return conformed.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")).select(
        *STORED_BRONZE.fieldNames(), bar_year()
    )


def bar_year() -> Column:
    """The partition of a Bronze row; bars without a date go to year 0."""
    return F.coalesce(F.year("date"), F.lit(0)).alias("year")


def same_key(left: str, right: str) -> Column:
    return reduce(and_, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in KEYS])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing to ``path`` at least once."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


class BronzeTable:
    """A stored Bronze table that accepts merges of newly landed bars."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def add(self, landed: DataFrame, loaded_at: datetime | None = None) -> None:
        """Append the newest of these deliveries of each ticker-day."""
        rows = delivered_bronze(landed, loaded_at or load_time()).hint("rebalance", "year")
        rows.sortWithinPartitions("year", *KEYS).write.partitionBy("year").mode("append").parquet(self.path)

    def _deliveries(self, years=None) -> DataFrame:
        """Every stored delivery."""
        schema = T.StructType([*STORED_BRONZE.fields, T.StructField("year", T.IntegerType())])
        if not self.exists():
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.path)
        return rows if years is None else rows.where(F.col("year").isin(years))

    def current(self, years=None) -> DataFrame:
        """The newest delivery of each ticker-day, with the time it was first loaded."""
        values = [c for c in STORED_BRONZE.fieldNames() if c not in KEYS]
        newest = F.struct(ingest.delivery_rank().alias("rank"), (-F.unix_micros("loaded_at")).alias("age"))
        dealt = self._deliveries(years).repartition("year", "ticker")
        return dealt.groupBy("year", *KEYS).agg(F.max_by(F.struct(*values), newest).alias("bar")).select(*KEYS, "bar.*")

    def read(self) -> DataFrame:
        """The Bronze rows, in Bronze columns."""
        return self.current().select(*BRONZE_COLUMNS)

    def merge(self, landed: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
        """Merge landed rows; return the (ticker, date) keys that were inserted or replaced."""
        when = loaded_at or load_time()
        self.add(landed, when)
        return self.current(_years(landed)).where(F.col("loaded_at") == F.lit(when).cast("timestamp")).select(*KEYS)

    def keys_won_by(self, landed: DataFrame) -> DataFrame:
        """The (ticker, date) keys whose stored row comes from these landed rows.

        After a merge these are all keys it changed, and they are the same when the
        merge is repeated, so a job that stopped after merging can still name them.
        Only ranks are compared, so no prices move.
        """
        newest = F.max(ingest.delivery_rank()).alias("rank")
        new = landed.groupBy(*KEYS).agg(newest)
        old = self._deliveries(_years(landed)).groupBy(*KEYS).agg(newest)
        return new.alias("new").join(old.alias("old"), same_key("new", "old")).where(
            F.col("old.rank") == F.col("new.rank")).select("new.ticker", "new.date")


def _years(landed: DataFrame) -> list[int]:
    """The years of the bars; a calendar bounds their number."""
    return [r.year for r in landed.select(bar_year()).distinct().collect()]


class SilverTable:
    """A stored Silver table whose tickers can be recomputed one set at a time."""

    def __init__(self, spark: SparkSession, path: str, build: Callable[[DataFrame], DataFrame]):
        """``build`` turns Bronze rows into Silver rows (per ticker, whole history)."""
        self.spark, self.rows, self.refreshes, self.build = spark, f"{path}/rows", f"{path}/refreshes", build

    def exists(self) -> bool:
        return _exists(self.spark, self.refreshes)

    def create(self, bronze: DataFrame) -> None:
        """Build the Silver rows of every ticker."""
        self.refresh(bronze, bronze)

    def read(self) -> DataFrame:
        """Each ticker's rows from its last refresh."""
        listed = self.spark.read.schema("ticker string, refresh long").parquet(self.refreshes)
        last = listed.groupBy("ticker").agg(F.max("refresh").alias("refresh"))
        schema = T.StructType([*schemas.SILVER.fields, T.StructField("refresh", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.rows).join(last, ["ticker", "refresh"]).select(*schemas.SILVER.fieldNames())

    def refresh(self, bronze: DataFrame, touched: DataFrame) -> int:
        """Recompute every Silver row of the tickers in ``touched`` (a ``ticker`` column); return their number."""
        number = F.lit(time.time_ns()).alias("refresh")
        tickers = touched.select("ticker").distinct().persist()
        try:
            changed = dealt_by_ticker(bronze.join(tickers, "ticker", "left_semi"), bronze.count())
            fresh = self.build(changed).select(*schemas.SILVER.fieldNames(), number)
            fresh.sortWithinPartitions(*KEYS).write.mode("append").parquet(self.rows)
            tickers.select("ticker", number).write.mode("append").parquet(self.refreshes)
            return tickers.count()
        finally:
            tickers.unpersist()
