"""Incremental jobs: merge later deliveries into Bronze and refresh only the touched Silver tickers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.merge import BronzeTable, SilverTable
from candela.plans.layers import silver_frame
from candela.sources import new_run_dir, read_source

CUTOFF = datetime(2016, 1, 1, tzinfo=timezone.utc)


def _split_landed(spark: SparkSession, root: str, cutoff: datetime):
    landed = read_source(spark, root, "landed_bars")
    at = F.lit(cutoff).cast("timestamp")
    return landed.where(F.col("fetched_at") < at), landed.where(F.col("fetched_at") >= at)


def bronze_upsert(spark: SparkSession, root: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Bronze from bars fetched before ``cutoff``, then the later bars merged in."""
    before, after = _split_landed(spark, root, cutoff)
    table = BronzeTable(spark, f"{new_run_dir(spark, 'upsert')}/bronze_prices")
    table.add(before)
    table.merge(after)
    return table.read()


def silver_incremental(spark: SparkSession, root: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Silver after a Bronze merge, recomputing only the tickers the merge touched."""
    before, after = _split_landed(spark, root, cutoff)
    run = new_run_dir(spark, "incremental")
    bronze = BronzeTable(spark, f"{run}/bronze_prices")
    bronze.add(before)
    silver = SilverTable(spark, f"{run}/silver_prices", silver_frame)
    silver.create(bronze.read())
    touched = bronze.merge(after)
    silver.refresh(bronze.read(), touched)
    return silver.read()
