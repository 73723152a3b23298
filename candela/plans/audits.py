"""Audit jobs over what landed and over the row counts of every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela import schemas
from candela.operators import ingest, quality
from candela.plans.layers import Layers
from candela.plans.model import ModelData
from candela.sources import read_panel, read_source


def landing_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_quality(read_source(spark, root, "landed_bars"))


def panel_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.panel_quality(read_panel(spark, root, schemas.WATCHLIST))


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_audit(
        read_source(spark, root, "download_runs"),
        read_source(spark, root, "landed_bars"),
        read_panel(spark, root, schemas.WATCHLIST),
    )


def revised_bars(spark: SparkSession, root: str) -> DataFrame:
    return quality.revised_bars(read_source(spark, root, "landed_bars"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows(read_source(spark, root, "landed_bars"))


def adjustment_events(spark: SparkSession, root: str) -> DataFrame:
    """Split and dividend dates inferred from jumps in each delivery's adjusted-to-raw close ratio."""
    return quality.adjustment_events(read_source(spark, root, "landed_bars"))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days delivered both as long bars and in wide panels, newest close of each compared."""
    bars = ingest.bronze_from_landed(read_source(spark, root, "landed_bars"), schemas.WATCHLIST)
    panels = ingest.bronze_from_wide(read_panel(spark, root, schemas.WATCHLIST), read_source(spark, root, "download_runs"))
    return quality.feed_reconciliation(bars, panels)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count after every stage, from landed rows to the train and test sets."""
    layers = Layers(spark, root)
    counts = {"landed_bars": layers.landed_rows()}
    counts.update(layers.refresh())
    data = ModelData(layers)
    counts["training_set"] = data.training_set().count()
    sizes = {r["split"]: r["count"] for r in data.split().groupBy("split").count().collect()}
    counts["train"] = int(sizes.get("train", 0))
    counts["test"] = int(sizes.get("test", 0))
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")
