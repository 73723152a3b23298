"""Merged tables: stops at any point, writes by several tasks, untouched tickers, reruns."""

import logging
from datetime import date, datetime, timedelta, timezone

import pytest
from bars import plan_text
from pyspark.sql import functions as F

from candela import schemas
from candela.operators.merge import BronzeTable, SilverTable
from candela.plans import pipeline
from candela.plans.layers import Layers, bronze_frame, silver_frame
from candela.sources import new_run_dir, stored_table
from candela.sources.tables import KEPT_COPIES, finished
from candela.streaming import bronze_stream, silver_stream


def delivery(spark, run, ticker, closes, start=date(2024, 12, 30)):
    """One run's landed bars of consecutive days (made-up prices)."""
    landed_at = datetime(2025, 6, 1, tzinfo=timezone.utc) + timedelta(days=run)
    rows = [
        (run, ticker, start + timedelta(days=i), *[float(c)] * 5, 100.0, landed_at) for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, schemas.LANDED_BARS)


def same_rows(got, want):
    columns = [c for c in want.columns if c != "loaded_at"]
    return sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))


class Stopped(Exception):
    pass


@pytest.mark.parametrize("place, batch", [
    ("before adding", 0), ("after adding", 0), ("after adding", 1), ("naming changes", 1), ("refreshing", 1), ("listing", 1),
])
def test_streams_survive_a_stop(spark, monkeypatch, place, batch):
    run = new_run_dir(spark, "stops")
    bronze, silver = BronzeTable(spark, f"{run}/bronze"), SilverTable(spark, f"{run}/silver", silver_frame)
    drops = [delivery(spark, 1, "AAA", [10, 11, 12]), delivery(spark, 2, "AAA", [20, 30, 40], date(2024, 12, 31))]

    def both_streams():
        bronze_stream(spark, f"{run}/landing", bronze, f"{run}/c1", f"{run}/changes").awaitTermination()
        silver_stream(spark, f"{run}/changes", bronze, silver, f"{run}/c2").awaitTermination()

    def stop_once(owner, name, after=False):
        real = getattr(owner, name)

        def stopping(*args, **kwargs):
            monkeypatch.setattr(owner, name, real)
            if after:
                real(*args, **kwargs)
            raise Stopped

        monkeypatch.setattr(owner, name, stopping)

    for number, drop in enumerate(drops):
        drop.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        if number == batch:
            if place == "naming changes":
                stop_once(BronzeTable, "keys_won_by")
            elif place == "refreshing":
                stop_once(SilverTable, "refresh")
            elif place == "listing":
                # Rows of a refresh that was never listed, as a stop between the two writes leaves them.
                silver.read().selectExpr("*", "9000000000000000000 AS refresh").write.mode("append").parquet(silver.rows)
                stop_once(SilverTable, "refresh")
            else:
                stop_once(BronzeTable, "add", after=place.startswith("after"))
            with pytest.raises(Exception, match="Stopped"):
                both_streams()
        both_streams()

    want = bronze_frame(drops[0].unionByName(drops[1]))
    assert same_rows(bronze.read(), want)
    assert same_rows(silver.read(), silver_frame(want))


def test_older_delivery_and_missing_date(spark):
    table = BronzeTable(spark, f"{new_run_dir(spark, 'merge')}/bronze")
    first = delivery(spark, 5, "AAA", [10, 11])
    undated = first.limit(1).withColumn("date", F.lit(None).cast("date"))
    table.add(first.unionByName(undated))
    before = table.read().collect()
    assert table.merge(delivery(spark, 4, "AAA", [1, 2])).count() == 0
    assert table.merge(undated).count() == 0
    assert sorted(map(str, table.read().collect())) == sorted(map(str, before))
    assert table.merge(delivery(spark, 6, "AAA", [7])).collect() == [("AAA", date(2024, 12, 30))]


def test_several_tasks_write_one_year(spark):
    landed = spark.range(40_000).select(
        F.lit(1).cast("long").alias("run_id"), F.concat(F.lit("T"), F.col("id") % 200).alias("ticker"),
        F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") / 200).cast("int")).alias("date"),
        *[F.rand(i).alias(c) for i, c in enumerate(("open", "high", "low", "close", "adj_close"))],
        F.lit(5.0).alias("volume"), F.lit(datetime(2025, 1, 1)).alias("fetched_at"),
    )
    table = BronzeTable(spark, f"{new_run_dir(spark, 'spread')}/bronze")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        table.add(landed)
    finally:
        spark.conf.unset(size)
    assert len([f for f in spark.read.parquet(table.path).inputFiles() if "year=2024" in f]) > 1
    assert table.read().count() == 40_000


def test_changed_keys_are_found_without_reading_stored_prices(spark, tmp_path):
    table, landed = BronzeTable(spark, f"{tmp_path}/bronze"), delivery(spark, 1, "AAA", [1.0, 2.0])
    table.add(landed)
    won = table.keys_won_by(landed)
    schemas_read = [line for line in plan_text(won).splitlines() if line.startswith("ReadSchema")]
    assert schemas_read and not any("close" in line for line in schemas_read)
    assert won.count() == 2


def test_only_touched_tickers_are_recomputed(spark):
    """Each build marks its rows, so rows left alone keep the first mark."""
    marks = iter([1.0, 2.0])

    def build(bronze):
        return silver_frame(bronze).withColumn("sma_50", F.lit(next(marks)))

    bronze = bronze_frame(delivery(spark, 1, "AAA", [1, 2]).unionByName(delivery(spark, 1, "BBB", [3, 4])))
    silver = SilverTable(spark, f"{new_run_dir(spark, 'touched')}/silver", build)
    silver.create(bronze)
    assert silver.refresh(bronze, bronze.where("ticker = 'BBB'")) == 1
    assert {(r.ticker, r.sma_50) for r in silver.read().collect()} == {("AAA", 1.0), ("BBB", 2.0)}


def test_rerun_replaces_the_stored_layers(spark):
    root = new_run_dir(spark, "landed")
    folder = f"{root}/landed_bars.parquet"
    delivery(spark, 1, "AAA", range(1, 61)).write.parquet(folder)
    assert {r.table_name: r.rows for r in pipeline.refresh_layers(spark, root).collect()} == {
        "bronze_prices": 60, "silver_prices": 60, "gold_ticker_summary": 1, "gold_ml_features": 60,
    }
    old = Layers(spark, root).silver()
    assert old.inputFiles() == Layers(spark, root).silver().inputFiles()

    delivery(spark, 2, "BBB", [5, 6]).write.mode("append").parquet(folder)
    assert {r.ticker for r in pipeline.list_tickers(spark, root).collect()} == {"AAA", "BBB"}
    assert old.count() == 60
    for _ in range(4):
        Layers(spark, root).rebuild("bronze_prices")
    path = Layers(spark, root).path("bronze_prices")
    assert stored_table(spark, path).count() == 62
    assert len(finished(spark, path)) == KEPT_COPIES + 1


def test_tables_are_rebuilt_only_for_changed_bars(spark):
    out, first = new_run_dir(spark, "store"), delivery(spark, 1, "AAA", range(1, 61))
    both = first.unionByName(delivery(spark, 2, "BBB", [5, 6]))
    seen = []
    for bars in (first, both, both.orderBy("date")):
        updated, counts = Layers(spark, "", out, bars=bars).keep_current()
        seen.append((updated, counts["bronze_prices"], finished(spark, f"{out}/bronze_prices")[-1]))
    assert [s[:2] for s in seen] == [(True, 60), (True, 62), (False, 62)]
    assert seen[1][2] == seen[2][2]
