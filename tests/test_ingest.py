"""Ingest rules on small landed tables built by the tests."""

from datetime import date, datetime, timezone

import pytest

from bars import plan_text
from candela import schemas
from candela.operators import ingest
from candela.plans.layers import bronze_frame

NAN = float("nan")
D1, D2 = date(2020, 1, 2), date(2020, 1, 3)


def ts(day, hour=22):
    return datetime(2020, 1, day, hour, tzinfo=timezone.utc)


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_BARS)


def test_newest_delivery_wins_even_when_missing(spark):
    rows = [
        (1, "AAA", D1, 10.0, 11.0, 9.0, 10.0, 5.0, 100.0, ts(5)),
        (2, "AAA", D1, None, None, None, None, None, None, ts(9)),
        (2, "AAA", D1, None, None, None, None, None, None, ts(9)),
        (3, "AAA", D2, 20.0, 21.0, 19.0, 20.0, 20.0, 2.5, ts(9)),
        (4, "AAA", D2, 30.0, 31.0, 29.0, 30.0, 30.0, -2.5, ts(9)),
    ]
    out = {r["date"]: r for r in bronze_frame(landed(spark, rows)).collect()}
    assert len(out) == 2
    assert out[D1]["close"] is None and out[D1]["volume"] is None
    # same delivery time: the greater run id wins
    assert out[D2]["close"] == 30.0 and out[D2]["volume"] == -3


def test_adjustment_uses_each_rows_ratio(spark):
    rows = [
        (1, "AAA", D1, 10.0, 12.0, 8.0, 10.0, 5.0, 7.0, ts(5)),
        (1, "ZER", D1, 1.0, 1.0, 1.0, 0.0, 0.0, 7.0, ts(5)),
        (1, "NAN", D1, 1.0, 1.0, 1.0, NAN, NAN, NAN, ts(5)),
    ]
    out = {r["ticker"]: r for r in ingest.adjust_ohlc(landed(spark, rows)).collect()}
    assert (out["AAA"]["open"], out["AAA"]["high"], out["AAA"]["low"], out["AAA"]["close"]) == (5.0, 6.0, 4.0, 5.0)
    assert out["AAA"]["volume"] == 7.0
    assert out["ZER"]["open"] is None and out["ZER"]["close"] == 0.0
    assert out["NAN"]["open"] is None and out["NAN"]["close"] is None and out["NAN"]["volume"] is None


def test_price_history_filter_is_exact_and_pushed_down(spark):
    rows = [
        (1, "QXTM", date(2017, 12, 29), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(5)),
        (1, "QXTM", date(2018, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(5)),
        (1, "qxtm", date(2018, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(5)),
        (1, " QXTM", date(2018, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(5)),
    ]
    out = ingest.load_price_history(landed(spark, rows), ["QXTM"], date(2018, 1, 1), date(2027, 1, 1)).collect()
    assert [(r["ticker"], r["date"]) for r in out] == [("QXTM", date(2018, 1, 2))]


def test_price_history_scan_pushes_filters(spark, data_dir):
    from candela.sources import read_source

    df = ingest.load_price_history(
        read_source(spark, str(data_dir / "sf0.001"), "landed_bars"), ["QXTM", "QXTC"], date(2018, 1, 1),
        date(2027, 1, 1),
    )
    plan = plan_text(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "In(ticker" in pushed and "GreaterThanOrEqual(date" in pushed and "LessThan(date" in pushed


def wide(spark, rows, tickers=("AAA", "BBB")):
    return spark.createDataFrame(rows, schemas.panel_schema(tickers))


def test_unpivot_drops_only_all_empty_slots(spark):
    rows = [
        (1, D1, 1.0, 2.0, 0.5, 1.5, 100.0, NAN, None, NAN, NAN, None),
        (1, D1, 1.0, 2.0, 0.5, 1.5, 100.0, NAN, None, NAN, NAN, None),
        (1, D2, None, None, None, None, None, NAN, NAN, NAN, NAN, 7.0),
    ]
    df = wide(spark, rows)
    dropped = ingest.unpivot_prices(df).collect()
    assert sorted((r["date"], r["ticker"]) for r in dropped) == [(D1, "AAA"), (D1, "AAA"), (D2, "BBB")]
    kept = ingest.unpivot_prices(df, keep_empty=True).collect()
    assert len(kept) == 6
    bbb = [r for r in dropped if r["ticker"] == "BBB"][0]
    assert bbb["volume"] == 7.0 and bbb["close"] != bbb["close"]  # NaN stays NaN
    aaa = [r for r in dropped if r["ticker"] == "AAA"][0]
    assert (aaa["open"], aaa["high"], aaa["low"], aaa["close"]) == (1.5, 2.0, 0.5, 1.0)


def test_panels_pick_the_latest_requested_run(spark):
    rows = [
        (1, D1, 1.0, 1.0, 1.0, 1.0, 10.5, None, None, None, None, None),
        (2, D1, 2.0, 2.0, 2.0, 2.0, 20.0, None, None, None, None, None),
    ]
    runs = spark.createDataFrame(
        [
            (1, "panel", ts(9), D1, D2, ["AAA", "BBB"], 1, "ok", None),
            (2, "panel", ts(5), D1, D2, ["AAA", "BBB"], 1, "partial", "no rows for BBB"),
        ],
        schemas.DOWNLOAD_RUNS,
    )
    out = ingest.bronze_from_wide(wide(spark, rows), runs).collect()
    assert len(out) == 1 and out[0]["close"] == 1.0 and out[0]["volume"] == 11


def test_conform_keeps_every_row(spark):
    rows = [(1, "A", D1, NAN, 1.0, 1.0, 1.0, 1.0, 2.5, ts(5))] * 3
    out = ingest.conform_prices(landed(spark, rows)).collect()
    assert len(out) == 3 and out[0]["open"] is None and out[0]["volume"] == 3
    assert out[0].__fields__ == ["date", "ticker", "open", "high", "low", "close", "volume"]


@pytest.mark.parametrize("copies", [1, 3])
def test_bronze_is_unique_per_ticker_day(spark, data_dir, copies):
    from candela.sources import read_source
    from pyspark.sql import functions as F

    base = read_source(spark, str(data_dir / "sf0.001"), "landed_bars")
    src = base
    for _ in range(copies - 1):
        src = src.unionByName(base)
    b = bronze_frame(src)
    assert b.count() == b.select("ticker", "date").distinct().count()
    assert b.select(F.countDistinct("loaded_at")).first()[0] == 1
