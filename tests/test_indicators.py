"""Indicator values on hand-checked series, including gaps and edge cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bars import series, union
from candela.operators import features as feat
from candela.operators import indicators as ind
from candela.plans.layers import Layers, silver_frame
from candela.sources import tables


def by_date(df, *cols):
    return [tuple(r) for r in df.orderBy("date").select(*cols).collect()]


@pytest.fixture(scope="module")
def golden(spark):
    bronze = union(
        series(spark, "A", [10, 11, 10.5, 10.5, 12]),
        series(spark, "GAP", [10, 11, None, 12, 11]),
    )
    silver = silver_frame(bronze).cache()
    return bronze, silver


def many_tickers(spark):
    """4,000 landed bars of 200 tickers."""
    return spark.range(4000).selectExpr(
        "1L AS run_id", "concat('T', id % 200) AS ticker", "date_add(DATE '2024-01-01', CAST(id / 200 AS INT)) AS date",
        *[f"1.0D + id AS {c}" for c in ("open", "high", "low", "close", "adj_close", "volume")], "TIMESTAMP '2025-01-01' AS fetched_at")


def test_tasks_hold_few_tickers_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(ind, "TASK_BARS", 200)
    rows = Layers(spark, "made-up", bars=many_tickers(spark)).bronze_rows()
    tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 4000 and max(tasks) < 800


def test_more_tasks_store_a_larger_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        layers = Layers(spark, "made-up", str(tmp_path), bars=many_tickers(spark))
        for name in ("bronze_prices", "gold_ml_features"):
            files = [r["count"] for r in layers.rebuild(name).groupBy(F.input_file_name()).count().collect()]
            assert sum(files) == 4000 and max(files) < 800
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_plain_series(golden):
    _, silver = golden
    a = silver.where("ticker = 'A'")
    assert by_date(a, "daily_return_pct") == [(None,), (10.0,), (-4.5455,), (0.0,), (14.2857,)]
    assert [r[0] for r in by_date(a, "sma_20")] == [10.0, 10.5, 10.5, 10.5, 10.8]
    assert [r[0] for r in by_date(a, "rsi_14")] == [None, 100.0, 96.2963, 96.2963, 96.7191]
    assert [r[0] for r in by_date(a, "macd")] == [0.0, 0.0798, 0.1015, 0.1173, 0.2481]
    assert [r[0] for r in by_date(a, "macd_signal")] == [0.0, 0.016, 0.0331, 0.0499, 0.0896]
    assert [r[0] for r in by_date(a, "macd_hist")] == [0.0, 0.0638, 0.0684, 0.0674, 0.1585]


def test_gap_series_drops_the_row_but_keeps_its_effect(golden):
    _, silver = golden
    g = silver.where("ticker = 'GAP'")
    assert [r[0].day for r in by_date(g, "date")] == [1, 2, 4, 5]
    assert [r[0] for r in by_date(g, "daily_return_pct")] == [None, 10.0, 9.0909, -8.3333]
    assert [r[0] for r in by_date(g, "sma_50")] == [10.0, 10.5, 11.0, 11.0]
    assert [r[0] for r in by_date(g, "rsi_14")] == [None, 100.0, 100.0, 91.8094]
    assert [r[0] for r in by_date(g, "macd")] == [0.0, 0.0798, 0.2531, 0.2758]
    assert [r[0] for r in by_date(g, "macd_signal")] == [0.0, 0.016, 0.0736, 0.114]
    assert [r[0] for r in by_date(g, "macd_hist")] == [0.0, 0.0638, 0.1795, 0.1618]
    assert [r[0] for r in by_date(g, "avg_volume_20d")] == [100.0, 150.0, 233.33, 300.0]


def test_features_and_labels(golden):
    _, silver = golden
    f = feat.ml_features(silver)
    a = f.where("ticker = 'A'")
    assert [r[0] for r in by_date(a, "above_sma20")] == [0, 1, 0, 0, 1]
    assert [r[0] for r in by_date(a, "dist_sma20_pct")] == [0.0, 4.7619, 0.0, 0.0, 11.1111]
    assert [r[0] for r in by_date(a, "target_up_tomorrow")] == [1, 0, 0, 1, 0]
    g = f.where("ticker = 'GAP'")
    assert [r[0] for r in by_date(g, "target_up_tomorrow")] == [1, 1, 0, 0]
    assert [r[0] for r in by_date(g, "dist_sma50_pct")] == [0.0, 4.7619, 9.0909, 0.0]
    unknown = feat.next_day_label(silver, unknown_as_null=True).where("ticker = 'A'")
    assert [r[0] for r in by_date(unknown, "target_up_tomorrow")] == [1, 0, 0, 1, None]


def test_summary_of_gap_series(golden):
    _, silver = golden
    row = feat.ticker_summary(silver).where("ticker = 'GAP'").first()
    assert row["first_date"] == date(2024, 1, 2) and row["last_date"] == date(2024, 1, 5)
    assert row["total_days"] == 3
    assert (row["min_price"], row["max_price"], row["avg_price"]) == (11.0, 12.0, 11.33)
    assert row["avg_daily_return"] == 3.5859
    assert row["volatility"] == 10.3323
    assert row["avg_daily_volume"] == 367.0


def test_history_is_kept_over_long_flat_spells(spark):
    """250 moving bars, a rise and 3,000 unchanged bars: losses of the first part still count."""
    closes = [10 + (k * 7 % 5) * 0.5 for k in range(250)] + [14.0] * 3000
    gain = loss = None
    want = [None]
    for before, now in zip(closes, closes[1:]):
        up, down = max(now - before, 0.0), max(before - now, 0.0)
        gain, loss = (up, down) if gain is None else (gain * 13 / 14 + up / 14, loss * 13 / 14 + down / 14)
        want.append(None if gain + loss == 0 else 100.0 if loss == 0 else round(100 - 100 / (1 + gain / loss), 4))
    rows = [(date.fromordinal(730_000 + k), "L", c) for k, c in enumerate(closes)]
    got = by_date(ind.rsi(spark.createDataFrame(rows, "date date, ticker string, close double"), 14), "rsi")
    assert [r[0] for r in got[:2]] == want[:2]
    assert [r[0] for r in got[2:]] == pytest.approx(want[2:], abs=1.01e-4)


def test_means_carry_over_blocks_and_long_gaps(spark):
    """Against the plain recurrence, with gaps longer than a block."""
    values = [None if 40 < k < 900 or k % 11 == 3 else 50 + k % 17 for k in range(2500)]
    rows = [(date.fromordinal(730_000 + k), "B", None if v is None else float(v)) for k, v in enumerate(values)]
    for span in (2, 12):
        weight, mean, missing, want = 2 / (span + 1), None, 0, []
        for v in values:
            if v is None:
                missing += 1
            else:
                old = (1 - weight) ** (missing + 1)
                mean, missing = v if mean is None else (old * mean + weight * v) / (old + weight), 0
            want.append(mean)
        df = spark.createDataFrame(rows, "date date, ticker string, close double")
        assert [r[0] for r in by_date(ind.ema_series(df, span=span), "ema")] == pytest.approx(want, rel=1e-11)


@pytest.mark.parametrize(
    "closes, expected",
    [
        ([1, 2, 3], [None, 100.0, 100.0]),
        ([3, 2, 1], [None, 0.0, 0.0]),
        ([5, 5, 5], [None, None, None]),
    ],
)
def test_rsi_edges(spark, closes, expected):
    out = silver_frame(series(spark, "E", closes))
    assert [r[0] for r in by_date(out, "rsi_14")] == expected


def test_flat_series(spark):
    out = silver_frame(series(spark, "F", [5, 5, 5]))
    assert [r[0] for r in by_date(out, "macd")] == [0.0, 0.0, 0.0]
    assert [r[0] for r in by_date(feat.ml_features(out), "target_up_tomorrow")] == [0, 0, 0]


def test_frame_edges(spark):
    out = silver_frame(series(spark, "M", list(range(1, 52))))
    last = out.orderBy(F.desc("date")).first()
    assert last["sma_20"] == 41.5 and last["sma_50"] == 26.5


def test_one_and_two_bar_tickers(spark):
    silver = silver_frame(union(series(spark, "ONE", [5]), series(spark, "TWO", [5, 6])))
    assert silver.where("ticker = 'ONE'").count() == 1
    summary = {r["ticker"]: r for r in feat.ticker_summary(silver).collect()}
    assert "ONE" not in summary
    assert summary["TWO"]["total_days"] == 1 and summary["TWO"]["volatility"] is None


def test_null_volume_counts_in_summary_divisor(spark):
    silver = silver_frame(series(spark, "V", [1, 2, 3, 4], volumes=[50, 100, None, 300]))
    row = feat.ticker_summary(silver).first()
    assert row["avg_daily_volume"] == 133.0
    kpi = feat.full_history_kpis(silver).first()
    assert kpi["avg_volume"] == 150.0


def test_zero_close_gives_null_returns(spark):
    out = silver_frame(series(spark, "Z", [0, 5]))
    assert [r[0] for r in by_date(out, "daily_return_pct")] == [None, None]


def test_tickers_do_not_affect_each_other(spark):
    alone = silver_frame(series(spark, "A", [10, 11, 10.5, 10.5, 12]))
    together = silver_frame(union(series(spark, "A", [10, 11, 10.5, 10.5, 12]), series(spark, "B", [1, 50, 2])))
    cols = ["date", "daily_return_pct", "sma_20", "rsi_14", "macd", "macd_signal", "macd_hist"]
    assert by_date(alone, *cols) == by_date(together.where("ticker = 'A'"), *cols)


def test_input_order_and_partitioning_do_not_matter(spark):
    bronze = union(series(spark, "A", [10, 11, 10.5, 10.5, 12]), series(spark, "GAP", [10, 11, None, 12, 11]))
    cols = ["ticker", "date", "rsi_14", "macd_signal", "sma_50"]
    one = silver_frame(bronze.coalesce(1)).orderBy("ticker", "date").select(*cols).collect()
    many = silver_frame(bronze.repartition(7).orderBy(F.rand(3))).orderBy("ticker", "date").select(*cols).collect()
    assert one == many


def test_ema_gap_rule(spark):
    bronze = series(spark, "G", [None, 10, None, None, 13])
    out = [r[0] for r in by_date(ind.ema_series(bronze, "close", span=3), "ema")]
    a = 0.5
    d = (1 - a) ** 3
    assert out[0] is None and out[1] == 10.0 and out[2] == 10.0 and out[3] == 10.0
    assert out[4] == pytest.approx((d * 10 + a * 13) / (d + a), rel=1e-12)


def test_gain_loss(spark):
    out = ind.gain_loss(series(spark, "G", [10, 12, None, 11, 11, 9]))
    rows = by_date(out, "change", "gain", "loss")
    assert rows == [(None, None, None), (2.0, 2.0, 0.0), (None, None, None), (None, None, None),
                    (0.0, 0.0, 0.0), (-2.0, 0.0, 2.0)]


def test_calendar_gaps(spark):
    from datetime import timedelta

    # Thursday 2024-12-19 onward: the 25th is a holiday, the weekend is closed
    start = date(2024, 12, 19)
    closes = {0: 1.0, 1: 1.0, 4: None, 5: 1.0, 7: 1.0, 12: 1.0}
    rows = [(start + timedelta(days=k), "G", c, c, c, c, 1) for k, c in closes.items()]
    from candela import schemas

    bronze = spark.createDataFrame(rows, schemas.BARS)
    gaps = sorted(tuple(r) for r in feat.calendar_gaps(bronze).collect())
    # 12-23 has a row without a close, 12-27 and 12-30 have nothing, 1-1 is a holiday
    assert gaps == [
        ("G", date(2024, 12, 23), date(2024, 12, 23), 1, 1),
        ("G", date(2024, 12, 27), date(2024, 12, 30), 2, 0),
    ]
