"""Jobs without reference SQL, checked against brute-force or exact alternatives."""

import pytest
from pyspark.sql import functions as F

from candela.plans import pipeline, reports
from candela.plans.reference_sql import BRONZE_ROWS, PANEL_BRONZE_ROWS, SILVER_PRICES
from compare import compare, duck_result

ROOT = "odd"


def python_labels(row):
    def two(x):
        return "nan" if x is None else f"{x:.2f}"

    ret = "nan" if row["period_return"] is None else repr(row["period_return"])
    vol = "nan" if row["avg_volume"] is None else f"{row['avg_volume']:,.0f}"
    return ("$" + two(row["latest_close"]), ret + "%", two(row["volatility"]) + "%", vol)


def test_kpi_labels_match_python_formatting(spark, data_dir):
    root = str(data_dir / ROOT)
    answers = {(r["request_id"], r["ticker"]): r for r in reports.period_kpis(spark, root).collect()}
    labels = reports.kpi_labels(spark, root).collect()
    assert len(labels) == len(answers) > 0
    for lab in labels:
        want = python_labels(answers[(lab["request_id"], lab["ticker"])])
        got = (lab["price_label"], lab["return_label"], lab["volatility_label"], lab["volume_label"])
        assert got == want


def test_truncated_indicators_stay_within_the_stated_error(spark, data_dir):
    root = str(data_dir / ROOT)
    approx = pipeline.indicators_truncated(spark, root)
    exact = duck_result(root, f"SELECT ticker, date, rsi_14, macd, macd_signal, macd_hist FROM ({SILVER_PRICES})")
    scale = duck_result(root, f"SELECT ticker, max(abs(close)) AS m FROM ({BRONZE_ROWS}) GROUP BY ticker")
    m = dict(zip(scale["ticker"], scale["m"]))
    got = {(r["ticker"], r["date"]): r for r in approx.collect()}
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        a = got[(rec.ticker, rec.date.date() if hasattr(rec.date, "date") else rec.date)]
        allowed = 0.0002 + 1e-7 * m[rec.ticker]
        for c in ("rsi_14", "macd", "macd_signal", "macd_hist"):
            e, x = getattr(rec, c), a[c]
            e = None if e != e else e
            if e is None:
                assert x is None
            elif x is not None:
                assert abs(e - x) <= allowed
            else:
                assert c == "rsi_14"
        if a["rsi_14"] is not None:
            assert 0.0 <= a["rsi_14"] <= 100.0


@pytest.mark.parametrize("job, sql", [(pipeline.bronze_prices, BRONZE_ROWS), (pipeline.bronze_from_panels, PANEL_BRONZE_ROWS)])
def test_bronze_rows_match_the_reference_apart_from_the_load_clock(spark, data_dir, job, sql):
    root = str(data_dir / ROOT)
    got = job(spark, root)
    assert got.select(F.countDistinct("loaded_at")).first()[0] == 1
    assert compare(got.drop("loaded_at"), duck_result(root, sql), ["ticker", "date"]) == []
