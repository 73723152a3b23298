"""Audits of landed runs on small tables built by the tests."""

from datetime import date, datetime, timezone

from candela import schemas
from candela.operators import quality

NAN = float("nan")


def ts(day):
    return datetime(2020, 2, day, 22, tzinfo=timezone.utc)


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_BARS)


def d(day):
    return date(2020, 1, day)


def test_landing_quality_counts(spark):
    rows = [
        (1, "A", d(1), 1.0, 2.0, 1.0, 1.5, 1.5, 100.0, ts(1)),
        (1, "A", d(1), 1.0, 2.0, 1.0, 1.5, 1.5, 100.0, ts(1)),
        (1, "A", d(2), 1.0, 0.5, 1.0, NAN, NAN, 10.5, ts(1)),
        (1, "B", d(2), 1.0, NAN, 1.0, 0.0, 0.0, None, ts(1)),
    ]
    r = quality.landing_quality(landed(spark, rows)).first()
    assert (r["rows"], r["tickers"], r["duplicate_rows"]) == (4, 2, 1)
    assert (r["missing_close"], r["missing_volume"], r["fractional_volume"]) == (1, 1, 1)
    assert (r["zero_close"], r["inverted_range"]) == (1, 1)
    assert (r["first_date"], r["last_date"]) == (d(1), d(2))


def test_revised_bars(spark):
    rows = [
        (1, "A", d(1), 1.0, 1.0, 1.0, 1.0, 0.5, 10.0, ts(1)),
        (1, "A", d(1), 1.0, 1.0, 1.0, 1.0, 0.5, 10.0, ts(1)),
        (2, "A", d(1), 1.0, 1.0, 1.0, 1.0, 0.4, 10.0, ts(5)),
        (1, "A", d(2), 1.0, 1.0, 1.0, NAN, None, 10.0, ts(1)),
        (2, "A", d(2), 1.0, 1.0, 1.0, None, NAN, 10.0, ts(5)),
        (1, "A", d(3), 1.0, 1.0, 1.0, None, None, 10.0, ts(1)),
        (2, "A", d(3), 1.0, 1.0, 1.0, 2.0, None, 10.0, ts(5)),
    ]
    out = {r["date"]: r for r in quality.revised_bars(landed(spark, rows)).collect()}
    assert set(out) == {d(1), d(3)}
    assert (out[d(1)]["runs"], out[d(1)]["versions"], out[d(1)]["close_changed"]) == (2, 2, False)
    assert out[d(1)]["first_fetched_at"] < out[d(1)]["last_fetched_at"]
    assert out[d(3)]["close_changed"] is True


def test_late_rows(spark):
    rows = [
        (1, "A", d(5), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(1)),
        (2, "A", d(3), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(1)),
        (3, "A", d(2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(4)),
        (3, "A", d(2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(4)),
        (3, "A", d(9), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(4)),
        (3, "B", d(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(4)),
    ]
    out = {(r["run_id"], r["ticker"]): r for r in quality.late_rows(landed(spark, rows)).collect()}
    # runs 1 and 2 landed at the same instant, so neither covers the other
    assert out[(1, "A")]["late_rows"] == 0 and out[(2, "A")]["late_rows"] == 0
    assert out[(1, "A")]["max_lag_days"] is None
    assert (out[(3, "A")]["rows"], out[(3, "A")]["late_rows"], out[(3, "A")]["max_lag_days"]) == (3, 2, 3)
    assert out[(3, "B")]["late_rows"] == 0


def test_run_audit(spark):
    runs = spark.createDataFrame(
        [
            (1, "bars", ts(1), d(1), d(9), ["A", "B", "A"], 1, "ok", None),
            (2, "bars", ts(2), d(1), d(9), ["A", "B"], 1, "partial", "no rows for B"),
            (3, "bars", ts(3), d(1), d(9), ["A"], 1, "failed", "vendor error"),
            (4, "panel", ts(4), d(1), d(9), ["AAA", "BBB"], 1, "ok", None),
        ],
        schemas.DOWNLOAD_RUNS,
    )
    bars = landed(spark, [
        (1, "A", d(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(1)),
        (1, "B", d(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(1)),
        (2, "A", d(1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts(2)),
    ])
    wide = spark.createDataFrame(
        [(4, d(1), 1.0, 1.0, 1.0, 1.0, 1.0, NAN, None, NAN, NAN, None)], schemas.panel_schema(("AAA", "BBB"))
    )
    out = {r["run_id"]: r for r in quality.run_audit(runs, bars, wide).collect()}
    assert (out[1]["requested"], out[1]["delivered"], out[1]["missing"], out[1]["consistent"]) == (2, 2, [], True)
    assert (out[2]["missing"], out[2]["rows"], out[2]["consistent"]) == (["B"], 1, True)
    assert (out[3]["rows"], out[3]["consistent"]) == (0, True)
    assert (out[4]["missing"], out[4]["consistent"]) == (["BBB"], False)


def test_panel_quality(spark):
    wide = spark.createDataFrame(
        [
            (4, d(1), 1.0, 1.0, 1.0, 1.0, 1.0, NAN, None, NAN, NAN, None),
            (4, d(1), 1.0, 1.0, 1.0, 1.0, 1.0, NAN, None, NAN, NAN, None),
            (4, d(2), None, NAN, None, None, None, NAN, None, NAN, NAN, None),
        ],
        schemas.panel_schema(("AAA", "BBB")),
    )
    r = quality.panel_quality(wide).first()
    assert (r["rows"], r["duplicate_rows"], r["empty_rows"], r["missing_cells"], r["tickers_present"]) == (
        3, 1, 1, 20, 1,
    )


def test_adjustment_events(spark):
    # one delivery: a 2-for-1 split on day 3 and a 1% dividend on day 5, with a copied row
    rows = [
        (1, "A", d(1), 1.0, 1.0, 1.0, 100.0, 49.5, 1.0, ts(9)),
        (1, "A", d(2), 1.0, 1.0, 1.0, 102.0, 50.49, 1.0, ts(9)),
        (1, "A", d(3), 1.0, 1.0, 1.0, 51.0, 50.49, 1.0, ts(9)),
        (1, "A", d(3), 1.0, 1.0, 1.0, 51.0, 50.49, 1.0, ts(9)),
        (1, "A", d(4), 1.0, 1.0, 1.0, None, None, 1.0, ts(9)),
        (1, "A", d(5), 1.0, 1.0, 1.0, 50.0, 50.0, 1.0, ts(9)),
        # an older delivery saw the split with a slightly different factor
        (0, "A", d(2), 1.0, 1.0, 1.0, 102.0, 51.0, 1.0, ts(1)),
        (0, "A", d(3), 1.0, 1.0, 1.0, 51.0, 51.0, 1.0, ts(1)),
    ]
    out = {r["date"]: r for r in quality.adjustment_events(landed(spark, rows)).collect()}
    assert set(out) == {d(3), d(5)}
    assert out[d(3)]["kind"] == "split" and out[d(3)]["runs"] == 2
    assert abs(out[d(3)]["factor"] - (50.49 / 51.0) / (50.49 / 102.0)) < 1e-12
    assert out[d(5)]["kind"] == "dividend" and abs(out[d(5)]["factor"] - 1 / 0.99) < 1e-12
