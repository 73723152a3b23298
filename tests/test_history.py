"""Rebased histories and the reports on them, on small deliveries built by the tests."""

from datetime import date, datetime, timezone

import pytest

from candela import schemas
from candela.operators import history, quality


def landed(spark, rows):
    """Landed bars from (run, ticker, day of January 2024, close, adjusted close); later runs land later."""
    return spark.createDataFrame(
        [(run, ticker, date(2024, 1, day), close, close, close, close, adjusted, 100.0,
          datetime(2024, 2, run, tzinfo=timezone.utc)) for run, ticker, day, close, adjusted in rows], schemas.LANDED_BARS)


@pytest.fixture(scope="module")
def split_between_runs(spark):
    # Run 1 knows nothing of the 2:1 split on day 4; run 2 holds days 3 to 5 and does.  Day 9 is delivered alone.
    return history.rebased_prices(landed(spark, [
        (1, "A", 2, 100.0, 100.0), (1, "A", 3, 110.0, 110.0), (1, "A", 3, 110.0, 110.0),
        (2, "A", 3, 110.0, 55.0), (2, "A", 4, 60.0, 60.0), (2, "A", 5, 54.0, 54.0), (3, "A", 9, 66.0, 66.0),
        (3, "A", 10, float("nan"), 66.0), (3, "A", 11, 0.0, 66.0),
    ])).cache()


def test_a_split_between_deliveries_leaves_no_jump(split_between_runs):
    rows = {r["date"].day: (r["close"], r["factor"], r["unlinked"]) for r in split_between_runs.collect()}
    assert rows == {2: (50.0, 0.5, False), 3: (55.0, 0.5, False), 4: (60.0, 1.0, False), 5: (54.0, 1.0, False), 9: (66.0, 1.0, True)}


def test_weeks_and_months_hold_the_same_days(split_between_runs):
    bars = {(r["unit"], r["start_date"].day): r for r in history.calendar_bars(split_between_runs).collect()}
    assert set(bars) == {("week", 1), ("week", 8), ("month", 1)}
    assert [bars[k]["days"] for k in (("week", 1), ("week", 8), ("month", 1))] == [4, 1, 5]
    assert bars["week", 8]["return_pct"] == 22.2222 and bars["week", 1]["return_pct"] is None
    assert (bars["month", 1]["open"], bars["month", 1]["high"], bars["month", 1]["close"], bars["month", 1]["volume"]) == (50, 66, 66, 500)


def test_deepest_fall_and_recovery(split_between_runs):
    fall = history.deepest_falls(split_between_runs).first()
    assert fall["max_fall_pct"] == pytest.approx(10.0)
    assert [fall[c].day for c in ("peak_date", "trough_date", "recovery_date")] == [4, 5, 9]


def test_a_ticker_that_never_falls_has_no_dates(spark):
    rising = history.rebased_prices(landed(spark, [(1, "UP", day, 10.0 + day, 10.0 + day) for day in range(1, 5)]))
    row = history.ticker_risk_report(rising).first()
    assert row[1:] == (0.0, None, None, None, 0, None, None)


def test_a_signal_earns_the_next_change_only(split_between_runs):
    row = history.signal_backtest(split_between_runs, (2,)).first()
    # On after days 3 and 4, which earn 60 / 55 and 54 / 60.
    assert (row["days"], row["days_in"], row["wins"]) == (4, 2, 1)
    assert row["signal_growth"] == pytest.approx(54 / 55) and row["hold_growth"] == pytest.approx(66 / 50)


def test_a_faulty_newest_delivery_names_its_repair(spark):
    rows = quality.bar_repairs(landed(spark, [
        (1, "A", 2, 5.0, 5.0), (2, "A", 2, 0.0, 0.0), (1, "A", 3, float("nan"), float("nan")), (1, "A", 4, None, 1.0), (2, "A", 4, 6.0, 6.0),
    ])).orderBy("date").collect()
    assert [tuple(r)[2:] for r in rows] == [(2, ["zero_price"], 1, 5.0), (1, ["missing_price"], None, None)]
