"""Dashboard request answering on small inputs built by the tests."""

from datetime import date, datetime, timezone

import pytest

from bars import plan_text, series, union
from candela import schemas
from candela.operators import requests as req
from candela.plans.layers import silver_frame

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def silver(spark):
    return silver_frame(
        union(
            series(spark, "A", [10, 11, 10.5, 10.5, 12]),
            series(spark, "a", [1, 2, 3]),
            series(spark, "B.XQ", [5, 6, 7, 8, 9], start=date(2024, 1, 3)),
        )
    ).cache()


def requests(spark, rows):
    return spark.createDataFrame([(i, T0, t, s, e) for i, t, s, e in rows], schemas.REPORT_REQUESTS)


def test_matching_trims_unicode_space_and_ignores_case(spark, silver):
    # tickers as a user might paste them: tab, no-break space, ideographic space
    r = requests(spark, [(1, "\tb.xq ", None, None), (2, "　B.XQ ", None, None)])
    out = req.period_kpis(r, silver).collect()
    assert sorted((x["request_id"], x["ticker"]) for x in out) == [(1, "B.XQ"), (2, "B.XQ")]


def test_a_request_can_match_several_tickers(spark, silver):
    out = req.period_kpis(requests(spark, [(1, "A", None, None)]), silver).collect()
    assert sorted(x["ticker"] for x in out) == ["A", "a"]


def test_kpis_for_a_period(spark, silver):
    r = requests(spark, [(1, "A", date(2024, 1, 2), date(2024, 1, 4))])
    rows = [x for x in req.period_kpis(r, silver).collect() if x["ticker"] == "A"]
    assert len(rows) == 1
    k = rows[0]
    assert k["latest_close"] == 10.5
    assert k["period_return"] == -4.55
    assert round(k["volatility"], 2) == 7.44
    assert k["avg_volume"] == 300.0


def test_open_period_ends_use_silver_bounds(spark, silver):
    out = req.period_kpis(requests(spark, [(1, "B.XQ", None, None)]), silver).first()
    assert out["start_date"] == date(2024, 1, 1) and out["end_date"] == date(2024, 1, 7)


def test_rejections_and_answers_partition_the_requests(spark, silver):
    r = requests(
        spark,
        [
            (1, None, None, None),
            (2, "  ", None, None),
            (3, "NOPE", None, None),
            (4, "A", date(2024, 1, 4), date(2024, 1, 2)),
            (5, "A", date(2030, 1, 1), date(2030, 2, 1)),
            (6, "A", date(2024, 1, 3), date(2024, 1, 3)),
            (6, "A", date(2024, 1, 3), date(2024, 1, 3)),
        ],
    )
    answers = req.period_kpis(r, silver)
    rejected = {x["request_id"]: x["reason"] for x in req.request_rejections(r, silver, answers).collect()}
    assert rejected == {1: "no_ticker", 2: "no_ticker", 3: "unknown_ticker", 4: "reversed_period", 5: "no_bars"}
    one_bar = [x for x in answers.collect() if x["ticker"] == "A"]
    assert len(one_bar) == 1 and one_bar[0]["request_id"] == 6 and one_bar[0]["period_return"] == 0.0


def test_slices_keep_full_history_indicators(spark, silver):
    r = requests(spark, [(1, "A", date(2024, 1, 4), date(2024, 1, 5))])
    rows = req.slice_rows(r, silver).where("ticker = 'A'").orderBy("date").collect()
    assert [x["date"].day for x in rows] == [4, 5]
    assert [x["rsi_14"] for x in rows] == [96.2963, 96.7191]


def test_zones(spark, silver):
    r = requests(spark, [(1, "a", None, None)])
    zones = [x["zone"] for x in req.rsi_zones(r, silver).where("ticker = 'a'").orderBy("date").collect()]
    assert zones == [None, "overbought", "overbought"]


def test_slice_plan_has_no_cartesian_product(spark, silver):
    text = plan_text(req.slice_rows(requests(spark, [(1, "A", None, None)]), silver))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
