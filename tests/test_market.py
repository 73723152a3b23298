"""Figures over all tickers, quantiles of returns and signal sequences against plain counts."""

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candela.operators import follow_up, market
from candela.operators import requests as req
from candela.plans import history, reports
from candela.plans.layers import Layers


def test_quantiles_keep_their_error_in_rank(spark, data_dir):
    root = str(data_dir / "odd")
    got = {(r.request_id, r.ticker): r for r in reports.period_return_quantiles(spark, root).collect()}
    slices = defaultdict(list)
    rows = req.slice_rows(spark.read.parquet(f"{root}/report_requests.parquet"), Layers(spark, root).silver(), ["daily_return_pct"])
    for r in rows.where("daily_return_pct IS NOT NULL").collect():
        slices[r.request_id, r.ticker].append(r.daily_return_pct)
    assert set(got) == set(slices) and max(map(len, slices.values())) > 2000
    for key, values in slices.items():
        n = len(values)
        assert got[key].returns == n and got[key].bad_day_return <= got[key].median_return
        for q, v in ((0.5, got[key].median_return), (0.05, got[key].bad_day_return)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n and sum(x < v for x in values) <= (q + 0.01) * n


def test_peers_do_not_depend_on_blocks(spark, data_dir, monkeypatch):
    prices = history.rebased_prices(spark, str(data_dir / "odd"))
    whole = {(r.ticker, r.rank): (r.peer, round(r.correlation, 9), r.common_days) for r in market.closest_peers(prices).collect()}
    monkeypatch.setattr(market, "BLOCK", 7)
    assert {(r.ticker, r.rank): (r.peer, round(r.correlation, 9), r.common_days) for r in market.closest_peers(prices).collect()} == whole
    assert len(whole) > 10


def test_blocks_hand_on_closest_peers_only():
    """Made-up returns of 40 tickers over 80 days, the last ticker with 30 days."""
    rng, days = np.random.default_rng(2), np.arange(80)
    own = rng.normal(size=(40, 80)) + rng.normal(size=80)
    part = pd.DataFrame({"ticker": [f"T{k:02d}" for k in range(40)], "block": np.arange(40) % 2, "first": 0, "second": 1,
                         "days": [days] * 39 + [days[:30]], "own": [*own[:39], own[39, :30]]})
    found = market._closest(part, 5, 50)
    assert (found.groupby("ticker").size() == 5).all() and set(found["ticker"]) == set(part["ticker"][:39])
    whole = np.corrcoef(own[:39])
    for ticker, peers in found.groupby("ticker"):
        k = int(ticker[1:])
        assert peers["correlation"].to_numpy() == pytest.approx(np.sort(whole[k, 1 - k % 2::2])[::-1][:5])


def contains(sequence, pattern):
    at = 0
    for step in pattern:
        while at < len(sequence) and not set(step) <= sequence[at]:
            at += 1
        if at == len(sequence):
            return False
        at += 1
    return True


def test_signal_sequences_equal_a_plain_count(spark):
    """Signals made up for the test, over months in which several fall on one day."""
    events = [(ticker, f"2024-0{month}-{day:02d}", line, "up" if (month + day) % 2 else "down")
              for ticker in "AB" for month in range(1, 9) for day, line in ((3, "x"), (3, "y"), (5 + month, "x"), (20, "y"), (21, "x"))
              if (month * day + ord(ticker)) % 3]
    rows = spark.createDataFrame(events, "ticker string, date string, line string, direction string").withColumn("date", F.to_date("date"))
    months = defaultdict(lambda: defaultdict(set))
    for ticker, day, line, direction in events:
        months[ticker, day[:7]][day].add(f"{line} {direction}")
    sequences = [[days[d] for d in sorted(days)] for days in months.values()]
    names = sorted({n for s in sequences for day in s for n in day})
    steps = {k: list(combinations(names, k)) for k in (1, 2, 3)}
    patterns = [p for sizes in ((1,), (2,), (3,), (1, 1), (1, 2), (2, 1), (1, 1, 1)) for p in product(*[steps[k] for k in sizes])]
    counts = {" > ".join(" + ".join(step) for step in p): (sum(map(len, p)), sum(contains(s, p) for s in sequences)) for p in patterns}
    want = {p: (*c, len(sequences)) for p, c in counts.items() if c[1] >= 0.15 * len(sequences)}
    got = {r.pattern: (r.events, r.support, r.sequences) for r in market.signal_sequences(rows, support=0.15).collect()}
    assert got == want and len(want) > 10
    assert market.signal_sequences(rows.limit(0)).count() == 0


def test_versions_of_a_bar(spark):
    """Made-up deliveries: the second repeats a row, the third has no close for the first day."""
    rows = [(1, "A", 1, 10.0, 1), (2, "A", 1, 11.0, 2), (2, "A", 1, 11.0, 2), (3, "A", 1, float("nan"), 3), (3, "A", 2, 12.0, 3)]
    landed = spark.createDataFrame(rows, "run_id long, ticker string, date int, adj_close double, at long").select(
        "run_id", "ticker", F.date_from_unix_date("date").alias("date"), "adj_close", F.timestamp_seconds("at").alias("fetched_at"))
    got = sorted((r.date.day, r.close or 0, r.since, r.until) for r in follow_up.bar_versions(landed).collect())
    assert got == [(2, 0, 3, None), (2, 10, 1, 2), (2, 11, 2, 3), (3, 12, 3, None)]
