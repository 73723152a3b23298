"""Small Bronze-shaped inputs built for the tests."""

from __future__ import annotations

from datetime import date, timedelta

from candela import schemas

START = date(2024, 1, 1)


def series(spark, ticker, closes, volumes=None, start=START):
    """Bronze rows: one per close, consecutive days, volume 100 times the day number."""
    rows = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes is not None else 100 * (i + 1)
        px = None if c is None else float(c)
        rows.append((start + timedelta(days=i), ticker, px, px, px, px, v))
    return spark.createDataFrame(rows, schemas.BARS)


def union(*frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
