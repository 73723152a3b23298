"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("landed_bars", "panel_downloads", "download_runs", "report_requests")


def duck_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            v = pd.Timestamp(v)
            return (v.tz_localize(None) if v.tzinfo is not None else v).to_pydatetime()
        except (TypeError, ValueError):
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= max(tol * max(abs(fa), abs(fb)), tol)
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, keys, tol=1e-9, tie=1.0001e-4, max_tie_share=0.002):
    """Return a list of problems (empty when the results agree).

    Doubles agree within ``tol`` (relative, or absolute near 0).  A rounded
    value may differ by one unit in its last place (``tie``) on a rare
    rounding tie; such differences may touch at most ``max_tie_share`` of rows.
    """
    problems = []
    s = spark_df.toPandas()
    cols = list(s.columns)
    if list(duck_df.columns) != cols:
        return [f"columns differ: spark {cols} vs duckdb {list(duck_df.columns)}"]
    if len(s) != len(duck_df):
        problems.append(f"row counts differ: spark {len(s)} vs duckdb {len(duck_df)}")
    def rows(df):
        out = {}
        for rec in df.itertuples(index=False, name=None):
            r = tuple(_norm(v) for v in rec)
            k = tuple(r[cols.index(c)] for c in keys) if keys else r
            out.setdefault(k, []).append(r)
        return out
    sr, dr = rows(s), rows(duck_df)
    missing = [k for k in dr if k not in sr]
    extra = [k for k in sr if k not in dr]
    if missing:
        problems.append(f"{len(missing)} keys only in duckdb, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} keys only in spark, e.g. {extra[:3]}")
    ties = 0
    bad = []
    for k, srows in sr.items():
        drows = dr.get(k)
        if drows is None:
            continue
        if len(srows) != len(drows):
            bad.append((k, "multiplicity"))
            continue
        for a, b in zip(sorted(srows, key=repr), sorted(drows, key=repr)):
            for c, x, y in zip(cols, a, b):
                if _close(x, y, tol):
                    continue
                if _close(x, y, 0) is False and isinstance(x, float) and isinstance(y, float) and abs(x - y) <= tie:
                    ties += 1
                    continue
                bad.append((k, c, x, y))
    if bad:
        problems.append(f"{len(bad)} value mismatches, e.g. {bad[:5]}")
    if ties > max(1, max_tie_share * max(1, len(s))):
        problems.append(f"{ties} last-place differences in {len(s)} rows")
    return problems
