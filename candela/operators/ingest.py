"""Bronze ingest: select, reshape, adjust, deduplicate and conform landed bars.

The landed tables hold many deliveries of the same ticker-day (the benchmark
ticker is in every run), so the newest-delivery choice is a hash aggregate
with map-side partial aggregation: each task first keeps one winner per key
from its own rows, and only those winners cross the shuffle.  A copied block
of rows or a hot ticker therefore shrinks before it moves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela import schemas
from candela.functions import nan_to_null, safe_divide, whole_shares
from candela.functions.numeric import is_missing

_SHIFT = Decimal(2**63)
_SPREAD = Decimal(10**20)


def load_price_history(landed: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Landed rows of ``tickers`` dated in ``[start, end)``, every column unchanged.

    Tickers compare exactly (case and white space matter).  Both filters are
    plain predicates, so they reach the Parquet scan as pushed filters.
    """
    out = landed
    if tickers is not None:
        out = out.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") < F.lit(end).cast("date"))
    return out


def delivery_rank(time_col: str = "fetched_at", id_col: str = "run_id") -> Column:
    """One orderable number for (delivery time, run id), newest greatest.

    Packing both into a DECIMAL(38, 0) keeps the aggregation buffer fixed-width,
    which lets Spark use a hash aggregate instead of sorting every partition.
    """
    micros = F.unix_micros(F.col(time_col)).cast("decimal(38,0)")
    run = F.col(id_col).cast("decimal(20,0)") + F.lit(_SHIFT).cast("decimal(20,0)")
    return (micros * F.lit(_SPREAD).cast("decimal(21,0)") + run).cast("decimal(38,0)")


def newest_delivery(
    df: DataFrame,
    keys=("ticker", "date"),
    values=("open", "high", "low", "close", "adj_close", "volume"),
    rank: Column | None = None,
) -> DataFrame:
    """Keep, for each key, the values of the row with the greatest delivery rank.

    The newest delivery wins even where its values are missing.  Rows with
    equal rank are copies, so which of them is taken does not matter.
    """
    rank = delivery_rank() if rank is None else rank
    values = [v for v in values if v in df.columns]
    ranked = df.select(*keys, *values, rank.alias("_rank"))
    return ranked.groupBy(*keys).agg(
        *[F.max_by(v, "_rank").alias(v) for v in values],
        F.max("_rank").alias("_rank"),
    )


def adjust_ohlc(df: DataFrame) -> DataFrame:
    """Scale open, high and low by ``adj_close / close`` and make ``adj_close`` the close.

    The ratio is NULL when either price is missing (NaN counts as missing) or
    the close is 0.  Volume is not adjusted.
    """
    close = nan_to_null("close")
    adj = nan_to_null("adj_close")
    ratio = safe_divide(adj, close)
    adjusted = {c: nan_to_null(c) * ratio for c in ("open", "high", "low")}
    adjusted["close"] = adj
    if "volume" in df.columns:
        adjusted["volume"] = nan_to_null("volume")
    return df.withColumns(adjusted).drop("adj_close")


def conform_prices(df: DataFrame, keep=()) -> DataFrame:
    """Bronze column order and types: NaN prices become NULL, volume whole shares as BIGINT.

    ``keep`` names extra columns carried through unchanged after the Bronze ones.
    """
    return df.select(
        F.col("date").cast("date").alias("date"),
        F.col("ticker").cast("string").alias("ticker"),
        *[nan_to_null(c).cast("double").alias(c) for c in schemas.PRICE_FIELDS],
        whole_shares("volume").alias("volume"),
        *keep,
    )


def panel_tickers(columns) -> list[str]:
    """Tickers of a wide panel: the text after the first underscore of each field column."""
    seen: list[str] = []
    for c in columns:
        field, sep, ticker = c.partition("_")
        if sep and field in schemas.PANEL_FIELDS and ticker not in seen:
            seen.append(ticker)
    return seen


def unpivot_prices(wide: DataFrame, keep_empty: bool = False, id_cols=("run_id", "date")) -> DataFrame:
    """One row per panel row and ticker, the five values copied unchanged.

    A ticker slot whose five values are all NULL or NaN is dropped unless
    ``keep_empty``; repeated panel rows give repeated output rows.  The slots are
    exploded with ``inline`` in the same stage as the scan, so no shuffle.
    """
    tickers = panel_tickers(wide.columns)
    ids = [c for c in id_cols if c in wide.columns]
    slots = F.array(
        *[
            F.struct(
                F.lit(t).alias("ticker"),
                *[wide[f"`{f}_{t}`"].cast("double").alias(f) for f in ("open", "high", "low", "close", "volume")],
            )
            for t in tickers
        ]
    )
    out = wide.select(*ids, F.inline(slots))
    if not keep_empty:
        present = [~is_missing(f) for f in ("open", "high", "low", "close", "volume")]
        any_value = present[0]
        for p in present[1:]:
            any_value = any_value | p
        out = out.where(any_value)
    return out.select(*ids, "ticker", "open", "high", "low", "close", "volume")


def bronze_from_landed(landed: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Bronze rows (without ``loaded_at``) from landed bars: filter, newest delivery, adjust, conform."""
    picked = newest_delivery(load_price_history(landed, tickers, start, end))
    return conform_prices(adjust_ohlc(picked))


def bronze_from_wide(wide: DataFrame, runs: DataFrame) -> DataFrame:
    """Bronze rows (without ``loaded_at``) from already adjusted wide panels.

    Each entry takes the request time of its run; the newest run wins per
    ticker-day.  The run table holds one row per request, far smaller than the
    panels, and the join leaves the broadcast decision to adaptive execution.
    """
    long = unpivot_prices(wide)
    timed = long.join(runs.select("run_id", "requested_at"), "run_id", "left")
    picked = newest_delivery(
        timed,
        values=("open", "high", "low", "close", "volume"),
        rank=delivery_rank("requested_at", "run_id"),
    )
    return conform_prices(picked)
