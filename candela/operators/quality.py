"""Audits of what landed: per-run defects, request checks, revisions and lateness.

Every audit aggregates first on fine keys (run, ticker, date) with map-side
partial aggregation, so a run that lands a block twice or a ticker delivered
by every run shrinks before it crosses a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela import schemas
from candela.functions import is_missing, nan_to_null
from candela.operators.ingest import delivery_rank, panel_tickers


def landing_quality(landed: DataFrame) -> DataFrame:
    """Defect counts per landed run; repeated rows count every time."""
    vol = F.col("volume")
    per_day = landed.groupBy("run_id", "ticker", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_missing("close")).alias("missing_close"),
        F.count_if(is_missing("volume")).alias("missing_volume"),
        F.count_if(~is_missing("volume") & (vol != F.floor(vol).cast("double"))).alias("fractional_volume"),
        F.count_if(F.col("close") == F.lit(0.0)).alias("zero_close"),
        F.count_if(nan_to_null("high") < nan_to_null("low")).alias("inverted_range"),
    )
    per_ticker = per_day.groupBy("run_id", "ticker").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.sum(c).alias(c) for c in ("missing_close", "missing_volume", "fractional_volume", "zero_close", "inverted_range")],
    )
    runs = per_ticker.groupBy("run_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("tickers"),
        (F.sum("rows") - F.sum("days")).alias("duplicate_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *[F.sum(c).alias(c) for c in ("missing_close", "missing_volume", "fractional_volume", "zero_close", "inverted_range")],
    )
    return runs.select(
        "run_id",
        *[F.col(c).cast("bigint").alias(c) for c in (
            "rows", "tickers", "duplicate_rows", "missing_close", "missing_volume",
            "fractional_volume", "zero_close", "inverted_range")],
        "first_date",
        "last_date",
    )


def _value_columns(wide: DataFrame) -> dict[str, list[str]]:
    tickers = panel_tickers(wide.columns)
    return {t: [f"{f}_{t}" for f in schemas.PANEL_FIELDS if f"{f}_{t}" in wide.columns] for t in tickers}


def panel_quality(wide: DataFrame) -> DataFrame:
    """Defect counts per wide panel run: repeated dates, empty rows, missing cells, tickers present."""
    by_ticker = _value_columns(wide)
    cells = [c for cols in by_ticker.values() for c in cols]
    missing = [is_missing(wide[f"`{c}`"]).cast("int") for c in cells]
    missing_cells = sum(missing[1:], missing[0]) if missing else F.lit(0)
    present = {t: F.max((~_all_missing(wide, cols)).cast("int")) for t, cols in by_ticker.items()}
    per_date = wide.groupBy("run_id", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.lit(len(cells)) == missing_cells).alias("empty_rows"),
        F.sum(missing_cells).alias("missing_cells"),
        *[p.alias(f"_p_{i}") for i, p in enumerate(present.values())],
    )
    flags = [F.max(f"_p_{i}") for i in range(len(present))]
    tickers_present = sum(flags[1:], flags[0]) if flags else F.lit(0)
    return per_date.groupBy("run_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.sum("empty_rows").cast("bigint").alias("empty_rows"),
        F.sum("missing_cells").cast("bigint").alias("missing_cells"),
        tickers_present.cast("int").alias("tickers_present"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _all_missing(wide: DataFrame, cols):
    out = None
    for c in cols:
        m = is_missing(wide[f"`{c}`"])
        out = m if out is None else (out & m)
    return out


def panel_delivered(wide: DataFrame) -> DataFrame:
    """Per panel run: the tickers with any non-missing value, and the row count."""
    by_ticker = _value_columns(wide)
    delivered = [F.when(F.max((~_all_missing(wide, cols)).cast("int")) == 1, F.lit(t)) for t, cols in by_ticker.items()]
    return wide.groupBy("run_id").agg(
        F.array_compact(F.array(*delivered)).alias("delivered"), F.count(F.lit(1)).alias("rows"))


def bars_delivered(landed: DataFrame) -> DataFrame:
    """Per bars run: the distinct tickers landed and the row count."""
    per_ticker = landed.groupBy("run_id", "ticker").agg(F.count(F.lit(1)).alias("n"))
    return per_ticker.groupBy("run_id").agg(
        F.collect_list("ticker").alias("delivered"), F.sum("n").alias("rows")
    )


def run_audit(runs: DataFrame, landed: DataFrame, wide: DataFrame) -> DataFrame:
    """Each download request checked against what landed in its feed's table.

    A run's delivered list is bounded by the symbols it requested plus any
    extras the vendor sent, so collecting it per run stays small.
    """
    got = bars_delivered(landed).withColumn("_feed", F.lit("bars")).unionByName(
        panel_delivered(wide).withColumn("_feed", F.lit("panel"))
    )
    joined = runs.join(got, (runs["run_id"] == got["run_id"]) & (runs["feed"] == got["_feed"]), "left")
    requested = F.array_distinct("tickers")
    delivered = F.coalesce(F.col("delivered"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(requested, delivered))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    status = F.col("status")
    consistent = (
        ((status == "failed") & (rows == 0))
        | ((status == "partial") & (F.size(missing) > 0))
        | ((status == "ok") & (F.size(missing) == 0) & (rows > 0))
    )
    return joined.select(
        runs["run_id"],
        "feed",
        "status",
        F.size(requested).cast("int").alias("requested"),
        F.size(delivered).cast("int").alias("delivered"),
        missing.alias("missing"),
        rows.alias("rows"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def revised_bars(landed: DataFrame) -> DataFrame:
    """Ticker-days delivered with two or more distinct value tuples.

    NaN counts as NULL, and two NULLs are equal.  A run's copies of a row count once.
    Rows first collapse to one per run, then to one per version, each with partial
    aggregation, so no distinct count is needed.
    """
    values = [nan_to_null(c).alias(c) for c in ("open", "high", "low", "close", "adj_close", "volume")]
    fetched = F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at")
    per_run = landed.groupBy("ticker", "date", "run_id", *values).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    versions = per_run.groupBy("ticker", "date", "open", "high", "low", "close", "adj_close", "volume").agg(
        F.count("*").alias("runs"), *fetched)
    days = versions.groupBy("ticker", "date").agg(
        F.sum("runs").alias("runs"), F.count("*").alias("versions"), *fetched, F.count("close").alias("_closes"),
        (F.min("close") != F.max("close")).alias("_moved"))
    some_missing = (F.col("_closes") > 0) & (F.col("_closes") < F.col("versions"))
    return days.where("versions >= 2").select(
        "ticker", "date", "runs", "versions", "first_fetched_at", "last_fetched_at",
        (some_missing | F.coalesce("_moved", F.lit(False))).alias("close_changed"))


def late_rows(landed: DataFrame) -> DataFrame:
    """Per run and ticker, rows dated on or before what strictly earlier deliveries covered.

    Rows first collapse to (ticker, run, date) counts.  Coverage before each
    delivery is a running maximum over the per-(ticker, run) latest dates,
    ordered by delivery time with a RANGE frame that stops one microsecond
    earlier, so runs landing at the same instant never cover each other.
    That window holds one row per run of a ticker, not one per bar.
    """
    per_date = landed.groupBy("ticker", "run_id", "fetched_at", "date").agg(F.count(F.lit(1)).alias("n"))
    per_run = per_date.groupBy("ticker", "run_id", "fetched_at").agg(
        F.max("date").alias("_last"), F.sum("n").alias("_rows"))
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_micros("fetched_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    covered = per_run.select("ticker", "run_id", "_rows", F.max("_last").over(w).alias("_h"))
    joined = per_date.join(covered, ["ticker", "run_id"])
    late = F.col("_h").isNotNull() & (F.col("date") <= F.col("_h"))
    return joined.groupBy("run_id", "ticker").agg(
        F.max("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.max(F.when(late, F.datediff("_h", "date"))).cast("int").alias("max_lag_days"),
    )


def adjustment_events(landed: DataFrame, tolerance: float = 1e-6, split_at: float = 1.25) -> DataFrame:
    """Split and dividend dates inferred from the deliveries themselves.

    Within one delivery, ``adj_close / close`` is constant between corporate
    actions and jumps on each ex-date: by the split ratio for a split, by
    ``1 / (1 - dividend / close)`` for a dividend.  Per (ticker, date) where some
    delivery shows a jump beyond ``tolerance`` (relative): ``factor``, the ratio
    after over before as the newest such delivery shows it; ``runs``, the
    deliveries showing it; their first and last fetch times; and ``kind``:
    'split' for a factor of at least ``split_at``, 'reverse_split' for at most
    ``1 / split_at``, 'dividend' otherwise.  Bars without both prices, or with
    a zero close, are skipped, so a jump lands on the next bar that has them.

    Copies collapse per (run, ticker, date) first; the lag then runs within one
    delivery of one ticker, a window bounded by the delivery's dates.
    """
    close, adj = nan_to_null("close"), nan_to_null("adj_close")
    bars = landed.where(close.isNotNull() & adj.isNotNull() & (close != F.lit(0.0))).groupBy(
        "run_id", "ticker", "date"
    ).agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max(adj / close).alias("_ratio"),
    )
    w = Window.partitionBy("run_id", "ticker").orderBy("date")
    jumps = bars.select(
        "run_id", "ticker", "date", "fetched_at", (F.col("_ratio") / F.lag("_ratio").over(w)).alias("factor")
    ).where(F.abs(F.col("factor") - F.lit(1.0)) > F.lit(tolerance))
    events = jumps.groupBy("ticker", "date").agg(
        F.max_by("factor", delivery_rank()).alias("factor"),
        F.count(F.lit(1)).alias("runs"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    kind = (
        F.when(F.col("factor") >= F.lit(split_at), F.lit("split"))
        .when(F.col("factor") <= F.lit(1.0 / split_at), F.lit("reverse_split"))
        .otherwise(F.lit("dividend"))
    )
    return events.select("ticker", "date", "factor", kind.alias("kind"), "runs", "first_fetched_at", "last_fetched_at")


def feed_reconciliation(bars: DataFrame, panels: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Ticker-days that both feeds deliver, with each feed's newest close and volume.

    ``bars`` and ``panels`` are Bronze rows built from the long bars and from
    the wide panels.  ``close_diff`` is panel minus bars; ``agrees`` is true
    when both closes are missing, or both are present and differ by at most
    ``tolerance`` relative to the larger one.  Both inputs come out of an
    aggregation on (ticker, date), so the join reuses that partitioning.
    """
    a = bars.select("ticker", "date", F.col("close").alias("bars_close"), F.col("volume").alias("bars_volume"))
    b = panels.select("ticker", "date", F.col("close").alias("panel_close"), F.col("volume").alias("panel_volume"))
    j = a.join(b, ["ticker", "date"])
    x, y = F.col("bars_close"), F.col("panel_close")
    close_enough = F.abs(y - x) <= F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y))
    agrees = F.when(x.isNull() & y.isNull(), F.lit(True)).when(x.isNull() | y.isNull(), F.lit(False)).otherwise(
        close_enough
    )
    return j.select(
        "ticker", "date", "bars_close", "panel_close", (y - x).alias("close_diff"),
        "bars_volume", "panel_volume", agrees.alias("agrees"),
    )


def bar_repairs(landed: DataFrame) -> DataFrame:
    """Ticker-days whose newest delivery is missing values or impossible, with its ``faults``.

    ``repair_run_id`` and ``repair_close`` come from the newest delivery of the same
    ticker-day without a fault, NULL when there is none.  Zero volume is no fault.
    """
    prices = [nan_to_null(c) for c in ("open", "high", "low", "close", "adj_close")]
    found = {
        "inverted_range": nan_to_null("high") < nan_to_null("low"),
        "missing_price": reduce(or_, [p.isNull() for p in prices]),
        "missing_volume": nan_to_null("volume").isNull(),
        "zero_price": reduce(or_, [F.coalesce(p <= 0, F.lit(False)) for p in prices]),
    }
    # One bit per fault keeps the aggregation's buffer fixed-width.
    bits = sum((F.when(fault, 1 << k).otherwise(0) for k, fault in enumerate(found.values())), F.lit(0))
    rows = landed.select("ticker", "date", "run_id", nan_to_null("close").alias("close"), bits.alias("bits"),
                         delivery_rank().alias("rank"))
    sound = F.when(F.col("bits") == 0, F.col("rank"))
    days = rows.groupBy("ticker", "date").agg(
        F.max_by("run_id", "rank").alias("run_id"), F.max_by("bits", "rank").alias("bits"),
        F.max_by(F.when(F.col("bits") == 0, F.col("run_id")), sound).alias("repair_run_id"),
        F.max_by(F.when(F.col("bits") == 0, F.col("close")), sound).alias("repair_close"))
    names = F.array_compact(F.array(*[
        F.when(F.col("bits").bitwiseAND(F.lit(1 << k)) != 0, F.lit(name)) for k, name in enumerate(found)]))
    return days.where("bits != 0").select("ticker", "date", "run_id", names.alias("faults"), "repair_run_id", "repair_close")
