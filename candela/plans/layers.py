"""Bronze, Silver and Gold layers built from the landed tables under ``root``.

Every layer is a stored table in one folder per ``root`` under the session's shared
folder.  Jobs that return a layer build it anew and replace the stored table.  Jobs
that only read a layer take the stored table while the landed files are those it was
built from, and build it otherwise.  Bronze is stored only when a job asks for it;
other jobs use its plan and skip the extra write.  Every row of one build shares one
load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.operators import features as feat
from candela.operators import indicators as ind
from candela.operators import ingest
from candela.sources import (
    content_mark,
    input_mark,
    load_time,
    read_source,
    replace_table,
    stored_table,
    table_dir,
    tasks_for,
    with_load_time,
)

# In the order in which they build on each other.
LAYERS = ("bronze_prices", "silver_prices", "gold_ticker_summary", "gold_ml_features")
SILVER_COLUMNS = [f.name for f in schemas.SILVER.fields]
BRONZE_COLUMNS = [f.name for f in schemas.BRONZE.fields]


def bronze_frame(landed: DataFrame, tickers=None, start=None, end=None, loaded_at=None) -> DataFrame:
    """Bronze rows with their shared load time, not yet stored."""
    rows = ingest.bronze_from_landed(landed, tickers, start, end)
    return with_load_time(rows, loaded_at).select(*BRONZE_COLUMNS)


def silver_frame(bronze: DataFrame, rsi_period: int = 14, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Silver rows from Bronze: windows over kept rows, recurrences over all rows, then the close filter.

    All windows partition by ticker, so Silver costs one exchange, and the
    exponential means one more for their blocks.
    """
    bars = bronze.select(*[f.name for f in schemas.BARS.fields])
    windowed = ind.silver_windows(bars)
    full = ind.technical_indicators(windowed, rsi_period, fast, slow, signal)
    return full.where(F.col("close").isNotNull()).select(*SILVER_COLUMNS)


class Layers:
    """The stored layers over the landed tables under ``root``.

    A choice of tickers or dates has tables of its own.  Bars given as ``bars`` take the
    place of the landed files; their content tells whether they changed.
    """

    def __init__(self, spark: SparkSession, root: str, out_dir: str | None = None, tickers=None, start=None, end=None,
                 bars: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.out_dir = out_dir or table_dir(spark, root, tickers, start, end)
        self.tickers, self.start, self.end, self.bars = tickers, start, end, bars
        self.loaded_at = load_time()
        self._tables: dict[str, DataFrame] = {}
        self._mark: str | None = None
        self._landed_rows: int | None = None

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def landed(self) -> DataFrame:
        return read_source(self.spark, self.root, "landed_bars") if self.bars is None else self.bars

    def landed_rows(self) -> int:
        """The number of landed bars, which no layer exceeds."""
        if self._landed_rows is None:
            self._landed_rows = self.landed().count()
        return self._landed_rows

    def mark(self) -> str:
        """Identifies the landed bars, as first seen by this object."""
        if self._mark is None:
            self._mark = input_mark(self.spark, self.root, "landed_bars") if self.bars is None else content_mark(self.bars)
        return self._mark

    def _rows(self, name: str) -> DataFrame:
        """The plan that builds a layer."""
        return {
            "bronze_prices": lambda: bronze_frame(self.landed(), self.tickers, self.start, self.end, self.loaded_at),
            "silver_prices": lambda: silver_frame(self.bronze_rows()),
            "gold_ticker_summary": lambda: feat.ticker_summary(self.table("silver_prices")),
            "gold_ml_features": lambda: feat.ml_features(self.table("silver_prices")),
        }[name]()

    def rebuild(self, name: str) -> DataFrame:
        """Build a layer, replace its stored table and return that."""
        mark, rows = self.mark(), self._rows(name)
        with tasks_for(self.spark, self.landed_rows()):
            self._tables[name] = replace_table(rows, self.path(name), mark=mark)
        return self._tables[name]

    def _current(self, name: str) -> DataFrame | None:
        """The stored table, if it was built from the present landed files."""
        if name not in self._tables:
            stored = stored_table(self.spark, self.path(name), self.mark())
            if stored is None:
                return None
            self._tables[name] = stored
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        """The stored layer, built first unless it is current."""
        current = self._current(name)
        return self.rebuild(name) if current is None else current

    def bronze_rows(self) -> DataFrame:
        """Bronze rows, dealt by ticker: the stored table if it is current, else the plan that builds it."""
        current = self._current("bronze_prices")
        rows = self._rows("bronze_prices") if current is None else current
        return ind.dealt_by_ticker(rows, self.landed_rows())

    def silver(self) -> DataFrame:
        return self.table("silver_prices")

    def gold_summary(self) -> DataFrame:
        return self.table("gold_ticker_summary")

    def gold_features(self) -> DataFrame:
        return self.table("gold_ml_features")

    def refresh(self) -> dict[str, int]:
        """Rebuild all four tables in order and return their row counts."""
        return {name: self.rebuild(name).count() for name in LAYERS}

    def keep_current(self) -> tuple[bool, dict[str, int]]:
        """Rebuild the four tables unless all were built from the present landed bars; whether they were, and their row counts."""
        updated = any(self._current(name) is None for name in LAYERS)
        return updated, self.refresh() if updated else {name: self.table(name).count() for name in LAYERS}
