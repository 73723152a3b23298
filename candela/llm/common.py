"""Helpers the corpus operators share: reading, storing intermediate tables, words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.sources.tables import table_path
from candela.sources.workspace import new_run_dir

# White space that separates words; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a stored table that may be broadcast: a few dozen MB at most.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the session's shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read instead of a re-run.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_with_row_keys(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` stored with a bigint column that no two rows share, and that column's name, which ``df`` does not use.

    Tells rows apart where ids are missing or repeated; storing it keeps the keys the same in every read.
    """
    name = "_row"
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return stored(df.withColumn(name, F.monotonically_increasing_id()), label), name


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """``df`` marked for broadcast when it was counted to hold at most ``max_rows`` rows.

    Meant for stored tables of narrow rows, whose count is read from file footers.
    Rows that hold lists give their length as ``weight``.
    """
    size = df.count() if weight is None else df.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= max_rows else df


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


class Recent(dict):
    """Computed values of recently asked texts, at most ``2 * size`` of them and ``2 * room`` characters or bytes of keys.

    When a generation is full it becomes the old one, which is dropped when the next
    is full; keys asked for again move on.  Keys longer than ``longest`` are computed
    each time, so texts without white space do not pile up.
    """

    def __init__(self, compute: Callable, size: int, room: int = 1 << 24, longest: int = 1 << 12):
        super().__init__()
        self.compute, self.size, self.room, self.longest, self.old, self.used = compute, size, room, longest, {}, 0

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.compute(key)
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size or self.used >= self.room:
            self.old, self.used = dict(self), 0
            self.clear()
        self.used += len(key)
        self[key] = value
        return value


# What this Python worker keeps for later tasks, by the name "value", and what it was built from, by "of".
_KEPT: dict = {}


def kept(of: object, build: Callable) -> object:
    """``build()``, or what it gave an earlier task of this Python worker for an equal ``of``.

    Workers serve one operator after another, so only the latest value is kept.
    """
    if _KEPT.get("of") != of:
        _KEPT.clear()
        _KEPT.update(of=of, value=build())
    _KEPT["used"] = True
    return _KEPT["value"]


def begun(start: Callable) -> Callable:
    """``start()`` at the beginning of a task; what the worker kept for another operator is dropped."""
    _KEPT["used"] = False
    work = start()
    if not _KEPT["used"]:
        _KEPT.clear()
    return work


def release_memory() -> None:
    """Give memory that a task no longer uses back to the system; the worker itself lives on."""
    import ctypes

    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_texts(docs: DataFrame, key: str, text: str, columns: str, start: Callable, rows: int = 512) -> DataFrame:
    """``docs[key]`` with new ``columns`` computed from whole texts in Python, partition by partition.

    ``start()`` runs once per task and returns a function from a list of texts
    (NULL as "") to one Arrow-convertible list per column.  At most ``rows``
    texts are held as Python strings at a time.  No row is added, lost or moved.
    """
    picked = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(key, picked.schema["key"].dataType), *T._parse_datatype_string(columns)])

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, work = to_arrow_schema(schema), begun(start)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = work(part.column(1).to_pylist())
                arrays = [pa.array(x, field.type) for x, field in zip(made, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *arrays], schema=arrow)
        release_memory()

    return picked.mapInArrow(run, schema)
