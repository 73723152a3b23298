"""Readers and writers for the landed inputs and the stored layers.

Inputs are always read with a declared schema (no inference, no surprises
when a vendor file changes type), so column pruning and filter pushdown reach
the Parquet scan.  Layers are written as full replacements.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela import schemas

log = logging.getLogger("candela")

# Replaced copies of a table that stay for running readers, and the copies this process wrote, oldest first, per table.
KEPT_COPIES = 2
_MADE: dict[str, list[str]] = {}
# Rows that one task reads, give or take, where the number of rows is known.
TASK_ROWS = 500_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed input table from ``root`` with its declared schema."""
    schema = schema or schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_panel(spark: SparkSession, root: str, tickers=None) -> DataFrame:
    """Read the wide panel.  Without a ticker list the file's own columns decide."""
    path = table_path(root, "panel_downloads")
    if tickers is None:
        return spark.read.parquet(path)
    return spark.read.schema(schemas.panel_schema(tickers)).parquet(path)


def input_mark(spark: SparkSession, root: str, name: str) -> str:
    """A text that changes whenever the files of a landed table do.

    Spark lists paths, lengths and times of the files; no content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
    seen = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*").alias("files"), F.sum(seen).alias("mark")).first()
    return f"files{found.files}_{found.mark}"


def content_mark(df: DataFrame) -> str:
    """A text that changes whenever the rows of ``df`` do, whatever their order."""
    seen = F.xxhash64(*df.columns).cast("decimal(38,0)")
    found = df.agg(F.count("*").alias("rows"), F.sum(seen).alias("mark")).first()
    return f"rows{found['rows']}_{found.mark}"


def load_time() -> datetime:
    """One load clock value, shared by every row of a write."""
    return datetime.now(timezone.utc)


def with_load_time(df: DataFrame, when: datetime | None = None) -> DataFrame:
    when = when or load_time()
    return df.withColumn("loaded_at", F.lit(when).cast("timestamp"))


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs planned inside read files and shuffle in enough tasks for ``rows``, never in fewer than the session asks for.

    A session's number of shuffle partitions is fixed, so the sorts and hash tables of
    their tasks would grow with the table.  Spark joins partitions that turn out small.
    """
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")
    asked = {key: spark.conf.get(key, None) for key in keys}
    for key, number in asked.items():
        least = spark.sparkContext.defaultParallelism if number is None else int(number)
        spark.conf.set(key, str(max(least, math.ceil(rows / TASK_ROWS))))
    try:
        yield
    finally:
        for key, number in asked.items():
            spark.conf.unset(key) if number is None else spark.conf.set(key, number)


def finished(spark: SparkSession, path: str, sign: str = "_SUCCESS") -> list[str]:
    """The folders in ``path`` that Spark finished writing, by name."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{sign}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().toString().removesuffix(f"/{sign}") for status in found)


def stored_table(spark: SparkSession, path: str, mark: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none or it was built from other input than ``mark`` names."""
    copies = finished(spark, path)
    if not copies or (mark is not None and not copies[-1].endswith(f"-{mark}")):
        return None
    return spark.read.parquet(copies[-1])


def replace_table(df: DataFrame, path: str, sort_keys=("ticker", "date"), mark: str = "") -> DataFrame:
    """Make ``df`` the content of the table at ``path``, log its row count and return the stored table.

    Each copy is a folder of its own, and readers take the newest finished one.  So a
    stop at any point leaves the earlier table, ``df`` may read the table it replaces, and
    running readers go on.  Copies that this process wrote are removed once two newer
    ones have replaced them.  Rows are sorted within each file by ``sort_keys``, so that
    Parquet statistics let later scans skip by ticker and date.
    """
    spark, keys = df.sparkSession, [k for k in sort_keys if k in df.columns]
    folder, written = f"{path}/{time.time_ns():020d}-{mark}", Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("rows"))
    (rows.sortWithinPartitions(*keys) if keys else rows).write.parquet(folder)
    log.info("%s: %d rows stored", path.rsplit("/", 1)[-1], written.get["rows"])
    made = _MADE.setdefault(path, [])
    made.append(folder)
    while len(made) > KEPT_COPIES + 1:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop(0))
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    return spark.read.schema(df.schema).parquet(folder)
