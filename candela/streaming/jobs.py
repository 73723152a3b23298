"""Streaming queries over landed run files, Bronze changes and dashboard requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela import schemas
from candela.operators import requests as req
from candela.operators.merge import BronzeTable, SilverTable

log = logging.getLogger("candela")

CHANGE_SCHEMA = "ticker string, date date"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:09d}"


def bronze_stream(
    spark: SparkSession,
    landing: str,
    table: BronzeTable,
    checkpoint: str,
    changes: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge landed run files into ``table`` as they arrive.

    Files are read with the declared landed schema.  Each micro-batch is merged
    by the newest-delivery rule, so an older delivery arriving late never
    replaces a newer one.  Then the keys that the batch won are appended to
    ``changes`` (one folder per batch) for the Silver stream to consume.  A batch
    that stopped anywhere in between is merged again, which changes nothing, and
    names the same keys again, which only refreshes their tickers once more.
    """
    source = (
        spark.readStream.schema(schemas.LANDED_BARS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.add(batch)
        if changes is not None:
            table.keys_won_by(batch).write.mode("append").parquet(_batch_dir(changes, batch_id))
        log.info("bronze batch %d merged", batch_id)

    writer = source.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silver_stream(
    spark: SparkSession,
    changes: str,
    bronze: BronzeTable,
    silver: SilverTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Recompute the Silver rows of every ticker whose Bronze rows changed.

    A changed bar for an old date changes every later indicator of its ticker,
    so the whole ticker is recomputed from the current Bronze.  Recomputing a
    ticker twice gives the same rows, which makes a replayed batch harmless.
    It may run beside the Bronze stream: changes are named only once Bronze holds
    them, and Bronze rows are never removed.
    """
    source = spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{changes}/*")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if not silver.exists():
            silver.create(bronze.read())
        else:
            n = silver.refresh(bronze.read(), batch.select("ticker"))
            log.info("silver batch %d: %d tickers recomputed", batch_id, n)

    writer = source.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def answer_stream(
    spark: SparkSession,
    requests_dir: str,
    silver: DataFrame,
    answers: str,
    rejections: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer dashboard requests as their files arrive, against a fixed Silver table.

    Repeated request ids are dropped by the stream's own deduplication state
    (held in RocksDB, so it may outgrow memory).  Each batch writes its answers
    and rejections into folders of its own, overwritten if the batch replays.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    source = (
        spark.readStream.schema(schemas.REPORT_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(requests_dir)
        .dropDuplicates(["request_id"])
    )

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            got = req.period_kpis(batch, silver)
            got.write.mode("overwrite").parquet(_batch_dir(answers, batch_id))
            stored = spark.read.parquet(_batch_dir(answers, batch_id))
            req.request_rejections(batch, silver, stored).write.mode("overwrite").parquet(
                _batch_dir(rejections, batch_id)
            )
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders written by a stream, as one table."""
    return spark.read.schema(schema).parquet(f"{root}/batch-*")


def answer_columns() -> list[str]:
    return ["request_id", "ticker", "start_date", "end_date", "latest_close", "period_return", "volatility", "avg_volume"]


def answers_schema():
    return (
        "request_id bigint, ticker string, start_date date, end_date date, latest_close double, "
        "period_return double, volatility double, avg_volume double"
    )


def stored_answers(spark: SparkSession, answers: str) -> DataFrame:
    return read_batches(spark, answers, answers_schema()).select(*answer_columns()).where(F.col("request_id").isNotNull())
