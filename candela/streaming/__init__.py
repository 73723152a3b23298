"""Structured Streaming jobs: Bronze upserts from arriving run files, Silver
refreshes from Bronze changes, and dashboard requests answered as they arrive.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with idempotent steps (a newest-delivery merge, a recompute
of touched tickers, an overwrite of the batch's own output folder), so a
stop at any point followed by a restart loses nothing and repeats nothing.
"""

from candela.streaming.jobs import (
    answer_stream,
    bronze_stream,
    silver_stream,
)

__all__ = ["answer_stream", "bronze_stream", "silver_stream"]
