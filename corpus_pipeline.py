"""The corpus pipeline: from landed documents to token ids for training.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame.  All but the last
return the columns of the documents they keep; ``root`` holds the other tables, such
as the benchmark.  ``run`` stores every stage's result in the session's shared folder
and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.llm import bpe, contamination, language, near_copies, quality
from candela.llm.common import read_table, stored

STAGES = [
    ("language identification", language.keep_identified),
    ("quality rules", quality.keep_good),
    ("near copies", near_copies.keep_first_copies),
    ("benchmark decontamination", contamination.keep_uncontaminated),
    ("token ids", bpe.encode_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The ids and decoded text of every document that all stages keep."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
