from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm import packing
from test_tokens import texts

FOLDER = Path(os.environ["TOKENIZER_DIR"])


@pytest.mark.parametrize("name, length", [("word_bpe_49k.json", 256), ("word_bpe_49k.json", 7), ("byte_bpe_50k.json", 2048)])
def test_pieces_put_together_are_the_tokenizers_ids(spark, name, length):
    """Odd texts made up for the test, in an order that no column gives."""
    definition = (FOLDER / name).read_text()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts())], "doc_id long, text string, at int").repartition(5)
    rows = packing.cut(packing.token_line(docs, definition), length=length).orderBy("sequence_id", "offset").toPandas()
    tokenizer = Tokenizer.from_str(definition)
    for doc, pieces in rows.groupby("doc_id"):
        want = [*tokenizer.encode(texts()[doc] or "", add_special_tokens=False).ids, packing.END_ID]
        got = np.concatenate([np.frombuffer(ids, "<u4") for ids in pieces.ids])
        assert got.tolist() == want and set(pieces.doc_tokens) == {len(want)}
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert pieces.continued.tolist() == [True] * (len(pieces) - 1) + [False]
    assert rows.doc_id.nunique() == len(texts())
    place = rows.sequence_id * length + rows.offset
    assert place.tolist() == (rows.length.cumsum() - rows.length).tolist()
    assert (rows.offset + rows.length <= length).all()


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (2, None)], "doc_id long, text string").coalesce(1)
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    pieces = packing.cut(packing.token_line(docs, definition), length=4).orderBy("sequence_id", "offset")
    assert [(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in pieces.collect()] == [
        (None, 0, 2, 0, 0), (1, 0, 2, 0, 2), (1, 0, 2, 1, 0), (2, 0, 1, 1, 2)]
    assert packing.cut(packing.token_line(docs.limit(0), definition)).count() == 0


def test_table_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, "some words " * i) for i in range(5)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.packed_documents(spark, str(tmp_path))
    assert found.columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert found.agg(F.sum("length")).first()[0] == sum(2 * i + 1 for i in range(5))
