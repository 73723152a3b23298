from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    """Made-up documents, one for every reason to drop a document."""
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=rng.randint(1, 4))) for _ in range(n))
    clean = [prose(rng.randint(60, 300)) for _ in range(40)]
    item = prose(30)
    dropped = ["12345 " * 60, None, "too short", "same words again " * 40, clean[0], clean[3] + " end", f"{prose(90)} {item} {prose(90)}"]
    rows = [(i, t, "xx", "s", i) for i, t in enumerate(clean + dropped)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, text_id int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(clean)))
    assert all(len(r.ids) % 4 == 0 and r.decoded for r in got)


def test_empty_tables_and_clashing_columns(spark, tmp_path):
    """Made-up rows with an extra column and repeated or missing ids."""
    schema = "doc_id long, text string, lang string, _row string"
    text = " ".join(f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "so", "ne", "pa") for b in ("na", "vo", "xi", "du", "ge", "fo", "te", "qua"))
    rows = [(1, text, "xx", "a"), (1, text.upper(), "xx", "b"), (None, text.replace("o", "e"), "xx", "c"), (None, None, None, None)]
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/some/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{tmp_path}/some")
        assert docs.columns == ["doc_id", "text", "lang", "_row"]
    assert sorted(r["_row"] for r in docs.collect()) in (["a", "c"], ["b", "c"])
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
