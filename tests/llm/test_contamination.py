from __future__ import annotations

import random
import re

import pytest

from candela.llm import contamination


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_found_items_equal_those_of_all_pairs(spark):
    """Made-up items put whole, cut short or changed into short and long documents."""
    rng = random.Random(8)
    prose = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n)]
    items = [(i, " ".join(prose(rng.choice([5, 9, 15, 40, 200])))) for i in range(30)] + [(30, "too short"), (31, None), (None, "a b c d e")]
    docs = [(0, None), (1, ""), (2, "Too short!")]
    for i in range(3, 160):
        words = prose(rng.choice([0, 10, 300, 5000]))
        said = items[rng.randrange(30)][1].split()
        kept = said[:round(len(said) * rng.choice([0.5, 0.8, 0.9, 1, 1]))]
        if rng.random() < 0.3:
            kept[rng.randrange(len(kept))] = "zz"
        at = rng.randint(0, len(words))
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words[:at] + [w.upper() for w in kept] + words[at:])))
    want = {}
    for d, text in docs:
        have = grams(text)
        for i, said in items:
            if said and (own := grams(said)) and len(own & have) >= 0.8 * len(own):
                want[d, i] = len(own & have) / len(own)
    found = contamination.find_items(
        spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, hashes string"),
        spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.containment for r in found.collect()}
    assert {k: v for k, v in got.items() if k[1] is not None} == pytest.approx({k: v for k, v in want.items() if k[1] is not None})
    assert len(got) > 50 and got[2, 30] == 1


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "A b, c d e!")], "item_id long, text string")
    assert [tuple(r) for r in contamination.find_items(docs, items).collect()] == [(1, 7, 1.0)]
    assert contamination.find_items(docs, items.limit(0)).count() == 0
    assert contamination.find_items(docs.limit(0), items).count() == 0


def test_documents_without_an_id_are_searched_and_removed(spark, tmp_path):
    """Made-up rows; two of them share an id, and only one of these holds the item."""
    spark.createDataFrame([(7, "a b c d e")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "x a b c d e"), (None, "clean"), (1, "a b c d e"), (1, "clean too"), (2, None)]
    kept = contamination.keep_uncontaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, "clean"), (1, "clean too"), (2, None)], key=str)
