from __future__ import annotations

import random
import re

import numpy as np
import pytest

from candela.llm import near_copies
from candela.llm.components import components
from candela.llm.shingles import shingle_sets


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Smallest reachable document by comparing all pairs."""
    sets = [(doc, shingles(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in rows}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 85 * len(x | y) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {doc: (len(s), root[doc]) for doc, s in sets}


def corpus():
    """Made-up texts: chains of edits, exact copies, short and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = [None, "", " \n", "a b", "A  b", "a b c", "x y z w v", "ÄB c d e f", "äb c d e f"]
    for size in (8, 40, 120, 300):
        text = [word() for _ in range(size)]
        for _ in range(22):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 9])):
                text[rng.randrange(size)] = word()
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 700])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "k") for d, t in rows], "doc_id long, text string, keys string")
    got = near_copies.group_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = near_copies.keep_first_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.RandomState(0)
    for _ in range(300):
        one = rng.randint(0, 2**16, 40).astype(np.uint16)
        other = one.copy()
        other[rng.choice(40, near_copies.DISTANCE, False)] ^= 1
        assert np.isin(near_copies.index_keys(one), near_copies.index_keys(other)).any()


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c"), (2, "a b")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_copies.group_copies(docs).collect()), key=str)
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert near_copies.group_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    """Made-up rows with repeated, shared and missing ids."""
    rows = [(5, "a b"), (5, "a b"), (3, "c d"), (3, "e f"), (2, "e f"), (None, "g h"), (None, "g h"), (None, "c d"), (None, None), (None, "")]
    kept = near_copies.keep_first_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    want = [(5, "a b"), (3, "c d"), (2, "e f"), (None, "g h"), (None, None), (None, "")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(70, 71), (71, 70), (80, 80), (None, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, 70: 70, 71: 70, 80: 80}


def test_long_texts_are_hashed_like_short_ones():
    text = "one two three four five six " * 60_000
    long, short = list(shingle_sets([text, "One two\tthree four five six one two three four five"]))
    assert set(short) == set(long) and len(long) == 6 + 0
