from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from candela.llm import quality

ODD_TEXTS = [
    None, "", " \t\n", "one", "one two", "a b c", "a b c a b c", "x y z\x0b\x0cw\r\nq", "a a a a a",
    "same line\nother\nsame line\n\n\n same line\nsame line", "# * | <b> $5 & more %", "\n\nend\n",
    "é ü ñ 漢字 漢字 漢字 漢字 漢字", "b c d x b c d y c d x b", "!" * 30, "word " * 3000,
]


def measured(text):
    """The measurements by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def random_texts():
    rng = random.Random(5)
    return [" ".join(rng.choice("abcd") + rng.choice(["", "\n", "x"]) for _ in range(rng.randint(0, 120)))
            for _ in range(60)]


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measurements_equal_plain_loops(spark):
    texts = ODD_TEXTS + random_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in quality.ledger(docs).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert quality.ledger(docs).count() == 3
    assert quality.apply_policy(quality.ledger(docs.limit(0))).count() == 0
    assert quality.ablation(quality.ledger(docs.limit(0))).count() == 0


def test_policies_and_ablation_read_the_same_bits(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    texts = [prose, "short", "same three words " * 40, " ".join(f"w{i}###" for i in range(80)), prose + "\n" + prose]
    entries = quality.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in quality.apply_policy(quality.apply_policy(entries), quality.BASE, "base").collect()}
    assert [rows[i].kept for i in range(5)] == [True, False, False, False, False]
    assert [rows[i].base for i in range(5)] == [True, False, False, True, False]
    ablated = {r.rule: (r.rejected, r.rejected_alone) for r in quality.ablation(entries).collect()}
    assert ablated["few_words"] == (1, 1) and ablated["symbols"] == (1, 1)
    policy = quality.Policy("test", ("few_words", "symbols"))
    for rule in policy.rules:
        rest = quality.Policy("test", tuple(r for r in policy.rules if r != rule))
        back = (quality.apply_policy(entries, rest).filter(F.col("kept")).count()
                - quality.apply_policy(entries, policy).filter(F.col("kept")).count())
        assert {r.rule: r.rejected_alone for r in quality.ablation(entries, policy).collect()}[rule] == back


def test_filter_keeps_all_columns(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, prose, 7, "k"), (2, "short", 8, "k")],
                                 "doc_id long, text string, failed_rules int, words string")
    kept = quality.keep_good(spark, docs, "")
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
