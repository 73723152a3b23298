from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import chat, language

# Letter sequences made up for the test: two invented languages with their own syllables.
SYLLABLES = {"aa": ["ba", "ko", "ti", "ru"], "zz": ["sch", "ung", "ört", "ein"]}


def invented(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(i, invented(lang, 80, i), lang) for i in range(120) for lang in SYLLABLES]
    docs = spark.createDataFrame([(i, t, x) for i, (_, t, x) in enumerate(rows)] + [(-1, "?", None), (-2, None, "aa")],
                                 "doc_id long, text string, lang string")
    return language.learn(docs)


def test_held_out_texts_are_identified_and_odd_ones_rejected(spark, learned):
    texts = [(invented(lang, n, f"new{n}"), lang) for lang in SYLLABLES for n in (2, 5, 300)]
    odd = [None, "", "123 !!", "漢字仮名交じり文" * 200]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([t for t, _ in texts] + odd)],
                                 "doc_id long, text string, best string")
    got = {r.doc_id: r for r in language.identify(docs, *learned).collect()}
    assert [got[i].lang_pred for i in range(len(texts))] == [x for _, x in texts]
    assert not any(got[i].rejected for i in range(len(texts)))
    assert [got[len(texts) + i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(got[len(texts) + i].rejected for i in range(4))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_probabilities_sum_to_one(learned):
    models, _ = learned
    seen = np.unique(models.levels[1][0])
    own = np.append(seen, np.uint64(65530))
    for context in (models.levels[4][0][5] >> np.uint64(16), np.uint64(0)):
        for k in range(len(models.languages)):
            total = 0.0
            for c in own:
                wanted, value = np.array([(context << np.uint64(16)) | c], np.uint64), 0.0
                for n in range(4, 0, -1):
                    at, there = language._find(models.levels[n][0], wanted)
                    if there[0]:
                        value += models.levels[n][1][at[0], k]
                        break
                    at, there = language._find(models.rests[n][0], wanted >> np.uint64(16))
                    value += models.rests[n][1][at[0], k] if there[0] else 0
                    wanted = wanted & language.MASKS[n - 1] if n > 1 else wanted
                else:
                    value += models.floor
                total += np.exp(value)
            assert total == pytest.approx(1, abs=1e-3)


def test_without_labels_no_language_is_named_or_rejected(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, "1", None), (3, None, None)], "doc_id long, text string, lang string")
    got = language.identify(docs, *language.learn(docs)).collect()
    assert [(r.doc_id, r.lang_pred, r.rejected) for r in got] == [(1, "und", False), (2, "und", True), (3, "und", True)]


def test_a_language_with_one_document_is_learned(spark):
    rows = [(i, invented("aa", 80, i), "aa") for i in range(20)] + [(1000, invented("zz", 80, 1), "zz")]
    for shift in range(4):
        docs = spark.createDataFrame([(i + shift, t, x) for i, t, x in rows], "doc_id long, text string, lang string")
        assert language.learn(docs)[0].languages == ["aa", "zz"]


def test_table_of_documents(spark, tmp_path):
    rows = [(i, invented(lang, 60, i), lang) for i, lang in enumerate(["aa", "zz"] * 40)] + [(80, None, "aa")]
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/a/documents.parquet")
    got = {r.doc_id: r for r in language.document_languages(spark, f"{tmp_path}/a").collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, _ in rows)
    assert all(got[i].lang_pred == lang for i, text, lang in rows if text) and got[80].lang_pred == "und"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert language.document_languages(spark, f"{tmp_path}/b").count() == 0


# Chat turns made up for the test.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "a <|im_end|>\n<\\|x <\\\\| |> end"), (1, 2, None, None), (2, None, "user", ""),
         (2, 1, "assistant", "one"), (2, 1, "assistant", "one"), (3, 0, "odd\nrole<|im_start|>", "é" * 3000), (None, 0, "user", "x")]


def test_conversations_read_back_as_they_were(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("body", F.lit(1))
    got = {r.conv_id: r for r in chat.summarize(chat.format_turns(turns, chat.text_parts(F.col("text")))).collect()}
    for conv in {t[0] for t in TURNS}:
        rows = [t for t in TURNS if t[0] == conv]
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in rows)
        learned = "".join(t[3] or "" for t in rows if t[2] == "assistant")
        assert got[conv].n_turns == len(rows)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.summarize(chat.format_turns(turns.limit(0), chat.text_parts(F.col("text")))).count() == 0


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 85), ("document", None, "b.pdf", 1200),
             ("audio", None, "c.wav", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id int, turn int, role string, p {chat.PARTS}")
    row, empty = chat.format_turns(turns, F.col("p")).orderBy("turn").collect()
    assert row.formatted == "<|im_start|>user\nsee <\\|image|><|image|><|document|><|audio|><|im_end|>\n"
    assert [tuple(a) for a in row.attachments] == [("a.png", "image", 85), ("b.pdf", "document", 1200), ("c.wav", "audio", 0)]
    assert row.expanded_tokens == 1285 and empty.formatted == "<|im_start|>user\n<|im_end|>\n"
    odd = spark.createDataFrame([(1, 0, "user", [("video", None, "d", 1)])], turns.schema)
    with pytest.raises(Exception, match="unknown part type"):
        chat.format_turns(odd, F.col("p")).collect()
