from __future__ import annotations

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from candela.llm import bpe, token_counts

FOLDER = Path(os.environ["TOKENIZER_DIR"])


def texts():
    """Texts made up for the test: shared passages, odd white space, marks, special strings."""
    rng = random.Random(1)
    passage = " ".join("".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 9))) for _ in range(400))
    alphabet = [*"  \t\n'saé1.\x85\xa0\x1ćᵩ", "\U0001f600", "漢", "<|endoftext|>", "'ll", "͸", "꟝"]
    odd = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(150)]
    return [None, "", " ", passage, passage + " end", "start\n" + passage, "x" * 5000, "<|endoftext|>", "<|startoftext|> a",
            "it's we'll  go   now \n\n", "Á ́A ΣΣ İ"] + odd


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts())], "doc_id long, text string, ids int")


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_encoding_and_decoding_equal_the_tokenizer(docs, name):
    definition = (FOLDER / name).read_text()
    tokenizer = Tokenizer.from_str(definition)
    coded = {r.doc_id: r for r in bpe.encode(docs, definition).collect()}
    digests = {r.doc_id: r for r in bpe.encode_digests(docs, definition).collect()}
    for i, text in enumerate(texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (bytes(coded[i].ids), coded[i].decoded) == (packed, decoded)
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_equal_passages_are_cut_alike():
    passage = (texts()[3] + " ").encode()
    one, other = bpe.chunks(b"a few words before " + passage), bpe.chunks(b"other " + passage + b"after")
    assert b"".join(one) == b"a few words before " + passage
    assert len(set(one) & set(other)) >= len(one) - 2 > 2


def test_disagreeing_seams_are_encoded_again():
    codec = bpe.Codec((FOLDER / "word_bpe_49k.json").read_text())
    codec.agree = lambda left, right: False
    text = texts()[3]
    assert codec.encode(text) == codec.whole(text)


def test_counts_equal_the_tokenizer(docs):
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, definition).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts())}


def test_null_keys_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    assert sorted(r.n_tokens for r in token_counts.count_tokens(docs, definition).collect()) == [1, 1, 1]
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_other_kinds_of_tokenizer_are_refused(docs):
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, (FOLDER / "word_bpe_49k.json").read_text())
