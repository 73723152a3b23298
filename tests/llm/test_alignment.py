from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest

from candela.llm import alignment
from test_tokens import texts

FOLDER = Path(os.environ["TOKENIZER_DIR"])
DEFINITION, PIECES = (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()


def plain(rows):
    """The same figures from every token's byte range, pair by pair."""
    own = alignment.Tokenizers(DEFINITION, PIECES)
    links, about = {}, {}
    for doc, text in rows:
        a = own.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = own.b.encode(text) if text else []
        if b"".join(own.bytes_a[i] for i in a) != f" {text}".encode() or b"".join(own.bytes_b[i] for i in b) != f" {text}".encode():
            a, b = [], []
        ends = []
        for ids, known in ((a, own.bytes_a), (b, own.bytes_b)):
            at, spans = 0, []
            for i in ids:
                spans.append((at, at + len(known[i]), i))
                at += len(known[i])
            ends.append(spans)
        links[doc] = [(x[2], y[2]) for x in ends[0] for y in ends[1] if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({e for _, e, _ in ends[0]} & {e for _, e, _ in ends[1]}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in ends))
            start = end
        about[doc] = len(a), len(b), len(groups), len(links[doc]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    counts = Counter(pair for found in links.values() for pair in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {doc: (*about[doc][:4], sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), about[doc][4])
            for doc, found in links.items()}


@pytest.mark.parametrize("block, fan_in", [(alignment.BLOCK_BYTES, alignment.FAN_IN), (300, 3)])
def test_links_equal_those_of_all_byte_ranges(spark, monkeypatch, block, fan_in):
    """Small blocks and heaps make many runs that are merged in several steps."""
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    rows = [(i, t if t is None else t[:400]) for i, t in enumerate([*texts(), "a▁b", "<s> x </s>", "漢字 ok", "\0 a"])]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, docs int").repartition(3)
    found = alignment.align_corpus(docs, DEFINITION, PIECES).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found}
    assert got == plain(rows)
    assert got[len(texts())] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_rows_null_keys_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    found = alignment.align_corpus(docs, DEFINITION, PIECES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0), (3, 0, 0)]
    assert alignment.align_corpus(docs.filter("text = ''"), DEFINITION, PIECES).count() == 1
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0
