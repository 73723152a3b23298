"""Alignment of two tokenizers over a corpus, with corpus-wide counts of the token pairs that overlap.

Both tokenizers cut the same bytes of a text, so a token of one overlaps one or more
tokens of the other.  Counting these links for all id pairs needs more room than a
task has, so the counts are kept outside memory: blocks of documents sort their
pair-document records and write them, with one compressed run of pair totals for each
radix of the second tokenizer's ids.  Runs are merged with a heap, a bounded number at
a time, until each radix has one.  Merged entries are ordered by the second id first,
so all partners of an id stand together and its highest count is known at once.  The
counts then stream back past the runs to the blocks, which add them up per document.

Runs hold pair totals and no documents, so a frequent id costs each block one entry
per partner, however many documents it stands in.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.common import kept, read_table, release_memory, stored
from candela.llm.token_counts import PRETOKEN, newer_characters, token_bytes

# Bytes of text of a block, but for a single longer text.
BLOCK_BYTES = 1 << 22
RADIXES = 128
# Runs that one heap merges.
FAN_IN = 1024

FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers of equally long columns, compressed."""
    import zstandard

    return zstandard.compress(np.concatenate([np.asarray(c, "<i8").view(np.uint8).reshape(-1, 8).T.ravel() for c in columns]).tobytes(), 1)


def _unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(p.T).view("<i8").ravel() for p in planes]


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B) that puts a space before a text, with their tokens' bytes."""

    def __init__(self, definition: str, pieces: bytes):
        import json

        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = token_bytes({s: i for s, i in self.a.get_vocab().items() if s not in special})
        self.merges = tiktoken.Encoding("merges", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})
        self.newer = newer_characters()
        bytes_a = {i: b for b, i in ranks.items()}
        self.bytes_a = [bytes_a.get(i, b"") for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in own]) for own in (self.bytes_a, self.bytes_b))
        # How a token is written in a list of groups, before another of its group and as the last one.
        self.written = [f"{i}{end}".encode() for own, last in ((self.bytes_a, "|"), (self.bytes_b, ";"))
                        for i in range(len(own)) for end in (",", last)]

    def encode_a(self, text: str) -> list[int]:
        if not text.isascii() and not self.newer.isdisjoint(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.merges.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; texts that either of them does not give back byte by byte have none."""
        ids_a, ids_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = f" {text}".encode()
            a = self.encode_a(f" {text}") if text else []
            same = a and b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            ids_a.append(a if same else [])
            ids_b.append(b if same else [])
        return ids_a, ids_b


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def align(own: Tokenizers, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Figures and groups of each text, and every link as ids of A and B and the text's number.

    Two tokens overlap in exactly one stretch between neighbouring token ends, so each
    such stretch is a link.  A group ends where tokens of both end.
    """
    ids_a, ids_b = own.encode(texts)
    n_a, n_b = np.array([len(i) for i in ids_a]), np.array([len(i) for i in ids_b])
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
    ends_a, ends_b = np.cumsum(own.sizes_a[a]), np.cumsum(own.sizes_b[b])
    size = int(ends_a[-1]) + 1 if len(a) else 1
    is_a, is_b = np.zeros(size, bool), np.zeros(size, bool)
    is_a[ends_a], is_b[ends_b] = True, True
    at = np.flatnonzero(is_a | is_b)
    link_a, link_b = a[np.cumsum(is_a[at]) - is_a[at]], b[np.cumsum(is_b[at]) - is_b[at]]
    last_a, last_b = is_b[ends_a], is_a[ends_b]

    # Each token's place in the written groups: those of A, then those of B, group by group.
    before_a, before_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
    written[np.arange(len(b)) + before_a[np.cumsum(last_b) - last_b + 1]] = 2 * (len(own.bytes_a) + b) + last_b
    cut = _starts(n_a + n_b).tolist()
    groups = [b"".join(map(own.written.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(cut, cut[1:], strict=False)]

    ended, linked = _starts(last_a)[_starts(n_a)], np.searchsorted(at, np.append(0, ends_a)[_starts(n_a)], "right")
    n_links = np.diff(linked)
    figures = dict(zip(FIGURES, (n_a, n_b, np.diff(ended), n_links), strict=True))
    return figures, [hashlib.sha256(g).hexdigest() if g else "" for g in groups], link_a, link_b, np.repeat(np.arange(len(texts)), n_links)


def _runs(own: Tokenizers, link_a, link_b, doc, docs: int) -> tuple[bytes, list[dict]]:
    """A block's pair-document records in order of radix, second id and first id, and the run of pair totals of each radix."""
    side = (link_b % RADIXES) * len(own.bytes_b) + link_b
    record, links = np.unique((side * len(own.bytes_a) + link_a) * docs + doc, return_counts=True)
    pair, first, holders = np.unique(record // docs, return_index=True, return_counts=True)
    totals = np.add.reduceat(links, first) if len(pair) else links
    radix = pair // (len(own.bytes_a) * len(own.bytes_b))
    cut = np.searchsorted(radix, np.arange(RADIXES + 1)).tolist()
    runs = [{"radix": r, "pairs": _packed(pair[i:j], totals[i:j])} for r, (i, j) in enumerate(zip(cut, cut[1:], strict=False)) if j > i]
    return _packed(np.repeat(np.arange(len(pair)), holders), record % docs, links), runs


def _entries(run: bytes) -> Iterator[tuple[int, int]]:
    pairs, totals = _unpacked(run, 2)
    for i in range(0, len(pairs), 64):
        yield from zip(pairs[i:i + 64].tolist(), totals[i:i + 64].tolist(), strict=True)


def merged(runs: list[bytes]) -> bytes:
    """One run with the totals of all."""
    pairs, totals, last = [], [], None
    for pair, total in heapq.merge(*map(_entries, runs)):
        if pair == last:
            totals[-1] += total
        else:
            pairs.append(pair)
            totals.append(total)
            last = pair
    return _packed(np.array(pairs, np.int64), np.array(totals, np.int64))


def _merge(batches):
    """The merged run of each (radix, part); runs arrive in this order."""
    import pyarrow as pa

    now, runs = None, []

    def row():
        return pa.RecordBatch.from_pydict({"radix": pa.array([now[0]], pa.int32()), "part": pa.array([now[1]], pa.int64()),
                                           "pairs": pa.array([merged(runs)], pa.binary())})

    for batch in batches:
        for radix, part, run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (radix, part) != now:
                if runs:
                    yield row()
                now, runs = (radix, part), []
            runs.append(run)
    if runs:
        yield row()


def count_pairs(runs: DataFrame, blocks: int) -> DataFrame:
    """``radix`` and ``pairs``: one run per radix with the corpus-wide total of every pair, from the runs of ``blocks`` blocks."""
    level = runs.select("radix", F.col("block").alias("part"), "pairs")
    while True:
        blocks = -(-blocks // FAN_IN)
        dealt = level.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(max(1, blocks))))
        level = dealt.repartition("radix", "part").sortWithinPartitions("radix", "part").mapInArrow(
            _merge, "radix int, part long, pairs binary")
        if blocks <= 1:
            return level.select("radix", "pairs")


def _judge(vocabulary_a: int):
    """For each pair of a run its corpus-wide count, negative unless it is the highest of its second id.

    Per radix the counts arrive first and then the runs of all blocks.
    """
    def judge(batches):
        import pyarrow as pa

        pairs = counts = None
        for batch in batches:
            rows = []
            for radix, block, run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block is None:
                    pairs, counts = _unpacked(run, 2)
                    side = pairs // vocabulary_a
                    first = np.flatnonzero(np.diff(side, prepend=-1))
                    best = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(side))))
                    counts = np.where(counts == best, counts, -counts)
                else:
                    rows.append((radix, block, _packed(counts[np.searchsorted(pairs, _unpacked(run, 2)[0])])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.binary()), strict=True)], ["radix", "block", "counts"])

    return judge


def align_corpus(docs: DataFrame, definition: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of every row's whole text align.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and overlapping token
    pairs; ``n_best`` counts the links whose id pair is the most frequent one of its
    second id, ties included, and ``count_sum`` adds up the links' pair counts.
    ``groups_sha256`` is a digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.  NULL and
    empty texts, and texts that a tokenizer does not give back byte by byte, have zeros
    and "".  Keys may be missing or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, pieces))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType
    doc = T.StructType([T.StructField("key", kind), *[T.StructField(n, T.LongType()) for n in FIGURES],
                        T.StructField("groups_sha256", T.StringType())])
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(doc)),
                           T.StructField("records", T.BinaryType()),
                           T.StructField("runs", T.ArrayType(T.StructType.fromDDL("radix int, pairs binary")))])

    def blocks(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        own = kept(("aligned", shared.value), lambda: Tokenizers(*shared.value))
        arrow, number = to_arrow_schema(schema), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.asarray(batch.column(1).cast(pa.large_binary()).to_pandas().str.len(), np.int64)
            start = 0
            while start < batch.num_rows:
                end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), BLOCK_BYTES, "right")))
                part = batch.slice(start, end - start)
                figures, digests, *links = align(own, part.column(1).to_pylist())
                records, runs = _runs(own, *links, part.num_rows)
                about = pa.StructArray.from_arrays(
                    [part.column(0).cast(arrow.field("docs").type.value_type.field(0).type), *[pa.array(figures[n], pa.int64()) for n in FIGURES],
                     pa.array(digests, pa.string())], fields=list(arrow.field("docs").type.value_type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), about).cast(arrow.field("docs").type),
                     pa.array([records], pa.binary()), pa.array([runs], arrow.field("runs").type)], schema=arrow)
                start, number = end, number + 1
        release_memory()

    found = stored(rows.mapInArrow(blocks, schema), "aligned-blocks")
    runs = found.select("block", F.explode("runs").alias("run")).select("run.radix", "block", "run.pairs")
    counts = count_pairs(runs, found.count()).select("radix", F.lit(None).cast("long").alias("block"), "pairs")
    ordered = counts.union(runs).repartition("radix").sortWithinPartitions("radix", F.asc_nulls_first("block"))
    judged = ordered.mapInArrow(_judge(_vocabulary_size(definition)), "radix int, block long, counts binary")
    per_block = judged.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("radix", "counts"))).alias("judged"))
    result = T.StructType([*doc.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    summed = found.select("block", "docs", "records").join(per_block, "block", "left").select("docs", "records", "judged.counts")
    return summed.mapInArrow(_summed(result), result).withColumnRenamed("key", key)


def _vocabulary_size(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


def _summed(schema: T.StructType):
    """The rows of each block's documents, with the counts of their links added up."""
    def add(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for i in range(batch.num_rows):
                docs = batch.column(0).slice(i, 1).flatten()
                pair, doc, links = _unpacked(batch.column(1)[i].as_py(), 3)
                counts = np.concatenate([np.zeros(0, np.int64), *[_unpacked(c, 1)[0] for c in batch.column(2)[i].as_py() or []]])[pair]
                best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
                np.add.at(best, doc, np.where(counts > 0, links, 0))
                np.add.at(total, doc, links * np.abs(counts))
                yield pa.RecordBatch.from_arrays([*docs.flatten(), pa.array(best), pa.array(total)], schema=arrow)

    return add


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer of a folder, by default ``$TOKENIZER_DIR``, align on every document."""
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    found = align_corpus(read_table(spark, root, "documents"), (folder / "byte_bpe_50k.json").read_text(),
                         (folder / "piece_bpe_32k.model").read_bytes())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
