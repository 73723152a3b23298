"""Near copies by a multi-index Hamming join of minwise signatures.

A document's signature is 40 symbols of 16 bits, each from the minimum of its
shingles under one hash function.  Two documents of similarity s differ in about
40 * (1 - s) symbols; at 0.85 in more than 15 with a probability of 1 in 10,000.
Signatures are split into 8 chunks of 5 symbols.  By the pigeonhole principle two
signatures with at most 15 differences have a chunk with at most one, so each chunk
is indexed once without each of its symbols and every such pair shares a key.

Equal sets are one class from the start.  Classes that share keys, directly or over
others, form a family, and only families read their texts again.  A task compares
a family's signatures and confirms links on the full shingle sets, but only between
documents it has not yet connected, and returns each document with the smallest one
it is connected with.  Large families are cut into blocks of bounded size, and one
task compares each pair of blocks, so no pair is left out and none leaves a task.
"""

from __future__ import annotations

import hashlib
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.common import broadcast_if_small, map_texts, read_table, stored, stored_with_row_keys
from candela.llm.components import components
from candela.llm.shingles import mixed, shingle_sets

CHUNKS, SYMBOLS, DISTANCE = 8, 5, 15
# A similarity in percent and the fewest shingles with which unequal sets can reach it.
SIMILARITY, LEAST_SHINGLES = 85, 6
# Shingles of a block of a family: at most 16 MB as numbers, but for a single longer text.
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.RandomState(40)
_SEEDS = _RANDOM.randint(0, 2**62, CHUNKS * SYMBOLS, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_KEYS = _RANDOM.randint(0, 2**62, (CHUNKS, SYMBOLS), np.int64).astype(np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 40 symbols of a set that is not empty."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096] * _SEEDS[:, None]).min(1), out=least)
    return (mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """Per chunk and left-out symbol, a key of the other symbols."""
    weighed = symbols.reshape(CHUNKS, SYMBOLS).astype(np.uint64) * _KEYS
    return mixed(weighed.sum(1, keepdims=True) - weighed + np.roll(_KEYS, 1, 0)).ravel().view(np.int64)


def _profiles():
    def profile(texts):
        rows = []
        for shingles in shingle_sets(texts):
            n = len(shingles)
            same = hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest() if n else None
            rows.append((n, same, index_keys(signature(shingles)) if n >= LEAST_SHINGLES else None))
        return tuple(zip(*rows, strict=True))

    return profile


def _rarest(sets: list[np.ndarray], similarity: int) -> list[list[int]]:
    """The rarest shingles of each set, so many that two sets of ``similarity`` percent share one of them."""
    sizes = np.array([len(s) for s in sets])
    every, of, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Numbers in order of rarity; within a set the smallest come first.
    number = np.empty(len(every), np.int64)
    number[np.argsort(holders, kind="stable")] = np.arange(len(every))
    needed = sizes - -(-similarity * sizes // 100) + 1
    return [np.sort(part)[:n].tolist() for part, n in zip(np.split(number[of], np.cumsum(sizes)[:-1]), needed.tolist(), strict=True)]


def linked(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For every set the position of the first one it is connected with by links of ``similarity`` percent.

    A set is compared only with earlier ones that hold one of its rarest shingles, and
    with one of each group of connected sets at a time: a link with it spares the others.
    """
    root, asked = np.arange(len(sets)), np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    holders: dict[int, array] = {}
    # Shingles whose holders are all connected.
    joined: set[int] = set()
    for i, rare in enumerate(_rarest(sets, similarity)):
        for shingle in rare:
            held = holders.get(shingle)
            if held is None or (shingle in joined and root[held[0]] == root[i]):
                continue
            open_ = np.array(held)
            while len(open_ := open_[(root[open_] != root[i]) & (asked[open_] != i)]):
                tried = open_[np.unique(root[open_], return_index=True)[1]]
                asked[tried] = i
                small, large = np.minimum(sizes[tried], sizes[i]), np.maximum(sizes[tried], sizes[i])
                tried = tried[100 * small >= similarity * large]
                if not len(tried):
                    continue
                other = np.concatenate([sets[j] for j in tried.tolist()])
                at = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
                both = np.add.reduceat(sets[i][at] == other, np.append(0, np.cumsum(sizes[tried])[:-1]), dtype=np.int64)
                for j in tried[100 * both >= similarity * (sizes[i] + sizes[tried] - both)].tolist():
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
        for shingle in rare:
            held = holders.setdefault(shingle, array("q"))
            if not held:
                joined.add(shingle)
            elif shingle in joined and root[held[0]] != root[i]:
                joined.discard(shingle)
            held.append(i)
    return root


def _link_groups(batches):
    """Each document with the smallest one that it is linked with inside its group; groups arrive in order."""
    import pyarrow as pa

    now, ids, texts = None, [], []

    def links():
        order = np.argsort(ids, kind="stable")
        first = linked(list(shingle_sets([texts[i] for i in order])))
        pairs = [(ids[order[i]], ids[order[j]]) for i, j in enumerate(first.tolist()) if i != j]
        return pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in pairs], pa.int64()),
                                           "b": pa.array([p[1] for p in pairs], pa.int64())})

    for batch in batches:
        for group, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if group != now:
                if len(ids) > 1:
                    yield links()
                now, ids, texts = group, [], []
            ids.append(doc)
            texts.append(text)
    if len(ids) > 1:
        yield links()


def _blocks(members: DataFrame) -> DataFrame:
    """A row per member and pair of blocks of its family that one task compares."""
    family = Window.partitionBy("family")
    so_far = F.sum("n_shingles").over(family.orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    cut = members.withColumn("block", F.floor((so_far - 1) / BLOCK_SHINGLES))
    last = cut.groupBy("family").agg(F.max("block").alias("last"))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("partner")
    return cut.join(last, "family").select("node", "family", "block", partner).select(
        "node", F.xxhash64("family", F.least("block", "partner"), F.greatest("block", "partner")).alias("group"))


def _shared_keys(keys: DataFrame) -> DataFrame:
    """Links between the nodes that share a ``key``: at most one for each node, and a few between first holders.

    A node is linked with the smallest first holder of its keys, and the other first holders with that one.
    """
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first != last").drop("last")
    held = keys.join(first, "key").groupBy("node").agg(F.collect_set("first").alias("firsts"))
    return held.select(F.explode(F.array_append("firsts", F.col("node"))).alias("node"), F.array_min("firsts").alias("first")).filter(
        "node != first").distinct()


def group_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.  Texts
    without a word are linked with nothing.  Rows with equal ``doc_id`` count as one
    document; rows without one are kept, with a NULL component.  ``doc_id`` is a bigint.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(map_texts(rows, "doc_id", "text", "n_shingles long, same string, keys array<long>", _profiles), "profiles")
    classes = found.filter("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"))
    # Copies have equal keys, so only the document that stands for a class brings them.
    standing = classes.select("same", F.col("node").alias("doc_id"))
    keys = found.filter("keys IS NOT NULL").join(standing, ["same", "doc_id"]).select(
        F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    families = components(_shared_keys(stored(keys, "keys"))).withColumnRenamed("component", "family")
    members = classes.select("node", "n_shingles").join(families, "node")
    groups = stored(_blocks(members), "families")
    texts = rows.withColumnRenamed("doc_id", "node").join(broadcast_if_small(groups), "node")
    ordered = texts.select("group", "node", F.coalesce("text", F.lit("")).alias("text")).repartition(
        "group").sortWithinPartitions("group", "node")
    whole = components(ordered.mapInArrow(_link_groups, "a long, b long"))
    reached = classes.select("same", "node").join(whole, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component"))
    out = found.select("doc_id", "n_shingles", "same").join(reached, "same", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest document of its group of exact and near copies."""
    return group_copies(read_table(spark, root, "documents"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies, with all its columns: that with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so ``doc_id`` may be missing or repeated.
    """
    rows, row = stored_with_row_keys(docs, "compared")
    grouped = group_copies(rows.select(F.col(row).alias("doc_id"), "text"))
    copies = stored(grouped.filter("NOT kept").select(F.col("doc_id").alias(row), "component_id"), "copies")
    members = copies.union(copies.select("component_id", "component_id").distinct())
    known = stored(members.join(rows.select(row, "doc_id"), row), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", row))
    stay = known.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{row}").alias(row))
    gone = stored(known.select(row).join(stay, row, "left_anti"), "removed")
    return rows.join(broadcast_if_small(gone), row, "left_anti").select(docs.columns)
