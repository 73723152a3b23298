from __future__ import annotations

import zlib
from collections import Counter

import pytest

from candela.llm import sharding


def documents(spark, n):
    return spark.range(n).selectExpr("id as doc_id", "if(id % 7 = 0, null, repeat('é', cast(id % 50 as int))) as text",
                                     "'x' as shard", "1 as hash", "2 as arc")


@pytest.mark.parametrize(("n", "shards"), [(0, 8), (3, 8), (1000, 8), (1003, 5), (50, 1)])
def test_counts_differ_by_at_most_one_and_places_have_no_gaps(spark, n, shards):
    rows = sharding.assign_shards(documents(spark, n), shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(n))
    counts = Counter(r.shard for r in rows)
    assert not rows or max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    for s in counts:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(counts[s]))
    for r in rows:
        text = b"" if r.doc_id % 7 == 0 else ("é" * (r.doc_id % 50)).encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))


def test_rows_follow_the_ring(spark):
    """Against a plain walk: home rows first, then overflow goes clockwise to the next shard with room."""
    rows = sharding.assign_shards(documents(spark, 500), 4)
    got = {r.doc_id: r.shard for r in rows.collect()}
    keys = documents(spark, 500).selectExpr(
        "doc_id", "xxhash64('row', doc_id, coalesce(crc32(text), 0L)) as h", "coalesce(crc32(text), 0L) as c").collect()
    arcs = [(r.slot, list(r.order)) for r in sharding.ring(spark, 4).orderBy("arc").collect()]
    room, home, waiting = [125] * 4, {}, []
    by_arc = {}
    for r in sorted(keys, key=lambda r: (r.h % sharding.SLOTS, r.h, r.doc_id)):
        arc = next((i for i, a in enumerate(arcs) if a[0] >= r.h % sharding.SLOTS), 0)
        by_arc.setdefault(arc, []).append(r.doc_id)
    for arc in sorted(by_arc):
        for doc in by_arc[arc]:
            shard = arcs[arc][1][0]
            if room[shard]:
                room[shard] -= 1
                home[doc] = shard
            else:
                waiting.append((arc, doc))
    for arc, doc in waiting:
        shard = next(s for s in arcs[arc][1] if room[s])
        room[shard] -= 1
        home[doc] = shard
    assert got == home


def test_one_more_shard_moves_a_limited_part(spark):
    docs = documents(spark, 4000)
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 8).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 9).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.4 * len(before)


def test_repeated_and_null_keys_each_get_a_place(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, None), (1, "b")], "doc_id long, text string")
    rows = sharding.assign_shards(docs, 2).collect()
    assert len(rows) == 5 and len({(r.shard, r.slot) for r in rows}) == 5
