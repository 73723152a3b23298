"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash slots, and a row belongs to
the first node clockwise of its key.  A shard takes no more rows than its share:
rows beyond it continue clockwise to the next shard with room.  With shares that
add up to the number of rows, counts differ by at most one, while most rows keep
the shard their key alone would give them, also when a shard is added.

Rows are only counted per hash slot and ranked inside it, so no task holds more
than a slot's rows.  Where rows overflow is decided on one row per virtual node,
a number fixed by the ring and not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.common import read_table

SHARDS = 8
NODES_PER_SHARD = 64
SLOTS = 8192


def ring(spark: SparkSession, shards: int, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """The arcs of the ring: ``arc`` number, its last ``slot``, and shards in clockwise order from it.

    A shard's nodes depend on its own number only.  Where two nodes meet on a slot,
    the lower shard owns it.
    """
    node = spark.range(shards * nodes, numPartitions=1).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(SLOTS)).alias("slot"))
    owners = node.groupBy("slot").agg(F.min("shard").alias("shard"))
    # One array of all nodes, in ring order and repeated once, so that a turn can pass its end.
    turn = owners.agg(F.sort_array(F.collect_list(F.struct("slot", "shard"))).alias("turn"))
    return turn.select("turn", F.posexplode("turn").alias("arc", "node")).select(
        "arc", "node.slot",
        F.array_distinct(F.concat(F.slice("turn", F.col("arc") + 1, F.size("turn")), F.col("turn"))["shard"]).alias("order"))


def _placements(arcs: DataFrame, shards: int) -> DataFrame:
    """For each arc with rows: the ranges of its rows and the shard and first place they go to."""
    total = F.aggregate("arcs", F.lit(0).cast("long"), lambda n, a: n + a["n"])
    share = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda s: F.floor(F.col("total") / shards) + F.when(s < F.col("total") % shards, 1).otherwise(0))

    def place(state: Column, arc: Column, order: Column, wanted: Column, first: Column) -> Column:
        """Give ``wanted`` rows of an arc to the shards of ``order`` as far as they have room."""
        def before(k):
            return F.aggregate(F.slice(order, F.lit(1), k), F.lit(0).cast("long"), lambda n, s: n + F.get(state["room"], s))

        taken = F.transform(order, lambda s, k: F.struct(
            s.alias("shard"), (first + F.least(wanted, before(k))).alias("start"),
            F.greatest(F.lit(0).cast("long"), F.least(wanted - before(k), F.get(state["room"], s))).alias("n"),
            (F.get(F.col("share"), s) - F.get(state["room"], s)).alias("place")))
        used = F.filter(taken, lambda t: t["n"] > 0)
        room = F.transform(state["room"], lambda r, s: r - F.aggregate(
            used, F.lit(0).cast("long"), lambda n, t: n + F.when(t["shard"] == s, t["n"]).otherwise(0)))
        done = F.transform(used, lambda t: F.struct(
            arc["arc"].alias("arc"), t["start"].alias("start"), t["n"].alias("n"), t["shard"].alias("shard"),
            t["place"].alias("place")))
        return F.struct(room.alias("room"), F.concat(state["done"], done).alias("done"))

    nothing = F.array().cast("array<struct<arc:int,start:bigint,n:bigint,shard:int,place:bigint>>")
    start = F.struct(F.col("share").alias("room"), nothing.alias("done"))
    # First every shard takes rows of its own arcs, then what is left continues clockwise.
    home = F.aggregate("arcs", start, lambda state, a: place(
        state, a, F.slice(a["order"], F.lit(1), F.lit(1)), a["n"], F.lit(0).cast("long")))
    left = F.transform("arcs", lambda a: F.struct(a["arc"].alias("arc"), a["order"].alias("order"), (F.coalesce(F.get(
        F.transform(F.filter("home.done", lambda d: d["arc"] == a["arc"]), lambda d: d["n"]), F.lit(0)), F.lit(0))).alias("kept"),
        a["n"].alias("n")))
    spilled = F.aggregate(F.filter("left", lambda a: a["n"] > a["kept"]), F.col("home"),
                          lambda state, a: place(state, a, a["order"], a["n"] - a["kept"], a["kept"]))
    one = arcs.agg(F.sort_array(F.collect_list(F.struct("arc", "n", "order"))).alias("arcs"))
    steps = one.withColumn("total", total).withColumn("share", share).withColumn("home", home).withColumn("left", left)
    return steps.select(F.inline(spilled["done"])).groupBy("arc").agg(
        F.collect_list(F.struct("start", "n", "shard", "place")).alias("ranges"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and gapless ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 1; a NULL text has size 1 and checksum 0.
    Rows with equal or NULL keys are told apart by their text; full copies of a row
    take neighbouring places in any order.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"), (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text)), F.lit(0).cast("long")).alias("crc"))
    hashed = rows.withColumn("hash", F.xxhash64(F.lit("row"), "key", "crc")).withColumn(
        "at", F.pmod("hash", F.lit(SLOTS)))
    turning = ring(spark, shards)
    # The first node at or after a slot; past the last node the ring starts again.
    nodes = turning.agg(F.sort_array(F.collect_list(F.struct("slot", "arc"))).alias("nodes"))
    slots = spark.range(SLOTS, numPartitions=1).crossJoin(F.broadcast(nodes)).select(
        F.col("id").alias("at"),
        F.coalesce(F.get(F.filter("nodes", lambda n: n["slot"] >= F.col("id")), F.lit(0)), F.get("nodes", F.lit(0)))["arc"].alias("arc"))
    counts = hashed.groupBy("at").agg(F.count("*").alias("n"))
    in_arc = Window.partitionBy("arc").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = slots.join(counts, "at").withColumn("before", F.coalesce(F.sum("n").over(in_arc), F.lit(0)))
    arcs = placed.groupBy("arc").agg(F.sum("n").alias("n")).join(turning.select("arc", "order"), "arc")
    where = placed.select("at", "arc", "before").join(_placements(arcs, shards), "arc").drop("arc")
    rank = F.row_number().over(Window.partitionBy("at").orderBy("hash", "key", "crc")) - 1
    # At most one row per hash slot, whatever the data's size.
    found = hashed.withColumn("rank", rank).join(F.broadcast(where), "at").withColumn("rank", F.col("rank") + F.col("before"))
    spot = F.get(F.filter("ranges", lambda r: (F.col("rank") >= r["start"]) & (F.col("rank") < r["start"] + r["n"])), F.lit(0))
    return found.withColumn("spot", spot).select(
        F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), F.col("spot.shard").alias("shard"),
        (F.col("spot.place") + F.col("rank") - F.col("spot.start")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by at most one."""
    return assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
