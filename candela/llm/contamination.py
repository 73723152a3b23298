"""Documents that contain a benchmark's test items, found with minwise hashes partitioned by item size.

An item of n distinct shingles of five words is contained in a document when the
document has at least 80 percent of them.  Then at most n / 5 are missing, so of the
item's n / 5 + k smallest shingle hashes at least k must be among the document's,
whatever the length of the document around it.  Items are partitioned by size: short
ones have few shingles to choose from and ask for one common hash, longer ones for up
to four, so that a phrase shared with many documents makes no candidate.  Each
partition looks up only shingles that do not exceed the largest hash in any of its
signatures.

Candidates are then confirmed by counting the item's shingles in the whole text.
Words are runs of letters and digits in lower case, so marks and line breaks put
between them hide nothing.  A text of fewer than five words is one shingle, so a short
item is found where it is the whole document.  All expressions are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import broadcast_if_small, read_table, stored, stored_with_row_keys

WIDTH = 5
CONTAINED = 0.8
# Least number of shingles of each size partition, and how many smallest hashes its items must share with a document.
PARTITIONS = ((1, 1), (20, 2), (80, 4))


def _windows(words: Column) -> Column:
    """Hashes of the five-word windows in order; fewer words make one, none have none."""
    full = F.transform(F.slice(words, F.lit(WIDTH), F.size(words) + 1), lambda last, at: F.xxhash64(
        *[F.get(words, at + k) for k in range(WIDTH - 1)], last))
    return F.when(F.size(words).between(1, WIDTH - 1), F.array(F.xxhash64(words))).otherwise(full)


def _hashed(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the shingle hashes of every row's whole text."""
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    words = rows.select(F.col(key).alias("key"), F.array_remove(F.split(lower, r"[^\p{L}\p{N}]+"), "").alias("words"))
    return words.select("key", _windows(F.col("words")).alias("hashes"))


def signatures(items: DataFrame, key: str = "item_id", text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """Per item its distinct ``hashes``, its ``signature`` and how many hashes of that a document must ``share``.

    Items without a word are left out.
    """
    sets = _hashed(items, key, text).select(F.col("key").alias("item"), F.array_sort(F.array_distinct("hashes")).alias("hashes"))
    share = F.lit(0)
    for least, asked in PARTITIONS:
        share = F.when(F.size("hashes") >= least, asked).otherwise(share)
    missing = F.floor(F.size("hashes") * F.lit(1 - contained) + 1e-9).cast("int")
    return sets.filter(F.size("hashes") > 0).withColumn("share", share).select(
        "item", "hashes", "share", F.slice("hashes", F.lit(1), missing + F.col("share")).alias("signature"))


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               contained: float = CONTAINED) -> DataFrame:
    """``key``, ``item_key`` and ``containment`` of every item contained in a document.

    Rows with a NULL key are not searched, items with one are not found.  Of rows with
    equal keys the highest containment counts.
    """
    known = stored(signatures(items, item_key, "text", contained).filter("item IS NOT NULL"), "items")
    limits = {r.share: r.most for r in known.groupBy("share").agg(F.max(F.element_at("signature", -1)).alias("most")).collect()}
    # Each row is one hash, so a number of rows is a number of bytes.
    lookup = stored(known.select("item", "share", F.explode("signature").alias("hash")), "signatures")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    searched = F.filter("hashes", lambda h: h <= max(limits.values(), default=-(2**63)))
    low = _hashed(texts, "id", "text").select(F.col("key").alias("id"), F.explode(F.array_distinct(searched)).alias("hash"))
    within = F.lit(False)
    for share, most in limits.items():
        within = within | ((F.col("share") == share) & (F.col("hash") <= most))
    shared = low.join(broadcast_if_small(lookup), "hash").filter(within).groupBy("id", "item", "share").agg(F.count("*").alias("n"))
    candidates = shared.filter("n >= share").select("id", "item").distinct().join(known.select("item", "hashes"), "item")
    wanted = stored(candidates.groupBy("id").agg(F.collect_list(F.struct("item", "hashes")).alias("items")), "candidates")
    hashes = F.aggregate("items", F.lit(0), lambda n, item: n + F.size(item["hashes"]))
    again = texts.join(broadcast_if_small(wanted, weight=hashes), "id").select(F.struct("id", "items").alias("about"), "text")
    confirmed = _hashed(again, "about", "text").select("key.id", F.explode(F.transform("key.items", lambda item: F.struct(
        item["item"].alias("item"), (F.size(F.array_intersect(item["hashes"], F.col("hashes"))) / F.size(item["hashes"])).alias("containment")
    ))).alias("found"))
    return confirmed.groupBy(F.col("id").alias(key), F.col("found.item").alias(item_key)).agg(
        F.max("found.containment").alias("containment")).filter(F.col("containment") >= contained)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain an item of the benchmark, with each item they contain."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; ``doc_id`` may be missing or repeated."""
    rows, row = stored_with_row_keys(docs, "searched")
    found = find_items(rows, read_table(spark, root, "benchmark"), row)
    hit = stored(found.select(row).distinct(), "contaminated")
    return rows.join(broadcast_if_small(hit), row, "left_anti").select(docs.columns)
