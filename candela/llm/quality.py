"""Quality rules as a ledger: measure every document once, decide as often as needed.

``ledger`` evaluates every rule on every document and keeps the measurements and
one bit per failed rule.  A policy is a versioned set of rules, so applying one,
comparing two or asking what a single rule costs reads only the bits:
``apply_policy`` is one bitwise AND per document and ``ablation`` first counts the
documents of each distinct bit pattern, of which there are at most 2**rules.

All expressions are built-in functions.  Words are runs of characters other than
space, tab, LF, VT, FF and CR.  Repeated three-word windows are found by sorting
one number per window, a hash with the window's position in its low digits, so a
document of n words costs O(n log n) and never leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import WORD, read_table, words

WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails`` holds for its measurements."""

    bit: int
    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A version of the decision: the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << RULES[name].bit for name in self.rules)


# Bits are part of stored ledgers: give a new rule a new bit, never reuse one.
RULES = {rule.name: rule for rule in (
    Rule(0, "few_words", lambda: F.col("n_words") < 50),
    Rule(1, "repeated_windows", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule(2, "symbols", lambda: 10 * F.col("n_symbols") > 2 * F.col("n_words")),
    Rule(3, "duplicate_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule(4, "word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words"))
         | (F.col("word_chars") > 20 * F.col("n_words"))),
    Rule(5, "shouting", lambda: 2 * F.col("n_exclamations") > F.col("n_words")),
)}

BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("2", tuple(RULES))


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and ``failed_rules`` bits of every row of ``docs``.

    One row per input row, repeated and NULL keys included; other columns are
    dropped.  A NULL or empty text measures 0 everywhere and fails ``few_words``.
    """
    split = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        words(F.col(text)).alias("words"),
        F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(WORD)).alias("lines"),
    )
    measured = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
        "words",
        _window_keys(F.col("words")).alias("windows"),
    )
    repeats = measured.withColumn("repeated", _repeated_starts(F.col("words"), F.col("windows")))
    counted = repeats.withColumn("n_repeat_words", _covered(F.col("repeated"))).drop("words", "windows", "repeated")
    # A generator keeps filters on the verdict above the measuring, which would else run twice.
    counted = counted.select(F.inline(F.array(F.struct("*"))))
    bits = [F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in RULES.values()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return counted.withColumn("failed_rules", failed)


def _window_keys(w: Column) -> Column:
    """Sorted keys, one per three-word window: its hash rounded to a multiple of n, plus its start."""
    n = F.size(w).cast("long")

    def key(last: Column, start: Column) -> Column:
        code = F.shiftright(F.xxhash64(F.get(w, start), F.get(w, start + 1), last), 1)
        return code - F.pmod(code, n) + start

    return F.sort_array(F.transform(F.slice(w, F.lit(WINDOW), F.size(w) + 1), key))


def _repeated_starts(w: Column, keys: Column) -> Column:
    """Starts, in order, of the windows whose words occur in another window too."""
    n = F.size(w).cast("long")

    def same(key: Column, other: Column) -> Column:
        a, b = F.pmod(key, n), F.pmod(other, n)
        equal = key - a == other - b
        for k in range(WINDOW):
            equal = equal & (F.get(w, (a + k).cast("int")) == F.get(w, (b + k).cast("int")))
        return F.coalesce(equal, F.lit(False))

    repeated = F.filter(keys, lambda key, i: same(key, F.get(keys, i - 1)) | same(key, F.get(keys, i + 1)))
    return F.sort_array(F.transform(repeated, lambda key: F.pmod(key, n)))


def _covered(starts: Column) -> Column:
    """Words covered by the windows at these sorted starts."""
    new = F.transform(starts, lambda s, i: F.when(i == 0, F.lit(WINDOW).cast("long"))
                      .otherwise(F.least(F.lit(WINDOW).cast("long"), s - F.get(starts, i - 1))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)


def apply_policy(entries: DataFrame, policy: Policy = STANDARD, column: str = "kept") -> DataFrame:
    """The ledger with ``column``: whether the policy keeps the document."""
    return entries.withColumn(column, F.col("failed_rules").bitwiseAND(F.lit(policy.mask())) == 0)


def ablation(entries: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of the policy: documents it rejects, and those that no other rule rejects.

    The second count is what dropping the rule would bring back.
    """
    patterns = entries.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(policy.mask())).alias("pattern")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << RULES[name].bit).cast("long").alias("bit"))
                                for name in policy.rules])).alias("r")
    hit = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return patterns.select("pattern", "n", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements and verdict under the base rules and the standard policy."""
    judged = apply_policy(apply_policy(ledger(read_table(spark, root, "documents"))), BASE, "base_kept")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("base_kept")).alias("base_failed"), "kept", "failed_rules", "n_lines", "n_exclamations")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents the standard policy keeps, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"))
    judged = apply_policy(ledger(rows, "row", "row.text"))
    return judged.filter("kept").select("doc_id.*")
