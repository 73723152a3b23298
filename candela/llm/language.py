"""Language identification by character language models.

One interpolated Kneser-Ney model of letter sequences per language is fitted on a
bounded sample of labelled documents.  The n-grams of all languages share sorted
arrays: one of 64-bit codes per order, with each language's log-probability beside
it, so one binary search scores a position for every language.  The language whose
model needs the fewest nats per letter wins; a text that even the winner finds much
more surprising than the documents it was calibrated on is marked as rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import broadcast_if_small, map_texts, read_table, stored

ORDER = 4
# Labelled documents per language that a model is fitted on, in expectation.
SAMPLE_DOCS = 2000
# Labelled documents from which on a language sets some aside for calibration.
LEAST_CALIBRATED = 100
UNKNOWN = "und"
# Four 16-bit characters fill a code; masks keep the last n of them.
MASKS = [0, *[np.uint64(2 ** (16 * n) - 1) for n in range(1, ORDER + 1)]]
SHIFT = np.uint64(16)


@lru_cache(1)
def _characters() -> np.ndarray:
    """16-bit code of every code point: 0 unless it is a letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % 65521 + 1, 0).astype(np.uint64)


def grams(text: str) -> np.ndarray:
    """The code of the last four characters at each position, over letters and single gaps."""
    code = _characters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
    code = code[(code != 0) | np.append(code[1:] != 0, False)]
    key = code.copy()
    for n in range(1, ORDER):
        key[n:] |= code[:-n] << np.uint64(16 * n)
    return key


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys`` and whether each is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class _Language:
    """Interpolated Kneser-Ney probabilities of one language from its 4-gram counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, characters: int):
        self.floor, self.levels = 1 / (characters + 1), {}
        for n in range(ORDER, 0, -1):
            once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
            contexts, of = np.unique(keys >> SHIFT, return_inverse=True)
            total, kinds = np.bincount(of, counts), np.bincount(of)
            self.levels[n] = keys, (counts - discount) / total[of], contexts, discount * kinds / total
            # A lower order counts in how many longer n-grams its own ones end.
            keys, counts = np.unique(keys & MASKS[n - 1], return_counts=True) if n > 1 else (keys, counts)

    def rest(self, contexts: np.ndarray, n: int) -> np.ndarray:
        """The weight that order ``n`` leaves to the shorter history, 1 for unknown histories."""
        at, there = _find(self.levels[n][2], contexts)
        return np.where(there, self.levels[n][3][at], 1.0)

    def probability(self, wanted: np.ndarray, n: int = ORDER) -> np.ndarray:
        if n == 0:
            return np.full(len(wanted), self.floor)
        at, there = _find(self.levels[n][0], wanted)
        shorter = self.probability(wanted & MASKS[n - 1], n - 1) if n > 1 else self.floor
        return np.where(there, self.levels[n][1][at], 0) + self.rest(wanted >> SHIFT, n) * shorter


class Models:
    """All languages' models over shared sorted arrays."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        characters = len(np.unique(np.concatenate([k & MASKS[1] for k, _ in counts.values()])))
        own = [_Language(*counts[name], characters) for name in self.languages]
        log = lambda columns: np.log(np.stack(columns, 1)).astype(np.float32)
        self.levels, self.rests = {}, {}
        for n in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([m.levels[n][0] for m in own]))
            self.levels[n] = keys, log([m.probability(keys, n) for m in own])
            contexts = np.unique(np.concatenate([m.levels[n][2] for m in own]))
            self.rests[n] = contexts, log([m.rest(contexts, n) for m in own])
        self.floor = np.log(own[0].floor)

    def entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per letter or gap under each language, and the number of these."""
        wanted, total = grams(text), np.zeros(len(self.languages))
        size = len(wanted)
        for n in range(ORDER, 0, -1):
            if not len(wanted):
                break
            at, there = _find(self.levels[n][0], wanted)
            total += self.levels[n][1][at[there]].sum(0, dtype=float)
            wanted = wanted[~there]
            at, there = _find(self.rests[n][0], wanted >> SHIFT)
            total += self.rests[n][1][at[there]].sum(0, dtype=float)
            wanted = wanted & MASKS[n - 1] if n > 1 else wanted
        return -(total + len(wanted) * self.floor) / max(1, size), size


def _labelled(docs: DataFrame, label: Column, per_language: int) -> DataFrame:
    """``text``, ``label`` and ``unseen`` of about ``per_language`` documents of each language, chosen by hash.

    A quarter is left ``unseen`` for calibration, but none of a language with few documents.
    """
    known = docs.select("doc_id", "text", label.alias("label")).filter("label IS NOT NULL AND text IS NOT NULL")
    counts = {r.label: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return known.withColumn("unseen", F.lit(False))
    rates = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))])
    many = F.col("label").isin([name for name, n in counts.items() if n >= LEAST_CALIBRATED])
    unseen = many & (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < F.element_at(rates, F.col("label")) * 1_000_000
    return known.filter(chosen).select("doc_id", "text", "label", unseen.alias("unseen"))


def _gram_counts(batches):
    import pyarrow as pa

    found: dict = {}
    for batch in batches:
        for label, text in zip(*(c.to_pylist() for c in batch.select(["label", "text"]).columns), strict=True):
            found.setdefault(label, []).append(grams(text))
    for label, parts in found.items():
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
            ["label", "gram", "n"])


def learn(docs: DataFrame, label: str = "lang", sample: int = SAMPLE_DOCS) -> tuple[Models | None, dict[str, tuple]]:
    """Language models and their calibration from the labelled rows of ``docs``.

    Returns the models and, per language, mean, largest deviation and spread of the
    nats per letter over a quarter of the sample that the models did not see.  Without a
    labelled letter there are no models.
    """
    chosen = _labelled(docs, F.col(label), sample)
    rows = chosen.filter("NOT unseen").select("label", "text").mapInArrow(_gram_counts, "label string, gram long, n long")
    found = rows.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = {}
    for name, group in found.groupby("label"):
        keys = group["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        if len(keys):
            counts[name] = keys[order], group["n"].to_numpy(np.float64)[order]
    if not counts:
        return None, {}
    models = Models(counts)
    seen = score(chosen.filter("unseen"), models).filter("size >= 20")
    seen = seen.groupBy("best").agg(F.avg("nats").alias("mean"), F.max("nats").alias("most"),
                                    F.stddev_pop("nats").alias("spread"))
    return models, {r.best: (r["mean"], r["most"] - r["mean"], r["spread"]) for r in seen.collect()}


def score(docs: DataFrame, models: Models, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``best`` language of every text, its ``nats`` per letter, a ``score`` and the ``size`` in letters and gaps.

    Texts without a letter get NULL as ``best`` and a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        own = shared.value

        def best(texts):
            rows = []
            for value in texts:
                nats, size = own.entropy(value)
                if not size:
                    rows.append((None, None, 0.0, 0))
                    continue
                win = int(np.argmin(nats))
                rows.append((own.languages[win], float(nats[win]), float(1 / np.exp(10 * (nats[win] - nats)).sum()), size))
            return tuple(zip(*rows, strict=True))

        return best

    return map_texts(docs, key, text, "best string, nats double, score double, size long", start)


def identify(docs: DataFrame, models: Models | None, calibration: dict[str, tuple], key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``rejected`` of every row.

    NULL texts and texts without a letter are ``und`` and rejected.  Others are
    rejected when their nats per letter exceed twice the largest deviation seen in
    calibration, plus an allowance that shrinks with the square root of the length.
    Languages without calibration are never rejected.  Without models every text is
    ``und``, and those with a letter are not rejected.
    """
    if models is None:
        letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
        return docs.select(F.col(key).alias(key), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), (~letters).alias("rejected"))
    known = [F.when(F.col("best") == name, mean + 2 * most + 4 * spread + 12 / F.sqrt("size"))
             for name, (mean, most, spread) in calibration.items()]
    limit = F.coalesce(*known, F.lit(float("inf")))
    return score(docs, models, key, text).select(
        key, F.coalesce("best", F.lit(UNKNOWN)).alias("lang_pred"), "score",
        (F.col("best").isNull() | (F.col("nats") > limit)).alias("rejected"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, from models that never saw the held-out quarter."""
    docs = read_table(spark, root, "documents")
    found = identify(docs, *learn(docs.filter(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose language is identified, with all their columns.

    What is decided depends on the text alone, so rejected rows are recognised by 128 bits of hashes of their text.
    """
    hashes = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    found = identify(docs.select(hashes.alias("hashes"), "text"), *learn(docs.filter(~_held_out())), key="hashes")
    rejected = stored(found.filter("rejected").select("hashes.*").distinct(), "rejected")
    hit = (hashes["a"] == rejected["a"]) & (hashes["b"] == rejected["b"])
    return docs.join(broadcast_if_small(rejected), hit, "left_anti")
