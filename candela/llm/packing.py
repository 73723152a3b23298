"""Documents packed into training sequences: all token ids in one line, cut into windows of equal length.

Global places come from two passes of prefix sums.  The first runs while a partition is
encoded and gives each document its place within the partition.  The second runs over
one total per partition and gives each partition its place in the whole line.  Every
window but the last is full.  A document that crosses the end of a window has a piece
on either side, and the earlier one is marked as continued.
"""

from __future__ import annotations

import re
from array import array

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.bpe import LETTERS, word_tokenizer
from candela.llm.common import Recent, broadcast_if_small, kept, map_texts, read_table, stored
from candela.llm.token_counts import token_bytes

# Tokens of a sequence, and the id that follows each document.
SEQUENCE_TOKENS, END_ID = 2048, 1
WORDS_REMEMBERED = 400_000
# A word of Latin-1 letters with or without marks after it, but for apostrophes.
PLAIN = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class WordIds:
    """Ids of whole texts as little-endian unsigned 32-bit integers, each distinct word encoded once.

    Needs a tokenizer for which white space only separates words; for others every text is encoded as a whole.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = {s: i for s, i in self.tokenizer.get_vocab().items() if s not in special}
        # White space never stands in a word, so a line break can mark a word's end.
        ranks = token_bytes({s: i for s, i in vocabulary.items() if not s.endswith("</w>")}) | {
            w + b"\n": i for w, i in token_bytes({s[:-4]: i for s, i in vocabulary.items() if s.endswith("</w>")}).items()}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        apart = all(self.whole(f"a{space}b") == self.whole("a") + self.whole("b") for space in " \t\n\v\f\r")
        known = [case(s[:-4]) + end for s in sorted(vocabulary)[::40] if s.endswith("</w>") and s[:-4].isascii()
                 for case in (str, str.capitalize) for end in ("", ",", "...")]
        # Plain words may skip the normalizer and pre-tokenizer if that changes none of the vocabulary's own words.
        self.plain = apart and all(self.merged(*found.groups()) == self.whole(w) for w in known if (found := PLAIN.fullmatch(w)))
        self.words = Recent(self.word, WORDS_REMEMBERED)
        self.encode = self.by_word if apart else self.whole

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def merged(self, letters: str, marks: str) -> bytes:
        return array("I", self.merges.encode_ordinary(f"{letters.lower()}\n{marks}\n" if marks else f"{letters.lower()}\n")).tobytes()

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        found = self.plain and PLAIN.fullmatch(text)
        return self.merged(*found.groups()) if found else self.whole(text)

    def by_word(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.encode().split()))


def _word_ids(definition: str) -> WordIds:
    """This Python worker's encoder, which later tasks go on using."""
    return kept(("word ids", definition), lambda: WordIds(definition))


def token_line(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end: int = END_ID) -> DataFrame:
    """Every row's ``ids``, ended by ``end``, their number ``tokens`` and the place ``at`` of the first in the whole line.

    NULL and empty texts have only the end id.  Rows keep the order they are read in.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def start():
        from pyspark import TaskContext

        encode, part, ending = _word_ids(shared.value).encode, TaskContext.get().partitionId(), end.to_bytes(4, "little")
        total = 0

        def placed(texts):
            nonlocal total
            coded, sizes, places = [encode(t) + ending for t in texts], [], []
            for ids in coded:
                sizes.append(len(ids) // 4)
                places.append(total)
                total += sizes[-1]
            return [part] * len(texts), places, sizes, coded

        return placed

    rows = stored(map_texts(docs, key, text, "part int, place long, tokens long, ids binary", start), "token-ids")
    totals = rows.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per partition of the input.
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = stored(totals.select("part", F.coalesce(before, F.lit(0)).alias("base")), "partition-places")
    return rows.join(broadcast_if_small(bases), "part").select(key, (F.col("base") + F.col("place")).alias("at"), "tokens", "ids")


def cut(line: DataFrame, key: str = "doc_id", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of a ``token_line`` in windows of ``length`` tokens.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence.  ``continued`` marks pieces that the end of a sequence cuts off.
    """
    at, tokens = F.col("at"), F.col("tokens")

    def piece(sequence):
        start = F.greatest(sequence * length - at, F.lit(0))
        size = F.least((sequence + 1) * length - at, tokens) - start
        return F.struct(
            start.alias("start"), size.alias("length"), sequence.alias("sequence_id"), (at + start - sequence * length).alias("offset"),
            (start + size < tokens).alias("continued"),
            F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"))

    windows = F.sequence(F.floor(at / length), F.floor((at + tokens - 1) / length))
    return line.select(F.col(key), tokens.alias("doc_tokens"), F.explode(F.transform(windows, piece)).alias("piece")).select(
        key, "doc_tokens", "piece.*")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = cut(token_line(read_table(spark, root, "documents"), word_tokenizer(tokenizers)))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "continued")
