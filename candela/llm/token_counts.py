"""Token counts of byte-level BPE tokenizers without encoding most of the text.

A vocabulary string that encodes alone as one token costs one token wherever it is
a whole pre-token.  Which strings do is proven once, before the job, by encoding
the vocabulary itself.  Each text is then cut into pre-tokens; those in the proven
set count one, and only the rest are merged, once per distinct string while it
stays in a bounded memory.
"""

from __future__ import annotations

import os
import unicodedata
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import Recent, kept, map_texts, read_table

# The pre-token pattern of byte-level BPE vocabularies of this family.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOKEN_LIMIT = 1024
REMEMBERED = 250_000
# Longer pre-tokens are merged each time and not remembered.
LONGEST_REMEMBERED = 64


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer encodes alone as exactly one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = set(tokenizer.get_added_tokens_decoder())
    ids = [i for i in range(tokenizer.get_vocab_size()) if i not in special]
    strings = tokenizer.decode_batch([[i] for i in ids])
    codes = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, i, code in zip(strings, ids, codes, strict=True) if code.ids == [i])


def count_tokens(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row; NULL and empty texts have 0 of both.

    ``definition`` is the JSON of a byte-level BPE tokenizer.  Special strings in a
    text count as the tokenizer reads them by default, as one token.
    """
    import json

    parts = json.loads(definition)
    before = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
        raise ValueError("only byte-level BPE without normalizer or prefix space can be counted by pre-tokens")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
    order = [parts["model"]["vocab"]["".join(pair)] for pair in merges]
    if order != sorted(order):
        raise ValueError("token ids must rise with the order of merges")
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))
    return map_texts(docs, key, text, "n_bytes long, n_tokens long", lambda: _counter(shared.value))


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The byte string of each token of a byte-level vocabulary.

    These vocabularies write a visible Latin-1 byte as its own character and the
    other bytes, in order, as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte.__getitem__, s)): i for s, i in vocabulary.items() if all(c in byte for c in s)}


def newer_characters() -> frozenset[str]:
    """Letters and digits that ``regex`` knows but Python's own, older Unicode tables do not.

    The tokenizer's tables may lack them too, so texts that hold one go to the tokenizer whole.
    """
    import regex

    unknown = "".join(c for c in map(chr, range(0x370, 0x110000)) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unknown))


def _counter(shared: tuple[str, frozenset[str]]):
    import json

    import regex
    import tiktoken
    from tokenizers import Tokenizer

    definition, proven = shared

    def build():
        parts = json.loads(definition)
        specials = [t["content"] for t in parts["added_tokens"]]
        vocabulary = {s: i for s, i in parts["model"]["vocab"].items() if s not in specials}
        merges = tiktoken.Encoding("merges", pat_str=r"[\s\S]+", mergeable_ranks=token_bytes(vocabulary), special_tokens={})

        def merged(piece: str) -> int:
            return 1 if piece in proven else len(merges.encode_ordinary(piece))

        special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        return Recent(merged, REMEMBERED), merged, newer_characters(), Tokenizer.from_str(definition), special

    count, merged, newer, tokenizer, special = kept(("token counts", definition), build)
    cut = regex.compile(PRETOKEN)

    def tokens(text: str) -> int:
        if not text.isascii() and not newer.isdisjoint(text):
            return len(tokenizer.encode(text, add_special_tokens=False))
        total = 0
        for part in special.split(text):
            pieces = cut.findall(part)
            if max(map(len, pieces), default=0) <= LONGEST_REMEMBERED:
                total += sum(map(count.__getitem__, pieces))
            else:
                total += sum(count[p] if len(p) <= LONGEST_REMEMBERED else merged(p) for p in pieces)
        return total + len(special.findall(text))

    return lambda texts: ([len(t.encode()) for t in texts], [tokens(t) for t in texts])


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    counted = count_tokens(read_table(spark, root, "documents"), (folder / "byte_bpe_50k.json").read_text())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
