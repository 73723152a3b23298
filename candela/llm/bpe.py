"""BPE encoding and decoding that reuses passages shared between documents.

Texts are cut where a rolling hash of the last 16 bytes has six zero bits and a
word ends, so equal passages are cut alike wherever they stand, and an edit moves
only the cuts beside it.  A task encodes each chunk once while it stays in a
bounded memory.  A new chunk is put together from its words, each of which the
tokenizer also sees once.

Parts may be joined only where the tokenizer gives the joined text the same ids.
That is checked at every join: the two words that meet are encoded together and
compared.  The outcome is remembered by the characters that meet, which is all a
pre-tokenizer looks at between words.  Where they disagree, the parts are encoded
again as one, and the longer part is compared with the next, until all joins agree.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from candela.llm.common import Recent, kept, map_texts, read_table

# A word with the white space before it, or white space at the end.
PIECE = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# What meets between two words: the last character, white space and the character after it.
SEAM = re.compile(r"(?=([^\x20\x09-\x0D][\x20\x09-\x0D][\s\S]?))")
# A word of Latin-1 letters, alone or before one stop or comma.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SIMPLE = re.compile(rf"[ \t-\r]*([{LETTERS}]+)([.,]?)")
# Byte-level vocabularies write the bytes 0x80 to 0xA0 and 0xAD of such letters as U+0122 to U+0143.
WRITTEN = {b: 0x122 + i for i, b in enumerate([*range(0x80, 0xA1), 0xAD])}
CUT_MASK = 0x3F << 26
WORDS_REMEMBERED = 200_000
CHUNKS_REMEMBERED = 25_000
SEAMS_REMEMBERED = 100_000

# A random 32-bit number for each byte, from which the rolling hash is summed.
ROLLED = np.random.RandomState(16).randint(0, 2**32, 256, np.uint32)


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut before white space at content-defined places; the parts join to ``data``."""
    raw = np.frombuffer(data, np.uint8)
    rolled = ROLLED[raw]
    for step in (1, 2, 4, 8):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    at = np.flatnonzero(space[1:] & ~space[:-1] & ((rolled[:-1] & np.uint32(CUT_MASK)) == 0)) + 1
    ends = [0, *at.tolist(), len(data)]
    return [data[a:b] for a, b in zip(ends, ends[1:])]


class Codec:
    """Encodes and decodes whole texts exactly as ``tokenizers`` does, from remembered parts."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.glue = " " if self.tokenizer.decoder is None else ""
        self.merge = self.tokenizer.model.tokenize
        known = sorted(w.removesuffix("</w>") for w in self.tokenizer.get_vocab() if w.removesuffix("</w>").isalpha())
        accented = [a + b for a in re.findall(f"[{LETTERS}]", "".join(map(chr, range(256)))) for b in "aé"]
        tried = [before + case(w) + end for w in [*known[::50], *accented] for case in (str, str.capitalize)
                 for before in ("", "\n ") for end in ("", ",", ".")]
        # Simple words may skip the normalizer and pre-tokenizer if that changes none of the vocabulary's own words.
        self.simple = self.glue == " " and all(
            self.merged(*found.groups()) == self.whole(w) for w in tried if (found := SIMPLE.fullmatch(w)))
        self.words = Recent(self.word, WORDS_REMEMBERED)
        self.chunks = Recent(self.built, CHUNKS_REMEMBERED)
        self.smooth: set[str] = set()

    def whole(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian unsigned 32-bit integers and the decoded text, by the tokenizer."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes(), self.tokenizer.decode(ids, skip_special_tokens=False)

    def merged(self, letters: str, stop: str) -> tuple[bytes, str]:
        """As ``whole`` for a simple word, by the tokenizer's merges alone."""
        written = letters.lower()
        if not written.isascii():
            written = written.encode().decode("latin-1").translate(WRITTEN)
        tokens = self.merge(written) + (self.merge(stop) if stop else [])
        return array("I", [t.id for t in tokens]).tobytes(), " ".join([t.value for t in tokens])

    def word(self, piece: str) -> tuple[bytes, str]:
        simple = self.simple and SIMPLE.fullmatch(piece)
        return self.merged(*simple.groups()) if simple else self.whole(piece)

    def agree(self, left: str, right: str) -> bool:
        """Whether two neighbouring words encode the same together as apart."""
        seam = left[-1] + right[:2]
        if seam in self.smooth:
            return True
        if self.whole(left + right)[0] != self.words[left][0] + self.words[right][0]:
            return False
        if len(self.smooth) >= SEAMS_REMEMBERED:
            self.smooth.clear()
        self.smooth.add(seam)
        return True

    def joined(self, parts: Iterable[tuple[bytes, str]]) -> tuple[bytes, str]:
        ids, decoded = zip(*parts, strict=True)
        return b"".join(ids), self.glue.join(filter(None, decoded))

    def built(self, chunk: bytes) -> tuple[tuple[bytes, str], str, str]:
        """A chunk's ids and decoded text, and its first and last word."""
        text = chunk.decode()
        words = PIECE.findall(text)
        if self.smooth.issuperset(SEAM.findall(text)) or all(map(self.agree, words, words[1:])):
            return self.joined(map(self.words.__getitem__, words)), words[0], words[-1]
        return self.whole(text), words[0], words[-1]

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids (as in ``whole``) and decoded text of a whole text."""
        if not text:
            return b"", ""
        done, last = [], ""
        source: list[str] = []
        for chunk in chunks(text.encode()):
            code, first, end = self.chunks[chunk]
            if last and not self.agree(last, first):
                source[-1] += chunk.decode()
                done[-1] = self.whole(source[-1])
            else:
                source.append(chunk.decode())
                done.append(code)
            last = end
        return self.joined(done)


def codec(definition: str) -> Codec:
    """This Python worker's codec, which later tasks go on using."""
    return kept(("codec", definition), lambda: Codec(definition))


def encode(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of every row.

    ``definition`` is a tokenizer's JSON.  NULL and empty texts have no ids and decode to "".
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def start():
        own = codec(shared.value)
        return lambda texts: tuple(zip(*map(own.encode, texts), strict=True))

    return map_texts(docs, key, text, "ids binary, decoded string", start)


def encode_digests(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``encode``, with the number of ids and SHA-256 digests in place of ids and text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def start():
        own = codec(shared.value)

        def digests(texts):
            coded = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                     for ids, decoded in map(own.encode, texts)]
            return tuple(zip(*coded, strict=True))

        return digests

    return map_texts(docs, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def word_tokenizer(tokenizers: str | None = None) -> str:
    """The JSON of the lower-casing word tokenizer in a folder, by default ``$TOKENIZER_DIR``."""
    return (Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def document_encodings(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every document."""
    return encode_digests(read_table(spark, root, "documents"), word_tokenizer(tokenizers))


def encode_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The ids and decoded text of every document, for the end of the corpus pipeline."""
    return encode(docs, word_tokenizer())
