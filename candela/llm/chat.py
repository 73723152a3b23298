"""Chat turns with typed content parts, formatted for training and read back.

A turn's content is a list of parts: text, or an image, audio clip or document that
is attached by reference.  ``PartVisitor`` has one method per type; it puts text in
escaped and every attachment as a placeholder, in their order, and the attachments'
references and the number of tokens their placeholders expand to are kept beside
the text.  Turns stay rows, so a conversation of any length is formatted in parallel.

Control strings start with ``<|``.  Inside texts and roles a backslash is put between
the two characters (one more where there are some already), which ``plain`` takes out.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
PARTS = "array<struct<type:string,text:string,ref:string,tokens:int>>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def plain(text: str) -> str:
    """Take back ``escaped``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<\\" in text else text


class PartVisitor:
    """What each type of part becomes in the formatted text; types without a method are refused."""

    def text(self, part: Column) -> Column:
        return escaped(F.coalesce(part["text"], F.lit("")))

    def image(self, part: Column) -> Column:
        return F.lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return F.lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return F.lit("<|document|>")

    def visit(self, part: Column) -> Column:
        unknown = F.raise_error(F.concat(F.lit("unknown part type: "), F.coalesce(part["type"], F.lit("NULL"))))
        chosen = F.when(part["type"] == "text", self.text(part))
        for kind in ("image", "audio", "document"):
            chosen = chosen.when(part["type"] == kind, getattr(self, kind)(part))
        return chosen.otherwise(unknown)


def text_parts(text: Column) -> Column:
    """The parts of a turn that is only text; NULL counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")))


def format_turns(turns: DataFrame, parts: Column, visitor: PartVisitor | None = None) -> DataFrame:
    """One row per turn: ``formatted`` text, its loss mask and its attachments.

    ``turns`` has ``conv_id``, ``turn`` and ``role``; ``parts`` is a column of type
    ``PARTS``, NULL for none.  ``loss_start`` and ``loss_chars`` mark the assistant's content
    within ``formatted``, in characters (0 for other roles).  ``attachments`` lists
    reference, type and expanded token count in the order of the placeholders, and
    ``expanded_tokens`` is their sum.  A NULL role is an empty one.
    """
    visitor = visitor or PartVisitor()
    body = F.coalesce(F.array_join(F.transform("parts", visitor.visit), ""), F.lit(""))
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEW_LINE))
    attached = F.transform(F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: p["type"] != "text"),
                           lambda p: F.struct(p["ref"].alias("ref"), p["type"].alias("type"),
                                              F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    rows = turns.select("conv_id", "turn", "role", parts.alias("parts"))
    rows = rows.select("conv_id", "turn", "role", F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                       body.alias("body"), attached.alias("attachments"))
    mine = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return rows.select(
        "conv_id", "turn", F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
        F.when(mine, F.length("head")).otherwise(0).alias("loss_start"),
        F.when(mine, F.length("body")).otherwise(0).alias("loss_chars"),
        "attachments", F.aggregate("attachments", F.lit(0), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments stay in the text."""
    role, body = TURN.fullmatch(formatted).groups()
    return plain(role.replace(NEW_LINE, "\n")), plain(body)


def _summaries(batches):
    """One row per conversation from its formatted turns, which arrive in order."""
    import pyarrow as pa

    now, state = None, None

    def row():
        turns, said, loss, learned, size = state
        return [now], [turns], [said.hexdigest()], [loss], [learned.hexdigest()], [size]

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        done = []
        for conv, formatted, start, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or conv != now:
                if state is not None:
                    done.append(row())
                now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(formatted)
            learned = plain(formatted[start:start + chars])
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_pydict({n: sum(v, []) for n, v in zip(names, zip(*done, strict=True), strict=True)})
    if state is not None:
        yield pa.RecordBatch.from_pydict(dict(zip(names, row(), strict=True)))


def summarize(formatted: DataFrame) -> DataFrame:
    """Per conversation, what reading its formatted turns back gives: counts and digests.

    Turns are taken in the order of ``turn``, NULL first, and equal ones in the order
    of their formatted text.  They stream through the digests, so memory does not
    grow with a conversation's length.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "formatted", "loss_start", "loss_chars").mapInArrow(
        _summaries, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long")
