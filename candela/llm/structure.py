"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A repaired conversation is empty, or it is an optional system turn followed by one or
more exchanges of user and assistant.  Each row of a conversation becomes one letter of
its signature: the row's role and fault.  Conversations with equal signatures need equal
edits, and signatures that end alike need equal edits from there on.  So the distinct
signatures form an automaton that shares suffixes, built from their ends in sorted order.
For each of its nodes, and each place in the grammar, the cheapest way to the end and its
first edit are worked out once for all conversations.

Edits, from the cheapest: keep a row (K), give it the other role (R), delete it (D), or
insert an empty turn (I).  Blank and repeated rows must go.  A cut-off row that stays
costs extra.  Of equally cheap repairs the one whose letters come first is taken.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.common import stored

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# The grammar: the turn that each place accepts and the place it leads to.  A conversation may end at 0 and 3.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
ACCEPTS = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
           AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
ENDS = (START, AFTER_ASSISTANT)
# What a changed or inserted turn becomes.
MADE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Signature letters: the role's initial, a capital for cut-off rows; other roles are o, and x must be deleted.
GONE = "x"

# Cost to the end and first edit for each place of the grammar.
Node = tuple[tuple[float, str], ...]


def _with_insertions(costs: list[tuple[float, str]]) -> Node:
    """The best first edits when empty turns may be inserted before the next row."""
    for _ in MADE:
        costs = [min(own, (INSERT + costs[ACCEPTS[place][MADE[place]]][0], "I")) for place, own in enumerate(costs)]
    return tuple(costs)


END: Node = _with_insertions([(0 if place in ENDS else float("inf"), "") for place in ACCEPTS])


def before(letter: str, rest: Node) -> Node:
    """The node of a suffix that is one row longer than that of ``rest``."""
    costs = []
    for place, accepted in ACCEPTS.items():
        ways = [(DELETE + rest[place][0], "D")]
        if letter != GONE:
            extra = CUT_OFF if letter.isupper() else 0
            ways.append((REROLE + extra + rest[accepted[MADE[place]]][0], "R"))
            if letter.lower() in accepted:
                ways.append((extra + rest[accepted[letter.lower()]][0], "K"))
        costs.append(min(ways))
    return _with_insertions(costs)


def cheapest(nodes: list[Node], signature: str) -> tuple[int, str]:
    """Cost and edits of a signature, from the nodes of its suffixes, shortest first."""
    place, left, edits = START, len(signature), []
    while (edit := nodes[left][place][1]) != "":
        edits.append(edit)
        if edit != "I":
            left -= 1
        if edit != "D":
            role = signature[-left - 1].lower() if edit == "K" else MADE[place]
            place = ACCEPTS[place][role]
    return int(nodes[-1][START][0]), "".join(edits)


def _repair_signatures(batches):
    """Signatures arrive sorted from their ends, so only the suffixes of the last one can be shared with the next."""
    import pyarrow as pa

    nodes, last = [END], ""
    for batch in batches:
        rows = []
        for signature in batch.column(0).to_pylist():
            backwards = signature[::-1]
            shared = next((i for i, (x, y) in enumerate(zip(backwards, last, strict=False)) if x != y), min(len(backwards), len(last)))
            del nodes[shared + 1:]
            for letter in backwards[shared:]:
                nodes.append(before(letter, nodes[-1]))
            rows.append((signature, *cheapest(nodes, signature)))
            last = backwards
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["signature", "cost", "audit"])


def repair_signatures(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``audit`` of every distinct ``signature``."""
    backwards = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    return ordered.mapInArrow(_repair_signatures, "signature string, cost long, audit string")


def with_faults(turns: DataFrame) -> DataFrame:
    """Each row's ``initial`` (of its role), first ``fault`` if any, and signature ``letter``.

    Rows are blank without a character other than white space, duplicate when role and
    text stood in an earlier row of the conversation, and truncated when the last such
    character is not a full stop, exclamation or question mark.
    """
    said = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    rows = turns.select("conv_id", "turn", "role", F.substring("role", 1, 1).alias("initial"), _digest(F.col("text")).alias("digest"),
                        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    # One exchange by conversation also serves the window over its equal rows.
    alike = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(alike) > 1)
    rows = rows.withColumn("fault", F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut_off"), "truncated"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return rows.select("conv_id", "turn", "role", "digest", "initial", "fault", letter.alias("letter"))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _complete(turns: DataFrame) -> DataFrame:
    """The columns in use, with a space for a missing role or text."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _signatures(schema: T.StructType):
    """Figures and signature of each conversation, whose rows arrive in order."""
    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, now, state = to_arrow_schema(schema), None, None

        def row():
            first, last, different = state["turns"]
            gaps = last - first + 1 - different if different else 0
            return [now, gaps, *[state[f] for f in FIGURES[1:]], "".join(state["letters"])]

        for batch in batches:
            done = []
            for conv, turn, initial, fault, letter in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != now:
                    if state is not None:
                        done.append(row())
                    now, was = conv, None
                    state = dict.fromkeys(FIGURES, 0) | {"turns": (0, 0, 0), "letters": []}
                first, last, different = state["turns"]
                if turn is not None and (turn != last or not different):
                    state["turns"] = (first if different else turn, turn, different + 1)
                if fault:
                    state[fault] += 1
                state["illegal"] += was is not None and was + initial not in ("su", "ua", "au")
                state["letters"].append(letter)
                was = initial
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), arrow, strict=True)], schema=arrow)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row(), arrow, strict=True)], schema=arrow)

    return run


def audit(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest repair: ``cost``, and ``audit`` with one letter per edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are taken by ``turn``, NULL
    first, those of one turn by role and then by a digest of their text.  ``gaps`` counts
    the missing turn numbers between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault; ``illegal`` counts neighbours that do not
    follow each other in a sound conversation.  A NULL role or text counts as a space.
    """
    rows = with_faults(_complete(turns)).sortWithinPartitions("conv_id", "turn", "role", "digest")
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *[T.StructField(f, T.LongType()) for f in FIGURES],
                           T.StructField("signature", T.StringType())])
    found = stored(rows.select("conv_id", "turn", "initial", "fault", "letter").mapInArrow(_signatures(schema), schema), "signatures")
    return found.join(repair_signatures(found), "signature").select("conv_id", *FIGURES, "cost", "audit")


def _repaired(schema: T.StructType):
    """The turns that each conversation's edits leave; the edits arrive first and then its rows in order."""
    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        edits, at, place, position = "", 0, START, 0
        for batch in batches:
            made = []

            def inserted(conv):
                nonlocal at, place, position
                while edits[at:at + 1] == "I":
                    made.append((conv, position, ROLES[MADE[place]], ""))
                    at, place, position = at + 1, ACCEPTS[place][MADE[place]], position + 1

            for conv, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    edits, at, place, position = audit, 0, START, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        role = role if edit == "K" else ROLES[MADE[place]]
                        made.append((conv, position, role, text))
                        place, position = ACCEPTS[place][role[0]], position + 1
                inserted(conv)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), arrow, strict=True)], schema=arrow)

    return run


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``audits`` comes from ``audit`` over the same rows.  The result's partitions hold whole
    conversations, each in order.
    """
    rows = _complete(turns).withColumn("digest", _digest(F.col("text")))
    both = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), "turn", "role", "digest")
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_repaired(schema), schema)


def _digests(schema: T.StructType):
    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, now, digest = to_arrow_schema(schema), None, None

        def rows(done):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), arrow, strict=True)], schema=arrow)

        for batch in batches:
            done = []
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield rows(done)
        if digest:
            yield rows([(now, digest.hexdigest())])

    return run


def summarize_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``audit`` with a digest of each repaired conversation, written as lines of ``role:text``.

    Every ``conv_id`` of ``conversations`` has a row; those without a row in ``turns`` have
    zeros, no edits and the digest of an empty text.
    """
    audits = stored(audit(turns), "audits")
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("repaired_sha256", T.StringType())])
    digests = repair(turns, audits).mapInArrow(_digests(schema), schema)
    known = conversations.select("conv_id").distinct()
    found = known.join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (*FIGURES, "cost")], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
