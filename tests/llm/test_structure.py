from __future__ import annotations

import hashlib
import heapq
import random

from candela.llm import structure

SPACES = " \t\n\v\f\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain(rows):
    """Figures, edits and digest of one conversation, by a search over all edits in order of cost and letters."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    figures = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, made = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return *figures, cost, edits, hashlib.sha256("\n".join(made).encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        ways = [("I", 5, at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, made))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] else 0
                ways += [("K", extra, at + 1, own, text), ("R", extra + 1, at + 1, "user", text), ("R", extra + 1, at + 1, "assistant", text)]
        for letter, price, to, role, text in ways:
            if role and role[0] in NEXT[last]:
                heapq.heappush(heap, (cost + price, edits + letter, to, role[0], (*made, f"{role}:{text}")))


def test_repairs_equal_a_search_over_all_edits(spark):
    """Made-up conversations with every fault, odd roles and repeated or missing turn numbers."""
    rng = random.Random(6)
    said = ["Yes.", "Why?", "no end", "Well.\n", "end. ", "", " \t", None, "Yes."]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "User", "", None]),
             rng.choice(said), 1) for conv in range(150) for _ in range(rng.randint(1, 12))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int")
    known = spark.createDataFrame([(i,) for i in [*range(151), 3]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in structure.summarize_repairs(turns, known).collect()}
    want = {conv: plain([r[1:4] for r in rows if r[0] == conv]) for conv in range(150)}
    assert got == want | {150: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Bye."), (2, 0, "user", "")],
                                  "conv_id long, turn int, role string, text string")
    audits = structure.audit(turns)
    assert {r.conv_id: r.audit for r in audits.collect()} == {1: "DKR", 2: "D"}
    got = structure.repair(turns, audits).collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Bye.")]


def test_long_conversation_and_empty_tables(spark):
    turns = spark.range(30_001).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    row = structure.summarize_repairs(turns, turns).first()
    assert row.cost == 2 and row.audit == "K" * 30_000 + "D"
    empty = turns.limit(0)
    assert structure.summarize_repairs(empty, empty).count() == 0
