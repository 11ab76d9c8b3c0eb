"""Repair of conversations against a search over all edit sequences. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from heapq import heappop, heappush

import pytest

from tonnage.llm.conversations import repair_report, repaired_pieces

SCHEMA = "conv_id long, turn long, role string, text string, piece int, cost string"
WHITE = " \t\n\x0b\x0c\r"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.strip(WHITE)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _cheapest(rows, faults):
    """The least (cost, letters) by trying edits in the order of their cost, with the turns they give."""
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, letters, at, turns = heappop(heap)
        roles = "".join(r[:1] for r, _ in turns)
        body = roles[1:] if roles[:1] == "s" else roles
        if at == len(rows) and (not roles or (body and body == "ua" * (len(body) // 2))):
            return cost, letters, "\n".join(f"{r}:{t}" for r, t in turns)
        if body != ("ua" * len(body))[: len(body)] or (at, letters) in done:
            continue
        done.add((at, letters))
        for role in ("user", "assistant"):
            if letters[-2:] != "II":
                heappush(heap, (cost + 3, letters + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heappush(heap, (cost + 4, letters + "D", at + 1, turns))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heappush(heap, (cost + extra, letters + "K", at + 1, (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + 3 + extra, letters + "R", at + 1, (*turns, (new, text))))


def _expected(rows):
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = _faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters, repaired = _cheapest(rows, faults)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256(repaired.encode()).hexdigest())


def _conversations():
    r = random.Random(5)
    odd = [
        (1, None, None, None),
        (1, None, "user", "Hi."),
        (1, None, "user", "Hi."),
        (2, 4, "system", "Be kind."),
        (3, 0, "tool", "42."),
        (3, 2, "", "42."),
        (4, 1, "assistant", " \t"),
        (None, 3, "user", "Who?"),
        (None, 3, "user", "Who"),
    ]
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "moderator"], ["Yes.", "No!", "So", "", "A\nb? ", "é"]
    return odd + [(c, r.choice([None, *range(6)]), r.choice(roles), r.choice(texts) + r.choice(["", "", "1."])) for c in range(10, 90) for _ in range(r.randint(1, 6))]


@pytest.mark.parametrize("block_rows", [1, 2, 512])
def test_repairs_are_the_cheapest(spark, block_rows):
    rows, by_id = _conversations(), defaultdict(list)
    for conv, *row in rows:
        by_id[conv].append(row)
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    asked = spark.createDataFrame([(c,) for c in [*by_id, 999]], "conv_id long")
    got = {row[0]: tuple(row)[1:] for row in repair_report(df, asked, block_rows).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {conv: _expected(found) for conv, found in by_id.items()} | {999: empty}


def test_long_conversation_is_cut(spark):
    rows = [(7, i, "user" if i % 3 else "assistant", f"Made-up turn {i}.", 0, "") for i in range(900)]
    pieces = repaired_pieces(spark.createDataFrame(rows, SCHEMA), block_rows=100).orderBy("piece").collect()
    assert len(pieces) >= 9 and [p.piece for p in pieces] == list(range(len(pieces))) and [p.last for p in pieces] == [False] * (len(pieces) - 1) + [True]
    roles = "".join(m.role[0] for p in pieces for m in p.messages)
    assert roles == "ua" * (len(roles) // 2)
    whole = repaired_pieces(spark.createDataFrame(rows, SCHEMA)).orderBy("piece").collect()
    assert "".join(p.audit for p in whole) == "".join(p.audit for p in pieces) and whole[-1].cost == pieces[-1].cost


def test_no_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
