"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
alternation, the assistant's last. Its rows, in the order of their turns (ties: role, text), may be
kept, given another role or deleted, and empty turns may be inserted. Blank and repeated rows must go;
a row that breaks off costs more if it stays. Of equally cheap repairs the one whose edits spell the
least string wins (D delete, I insert, K keep, R new role).

Each edit sequence is one big integer: its high digits are the cost, its low ones the letters in order,
at fixed places and with zeros at the end. The least integer on a path through a small graph (row, last
role so far) is the repair. Two sequences that reach the same node never continue each other, since the
longer one would hold two needless inserts. So the first letter that differs decides, whatever follows, and one
integer a node is enough.

A long conversation is no group of its own: rows are sorted over the whole table and cut into blocks. Each
block is solved for every role that may come before it, and only the costs and the order of
these solutions, a few numbers a block, are joined along a conversation.

Null roles and texts count as one space, so such texts are blank and such roles must change. Null turns come first. Rows without
a conversation id are one conversation. Other columns are ignored. An empty table has no repairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .staging import staged

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Rows and characters of a block.
BLOCK_ROWS, BLOCK_CHARS = 512, 8_000_000
BLANKS = " \t\n\x0b\x0c\r"
_LETTERS = "\0DIKR"
_ROLES = {"u": "user", "a": "assistant"}
# What came last: nothing, or a turn with this initial. A conversation may end after nothing or an assistant.
_STATES = ("", "s", "u", "a")
_TO_END = {"": "", "s": "II", "u": "I", "a": ""}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _missing(last: str, role: str) -> str | None:
    """Inserts needed before a turn of ``role`` after ``last``; None if it can't follow."""
    if role == "s":
        return "" if last == "" else None
    return "I" if (last == "u") == (role == "u") else ""


def _choices(initial: str, fault: str) -> list[list[tuple[int, int, str]]]:
    """For each state before a row: the states after it, with cost and letters."""
    out = []
    for before, last in enumerate(_STATES):
        found = [(before, DELETE, "D")]
        for after, role in enumerate(_STATES[1:], 1):
            inserts = _missing(last, role)
            if fault in ("blank", "duplicate") or inserts is None or (role == "s" != initial):
                continue
            cost = len(inserts) * INSERT + (role != initial) * REROLE + (fault == "truncated") * TRUNCATED
            found.append((after, cost, inserts + ("K" if role == initial else "R")))
        out.append(found)
    return out


_CHOICES = {(i, f): _choices(i, f) for i in (*_STATES,) for f in ("", "blank", "duplicate", "truncated")}


def _number(letters: str) -> int:
    out = 0
    for letter in letters:
        out = out << 3 | _LETTERS.index(letter)
    return out


_NUMBERS = {x: _number(x) for x in ("D", "K", "R", "IK", "IR")}


def solve(rows: list[tuple[str, str]]) -> list[list[tuple[int, int, int] | None]]:
    """The cheapest edits of ``rows`` (role initial, fault) from each state to each state: cost, letters
    as a number with zeros at the end, and their count."""
    places = 2 * len(rows)
    out = []
    for start in range(len(_STATES)):
        best: dict[int, tuple[int, int]] = {start: (0, 0)}
        for initial, fault in rows:
            choices, reached = _CHOICES[initial if initial in _ROLES or initial == "s" else "", fault], {}
            for before, (weight, length) in best.items():
                for after, cost, letters in choices[before]:
                    end = length + len(letters)
                    total = weight + (cost << 3 * places) + (_NUMBERS[letters] << 3 * (places - end))
                    if after not in reached or total < reached[after][0]:
                        reached[after] = total, end
            best = reached
        solutions = [best.get(end) for end in range(len(_STATES))]
        out.append([s and (s[0] >> 3 * places, s[0] & (1 << 3 * places) - 1, s[1]) for s in solutions])
    return out


def spelled(number: int, places: int, length: int) -> str:
    """The letters of a solution."""
    return "".join(_LETTERS[number >> 3 * (places - 1 - i) & 7] for i in range(length))


def apply_edits(audit: str, roles: list[str], texts: list[str], last: str = "") -> list[tuple[str, str]]:
    """The turns that the edits in ``audit`` make of the rows, after a turn with the initial ``last``."""
    out, rows = [], iter(zip(roles, texts))
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter != "K":
            role = _ROLES["a" if last == "u" else "u"]
        out.append((role, text))
        last = role[0]
    return out


def _sorted_rows(rows: DataFrame) -> DataFrame:
    """The rows in order over the whole table, and whether role and text were there at an earlier turn."""
    space = F.lit(" ")
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("digest", F.md5("text"))
    keys = ("conv_id", "role", "digest")
    seen = rows.groupBy(*[F.col(k).alias(f"seen_{k}") for k in keys]).agg(F.count("*").alias("n"), F.min("turn").alias("first"), F.max(F.col("turn").isNull()).alias("open"))
    same = [F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in keys]
    later = F.when(F.col("open"), F.col("turn").isNotNull()).otherwise(F.col("turn") > F.col("first"))
    marked = rows.join(seen.where("n > 1"), same, "left").select("conv_id", "turn", "role", "text", F.coalesce(later, F.lit(False)).alias("later"))
    return marked.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")


_BLOCK = "part int, seq long, costs array<long>, ranks array<int>, audits array<string>, roles array<string>, texts array<string>, " \
    "first_turn long, last_turn long, turns long, first_role string, last_role string, blank long, duplicate long, truncated long, illegal long"


def _block(part: int, seq: int, rows: list[tuple]) -> dict:
    """One block of (turn, role, text, repeated)."""
    faults = []
    for _, _, text, repeated in rows:
        end = text.rstrip(BLANKS)
        faults.append("blank" if not end else "duplicate" if repeated else "truncated" if end[-1] not in ".!?" else "")
    initials = [role[:1] for _, role, _, _ in rows]
    solved = [s for row in solve(list(zip(initials, faults))) for s in row]
    places = 2 * len(rows)
    # Solutions from one state are put in the order of their letters.
    ranks = []
    for start in range(0, len(solved), len(_STATES)):
        numbers = [s[1] if s else -1 for s in solved[start : start + len(_STATES)]]
        ranks += [sorted(numbers).index(n) for n in numbers]
    turns = [t for t, _, _, _ in rows if t is not None]
    return {
        "part": part,
        "seq": seq,
        "costs": [s and s[0] for s in solved],
        "ranks": ranks,
        "audits": [s and spelled(s[1], places, s[2]) for s in solved],
        "roles": [r[1] for r in rows],
        "texts": [r[2] for r in rows],
        "first_turn": turns[0] if turns else None,
        "last_turn": turns[-1] if turns else None,
        "turns": len(set(turns)),
        "first_role": initials[0],
        "last_role": initials[-1],
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
    }


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, held, chars, before, done = TaskContext.get().partitionId(), 0, [], 0, None, []
        for batch in batches:
            schema = pa.schema([pa.field("conv_id", batch.schema.field("conv_id").type), *_FIELDS])
            for conv, turn, role, text, later in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (before[0] != conv or len(held) >= block_rows or chars >= BLOCK_CHARS):
                    done.append({"conv_id": before[0], **_block(part, seq, held)})
                    seq, held, chars = seq + 1, [], 0
                held.append((turn, role, text, later or before == (conv, turn, role, text)))
                before, chars = (conv, turn, role, text), chars + len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if held:
            yield pa.RecordBatch.from_pylist([{"conv_id": before[0], **_block(part, seq, held)}], schema)

    return rows.mapInArrow(cut, f"conv_id {id_type}, {_BLOCK}")


_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
_ARROW |= {f"array<{name}>": pa.list_(kind) for name, kind in list(_ARROW.items())}
_FIELDS = [pa.field(*(name, _ARROW[kind])) for name, kind in (f.split(" ") for f in _BLOCK.split(", "))]
_PATH = "part int, seq long, piece long, start int, end int, last boolean, " + ", ".join(f"{c} long" for c in COUNTS)
_PATH_FIELDS = pa.schema([pa.field(n, {**_ARROW, "boolean": pa.bool_()}[k]) for n, k in (f.split(" ") for f in _PATH.split(", "))])


def _joined(blocks: Iterable[dict]) -> list[dict]:
    """The states before and after each block of one conversation, and its counts on the last."""
    at = {0: (0, 0)}  # cost and order of the best way to each state
    back, places = [], []
    total = dict.fromkeys(COUNTS, 0)
    turns, first, last, role = 0, None, None, None
    for block in blocks:
        reached: dict[int, tuple] = {}
        for before, (cost, order) in at.items():
            for after in range(len(_STATES)):
                i = before * len(_STATES) + after
                if block["costs"][i] is not None:
                    way = cost + block["costs"][i], order, block["ranks"][i], before
                    reached[after] = min(reached.get(after, way), way)
        by_letters = sorted(reached, key=lambda s: reached[s][1:3])
        at = {s: (reached[s][0], by_letters.index(s)) for s in reached}
        back.append({s: way[3] for s, way in reached.items()})
        places.append((block["part"], block["seq"]))
        for name in ("blank", "duplicate", "truncated", "illegal"):
            total[name] += block[name]
        total["illegal"] += role is not None and role + block["first_role"] not in ("su", "ua", "au")
        role = block["last_role"]
        if block["turns"]:
            turns += block["turns"] - (last == block["first_turn"])
            first, last = block["first_turn"] if first is None else first, block["last_turn"]
    total["gaps"] = last - first + 1 - turns if turns else 0
    total["cost"], _, state = min((cost + INSERT * len(_TO_END[_STATES[s]]), order, s) for s, (cost, order) in at.items())
    out = []
    for piece in reversed(range(len(back))):
        start = back[piece][state]
        out.append({"part": places[piece][0], "seq": places[piece][1], "piece": piece, "start": start, "end": state, "last": not out, **(dict.fromkeys(COUNTS) if out else total)})
        state = start
    return out


def _paths(blocks: DataFrame) -> DataFrame:
    """For each block the states that the repair of its conversation passes before and after it."""
    small = blocks.drop("audits", "roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "part", "seq")

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for _, group in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
            done += _joined(group)
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, _PATH_FIELDS)
                done = []
        yield pa.RecordBatch.from_pylist(done, _PATH_FIELDS)

    return small.mapInArrow(join, _PATH)


def repaired_pieces(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The repaired conversations of ``rows`` (``conv_id, turn, role, text``) in pieces of bounded size.

    Columns: ``conv_id``; ``piece``, from 0 in each conversation; ``audit``, the letters of the edits;
    ``messages``, an array of role and text; and on a conversation's last piece (``last``) its ``cost`` and what was found: ``gaps`` in the
    turns, ``blank``, ``duplicate`` and ``truncated`` rows by their first fault, and ``illegal`` neighbours.
    """
    blocks = staged(_blocks(_sorted_rows(rows), block_rows), "conversations")
    paths = staged(_paths(blocks), "conversations")
    id_field = blocks.schema["conv_id"].dataType.simpleString()
    chosen = F.element_at("audits", (F.col("start") * len(_STATES) + F.col("end") + 1).cast("int"))
    met = blocks.join(paths.select("part", "seq", "piece", "start", "end", "last", *[F.col(c).alias(f"all_{c}") for c in COUNTS]), ["part", "seq"])
    met = met.select("conv_id", "piece", "last", *[F.col(f"all_{c}").alias(c) for c in COUNTS], chosen.alias("audit"), "start", "end", "roles", "texts")
    message = pa.struct([pa.field("role", pa.string()), pa.field("text", pa.string())])

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            audits, messages = [], []
            for audit, start, end, last, roles, texts in zip(*(batch.column(c).to_pylist() for c in ("audit", "start", "end", "last", "roles", "texts"))):
                audits.append(audit + (_TO_END[_STATES[end]] if last else ""))
                messages.append([{"role": r, "text": t} for r, t in apply_edits(audits[-1], roles, texts, _STATES[start])])
            kept = batch.select(["conv_id", "piece", "last", *COUNTS])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(audits, pa.string()), pa.array(messages, pa.list_(message))], [*kept.schema.names, "audit", "messages"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return met.mapInArrow(edit, f"conv_id {id_field}, piece long, last boolean, {counts}, audit string, messages array<struct<role:string,text:string>>")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per conversation: what was found, the cost, the edits (``audit``) and the SHA-256 of the
    repaired ``role:text`` lines.

    ``conversations`` (``conv_id``) may name more conversations; those without rows are sound and empty.
    """
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    pieces = repaired_pieces(rows, block_rows)
    id_type = pieces.schema["conv_id"].dataType
    texts = pieces.select("conv_id", "piece", *COUNTS, "audit", F.size("messages").alias("n"), F.array_join(lines, "\n").alias("repaired"))
    texts = texts.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    counts = [pa.field(c, pa.int64()) for c in COUNTS]
    schema = pa.schema([pa.field("conv_id", to_arrow_type(id_type)), *counts, pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())])

    # Pieces pass one by one, so a long conversation is hashed without being held.
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv, group in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
            sha, audit, started = hashlib.sha256(), [], False
            for row in group:
                audit.append(row["audit"])
                if row["n"]:
                    sha.update(("\n" if started else "").encode() + row["repaired"].encode("utf-8", "surrogatepass"))
                    started = True
            done.append({"conv_id": conv, **{c: row[c] for c in COUNTS}, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()})
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    found = texts.mapInArrow(digest, f"conv_id {id_type.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("asked")).distinct()
    empty = hashlib.sha256().hexdigest()
    return ids.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"),
    )
