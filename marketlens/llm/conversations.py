"""Repair of conversations by the fewest, cheapest edits.

A conversation should be an optional system turn followed by pairs of a user and an assistant turn.
Each of its rows is kept (K), given the role that its place needs (R) or deleted (D), and turns that
are missing are inserted empty (I). The letters of these edits, in order, are the conversation's audit.
A dynamic programme over the rows holds the cheapest audit for each kind of turn that may come last;
of equally cheap ones the first in alphabetical order wins.

Rows are sorted over the whole cluster, so a very long conversation is spread over several tasks. Each
task then tells what its stretch costs from every kind of turn before it to every kind at its end. These
few numbers settle which way through the stretches is the cheapest.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from marketlens.llm.rows import split_by_partner
from marketlens.session import ensure_checkpoint_dir

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\v\f\r"
#: What the last turn so far can be. A conversation may end at START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)


def _due(state: int) -> int:
    """The kind of turn that must follow, system turns at the beginning aside."""
    return ASSISTANT if state == USER else USER


def _after(state: int, initial: str) -> int | None:
    """The state after keeping a turn whose role begins with ``initial``, if it may stand here."""
    if initial == "s":
        return SYSTEM if state == START else None
    due = _due(state)
    return due if initial == ("a" if due == ASSISTANT else "u") else None


def _ways(initial: str) -> list[tuple[int, int, str, int]]:
    """(state before, state after, edits, their cost) for keeping a row or changing its role."""
    ways = []
    for state in STATES:
        for at, edits, cost in ((state, "", 0), (_due(state), "I", INSERT)):
            kept = _after(at, initial)
            if kept is not None:
                ways.append((state, kept, edits + "K", cost))
            if kept != _due(at):
                ways.append((state, _due(at), edits + "R", cost + REROLE))
    return ways


WAYS = {initial: _ways(initial) for initial in ("s", "u", "a", "")}


class Audits:
    """Strings of edits that share their beginnings: each is a letter linked to the string before it.

    Every node knows its ancestors 1, 2, 4, ... letters back and a rolling hash of its whole string,
    so two strings are compared by searching for the end of their common beginning. Hashes only guide
    the search: its outcome counts if both sides come from one node, otherwise the strings themselves do.
    """

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus = modulus
        self.letter, self.depth, self.hash, self.back = [""], array("q", [0]), array("q", [0]), [array("q", [0])]

    def add(self, node: int, letters: str) -> int:
        for letter in letters:
            new = len(self.letter)
            self.letter.append(letter)
            self.depth.append(self.depth[node] + 1)
            self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % self.modulus)
            if self.depth[new] >> len(self.back):
                self.back.append(array("q", bytes(8 * new)))
            for level in self.back:
                level.append(node)
                node = level[node]
            node = new
        return node

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.back[0][node]
        return "".join(reversed(letters))

    def _lift(self, node: int, depth: int) -> int:
        for k in reversed(range(len(self.back))):
            if self.depth[node] - (1 << k) >= depth:
                node = self.back[k][node]
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before string ``b`` in alphabetical order."""
        x, y = self._lift(a, self.depth[b]), self._lift(b, self.depth[a])
        for level in reversed(self.back):
            if self.hash[level[x]] != self.hash[level[y]]:
                x, y = level[x], level[y]
        if self.back[0][x] == self.back[0][y] and self.letter[x] != self.letter[y]:
            return self.letter[x] < self.letter[y]
        return self.text(a) < self.text(b)


#: A row as the dynamic programme sees it: its role's initial, whether it has to go, whether it is cut off.
Turn = tuple[str, bool, bool]


def cheapest_audits(turns: list[Turn], start: int = START) -> tuple[Audits, list[tuple[int, int] | None]]:
    """For each state at the end, the cost and node of the cheapest audit that begins at ``start``."""
    audits = Audits()
    best: list[tuple[int, int] | None] = [(0, 0) if s == start else None for s in STATES]
    for initial, must_go, cut_off in turns:
        found: list = [b and (b[0] + DELETE, b[1], "D") for b in best]
        if not must_go:
            extra = TRUNCATED if cut_off else 0
            for before, after, edits, cost in WAYS.get(initial, WAYS[""]):
                if best[before] is None:
                    continue
                cost += best[before][0] + extra
                old = found[after]
                if old is None or cost < old[0]:
                    found[after] = (cost, best[before][1], edits)
                elif cost == old[0]:
                    node = best[before][1]
                    if edits < old[2] if node == old[1] else audits.precedes(node, old[1]):
                        found[after] = (cost, node, edits)
        best = [f and (f[0], audits.add(f[1], f[2])) for f in found]
    return audits, best


def _last_choice(ends: list[tuple[int, int] | None]) -> tuple[int, bool]:
    """The cheapest (state, whether an assistant turn is inserted after it) at which to end.

    ``ends`` has the cost and alphabetical rank of each state."""
    options = [(cost + (INSERT if state == USER else 0), rank, state)
               for state, (cost, rank) in ((s, e) for s, e in enumerate(ends) if e) if state != SYSTEM]
    state = min(options)[2]
    return state, state == USER


def _ranks(audits: Audits, best: list[tuple[int, int] | None]) -> list[tuple[int, int] | None]:
    """``best`` with the alphabetical rank of each audit in place of its node."""
    order = sorted((s for s in STATES if best[s]),
                   key=cmp_to_key(lambda a, b: -1 if audits.precedes(best[a][1], best[b][1]) else 1))
    return [best[s] and (best[s][0], order.index(s)) for s in STATES]


def _apply(audit: str, state: int, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired turns (role, text)."""
    names, left, out = {USER: "user", ASSISTANT: "assistant"}, iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "K":
            state = _after(state, role[:1])
        elif edit != "D":
            state = _due(state)
            role = names[state]
        if edit != "D":
            out.append((role, text))
    return out


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, list[tuple]]]:
    """(conversation, part, rows (turn, role, text, seen earlier)) of sorted batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (conversation, part), group in groupby(rows, key=lambda row: row[:2]):
        yield conversation, part, [row[2:] for row in group]


def _faults(rows: list[tuple]) -> list[str]:
    """The first fault of each row: blank, duplicate or truncated, or none."""
    faults, before = [], None
    for row in rows:
        text = row[2].rstrip(SPACE)
        faults.append("blank" if not text else "duplicate" if row[3] or row[:3] == before
                      else "" if text[-1] in ".!?" else "truncated")
        before = row[:3]
    return faults


def _turns(rows: list[tuple], faults: list[str]) -> list[Turn]:
    return [(row[1][:1], fault in ("blank", "duplicate"), fault == "truncated") for row, fault in zip(rows, faults)]


def _sorted_rows(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, turn, role, text, seen): all rows in order, and the partition each lies in.

    ``seen`` marks rows whose role and text the conversation has at an earlier turn. Copies within one
    turn lie side by side, in one partition."""
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    key = F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.col("conv_id").isNull().cast("string"),
                            F.length("role").cast("string"), "role", "text"))
    rows = rows.withColumn("key", key)
    again = (rows.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select(F.col("key").alias("id"), "first").checkpoint())
    some, others = split_by_partner(rows, again, "key")
    seen = F.coalesce(place > F.col("first"), F.lit(False)).alias("seen")
    some = some.join(again, F.col("key") == F.col("id"), "left").select("conv_id", "turn", "role", "text", seen)
    rows = others.select("conv_id", "turn", "role", "text", F.lit(False).alias("seen")).unionByName(some)
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return rows.select("conv_id", F.spark_partition_id().alias("part"), "turn", "role", "text", "seen").checkpoint()


def _split_conversations(rows: DataFrame) -> dict[tuple, tuple]:
    """How the stretches of conversations that lie in several partitions go together.

    Maps (conversation, part) to the states before and after the stretch, whether a turn is inserted
    at its end, the initial and turn just before it, its number and the number of stretches. There are
    fewer than two such stretches for each partition.
    """
    ends = rows.groupBy("part").agg(F.min(F.struct("conv_id")).alias("a"), F.max(F.struct("conv_id")).alias("b")).collect()
    parts: dict = {}
    for part, a, b in ends:
        for conversation in {a[0], b[0]}:
            parts.setdefault(conversation, []).append(part)
    split = [c for c, found in parts.items() if len(found) > 1]
    if not split:
        return {}
    wanted = F.col("conv_id").isin([c for c in split if c is not None])
    wanted = wanted | F.col("conv_id").isNull() if None in split else F.coalesce(wanted, F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, part, found in _stretches(batches):
            turns = _turns(found, _faults(found))
            table = [end or (-1, -1) for start in STATES for end in _ranks(*cheapest_audits(turns, start))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation], target.field(0).type), pa.array([part], pa.int32()),
                 pa.array([[c for c, _ in table]], pa.list_(pa.int64())), pa.array([[r for _, r in table]], pa.list_(pa.int64())),
                 pa.array([found[-1][1][:1]]), pa.array([found[-1][0]], pa.int64())], schema=target)

    schema = StructType([rows.schema["conv_id"], *_parse_datatype_string(
        "part int, costs array<long>, ranks array<long>, initial string, turn long").fields])
    target = to_arrow_schema(schema)
    found: dict = {}
    for row in rows.where(wanted).mapInArrow(run, schema).collect():  # fewer than two rows a partition
        found.setdefault(row[0], []).append(row)
    plan = {}
    for conversation, stretches in found.items():
        stretches.sort(key=lambda row: row.part)
        best, steps = [(0, 0), None, None, None], []
        for row in stretches:
            ends, chosen = [], []
            for end in STATES:
                options = [(best[s][0] + row.costs[4 * s + end], best[s][1], row.ranks[4 * s + end], s)
                           for s in STATES if best[s] and row.costs[4 * s + end] >= 0]
                ends.append(min(options)[:3] if options else None)
                chosen.append(min(options)[3] if options else None)
            order = sorted(e[1:] for e in ends if e)
            best = [e and (e[0], order.index(e[1:])) for e in ends]
            steps.append(chosen)
        state, insert = _last_choice(best)
        for i in reversed(range(len(stretches))):
            before = steps[i][state]
            previous = (stretches[i - 1].initial, stretches[i - 1].turn) if i else None
            plan[conversation, stretches[i].part] = (before, state, insert, previous, i, len(stretches))
            state, insert = before, False
    return plan


def repair(conversations: DataFrame) -> DataFrame:
    """Every conversation's cheapest repair.

    ``conversations`` has the columns conv_id, turn, role and text; others are left out. Rows are taken by
    turn, those without one first, then by role and text. NULL roles and texts count as one space, rows
    whose conv_id is NULL as one conversation. A row is blank without a character but white space,
    else a duplicate if its role and text came earlier, else truncated if it does not end in ``.``, ``!``
    or ``?``. Blank rows and duplicates have to be deleted.

    Returns conv_id, stretch and n_stretches (a very long conversation comes in several rows, numbered from
    0), first_turn, last_turn and n_turns (distinct turns, not counted twice over stretches), the counts
    blank, duplicate, truncated and illegal (neighbouring roles that may not follow each other), cost, audit
    and turns, the repaired (role, text).
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    rows = _sorted_rows(conversations)
    plan = _split_conversations(rows)
    schema = StructType([rows.schema["conv_id"], *_parse_datatype_string(
        "stretch int, n_stretches int, first_turn long, last_turn long, n_turns long, blank long, duplicate long, "
        "truncated long, illegal long, cost long, audit string, turns array<struct<role: string, text: string>>").fields])

    def one(conversation, part: int, found: list[tuple]) -> tuple:
        faults = _faults(found)
        before, end, insert, previous, stretch, of = plan.get((conversation, part), (START, None, False, None, 0, 1))
        audits, best = cheapest_audits(_turns(found, faults), before)
        if end is None:
            end, insert = _last_choice(_ranks(audits, best))
        cost, node = best[end]
        audit = audits.text(node) + ("I" if insert else "")
        initials = ([previous[0]] if previous else []) + [row[1][:1] for row in found]
        numbers = {row[0] for row in found if row[0] is not None}
        return (conversation, stretch, of, min(numbers, default=None), max(numbers, default=None),
                len(numbers - {previous[1]} if previous else numbers),
                *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                cost + (INSERT if insert else 0), audit,
                [{"role": r, "text": t} for r, t in _apply(audit, before, [row[1:3] for row in found])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, waiting, size = to_arrow_schema(schema), [], 0
        for conversation, part, found in _stretches(batches):
            waiting.append(one(conversation, part, found))
            size += len(found)
            if size >= 1024:
                yield _batch(waiting, target)
                waiting, size = [], 0
        yield _batch(waiting, target)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
