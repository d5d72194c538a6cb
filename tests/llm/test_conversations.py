"""Repair of conversations against an exhaustive search. All chat turns here are made up for the tests."""

import random
import re
from functools import cache

from marketlens.llm.conversations import Audits, cheapest_audits, repair

SCHEMA = "conv_id long, turn int, role string, text string, audit string, part int"


def _plain_repair(rows):
    """The contents of repair()'s row for one conversation, by trying all edits."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen
                      else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        """(cost, audit, repaired turns) of the cheapest way on after a turn of kind ``last``."""
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        full = {"u": "user", "a": "assistant"}[due]
        if inserted < 2:
            cost, audit, turns = best(i, due, inserted + 1)
            options.append((cost + 5, "I" + audit, ((full, ""), *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, turns = best(i + 1, last, 0)
            options.append((cost + 2, "D" + audit, turns))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                cost, audit, turns = best(i + 1, due, 0)
                options.append((cost + 1 + extra, "R" + audit, ((full, text), *turns)))
                if role[:1] == due or role[:1] == "s" and last == "":
                    cost, audit, turns = best(i + 1, role[:1], 0)
                    options.append((cost + extra, "K" + audit, ((role, text), *turns)))
        return min(options, default=(10**9, "", ()))

    cost, audit, turns = best(0, "", 0)
    initials = "".join(role[:1] or "-" for _, role, _ in rows)
    numbers = {t for t, _, _ in rows if t is not None}
    return {
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "n_turns": len(numbers),
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)),
        "cost": cost, "audit": audit, "turns": [*turns]}


def _conversations(seed, sizes):
    rng = random.Random(seed)
    rows = []
    for number, size in enumerate(sizes):
        for turn in range(size):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            if rng.random() < 0.6:
                role = ("user", "assistant")[turn % 2]
            text = rng.choice([None, "", " \n", "Yes.", "No", "Why? ", "x" * rng.randint(1, 99) + "!", f"Tale {turn}."])
            copies = [1, 1, 1, 2, 3][rng.randrange(5)]
            rows += [(number if number else None, rng.choice([turn, turn, turn, turn + 1, None]), role, text)] * copies
    return rows


def _joined(found):
    """Stretches of one conversation put together."""
    found = sorted(found, key=lambda r: r.stretch)
    assert [r.stretch for r in found] == list(range(found[0].n_stretches))
    add = lambda name: sum(r[name] for r in found)
    return {"first_turn": min((r.first_turn for r in found if r.first_turn is not None), default=None),
            "last_turn": max((r.last_turn for r in found if r.last_turn is not None), default=None),
            **{n: add(n) for n in ("n_turns", "blank", "duplicate", "truncated", "illegal", "cost")},
            "audit": "".join(r.audit for r in found), "turns": [(t.role, t.text) for r in found for t in r.turns]}


def _check(spark, rows, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repair(spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    by_id, given = {}, {}
    for r in found:
        by_id.setdefault(r.conv_id, []).append(r)
    for number, *row in rows:
        given.setdefault(number, []).append(tuple(row))
    assert by_id.keys() == given.keys()
    for number, some in given.items():
        assert _joined(by_id[number]) == _plain_repair(some), some
    return max(r.n_stretches for r in found)


def test_repair_is_the_cheapest_and_first_in_order(spark):
    _check(spark, _conversations(1, [random.Random(2).randint(1, 9) for _ in range(300)]), 4)


def test_long_conversations_are_spread_over_tasks(spark):
    assert _check(spark, _conversations(3, [150, 2, 1, 90, 3]), 13) > 3


def test_a_table_without_rows(spark):
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0


def test_audits_have_the_allowed_roles(spark):
    rng = random.Random(5)
    for _ in range(300):
        turns = [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(0, 12))]
        audits, best = cheapest_audits(turns)
        assert re.fullmatch("[IKRD]*", audits.text(best[0][1]))


def test_comparison_does_not_rely_on_hashes():
    """With a modulus of 3 nearly all hashes collide; the order must not change."""
    rng = random.Random(4)
    for modulus in (3, (1 << 61) - 1):
        audits, nodes = Audits(modulus), [0]
        for _ in range(300):
            nodes.append(audits.add(rng.choice(nodes[-40:]), rng.choice("DIKR")))
        for _ in range(3000):
            a, b = rng.sample(nodes, 2)
            assert audits.precedes(a, b) == (audits.text(a) < audits.text(b))
