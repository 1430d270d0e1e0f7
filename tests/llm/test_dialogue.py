"""Repaired conversations against a search of all edits.  The conversations are made up and deliberately faulty."""

import random
import re
from itertools import groupby

from orderbase.llm.dialogue import Planner, repair_conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(messages):
    """Least (cost, letters) over all edits, message by message; ``messages`` are (role initial, fault)."""
    best = {("", ""): 0}  # (last role, letters) -> cost
    for step, (role, fault) in enumerate([*messages, (None, None)]):
        for _ in range(2):
            for (last, letters), cost in list(best.items()):
                to = "a" if last == "u" else "u"
                key = (to, letters + "I")
                if letters.count("I") < 2 * (step + 1) and best.get(key, 99) > cost + 2:
                    best[key] = cost + 2
        if role is None:
            return min((cost, letters) for (last, letters), cost in best.items() if last in ("", "a"))
        after = {}
        for (last, letters), cost in best.items():
            options = [(last, "D", 3)]
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                if (last, role) in NEXT:
                    options.append((role, "K", late))
                options.append(("a" if last == "u" else "u", "R", 2 + late))
            for to, letter, price in options:
                after[to, letters + letter] = min(after.get((to, letters + letter), 99), cost + price)
        # Paths far above the cheapest cannot win: two insertions reach any state.
        best = {k: c for k, c in after.items() if c <= min(after.values()) + 4}


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    seen, messages = set(), []
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        messages.append((role[:1], fault))
    cost, audit = cheapest(messages)
    initials = [m[0] for m in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    left, repaired, last = iter(rows), [], ""
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            repaired.append((role, text))
    counts = [sum(m[1] == f for m in messages) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit), repaired


def made_up_conversations():
    rng = random.Random(13)
    for conv_id in range(150):
        for _ in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No! ", "Why?\n", "cut", "", " \t", None, "é", "A. " + "b " * 50 + "."])
            yield conv_id, rng.choice([None, *range(8)]), role, text


def test_repairs_match_all_edits(spark):
    rows = list(made_up_conversations())
    turns = spark.createDataFrame([(*r, 1) for r in [*rows, (None, 1, "user", "Hi.")]], "conv_id long, turn long, role string, text string, row int")
    repair = repair_conversations(turns)
    report = {r[0]: tuple(r[1:]) for r in repair.report.collect()}
    messages = {}
    for r in sorted(repair.messages.collect(), key=lambda r: (r.conv_id, r.place)):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, held in groupby(rows, key=lambda r: r[0]):
        summary, repaired = expected([r[1:] for r in held])
        assert report.pop(conv_id) == summary
        assert messages.pop(conv_id, []) == repaired
    assert not report and not messages


def test_one_very_long_conversation(spark):
    """A message repeated 30,000 times among thousands of others, and an assistant that never stops."""
    turns = spark.range(100_000).selectExpr(
        "1 AS conv_id", "if(id < 30000, 5, id) AS turn", "if(id < 30000, 'user', 'assistant') AS role",
        "if(id < 30000, 'Again.', concat(id, '.')) AS text",
    )
    repair = repair_conversations(turns)
    report = repair.report.first()
    # A user must stand before each assistant: every second one changes its role.
    assert (report.gaps, report.duplicate, report.illegal) == (29994, 29999, 99998)
    assert report.audit[:30000] == "K" + "D" * 29999
    assert repair.messages.count() == sum(report.audit.count(c) for c in "KRI")


def test_powers_equal_single_steps():
    rng, planner = random.Random(3), Planner()
    for _ in range(60):
        messages = [rng.choice("suat") + rng.choice("bdt..") for _ in range(3)]
        messages = [m for m in messages for _ in range(rng.randrange(1, 4))][:6]
        faults = {"b": "blank", "d": "duplicate", "t": "truncated", ".": None}
        assert planner.plan(messages) == cheapest([(m[0], faults[m[1]]) for m in messages])


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report.count() == repair.messages.count() == 0
