"""Repair conversations whose turns are lost, repeated, empty, cut off or out of order.

A sound conversation is an optional system message and then user and assistant in
turn.  The cheapest edits that reach this form are found exactly:

* keeping a message is free, giving it another role costs 2, deleting it 3;
* an empty message may be inserted anywhere for 2;
* blank and repeated messages must be deleted, and one that is cut off costs 1 if it stays.

Where a conversation stands is one of four states (nothing yet, after system, after
user, after assistant), so a message is a 4 x 4 matrix of costs, and messages that are
alike in role and fault are one matrix raised to a power.  Powers of two are computed
once and kept, for the costs and for the edits alike, so a long stretch of equal
messages takes a few steps.

A message shrinks to two characters before a conversation's are brought together.
The texts stay spread over all tasks, those of one very long conversation included.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbase.llm.staging import small, stage

RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: State after a message: the key is the state before it (0 nothing, 1 system, 2 user, 3 assistant).
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ROLES = {2: "user", 3: "assistant"}
_BLOCK_BITS = 16


def _inserted(state: int) -> int:
    """State after an inserted message: only one role fits."""
    return 3 if state == 2 else 2


class Planner:
    """Cheapest edits for a row of messages, each written as role initial and fault (``b d t`` or ``.``)."""

    def __init__(self) -> None:
        self.costs: dict[tuple, list[list[float]]] = {}
        self.edits: dict[tuple, tuple[str, int]] = {}

    @staticmethod
    def choices(message: str, state: int):
        """Edits of one message with any inserted before it: letters, cost, and the state after."""
        role, fault = message
        letters, cost = "", 0
        for _ in range(3):  # a third insertion would repeat the state after the first
            yield letters + "D", cost + DELETE, state
            if fault in ".t":
                stays = cost + (CUT_OFF if fault == "t" else 0)
                if state in FOLLOWS.get(role, {}):
                    yield letters + "K", stays, FOLLOWS[role][state]
                yield letters + "R", stays + RETYPE, _inserted(state)
            letters, cost, state = letters + "I", cost + INSERT, _inserted(state)

    def cost(self, message: str, k: int) -> list[list[float]]:
        """Least cost between any two states over ``2**k`` equal messages."""
        if (message, k) not in self.costs:
            if k:
                half = self.cost(message, k - 1)
                table = [[min(a + b for a, b in zip(row, column, strict=True)) for column in zip(*half, strict=True)] for row in half]
            else:
                table = [[float("inf")] * 4 for _ in range(4)]
                for state in range(4):
                    for _, cost, after in self.choices(message, state):
                        table[state][after] = min(table[state][after], cost)
            self.costs[message, k] = table
        return self.costs[message, k]

    def before(self, message: str, k: int, ahead: tuple) -> tuple:
        """Cost to the end from each state before ``2**k`` equal messages, given that after them."""
        return tuple(min(a + b for a, b in zip(row, ahead, strict=True)) for row in self.cost(message, k))

    def unroll(self, message: str, k: int, state: int, ahead: tuple) -> tuple[str, int]:
        """The first in ASCII order of the cheapest edits of ``2**k`` equal messages, and the state after."""
        ahead = tuple(a - min(ahead) for a in ahead)
        key = (message, k, state, ahead)
        if key not in self.edits:
            if k:
                first, middle = self.unroll(message, k - 1, state, self.before(message, k - 1, ahead))
                second, last = self.unroll(message, k - 1, middle, ahead)
                self.edits[key] = first + second, last
            else:
                # No choice's letters begin another's, so the first here is first overall.
                least = min(cost + ahead[after] for _, cost, after in self.choices(message, state))
                self.edits[key] = min(
                    (letters, after) for letters, cost, after in self.choices(message, state) if cost + ahead[after] == least
                )
        return self.edits[key]

    def plan(self, messages) -> tuple[int, str]:
        """Least cost, and the edits in order: K(eep), R(ole changed), D(elete), I(nsert)."""
        blocks = []
        for message, run in groupby(messages):
            count = sum(1 for _ in run)
            blocks += [(message, k) for k in range(count.bit_length()) if count >> k & 1]
        # A conversation may end empty or after an assistant; what is missing is inserted.
        ahead = [(0, 2 * INSERT, INSERT, 0)]
        for message, k in reversed(blocks):
            ahead.append(self.before(message, k, ahead[-1]))
        cost, state, letters = ahead.pop()[0], 0, []
        for message, k in blocks:
            edits, state = self.unroll(message, k, state, ahead.pop())
            letters.append(edits)
        return cost, "".join(letters) + "I" * (0, 2, 1, 0)[state]


def _plan(batches):
    planner = Planner()
    for batch in batches:
        rows = []
        for conv_id, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            codes = "".join(b["codes"] for b in blocks)
            initials = codes[::2]
            illegal = len(initials) - 1 - sum(initials.count(pair) for pair in ("su", "ua", "au"))
            cost, audit = planner.plan(codes[i : i + 2] for i in range(0, len(codes), 2))
            rows.append((conv_id, illegal, cost, audit, blocks))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), batch.schema.field("blocks").type]
        columns = list(zip(*rows, strict=True)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "illegal", "cost", "audit", "blocks"]
        )


def _apply(batches):
    """Rows of the repaired conversations: their place, the stored message (if any) and a changed role."""
    names, types = ["conv_id", "place", "row", "new_role"], [pa.int64(), pa.int64(), pa.int64(), pa.string()]

    def rows(batch):
        for conv_id, audit, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            stored = ((b["row"] + i, b["codes"][2 * i]) for b in blocks for i in range(len(b["codes"]) // 2))
            state, place = 0, 0
            for edit in audit:
                row, role = (None, None) if edit == "I" else next(stored)
                if edit == "D":
                    continue
                state = FOLLOWS[role][state] if edit == "K" else _inserted(state)
                yield conv_id, place, row, None if edit == "K" else ROLES[state]
                place += 1

    for batch in batches:
        held = []
        for row in rows(batch):
            held.append(row)
            if len(held) == 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


@dataclass
class Repair:
    """``messages``: ``conv_id, place, role, text`` of the repaired conversations, places from 0.

    ``report``: a row per conversation with its faults and edits.
    """

    messages: DataFrame
    report: DataFrame


def in_order(turns: DataFrame) -> DataFrame:
    """Messages written in conversation order, numbered by ``row`` without gaps inside a task's share."""
    # The last key splits even a message that is repeated without end over several tasks.
    order = ["conv_id", "turn", "role", "text", "tie"]
    sorted_ = (
        turns.where("conv_id is not null")
        .select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    return stage(sorted_.drop("tie").withColumn("row", F.monotonically_increasing_id()), "messages")


def with_faults(ordered: DataFrame) -> DataFrame:
    """``row, conv_id, turn, initial, fault`` of each message; a fault is blank, duplicate, truncated or null."""
    same = ["conv_id", "role", "said"]
    ordered = ordered.withColumn("said", F.md5(F.col("text").cast("binary")))
    seen = ordered.groupBy(*same).agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return (
        ordered.withColumn("last", last).drop("text")
        .join(small(stage(seen, "repeated-messages")), same, "left")
        .select(
            "row", "conv_id", "turn", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"),
            F.when(F.col("last") == "", "blank").when(F.col("row") > F.col("first"), "duplicate")
            .when(~F.col("last").isin(".", "!", "?"), "truncated").alias("fault"),
        )
    )


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the cheapest edits that make every conversation sound, and apply them.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.  Messages are
    taken by ``turn``, null ones first; those of equal turn by role and text, so that equal
    ones are adjacent.  Null roles and texts count as empty, and roles by their first letter.
    A message has one fault at most, the first that applies: ``blank`` (white space only),
    ``duplicate`` (role and text seen earlier in the conversation), ``truncated`` (the
    last visible character is not ``.``, ``!`` or ``?``).

    The report has ``conv_id``; ``gaps``, the whole numbers missing between the least and
    greatest turn; the count of each fault; ``illegal``, the neighbours that do not follow each other
    in a sound conversation; ``cost``; and ``audit``, the initials of the edits in order (of
    equally cheap ones the first in ASCII order).  Rows without a ``conv_id`` are left out.
    """
    ordered = in_order(turns)
    marked = stage(with_faults(ordered), "faults")
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    gaps = F.max("turn") - F.min("turn") + 1 - F.sum("new_turn")
    turn_counts = (
        marked.groupBy("conv_id", "turn").agg(*count.values())
        .withColumn("new_turn", F.col("turn").isNotNull().cast("long"))
        .groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.sum(f).alias(f) for f in count])
    )
    # A block is a stretch of consecutive rows, so its first row and its codes tell all.
    code = F.concat("initial", F.coalesce(F.left("fault", F.lit(1)), F.lit(".")))
    blocks = (
        marked.groupBy("conv_id", F.shiftright("row", _BLOCK_BITS).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("row", code.alias("code")))).alias("rows"))
        .select("conv_id", F.struct(F.col("rows")[0]["row"].alias("row"), F.array_join("rows.code", "").alias("codes")).alias("block"))
    )
    planned = stage(
        blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks")).mapInArrow(
            _plan, "conv_id long, illegal long, cost long, audit string, blocks array<struct<row:long,codes:string>>"
        ),
        "repairs",
    )
    edits = planned.select("conv_id", "audit", "blocks").mapInArrow(
        _apply, "conv_id long, place long, row long, new_role string"
    )
    messages = edits.join(ordered.select("row", "role", "text"), "row", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    report = turn_counts.join(planned.drop("blocks"), "conv_id").select(
        "conv_id", "gaps", *count, "illegal", "cost", "audit"
    )
    return Repair(messages, report)
