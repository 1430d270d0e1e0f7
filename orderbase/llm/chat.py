"""Turn reply trees into formatted chat conversations with a loss mask.

Messages form trees through their parent ids.  Self-joins that double their reach
each time find every message's 1st, 2nd, 4th, ... ancestor, its depth and its
path's score, so a path of a million replies takes twenty joins.  Leaves are
ranked within their tree, and the same ancestor tables spell out the chosen
root-to-leaf paths.

A conversation is text of the form ``### role``, newline, message text,
``</turn>``, newline per turn.  Backslashes and control strings inside roles and
texts are escaped, and ``parse`` gives back exactly what was formatted.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderbase.llm.staging import stage

HEAD, TAIL = "### ", "</turn>\n"
_HASHES = re.compile("#(?=##)")
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """Double backslashes and break up control strings with one, in longer runs of ``#`` with several."""
    return _HASHES.sub(r"#\\", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the code-point spans of texts whose role is ``learn``."""
    out, mask, at = [], [], 0
    for role, text in turns:
        head, body = HEAD + escape(role).replace("\n", "\\\n") + "\n", escape(text)
        out += [head, body, TAIL]
        if role == learn:
            mask.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(TAIL)
    return "".join(out), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(TAIL)[:-1]:
        role = re.match(r"(?:\\.|[^\\\n])*+", turn[len(HEAD) :], re.S).group()
        turns.append((unescape(role), unescape(turn[len(HEAD) + len(role) + 1 :])))
    return turns


def _format(batches):
    names = ["tree_id", "leaf_id", "branch", "branch_score", "formatted", "loss_mask"]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(4).to_pylist()]
        mask = [[{"start": a, "end": b} for a, b in m] for _, m in done]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array([t for t, _ in done], pa.string()), pa.array(mask, span)], names
        )


def conversation_trees(turns: DataFrame) -> DataFrame:
    """View plain conversations (``conv_id, turn, role, text``) as trees with one branch.

    Each row answers the one before it by turn.  Rows without a turn come last, and
    rows with the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select(
        F.col("conv_id").cast("long").alias("tree_id"), number.alias("message_id"),
        (number - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def format_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """Format the ``best`` highest-scored branches of every reply tree.

    ``messages`` holds ``tree_id, message_id, parent_id`` (long), ``role, text, score``.
    Of rows that repeat an id in a tree, the first by these columns in order counts, nulls first.  A branch runs from a root to a leaf, and its score is the
    mean over its messages; null scores count 0, ties go to the smaller leaf id.
    A message whose parent is null or missing is a root.  Null roles and texts are
    empty.  Rows without a tree or message id, and messages whose parents run in a
    circle, are left out.  Returns ``tree_id, leaf_id, branch`` (rank from 1),
    ``branch_score, formatted, loss_mask`` (spans of assistant texts).
    """
    key = ["tree_id", "message_id"]
    told = stage(
        messages.where("tree_id is not null and message_id is not null").groupBy(*key)
        .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("first")).select(*key, "first.*"),
        "messages",
    )
    nodes = told.select(*key, "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    state = nodes.join(known, ["tree_id", "parent_id"], "left").select(
        *key, F.when(F.col("known"), F.col("parent_id")).alias("above"), F.lit(1).alias("depth"), "total"
    )
    # Messages whose root is found leave the joins; only longer paths take further rounds.
    rooted, jumps, left = [], [], None
    while True:
        state = stage(state, "ancestors")
        rooted.append(state.where("above is null"))
        climbing = state.where("above is not null")
        open_rows = climbing.count()
        if open_rows in (0, left):
            break
        jumps.append(climbing.select(*key, "above"))
        left = open_rows
        up = reduce(DataFrame.union, rooted, climbing).select(
            "tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
            F.col("depth").alias("more"), F.col("total").alias("sum"),
        )
        state = climbing.join(up, ["tree_id", "above"], "left").select(
            *key, F.col("next").alias("above"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("sum", F.lit(0.0))).alias("total"),
        )
    answered = nodes.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null")
    leaves = reduce(DataFrame.union, rooted).join(answered, key, "left_anti").withColumn(
        "branch_score", F.col("total") / F.col("depth")
    )
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "message_id"))
    chosen = leaves.withColumn("branch", rank).where(F.col("branch") <= best)
    chosen = stage(chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "branch", "branch_score"), "branches")
    path = chosen.select("tree_id", "leaf_id", F.col("leaf_id").alias("message_id"), F.lit(0).alias("up"))
    for k, jump in enumerate(jumps):
        further = path.join(jump, key).select("tree_id", "leaf_id", "above", (F.col("up") + (1 << k)).alias("up"))
        # Written, because later rounds use these rows again and the plan would double.
        path = path.union(stage(further, "paths"))
    turn = F.struct(
        (-F.col("up")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = path.join(told.select(*key, "role", "text"), key).groupBy("tree_id", "leaf_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return (
        chosen.join(turns, ["tree_id", "leaf_id"])
        .select("tree_id", "leaf_id", "branch", "branch_score", "turns")
        .mapInArrow(
            _format,
            "tree_id long, leaf_id long, branch int, branch_score double, formatted string, "
            "loss_mask array<struct<start:long,end:long>>",
        )
    )
