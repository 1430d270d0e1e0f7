"""Reply trees and the reversible chat template.  All chat turns here are made up for the tests."""

import pytest
from conftest import data

from orderbase.llm.chat import HEAD, conversation_trees, escape, format_branches, format_turns, parse, unescape
from orderbase.llm.queries import conversation_digests

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


@pytest.mark.parametrize("text", [
    "", "plain", "\\### Assistant: </turn> ok", "</turn>\n### user\n", "\\", "\\\\</turn>", "####", "a\n\nb", "<\\/turn>",
    "#\\##", "\U0001f600 é",
])
def test_round_trip(text):
    turns = [("user", text), (text, "x"), ("assistant", text), ("", text)]
    formatted, mask = format_turns(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]
    assert formatted.count("</turn>") == len(turns)


@pytest.mark.parametrize("length", range(3, 8))
def test_no_turn_marker_stands_in_a_text(length):
    text = "#" * length + " Title"
    assert HEAD not in escape(text) and unescape(escape(text)) == text


def branches(spark, rows, best=1):
    found = format_branches(spark.createDataFrame(rows, SCHEMA), best).collect()
    return {(r.tree_id, r.branch): [t for _, t in parse(r.formatted)] for r in found}


def test_best_branch_of_a_tree(spark):
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 3.0),
        (1, 4, 3, "user", "thanks", None), (1, 5, 2, "user", "hm", 1.0), (1, 6, 99, "user", "stray", -1.0),
        (2, 1, None, None, None, None),
        (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (None, 1, None, "user", "lost", 0.0),
    ]
    assert branches(spark, rows) == {(1, 1): ["q", "good", "thanks"], (2, 1): [""]}
    three = branches(spark, rows, 3)
    assert three[1, 2] == ["q", "bad", "hm"] and three[1, 3] == ["stray"]


def test_repeated_messages_count_once(spark):
    rows = [(1, i, i - 1, "user", str(i), 1.0) for i in range(1, 6)] * 2 + [(1, 3, 2, "user", "other text", 1.0)]
    assert branches(spark, rows) == {(1, 1): ["1", "2", "3", "4", "5"]}


def test_long_chain_and_empty_table(spark):
    chain = [(1, i, i - 1, "user", str(i), 0.0) for i in range(1, 301)]
    assert branches(spark, chain) == {(1, 1): [str(i) for i in range(1, 301)]}
    assert branches(spark, []) == {}


def test_conversations_keep_every_turn(spark):
    for folder in ("sf0.001", "odd"):
        turns = spark.read.parquet(data(folder) + "/conversations.parquet")
        count = {r.conv_id: r["count"] for r in turns.where("conv_id is not null").groupBy("conv_id").count().collect()}
        assert {r.conv_id: r.n_turns for r in conversation_digests(turns).collect()} == count


def test_turns_are_in_order(spark):
    rows = [(5, 2, "user", "c"), (5, 0, "user", "a"), (5, 1, None, "b"), (5, None, "user", None)]
    trees = conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = format_branches(trees).first()
    assert parse(found.formatted) == [("user", "a"), ("", "b"), ("user", "c"), ("user", "")]
