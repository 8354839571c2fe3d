"""Block lists: exact, directional blocking with ';'-separated lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mutewire.functions.text import split_block_list
from mutewire.operators import blocking, rules
from mutewire.plans import reports
from tests.helpers import rule_log

MSG_SCHEMA = "partition int, offset long, author string, recipient string"


@pytest.mark.parametrize(
    "value,tokens",
    [
        ("a;b", ["a", "b"]),
        ("a; b", ["a", " b"]),
        ("a;;b", ["a", "", "b"]),
        ("a;b;;", ["a", "b"]),
        ("", [""]),
        (";;", []),
        (";a", ["", "a"]),
        ("a;\n", ["a", "\n"]),
        ("a;a", ["a", "a"]),
    ],
)
def test_split(spark, value, tokens):
    df = spark.createDataFrame([(value,)], "v string")
    assert list(df.select(split_block_list("v")).first()[0]) == tokens


# (values logged for r, message author, message recipient, kept)
CASES = [
    ([], "a", "r", True),
    (["a;b"], "a", "r", False),
    (["a;b"], "r", "a", True),
    (["a;b"], "A", "r", True),
    (["user-10"], "user-1", "r", True),
    (["a; b"], "b", "r", True),
    (["r"], "r", "r", False),
    (["a", "b"], "a", "r", True),
    (["a", None], "a", "r", True),
    (["a", None, "a"], "a", "r", False),
    (["a;b;;"], "", "r", True),
    (["a;;b"], "", "r", False),
    ([""], "", "r", False),
    ([";;"], "", "r", True),
]


@pytest.mark.parametrize("values,author,recipient,kept", CASES)
def test_blocking_cases(spark, values, author, recipient, kept):
    log = rule_log(spark, [("r", v, i, i) for i, v in enumerate(values)] + [(None, "a", 99, 0)])
    blocks = rules.block_table(log)
    msgs = spark.createDataFrame([(0, 1, author, recipient)], MSG_SCHEMA)
    assert blocking.drop_blocked(msgs, blocks).count() == (1 if kept else 0)
    flagged = blocking.flag_blocked(msgs, blocks).first()
    assert flagged["blocked"] is (not kept)


def test_duplicates_kept_together(spark):
    blocks = rules.block_table(rule_log(spark, [("r", "a;a", 1, 0)]))
    msgs = spark.createDataFrame([(0, 1, "b", "r"), (0, 2, "b", "r"), (0, 3, "a", "r")], MSG_SCHEMA)
    assert sorted(r["offset"] for r in blocking.drop_blocked(msgs, blocks).collect()) == [1, 2]
    assert blocking.flag_blocked(msgs, blocks).count() == 3


def test_lookup_blocked(spark):
    blocks = rules.block_table(rule_log(spark, [("r", "a;;b;", 1, 0), ("s", "x", 2, 0)]))
    msgs = spark.createDataFrame([(0, 1, "a", "r"), (0, 2, "a", "q")], MSG_SCHEMA)
    got = {r["offset"]: list(r["blocked"]) for r in blocking.lookup_blocked(msgs, blocks).collect()}
    assert got == {1: ["a", "", "b"], 2: []}


def test_block_table_ignores_row_order_and_copies(spark):
    entries = [("r", "a", 1, 5), ("r", "b", 2, 1), ("s", "x", 3, 0), ("s", None, 4, 0), ("t", "y", 5, 0)]
    forward = rules.block_table(rule_log(spark, entries)).collect()
    backward = rules.block_table(rule_log(spark, list(reversed(entries)) + entries)).collect()
    assert sorted(map(tuple, forward)) == sorted(map(tuple, backward))
    assert sorted((r["recipient"], r["blocked"]) for r in forward) == [("r", "b"), ("t", "y")]


def test_expand_positions(spark):
    blocks = rules.block_table(rule_log(spark, [("r", "a;;b", 1, 0), ("e", ";;", 2, 0), ("z", "", 3, 0)]))
    got = sorted(tuple(r) for r in rules.expand_block_lists(blocks).collect())
    assert got == [("r", 1, "a"), ("r", 2, ""), ("r", 3, "b"), ("z", 1, "")]


def test_block_reports(spark):
    log = rule_log(spark, [("a", "b;c; d", 1, 0), ("b", "a;a", 2, 0), ("c", "c", 3, 0), ("d", "a", 4, 0)])
    blocks = rules.block_table(log)
    assert {tuple(r) for r in reports.mutual_blocks(blocks).collect()} == {("a", "b")}
    assert [r["recipient"] for r in reports.self_blocks(blocks).collect()] == ["c"]
    stats = {r["recipient"]: tuple(r)[1:] for r in reports.block_list_stats(blocks).collect()}
    assert stats["a"] == (3, 3, 0, 1) and stats["b"] == (2, 1, 0, 0)
    top = [(r["rank"], r["author"], r["blockers"]) for r in reports.top_blocked_authors(blocks, 2).collect()]
    assert top == [(1, "a", 2), (2, "c", 2)]
    msgs = spark.createDataFrame([(0, 1, "a", "d"), (0, 2, "a", "d"), (0, 3, "c", "x")], MSG_SCHEMA).withColumn(
        "timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp")
    )
    traffic = {(r["recipient"], r["author"]): r["messages"] for r in reports.block_pair_traffic(blocks, msgs).collect()}
    assert traffic[("d", "a")] == 2 and traffic[("a", "b")] == 0
    dead = {(r["recipient"], r["author"]) for r in reports.dead_block_entries(blocks, msgs).collect()}
    assert dead == {("a", "b"), ("a", " d")}
