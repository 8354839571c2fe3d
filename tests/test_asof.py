"""Point-in-time moderation: each message decided by the rules in force at its timestamp."""

from __future__ import annotations
from mutewire.operators import changelog as cl
from mutewire.operators import records as R
from mutewire.operators import rules
from mutewire.plans import moderation
from tests.helpers import messages, rule_log

def story(spark):
    """Rule changes between messages, each message 'bad day' from a to r."""
    msgs = messages(spark, [("a", "bad day", "r", 1, 1), ("a", "bad day", "r", 3, 3), ("a", "bad day", "r", 5, 5),
                            ("a", "bad day", "r", 7, 7), ("a", "bad day", "r", 9, 9)])
    words = rule_log(spark, [("w1", "bad", 2, 2), ("w1", "day", 8, 8)], "words")
    blocks = rule_log(spark, [("r", "a", 4, 4), ("r", None, 6, 6)], "blocks")
    return R.valid_messages(R.decode_messages(msgs)), cl.text_log(blocks, dedupe=False), cl.text_log(words, dedupe=False), blocks, words


def test_rule_changes_over_time(spark):
    msgs, block_log, word_log, _, _ = story(spark)
    got = {r["offset"]: r["message"] for r in moderation.moderate_asof(msgs, block_log, word_log).collect()}
    assert got == {1: "bad day", 3: "* day", 7: "* day", 9: "bad *"}


def test_final_snapshot(spark):
    msgs, _, _, blocks, words = story(spark)
    got = {r["offset"]: r["message"] for r in moderation.moderate(msgs, rules.block_table(blocks), rules.word_table(words)).collect()}
    assert got == {o: "bad *" for o in (1, 3, 5, 7, 9)}


def test_rule_with_same_time_applies(spark):
    msgs = R.valid_messages(R.decode_messages(messages(spark, [("a", "bad", "r", 10, 5)])))
    words = cl.text_log(rule_log(spark, [("w", "bad", 1, 5)]), dedupe=False)
    blocks = cl.text_log(rule_log(spark, [("q", "z", 1, 5)]), dedupe=False)
    assert moderation.moderate_asof(msgs, blocks, words).first()["message"] == "*"


def test_late_rule_record_uses_greatest_offset(spark):
    # Offset 7 is stamped before offset 5; at minute 20 both apply and offset 7 wins.
    msgs = R.valid_messages(R.decode_messages(messages(spark, [("a", "x bad", "r", 100, 20), ("a", "x bad", "r", 101, 12)])))
    words = cl.text_log(rule_log(spark, [("w", "x", 5, 15), ("w", "bad", 7, 10)]), dedupe=False)
    blocks = cl.text_log(rule_log(spark, [("q", "z", 1, 0)]), dedupe=False)
    got = {r["offset"]: r["message"] for r in moderation.moderate_asof(msgs, blocks, words).collect()}
    assert got == {100: "x *", 101: "x *"}


def test_asof_equals_snapshot_when_rules_come_first(spark):
    msgs = R.valid_messages(R.decode_messages(messages(spark, [("a", "ab bc", "r", 10, 100), ("b", "abc", "r", 11, 200), ("c", "x", "s", 12, 300)])))
    wlog = rule_log(spark, [("2", "bc", 1, 1), ("1", "ab", 2, 2), ("3", "zz", 3, 3), ("3", None, 4, 4)])
    blog = rule_log(spark, [("r", "b", 1, 1), ("s", "c;d", 2, 2), ("s", "d", 3, 3)])
    asof = {tuple(r) for r in moderation.moderate_asof(msgs, cl.text_log(blog, dedupe=False), cl.text_log(wlog, dedupe=False)).collect()}
    snap = {tuple(r) for r in moderation.moderate(msgs, rules.block_table(blog), rules.word_table(wlog)).collect()}
    assert asof == snap


def test_messages_are_decoded_once(spark):
    msgs, block_log, word_log, _, _ = story(spark)

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Generate inline")

    assert parses(moderation.moderate_asof(msgs, block_log, word_log)) == parses(msgs) > 0
