"""Decoding, validating and encoding message records."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mutewire.functions.codec import cut_at_quotes, plain_fields
from mutewire.operators import records as R
from mutewire.sources import publish
from tests.helpers import at, key4, records

VALID = '{"author":"a","message":"m","recipient":"r"}'

# Each case: raw value, key bytes, expected error, expected (author, message, recipient).
CASES = [
    (VALID, key4(1), None, ("a", "m", "r")),
    ('{"author":1,"message":true,"recipient":"r"}', key4(1), None, ("1", "true", "r")),
    ('{"author":1.50,"message":1.0,"recipient":1e5}', key4(1), None, ("1.50", "1.0", "1e5")),
    ('{"author": -0 ,"message":123456789012345678901234567890123456789012,"recipient":false}', key4(1), None,
     ("-0", "123456789012345678901234567890123456789012", "false")),
    ('{"author":"at: 12, \\" : 5,","message":"\\\\","recipient":7}', key4(1), None, ('at: 12, " : 5,', "\\", "7")),
    ('{"author":"' + '\\n:1,' * 20000 + '","message":2,"recipient":"r"}', key4(1), None, ("\n:1," * 20000, "2", "r")),
    ('{"author":01,"message":"m","recipient":"r"}', key4(1), "malformed", None),
    ('{"author":1.,"message":"m","recipient":"r"}', key4(1), "malformed", None),
    ('{"author":1 2,"message":"m","recipient":"r"}', key4(1), "malformed", None),
    ('{"author":{"x":1,"x":2},"message":"m","recipient":"r"}', key4(1), "nested_value", None),
    ('{"author":{"x":1,"x":2},"message":"m","recipient":"r","lang":"en"}', key4(1), "unknown_field", None),
    ('{"author":{"x":1,"x":2,"message":"m","recipient":"r"', key4(1), "malformed", None),
    ('{"author":{"x":1,"x":2},"author":"ok","message":"m","recipient":"r"}', key4(1), None, ("ok", "m", "r")),
    ('{"author":[{"x":1,"x":2}],"author":"~{\\"1","message":1.50,"recipient":true} "', key4(1), None, ('~{"1', "1.50", "true")),
    ('{"author":"ok","author":{"x":1,"x":2},"message":"m","recipient":"r"}', key4(1), "nested_value", None),
    ('{"author":{"x":1,"x":2},"author":null,"message":"m","recipient":"r"}', key4(1), "null_field", None),
    (VALID + " junk", key4(1), None, ("a", "m", "r")),
    ('{"author":"x","author":"a","message":"m","recipient":"r"}', key4(1), None, ("a", "m", "r")),
    ('{ "recipient" : "r",\n  "author" : "a", "message" : "m\\u0434" }', key4(1), None, ("a", "mд", "r")),
    ('{"author":"a","message":"m","recipient":"r","lang":"en"}', key4(1), "unknown_field", None),
    ('{"Author":"a","message":"m","recipient":"r"}', key4(1), "unknown_field", None),
    ('{"author":{"x":1},"message":"m","recipient":"r"}', key4(1), "nested_value", None),
    ('{"author":["x"],"message":"m","recipient":"r"}', key4(1), "nested_value", None),
    ("{bad", key4(1), "malformed", None),
    ("{'author':'a','message':'m','recipient':'r'}", key4(1), "malformed", None),
    ("[" + VALID + "]", key4(1), "malformed", None),
    ("", key4(1), "malformed", None),
    (b'{"author":"a","message":"caf\xe9","recipient":"r"}', key4(1), "malformed", None),
    ('{"author":"a","message":"m"', key4(1), "malformed", None),
    (None, key4(1), "null_record", None),
    ("null", key4(1), "null_record", None),
    ('{"author":"a","recipient":"r"}', key4(1), "null_field", None),
    ('{"author":"a","message":null,"recipient":"r"}', key4(1), "null_field", None),
    (VALID, b"\x00\x01", "bad_key", None),
    (VALID, b"", "bad_key", None),
    (VALID, None, None, ("a", "m", "r")),
    ('{"author":"a","message":"m","recipient":"r","lang":"en"}', b"\x01", "unknown_field", None),
]


def test_decode_cases(spark):
    rows = [(k, v, 0, i, at(i)) for i, (v, k, _, _) in enumerate(CASES)]
    got = {r["offset"]: r for r in R.decode_messages(records(spark, rows, "messages")).collect()}
    for i, (_, _, error, fields) in enumerate(CASES):
        row = got[i]
        assert row["error"] == error, (i, CASES[i])
        if fields is None:
            assert (row["author"], row["message"], row["recipient"], row["key"]) == (None, None, None, None)
        else:
            assert (row["author"], row["message"], row["recipient"]) == fields


@pytest.mark.parametrize(
    "raw,value", [("00000000", 0), ("00000001", 1), ("FFFFFFFF", -1), ("7FFFFFFF", 2**31 - 1), ("80000000", -(2**31))]
)
def test_keys_round_trip(spark, raw, value):
    rows = [(bytes.fromhex(raw), VALID, 0, 1, at(0))]
    decoded = R.decode_messages(records(spark, rows)).first()
    assert decoded["key"] == value
    encoded = R.encode_messages(R.valid_messages(R.decode_messages(records(spark, rows)))).first()
    assert bytes(encoded["key"]).hex().upper() == raw


def test_values_without_escapes_need_no_parser(spark):
    """Plain values are read without the JSON parser, all others are left to it."""
    long = "слово " * 5000
    cases = {
        VALID: ("a", "m", "r"),
        '{"author":"","message":":1,{}","recipient":"r"}': ("", ":1,{}", "r"),
        f'{{"author":"a","message":"{long}","recipient":"r"}}': ("a", long, "r"),
        VALID + "\n": None,
        '{"author":"a","message":"\\n","recipient":"r"}': None,
        '{"author":"a","message":"\t","recipient":"r"}': None,
        '{"author":"a","message":"m","recipient":"r","lang":"en"}': None,
        '{"author":"a","recipient":"r","message":"m"}': None,
        '{"author":"a","message":1,"recipient":"r"}': None,
        "": None,
    }
    rows = spark.createDataFrame([(text,) for text in [*cases, None]], "text string")
    found = rows.select("text", plain_fields(cut_at_quotes(F.col("text"))).alias("fields")).collect()
    assert {r["text"]: r["fields"] and tuple(r["fields"]) for r in found} == {**cases, None: None}


def test_copies_count_once_and_retries_stay(spark):
    rows = [(key4(0), VALID, 0, 5, at(0))] * 3 + [(key4(0), VALID, 0, 9, at(0))]
    decoded = R.decode_messages(records(spark, rows)).collect()
    assert sorted(r["offset"] for r in decoded) == [5, 9]


def test_encode_escapes(spark):
    text = 'q"b\\s/\b\t\n\f\r\x01\x1fé😀'
    df = spark.createDataFrame([(0, 1, 3, "a", text, "r")], "partition int, offset long, key int, author string, message string, recipient string")
    value = bytes(R.encode_messages(df).first()["value"]).decode("utf-8")
    assert value == '{"author":"a","message":"q\\"b\\\\s/\\b\\t\\n\\f\\r\\u0001\\u001Fé😀","recipient":"r"}'


printable = st.text(st.characters(blacklist_categories=("Cs",)), max_size=20)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), printable, printable, printable), min_size=1, max_size=6))
def test_decode_undoes_encode(spark, rows):
    data = [(0, i, k, a, m, r) for i, (k, a, m, r) in enumerate(rows)]
    typed = spark.createDataFrame(data, "partition int, offset long, key int, author string, message string, recipient string")
    enc = R.encode_messages(typed).select("key", "value", F.lit("t").alias("topic"), "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"))
    back = {r["offset"]: r for r in R.decode_messages(enc).collect()}
    for i, (k, a, m, r) in enumerate(rows):
        row = back[i]
        assert row["error"] is None
        assert (row["key"], row["author"], row["message"], row["recipient"]) == (k, a, m, r)


def test_strict_mode_fails_even_when_counting(spark):
    rows = [(key4(0), VALID, 0, 1, at(0)), (key4(0), "{bad", 0, 2, at(0))]
    strict = R.valid_messages(R.decode_messages(records(spark, rows)), on_error="fail")
    with pytest.raises(PySparkException):
        strict.count()
    assert R.valid_messages(R.decode_messages(records(spark, rows)), on_error="tag").count() == 1


def test_validate_keeps_raw_value(spark):
    rows = [(key4(0), VALID, 1, 1, at(0)), (key4(0), None, 1, 2, at(0)), (b"\x00", VALID, 2, 3, at(0))]
    got = {(r["partition"], r["offset"]): (r["error"], r["value"]) for r in R.validate_messages(records(spark, rows)).collect()}
    assert got == {(1, 2): ("null_record", None), (2, 3): ("bad_key", bytearray(VALID.encode()))}


def test_publishers(spark):
    outbox = spark.createDataFrame(
        [(1, 0, "a", "hi", "r"), (1, None, None, "x", "r"), (1, -1, "a", "hi", "r")],
        "round_id long, key int, author string, message string, recipient string",
    )
    recs = publish.message_records(outbox).collect()
    assert [bytes(r["key"]).hex() if r["key"] is not None else None for r in recs] == ["00000000", None, "ffffffff"]
    assert json.loads(bytes(recs[1]["value"])) == {"author": None, "message": "x", "recipient": "r"}
    lists = spark.createDataFrame(
        [("u", ["a", " b", "a"]), ("v", []), (None, ["a"]), ("w", None), ("x", ["a", None]), ("y", ["a;b"])],
        "user string, blocked_users array<string>",
    )
    got = [(bytes(r["key"]).decode(), bytes(r["value"]).decode()) for r in publish.block_list_records(lists).collect()]
    assert got == [("u", "a; b;a"), ("v", ""), ("y", "a;b")]
    reasons = sorted(r["reason"] for r in publish.block_list_rejections(lists).collect())
    assert reasons == ["null_element", "null_list", "null_user"]
    words = spark.createDataFrame([("bad",), (None,), ("",), (" x ",), ("bad",)], "word string")
    got = [(bytes(r["key"]).decode(), bytes(r["value"]).decode()) for r in publish.banned_word_records(words).collect()]
    assert got == [("bad", "bad"), ("", ""), (" x ", " x "), ("bad", "bad")]


def test_kafka_locations_carry_producer_settings():
    from mutewire.sources.records import PRODUCER_OPTIONS, Location

    loc = Location.kafka("broker:9092", "messages", **{"kafka.security.protocol": "SSL"})
    assert loc.is_kafka and loc.topic == "messages"
    assert loc.options == {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL"}
    assert PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.retries": "3"}
    files = Location.files("/data/logs", pathGlobFilter="a.parquet")
    assert not files.is_kafka and files.options == {"pathGlobFilter": "a.parquet"}
