"""Codecs between record bytes and typed message columns.

Every function here returns a Column built from Spark's JVM-side functions, so
decoding and encoding stay inside whole-stage code generation and need no
Python worker.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a message value, in the order they are written.
MESSAGE_FIELDS = ("author", "message", "recipient")

# Error codes of a message record, in order of precedence.
ERROR_CODES = ("null_record", "malformed", "unknown_field", "nested_value", "null_field", "bad_key")

# Strict JSON reading: no single quotes, no NaN/Infinity, no leading zeros,
# no unquoted names.  Malformed text lands in the corrupt-record field.
_CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Each field is read as VARIANT so that one parse tells strings, numbers,
# booleans, nulls and nested values apart.
_VALUE_SCHEMA = ", ".join(f"{f} VARIANT" for f in MESSAGE_FIELDS) + f", {_CORRUPT} STRING"

# VARIANT rejects a whole record if a nested object repeats a name, which is valid JSON.  Such
# records are read as text, with a mark before every string and name to tell strings from other values.
_MARK = "~"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_TEXT_SCHEMA = ", ".join([*(f"`{_MARK}{f}` STRING" for f in MESSAGE_FIELDS), f"{_CORRUPT} STRING"])

# A value as publishers write it, cut at its quotes: the three strings in order, without spaces or
# escapes.  Control characters are escaped in JSON; naming each one is faster to match than a range.
_PLAIN_PARTS = ["{", *[x for f in MESSAGE_FIELDS for x in (f, ":", None, ",")][:-1], "}"]
_ESCAPED = r"[\\" + "".join(rf"\x{c:02x}" for c in range(32)) + "]"

_JSON_NULL = r"^[ \t\r\n]*null[ \t\r\n]*$"

# A number that is the whole value of a field, after everything up to its colon.  Strings are
# passed over as a whole; possessive quantifiers keep the match from recursing on long texts.
_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_VALUE_END = rf"(?={_SPACE}[,}}])"
_NUMBER_FIELD = (
    rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!{_SPACE}{_NUMBER}{_VALUE_END}))*+:{_SPACE})({_NUMBER}){_VALUE_END}'
)


def utf8_text(value: Column | str) -> Column:
    """Bytes as a string, or null when the bytes are not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def decode_key(key: Column | str) -> Column:
    """A 4-byte big-endian two's-complement key as INT; null for null or any other length."""
    key = F.col(key) if isinstance(key, str) else key
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(key) == 4, signed.cast("int"))


def encode_key(key: Column | str) -> Column:
    """An INT key as 4 big-endian two's-complement bytes; null stays null."""
    key = F.col(key) if isinstance(key, str) else key
    # hex() of a negative BIGINT gives its 16-digit two's complement; keep the low 8 digits.
    return F.unhex(F.substring(F.lpad(F.hex(key.cast("bigint")), 16, "0"), 9, 8))


def _quote_numbers(text: Column) -> Column:
    """JSON text with the numbers among its fields as strings, so that 1.50 or 1e5 stay as written."""
    quoted = F.regexp_replace(text, F.lit(_NUMBER_FIELD), F.lit('$1"$2"'))
    return F.when(text.rlike(r":[ \t\r\n]*-?[0-9]"), quoted).otherwise(text)


def cut_at_quotes(text: Column) -> Column:
    """JSON text without escapes as the parts between its quotes; null for other text."""
    return F.when(~text.rlike(_ESCAPED), F.split(text, '"'))


def plain_fields(parts: Column) -> Column:
    """The fields of a value that needs no JSON parser, from its parts by :func:`cut_at_quotes`; null for any other.

    Nearly every value is written like this, and parsing JSON takes most of the time of decoding.
    """
    same = [parts[i] == part for i, part in enumerate(_PLAIN_PARTS) if part]
    fields = [parts[_PLAIN_PARTS.index(f) + 2].alias(f) for f in MESSAGE_FIELDS]
    return F.when(reduce(and_, same, F.size(parts) == len(_PLAIN_PARTS)), F.struct(*fields))


def parse_message_value(text: Column) -> Column:
    """Parses the JSON text of a message value into a struct of VARIANT fields."""
    return F.from_json(_quote_numbers(text), _VALUE_SCHEMA, JSON_OPTIONS)


def read_as_text(text: Column, parsed: Column) -> Column:
    """The fields of a record that :func:`parse_message_value` rejects, strings marked; null for any other record."""
    marked = F.regexp_replace(_quote_numbers(text), F.lit(_STRING), F.lit(f'"{_MARK}$1"'))
    return F.when(parsed.isNull() | parsed[_CORRUPT].isNotNull(), F.from_json(marked, _TEXT_SCHEMA, JSON_OPTIONS))


def field_text(parsed: Column, reread: Column, name: str) -> Column:
    """A scalar field of a message as text, from either way it was read."""
    return F.coalesce(variant_text(parsed[name]), F.regexp_replace(reread[f"{_MARK}{name}"], f"^{_MARK}", ""))


def variant_text(v: Column) -> Column:
    """A scalar JSON value as text: strings as they are, numbers and booleans as JSON text."""
    return F.try_variant_get(v, "$", "string")


def _is_nested(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def key_error(key: Column) -> Column:
    """``bad_key`` for a key that is neither null nor 4 bytes long, else null."""
    return F.when(key.isNotNull() & (F.octet_length(key) != 4), F.lit("bad_key"))


def message_error(
    value: Column, key: Column, text: Column, parsed: Column, reread: Column, keys: Column
) -> Column:
    """Why a raw message record cannot be decoded, or null when it is valid.

    ``text`` is the value as UTF-8 text, ``parsed`` its parse by
    :func:`parse_message_value`, ``reread`` that by :func:`read_as_text` and
    ``keys`` its top-level field names.  The first applicable code wins:
    null_record, malformed, unknown_field, nested_value, null_field, bad_key.
    """
    nested = [_is_nested(parsed[f]) | F.coalesce(reread[f"{_MARK}{f}"].rlike(r"^[\[{]"), F.lit(False)) for f in MESSAGE_FIELDS]
    allowed = F.array(*[F.lit(f) for f in MESSAGE_FIELDS])
    return (
        F.when(value.isNull() | text.rlike(_JSON_NULL), F.lit("null_record"))
        .when(
            text.isNull() | keys.isNull() | (parsed.isNull() & reread.isNull()) | reread[_CORRUPT].isNotNull(),
            F.lit("malformed"),
        )
        .when(F.exists(keys, lambda k: ~F.array_contains(allowed, k)), F.lit("unknown_field"))
        .when(F.greatest(*nested), F.lit("nested_value"))
        .when(F.greatest(*[field_text(parsed, reread, f).isNull() for f in MESSAGE_FIELDS]), F.lit("null_field"))
        .otherwise(key_error(key))
    )


def encode_message_value(author: Column | str, message: Column | str, recipient: Column | str) -> Column:
    """Compact JSON bytes {"author":..,"message":..,"recipient":..}; null fields written as null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (author, message, recipient)]
    body = F.struct(*[c.alias(name) for c, name in zip(cols, MESSAGE_FIELDS)])
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
