"""A plain-Python statement of the moderation rules, row by row, to test the Spark jobs against.

Everything here reads the Parquet tables with pyarrow and loops over rows;
it is slow and only meant for small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = ("author", "message", "recipient")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def _reject_constant(name):
    raise ValueError(name)


def decode_value(value: bytes | None, key: bytes | None):
    """(error, fields) for one raw record."""
    if value is None:
        return "null_record", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    if text.strip(" \t\r\n") == "null":
        return "null_record", None
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs, parse_constant=_reject_constant)
    start = len(text) - len(text.lstrip(" \t\r\n"))
    try:
        obj, _ = decoder.raw_decode(text, start)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, list) or (obj and not isinstance(obj[0], tuple)):
        return "malformed", None
    if any(name not in FIELDS for name, _ in obj):
        return "unknown_field", None
    last = dict(obj)
    if any(isinstance(v, list) for v in last.values()):
        return "nested_value", None
    out = {}
    for f in FIELDS:
        v = last.get(f)
        if v is None:
            return "null_field", None
        out[f] = ("true" if v else "false") if isinstance(v, bool) else (v if isinstance(v, str) else json.dumps(v))
    if key is not None and len(key) != 4:
        return "bad_key", None
    out["key"] = None if key is None else int.from_bytes(key, "big", signed=True)
    return None, out


class Model:
    def __init__(self, folder: str):
        self.folder = folder
        self.raw = distinct(load(folder, "message_records"))
        self.decoded = {}
        for r in self.raw:
            err, out = decode_value(r["value"], r["key"])
            self.decoded[(r["partition"], r["offset"])] = (err, out, r["timestamp"], r["value"])
        self.valid = {pid: dict(out, timestamp=ts) for pid, (err, out, ts, _) in self.decoded.items() if err is None}
        self.block_log = self._log("block_records")
        self.word_log = self._log("word_records")
        self.blocks = self._table(self.block_log)
        words = self._table(self.word_log)
        self.word_entries = words
        self.dictionary = [words[k] for k in sorted(words, key=lambda s: s.encode("utf-8")) if words[k] != ""]
        self.lists = {r: split_list(v) for r, v in self.blocks.items()}

    def _log(self, name):
        by_key = defaultdict(dict)
        for r in load(self.folder, name):
            if r["key"] is None:
                continue
            k = r["key"].decode("utf-8")
            v = None if r["value"] is None else r["value"].decode("utf-8")
            by_key[k][(r["offset"], r["partition"])] = (r["timestamp"], v)
        return by_key

    @staticmethod
    def _table(log):
        out = {}
        for k, recs in log.items():
            v = recs[max(recs)][1]
            if v is not None:
                out[k] = v
        return out

    @staticmethod
    def state_at(recs, t):
        eligible = [pos for pos, (ts, _) in recs.items() if ts <= t]
        return recs[max(eligible)][1] if eligible else None

    def blocked(self, m):
        return m["author"] in self.lists.get(m["recipient"], [])

    def masked(self, text):
        return fold(self.dictionary, text)

    def moderate(self):
        return {pid: (m["key"], m["author"], self.masked(m["message"]), m["recipient"])
                for pid, m in self.valid.items() if not self.blocked(m)}

    def outcome(self, m):
        if self.blocked(m):
            return "dropped"
        return "masked" if self.masked(m["message"]) != m["message"] else "unchanged"

    def asof(self, m):
        """(blocked, masked text) under the rules in force at the message's time."""
        t = m["timestamp"]
        recs = self.block_log.get(m["recipient"])
        v = self.state_at(recs, t) if recs else None
        if v is not None and m["author"] in split_list(v):
            return True, None
        words = []
        for k in sorted(self.word_log, key=lambda s: s.encode("utf-8")):
            w = self.state_at(self.word_log[k], t)
            if w:
                words.append(w)
        return False, fold(words, m["message"])


def split_list(v: str) -> list[str]:
    if v == "":
        return [""]
    toks = v.split(";")
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def fold(words, text):
    for w in words:
        text = text.replace(w, "*")
    return text


def occurrences(text, word):
    return (len(text) - len(text.replace(word, ""))) // len(word)


def sessions(times, gap=dt.timedelta(minutes=30)):
    times = sorted(times)
    out = []
    for t in times:
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return [tuple(s) for s in out]


def rank_range(sorted_values, value):
    """1-based ranks (first, last) that ``value`` occupies in a sorted list."""
    import bisect

    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return lo, hi


def quantile_ok(sorted_values, q, value):
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo, hi = rank_range(sorted_values, value)
    return lo <= hi and hi >= target - 0.01 * n and lo <= target + 0.01 * n


# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def token_counts(texts):
    import re

    splitter = re.compile("[" + re.escape(WHITE_SPACE) + "]+")
    c = Counter()
    for t in texts:
        c.update(tok for tok in splitter.split(t) if tok)
    return c
