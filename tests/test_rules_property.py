"""The line rules in Spark agree with a plain-Python statement of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from latentrec.operators import catalogue as cat
from latentrec.operators import ratings as rating_ops

INT = re.compile(r"[+-]?[0-9]+")
PADDED = re.compile(r" *[+-]?[0-9]+ *")
DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def int32(text: str, pattern) -> int | None:
    if not pattern.fullmatch(text):
        return None
    v = int(text.strip(" "))
    return v if -(2**31) <= v < 2**31 else None


def rating(text: str) -> float | None:
    if not DECIMAL.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def strict(line: str):
    parts = line.rstrip("\t").split("\t")
    if len(parts) != 4:
        return None
    u, i, r = int32(parts[0], INT), int32(parts[1], INT), rating(parts[2])
    return None if None in (u, i, r) else (u, i, r)


def lenient(line: str):
    parts = line.split("\t")
    if len(parts) < 3:
        return None
    u, i, r = int32(parts[0], PADDED), int32(parts[1], PADDED), rating(parts[2])
    return None if None in (u, i, r) else (u, i, r)


def item(line: str):
    parts = line.rstrip("|").split("|")
    if len(parts) < 2:
        return None
    i = int32(parts[0], INT)
    return None if i is None else (i, parts[1])


FIELD = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.sampled_from(["", " 7", "7 ", "007", "+3", "-0", "4.5", "4.", ".5", "1e3", "2E-1", "NaN", "1e400", "x", "\r", "3\r"]),
    st.text(alphabet="0123456789+-. eN\r", max_size=6),
)
RATING_LINE = st.lists(FIELD, min_size=0, max_size=6).map("\t".join)
ITEM_LINE = st.lists(st.one_of(FIELD, st.text(alphabet="ab é\"", max_size=5)), min_size=0, max_size=5).map("|".join)


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.data_too_large, HealthCheck.too_slow])
@given(st.lists(RATING_LINE, min_size=40, max_size=120), st.lists(ITEM_LINE, min_size=40, max_size=120))
def test_rules_match_python(spark, rating_texts, item_texts):
    lines = spark.createDataFrame([("f", n, t) for n, t in enumerate(rating_texts)], "file_name string, line_no bigint, line string")
    for r in rating_ops.classify_rating_lines(lines).collect():
        text = rating_texts[r["line_no"]]
        s, l = strict(text), lenient(text)
        assert r["strict_ok"] == (s is not None), repr(text)
        assert r["lenient_ok"] == (l is not None), repr(text)
        got = None if r["user_id"] is None else (r["user_id"], r["item_id"], r["rating"])
        assert got == (s or l), repr(text)
    items = spark.createDataFrame([("c", n, t) for n, t in enumerate(item_texts)], "file_name string, line_no bigint, line string")
    for r in cat.classify_item_lines(items).collect():
        text = item_texts[r["line_no"]]
        want = item(text)
        assert r["ok"] == (want is not None), repr(text)
        assert (None if not r["ok"] else (r["item_id"], r["title"])) == want, repr(text)
