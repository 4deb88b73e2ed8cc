"""Line rules of the rating exports and the catalogue, on hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from latentrec.operators import catalogue as cat
from latentrec.operators import ratings as rating_ops

T = "\t"

# (line, strict result, lenient result); None means the rule rejects the line.
# All lines are made up for the test, including the deliberately corrupted ones.
RATING_CASES = [
    (f"7{T}3{T}4{T}900000000", (7, 3, 4.0), (7, 3, 4.0)),
    (f"7{T}3{T}4.5{T}x", (7, 3, 4.5), (7, 3, 4.5)),
    (f"7{T}3{T}4", None, (7, 3, 4.0)),
    (f"7{T}3{T}4{T}", None, (7, 3, 4.0)),
    (f"7{T}3{T}4{T}9{T}", (7, 3, 4.0), (7, 3, 4.0)),
    (f"7{T}3{T}4{T}9{T}extra", None, (7, 3, 4.0)),
    (f" 7{T}3{T}4{T}9", None, (7, 3, 4.0)),
    (f"7.0{T}3{T}4{T}9", None, None),
    (f"2147483648{T}3{T}4{T}9", None, None),
    (f"7{T}3{T}NaN{T}9", None, None),
    ("", None, None),
    (f"7{T}3{T}4{T}9\r", (7, 3, 4.0), (7, 3, 4.0)),
    (f"7{T}3{T}4{T}\r", (7, 3, 4.0), (7, 3, 4.0)),
    (f"+7{T}007{T}-1{T}x", (7, 7, -1.0), (7, 7, -1.0)),
    (f"7{T}{T}4{T}9", None, None),
    (f"user id{T}item id{T}rating{T}timestamp", None, None),
    (f"7{T}3{T}1e400{T}9", None, None),
    (f"7{T}3{T}4 {T}9", None, None),
    ("7,3,4,9", None, None),
    ("�\x00�", None, None),
]


@pytest.fixture(scope="module")
def rating_lines(spark):
    rows = [("f.tsv", i + 1, line) for i, (line, _, _) in enumerate(RATING_CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_rating_rules(rating_lines):
    got = {r["line_no"]: r for r in rating_ops.classify_rating_lines(rating_lines).collect()}
    for i, (line, strict, lenient) in enumerate(RATING_CASES):
        r = got[i + 1]
        assert r["strict_ok"] == (strict is not None), repr(line)
        assert r["lenient_ok"] == (lenient is not None), repr(line)
        expected = strict or lenient
        assert (None if expected is None else (r["user_id"], r["item_id"], r["rating"])) == expected, repr(line)


def test_strict_parse_fails_on_bad_line(rating_lines):
    with pytest.raises(Exception, match="malformed rating line"):
        rating_ops.parse_ratings(rating_lines, strict=True).collect()


def test_strict_parse_skips_or_keeps(rating_lines):
    skipped = rating_ops.parse_ratings(rating_lines, strict=True, on_error="skip").collect()
    assert len(skipped) == sum(1 for _, s, _ in RATING_CASES if s is not None)
    good = rating_lines.where(F.col("line_no") <= 2)
    assert rating_ops.parse_ratings(good, strict=True).count() == 2


def test_a_line_is_split_once_to_filter_and_once_to_read(spark, capsys):
    lines = spark.range(3).selectExpr("'a.tsv' AS file_name", "id AS line_no", "concat(id, '\t7\t2.5\t0') AS line")
    rating_ops.parse_ratings(lines, on_error="skip").explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert 1 <= plan.count("split(") <= 4, plan


def test_repeated_lines_are_kept(spark):
    lines = spark.createDataFrame(
        [("f", 1, f"1{T}2{T}3{T}0"), ("f", 2, f"1{T}2{T}3{T}0"), ("f", 3, f"1{T}2{T}4{T}0")],
        "file_name string, line_no bigint, line string",
    )
    parsed = rating_ops.parse_ratings(lines)
    assert parsed.count() == 3
    rep = rating_ops.repeated_pairs(parsed).collect()
    assert [(r["n_lines"], r["n_ratings"], r["min_rating"], r["max_rating"]) for r in rep] == [(3, 2, 3.0, 4.0)]


# Made-up catalogue lines, some deliberately malformed or corrupted.
ITEM_CASES = [
    ("1|Plain (1990)|x", (1, "Plain (1990)")),
    ('2|"Quoted" one|x', (2, '"Quoted" one')),
    ("3||x", (3, "")),
    ("4|", None),
    ("5|Café|x", (5, "Café")),
    ("6| spaced |", (6, " spaced ")),
    ("7|Only title", (7, "Only title")),
    ("12a|Bad id|x", None),
    ("", None),
    ("8||", None),
    ("9|�|0\r", (9, "�")),
]


def test_item_rule(spark):
    rows = [("c.psv", i + 1, line) for i, (line, _) in enumerate(ITEM_CASES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in cat.classify_item_lines(lines).collect()}
    for i, (line, expected) in enumerate(ITEM_CASES):
        r = got[i + 1]
        assert r["ok"] == (expected is not None), repr(line)
        assert (None if expected is None else (r["item_id"], r["title"])) == expected, repr(line)
    with pytest.raises(Exception, match="malformed catalogue line"):
        cat.parse_items(lines).collect()
    assert cat.rejected_item_lines(lines).count() == sum(1 for _, e in ITEM_CASES if e is None)
