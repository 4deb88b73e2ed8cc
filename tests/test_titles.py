"""The two titling rules and title lookups on a small catalogue."""

from __future__ import annotations

import pytest

from latentrec.operators import catalogue as cat


@pytest.fixture(scope="module")
def items(spark):
    # The catalogue in file order: (10, A), (20, B), (20, C), (30, D), with a
    # correction file read after the main file.
    rows = [
        ("films.psv", 1, 10, "A"),
        ("films.psv", 2, 20, "B"),
        ("films.psv", 3, 30, "D"),
        ("films_corrections.psv", 1, 20, "C"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, item_id int, title string")


@pytest.fixture(scope="module")
def asked(spark):
    return spark.createDataFrame([(1, 10), (2, 20), (3, 40), (4, None)], "pair_id bigint, item_id bigint")


def test_lookup(items, asked):
    got = sorted((r["item_id"], r["title"]) for r in cat.lookup_titles(items, asked).collect())
    assert got == [(10, "A"), (20, "B"), (20, "C")]


def test_concatenated_titles(items, asked):
    got = {r["pair_id"]: r["title"] for r in cat.attach_titles(asked, cat.concatenated_titles(items)).collect()}
    assert got == {1: "A", 2: "BC", 3: "", 4: ""}


def test_last_wins(items):
    got = {r["item_id"]: r["title"] for r in cat.last_title(items).collect()}
    assert got == {10: "A", 20: "C", 30: "D"}


def test_strict_titling(items, asked, spark):
    known = asked.where("item_id in (10, 20)")
    got = {r["pair_id"]: r["title"] for r in cat.attach_titles_strict(known, cat.last_title(items)).collect()}
    assert got == {1: "A", 2: "C"}
    with pytest.raises(Exception, match="no catalogue title for film id 40"):
        cat.attach_titles_strict(asked.where("item_id = 40"), cat.last_title(items)).collect()


def test_conflicts(items):
    got = [(r["item_id"], r["n_lines"], r["n_titles"], list(r["titles"])) for r in cat.title_conflicts(items).collect()]
    assert got == [(20, 2, 2, ["B", "C"])]
