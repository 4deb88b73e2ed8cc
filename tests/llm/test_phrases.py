"""Phrases and tries against plain statements of the same rules.  All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from latentrec.llm import phrases as module
from latentrec.llm.phrases import _lowest_scores, mine_phrases
from latentrec.llm.tries import DoubleArrayTrie


def plain_phrases(rows: list[tuple], least: int, longest: int, top: int, share: int = 100) -> dict[tuple, tuple]:
    """(lang, rank) to the other columns, by counting every phrase of every text."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = {}
    for lang, found in counts.items():
        n, kept = total[lang], []
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= share * a for b in inside):
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = np.random.default_rng(5)
    words = ["new", "york", "the", "of", "state", "a", "é", "b", "c", "NEW", "York", "d-e"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "! "]
    made = []
    for i in range(300):
        n = int(draw.integers(0, 60))
        text = "".join(words[int(min(draw.pareto(1.0), 11))] + ends[int(draw.integers(len(ends)))] for _ in range(n))
        made.append((("en", "fr", None, "und", "xx")[i % 5], text + "New York state of the art" * (i % 3 == 0)))
    return [*made, ("en", None), (None, ""), ("fr", " \t\n"), ("once", "a b c")]


def test_phrases_are_those_of_counting_everything(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for least, longest, top in ((12, 5, 2000), (5, 3, 7)):
        found = {(r.lang, r.rank): tuple(r)[2:] for r in mine_phrases(docs, least, longest, top).collect()}
        assert found == plain_phrases(rows, least, longest, top)
    monkeypatch.setattr(module, "TRIE_SIZE", 9)
    found = {(r.lang, r.rank): tuple(r)[2:] for r in mine_phrases(docs, 12, 5).collect()}
    assert found == plain_phrases(rows, 12, 5, 2000)


def test_phrases_stay_out_of_the_calling_process(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    monkeypatch.setattr(module, "TRIE_SIZE", 40)
    monkeypatch.setattr(module, "WORDS", 8)
    fetched, collect, to_arrow = [], type(docs).collect, type(docs).toArrow
    monkeypatch.setattr(type(docs), "collect", lambda self: fetched.append(collect(self)) or fetched[-1])
    monkeypatch.setattr(type(docs), "toArrow", lambda self: fetched.append(to_arrow(self)) or fetched[-1])
    result = mine_phrases(docs, 5, 5)
    # Only where the parts lie comes back: far fewer rows than there are phrases.
    assert 0 < sum(len(x) for x in fetched) < 60
    monkeypatch.undo()
    found = {(r.lang, r.rank): tuple(r)[2:] for r in result.collect()}
    assert found == plain_phrases(rows, 5, 5, 2000) and len(found) > 200


def test_no_frequent_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert mine_phrases(docs.where("lang = 'once'"), 2).count() == 0
    assert mine_phrases(docs.where("false"), 2).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", "a b. a")], "lang string, text string"), 2).count() == 0


def test_scores_of_counts_beyond_64_bits_are_exact(spark):
    a, n, l, r = 3_000_000_007, 9_000_000_000_011, 5_000_000_029, 7_000_000_001
    counts = spark.createDataFrame([("en", [1, 2], a, n), ("en", [1], l, n), ("en", [2], r, n)], "lang string, phrase array<int>, a long, n long")
    assert _lowest_scores(counts).select("score").first()[0] == 1000 * a * n // (l * r)


def test_tries_find_what_they_hold():
    draw = np.random.default_rng(3)
    held = np.minimum(draw.pareto(0.7, (3000, 4)).astype(np.int64) + 1, 500)
    held[np.arange(4) >= draw.integers(1, 5, (3000, 1))] = 0
    held = np.unique(held, axis=0)
    place = {tuple(row[row > 0]): i for i, row in enumerate(held)}
    stream = np.minimum(draw.pareto(0.7, 5000).astype(np.int64), 600)
    found = DoubleArrayTrie(held).walk(stream, 4)
    for n in range(1, 5):
        assert found[n - 1].tolist() == [place.get(tuple(stream[i : i + n]), -1) if i + n <= len(stream) else -1 for i in range(len(stream))]
    assert (DoubleArrayTrie(np.zeros((0, 3), np.int64)).walk(stream, 3) == -1).all()
