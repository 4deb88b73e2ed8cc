"""The n-gram model against a plain statement of the same formulas.  All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from latentrec.llm.ngrams import learn_ngrams, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lowered), "</end>"]


class PlainModel:
    """Interpolated modified Kneser-Ney in dictionaries, with every formula as published."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order, self.counts = order, {order: Counter()}
        self.words = Counter(w for t in texts for w in tokens_of(t))
        for text in texts:
            padded = ["<begin>"] * (order - 1) + tokens_of(text)
            self.counts[order].update(tuple(padded[i : i + order]) for i in range(len(padded) - order + 1))
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(gram[1:] for gram in self.counts[n + 1])
        self.follow = {n: defaultdict(list) for n in self.counts}
        for n, grams in self.counts.items():
            for gram, count in grams.items():
                self.follow[n][gram[:-1]].append(count)

    def discount(self, n: int, count: int) -> float:
        number = Counter(self.counts[n].values())
        one, two, three, four = (number[i] for i in (1, 2, 3, 4))
        found = [0.5, 1.0, 1.5]
        if one and two and three and four:
            y = one / (one + 2 * two)
            exact = [1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
            found = exact if min(exact) > 0 else found
        return 0.0 if count == 0 else found[min(count, 3) - 1]

    def chance(self, gram: tuple[str, ...]) -> float:
        if not gram:
            return 1 / (len(self.words) + 1)
        n, lower = len(gram), self.chance(gram[1:])
        followed = self.follow[n].get(gram[:-1])
        if not followed:
            return lower
        count = self.counts[n][gram]
        left = sum(self.discount(n, c) for c in followed)
        return (count - self.discount(n, count) + left * lower) / sum(followed)

    def score(self, text: str | None) -> float:
        padded = ["<begin>"] * (self.order - 1) + tokens_of(text)
        return sum(math.log10(self.chance(tuple(padded[i : i + self.order]))) for i in range(len(padded) - self.order + 1))


def made_up(seed: int, n: int) -> str:
    """Words that recur with very different frequencies, in upper and lower case."""
    return " ".join(("W" if i % 7 else "w") + str((seed * 31 + i * i * i) % (3 + i % 23)) for i in range(n))


TEXTS = [*(made_up(i, 20 + 7 * i) for i in range(25)), None, "", " \t\n ", "One  two\x0bthree", made_up(3, 41), "é ü é", made_up(5, 3000)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_are_those_of_the_formulas(spark, order):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    plain = PlainModel(TEXTS[::2], order)
    model = learn_ngrams(docs.where("doc_id % 2 = 0"), order)
    assert (model.tokens, model.words) == (sum(plain.words.values()), len(plain.words))
    rows = score_texts(docs, model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        tokens = tokens_of(r.text)
        base = sum(math.log10((plain.words[t] + 0.1) / (model.tokens + 0.1 * (model.words + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in plain.words for t in tokens))
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.lm_score == pytest.approx(plain.score(r.text), rel=1e-9)
        assert r.perplexity == pytest.approx(10 ** (-r.lm_score / r.n_tokens))


def test_probabilities_of_all_words_after_a_history_add_up_to_one(spark):
    plain = PlainModel(TEXTS, 3)
    for history in [("w1", "w2"), ("<begin>", "<begin>"), ("never", "seen"), ("never", "w1")]:
        assert sum(plain.chance((*history, w)) for w in [*plain.words, "<unknown>"]) == pytest.approx(1)


def test_the_model_finds_held_out_texts_likelier_than_single_words_do(spark):
    texts = [(i, " ".join(("the cat sat on the mat", "a dog ran to the park")[(i + j) % 2] for j in range(9))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scored = score_texts(docs.where("doc_id >= 30"), learn_ngrams(docs.where("doc_id < 30")))
    assert all(r.lm_score > 0.5 * r.base_score for r in scored.collect())


def test_no_texts_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one two", "kept"), (2, None, None)], "row long, text string, score string")
    nothing = learn_ngrams(docs.where("row > 5"))
    found = {r.row: r for r in score_texts(docs, nothing).collect()}
    assert (found[1].score, found[1].n_tokens, found[1].n_known, found[1].lm_score) == ("kept", 3, 0, 0.0)
    assert score_texts(docs.where("row > 5"), learn_ngrams(docs)).count() == 0
