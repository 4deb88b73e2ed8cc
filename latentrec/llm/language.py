"""Language identification by character language models with interpolated Kneser-Ney smoothing.

One model per language gives the probability of each letter of a word after the
letters before it.  A text belongs to the language whose model needs the fewest
bits per letter.  Texts that fit no model are rejected, at a bound calibrated
on labelled texts that the models have not seen.

Probabilities within a word do not depend on the words around it, so a task
scores each distinct word once and adds up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from latentrec.llm import arrays
from latentrec.llm.rows import packed, unpacked
from latentrec.session import materialize

#: Longest n-gram of the models, and the discount taken from each count.
ORDER, DISCOUNT = 5, 0.75
#: The models learn from about so many whole texts of each language, or from fewer that together have so many characters.
TEXTS_PER_LANGUAGE, LETTERS_PER_LANGUAGE = 2_000, 4_000_000
#: Letters from which on a text weighs no more when the bound for rejection is measured.
HEAVIEST = 16_000
#: A text is rejected if it needs more bits per letter than its language's labelled texts by so many standard
#: deviations. A part of these shrinks with the root of the text's length; what topics, names and quotations make
#: between whole texts does not, and is taken to be so many bits at least.
REJECTED_BEYOND, LEAST_BETWEEN = 12.0, 0.05
#: Words whose costs a task keeps, and new ones that it scores at a time.
REMEMBERED, SCORED = 500_000, 4_096

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"


@dataclass
class LanguageModels:
    """For each order, the sorted hashes of all n-grams and histories, with one column per language.

    ``grams[n]`` holds the discounted share of each n-gram after its history,
    ``backoffs[n]`` the weight that a history leaves to the next shorter one.
    ``typical`` and ``spread`` are the mean cost of a letter and its standard
    deviation for a single letter, and ``between`` is that between whole texts,
    from texts kept out of the counts.
    """

    languages: list[str]
    letters: int
    grams: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]
    typical: np.ndarray | None = None
    spread: np.ndarray | None = None
    between: np.ndarray | None = None

    def costs(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word and its end, one row per word."""
        codes, ends = _coded(words)
        chances = np.full((len(codes), len(self.languages)), 1 / self.letters)
        for n in range(ORDER):
            hashes, histories = _gram_hashes(codes, ends, n)
            known = _looked_up(self.backoffs[n], histories, 1.0)
            chances = _looked_up(self.grams[n], hashes, 0.0) + known * chances
        bits = np.vstack([np.zeros(len(self.languages)), np.cumsum(-np.log2(chances), axis=0)])
        return np.diff(bits[np.concatenate([[0], ends])], axis=0)


def _coded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters in a row, a zero after each word, and where each word ends."""
    codes = np.frombuffer("".join(f"{w}\0" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes, np.flatnonzero(codes == 0) + 1


def _gram_hashes(codes: np.ndarray, ends: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each letter with the ``before`` letters ahead of it in its word, and of those letters alone.

    A word begins with one mark, so a history that reaches the beginning is told
    from one that does not; beyond the mark it grows no further.
    """
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
    history = np.full(len(codes), before, np.uint64)
    for back in range(before, 0, -1):
        letter = np.where(place >= back, np.roll(codes, back), np.where(place == back - 1, 1, 2)).astype(np.uint64)
        history = arrays.mix(history * np.uint64(0x9E3779B97F4A7C15) + letter)
    return arrays.mix(history * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(3)), history


def _looked_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
    keys, values = table
    at = np.searchsorted(keys, hashes).clip(max=len(keys) - 1)
    return np.where((keys[at] == hashes)[:, None], values[at], missing)


def _fitted(samples: dict[str, Counter[str]]) -> LanguageModels:
    """Models of the words of each language, given with the number of times that each occurs.

    The longest n-grams are counted as they occur.  Shorter ones count the
    different letters that stand before them, which is what tells a common
    ending from a common word.
    """
    languages = sorted(samples)
    letters = {c for words in samples.values() for w in words for c in w}
    found: list[list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]
    for language in languages:
        words = samples[language]
        codes, ends = _coded(list(words))
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.diff(ends, prepend=0))
        longer = None
        for n in reversed(range(ORDER)):
            hashes, histories = _gram_hashes(codes, ends, n)
            if longer is None:
                grams, first, at = np.unique(hashes, return_index=True, return_inverse=True)
                counts = np.bincount(at, times)
            else:
                once = np.unique(longer, return_index=True)[1]
                grams, first, counts = np.unique(hashes[once], return_index=True, return_counts=True)
                first = once[first]
            longer = hashes
            found[n].append((grams, histories[first], counts, np.array([])))
    grams, backoffs = [], []
    for n in range(ORDER):
        keys = np.unique(np.concatenate([f[0] for f in found[n]]))
        before = np.unique(np.concatenate([f[1] for f in found[n]]))
        shares, weights = np.zeros((len(keys), len(languages))), np.ones((len(before), len(languages)))
        for i, (hashes, histories, counts, _) in enumerate(found[n]):
            own, at = np.unique(histories, return_inverse=True)
            total = np.bincount(at, counts)
            shares[np.searchsorted(keys, hashes), i] = (counts - DISCOUNT) / total[at]
            weights[np.searchsorted(before, own), i] = DISCOUNT * np.bincount(at) / total
        grams.append((keys, shares))
        backoffs.append((before, weights))
    return LanguageModels(languages, len(letters) + 2, grams, backoffs)


def _words(text: str) -> list[str]:
    """The runs of letters in lower case."""
    return _LETTERS.findall(text.lower())


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Fit the models on labelled texts; rows without text, letters or label are left out.

    Copies of a text count as one.  The models learn from a bounded sample: up to
    ``TEXTS_PER_LANGUAGE`` whole texts per language, chosen by a hash of the text,
    until they have ``LETTERS_PER_LANGUAGE`` characters.  Every fifth text of the sample
    is kept out of the counts and calibrates the rejection, as a whole.  Without
    any labelled text, the models know no language.
    """
    usable = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    distinct = materialize(usable.groupBy("lang", "key").agg(F.max(F.length("text")).alias("size")))
    counts = {lang: n for lang, n in distinct.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModels([], 1, [], [])
    # A few more than needed, so that chance leaves no language short; the exact number is taken from these.
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, 1.2 * TEXTS_PER_LANGUAGE / n)).otherwise(share)
    drawn = distinct.where(F.pmod("key", F.lit(1_000_003)) < share * 1_000_003)
    inorder = W.partitionBy("lang").orderBy(F.pmod("key", F.lit(1_000_003)), "key")
    drawn = drawn.withColumn("place", F.row_number().over(inorder)).withColumn("before", F.sum("size").over(inorder) - F.col("size"))
    drawn = drawn.where((F.col("place") <= TEXTS_PER_LANGUAGE) & (F.col("before") < LETTERS_PER_LANGUAGE))
    drawn = drawn.select("lang", "key", (F.col("place") % 5 == 0).alias("held"))
    texts = materialize(usable.join(F.broadcast(drawn), ["lang", "key"]).groupBy("lang", "key", "held").agg(F.first("text").alias("text")))

    samples: dict[str, Counter[str]] = {lang: Counter() for lang in counts}
    runs = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    for lang, word, n in texts.where(~F.col("held")).select("lang", runs.alias("word")).groupBy("lang", "word").count().collect():
        samples[lang][word] = n
    models = _fitted({lang: words for lang, words in samples.items() if words})
    return _calibrated(models, _costs_of_texts(texts.where("held"), models))


def _costs_of_texts(texts: DataFrame, models: LanguageModels) -> list[tuple[str, float, float]]:
    """For each whole text: its language, the bits that this language's model needs, and the letters and ends of words."""
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordCosts(shared.value)
        place = {lang: i for i, lang in enumerate(shared.value.languages)}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for block in arrays.blocks(batch["text"]):
                sums = known.summed(block)
                own = langs[block.first : block.first + len(sums)]
                bits = [row[place[lang]] if lang in place else 0.0 for row, lang in zip(sums, own, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(bits, pa.float64()), pa.array(sums[:, -1])], ["lang", "bits", "size"])

    found = texts.select("lang", "text").mapInArrow(cost, "lang string, bits double, size double")
    return [tuple(r) for r in found.where("size > 0").collect()]


def _calibrated(models: LanguageModels, held: list[tuple[str, float, float]]) -> LanguageModels:
    """Measure what a letter of each language costs, and how much that varies, on whole texts kept aside.

    Beyond ``HEAVIEST`` letters a text weighs no more, so that a single
    long one does not set the mean alone.
    """
    k = len(models.languages)
    models.typical, models.spread, models.between = np.full(k, np.log2(models.letters)), np.ones(k), np.full(k, LEAST_BETWEEN)
    for i, language in enumerate(models.languages):
        texts = np.array([(bits / size, min(size, HEAVIEST)) for lang, bits, size in held if lang == language])
        if len(texts):
            costs, weights = texts.T
            models.typical[i] = np.average(costs, weights=weights)
            off = (costs - models.typical[i]) ** 2
            models.spread[i] = max(0.5, np.sqrt(np.mean(off * weights)))
            models.between[i] = max(LEAST_BETWEEN, np.sqrt(np.average(off, weights=weights)))
    return models


def identify_language(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to every row of ``docs``, from the whole text.

    ``lang_score`` (0 to 1) is how sure the choice between the languages is.
    ``lang_accepted`` is false where the text fits no language.  A text that is
    null or without letters is ``und``, with score 0 and rejected.  Between
    languages of equal cost the first by name is taken.  Models that know no
    language call every text ``und``.
    """
    rows, place = packed(docs), docs.columns.index(text_col)
    if not models.languages:
        return unpacked(rows, lang_pred=F.lit(UNKNOWN), lang_score=F.lit(0.0), lang_accepted=F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordCosts(shared.value)
        for batch in batches:
            for block in arrays.blocks(batch["row"].flatten()[place]):
                own = batch["row"].slice(block.first, len(block.bounds) - 1)
                yield pa.RecordBatch.from_arrays([own, *known.scored(block)], ["row", "lang", "score", "accepted"])

    schema = rows.select("row", F.lit("").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")).schema
    scored = rows.mapInArrow(score, schema)
    return unpacked(scored, lang_pred=F.col("lang"), lang_score=F.col("score"), lang_accepted=F.col("accepted"))


class _WordCosts:
    """Scores blocks of text, and keeps the costs of the words seen so far."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of words; for each the bits in every language, then its letters and ends.
        self.words, self.costs = np.zeros(0, np.uint64), np.zeros((0, len(self.models.languages) + 1))

    def scored(self, block: arrays.Block) -> tuple[pa.Array, pa.Array, pa.Array]:
        total = self.summed(block)
        return self._chosen(total[:, :-1], total[:, -1])

    def summed(self, block: arrays.Block) -> np.ndarray:
        """For each text the bits in every language, then its letters and ends of words."""
        found = arrays.words(block)
        distinct, first, which = np.unique(arrays.word_hashes(block, found), return_index=True, return_inverse=True)
        if len(self.words) + len(distinct) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.words, distinct)
        new = np.arange(len(distinct))
        if len(self.words):
            new = np.flatnonzero(self.words[at.clip(max=len(self.words) - 1)] != distinct)
        if len(new):
            data = block.data.tobytes()
            parts = np.split(first[new], range(SCORED, len(new), SCORED))
            costs = [self._new([data[found.starts[i] : found.ends[i]].decode("utf-8", "replace") for i in part]) for part in parts]
            self.costs = np.insert(self.costs, at[new], np.concatenate(costs), axis=0)
            self.words = np.insert(self.words, at[new], distinct[new])
        each = self.costs[np.searchsorted(self.words, distinct)][which]
        return np.diff(np.vstack([np.zeros(each.shape[1]), np.cumsum(each, axis=0)])[found.rows], axis=0)

    def _new(self, words: list[str]) -> np.ndarray:
        """Costs of words between white space, each of which may hold several runs of letters, or none."""
        runs = [_words(w) for w in words]
        flat = [w for r in runs for w in r]
        sums = np.zeros((len(flat) + 1, len(self.models.languages) + 1))
        if flat:
            sums[1:, :-1] = np.cumsum(self.models.costs(flat), axis=0)
            sums[1:, -1] = np.cumsum([len(w) + 1 for w in flat])
        return np.diff(sums[np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)], axis=0)

    def _chosen(self, bits: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
        models, any_letters = self.models, sizes > 0
        per_letter = bits / np.maximum(sizes, 1)[:, None]
        best = np.argmin(np.round(per_letter, 9), axis=1)
        lead = per_letter - per_letter.min(axis=1, keepdims=True)
        score = 1 / np.exp2(-lead * np.minimum(sizes, 64)[:, None]).sum(axis=1)
        excess = per_letter[np.arange(len(best)), best] - models.typical[best]
        allowed = REJECTED_BEYOND * np.sqrt(models.spread[best] ** 2 / np.maximum(sizes, 1) + models.between[best] ** 2)
        accepted = any_letters & (excess <= allowed)
        names = np.where(any_letters, np.array(models.languages, object)[best], UNKNOWN)
        return pa.array(names, pa.string()), pa.array(np.where(any_letters, score, 0.0)), pa.array(accepted)
