"""A word n-gram language model with interpolated modified Kneser-Ney smoothing.

The n-grams of all texts are counted in Spark.  A task counts those of its own
texts, and ranges of n-gram hashes are dealt to tasks that add up the counts.
Each range becomes sorted arrays of hashes and counts in shared storage, which
the workers that score texts map into memory.  They look up a block of texts at
a time, in the order of the hashes, so memory stays bounded however large the
model is, and the workers of a machine share the pages that they read.

Shorter n-grams are not counted by how often they occur, but by how many
different words stand before them, which is what tells how likely they are where
the longer ones are unknown.  Each text ends with an end token, and its first
words have marks of the beginning as their history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.llm import arrays
from latentrec.llm.rows import packed, power_of_two, unpacked
from latentrec.llm.stored import mapped, store
from latentrec.session import work_dir

#: Words of an n-gram.  Longer ones cost two to three times the storage with each further word.
ORDER = 2
#: Tokens that a task gathers before it deals out their n-grams, and distinct n-grams in a range on average at most.
GATHERED, RANGE = 1 << 21, 1 << 21
#: Bytes of text that are scored at a time.
BLOCK_BYTES = 1 << 22

# The history of a text's first words, and the token after its last.
_BEGIN, _END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_DEALT = "kind string, part int, data array<binary>, paths array<string>, sums array<long>"


@dataclass
class _Table:
    """Sorted hashes with columns of numbers, in files by range of the hash."""

    parts: int
    files: dict[int, list[str]] = field(default_factory=dict)

    def looked_up(self, hashes: np.ndarray, columns: int) -> np.ndarray:
        """The numbers of each hash, one row for each column; zero where it is unknown."""
        distinct, which = np.unique(hashes, return_inverse=True)
        found = np.zeros((columns, len(distinct)))
        ranges = _range_of(distinct, self.parts)
        cuts = np.searchsorted(ranges, np.arange(self.parts + 1))
        for part, paths in self.files.items():
            own = slice(cuts[part], cuts[part + 1])
            if own.start < own.stop:
                keys = mapped(paths[0])
                at = np.searchsorted(keys, distinct[own]).clip(max=len(keys) - 1)
                known = keys[at] == distinct[own]
                for column, path in zip(found, paths[1:], strict=True):
                    column[own] = np.where(known, mapped(path)[at], 0)
        return found[:, which]


@dataclass
class NgramModel:
    """Where the counts lie, with the totals and discounts that turn them into probabilities.

    ``grams[n]`` holds the counts of n-grams (and for single words also how often
    they occur), ``histories[n]`` what follows n words: the sum of the counts,
    and how many n-grams have a count of one, of two, and above.
    """

    order: int
    tokens: int
    words: int
    total: int
    grams: dict[int, _Table]
    histories: dict[int, _Table]
    counted: dict[int, np.ndarray]

    def discount(self, n: int) -> np.ndarray:
        """What is taken from counts of 0, 1, 2 and above of n-grams.

        The estimate needs n-grams that occur once to four times.  Where few texts
        or many copies leave it without sense, half of the smallest counts goes.
        """
        one, two, three, four = np.maximum(self.counted[n], 0).astype(float)
        if min(one, two, three, four) > 0:
            share = one / (one + 2 * two)
            found = np.array([0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three])
            if (found[1:] > 0).all():
                return found
        return np.array([0, 0.5, 1, 1.5])

    def scored(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its probability after the words before it, and how often it occurs in the texts learnt from."""
        history = _with_history(tokens, starts, self.order)
        chance, times = np.full(len(tokens), 1 / (self.words + 1)), np.zeros(len(tokens))
        if self.total:
            counts, times = self.grams[1].looked_up(_hashes(history[-1:]), 2)
            cut = self.discount(1)
            one, two = self.counted[1][:2]
            left = cut @ [0, one, two, self.words - one - two]
            chance = (_discounted(counts, cut) + left * chance) / self.total
        for n in range(2, self.order + 1) if self.total else ():
            counts, = self.grams[n].looked_up(_hashes(history[-n:]), 1)
            total, *followed = self.histories[n - 1].looked_up(_hashes(history[-n:-1]), 4)
            cut = self.discount(n)
            higher = _discounted(counts, cut) + (cut[1:] @ np.array(followed)) * chance
            chance = np.where(total > 0, higher / np.maximum(total, 1), chance)
        return chance, times


def _discounted(counts: np.ndarray, cut: np.ndarray) -> np.ndarray:
    return counts - cut[np.minimum(counts, 3).astype(np.int64)]


def _tokens(block: arrays.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block, with A-Z in lower case, and where each text starts; every text has its end token."""
    found = arrays.words(block)
    hashes = arrays.word_hashes(block, found, fold_case=True)
    return np.insert(hashes, found.rows[1:], _END), found.rows[:-1] + np.arange(len(found.rows) - 1)


def _with_history(tokens: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """The tokens in the last row, and above it the tokens one, two and more places before."""
    rows = [tokens]
    for _ in range(order - 1):
        before = np.roll(rows[0], 1)
        before[starts] = _BEGIN
        rows.insert(0, before)
    return np.array(rows)


def _hashes(words: np.ndarray) -> np.ndarray:
    """One hash for the words of each column, read from above."""
    found = np.zeros(words.shape[1], np.uint64)
    for row in words:
        found = arrays.mix(found * np.uint64(0x9E3779B97F4A7C15) + row)
    return found


def _range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - parts.bit_length())).astype(np.int64) if parts > 1 else np.zeros(len(hashes), np.int64)


def _summed(hashes: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sorted distinct hashes, a place of each, and the sums of its columns."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[firsts], order[firsts], *(np.add.reduceat(c[order], firsts) for c in columns)


def learn_ngrams(texts: DataFrame, order: int = ORDER, text_col: str = "text") -> NgramModel:
    """Count the n-grams of all texts, whole, and store them for scoring.

    Words are told apart by white space and compared with A-Z in lower case.  A
    null or empty text is an end token alone.  Without any text the model knows
    nothing, and every token has the probability one.
    """
    folder = work_dir(texts.sparkSession, "ngrams")
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = power_of_two(max(8, size / 6 / RANGE))
    rows = texts.select(F.col(text_col).alias("text")).mapInArrow(lambda batches: _dealt(batches, order, parts), _DEALT)
    for n in range(order, 0, -1):
        rows = rows.groupBy("kind", "part").applyInArrow(_merging(n, parts, folder), _DEALT)
    tables: dict[str, _Table] = {f"{kind} {n}": _Table(parts) for kind in ("grams", "histories") for n in range(1, order + 1)}
    sums = {f"grams {n}": np.zeros(7, np.int64) for n in range(1, order + 1)}
    for kind, part, paths, found in rows.select(F.substring_index("kind", "stored ", -1), "part", "paths", "sums").toLocalIterator():
        tables[kind].files[part] = paths
        if kind in sums:
            sums[kind] += np.array(found)
    words, total, tokens = map(int, sums["grams 1"][4:])
    grams, histories = ({n: tables[f"{kind} {n}"] for n in range(1, order + 1)} for kind in ("grams", "histories"))
    return NgramModel(order, tokens, words, total, grams, histories, {n: sums[f"grams {n}"][:4] for n in range(1, order + 1)})


def _table(rows: list[tuple]) -> pa.Table:
    types = [pa.string(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.string()), pa.list_(pa.int64())]
    columns = zip(*rows, strict=True) if rows else [()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["kind", "part", "data", "paths", "sums"])


def _grams_by_range(words: np.ndarray, hashes: np.ndarray, counts: list[np.ndarray], parts: int) -> Iterator[tuple]:
    """Packed rows of n-grams that are sorted by hash: the distinct words of a range, the places of each n-gram's words, its counts."""
    cuts = np.searchsorted(_range_of(hashes, parts), np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[part], cuts[part + 1])
        known, places = np.unique(words[:, own], return_inverse=True)
        columns = [*places.reshape(len(words), -1), *(c[own] for c in counts)]
        yield f"grams {len(words)}", int(part), [arrays.pack_sorted(known), *(arrays.pack(c.astype(np.int64)) for c in columns)], [], []


def _dealt(batches: Iterator[pa.RecordBatch], order: int, parts: int) -> Iterator[pa.RecordBatch]:
    gathered: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        words = np.concatenate(gathered, axis=1)
        gathered.clear()
        hashes, places, counts = _summed(_hashes(words), np.ones(words.shape[1], np.int64))
        # How often an n-gram counts, and how often it occurs; the two differ for the shorter ones.
        yield from _table(list(_grams_by_range(words[:, places], hashes, [counts, counts], parts))).to_batches()

    for batch in batches:
        for block in arrays.blocks(batch["text"]):
            gathered.append(_with_history(*_tokens(block), order))
            if sum(g.shape[1] for g in gathered) >= GATHERED:
                yield from flush()
    if gathered:
        yield from flush()


def _merging(n: int, parts: int, folder: str) -> Callable[[pa.Table], pa.Table]:
    return lambda group: _merged(group, n, parts, folder)


def _merged(group: pa.Table, n: int, parts: int, folder: str) -> pa.Table:
    """Add up and store a range of n-grams or histories; of n-grams, send on what the shorter ones and the histories need."""
    kind, part = group["kind"][0].as_py(), group["part"][0].as_py()
    if kind.startswith("stored"):
        return group
    packs = group["data"].to_pylist()
    if kind.startswith("histories"):
        hashes = np.concatenate([arrays.unpack_sorted(p[0]) for p in packs])
        columns = (np.concatenate([arrays.unpack(p[i], np.int64) for p in packs]) for i in range(1, 5))
        hashes, _, *columns = _summed(hashes, *columns)
        return _table([(f"stored {kind}", part, [], _stored(folder, hashes, columns), [])])
    words = [arrays.unpack_sorted(p[0])[np.array([arrays.unpack(c, np.int64) for c in p[1 : n + 1]])] for p in packs]
    words = np.concatenate(words, axis=1)
    counts = (np.concatenate([arrays.unpack(p[i], np.int64) for p in packs]) for i in (n + 1, n + 2))
    hashes, places, counts, times = _summed(_hashes(words), *counts)
    words = words[:, places]
    sums = [*np.bincount(counts.clip(max=5), minlength=6)[1:5].tolist(), len(counts), int(counts.sum()), int(times.sum())]
    rows = [(f"stored grams {n}", part, [], _stored(folder, hashes, [counts, times][: 1 + (n == 1)]), sums)]
    if n > 1:
        high = counts.clip(max=3)
        before, _, *followed = _summed(_hashes(words[:-1]), counts, *((high == i).astype(np.int64) for i in (1, 2, 3)))
        cuts = np.searchsorted(_range_of(before, parts), np.arange(parts + 1))
        for to in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[to], cuts[to + 1])
            rows.append((f"histories {n - 1}", int(to), [arrays.pack_sorted(before[own]), *(arrays.pack(c[own]) for c in followed)], [], []))
        shorter, places, different, times = _summed(_hashes(words[1:]), np.ones(len(hashes), np.int64), times)
        rows.extend(_grams_by_range(words[1:, places], shorter, [different, times], parts))
    return _table(rows)


def _stored(folder: str, hashes: np.ndarray, columns: list[np.ndarray]) -> list[str]:
    """Write the hashes, and each column in the smallest type that holds it."""
    return [store(folder, hashes), *(store(folder, c.astype(np.min_scalar_type(int(c.max())))) for c in columns)]


def score_texts(docs: DataFrame, model: NgramModel, text_col: str = "text") -> DataFrame:
    """Add how likely each whole text is under the model, in logarithms to base 10.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those that
    the texts learnt from hold, ``lm_score`` is the text's log probability and
    ``perplexity`` what that makes for a token.  ``base_score`` is the log
    probability by the frequency of single words alone, with a tenth added to
    each count.  A null text counts as empty, which is an end token.
    """
    rows, place = packed(docs), docs.columns.index(text_col)
    added = {"n_tokens": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long"), "base": F.lit(0.0), "score": F.lit(0.0)}
    names, whole = ["row", *added], model.tokens + 0.1 * (model.words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.blocks(batch["row"].flatten()[place], BLOCK_BYTES):
                tokens, starts = _tokens(block)
                chance, times = model.scored(tokens, starts)
                each = [np.ones(len(tokens), np.int64), (times > 0).astype(np.int64), np.log10((times + 0.1) / whole), np.log10(chance)]
                sums = [pa.array(np.add.reduceat(x, starts)) for x in each]
                yield pa.RecordBatch.from_arrays([batch["row"].slice(block.first, len(starts)), *sums], names)

    schema = rows.select("row", *(c.alias(name) for name, c in added.items())).schema
    scored = rows.mapInArrow(score, schema)
    return unpacked(
        scored,
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_known"),
        base_score=F.col("base"),
        lm_score=F.col("score"),
        perplexity=F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")),
    )
