"""Phrases whose words stand together more often than chance, for each language.

A phrase can only be frequent if its beginning and its end are, so phrases grow
word by word from the frequent words of each language.  Those of one length are
dealt by their first two words to double-array tries, which tasks build in shared
storage and all workers map into memory.  A task walks from each place of its
texts in the one trie that can hold it, and counts the phrases that may go on.
The tasks' counts are added up, and scores and ranks are exact, in SQL.

Texts are read twice: to count words, and to write them as streams of word
numbers.  All later passes read these streams, a tenth of the texts' size or so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from latentrec.llm import arrays
from latentrec.llm.rows import power_of_two
from latentrec.llm.stored import mapped, store
from latentrec.llm.tries import DoubleArrayTrie
from latentrec.session import materialize, work_dir

#: Phrases in one trie on average at most, which takes up to about 50 bytes for each, and words in one sorted array.
TRIE_SIZE, WORDS = 250_000, 1 << 20
#: Bytes of text, or places in a stream, that a task adds up at a time, and symbols in one row of a stream.
GATHERED, STREAM_ROW = 1 << 21, 2048
#: Counts that a task hands to Spark at a time.
HANDED = 1 << 16
#: Rows of a stream that are walked at a time; each place takes about 50 bytes.
WALKED = 512

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True
UNKNOWN = "und"


def mine_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, share: int = 100, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than by chance their words follow each other.

    Texts are compared with A-Z in lower case and cut at ``.,;:!?`` and line ends;
    words stand between spaces and tabs.  A phrase of 2 to ``longest`` words counts
    if it occurs ``least`` times in its language (``a``).  Cut in two, its parts
    occur ``l`` and ``r`` times among the ``n`` words of the language, and its
    score is 1000 * a * n / (l * r), rounded down, at the cut where that is lowest,
    the first of these.  A phrase is left out if a longer one that holds it occurs
    at least ``share`` percent as often.  Ties in rank go to the larger ``a``, then
    to the phrase that comes first in UTF-8 bytes.

    A null language is ``und``; null and empty texts have no words.  A table
    without frequent phrases gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.withColumn("salt", F.xxhash64("lang"))
    folder = work_dir(docs.sparkSession, "phrases")
    words = texts.mapInArrow(_word_counts, "lang string, hash long, word string, n long")
    words = materialize(words.groupBy("lang", "hash", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least))
    words, vocabulary = _numbered(words, folder)
    streams = materialize(_streams(texts, vocabulary))

    phrases = words.select(F.col("symbol").cast("long").alias("place"), "lang", F.array("symbol").alias("phrase"), "a")
    counts, tries = phrases.drop("place"), []
    for length in range(1, longest):
        grown = materialize(_grown(streams, phrases, tries, length, least))
        counts = counts.union(grown)
        number = grown.count()
        if not number:
            break
        if length + 1 < longest:
            phrases, tries = _in_tries(grown, power_of_two(number / TRIE_SIZE), folder)
    total = streams.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = materialize(counts.join(total, "lang").select("lang", "phrase", "a", "n"))
    scored = _lowest_scores(counts).join(_held_by_longer(counts, share), ["lang", "phrase"], "left_anti")
    return _ranked(_spelt(scored, words), top)


def _words_of(block: arrays.Block, salts: np.ndarray) -> tuple[arrays.Words, np.ndarray, np.ndarray]:
    """The words of a block, the row of each, and a hash of each with its language."""
    found = arrays.words(block, _APART)
    rows = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    hashes = arrays.word_hashes(block, found, fold_case=True)
    return found, rows, arrays.mix(hashes + salts[block.first + rows].view(np.uint64)).view(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        salts = batch["salt"].to_numpy()
        for block in arrays.blocks(batch["text"], GATHERED):
            found, rows, hashes = _words_of(block, salts)
            distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            starts, sizes = found.starts[first], (found.ends - found.starts)[first]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            letters = block.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
            letters = np.where((letters >= ord("A")) & (letters <= ord("Z")), letters + 32, letters).astype(np.uint8)
            columns = [batch["lang"].take(pa.array(block.first + rows[first])), pa.array(distinct), arrays.texts(letters, ends), pa.array(counts)]
            yield from _in_parts([pa.RecordBatch.from_arrays(columns, ["lang", "hash", "word", "n"])], HANDED)


def _numbered(words: DataFrame, folder: str) -> tuple[DataFrame, list[str | None]]:
    """Give each word of a language a number from 1, its ``symbol``, and store the sorted hashes in parts by their last bits.

    The word at place i of part p of n has the number i * n + p + 1.
    """
    parts = power_of_two(words.count() / WORDS)

    def number(group: pa.Table) -> pa.Table:
        group = group.sort_by("hash")
        hashes = group["hash"].to_numpy()
        part = int(hashes[0]) & (parts - 1)
        symbols = pa.array((np.arange(len(hashes)) * parts + part + 1).astype(np.int32))
        paths = pa.array([store(folder, hashes)] + [None] * (len(hashes) - 1), pa.string())
        return group.drop_columns("hash").append_column("symbol", symbols).append_column("path", paths)

    dealt = words.groupBy(F.col("hash").bitwiseAND(F.lit(parts - 1)))
    numbered = materialize(dealt.applyInArrow(number, "lang string, word string, a long, symbol int, path string"))
    paths: list[str | None] = [None] * parts
    for symbol, path in numbered.where("path is not null").select("symbol", "path").collect():
        paths[symbol - 1] = path
    return numbered.drop("path"), paths


def _streams(texts: DataFrame, vocabulary: list[str | None]) -> DataFrame:
    """The texts of each language as numbers of their frequent words, with a zero where a phrase can't go on.

    ``vocabulary`` names the stored hashes of the frequent words.  ``n`` is the number of all words.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(part, np.asarray(mapped(path))) for part, path in enumerate(vocabulary) if path]
        for batch in batches:
            langs, salts = batch["lang"].dictionary_encode(), batch["salt"].to_numpy()
            for block in arrays.blocks(batch["text"]):
                found, rows, words = _words_of(block, salts)
                symbols = np.zeros(len(words), np.int32)
                for part, hashes in known:
                    own = np.flatnonzero((words & (len(vocabulary) - 1)) == part)
                    at = np.searchsorted(hashes, words[own]).clip(max=len(hashes) - 1)
                    symbols[own] = np.where(hashes[at] == words[own], at * len(vocabulary) + part + 1, 0)
                pieces = np.concatenate([[0], np.cumsum(_BREAK[block.data])])[found.starts]
                lang = langs.indices.to_numpy()[block.first : block.first + len(found.rows) - 1][rows]
                for i in np.unique(lang):
                    own = lang == i
                    opened = np.flatnonzero(np.diff(pieces[own], prepend=-1) | np.diff(rows[own], prepend=-1))
                    stream = np.insert(symbols[own], opened, 0)
                    stream = stream[np.concatenate([[True], (stream[1:] != 0) | (stream[:-1] != 0)])]
                    breaks = np.flatnonzero(stream == 0)
                    cuts = np.unique(breaks[np.searchsorted(breaks, np.arange(0, breaks[-1] + 1, STREAM_ROW))])
                    lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(stream)).astype(np.int32)), pa.array(stream))
                    n = np.zeros(len(lists), np.int64)
                    n[0] = own.sum()
                    yield pa.RecordBatch.from_arrays([pa.repeat(langs.dictionary[int(i)], len(lists)), pa.array(n), lists], ["lang", "n", "symbols"])

    return texts.mapInArrow(write, "lang string, n long, symbols array<int>")


def _in_parts(batches: Iterable[pa.RecordBatch], rows: int = WALKED) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, rows) for batch in batches for first in range(0, len(batch), rows))


class _StoredTrie(NamedTuple):
    """Where the trie of a part lies, and the number of phrases in the parts before it."""

    first: int
    paths: list[str]


def _in_tries(phrases: DataFrame, parts: int, folder: str) -> tuple[DataFrame, list[_StoredTrie | None]]:
    """Store phrases of one length in a trie for each part that has some, and give each phrase its ``place`` among all of them."""

    def build(group: pa.Table) -> pa.Table:
        rows = group["phrase"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        paths = pa.array([DoubleArrayTrie(rows).save(folder)] + [None] * (len(group) - 1), pa.list_(pa.string()))
        sizes = pa.array(np.full(len(group), len(group)))
        return group.append_column("at", pa.array(np.arange(len(group)))).append_column("size", sizes).append_column("paths", paths)

    dealt = phrases.withColumn("part", _part_of(F.col("phrase")[0].cast("long"), F.col("phrase")[1], parts).cast("int"))
    schema = "lang string, phrase array<int>, a long, part int, at long, size long, paths array<string>"
    built = materialize(dealt.groupBy("part").applyInArrow(build, schema))
    tries: list[_StoredTrie | None] = [None] * parts
    first = 0
    for part, size, paths in built.where("paths is not null").select("part", "size", "paths").collect():
        tries[part] = _StoredTrie(first, paths)
        first += size
    firsts = phrases.sparkSession.createDataFrame([(part, t.first) for part, t in enumerate(tries) if t], "part int, first long")
    placed = built.join(F.broadcast(firsts), "part")
    return placed.select((F.col("first") + F.col("at")).alias("place"), "lang", "phrase", "a"), tries


def _part_of(one, two, parts: int):
    """The part of phrases that begin with two given words, for columns and arrays of 64-bit numbers; ``parts`` is a power of two."""
    return (one * 1_000_003 + two) % parts


def _grown(streams: DataFrame, phrases: DataFrame, tries: list[_StoredTrie | None], length: int, least: int) -> DataFrame:
    """All phrases of one more word that occur at least ``least`` times in their language."""
    found = streams.select("symbols").mapInArrow(_following(tries, length), "grown long, n long")
    frequent = found.groupBy("grown").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    frequent = frequent.select(F.shiftright("grown", 32).alias("place"), F.col("grown").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("last"), "a")
    return frequent.join(phrases.drop("a"), "place").select("lang", F.concat("phrase", F.array("last")).alias("phrase"), "a")


def _following(tries: list[_StoredTrie | None], length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count each phrase together with the word after it: the phrase's place and the word's number in one integer."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = [(part, t.first, DoubleArrayTrie.load(t.paths)) for part, t in enumerate(tries) if t]
        gathered, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            pairs, counts = np.unique(np.concatenate(gathered), return_counts=True)
            return _in_parts([pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["grown", "n"])], HANDED)

        for batch in _in_parts(batches):
            stream = batch["symbols"].flatten().to_numpy()
            found = _places(stream, opened, len(tries), length)
            # Both the phrase and the one that starts a word later have to be frequent.
            both = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
            gathered.append(found[both] << 32 | stream[both + length])
            size += len(both)
            if size >= GATHERED:
                yield from counted()
                gathered, size = [], 0
        if gathered:
            yield from counted()

    return follow


def _places(stream: np.ndarray, tries: list[tuple[int, int, DoubleArrayTrie]], parts: int, length: int) -> np.ndarray:
    """The place of the phrase of so many words that starts at each place of a stream, or -1; words are their own places."""
    if length == 1:
        return np.where(stream > 0, stream, -1).astype(np.int64)
    found = np.full(len(stream), -1, np.int64)
    starts = np.flatnonzero((stream[:-1] > 0) & (stream[1:] > 0))
    starts = starts[starts <= len(stream) - length]
    dealt = _part_of(stream[starts].astype(np.int64), stream[starts + 1], parts)
    order = np.argsort(dealt, kind="stable")
    cuts = np.searchsorted(dealt[order], np.arange(parts + 1))
    for part, first, trie in tries:
        own = starts[order[cuts[part] : cuts[part + 1]]]
        at = trie.walk(stream, length, own)[-1].astype(np.int64)
        found[own] = np.where(at >= 0, first + at, -1)
    return found


def _lowest_scores(counts: DataFrame) -> DataFrame:
    """The phrases of two words and more with the cut where their score is lowest."""
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_phrase"), F.col("a").alias(name))
    cut = counts.where(F.size("phrase") > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    cut = cut.withColumn("l_phrase", F.slice("phrase", F.lit(1), F.col("cut")))
    cut = cut.withColumn("r_phrase", F.slice("phrase", F.col("cut") + 1, F.size("phrase") - F.col("cut")))
    cut = cut.join(part("l"), ["lang", "l_phrase"]).join(part("r"), ["lang", "r_phrase"])
    # Products of three counts pass 64 bits.
    score = F.expr("(1000 * (cast(a as decimal(19,0)) * cast(n as decimal(19,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    return lowest.select("lang", "phrase", "a", "n", "lowest.score", "lowest.l", "lowest.r")


def _held_by_longer(counts: DataFrame, share: int) -> DataFrame:
    """The phrases that a longer one holds which occurs at least ``share`` percent as often."""
    longer = counts.where(F.size("phrase") > 2).select("lang", F.col("phrase").alias("longer"), F.col("a").alias("times"))
    longer = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.size("longer") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("longer") - F.col("size") + 1)))
    held = longer.groupBy("lang", F.slice("longer", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("times").alias("times"))
    return held.join(counts, ["lang", "phrase"]).where(100 * F.col("times") >= share * F.col("a")).select("lang", "phrase")


def _spelt(scored: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``text``, the words of each phrase joined by spaces."""
    each = scored.select("lang", "phrase", F.posexplode("phrase").alias("at", "symbol")).join(words.select("symbol", "word"), "symbol")
    inorder = F.array_sort(F.collect_list(F.struct("at", "word")))
    texts = each.groupBy("lang", "phrase").agg(F.array_join(F.transform(inorder, lambda x: x["word"]), " ").alias("text"))
    return scored.join(texts, ["lang", "phrase"])


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first phrases of each language.  Parts of a language are cut to so many before they meet."""
    best = [F.desc("score"), F.desc("a"), F.asc("text")]
    part = W.partitionBy("lang", F.pmod(F.xxhash64("text"), F.lit(64))).orderBy(*best)
    first = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    rank = F.row_number().over(W.partitionBy("lang").orderBy(*best))
    first = first.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return first.select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
