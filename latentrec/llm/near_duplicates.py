"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact check.

A document is the set of its word shingles.  Its signature holds the smallest
value of each of many hash functions over that set; two signatures agree at a
place with the probability of the sets' Jaccard similarity.  Documents that
agree on a whole band of places are candidates.  Their signatures are compared
batch by batch, and a pair is dropped as soon as its similarity is known to be
too low, up to a chosen chance of error.  What survives is checked on the full
sets.

Copies with equal sets are one document to all of this.  A component needs no
link between each two of its members, so documents are first checked against
one partner each, and then only where a band still joins different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.llm import arrays
from latentrec.llm.components import connected_components
from latentrec.llm.rows import packed, unpacked
from latentrec.session import materialize

#: A signature has 32 bands of 4 places.  Of pairs at similarity 0.8, 5 in 100 million share no band.
BANDS, PLACES = 32, 4
#: Signatures are compared so many places at a time.
BATCH = 32
#: A pair is dropped when the chance that it is similar enough has sunk below this.
MISS = 1e-7
#: Members of a band that a task compares with as many others at a time.
BLOCK = 512
#: So many ids (8 bytes each) may be sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 500_000

_draws = np.random.default_rng(7_919).integers(0, 2**64, (2, BANDS * PLACES, 1), np.uint64)
_FACTORS, _SHIFTS = _draws[0] | np.uint64(1), _draws[1]


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Words are told apart by white space and compared with A-Z in lower case.  A
    text of fewer words is one shingle.  The result has every row and column of
    ``docs``, and ``n_shingles`` (size of the set), ``component_id`` (smallest
    id that links lead to, the document's own included) and ``kept`` (whether it
    is that document).

    Null or empty texts and texts of white space have no shingles and are linked
    with nothing.  Rows of equal id are one document: they are kept or not
    together, and ``n_shingles`` is that of the largest.  Rows without an id are
    linked with nothing and kept; their ``component_id`` is null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = "id long, n_shingles long, digest binary, signature array<long>"
    sketches = materialize(texts.mapInArrow(lambda batches: _sketches(batches, words), schema))
    distinct = materialize(
        sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    )
    copies = sketches.join(distinct.select("digest", F.col("id").alias("first")), "digest").where("id > first")

    bands = distinct.select("id", F.explode("signature").alias("band"))
    first = bands.groupBy("band").agg(F.min("id").alias("partner"), F.max("id").alias("last")).where("partner < last")
    pairs = bands.join(first, "band").where("id > partner").select("id", "partner").distinct()
    nearest = _likely(pairs, distinct, similarity).groupBy("id").agg(F.max_by("partner", F.struct("agreeing", -F.col("partner"))).alias("partner"))
    links = materialize(_similar(nearest, texts, words, similarity))

    more = _across_groups(bands, connected_components(links), distinct, texts, words, similarity)
    every = links.union(more).union(copies.select("id", "first"))
    components = connected_components(every)
    found = sketches.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")).join(components, "id", "left")
    joined = packed(docs, id=F.col(id_col).cast("long")).join(found, "id", "left")
    component = F.coalesce("component", "id")
    return unpacked(
        joined,
        n_shingles=F.coalesce("n_shingles", F.lit(0)),
        component_id=component,
        kept=F.coalesce(component == F.col("id"), F.lit(True)),
    )


def _shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in arrays.blocks(column):
        found = arrays.words(block)
        starts, ends, bounds = arrays.windows(found.rows, words, short=True)
        hashes = arrays.range_hashes(arrays.word_hashes(block, found, fold_case=True), starts, ends)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each hash function, four to an integer."""
    least = np.full(BANDS * PLACES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return (least >> np.uint64(16)).astype(np.uint16).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in _shingle_sets(batch["text"], words):
            sizes.append(len(shingles))
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            signatures.append(_signature(shingles))
        if sizes:
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(signatures)))
            columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "signature"])


@cache
def least_agreeing(compared: int, similarity: float, miss: float = MISS) -> int:
    """How many of the compared places must agree for a pair to stay.

    With every similarity equally likely beforehand, the chance that it is at
    least s after m of n places agreed is that of m or fewer successes in n + 1
    draws that succeed with probability s.
    """
    chance = 0.0
    for agreeing in range(compared + 1):
        chance += comb(compared + 1, agreeing) * similarity**agreeing * (1 - similarity) ** (compared + 1 - agreeing)
        if chance >= miss:
            return agreeing
    return compared


def _agreeing(own: np.ndarray, others: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of signatures stay after each batch of places, and in how many places they agree."""
    own, others = (np.ascontiguousarray(x).view(np.uint16) for x in (own, others))
    left, agreeing = np.arange(len(own)), np.zeros(len(own), np.int64)
    for i in range(0, BANDS * PLACES, BATCH):
        agreeing[left] += (own[left, i : i + BATCH] == others[left, i : i + BATCH]).sum(axis=1)
        left = left[agreeing[left] >= least_agreeing(i + BATCH, similarity)]
    return left, agreeing[left]


def _likely(pairs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """The pairs that the comparison of signatures leaves, with the number of agreeing places."""
    signed = pairs.join(distinct.select("id", F.col("signature").alias("own")), "id")
    signed = signed.join(distinct.select(F.col("id").alias("partner"), F.col("signature").alias("others")), "partner")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, agreeing = _agreeing(*(batch[c].flatten().to_numpy().reshape(-1, BANDS) for c in ("own", "others")), similarity)
            yield batch.select(["id", "partner"]).take(pa.array(left)).append_column("agreeing", pa.array(agreeing))

    return signed.select("id", "partner", "own", "others").mapInArrow(compare, "id long, partner long, agreeing long")


def _read(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the given ids.  A short list of ids goes to the texts; else both are shuffled."""
    ids = materialize(ids.distinct())
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = materialize(pairs)
    texts = _read(pairs.select("id").union(pairs.select("partner")), texts)
    both = pairs.join(texts.select("id", F.col("text").alias("own")), "id")
    both = both.join(texts.select(F.col("id").alias("partner"), F.col("text").alias("others")), "partner")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(_shingle_sets(batch["own"], words), _shingle_sets(batch["others"], words), strict=True):
                linked.append(_similar_enough(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), similarity))
            yield batch.select(["id", "partner"]).filter(pa.array(linked, pa.bool_()))

    return both.select("id", "partner", "own", "others").mapInArrow(check, "id long, partner long")


def _similar_enough(common: np.ndarray | int, sizes: np.ndarray | int, similarity: float) -> np.ndarray | bool:
    share = Fraction(similarity).limit_denominator(10_000)
    return (common > 0) & (common * share.denominator >= share.numerator * (sizes - common))


def _across_groups(
    bands: DataFrame, groups: DataFrame, distinct: DataFrame, texts: DataFrame, words: int, similarity: float
) -> DataFrame:
    """Links between documents that share a band but are in different groups so far.

    The members of a band are cut into blocks, and each task compares two
    blocks.  It returns one link at most for two groups, never all pairs.
    """
    placed = bands.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    )
    members = materialize(placed.join(mixed.where("low < high").select("band", "blocks"), "band"))
    small = max(1, members.count() // BLOCK)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tiles = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    # Bands of one block share a task's call with others; each larger one has its own for each two blocks.
    tile = F.when(F.col("blocks") == 1, F.pmod("band", F.lit(small))).otherwise(F.xxhash64("band", low, high))
    known = distinct.select("id", "signature").join(_read(members.select("id"), texts), "id")
    dealt = tiles.select("id", "component", "band", "block", (low == high).alias("within"), tile.alias("tile")).join(known, "id")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("band", "ascending"), ("id", "ascending")])
        bands = group["band"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1]]))
        ends = np.append(cuts[1:], len(bands))
        found = [_compared(group.slice(a, b - a), words, similarity) for a, b in zip(cuts, ends, strict=True)]
        return pa.table(np.concatenate(found).T.tolist() if found else [[], []], schema=pa.schema([("id", pa.int64()), ("partner", pa.int64())]))

    return dealt.groupBy("tile").applyInArrow(compare, "id long, partner long")


def _compared(members: pa.Table, words: int, similarity: float) -> np.ndarray:
    """Links between the groups of a band's members, one row of two ids for each."""
    ids, groups, blocks = (members[c].to_numpy() for c in ("id", "component", "block"))
    signatures = members["signature"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    apart = np.triu(groups[:, None] != groups[None, :], 1)
    if not members["within"][0].as_py():
        apart &= blocks[:, None] != blocks[None, :]
    a, b = np.nonzero(apart)
    # Documents that share several bands are compared in the first of them.
    this = np.flatnonzero((signatures == members["band"][0].as_py()).all(axis=0))[0]
    fresh = ~(signatures[a, :this] == signatures[b, :this]).any(axis=1)
    a, b = a[fresh], b[fresh]
    step = 1 << 16
    left = [i + _agreeing(signatures[a[i : i + step]], signatures[b[i : i + step]], similarity)[0] for i in range(0, len(a), step)]
    left = np.concatenate(left) if left else np.zeros(0, np.int64)
    a, b = a[left], b[left]
    if not len(a):
        return np.zeros((0, 2), np.int64)
    used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    sets = list(_shingle_sets(members["text"].combine_chunks().take(pa.array(used)), words))
    common = _common(sets)[at[: len(a)], at[len(a) :]]
    sizes = np.array([len(s) for s in sets])[at].reshape(2, -1).sum(axis=0)
    linked = _similar_enough(common, sizes, similarity)
    a, b = a[linked], b[linked]
    once = np.unique(np.stack([groups[a], groups[b]], axis=1), axis=0, return_index=True)[1] if len(a) else []
    return np.stack([ids[a], ids[b]], axis=1)[once]


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, as a product of their membership matrix with itself."""
    members = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    members, columns = members[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    members, columns = members[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 8192):
        a, b = np.searchsorted(columns, [first, first + 8192])
        matrix = np.zeros((len(sets), 8192), np.float32)
        matrix[members[a:b], columns[a:b] - first] = 1
        common += (matrix @ matrix.T).astype(np.int64)
    return common
