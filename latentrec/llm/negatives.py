"""Hard negatives: rows of another label that score almost as high as a row of the anchor's own label.

All candidates stand in cover trees.  One more component gives every vector of a
tree the same length, so they lie on a sphere, where the inner product with an
anchor depends on the angle between the two alone.  A node of a tree has a
centre and the largest angle from it to any vector below, which bounds the inner
products of all of them.  A search goes down level by level and leaves out the
nodes that lie outside an anchor's window or below what it has found already.
It reads the leaves that are left in the order of their bounds, the best first,
and computes their inner products exactly.

Each tree holds a block of the candidates and lies in shared storage.  Tasks take
some anchors each and map one tree after another into memory, so an anchor's best
finds so far help it to leave out more, and no candidates are shuffled to anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from latentrec.llm.stored import mapped, store
from latentrec.session import materialize, work_dir

#: Candidates in a tree on average, and the most that a leaf holds.
TREE, LEAF = 16_384, 512
#: Children of a node.  If so many don't take half of its vectors, these lie too far apart to be grouped.
CHILDREN = 32
#: Anchors that are searched for at a time.
ANCHORS = 256


class CoverTree(NamedTuple):
    """Vectors in the order of the leaves; a node holds a range of them, and the first is its centre.

    ``nodes`` has a row for each node: its parent, depth, start, end, and whether
    it is a leaf.  ``angles`` are the covering radii, and ``length`` is the one that
    all vectors have on the sphere.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    nodes: np.ndarray
    angles: np.ndarray
    length: np.ndarray


def _whole(vector: Column) -> Column:
    """Whether a vector has components, and all are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def mine_hard_negatives(
    anchors: DataFrame,
    table: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    steps: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label in a window below the positive.

    Each component becomes the whole number at or below ``steps`` times it, and a
    score is the inner product of these, exact up to 63 bits.  An anchor's positives
    are its first other rows of equal label; a negative scores between the two
    ``window`` percentages of the positive's score.  Higher scores come first, ties
    by smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id or label, and vectors that are null, empty or hold null or non-finite
    components, take no part, nor do pairs of vectors of different length.  Ids are
    taken to be unique.  Of equal vectors of a label only the first few can be in a
    result, so thousands of copies cost no more than these.
    """

    def read(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), vector.alias("vector")).where(
            F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & _whole(vector)
        )
        return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps)))

    folder = work_dir(table.sparkSession, "cover-trees")
    alike = W.partitionBy("label", F.xxhash64("vector")).orderBy("id")
    kept = read(table).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= max(positives + 1, negatives)).drop("place")
    kept = materialize(kept)
    blocks = max(1, kept.count() // TREE)
    dealt = kept.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    trees = materialize(dealt.applyInArrow(lambda group: _stored_tree(group, folder), "size int, paths array<string>"))
    paths: dict[int, list[list[str]]] = {}
    for size, names in trees.collect():
        paths.setdefault(size, []).append(names)

    asked = materialize(read(anchors))
    tasks = max(asked.count() // ANCHORS, min(asked.count(), asked.sparkSession.sparkContext.defaultParallelism), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for first in range(0, len(part), ANCHORS):
                    yield _mined(part.slice(first, ANCHORS), paths.get(int(size), []), positives, negatives, window)

    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return asked.repartition(tasks).mapInArrow(search, schema)


def cover_tree(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> CoverTree:
    """Group vectors into nodes whose covering radii halve at least about every level."""
    squares = np.einsum("ij,ij->i", vectors.astype(float), vectors.astype(float))
    longest = np.sqrt(squares.max()) or 1.0
    sphere = np.column_stack([vectors, np.sqrt(np.maximum(0, longest**2 - squares))]) / longest
    nodes, angles, order = [], [], []

    def angles_from_first(own: np.ndarray) -> np.ndarray:
        return np.arccos((sphere[own] @ sphere[own[0]]).clip(-1, 1))

    def grow(own: np.ndarray, parent: int, depth: int, leaf: bool = False) -> None:
        node, start = len(nodes), len(order)
        away = angles_from_first(own)
        children = [] if leaf or len(own) <= LEAF else _children(own, away.max() / 2, angles_from_first)
        nodes.append((parent, depth, start, start + len(own), not children))
        angles.append(away.max())
        if children:
            apart = len(children) == 1
            for child in np.array_split(own, -(-len(own) // LEAF)) if apart else children:
                grow(child, node, depth + 1, apart)
        else:
            order.extend(own)

    grow(np.arange(len(vectors)), 0, 0)
    return CoverTree(vectors[order], ids[order], labels[order], np.array(nodes), np.array(angles), np.array([longest]))


def _children(own: np.ndarray, reach: float, angles_from_first) -> list[np.ndarray]:
    """Groups of the vectors within reach of a centre each; one group of all if they lie too far apart."""
    children, left = [], own
    while len(left) and len(children) < CHILDREN:
        near = angles_from_first(left) <= reach
        near[0] = True
        children.append(left[near])
        left = left[~near]
    if 2 * len(left) > len(own) or len(children) == 1:
        return [own]
    return [*children, left] if len(left) else children


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _stored_tree(group: pa.Table, folder: str) -> pa.Table:
    group = group.sort_by("id")
    vectors = _matrix(group["vector"])
    tree = cover_tree(vectors, group["id"].to_numpy(), group["label"].to_numpy())
    paths = [store(folder, array) for array in tree]
    return pa.table([pa.array([vectors.shape[1]], pa.int32()), pa.array([paths])], ["size", "paths"])


def _mined(anchors: pa.RecordBatch, trees: list[list[str]], positives: int, negatives: int, window: tuple[int, int]) -> pa.RecordBatch:
    ids, labels, vectors = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
    everything = np.full(len(ids), np.iinfo(np.int64).max)
    anchor, positive, score = best_of_trees(
        trees, vectors, -everything, everything, positives, lambda rows, i, l: (labels[rows, None] == l) & (ids[rows, None] != i)
    )
    low, high = -(-window[0] * score // 100), window[1] * score // 100
    pair, negative, below = best_of_trees(trees, vectors[anchor], low, high, negatives, lambda rows, _, l: labels[anchor[rows], None] != l)
    rank = (np.arange(len(pair)) - np.searchsorted(pair, pair) + 1).astype(np.int32)
    columns = [ids[anchor[pair]], positive[pair], rank, negative, score[pair], below]
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point, which is faster, where all sums stay below 2**53."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def best_of_trees(trees, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, allowed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` vectors of all trees for each query, with scores from ``low`` to ``high``.

    ``allowed`` tells for some queries, ids and labels which of the pairs count.
    Returns query, id and score, ordered by query, then score and id.
    """
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    found = [np.zeros((3, 0), np.int64)]
    for tree in trees if len(queries) else ():
        tree = CoverTree(*map(mapped, tree))
        for leaf, upper in _leaves(tree, queries, np.maximum(low, best[:, 0]), high):
            rows = np.flatnonzero(upper >= np.maximum(low, best[:, 0]))
            if not len(rows):
                continue
            own = slice(*tree.nodes[leaf, 2:4])
            scores, ids = _products(queries[rows], tree.vectors[own]), tree.ids[own]
            fits = (scores >= np.maximum(low, best[:, 0])[rows, None]) & (scores <= high[rows, None]) & allowed(rows, ids, tree.labels[own])
            both = np.sort(np.column_stack([best[rows], np.where(fits, scores, np.iinfo(np.int64).min)]), axis=1)
            best[rows] = both[:, -k:]
            a, b = np.nonzero(fits & (scores >= best[rows, :1]))
            found.append(np.stack([rows[a], ids[b], scores[a, b]]))
    query, ids, scores = np.concatenate(found, axis=1)
    still = scores >= best[query, 0]
    query, ids, scores = query[still], ids[still], scores[still]
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], ids[first], scores[first]


def _leaves(tree: CoverTree, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that may hold scores from ``low`` to ``high``, the best first, with the bound for each query; -inf if it is ruled out."""
    parents, depths, starts, _, leaf = tree.nodes.T
    lengths = np.sqrt(np.einsum("ij,ij->i", queries.astype(float), queries.astype(float)))
    centres = tree.vectors[starts].astype(float)
    whole = np.maximum(lengths * tree.length[0], 1e-300)[:, None]
    upper = np.full((len(queries), len(tree.nodes)), -np.inf)
    for depth in range(int(depths.max()) + 1):
        at = np.flatnonzero(depths == depth)
        if depth:
            at = at[(upper[:, parents[at]] > -np.inf).any(axis=0)]
        angle = np.arccos((queries.astype(float) @ centres[at].T / whole).clip(-1, 1))
        # Room for rounding: scores are whole numbers, angles are exact to about 1e-8.
        room, reach = 0.5 + 1e-12 * whole, tree.angles[at] + 1e-6
        most = whole * np.cos(np.maximum(angle - reach, 0)) + room
        least = whole * np.cos(np.minimum(angle + reach, np.pi)) - room
        inside = (most >= low[:, None]) & (least <= high[:, None])
        if depth:
            inside &= upper[:, parents[at]] > -np.inf
        upper[:, at] = np.where(inside, np.minimum(most, high[:, None]), -np.inf)
    leaves = np.flatnonzero(leaf)
    bounds = upper[:, leaves]
    for i in np.argsort(-bounds.max(axis=0), kind="stable"):
        if bounds[:, i].max() > -np.inf:
            yield int(leaves[i]), bounds[:, i]
