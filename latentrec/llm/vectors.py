"""Near copies and nearest neighbours of vectors by p-stable hashing.

A vector is projected on random directions, and each projection is cut into
steps of a fixed width.  Vectors that are close fall into the same steps of all
directions of a table more often than others, and several tables together miss
hardly any.  What meets in a bucket is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from latentrec.llm import arrays
from latentrec.llm.components import connected_components
from latentrec.llm.rows import packed, unpacked
from latentrec.llm.stored import mapped, store
from latentrec.session import materialize, work_dir

#: For near copies: tables, directions in each, and width of a step for vectors of length 1.  Of pairs at cosine
#: 0.93 (distance 0.37) about 3 in 100,000 share no bucket; unrelated ones share one with a chance of 3 in 100.
COPY_TABLES, COPY_DIRECTIONS, COPY_WIDTH = 50, 16, 3.0
#: Members of a bucket that are compared with as many others at a time.
BLOCK = 1024
#: For neighbours: tables, directions in each, width of a step, and buckets that a query visits in each table.
#: Unrelated vectors of 64 dimensions are hardly closer than others, so that nine tenths of the true neighbours take
#: four fifths of all rows; clustered vectors take far fewer.
NEAR_TABLES, NEAR_DIRECTIONS, NEAR_WIDTH, NEAR_PROBES = 8, 5, 1.2, 100
#: Vectors in a part of the index on average, queries of a task, and queries that are compared at a time.
INDEXED, ASKED, TOGETHER = 32_768, 256, 16


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of a matrix in double precision."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _directions(dims: int, tables: int, directions: int, width: float) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng((dims, tables, directions))
    return draw.standard_normal((dims, tables * directions)), draw.uniform(0, width, tables * directions)


def _bucket_hashes(steps: np.ndarray) -> np.ndarray:
    """One hash for the steps of each table; ``steps`` is rows x tables x directions."""
    h = np.broadcast_to(np.arange(1, steps.shape[1] + 1, dtype=np.uint64), steps.shape[:2])
    for i in range(steps.shape[2]):
        h = arrays.mix(h * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, i].astype(np.int64).view(np.uint64))
    return h


def near_copies(
    table: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Adds ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    that links lead to, the row's own included) and ``kept`` (whether it is that
    row).  Vectors that are null, zero or hold null or non-finite components,
    and rows without label or id, are linked with nothing.  Vectors of different
    length have no cosine and are not linked.  Ids are taken to be unique.

    Equal vectors of a label are compared as one, so thousands of copies cost no
    more than one vector.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull())
    rows = rows.withColumn("same", F.xxhash64("label", "vector"))
    own = materialize(rows.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))
    copies = rows.join(own.select("same", "first", "copies"), "same").select("id", "first", "copies")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(sizes := batch["vector"].value_lengths().to_numpy()):
                part = batch.filter(pa.array(sizes == size))
                unit = _matrix(part["vector"])
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                lines, shifts = _directions(int(size), COPY_TABLES, COPY_DIRECTIONS, COPY_WIDTH)
                steps = np.floor((unit @ lines + shifts) / COPY_WIDTH).reshape(len(unit), COPY_TABLES, -1)
                # The label and the length are part of the bucket, so others never meet in it.
                label = arrays.mix(part["salt"].to_numpy().view(np.uint64) + np.uint64(size))
                buckets = arrays.mix(_bucket_hashes(steps) ^ label[:, None]).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1, dtype=np.int32) * COPY_TABLES), pa.array(buckets.ravel()))
                yield pa.RecordBatch.from_arrays([part["first"], lists], ["first", "buckets"])

    salted = own.select("first", "vector", F.xxhash64("label").alias("salt"))
    buckets = materialize(salted.mapInArrow(hashed, "first long, buckets array<long>"))
    met = buckets.select("first", F.explode("buckets").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(met.join(shared.select("bucket", F.ceil(F.col("members") / BLOCK).alias("blocks")), "bucket"))
    # Small buckets go together, so that a task's call has enough to do.
    small = max(1, members.count() // BLOCK)
    tiles = members.withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    tile = F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(small))).otherwise(F.xxhash64("bucket", low, high))
    dealt = tiles.select("first", "bucket", "block", (low == high).alias("within"), tile.alias("tile"))
    dealt = dealt.join(own.select("first", "copies", "vector").join(buckets, "first"), "first")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("bucket", "ascending"), ("first", "ascending")])
        at = group["bucket"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        found = [_linked(group.slice(a, b - a), cosine) for a, b in zip(cuts, np.append(cuts[1:], len(at)), strict=True)]
        return pa.table(list(np.concatenate(found, axis=1)), ["first", "least", "links"])

    found = materialize(dealt.groupBy("tile").applyInArrow(compare, "first long, least long, links long"))
    links = found.select("first", "least").union(copies.select("id", "first"))
    components = connected_components(links)
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    counted = copies.join(counts, "first", "left").select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    joined = packed(table, id=F.col(id_col).cast("long")).join(counted, "id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id")
    return unpacked(
        joined,
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component,
        kept=F.coalesce(component == F.col("id"), F.lit(True)),
    )


def _linked(members: pa.Table, cosine: float) -> np.ndarray:
    """For each member of a bucket with links: its id, the smallest id that these links lead to, and the rows it is linked with.

    Members come in the order of their ids.  Two vectors that share several
    buckets are linked in the first of them.
    """
    ids, copies, blocks = (members[c].to_numpy() for c in ("first", "copies", "block"))
    vectors, buckets = (_rows(members[c]) for c in ("vector", "buckets"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= cosine - 1e-9, 1)
    if not members["within"][0].as_py():
        near &= blocks[:, None] != blocks[None, :]
    a, b = np.nonzero(near)
    this = np.flatnonzero((buckets == members["bucket"][0].as_py()).all(axis=0))[0]
    keep = np.zeros(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
        exact = np.einsum("ij,ij->i", vectors[x], vectors[y])
        exact /= np.sqrt(np.einsum("ij,ij->i", vectors[x], vectors[x]) * np.einsum("ij,ij->i", vectors[y], vectors[y]))
        keep[i : i + (1 << 16)] = (exact >= cosine) & ~(buckets[x, :this] == buckets[y, :this]).any(axis=1)
    a, b = np.concatenate([a[keep], b[keep]]), np.concatenate([b[keep], a[keep]])
    linked = np.zeros(len(ids), np.int64)
    np.add.at(linked, a, copies[b])
    some = linked > 0
    return np.stack([ids[some], ids[_least_reached(len(ids), a, b)[some]], linked[some]])


def _least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the places 0 to n - 1 that each can reach by links, which are given in both directions."""
    least = np.arange(n)
    while (least[a] != least[b]).any():
        np.minimum.at(least, least[a], least[b])
        while (least[least] != least).any():
            least = least[least]
    return least


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(
    queries: DataFrame, table: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product found for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the original vectors in double precision; ties go to the smaller
    id, and a query never finds its own id.  Every row of ``table`` is indexed.

    The index lies in shared storage, in parts of bounded size.  Tasks take some
    queries each and map one part after another into memory.  In each table of
    buckets a query visits its own bucket and those nearby, in the order in which
    they are likely to hold neighbours, and what the tables give together is
    compared exactly.  Inner products become distances by one more component that
    gives all candidates the same length.  A query that meets fewer than ``k``
    candidates is compared with all rows.

    Vectors that are null, zero or hold null or non-finite components, and rows
    without id, take no part, nor do pairs of different length.
    """

    def read(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).alias("vector")
        return rows.select(F.col(id_col).cast("long").alias("id"), vector).where(usable(F.col("vector")) & F.col("id").isNotNull())

    # Of equal vectors only the first k, and the query itself, can be in a result.
    alike = W.partitionBy(F.xxhash64("vector")).orderBy("id")
    kept = materialize(read(table).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1).drop("place"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n_kept, longest = kept.agg(F.count("*"), F.sqrt(F.max(square))).first()
    folder = work_dir(table.sparkSession, "vector-index")
    part = F.pmod(F.xxhash64("id"), F.lit(max(1, n_kept // INDEXED)))
    dealt = kept.groupBy(F.size("vector").alias("size"), part.alias("part"))
    stored = materialize(dealt.applyInArrow(lambda group: _indexed(group, longest, folder), "size int, paths array<string>"))
    parts: dict[int, list[list[str]]] = {}
    for size, paths in stored.collect():
        parts.setdefault(size, []).append(paths)

    asked = materialize(read(queries))
    n_asked = asked.count()
    tasks = max(1, n_asked // ASKED, min(n_asked, asked.sparkSession.sparkContext.defaultParallelism))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for first in range(0, len(same), TOGETHER):
                    some = same.slice(first, TOGETHER)
                    yield _nearest(some["id"].to_numpy(), _matrix(some["vector"]), parts.get(int(size), []), k)

    return asked.repartition(tasks).mapInArrow(search, "query_id long, rank int, vec_id long, score double")


def _steps(vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where vectors with one more component lie along the directions of each table, in steps."""
    lines, shifts = _directions(vectors.shape[1] + 1, NEAR_TABLES, NEAR_DIRECTIONS, NEAR_WIDTH)
    return ((np.column_stack([vectors, last]) @ lines + shifts) / NEAR_WIDTH).reshape(len(vectors), NEAR_TABLES, -1)


def _indexed(group: pa.Table, longest: float, folder: str) -> pa.Table:
    """Store a part of the index: ids, vectors, and for each table the sorted buckets with the places of their vectors."""
    group = group.combine_chunks().sort_by("id")
    vectors = _rows(group["vector"])
    unit = vectors.astype(np.float64) / longest
    buckets = _bucket_hashes(np.floor(_steps(unit, np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", unit, unit)))))).T
    places = np.argsort(buckets, axis=1).astype(np.int32)
    columns = group["id"].to_numpy(), vectors, np.take_along_axis(buckets, places, axis=1), places
    return pa.table([pa.array([vectors.shape[1]], pa.int32()), pa.array([[store(folder, a) for a in columns]])], ["size", "paths"])


def _nearest(asked: np.ndarray, queries: np.ndarray, parts: list[list[str]], k: int) -> pa.RecordBatch:
    """The best ``k`` of what each query's buckets hold, or of everything where these hold fewer."""
    at = _steps(queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries)))
    # Queries x tables x buckets to visit.
    visits = np.stack([_bucket_hashes(np.floor(at) + moves) for moves in _moves(at, NEAR_PROBES)], axis=2)
    found = _best(asked, queries, visits, parts, k)
    short = np.bincount(found[0], minlength=len(asked)) < k
    if short.any():
        rows = np.flatnonzero(short)
        query, ids, scores = _best(asked[rows], queries[rows], None, parts, k)
        other = ~short[found[0]]
        found = tuple(np.concatenate([a[other], b]) for a, b in zip(found, (rows[query], ids, scores), strict=True))
    query, ids, scores = found
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = (np.arange(len(query)) - np.searchsorted(query, query) + 1).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (asked[query], rank, ids, scores)], ["query_id", "rank", "vec_id", "score"])


def _best(
    asked: np.ndarray, queries: np.ndarray, visits: np.ndarray | None, parts: list[list[str]], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, id and score of the best ``k`` candidates in the visited buckets, or among all without any."""
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for paths in parts:
        ids, vectors, buckets, places = map(mapped, paths)
        met = np.full((len(asked), len(ids)), visits is None)
        for table in range(len(buckets)) if visits is not None else ():
            starts, ends = (np.searchsorted(buckets[table], visits[:, table].ravel(), side) for side in ("left", "right"))
            sizes = ends - starts
            before = np.cumsum(sizes) - sizes
            members = places[table][np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]
            met[np.repeat(np.arange(len(asked)), sizes.reshape(len(asked), -1).sum(axis=1)), members] = True
        met &= ids != asked[:, None]
        used = np.flatnonzero(met.any(axis=0))
        if not len(used):
            continue
        x = vectors[used].astype(np.float64)
        near = np.where(met[:, used], queries @ x.T, -np.inf)
        least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -np.inf)
        least = np.maximum(least, -np.finfo(float).max / 2)
        # Room for rounding: products are summed in another order here than in the final scores.
        rows, columns = np.nonzero(near >= least[:, None] - 1e-9 * np.abs(least[:, None]))
        exact = np.einsum("ij,ij->i", queries[rows], x[columns])
        query, ids, scores = (np.concatenate(c) for c in zip(best, (rows, ids[used[columns]], exact), strict=True))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        best = query[first], ids[first], scores[first]
    return best


def _moves(at: np.ndarray, probes: int) -> Iterator[np.ndarray]:
    """The steps to the buckets to visit, the likeliest first; the first is the own bucket.

    A neighbour is the likelier in the next step of a direction the closer the
    query lies to its edge.  Sets of such moves are ordered by the sum of the
    squared distances to the edges.
    """
    n, tables, directions = at.shape
    yield np.zeros_like(at)
    if probes == 1:
        return
    inside = at - np.floor(at)
    # Each direction stays, goes down or goes up: three to the power of the number of directions.
    choices = np.array(np.meshgrid(*[[0, -1, 1]] * directions, indexing="ij")).reshape(directions, -1).T[1:]
    down, up = inside**2, (1 - inside) ** 2
    cost = down @ (choices == -1).T.astype(float) + up @ (choices == 1).T.astype(float)
    order = np.argsort(cost, axis=2)[:, :, : probes - 1]
    for i in range(order.shape[2]):
        yield choices[order[:, :, i]]
