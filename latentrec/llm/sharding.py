"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard stands at many points of a ring.  A row belongs to the first shard
clockwise of its key.  A shard that is full passes further rows on to the next
shard clockwise that has room.

The ring is cut into a fixed number of cells.  Rows are counted by cell, and the
counts alone decide how many rows of each cell go where.  So the walk around the
ring is as short for a billion rows as for a thousand.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from latentrec.llm.arrays import mix
from latentrec.llm.rows import packed, unpacked

#: Cells of the ring, a power of two, and points at which each shard stands.
CELL_BITS, POINTS = 14, 128
CELLS = 1 << CELL_BITS


def ring(shards: int, points: int = POINTS) -> np.ndarray:
    """The shard that each cell belongs to: the first one that stands at it or clockwise of it.

    Where a shard stands depends on its own number alone.  With one shard more,
    cells only ever change to the new one.
    """
    owners = np.full(CELLS, -1)
    with np.errstate(over="ignore"):
        for shard in reversed(range(shards)):
            stands = mix(np.arange(points, dtype=np.uint64) + np.uint64(shard * 1_000_003 + 1)) >> np.uint64(64 - CELL_BITS)
            owners[stands.astype(np.int64)] = shard
    stands = np.flatnonzero(owners >= 0)
    return owners[stands[np.searchsorted(stands, np.arange(CELLS)) % len(stands)]]


def spread_cells(counts: dict[int, int], shards: int, room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of all cells to shards with limited room.

    Returns pieces of cells: cell, first row, end, shard, and the first slot of
    the shard that they fill.  Every cell first fills its own shard, in ring
    order; then what is left over moves on clockwise.
    """
    owners = ring(shards)
    left, filled = dict(counts), [0] * shards
    pieces = []

    def put(cell: int, shard: int) -> None:
        n = min(left[cell], room[shard] - filled[shard])
        if n > 0:
            first = counts[cell] - left[cell]
            pieces.append((cell, first, first + n, shard, filled[shard]))
            left[cell] -= n
            filled[shard] += n

    for cell in sorted(counts):
        put(cell, int(owners[cell]))
    for cell in sorted(counts):
        step = 1
        while left[cell]:
            put(cell, int(owners[(cell + step) % CELLS]))
            step += 1
            if step > CELLS:  # shards that own no cell are still to fill
                for shard in range(shards):
                    put(cell, shard)
    return pieces


def shard_rows(table: DataFrame, key: Column, shards: int) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Adds ``shard``, ``slot`` (the row's number within its shard, from 0 without
    gaps) and ``home_shard``, where the row would be if no shard were ever full.
    ``key`` is a 64-bit hash of what identifies a row.  Rows of equal key lie
    next to each other, where a shard's end may part them; which is which among
    them is open.  A null key counts as 0.
    """
    key = F.coalesce(key, F.lit(0))
    rows = packed(table, key=key, cell=F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int"))
    counts = dict(rows.groupBy("cell").count().collect())  # at most CELLS rows
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    pieces: dict[int, list[tuple[int, int, int, int]]] = {}
    for cell, *piece in spread_cells(counts, shards, room):
        pieces.setdefault(cell, []).append(tuple(piece))
    owners = ring(shards)
    cells = table.sparkSession.createDataFrame(
        [(cell, int(owners[cell]), own) for cell, own in pieces.items()],
        "cell int, home int, pieces array<struct<first: long, end: long, shard: int, slot: long>>",
    )
    place = F.row_number().over(W.partitionBy("cell").orderBy("key")) - 1
    placed = rows.withColumn("place", place).join(F.broadcast(cells), "cell")
    piece = F.filter("pieces", lambda p: (p["first"] <= F.col("place")) & (F.col("place") < p["end"]))[0]
    placed = placed.withColumn("piece", piece)
    slot = F.col("piece.slot") + F.col("place") - F.col("piece.first")
    return unpacked(placed, shard=F.col("piece.shard"), slot=slot, home_shard=F.col("home"))
