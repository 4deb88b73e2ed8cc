"""Removing passages that an earlier document already holds, found by windows of words.

Every window of consecutive words gets a Rabin-Karp hash.  The hashes are
dealt to groups by value, and each group finds those that more than one
document holds.  What it finds goes back to the documents, where repeated
windows merge into the intervals that are cut out.

Hashes travel as packed arrays, some thousand to a row: one row for each
window would shuffle several times the size of the text.  A window common to
many documents of one task is sent from the first of them only, so a passage
that a third of all documents share makes no group large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from latentrec.llm import arrays
from latentrec.llm.rows import order_of, packed, power_of_two, unpacked

#: Windows that a task gathers before it deals them out; a group gets about as many at most.
GATHERED = 1 << 19

_DEALT = "part int, hashes binary, owners binary"
_COUNTS = ("n_words", "n_removed", "n_spans")


def remove_repeated_passages(
    docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut from each text the words that a window repeated from an earlier document covers.

    A window is ``length`` consecutive words of one document, taken as they
    are.  It is repeated if its words also stand in a document of a smaller id;
    windows are judged on the input, not on what is left of it.  The result has
    every row and column of ``docs`` with the shortened text, and the columns
    ``n_words`` (before), ``n_removed`` and ``n_spans`` (intervals cut).

    A text without a repeated window stays as it is; null stays null and has no
    words, and texts under ``length`` words are never cut.  Rows of equal id
    count as one document, and rows without an id come after all others.
    """
    shuffled = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = power_of_two(max(2, 2 * shuffled, size / 5 / GATHERED))
    repeated = (
        docs.select(order_of(F.col(id_col)).alias("owner"), F.col(text_col).alias("text"))
        .mapInArrow(lambda batches: _deal(batches, length, parts), _DEALT)
        .groupBy("part")
        .applyInArrow(lambda group: _repeated(group, parts), _DEALT)
        .groupBy("part")
        .applyInArrow(_by_owner, "owner long, hashes binary")
    )
    joined = packed(docs, owner=order_of(F.col(id_col))).join(repeated, "owner", "left").select("row", "hashes")
    schema = StructType([joined.schema["row"]]).add("text", StringType())
    for name in _COUNTS:
        schema = schema.add(name, LongType())
    cut = joined.mapInArrow(lambda batches: _cut(batches, text_col, length), schema)
    return unpacked(cut, **{text_col: F.col("text")}, **{name: F.col(name) for name in _COUNTS})


def _hashes(block: arrays.Block, length: int) -> tuple[arrays.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, and for its windows: first words, hashes and each row's bounds."""
    found = arrays.words(block)
    starts, ends, bounds = arrays.windows(found.rows, length)
    return found, starts, arrays.range_hashes(arrays.word_hashes(block, found), starts, ends), bounds


def _high_bits(values: np.ndarray, parts: int) -> np.ndarray:
    return (values >> np.uint64(65 - parts.bit_length())).astype(np.int32)


def _rows(parts: np.ndarray, hashes: np.ndarray, owners: np.ndarray) -> list[tuple[int, bytes, bytes]]:
    """A packed row for each part; entries are sorted by part, then by hash."""
    cuts = np.flatnonzero(np.diff(parts, prepend=-1)) if len(parts) else parts
    ends = [*cuts[1:], len(parts)]
    return [(int(parts[a]), arrays.pack_sorted(hashes[a:b]), arrays.pack(owners[a:b])) for a, b in zip(cuts, ends, strict=False)]


def _table(rows: list[tuple[int, bytes, bytes]]) -> pa.Table:
    part, hashes, owners = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table([pa.array(part, pa.int32()), pa.array(hashes, pa.binary()), pa.array(owners, pa.binary())], ["part", "hashes", "owners"])


def _sent_back(hashes: np.ndarray, owners: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes]]:
    """Rows of repeated windows for the documents that lose them; their parts are below zero."""
    to = _high_bits(arrays.mix(owners.view(np.uint64)), parts // 2).astype(np.uint16 if parts <= 1 << 16 else np.uint32)
    order = np.argsort(to, kind="stable")
    return [(-1 - part, h, o) for part, h, o in _rows(to[order].astype(np.int64), hashes[order], owners[order])]


def _first_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest owner of each, then the entries of all larger owners."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    least = np.minimum.reduceat(owners, firsts) if len(firsts) else owners
    later = owners > np.repeat(least, np.diff(firsts, append=len(hashes)))
    return hashes[firsts], least, hashes[later], owners[later]


def _deal(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    gathered: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        hashes, least, again, owners = _first_owners(*map(np.concatenate, zip(*gathered, strict=True)))
        gathered.clear()
        yield from _table(_rows(_high_bits(hashes, parts), hashes, least) + _sent_back(again, owners, parts)).to_batches()

    for batch in batches:
        ids = batch["owner"].to_numpy()
        for block in arrays.blocks(batch["text"]):
            _, _, hashes, bounds = _hashes(block, length)
            gathered.append((hashes, np.repeat(ids[block.first : block.first + len(bounds) - 1], np.diff(bounds))))
            if sum(len(h) for h, _ in gathered) >= GATHERED:
                yield from flush()
    if gathered:
        yield from flush()


def _entries(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = [arrays.unpack_sorted(x) for x in group["hashes"].to_pylist()]
    return np.concatenate(hashes), np.concatenate([arrays.unpack(x, np.int64) for x in group["owners"].to_pylist()])


def _repeated(group: pa.Table, parts: int) -> pa.Table:
    if group["part"][0].as_py() < 0:
        return group
    _, _, again, owners = _first_owners(*_entries(group))
    return _table(_sent_back(again, owners, parts))


def _by_owner(group: pa.Table) -> pa.Table:
    hashes, owners = _entries(group)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    cuts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
    packs = [arrays.pack_sorted(h) for h in np.split(hashes, cuts[1:])]
    return pa.table([pa.array(owners[cuts]), pa.array(packs, pa.binary())], ["owner", "hashes"])


def _cut(batches: Iterator[pa.RecordBatch], text_col: str, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.struct_field(batch["row"], [text_col])
        for block in arrays.blocks(text):
            shortened, *counts = _cut_block(block, batch["hashes"], length)
            own = slice(block.first, block.first + len(shortened))
            shortened = pc.if_else(pc.is_null(text[own]), pa.scalar(None, pa.string()), shortened)
            yield pa.RecordBatch.from_arrays([batch["row"][own], shortened, *map(pa.array, counts)], ["row", "text", *_COUNTS])


def _cut_block(block: arrays.Block, repeated: pa.Array, length: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The shortened texts of a block, and for each: words before, words cut, intervals cut."""
    found, starts, hashes, bounds = _hashes(block, length)
    edges = np.zeros(len(found.starts) + 1, np.int64)
    for i in range(len(bounds) - 1):
        if (known := repeated[block.first + i].as_py()) is not None:
            own, known = hashes[bounds[i] : bounds[i + 1]], arrays.unpack_sorted(known)
            hit = starts[bounds[i] : bounds[i + 1]][known[np.searchsorted(known, own).clip(max=len(known) - 1)] == own]
            edges[hit] += 1
            edges[hit + length] -= 1
    covered = np.cumsum(edges)[:-1] > 0
    opened = covered & ~np.concatenate([[False], covered[:-1]])[: len(covered)]
    opened[found.rows[:-1][found.rows[:-1] < len(covered)]] |= covered[found.rows[:-1][found.rows[:-1] < len(covered)]]
    # A word goes together with the white space after it.
    nexts = np.append(found.starts[1:], len(block.data))
    last = found.rows[1:][np.diff(found.rows) > 0] - 1
    nexts[last] = block.bounds[1:][np.diff(found.rows) > 0]
    gone = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(gone, found.starts[covered], 1)
    np.subtract.at(gone, nexts[covered], 1)
    kept = np.cumsum(gone)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[block.bounds]
    each = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[found.rows])
    return arrays.texts(block.data[kept], ends), np.diff(found.rows), each(covered), each(opened)
