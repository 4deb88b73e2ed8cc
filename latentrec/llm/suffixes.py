"""Removing long byte strings that occur earlier in the corpus, by sorting suffixes.

Two strings are equal if suffixes of the corpus begin with them, and sorting
brings such suffixes together.  Sorting all of them would move each text a
hundred times over.  So every string has an anchor, the place in it whose next
bytes hash lowest.  Equal strings have equal anchors.  Strings next to each
other mostly share theirs, and travel as one piece of text.

Sampled splitters deal the pieces to ranges of the bytes at their anchors.  Each
range sorts its strings by eight bytes at a time, going on only where they tie.
Equal strings never lie in two ranges, because the bytes at the anchor are a part
of both, so no comparison is left for the borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from latentrec.llm import arrays
from latentrec.llm.rows import order_of, packed, power_of_two, unpacked

#: Bytes at an anchor that are hashed and that tell the range.
ANCHOR = 16
#: Text that a task gathers before it deals out the pieces, and that a range gets on average at most.
GATHERED = 4 << 20
#: Places that are hashed at a time, few enough for a core's cache.
HASHED = 1 << 15
#: Texts from which splitters are drawn, at most, and bytes of each.
SAMPLED, SAMPLED_BYTES = 2_000, 2_000

_DEALT = "part int, text binary, sizes binary, starts binary, owners binary, leads binary"
_COUNTS = ("n_bytes", "n_removed", "n_spans")


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the bytes that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document of a smaller id, or further ahead in the same
    one; the two may overlap.  Strings are judged on the input and never reach
    across documents.  The result has every row and column of ``docs``, and
    ``kept_bytes`` (the rest of the text in UTF-8, which may begin or end within
    a character), ``n_bytes`` (before), ``n_removed`` and ``n_spans``.

    Null counts as empty.  Ids are taken to be unique; rows without an id come
    last, and are not told apart.
    """
    texts = docs.select(order_of(F.col(id_col)).alias("owner"), F.col(text_col).alias("text"))
    shuffled = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size, n = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)), F.count("*")).first()
    parts = power_of_two(max(2, 2 * shuffled, size / GATHERED))
    splitters = _splitters(texts, length, parts, n)
    spans = (
        texts.mapInArrow(lambda batches: _deal(batches, length, splitters), _DEALT)
        .groupBy("part")
        .applyInArrow(lambda group: _repeated(group, length), "owner long, spans array<long>")
        .groupBy("owner")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    joined = packed(docs, owner=order_of(F.col(id_col))).join(spans, "owner", "left").select("row", "spans")
    schema = StructType([joined.schema["row"]]).add("kept", "binary")
    for name in _COUNTS:
        schema = schema.add(name, LongType())
    cut = joined.mapInArrow(lambda batches: _cut(batches, text_col), schema)
    return unpacked(cut, kept_bytes=F.col("kept"), **{name: F.col(name) for name in _COUNTS})


def _anchors(block: arrays.Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share an anchor: the anchor, the first string's start and the last one's."""
    n = len(block.data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    anchors = np.empty(n, np.int64)
    for first in range(0, n, HASHED):
        last = min(first + HASHED, n)
        np.add(_lowest(block.data[first : last + length - 1], length), first, out=anchors[first:last])
    # Strings that reach across texts don't count.
    sizes = np.diff(block.bounds)
    valid = np.repeat(block.bounds[1:] - length, sizes)[:n] >= np.arange(n)
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    new = np.concatenate([[True], (np.diff(anchors[starts]) != 0) | (np.diff(starts) != 1)])
    firsts = starts[new]
    lasts = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    return anchors[firsts], firsts, lasts


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number; a view, which copies nothing."""
    return np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))


def _lowest(data: np.ndarray, length: int) -> np.ndarray:
    """The place in each string whose next bytes hash lowest, the first of equal ones."""
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = arrays.range_hashes(arrays.BYTE_CODES[data], at, at + ANCHOR)
    # The place goes into the low half, so that the least value tells where it is, and ties go to the first.
    half = np.uint64(32)
    least = (hashes >> half << half) | at.astype(np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    return (least & np.uint64(2**32 - 1)).astype(np.int64)


def _leads(data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The bytes at each anchor, as strings in byte order."""
    return np.ascontiguousarray(data[anchors[:, None] + np.arange(ANCHOR)]).view(f"S{ANCHOR}").ravel()


def _splitters(texts: DataFrame, length: int, parts: int, n: int) -> np.ndarray:
    """Borders between the ranges, drawn from a bounded sample; they decide only how even the ranges are."""
    place = F.xxhash64("owner", "text")
    # A few times as many as needed are drawn before they are put in order, so that tasks send little.
    drawn = F.pmod(place, F.lit(1 << 30)) < (1 << 30) * min(1.0, 5 * SAMPLED / max(1, n))
    sample = texts.where((F.octet_length("text") >= length) & drawn).select(place.alias("place"), F.substring("text", 1, SAMPLED_BYTES).alias("text"))
    rows = sample.orderBy("place").limit(SAMPLED).select("text").collect()
    leads = [np.zeros(0, f"S{ANCHOR}")]
    for block in arrays.blocks(pa.array([r.text for r in rows], pa.string())):
        leads.append(_leads(block.data, _anchors(block, length)[0]))
    found = np.sort(np.concatenate(leads))
    return np.unique(found[np.arange(1, parts) * len(found) // parts]) if len(found) else found


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` many, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _deal(batches: Iterator[pa.RecordBatch], length: int, splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed pieces by range.  Those that repeat an earlier one of the same task go without text, as spans, below zero."""
    for batch in batches:
        ids = batch["owner"].to_numpy()
        for block in arrays.blocks(batch["text"], GATHERED):
            anchors, firsts, lasts = _anchors(block, length)
            if not len(anchors):
                continue
            sizes = lasts - firsts + length
            row = np.searchsorted(block.bounds, firsts, "right") - 1
            owners, starts = ids[block.first + row], firsts - block.bounds[row]
            part = np.searchsorted(splitters, _leads(block.data, anchors), "right")
            again = _repeats(block.data, firsts, sizes, np.lexsort((starts, owners)))
            part[again] = -1 - part[again]
            order = np.argsort(part, kind="stable")
            part, firsts, columns = part[order], firsts[order], [c[order].astype(np.int64) for c in (sizes, starts, owners, anchors - firsts)]
            cuts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
            rows = []
            for a, b in zip(cuts, np.append(cuts[1:], len(part)), strict=True):
                text = block.data[_flat(firsts[a:b], columns[0][a:b])] if part[a] >= 0 else b""
                rows.append((int(part[a]), zstandard.ZstdCompressor(level=3).compress(text), *(arrays.pack(c[a:b]) for c in columns)))
            names = ["part", "text", "sizes", "starts", "owners", "leads"]
            types = [pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _repeats(data: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The pieces that are equal to one before them in the given order."""
    hashes = arrays.range_hashes(arrays.BYTE_CODES[data], firsts, firsts + sizes)[order]
    _, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
    later = np.flatnonzero(earliest[which] != np.arange(len(order)))
    again, before = order[later], order[earliest[which[later]]]
    alike = sizes[again] == sizes[before]
    again, before = again[alike], before[alike]
    if not len(again):
        return again
    # Equal hashes are taken for equal pieces only if their bytes are.
    same = data[_flat(firsts[again], sizes[again])] == data[_flat(firsts[before], sizes[again])]
    return again[np.logical_and.reduceat(same, np.cumsum(sizes[again]) - sizes[again])]


def _repeated(group: pa.Table, length: int) -> pa.Table:
    """For each text, the spans of a range's strings that also start earlier."""
    sizes, starts, owners, leads = (
        np.concatenate([arrays.unpack(x, np.int64) for x in group[c].to_pylist()]) for c in ("sizes", "starts", "owners", "leads")
    )
    if group["part"][0].as_py() < 0:
        return _spans(owners, starts, starts + sizes)
    text = np.concatenate([np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.uint8) for x in group["text"].to_pylist()])
    eight = _eights(text)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    # Equal strings have equal bytes at their anchors, so a piece whose anchor is the only one of its kind repeats nothing.
    lead = offsets[:-1] + leads
    _, which, kinds = np.unique(arrays.mix(eight[lead]) + eight[lead + 8], return_inverse=True, return_counts=True)
    # Of equal pieces only the earliest has strings that can be first; the others repeat it whole.
    order = np.lexsort((starts, owners))
    order = order[kinds[which[order]] > 1]
    seen: set[bytes] = set()
    pieces = (text[offsets[i] : offsets[i + 1]].tobytes() for i in order)
    first = np.fromiter((not (p in seen or seen.add(p)) for p in pieces), bool, len(order))
    del seen
    own, again = order[first], order[~first]
    counts = sizes[own] - length + 1
    at = _flat(offsets[own], counts)
    repeated = _tied_with_earlier(eight, at, length)
    piece = np.repeat(own, counts)[repeated]
    begins = np.concatenate([starts[again], starts[piece] + at[repeated] - offsets[piece]])
    ends = np.concatenate([starts[again] + sizes[again], begins[len(again) :] + length])
    return _spans(np.concatenate([owners[again], owners[piece]]), begins, ends)


def _tied_with_earlier(eight: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at the given places, listed from the earliest on, are equal to one before.

    ``eight`` holds the eight bytes from each place on.  Sorts by these, then by
    the next eight within each group of ties, and so on.
    """
    left, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for step in [*range(0, length - 8, 8), length - 8]:
        if not len(left):
            break
        key = eight[at[left] + step]
        order = np.lexsort((key, group)) if step else np.argsort(key)
        left, key, group = left[order], key[order], group[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(new)
        tied = ~new | ~np.append(new[1:], True)
        left, group = left[tied], group[tied]
    later = np.zeros(len(at), bool)
    if len(left):
        firsts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        later[left] = True
        later[np.minimum.reduceat(left, firsts)] = False
    return later


def _spans(owners: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Table:
    """The spans of each text as one list, a begin and an end in turn, with overlapping ones joined."""
    owner, row = np.unique(owners, return_inverse=True)
    row, begins, ends = _joined(row, begins, ends)
    bounds = 2 * np.searchsorted(row, np.arange(len(owner) + 1))
    spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.column_stack([begins, ends]).ravel()))
    return pa.table([pa.array(owner, pa.int64()), spans], ["owner", "spans"])


def _joined(rows: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order of their rows and begins, with those of a row that touch or overlap made one."""
    if not len(rows):
        return rows, begins, ends
    # Rows are laid out one after another, too far apart for their spans to touch.
    apart = ends.max() + 2
    begins, ends = begins + rows * apart, ends + rows * apart
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], begins[1:] > reach[:-1]])
    begins, ends = begins[new], reach[np.append(np.flatnonzero(new)[1:], len(new)) - 1]
    return begins // apart, begins % apart, ends % apart


def _cut(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(pc.struct_field(batch["row"], [text_col]).cast(pa.binary()), b"")
        sizes = pc.fill_null(pc.list_value_length(batch["spans"]), 0).to_numpy() // 2
        found = batch["spans"].flatten().to_numpy().reshape(-1, 2)
        row, begins, ends = _joined(np.repeat(np.arange(len(sizes)), sizes), found[:, 0], found[:, 1])
        bounds = np.searchsorted(row, np.arange(len(sizes) + 1))
        removed = np.concatenate([[0], np.cumsum(ends - begins)])[bounds]
        begins, ends, kept = begins.tolist(), ends.tolist(), []
        for text, (a, b) in zip(texts, pairwise(bounds.tolist()), strict=True):
            text = text.as_py()
            kept.append(b"".join(text[i:j] for i, j in zip([0, *ends[a:b]], [*begins[a:b], len(text)], strict=True)))
        counts = pc.binary_length(texts).cast(pa.int64()), pa.array(np.diff(removed)), pa.array(np.diff(bounds))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.binary()), *counts], ["row", "kept", *_COUNTS])
