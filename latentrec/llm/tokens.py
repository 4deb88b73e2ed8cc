"""BPE encoding with content-defined chunks that are encoded once, and decoding.

A rolling hash of the last words says where a text is cut, which puts equal
passages into equal chunks wherever they stand.  A task looks up the chunks it
has seen in earlier documents and encodes the others.  Tokens of joined chunks
can differ from those of the joined text.  So each distinct pair of words that
meets at a join is encoded both ways, and chunks at a join where the two disagree
become one, which is encoded again as a whole.  What remains are joins that agree.

Many tokenizers never let white space into a token, nor look across it.  Where the
description shows this, all joins agree, and a new chunk takes the tokens of its
words, of which only new ones are encoded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from latentrec.llm import arrays
from latentrec.llm.rows import packed, unpacked

#: Words in a chunk on average, a power of two, and the last words whose hash decides on a cut.
CHUNK_WORDS, WINDOW = 64, 2
#: Tokens that a task remembers of chunks, and of words; joins that it remembers; bytes of text that it handles at a time.
REMEMBERED, JOINS, BLOCK_BYTES = 4_000_000, 200_000, 1 << 20
#: New chunks or words encoded at a time, and texts decoded at a time.
ENCODED, DECODED = 1_024, 256

#: Normalizers that work on each word by itself, besides one that makes white space a single blank.
_WITHIN_WORDS = ({"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})
#: What the tokens of CLIP and its kin are made of: no alternative takes white space or looks at what is around.
_WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The description of a public tokenizer, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def encode_texts(
    docs: DataFrame, tokenizer: str, text_col: str = "text", chunk_words: int = CHUNK_WORDS, decoded: bool = False
) -> DataFrame:
    """Add ``token_ids``, the tokens of each whole text as the tokenizer itself gives them.

    ``tokenizer`` is the content of a tokenizer's JSON file.  No special tokens
    are added, and nothing is truncated or padded.  A null text counts as empty,
    which has no tokens.  With ``decoded``, ``decoded_text`` is added as by
    ``decode_tokens``, by the same Python worker.
    """
    rows, place = packed(docs), docs.columns.index(text_col)
    made = {"ids": F.array(F.lit(0))} | ({"decoded": F.lit("")} if decoded else {})
    names = ["row", *made]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ChunkEncoder(tokenizer, chunk_words)
        decoder = _Decoder(encoder.tokenizer) if decoded else None
        for batch in batches:
            first = 0
            for block in arrays.blocks(batch["row"].flatten()[place], BLOCK_BYTES):
                ids, bounds = encoder.encoded(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                columns = [lists, decoder.decoded(lists)] if decoder else [lists]
                yield pa.RecordBatch.from_arrays([batch["row"].slice(first, len(lists)), *columns], names)
                first += len(lists)

    schema = rows.select("row", *(c.alias(name) for name, c in made.items())).schema
    added = {"token_ids": F.col("ids")} | ({"decoded_text": F.col("decoded")} if decoded else {})
    return unpacked(rows.mapInArrow(encode, schema), **added)


def decode_tokens(table: DataFrame, tokenizer: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``, the text of each row's tokens, special ones included; null has no tokens."""
    rows = packed(table, ids=F.coalesce(F.col(ids_col), F.array().cast("array<int>")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(_loaded(tokenizer))
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED):
                part = batch.slice(first, DECODED)
                yield pa.RecordBatch.from_arrays([part["row"], decoder.decoded(part["ids"])], ["row", "text"])

    schema = rows.select("row", F.lit("").alias("text")).schema
    return unpacked(rows.mapInArrow(decode, schema), decoded_text=F.col("text"))


def _loaded(tokenizer: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    loaded = Tokenizer.from_str(tokenizer)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _splits_at_space(tokenizer: str) -> bool:
    """Whether the description shows that a text's tokens are those of its words, one after another."""
    own = json.loads(tokenizer)
    normalizer, splitter = own.get("normalizer"), own.get("pre_tokenizer") or {}
    steps = normalizer["normalizers"] if normalizer and normalizer["type"] == "Sequence" else [normalizer] if normalizer else []
    first, *others = splitter.get("pretokenizers") or [splitter]
    parts = {"type": "Split", "pattern": {"Regex": _WORD_PARTS}, "behavior": "Removed", "invert": True}
    return (
        all(step in _WITHIN_WORDS for step in steps)
        and first in (parts, {"type": "WhitespaceSplit"})
        and all(o["type"] == "ByteLevel" and not o["add_prefix_space"] and not o["use_regex"] for o in others)
        and not any(any(map(str.isspace, t["content"])) for t in own.get("added_tokens") or [])
    )


class _Decoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values(), default=-1)
        # Without a decoder of its own, a tokenizer puts blanks between tokens.
        self.joined = tokenizer.decoder is None
        self.names = pa.array([tokenizer.id_to_token(i) for i in range(size)] if self.joined else [], pa.string())

    def decoded(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten()
        if self.joined and (not len(flat) or 0 <= pc.min(flat).as_py() <= pc.max(flat).as_py() < len(self.names)):
            names = self.names.take(flat)
            if not names.null_count:
                bounds = pc.subtract(ids.offsets, ids.offsets[0])
                return pc.binary_join(pa.ListArray.from_arrays(bounds, names), " ")
        lists = [x.tolist() for x in ids.to_numpy(zero_copy_only=False)]
        return pa.array(self.tokenizer.decode_batch(lists, skip_special_tokens=False), pa.string())


class _Memory:
    """Tokens of pieces of text by the pieces' hashes."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes, and the place of each among the tokens.
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def tokens(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and the bounds of each piece's.

        ``encode`` gives the same for new pieces, of which it gets the numbers.
        """
        if len(self.known) + len(self.ids) > REMEMBERED:
            self._forget()
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[at.clip(max=len(self.known) - 1)] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            ids, ends = encode(first[new])
            self.places = np.insert(self.places, at[new], len(self.known) + np.arange(len(new)))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])
        piece = self.places[np.searchsorted(self.known, distinct)][which]
        sizes = self.ends[piece + 1] - self.ends[piece]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.ends[piece] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class _ChunkEncoder:
    def __init__(self, tokenizer: str, chunk_words: int) -> None:
        self.tokenizer = _loaded(tokenizer)
        self.by_word = _splits_at_space(tokenizer)
        self.mask = np.uint64(chunk_words - 1)
        self.joins: dict[int, bool] = {}
        self.chunks, self.words = _Memory(), _Memory()

    def encoded(self, block: arrays.Block) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts of a block in a row, and each text's bounds among them."""
        found = arrays.words(block)
        hashes = arrays.word_hashes(block, found)
        cuts = self._cuts(block, found, hashes)
        data = block.data.tobytes()

        def from_text(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return self._flat(data[cuts[i] : cuts[i + 1]] for i in chunks)

        def from_words(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first, last = np.searchsorted(found.starts, cuts[chunks]), np.searchsorted(found.starts, cuts[chunks + 1])
            bounds = np.concatenate([[0], np.cumsum(last - first)])
            own = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], last - first)
            ids, ends = self.words.tokens(
                hashes[own], lambda new: self._flat(data[found.starts[i] : found.ends[i]] for i in own[new])
            )
            return ids, ends[bounds]

        chunks = arrays.range_hashes(arrays.BYTE_CODES[block.data], cuts[:-1], cuts[1:])
        ids, ends = self.chunks.tokens(chunks, from_words if self.by_word else from_text)
        return ids, ends[np.searchsorted(cuts, block.bounds)]

    def _flat(self, pieces: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ends = [0]

        def lists() -> Iterator[list[int]]:
            for ids in self._tokens(pieces):
                ends.append(ends[-1] + len(ids))
                yield ids

        return np.fromiter(chain.from_iterable(lists()), np.int32), np.array(ends)

    def _tokens(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        for part in batched(pieces, ENCODED):
            for x in self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False):
                yield x.ids

    def _cuts(self, block: arrays.Block, found: arrays.Words, hashes: np.ndarray) -> np.ndarray:
        """Where chunks begin, and the end of the block.  A chunk begins with the white space ahead of its first word."""
        place = np.arange(len(hashes)) - np.repeat(found.rows[:-1], np.diff(found.rows))
        at = np.flatnonzero(place >= WINDOW)
        rolling = sum(arrays.mix(hashes[at - back] + np.uint64(back)) for back in range(1, WINDOW + 1))
        at = at[(arrays.mix(rolling) & self.mask) == 0] if len(at) else at
        if not self.by_word:
            at = at[self._agrees(block, found, at)]
        return np.unique(np.concatenate([found.ends[at - 1], block.bounds]))

    def _agrees(self, block: arrays.Block, found: arrays.Words, at: np.ndarray) -> np.ndarray:
        """Whether a cut ahead of the words ``at``, and of the white space before them, leaves the tokens as they are.

        The word on either side decides, since tokens don't reach across a whole word.
        """
        first, cut, last = found.starts[at - 1], found.ends[at - 1], found.ends[at]
        pairs, one, which = np.unique(arrays.range_hashes(arrays.BYTE_CODES[block.data], first, last), return_index=True, return_inverse=True)
        if len(self.joins) + len(pairs) > JOINS:
            self.joins.clear()
        new = [(pair, i) for pair, i in zip(pairs.tolist(), one.tolist(), strict=True) if pair not in self.joins]
        data = block.data.tobytes()
        sides = [data[a:b] for _, i in new for a, b in ((first[i], cut[i]), (cut[i], last[i]), (first[i], last[i]))]
        tokens = list(self._tokens(sides))
        for n, (pair, _) in enumerate(new):
            left, right, both = tokens[3 * n : 3 * n + 3]
            self.joins[pair] = left + right == both
        return np.array([self.joins[pair] for pair in pairs.tolist()], bool)[which]
