"""Double-array tries of integer sequences, walked by many positions at once."""

from __future__ import annotations

import numpy as np

from latentrec.llm.stored import mapped, store

_ROOT, _NOWHERE = 0, 1
#: Places that are tried at a time for the children of a node.
_TRIED = 256


class DoubleArrayTrie:
    """Finds which of the given sequences start at each place of a stream.

    The child of state s by symbol c is state base[s] + c, if check there names
    s.  So one step of all places of a stream is two lookups in arrays.  Symbols
    are integers from 1; the symbol 0 leads nowhere.
    """

    def __init__(self, sequences: np.ndarray) -> None:
        """``sequences`` has a row for each distinct sequence, filled up with zeros."""
        self.size = len(sequences)
        self.base, self.check = np.zeros(2, np.int32), np.full(2, -1, np.int32)
        self.found = np.full(2, -1, np.int32)
        self._symbols = int(sequences.max(initial=0)) + 1
        states = np.zeros(len(sequences), np.int64)
        for depth, symbols in enumerate(sequences.T):
            longer = np.flatnonzero(symbols)
            if not len(longer):
                break
            states[longer] = self._children(states[longer], symbols[longer].astype(np.int64))
            ends = longer[sequences[longer, depth + 1] == 0] if depth + 1 < sequences.shape[1] else longer
            self.found[states[ends]] = ends

    def _children(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Add a child for each distinct pair of a state and a symbol, and return each pair's new state."""
        pairs, which = np.unique(parents << 32 | symbols, return_inverse=True)
        parent, symbol = pairs >> 32, pairs & 0xFFFFFFFF
        cuts = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(cuts, append=len(parent))
        # Those with many children first, while there is room; single ones fit everywhere.
        free, start, least = self._free(), 0, 1 << 62
        for i in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            if sizes[i] < least:
                free, start, least = self._free(), 0, sizes[i] // 2
            own = symbol[cuts[i] : cuts[i] + sizes[i]]
            base, start = self._room(own, free, start)
            self._place(parent[cuts[i]], own, base)
        single = cuts[sizes == 1]
        free = self._free()
        if len(free) < len(single):
            free = np.concatenate([free, np.arange(len(single)) + max(len(self.check), self._symbols)])
        self._place(parent[single], symbol[single], free[: len(single)] - symbol[single])
        return (self.base[parent] + symbol)[which]

    def _free(self) -> np.ndarray:
        """The free states that any symbol may lead to."""
        return np.flatnonzero(self.check[self._symbols + 1 :] < 0) + self._symbols + 1

    def _room(self, symbols: np.ndarray, free: np.ndarray, start: int) -> tuple[int, int]:
        """A base with room for all symbols, from a place among the free states on, and where the search ended."""
        for i in range(start, len(free), _TRIED):
            bases = free[i : i + _TRIED] - symbols[0]
            places = bases[:, None] + symbols
            taken = (places < len(self.check)) & (self.check[places.clip(max=len(self.check) - 1)] >= 0)
            fits = ~taken.any(axis=1)
            if fits.any():
                return int(bases[fits.argmax()]), i
        return max(len(self.check), self._symbols + 1), len(free)

    def _place(self, parents: np.ndarray | int, symbols: np.ndarray, bases: np.ndarray | int) -> None:
        places = bases + symbols
        # Every state can be left by every symbol without a look at the arrays' ends.
        more = int(places.max(initial=0)) + self._symbols + 1 - len(self.check)
        if more > 0:
            more = max(more, len(self.check) // 2)
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.check, self.found = (np.concatenate([x, np.full(more, -1, np.int32)]) for x in (self.check, self.found))
        self.base[parents] = bases
        self.check[places] = parents

    def save(self, folder: str) -> list[str]:
        """Store the trie in new files of ``folder`` and return their paths."""
        return [store(folder, x) for x in (np.array([self.size, self._symbols]), self.base, self.check, self.found)]

    @classmethod
    def load(cls, paths: list[str]) -> DoubleArrayTrie:
        """A stored trie, mapped into memory."""
        trie = cls.__new__(cls)
        sizes, trie.base, trie.check, trie.found = (np.asarray(mapped(path)) for path in paths)
        trie.size, trie._symbols = map(int, sizes)
        return trie

    def walk(self, stream: np.ndarray, steps: int, starts: np.ndarray | None = None) -> np.ndarray:
        """For each number of steps and each place: the sequence of that length that starts there, or -1.

        With ``starts``, only these places, which have to be so many steps from the end.
        """
        if starts is None:
            starts, stream = np.arange(len(stream)), np.concatenate([stream, np.zeros(steps, stream.dtype)])
        states, found = np.full(len(starts), _ROOT), np.empty((steps, len(starts)), np.int32)
        for step in range(steps):
            symbols = stream[starts + step]
            following = self.base[states] + np.where(symbols < self._symbols, symbols, 0)
            states = np.where(self.check[following] == states, following, _NOWHERE)
            found[step] = self.found[states]
        return found
