"""Weighted acyclic automata that count word sequences.

An automaton accepts sequences of up to a fixed number of words. Its states
are stored level by level: each has the word that leads to it and the number of
its following states, and the last level has the counts. A sequence that ends
early goes on with empty words. The count of any beginning is the sum over the
range of sequences that share it.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def sorted_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of each word in the sorted dictionary of distinct ones, with
    that dictionary. Number 0 is the empty word."""
    coded = pa.concat_arrays([pa.array([b""], pa.binary()), words]).dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return rank[coded.indices.to_numpy()[1:]], coded.dictionary.take(pa.array(order))


def _changes(paths: np.ndarray) -> np.ndarray:
    """For each path and level, whether it differs from the path before up to there."""
    new = np.ones(paths.shape, bool)
    new[1:] = np.logical_or.accumulate(paths[1:] != paths[:-1], axis=1)
    return new


@dataclass(frozen=True)
class Automaton:
    """Sorted distinct sequences as word numbers, with their counts."""

    words: pa.Array
    paths: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, words: pa.Array, paths: np.ndarray, counts: np.ndarray) -> Automaton:
        """Sort sequences and add up the counts of equal ones."""
        base, depth = np.int64(len(words)), paths.shape[1]
        # Two word numbers fit one sort key.
        keys = [paths[:, i] * base + paths[:, i + 1] if i + 1 < depth else paths[:, i]
                for i in range(0, depth, 2)]
        order = np.lexsort(keys[::-1])
        paths = paths[order]
        starts = np.flatnonzero(_changes(paths)[:, -1])
        return cls(words, paths[starts], np.add.reduceat(counts[order], starts))

    @classmethod
    def of_text(cls, words: pa.Array, groups: np.ndarray, text: np.ndarray) -> Automaton:
        """Count the sequences of a group and up to four words that start at each word.

        ``text`` holds word numbers with 0 where a sequence ends, and ``groups``
        the word number of each position's group. A sequence is two pairs of
        words, so its sort key is made of two pairs' ranks.
        """
        base = np.int64(len(words))
        after = np.append(text[1:], 0)
        ranks, pairs = pd.factorize(np.append(0, np.where(text > 0, text * base + after, 0)),
                                    sort=True)
        first, second = ranks[1:], np.where(after > 0, np.append(ranks[3:], [0, 0])[:len(text)], 0)
        names, group = np.unique(groups, return_inverse=True)
        keys = np.sort(((group * len(pairs) + first) * len(pairs) + second)[text > 0])
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        rest, second = np.divmod(keys[starts], len(pairs))
        group, first = np.divmod(rest, len(pairs))
        paths = np.empty((len(starts), 5), np.int32)
        paths[:, 0] = names[group]
        paths[:, 1], paths[:, 2] = np.divmod(pairs[first], base)
        paths[:, 3], paths[:, 4] = np.divmod(pairs[second], base)
        return cls(words, paths, np.diff(np.append(starts, len(keys))))

    def cut(self, borders: Sequence[tuple[bytes, ...]]) -> Iterator[tuple[int, Automaton]]:
        """The parts between sorted borders that aren't empty, with their numbers."""
        at = [0, *(self._place(b) for b in borders), len(self.paths)]
        rank = np.zeros(len(self.words), np.int32)
        for number, (start, end) in enumerate(zip(at[:-1], at[1:])):
            if start < end:
                paths = self.paths[start:end]
                used = np.union1d(paths, [0])
                rank[used] = np.arange(len(used))
                yield number, Automaton(self.words.take(pa.array(used)), rank[paths],
                                        self.counts[start:end])

    def path(self, row: int) -> tuple[bytes, ...]:
        return tuple(self.words[int(w)].as_py() for w in self.paths[row])

    def _place(self, border: tuple[bytes, ...]) -> int:
        low, high = 0, len(self.paths)
        while low < high:
            middle = (low + high) // 2
            if self.path(middle) < border:
                low = middle + 1
            else:
                high = middle
        return low

    def dump(self) -> bytes:
        """Only the levels' states: words shared with the sequence before take no room."""
        states = [np.flatnonzero(new) for new in _changes(self.paths).T]
        levels = []
        for level, (at, following) in enumerate(zip(states, [*states[1:], None])):
            below = (self.counts if following is None else
                     np.diff(np.searchsorted(following, np.append(at, len(self.paths)))))
            levels.append([_small(self.paths[at, level]), _small(below)])
        return zlib.compress(pickle.dumps((self.words.to_pylist(), levels), 5), 1)

    @classmethod
    def load(cls, data: bytes) -> Automaton:
        words, levels = pickle.loads(zlib.decompress(data))
        paths, below = [], None
        for labels, following in levels:
            paths = [np.repeat(p, below) for p in paths] if below is not None else paths
            paths.append(labels.astype(np.int32))
            below = following
        return cls(pa.array(words, pa.binary()), np.stack(paths, 1), below.astype(np.int64))

    @classmethod
    def union(cls, automata: Sequence[Automaton]) -> Automaton:
        """One automaton for all sequences, with their counts added up."""
        if len(automata) == 1:
            return automata[0]
        numbers, words = sorted_words(pa.concat_arrays([a.words for a in automata]))
        first = np.cumsum([0, *(len(a.words) for a in automata)])
        paths = np.concatenate([numbers[start:][a.paths] for a, start in zip(automata, first)])
        return cls.build(words, paths, np.concatenate([a.counts for a in automata]))

    def beginnings(self, wanted: Callable[[int, np.ndarray], np.ndarray]
                   ) -> Iterator[tuple[tuple[bytes, ...], int]]:
        """Beginnings of every length with the counts of all sequences that share them.

        ``wanted`` gets a length and the counts and says which to return. The
        first and the last beginning of each length come in any case, as they
        may go on in the ranges beside this one.
        """
        new = _changes(self.paths)
        for level in range(self.paths.shape[1]):
            states = np.flatnonzero(new[:, level])
            counts = np.add.reduceat(self.counts, states)
            chosen = wanted(level + 1, counts)
            chosen[[0, -1]] = True
            # Only the first word may be empty; later ones mean that a sequence ended.
            for i in np.flatnonzero(chosen & ((self.paths[states, level] > 0) | (level == 0))):
                yield self.path(states[i])[:level + 1], int(counts[i])


def _small(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max())))


def merged(automata: Iterable[Automaton], at_once: int = 1 << 19) -> Automaton:
    """The union of a stream of automata; as few are held as memory asks for."""
    held: list[Automaton] = []
    for automaton in automata:
        held.append(automaton)
        # Like sizes are merged together, so each sequence is sorted few times.
        if sum(len(a.paths) for a in held[1:]) > max(at_once, len(held[0].paths)):
            held = [Automaton.union(held)]
    return Automaton.union(held)
