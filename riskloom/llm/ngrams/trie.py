"""Storage and lookup for one shard of the n-gram trie (Pibiri and Venturini, SIGIR 2017).

Each level has four arrays. The pointers give each parent's range of children. Word ids are sorted
within a range and offset by a cumulative base, so pointers and ids are both monotone and
Elias-Fano encoded. A child is found by a successor search for its word id plus its context's base.
Probabilities and backoff weights are quantised to one byte each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskloom.llm.common.arrays import dense_ranks, offsets_of, run_offsets
from riskloom.llm.ngrams import elias_fano
from riskloom.llm.ngrams.elias_fano import EliasFano

# Codes 0 to 254 represent values from 1 down to 10**-_DECADES, with the finest resolution near 1.
_DECADES = 14
_ONE, _ZERO = 0, 255
_VALUES = np.append(10.0 ** (-_DECADES * (np.arange(_ZERO) / (_ZERO - 1)) ** 2), 0.0)
_ARRAYS_PER_LEVEL = 4


@dataclass(frozen=True)
class PrefixTree:
    """An uncompressed, sorted n-gram trie that stores each node's parent and word id per level.

    ``leaves`` maps each input n-gram to its leaf node.
    """

    parents: Sequence[np.ndarray]
    words: Sequence[np.ndarray]
    leaves: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[np.ndarray]) -> "PrefixTree":
        """Build a tree from n-grams given as one column of word ids per position."""
        parents, words, nodes = [], [], 0
        for column in columns:
            bits = int(column.max()).bit_length()
            keys, nodes = dense_ranks(nodes << bits | column)
            parents.append(keys >> bits)
            words.append(keys & (1 << bits) - 1)
        return cls(parents, words, nodes)

    def paths(self) -> list[np.ndarray]:
        """Return the sorted, distinct n-grams as one column per position."""
        columns, nodes = [], slice(None)
        for parents, words in zip(reversed(self.parents), reversed(self.words)):
            columns.append(words[nodes])
            nodes = parents[nodes]
        return columns[::-1]


def quantise(values: np.ndarray) -> np.ndarray:
    """Map each value in (0, 1] to the nearest one-byte code."""
    scaled_logs = np.clip(-np.log10(values) / _DECADES, 0, 1)
    return np.rint(np.sqrt(scaled_logs) * (_ZERO - 1)).astype(np.uint8)


def dequantise(codes: np.ndarray) -> np.ndarray:
    """Convert one-byte codes back to floating-point values."""
    return _VALUES[codes]


def serialise(
    tree: PrefixTree,
    probabilities: Sequence[np.ndarray],
    backoffs: Sequence[np.ndarray],
) -> bytes:
    """Serialise a tree with a probability per node and a backoff weight per internal node."""
    sections = []
    for level, (parents, words) in enumerate(zip(tree.parents, tree.words)):
        pointers = run_offsets(parents)
        bases = offsets_of(words[pointers[1:] - 1] + 1)
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(bases[parents] + words),
            quantise(probabilities[level]).tobytes(),
            quantise(backoffs[level]).tobytes() if level < len(backoffs) else b"",
        ]
    return np.array([len(sections), *map(len, sections)], "<i8").tobytes() + b"".join(
        sections
    )


class Trie:
    """A view of a serialised shard, usually a memory-mapped file."""

    def __init__(self, buffer: memoryview) -> None:
        n_sections = int(np.frombuffer(buffer, "<i8", 1)[0])
        bounds = 8 * (1 + n_sections) + offsets_of(
            np.frombuffer(buffer, "<i8", n_sections, 8)
        )
        sections = np.split(np.frombuffer(buffer, np.uint8), bounds)[1:-1]
        self._levels = [
            _TrieLevel(*sections[start : start + _ARRAYS_PER_LEVEL])
            for start in range(0, n_sections, _ARRAYS_PER_LEVEL)
        ]

    def look_up(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return a row per n-gram with each prefix's probability and backoff codes, shortest first.

        The full n-gram has no backoff. A missing prefix has probability 0 and backoff 1.
        """
        query, nodes = PrefixTree.of(columns), np.zeros(1, np.int64)
        codes = np.empty((1, 0), np.uint8)
        for level, parents, words in zip(
            self._levels, query.parents, query.words, strict=True
        ):
            nodes = level.children(nodes, parents, words)
            level_codes = [
                np.where(nodes < 0, default, stored[nodes])
                for stored, default in level.codes
            ]
            codes = np.column_stack([codes.take(parents, axis=0), *level_codes])
        return codes.take(query.leaves, axis=0)


class _TrieLevel:
    def __init__(
        self,
        pointers: np.ndarray,
        words: np.ndarray,
        probabilities: np.ndarray,
        backoffs: np.ndarray,
    ) -> None:
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self.codes = [
            (probabilities, _ZERO),
            *([(backoffs, _ONE)] if len(backoffs) else []),
        ]

    def children(
        self, contexts: np.ndarray, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each word under ``contexts[parents]``.

        Missing nodes are -1 in both ``contexts`` and the result.
        """
        starts = self._pointers[np.maximum(contexts, 0)]
        ends = self._pointers[contexts + 1]
        bases = np.where(starts > 0, self._words[np.maximum(starts - 1, 0)] + 1, 0)
        nodes, is_match = self._words.successor(bases[parents] + words)
        return np.where(is_match & (nodes < ends[parents]), nodes, -1)
