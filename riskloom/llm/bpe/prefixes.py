"""Byte-pair encoding as dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
re-encoding the pair alone yields the same two tokens. Each prefix of a text therefore has exactly
one valid last token: the one that ends there and is compatible with the last token of the
preceding prefix. Appending bytes never changes existing table entries, and backtracking through
the table recovers the encoding.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

_START = -1
_MAX_CACHED_PAIRS = 500_000


@dataclass(slots=True)
class _Suffix:
    """Automaton state: the longest suffix that is a token prefix, and the tokens ending there."""

    spelling: bytes
    tokens: list[tuple[int, int, dict[int, bool]]]
    after: dict[int, "_Suffix"] = field(default_factory=dict)


class MergeRanks:
    """A BPE vocabulary whose token IDs are also merge ranks. Lookup tables are filled lazily."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self.spellings = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(len(token) + 1)
        }
        self._suffixes: dict[bytes, _Suffix] = {}
        self._halves: dict[int, tuple[int, ...]] = {}
        self._in_rank_order: dict[int, bool] = {}
        self._predecessors: dict[int, dict[int, bool]] = {}
        self._remembered_pairs = 0

    def suffix_of(self, text: bytes) -> _Suffix:
        """Return the state after ``text``, with each token's ID, length and compatibility cache."""
        while text not in self._beginnings:
            text = text[1:]
        if text not in self._suffixes:
            suffix_ids = (self.ranks.get(text[start:]) for start in range(len(text)))
            tokens = [
                (
                    token,
                    len(self.spellings[token]),
                    self._predecessors.setdefault(token, {}),
                )
                for token in suffix_ids
                if token is not None and len(self._halves_of(token)) <= 2
            ]
            self._suffixes[text] = _Suffix(text, tokens)
        return self._suffixes[text]

    def may_follow(self, left: int, right: int) -> bool:
        """Check whether two tokens are unchanged when encoded together, and cache the result."""
        if self._remembered_pairs == _MAX_CACHED_PAIRS:
            self._remembered_pairs = 0
            for pair_cache in self._predecessors.values():
                pair_cache.clear()
        self._remembered_pairs += 1
        compatible = left == _START or self._stay_apart(left, right)
        self._predecessors.setdefault(right, {})[left] = compatible
        return compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens.

        Undo the merges next to the boundary in reverse order, looking for a cross-boundary merge
        that would have been applied earlier.
        """
        if not (self._merges_in_rank_order(left) and self._merges_in_rank_order(right)):
            pair_bytes = self.spellings[left] + self.spellings[right]
            return self._merge(pair_bytes, fewest=1) == [left, right]
        rank_limit = math.inf
        while True:
            left_bytes = self.spellings[left]
            right_bytes = self.spellings[right]
            if self.ranks.get(left_bytes + right_bytes, math.inf) < rank_limit:
                return False
            if len(left_bytes) > 1 and (len(right_bytes) == 1 or left > right):
                rank_limit, left = left, self._halves[left][1]
            elif len(right_bytes) > 1:
                # Merges with equal rank are applied left to right.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True

    def _merges_in_rank_order(self, token: int) -> bool:
        """Check that ranks increase up the token's merge tree, as in trained vocabularies."""
        if token not in self._in_rank_order:
            children = [
                child
                for child in self._halves_of(token)
                if len(self.spellings[child]) > 1
            ]
            ordered = all(
                child < token and self._merges_in_rank_order(child)
                for child in children
            )
            self._in_rank_order[token] = ordered
        return self._in_rank_order[token]

    def _halves_of(self, token: int) -> tuple[int, ...]:
        """Return the parts of a token's final merge; more than two if the token is unreachable."""
        if token not in self._halves:
            self._halves[token] = tuple(self._merge(self.spellings[token], fewest=2))
        return self._halves[token]

    def _merge(self, data: bytes, fewest: int) -> list[int]:
        parts = [bytes([byte]) for byte in data]
        while len(parts) > fewest:
            pair_ranks = [
                self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (min_rank := min(pair_ranks)) == math.inf:
                break
            merge_index = pair_ranks.index(min_rank)
            parts[merge_index : merge_index + 2] = [self.spellings[min_rank]]
        return [self.ranks[part] for part in parts]


class PrefixTable:
    """Incremental BPE encoder that stores the last token for each prefix of a byte string."""

    def __init__(self, vocabulary: MergeRanks) -> None:
        self._vocabulary = vocabulary
        self._data = b""
        self._last = [_START]
        self._suffixes = [vocabulary.suffix_of(b"")]

    def append(self, data: bytes) -> None:
        """Append ``data``. The encoding cost is independent of the existing string's length."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        suffix = self._suffixes[-1]
        for byte in data:
            if byte not in suffix.after:
                suffix.after[byte] = vocabulary.suffix_of(
                    suffix.spelling + bytes([byte])
                )
            suffix = suffix.after[byte]
            for token, length, pair_cache in suffix.tokens:
                valid = pair_cache.get(last_tokens[-length])
                if (
                    valid
                    or valid is None
                    and vocabulary.may_follow(last_tokens[-length], token)
                ):
                    last_tokens.append(token)
                    break
            self._suffixes.append(suffix)
        self._data += data

    def change_to(self, data: bytes) -> None:
        """Replace the string with ``data``, reusing the entries for their longest common prefix."""
        prefix_length = min(len(data), len(self._data))
        old, new = (
            int.from_bytes(text[:prefix_length], "big") for text in (self._data, data)
        )
        prefix_length -= ((old ^ new).bit_length() + 7) // 8
        self._data = data[:prefix_length]
        del self._last[prefix_length + 1 :], self._suffixes[prefix_length + 1 :]
        self.append(data[prefix_length:])

    def tokens(self) -> list[int]:
        """Return the token IDs for the whole string."""
        tokens = []
        end = len(self._data)
        bytes_by_id = self._vocabulary.spellings
        while end:
            tokens.append(token := self._last[end])
            end -= len(bytes_by_id[token])
        return tokens[::-1]
