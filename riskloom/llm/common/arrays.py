"""Integer array steps that recur inside tasks."""

from collections.abc import Iterator

import numpy as np


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` over all starts."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all columns keep their value."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    changes[[0, -1]] = True
    return np.flatnonzero(changes)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative keys in order, and the stable permutation that sorts them."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting values is several times faster than sorting indexes, so the index rides in the value.
    packed = keys.astype(np.uint64)
    order = np.arange(len(keys), dtype=np.uint64)
    packed <<= index_bits
    packed |= order
    packed.sort()
    np.bitwise_and(packed, 2**index_bits - 1, out=order)
    packed >>= index_bits
    return packed.view(np.int64), order.view(np.int64)


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """The permutation that sorts rows by the first column, ties by the second, and so on.

    This is a radix sort whose digits are as wide as ``sort_with_order`` takes at full speed.
    """
    digit_bits = 64 - len(columns[0]).bit_length()
    digits = [np.zeros(len(columns[0]), np.int64)]
    used = 0
    for column in reversed(columns):
        rest = column - column.min()
        bits = int(rest.max()).bit_length()
        while bits:
            if used == digit_bits:
                digits, used = [*digits, np.zeros_like(rest)], 0
            taken = min(bits, digit_bits - used)
            digits[-1] |= (rest & (1 << taken) - 1) << used
            rest >>= taken
            bits, used = bits - taken, used + taken
    _, order = sort_with_order(digits[0])
    for digit in digits[1:]:
        order = order[sort_with_order(digit[order])[1]]
    return order


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of non-negative keys in order, and each key's place among them."""
    ordered, order = sort_with_order(keys)
    runs = run_offsets(ordered)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = offsets_to_run_ids(runs)
    return ordered[runs[:-1]], ranks


def sorted_union(*columns: np.ndarray) -> np.ndarray:
    """The distinct values of all columns, in order."""
    values = np.sort(np.concatenate(columns))
    return values[run_offsets(values)[:-1]]


def doubling_steps(covered: int, wanted: int) -> Iterator[tuple[int, int]]:
    """Each length on the way to ``wanted`` and the step to the next, which at most doubles it."""
    while covered < wanted:
        step = min(covered, wanted - covered)
        yield covered, step
        covered += step


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``limit``, or that hold one larger element."""
    offsets, begin = offsets_of(sizes), 0
    while begin < len(sizes):
        end = max(
            begin + 1,
            int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1,
        )
        yield slice(begin, end)
        begin = end


def sliding_8byte_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """A view of the eight bytes that begin at every position where there are that many."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=(1,))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the non-negative integers, by SplitMix64's finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return ((values ^ values >> 31) >> 1).view(np.int64)
