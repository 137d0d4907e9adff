"""Recompression of word sequences (Jeż, 2016), used to select a representative symbol per sliding window.

Each level replaces runs of the same symbol, and then adjacent (left, right) pairs, with new symbols.
A symbol's `name` is a hash of the symbols it replaces, and a hash of its name and the level assigns
it to the left or right set. Names are therefore consistent across tasks without a shared dictionary,
and identical passages produce identical symbols except near their boundaries.

Each symbol tracks its context, the range of words that determined it. A symbol whose context lies
inside a window is produced at every occurrence of that window. Selecting among these symbols by a
fixed priority gives identical windows the same symbol, so there are no false negatives.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from deedmark.llm.arrays import change_mask, mix64

# Pair compression shrinks the sequence to 3/4 of its length on average.
GROWTH_PER_LEVEL = 4 / 3
MAX_WINDOW = 1_000


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering words `[start, stop)` with context `[seen_start, seen_stop)`."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    seen_start: np.ndarray
    seen_stop: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return Symbols(*(field[indices] for field in self))


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([np.array([fill_value], values.dtype), values[:-1]])


def _shift_left(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([values[1:], np.array([fill_value], values.dtype)])


def _merge_symbols(
    symbols: Symbols, is_group_start: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge each group under its first symbol's name; also return each group's first and last index."""
    first = np.flatnonzero(is_group_start)
    last = _shift_left(first, len(is_group_start)) - 1
    name, start, stop, seen_start, seen_stop = symbols
    return (
        Symbols(
            name[first], start[first], stop[last], seen_start[first], seen_stop[last]
        ),
        first,
        last,
    )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Replace each run with one symbol; return the sequence and the indices of the new symbols."""
    (name, start, stop, seen_start, seen_stop), first, last = _merge_symbols(
        symbols, change_mask(symbols.name)
    )
    # One adjacent word usually determines a run boundary. Otherwise, include the neighbour's full context.
    differs_before = words.take(start - 1, mode="clip") != words[stop - 1]
    differs_after = words.take(stop, mode="clip") != words[start]
    seen_start = np.minimum(
        seen_start,
        np.where(
            differs_before, start - 1, _shift_right(symbols.seen_start, -1)[first]
        ),
    )
    seen_stop = np.maximum(
        seen_stop,
        np.where(
            differs_after,
            stop + 1,
            _shift_left(symbols.seen_stop, len(words) + 1)[last],
        ),
    )
    new_indices = np.flatnonzero(last > first)
    name[new_indices] = mix64(
        mix64(name[new_indices]) ^ (last - first)[new_indices].astype(np.uint64)
    )
    return Symbols(name, start, stop, seen_start, seen_stop), new_indices


def _compress_pairs(
    symbols: Symbols, level: int, n_words: int
) -> tuple[Symbols, np.ndarray]:
    """Replace each (left, right) pair with one symbol; return the sequence and the indices of the new symbols."""
    is_left = mix64(symbols.name + np.uint64(level)).view(np.int64) < 0
    (name, start, stop, seen_start, seen_stop), first, last = _merge_symbols(
        symbols, is_left | ~_shift_right(is_left, False)
    )
    # An unpaired symbol depends on the neighbour it could have paired with, so include that context too.
    prev_seen_start = _shift_right(symbols.seen_start, -1)[first]
    next_seen_stop = _shift_left(symbols.seen_stop, n_words + 1)[last]
    seen_start = np.where(
        is_left[first], seen_start, np.minimum(seen_start, prev_seen_start)
    )
    seen_stop = np.where(
        is_left[last], np.maximum(seen_stop, next_seen_stop), seen_stop
    )
    new_indices = np.flatnonzero(last > first)
    name[new_indices] = mix64(
        mix64(name[new_indices]) + symbols.name[last[new_indices]]
    )
    return Symbols(name, start, stop, seen_start, seen_stop), new_indices


def _all_symbols(words: np.ndarray, levels: int) -> Iterator[Symbols]:
    """Yield the words as terminal symbols, then the symbols created by each compression step."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for level in range(levels):
        symbols, new_indices = _compress_runs(symbols, words)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, level, len(words))
        yield symbols.take(new_indices)


def _max_over_intervals(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the intervals `[start, start + length)` covering it."""
    log_lengths = np.frexp(lengths)[1] - 1
    maxima = np.zeros(n_positions, np.int64)
    # Reverse sparse table: cover each interval with two power-of-two ranges, then halve them down to length 1.
    for power in range(log_lengths.max(), -1, -1):
        maxima[2**power :] = np.maximum(maxima[2**power :], maxima[: -(2**power)])
        selected = np.flatnonzero(log_lengths == power)
        np.maximum.at(maxima, starts[selected], values[selected])
        np.maximum.at(
            maxima, starts[selected] + lengths[selected] - 2**power, values[selected]
        )
    return maxima


def window_symbols(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and start position of the representative symbol for each window of word hashes.

    The selection depends only on the window's words, so multiple texts can be concatenated. Longer
    symbols take priority, up to a quarter of the window, because they rarely match by chance. Among
    those, shorter contexts take priority, because more neighbouring windows can share the symbol.
    """
    n_windows = len(words) - window + 1
    if n_windows < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    target_length = max(window // 4, 1)
    steps = _all_symbols(
        words, levels=math.ceil(math.log(target_length, GROWTH_PER_LEVEL)) + 1
    )
    symbols = Symbols(*map(np.concatenate, zip(*steps)))
    first_window = np.maximum(symbols.seen_stop - window, 0)
    window_count = np.minimum(symbols.seen_start, n_windows - 1) - first_window + 1
    eligible = np.flatnonzero(window_count > 0)
    length = np.minimum(symbols.stop - symbols.start, target_length)[eligible].astype(
        np.int64
    )
    context_length = (symbols.seen_stop - symbols.seen_start)[eligible]
    # Break ties by symbol index: the latest compression step first, then the rightmost position.
    priorities = (length * (window + 1) - context_length) * len(symbols.name) + eligible
    selected = _max_over_intervals(
        first_window[eligible], window_count[eligible], priorities, n_windows
    ) % len(symbols.name)
    return symbols.name[selected], symbols.start[selected]
