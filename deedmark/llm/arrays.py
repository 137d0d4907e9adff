"""NumPy helpers for batches of texts: byte views, word hashes and shingle hashes."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values or rows that differ from the previous one. The first entry is always true."""
    changed = np.ones(len(values), bool)
    differs = values[1:] != values[:-1]
    changed[1:] = differs if values.ndim == 1 else differs.any(axis=1)
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RaggedArray(NamedTuple):
    """Flattened values for a batch of texts, where text `i` maps to `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return each text's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        offsets = self.offsets.tolist()
        for start, stop in zip(offsets, offsets[1:]):
            values[start:stop].sort()
        starts = np.flatnonzero(change_mask(values) | change_mask(self.owners))
        return RaggedArray(
            values[starts], np.searchsorted(starts, self.offsets)
        ), np.diff(starts, append=len(values))

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one byte string per text."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one int32 list per text."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.astype(np.int32, copy=False)
        )


def unpack_strings(strings: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    """View an Arrow string or binary array as a ragged array of `dtype`. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Compute a 64-bit hash for every word in each text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    dict_encoded = tokens.values.cast(pa.large_binary()).dictionary_encode()
    unique_tokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return RaggedArray(
        hashes[dict_encoded.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def shingle_hashes(words: RaggedArray, length: int) -> RaggedArray:
    """Hash every shingle of `length` consecutive words. A shorter non-empty text forms a single shingle."""
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - length + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    word_counts = np.repeat(words.sizes, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(length):
        hashes = mix64(hashes) + words.values.take(starts + position, mode="clip") * (
            position < word_counts
        )
    return RaggedArray(mix64(hashes), sizes_to_offsets(counts))
