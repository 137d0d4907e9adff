"""Speculative BPE tokenisation of words, with verification.

A token sequence is the correct BPE encoding if and only if re-encoding each adjacent pair on its
own yields the same pair (Berglund and van der Merwe, 2023). Words are therefore tokenised in batches
by greedy longest match, all adjacent pairs are verified in one vectorised pass, and only words with
an invalid pair fall back to step-by-step merging.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from deedmark.errors import ConfigurationError
from deedmark.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

# Speculation costs one vectorised step per byte of the longest word, and is rarely correct at this length.
MAX_SPECULATIVE_BYTES = 128
ABSENT = -1


class _ArrayMap:
    """An integer-to-integer map with vectorised lookup. Missing keys map to `ABSENT`."""

    def __init__(self, entries: Mapping[int, int]) -> None:
        self._keys, self._values = np.array(
            [*sorted(entries.items()), (2**62, ABSENT)], np.int64
        ).T.copy()

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._values[indices], ABSENT)


def _group_tokens_by_word(
    token_by_start: np.ndarray, words: RaggedArray
) -> RaggedArray:
    """Group tokens by word, given the token starting at each byte offset (`ABSENT` if there is none)."""
    is_start = token_by_start != ABSENT
    return RaggedArray(
        token_by_start[is_start].astype(np.int32),
        sizes_to_offsets(is_start)[words.offsets],
    )


class MergeTable:
    """The merge rules of a byte-level BPE vocabulary, ordered by rank."""

    def __init__(
        self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._merged = np.array([ids[left + right] for left, right in merges], np.int64)
        self._ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._rank_of_pair = _ArrayMap(self._ranks)
        # For each token, the rank of the merge that produces it and that merge's left and right inputs.
        self._made_at, self._left, self._right = np.full(
            (3, max(ids.values()) + 1), ABSENT
        )
        self._made_at[self._merged] = ranks = np.arange(len(merges))
        self._left[self._merged] = left_ids = np.array(
            [ids[left] for left, _ in merges], np.int64
        )
        self._right[self._merged] = right_ids = np.array(
            [ids[right] for _, right in merges], np.int64
        )
        max_input_ranks = np.maximum(self._made_at[left_ids], self._made_at[right_ids])
        if (
            len(np.unique(self._merged)) < len(merges)
            or (max_input_ranks >= ranks).any()
        ):
            raise ConfigurationError(
                "Each token must come from one merge, of tokens that earlier merges make."
            )

        reachable = set(self._byte_ids)
        valid_pairs = self._stay_apart(left_ids, right_ids, ranks)
        for token, left, right, valid in zip(
            self._merged.tolist(), left_ids.tolist(), right_ids.tolist(), valid_pairs
        ):
            if valid and left in reachable and right in reachable:
                reachable.add(token)
        self._build_trie(
            {
                token_bytes: token
                for token_bytes, token in ids.items()
                if token in reachable
            }
        )

    def _build_trie(self, ids: Mapping[bytes, int]) -> None:
        children, terminals = {}, {}
        for token_bytes, token in ids.items():
            node = 0
            for byte in token_bytes:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminals[node] = token
        self._child = _ArrayMap(children)
        self._token_at = np.full(len(children) + 1, ABSENT)
        self._token_at[list(terminals)] = list(terminals.values())

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below `rank_limit`.

        Undoes the merges that produced each pair, latest first, checking the two boundary tokens at each step.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            pair_rank = self._rank_of_pair[left << 32 | right]
            would_merge = (pair_rank != ABSENT) & (pair_rank < rank_limit)
            is_valid[pending[would_merge]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            is_active = ~would_merge & (np.maximum(left_rank, right_rank) != ABSENT)
            undo_left = left_rank > right_rank
            # Ties are applied leftmost first, so a cross-boundary merge precedes an equal-rank merge on its right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            left = np.where(undo_left, self._right[left], left)[is_active]
            right = np.where(undo_left, right, self._left[right])[is_active]
            pending = pending[is_active]
        return is_valid

    def guess(self, words: RaggedArray) -> RaggedArray:
        """Tokenise each word from left to right by greedy longest match."""
        token_by_start = np.full(len(words.values), ABSENT)
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        while (unfinished := starts < ends).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            match_ends = starts.copy()
            pending = np.arange(len(starts))
            cursors = starts
            nodes = np.zeros_like(starts)
            while len(pending):
                nodes = self._child[nodes << 8 | words.values[cursors]]
                cursors = cursors + 1
                is_token = (nodes != ABSENT) & (self._token_at[nodes] != ABSENT)
                token_by_start[starts[pending[is_token]]] = self._token_at[
                    nodes[is_token]
                ]
                match_ends[pending[is_token]] = cursors[is_token]
                is_active = (nodes != ABSENT) & (cursors < ends[pending])
                pending = pending[is_active]
                cursors = cursors[is_active]
                nodes = nodes[is_active]
            starts = match_ends
        return _group_tokens_by_word(token_by_start, words)

    def wrong_guesses(self, candidates: RaggedArray) -> np.ndarray:
        """Return the indices of words containing an adjacent token pair that BPE would not produce."""
        word_indices = candidates.owners
        tokens = candidates.values.astype(np.int64)
        left_pos = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_valid = self._stay_apart(
            tokens[left_pos],
            tokens[left_pos + 1],
            np.full(len(left_pos), len(self._merged)),
        )
        return np.unique(word_indices[left_pos[~is_valid]])

    def merge_together(self, words: RaggedArray) -> RaggedArray:
        """Run exact BPE on a batch of words. Each step applies every word's lowest-rank merge, leftmost first."""
        token_by_start = np.full(len(words.values), ABSENT)
        no_merge = len(self._merged)
        tokens = np.take(self._byte_ids, words.values)
        starts = np.arange(len(words.values))
        sizes = words.sizes
        ranks, unranked = np.empty_like(tokens), starts
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            pair_ranks = self._rank_of_pair[
                tokens[unranked] << 32 | tokens.take(unranked + 1, mode="clip")
            ]
            ranks[unranked] = np.where(pair_ranks == ABSENT, no_merge, pair_ranks)
            ranks[offsets[1:] - 1] = no_merge
            min_rank, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                2**32,
            )
            has_merge = min_rank < no_merge
            active = np.repeat(has_merge, sizes)
            pos = pos[has_merge]
            token_by_start[starts[~active]] = tokens[~active]
            tokens[pos], active[pos + 1] = self._merged[min_rank[has_merge]], False
            ranks[pos] = ranks[pos - 1] = ABSENT
            tokens = tokens[active]
            starts = starts[active]
            ranks = ranks[active]
            sizes = sizes[has_merge] - 1
            unranked = np.flatnonzero(ranks == ABSENT)
        return _group_tokens_by_word(token_by_start, words)

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE on a single word of any length, using a priority queue of candidate merges."""
        tokens = [*(self._byte_ids[byte] for byte in word), ABSENT]
        end = len(word)
        next_pos = list(range(1, end + 2))
        prev_pos = [end, *range(end)]
        get_rank = self._ranks.get
        pair_ranks = (get_rank(left << 32 | right) for left, right in pairwise(tokens))
        heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), ABSENT
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank(tokens[left] << 32 | tokens[right])) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != ABSENT]

    def split(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        short_words = [
            word if len(word) <= MAX_SPECULATIVE_BYTES else b"" for word in words
        ]
        batch = RaggedArray(
            np.frombuffer(b"".join(short_words), np.uint8),
            sizes_to_offsets([*map(len, short_words)]),
        )
        candidates = self.guess(batch)
        invalid = self.wrong_guesses(candidates)
        sizes = batch.sizes[invalid]
        corrected = self.merge_together(
            RaggedArray(
                batch.values[concat_ranges(batch.offsets[invalid], sizes)],
                sizes_to_offsets(sizes),
            )
        )
        packed = candidates.as_binary().to_numpy(zero_copy_only=False)
        packed[invalid] = corrected.as_binary().to_numpy(zero_copy_only=False)
        for index in np.flatnonzero(batch.sizes == 0):
            packed[index] = np.array(self.merge(words[index]), np.int32).tobytes()
        return packed.tolist()
