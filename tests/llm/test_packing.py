import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from deedmark.llm.packing import assemble_sequences, pack_documents
from deedmark.llm.packing_plan import (
    enumerate_packings,
    non_negative_least_squares,
    plan_slots,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text


def test_enumerates_all_packings_of_up_to_three_parts():
    assert sorted(enumerate_packings(6)) == [
        (2, 2, 2),
        (3, 2, 1),
        (3, 3),
        (4, 1, 1),
        (4, 2),
        (5, 1),
        (6,),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((20, 60)) ** 4
    target = rng.normal(1, 2, 20)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-7
        and np.abs(neg_gradient[solution > 0]).max() < 1e-7
    )


def test_nnls_finds_perfect_packing_that_longest_first_misses():
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 2 * 10**12, 10**12
    assert {(slot.length, slot.per_window) for slot in plan_slots(histogram, 10)} == {
        (4, 1),
        (3, 2),
    }


def test_large_histogram_packs_with_little_padding_and_few_splits():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1, 500_000).astype(np.int64) % 2048 + 1
    )
    slots = plan_slots(np.bincount(lengths, minlength=2049), 16)
    offsets = []
    for slot in sorted(slots):
        window_indices, slot_indices = np.divmod(np.arange(slot.count), slot.per_window)
        offsets.extend(
            slot.address + window_indices * 2048 + slot_indices * slot.length
        )
    starts = np.sort(offsets)
    ends = np.sort(offsets + np.sort(lengths))
    assert (starts[1:] >= ends[:-1]).all()
    assert lengths.sum() / ends[-1] > 0.995
    assert np.mean(starts // 2048 != (ends - 1) // 2048) < 0.01


@pytest.mark.parametrize("window", [64, 300])
def test_every_token_is_packed_once_and_sequences_have_no_gaps(
    fragmented, codec, library_tokenizer, window
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(120)) for _ in range(200)),
        *[" a" * (window // 2 + 3)] * 150,
    ]
    pieces = pack_documents(
        make_documents_df(fragmented, list(enumerate(texts))),
        codec,
        window,
        max_padding=2,
    ).cache()
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(documents[piece.doc_id]),
            len(piece.ids),
        )
        documents[piece.doc_id] += piece.ids
    for piece in sorted(pieces.collect(), key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            len(sequences[piece.sequence_id]),
            len(documents[piece.doc_id]),
        )
        sequences[piece.sequence_id] += piece.ids
    assert documents == {
        n: [*library_tokenizer.encode(text or "").ids, 1]
        for n, text in enumerate(texts)
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == window
    )
    assert sum(map(len, sequences.values())) > 0.99 * window * len(sequences)
    for row in assemble_sequences(pieces, window, pad_id=-1).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else window - row.n_tokens
        assert row.input_ids == sequences[row.sequence_id] + [-1] * padding
    pieces.unpersist()


def test_packs_documents_with_duplicate_and_null_ids(spark, codec):
    pieces = pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]), codec, 8
    ).collect()
    assert Counter((piece.doc_id, *piece.ids) for piece in pieces) == {
        (1, 64, 1): 2,
        (None, 1): 1,
    }


def test_empty_table(spark, codec):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), codec)
        ).collect()
        == []
    )
