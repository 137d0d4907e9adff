import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmark.errors import ConfigurationError, MissingInputError
from deedmark.llm.arrays import unpack_strings
from deedmark.llm.bpe import BytePairCodec, decode, encode, round_trip
from deedmark.llm.merges import MergeTable
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "'S",
    "l",
    "e",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "\x85",
    "1",
    "²",
    "!",
    "é",
]
EDGE_CASE_FRAGMENTS += ["aaaa", "====", "the", "<|endoftext|>", "<|endof", "text|>"]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=6))
def test_token_ids_match_tokenizers_library(codec, library_tokenizer, texts):
    ids = codec.encode(pa.array(texts)).as_lists()
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_guess_is_rejected_iff_it_differs_from_bpe_merge(codec):
    rng = random.Random(3)
    words = [
        bytes(rng.choices(b" aaeeinrst0=", k=rng.randrange(1, 14)))
        for _ in range(5_000)
    ]
    guesses = codec.merges.guess(unpack_strings(pa.array(words)))
    merged = [codec.merges.merge(word) for word in words]
    assert (
        codec.merges.merge_together(unpack_strings(pa.array(words)))
        .as_lists()
        .to_pylist()
        == merged
    )
    is_wrong = [
        guess != tokens for guess, tokens in zip(guesses.as_lists().to_pylist(), merged)
    ]
    assert 0 < sum(is_wrong) < len(words)
    assert (
        codec.merges.wrong_guesses(guesses).tolist()
        == np.flatnonzero(is_wrong).tolist()
    )


def test_split_never_emits_unreachable_token():
    vocab = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    (packed,) = MergeTable(vocab, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")]).split(
        [b"abc"]
    )
    assert np.frombuffer(packed, np.int32).tolist() == [ord("a"), 256]


def test_edge_case_rows_round_trip(spark, codec, library_tokenizer):
    documents = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    )
    rows = decode(encode(documents, codec), codec, text_col="decoded").collect()
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) + 2
        and round_trip(documents, codec).collect() == rows
    )
    for row in rows:
        assert (
            row.ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert decode(encode(make_documents_df(spark, []), codec), codec).collect() == []


def test_decoding_arbitrary_ids_matches_tokenizers_library(
    spark, codec, library_tokenizer
):
    rng = random.Random(4)
    id_lists = [
        rng.choices([*range(94, 256), 50_256, 60_000], k=8) for _ in range(300)
    ] + [None, [], [None, -1, 64]]
    for row in decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>"), codec
    ).collect():
        valid_ids = [
            token for token in row.ids or [] if token is not None and token >= 0
        ]
        assert row.text == library_tokenizer.decode(
            valid_ids, skip_special_tokens=False
        )


def test_unsupported_or_missing_vocabulary_raises(library_tokenizer, tmp_path):
    with pytest.raises(ConfigurationError):
        BytePairCodec(
            json.loads(library_tokenizer.to_str()) | {"normalizer": {"type": "NFC"}}
        )
    with pytest.raises(MissingInputError):
        BytePairCodec.load(str(tmp_path / "absent.json"))
