"""Byte-level BPE encoding and decoding.

Both are narrow transformations over Arrow batches with a broadcast vocabulary, so there is no shuffle.
Each batch is pre-tokenised into words, and `MergeTable` tokenises each distinct word that is not in the
worker's cache.
"""

import json
import os
import re
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError, MissingInputError
from deedmark.llm.arrays import RaggedArray, sizes_to_offsets, unpack_strings
from deedmark.llm.columns import with_struct_fields
from deedmark.llm.merges import MAX_SPECULATIVE_BYTES, MergeTable
from deedmark.llm.pretokens import word_starts
from deedmark.llm.workers import make_arrow_udf

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 * 2**20
MAX_CACHED_WORDS = 300_000


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to byte values.

    Vocabulary files store printable bytes as themselves and all others as code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


def _require_plain_byte_level(description: Mapping[str, Any]) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in description["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ConfigurationError(
            "Only byte-level BPE without normaliser, prefixes, suffixes or dropout is supported."
        )


class BytePairCodec:
    """A BPE codec that reads the Hugging Face `tokenizers` format and matches that library's output."""

    def __init__(self, description: Mapping[str, Any]) -> None:
        _require_plain_byte_level(description)
        model = description["model"]
        byte_map = _build_char_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        token_bytes = {
            tok: bytes(map(byte_map.get, tok))
            for tok in model["vocab"]
            if byte_map.keys() >= set(tok)
        }
        bytes_to_id = {
            raw_bytes: model["vocab"][token] for token, raw_bytes in token_bytes.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeTable(
            bytes_to_id,
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
        )
        self._added = {
            content.encode(): np.int32(token_id).tobytes()
            for content, token_id in added_tokens.items()
        }
        id_to_bytes = {
            token_id: raw_bytes for raw_bytes, token_id in bytes_to_id.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        self.n_ids = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.n_ids + 1)], pa.large_binary()
        )
        self._remembered = dict(self._added)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a local vocabulary file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        if path is None and FOLDER_VARIABLE not in os.environ:
            raise ConfigurationError(
                f"Name a vocabulary file, or set {FOLDER_VARIABLE} to the folder that holds it."
            )
        file = Path(path or Path(os.environ[FOLDER_VARIABLE], DEFAULT_VOCABULARY))
        if not file.is_file():
            raise MissingInputError(f"Cannot find the vocabulary: {file}")
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ConfigurationError(
                f"This vocabulary is too large to broadcast: {file}"
            )
        return cls(json.loads(file.read_bytes()))

    def _words(self, texts: RaggedArray) -> RaggedArray:
        """Pre-tokenise the text bytes into words, treating each added token as a single word."""
        content, spans = texts.values.tobytes(), []
        if any(added_token in content for added_token in self._added):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            )
            for start, stop in pairwise(texts.offsets.tolist()):
                spans += [
                    match.span() for match in pattern.finditer(content, start, stop)
                ]
        span_starts, span_ends = np.array(spans, np.int64).reshape(-1, 2).T
        starts = word_starts(
            texts.values, np.concatenate([texts.offsets, span_starts, span_ends])
        )
        if spans:
            starts = starts[
                np.searchsorted(span_starts, starts)
                == np.searchsorted(span_ends, starts, "right")
            ]
        return RaggedArray(texts.values, np.append(starts, len(content)))

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self._remembered) > MAX_CACHED_WORDS:
            self._remembered = dict(self._added)
        packed = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses, self.merges.split([words[index] for index in cache_misses])
        ):
            packed[index] = ids
            if len(words[index]) <= MAX_SPECULATIVE_BYTES:
                self._remembered[words[index]] = ids
        return packed

    def encode(self, texts: pa.Array) -> RaggedArray:
        content = unpack_strings(texts)
        words = self._words(content)
        dict_encoded = words.as_binary().dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = unpack_strings(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices), np.int32
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(words.offsets, content.offsets)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = unpack_strings(
            self._spellings.take(
                np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
            )
        )
        row_offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[row_offsets]
        ).as_binary()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(
    documents: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids for each row's text, without truncating, padding or inserting special tokens.

    Null or empty text yields an empty list. Added tokens that appear in the text, such as the
    end-of-text token, are encoded as their own id. Invalid UTF-8 is replaced with U+FFFD.
    """
    spark = documents.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)
    encode_udf = make_arrow_udf(
        spark,
        lambda texts: broadcast_codec.value.encode(texts).as_lists(),
        "array<int>",
    )
    return documents.withColumn(ids_col, encode_udf(F.make_valid_utf8(text_col)))


def decode(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add a column of text decoded from each row's token ids, including added tokens.

    A null list yields an empty string. Null and unknown ids are skipped, and incomplete UTF-8
    sequences are replaced with U+FFFD.
    """
    spark = df.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)
    decode_udf = make_arrow_udf(
        spark, lambda ids: broadcast_codec.value.decode(ids), "string"
    )
    return df.withColumn(text_col, decode_udf(ids_col))


def round_trip(
    documents: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add `ids` and `decoded` columns in one UDF, using half as many workers as `encode` followed by `decode`."""
    spark = documents.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts).as_lists()
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], ["ids", "decoded"]
        )

    round_trip_udf = make_arrow_udf(
        spark, encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )
    return with_struct_fields(documents, round_trip_udf(F.make_valid_utf8(text_col)))
