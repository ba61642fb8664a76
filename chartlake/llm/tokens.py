"""Tokenize documents using a vocabulary file from the `tokenizers` library.

In DataFrames, token ids are packed into a binary column of little-endian unsigned integers, sized
to fit the vocabulary. This is half the size of an integer array and can be sliced with `substring`.
"""

import json
import os
import re
import string
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chartlake.llm import ragged
from chartlake.llm.batches import add_computed_columns, broadcast_model, slice_by_size
from chartlake.llm.documents import sanitize_text
from chartlake.llm.word_cache import (
    SLICE_BYTES,
    WordCache,
    byte_pairs,
    build_byte_pair_mask,
)

_BYTES_PER_CALL = 1 << 12

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class DocumentEncoder:
    """Encodes full texts as token ids, appending `end_id` but no other special tokens.

    The tokenizer file is read once and serialized with the job. With `special_as_text`, special
    token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_file: str, end_id: int, special_as_text: bool = False):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special_as_text = special_as_text
        vocabulary = self._tokenizer.get_vocab()
        max_id = max(end_id, *vocabulary.values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._encode = self._encode_texts
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            # In a regular byte-level token, each character represents one byte.
            self._token_bytes = np.zeros(max_id + 1, np.int32)
            for token, token_id in vocabulary.items():
                self._token_bytes[token_id] = len(
                    token.encode() if token in added_tokens else token
                )
            self._encode = WordCache(
                self._encode_words, _PreTokenBoundaryDetector(added_tokens)
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        end_token, separator = (
            pa.scalar(value, pa.large_binary()) for value in (self._end, b"")
        )
        return pc.binary_join_element_wise(self._encode(texts), end_token, separator)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids([text.as_py()]).tobytes() for text in texts], pa.large_binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, recovering word boundaries from the tokens' byte lengths."""
        words = words.cast(pa.large_string())
        batches = (
            words[chunk].to_numpy(False).tolist()
            for chunk in slice_by_size(words, _BYTES_PER_CALL)
        )
        ids = np.concatenate([np.zeros(0, self.dtype), *map(self._ids, batches)])
        byte_offsets = ragged.offsets_of(self._token_bytes[ids])
        return ragged.to_binary(
            ids, np.searchsorted(byte_offsets, ragged.from_binary(words)[1])
        )

    def _ids(self, segments: list[str]) -> np.ndarray:
        """Encode a pre-tokenized sequence, tokenizing each segment independently."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = self._special_as_text
        [encoding] = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)


class _PreTokenBoundaryDetector:
    """Finds positions where the byte-level pre-tokenizer regex is guaranteed to start a new match.

    These are the last space or newline before non-whitespace, the byte after such a newline, and
    punctuation after a letter. Special tokens are split off first, so they act like end of text.
    """

    def __init__(self, special_tokens: list[str]):
        ambiguous_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        ]
        self._is_visible = ~np.isin(np.arange(256), ambiguous_bytes)
        word_ends = map("".join, product(string.ascii_letters, string.punctuation))
        self._word_ends = build_byte_pair_mask(word_ends) & ~build_byte_pair_mask(
            special_tokens
        )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        next_is_visible = np.append(self._is_visible[data[1:]], False)[: len(data)]
        is_last_newline = next_is_visible & (data == 0x0A)
        is_last_whitespace = is_last_newline | (next_is_visible & (data == 0x20))
        return (
            is_last_whitespace[1:]
            | is_last_newline[:-1]
            | self._word_ends[byte_pairs(data)]
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether text is split only by the standard byte-level regex and special tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            re.search(r"\s", token["content"])
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def with_token_ids(documents: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Add or replace the binary token `ids` column. A null text encodes to just the end id."""
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)
    return add_computed_columns(
        documents,
        sanitize_text(),
        lambda texts: {"ids": broadcast_encoder.value(texts)},
        "ids binary",
        SLICE_BYTES,
    )


def with_checksum(df: DataFrame, dtype: np.dtype) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of `ids` as 32-bit integers, regardless of their stored width."""

    def compute_checksums(ids: pa.Array) -> dict:
        flat, offsets = ragged.from_binary(ids, dtype)
        return {
            "ids_crc32": list(
                map(zlib.crc32, np.split(flat.astype("<u4"), offsets[1:-1]))
            )
        }

    return add_computed_columns(df, F.col("ids"), compute_checksums, "ids_crc32 long")
