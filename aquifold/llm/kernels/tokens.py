"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import re
from array import array
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aquifold.llm.kernels.text import build_binary_array, text_bytes

TOKEN_DTYPE = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves, and other bytes to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))
# Latin and Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = (
    r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{23F}\x{400}-\x{47F}]+\z"
)


def _is_standard_byte_level(config: dict) -> bool:
    """Check for standard byte-level pre-tokenization, no normalizer, and no added token that could match in a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_wordlike_token = any(
        re.fullmatch(r" ?\w*", token["content"]) for token in config["added_tokens"]
    )
    return is_standard and config["normalizer"] is None and not has_wordlike_token


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions between bytes where the byte-level pre-tokenizer splits regardless of context."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_newline = data == 0x0A
    # U+00C0 to U+07FF contains no whitespace, and U+00C0 to U+00FF are all letters except U+00D7 and U+00F7.
    starts_visible_char = is_visible | (data >= 0xC3) & (data <= 0xDF)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)

    is_boundary = is_letter[:-1] & (data[1:] < 0x80) & ~is_letter[1:]
    is_boundary |= is_visible[:-1] & (is_space[1:] | is_newline[1:])
    is_boundary[:-1] |= is_space[1:-1] & starts_visible_char[2:]
    is_boundary[1:] |= is_visible[:-2] & is_newline[1:-1] & starts_visible_char[2:]
    return is_boundary


class Encoder:
    """Produces the same ids as `Tokenizer.encode` without special tokens, with a fast path for byte-level tokenizers."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._by_word = _is_standard_byte_level(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._tokenizer: Tokenizer | None = None

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable chunks, returning the chunks and each text's offset into them.

        Texts that contain an added token are not split.
        """
        data, offsets = text_bytes(texts)
        is_chunk_start = np.zeros(len(data) + 1, dtype=bool)
        if self._by_word:
            is_chunk_start[1:-1] = _find_safe_boundaries(data)
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_chunk_start[offsets[row] : offsets[row + 1]] = False
        is_chunk_start[offsets] = True
        bounds = np.flatnonzero(is_chunk_start)
        return build_binary_array(data, bounds), np.searchsorted(bounds, offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, passing plain words directly to the tokenizer's model (several times faster than `encode`)."""
        tokenizer, (data, bounds) = self._loaded(), text_bytes(chunks)
        plain_mask = (
            np.asarray(
                pc.match_substring_regex(chunks.view(pa.string()), _PLAIN_WORD_PATTERN)
            )
            & self._by_word
        )
        raw_bytes = data.tobytes()
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids = array("I")
        offsets = array("q", [0])
        for (start, stop), is_plain in zip(
            pairwise(memoryview(bounds)), plain_mask.tolist()
        ):
            if is_plain:
                ids.extend(map(get_id, tokenize(byte_level_text[start:stop])))
            else:
                ids.extend(
                    tokenizer.encode(
                        raw_bytes[start:stop].decode(errors="replace"),
                        add_special_tokens=False,
                    ).ids
                )
            offsets.append(len(ids))
        return build_binary_array(
            np.asarray(ids, TOKEN_DTYPE), np.asarray(offsets) * TOKEN_DTYPE.itemsize
        )

    def encode(self, slices: list[pa.Array]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode each array of texts, returning its concatenated token ids and each text's offset into them."""
        chunks, text_offsets = zip(*map(self._chunks, slices))
        chunk_dict = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        encoded = self._encode_chunks(chunk_dict.dictionary)
        cursor = 0
        results = []
        for offsets in text_offsets:
            ids, chunk_offsets = text_bytes(
                encoded.take(chunk_dict.indices[cursor : cursor + offsets[-1]])
            )
            results.append(
                (ids.view(TOKEN_DTYPE), chunk_offsets[offsets] // TOKEN_DTYPE.itemsize)
            )
            cursor += offsets[-1]
        return results
