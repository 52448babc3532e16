"""Cached tokenization: split texts at guaranteed token boundaries and encode each chunk once.

Most of a corpus consists of the same few hundred thousand words, so caching saves about 90% of the
tokenizer's work without changing its output.
"""

from __future__ import annotations

import itertools
import os
import string
from array import array
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from pennytrail.llm.arrays import (
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    to_python_list,
    mix64,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# A worker's cache has a fixed number of slots, each for one chunk of up to 23 bytes and 11 ids.
# With two-byte ids, the cache takes 48 MiB.
CACHE_BITS = 20
_KEY_BYTES, _SLOT_IDS = 24, 11

# Normalizers and pre-tokenizers for which no word can span one of our split points.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
BYTE_LEVEL = (None, _BYTE_LEVEL_PRETOKENIZER | {"use_regex": True})
_SPLITTABLE_CONFIGS = (
    BYTE_LEVEL,
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_SPLIT_PRETOKENIZER,
                _BYTE_LEVEL_PRETOKENIZER | {"use_regex": False},
            ],
        },
    ),
)

# Byte class flags: whitespace, whitespace other than a space, the first byte of a character that
# cannot be whitespace or start an added token, a letter, and a punctuation mark.
_BLANK = 1
_BREAK = 2
_SOLID = 4
_LETTER = 8
_MARK = 16

# Byte-level vocabularies map these bytes to themselves, and the others to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes that can start a whitespace character.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. A bare filename is looked up in `TOKENIZER_DIR`."""
    folder = "" if os.path.dirname(path) else os.environ[TOKENIZER_DIR_VARIABLE]
    return Path(folder, path).read_text(encoding="utf-8")


def byte_alphabet() -> str:
    """Return the character that represents each byte in byte-level vocabularies."""
    substitutes = map(chr, itertools.count(0x100))
    return "".join(
        chr(b) if b in _PRINTABLE_BYTES else next(substitutes) for b in range(256)
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[str], T], source: str
) -> Callable[[], T]:
    """Return a getter for `factory(source)`, built once per Python worker and reused by tasks."""
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create


class ChunkedEncoder:
    """Encodes texts with `encode_chunk`, which returns the token ids of a UTF-8 chunk.

    `config` is the parsed tokenizer file. Unless splitting is known to be safe for that
    configuration, each text is encoded as a single chunk.
    """

    def __init__(
        self, config: dict, encode_chunk: Callable[[bytes], list[int]]
    ) -> None:
        self._classes = _byte_classes(config)
        self._encode_chunk = encode_chunk
        max_id = max(
            [len(config["model"]["vocab"]), *(t["id"] for t in config["added_tokens"])]
        )
        self._keys = np.zeros((1 << CACHE_BITS, _KEY_BYTES // 8), dtype=np.uint64)
        # Each slot stores a token count followed by the token ids.
        self._slots = np.zeros(
            (1 << CACHE_BITS, 1 + _SLOT_IDS), np.min_scalar_type(max_id)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = get_binary_buffers(texts)
        is_split = _find_safe_split_points(
            np.frombuffer(data.tobytes().translate(self._classes), np.uint8)
        )
        # Ignore a split before a text's last byte, since the lookahead crosses into the next text.
        is_split[offsets[1:] - 1] = False
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        chunks = binary_array(data, split_points).dictionary_encode()
        keys, slots = _cache_keys(chunks.dictionary)
        is_cached = (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        cached_ids = self._recall(slots[hits])
        new_ids = self._learn(
            chunks.dictionary.take(misses), keys[misses], slots[misses]
        )
        positions = (
            np.where(is_cached, is_cached.cumsum(), len(hits) + (~is_cached).cumsum())
            - 1
        )
        encoded = pa.concat_arrays([cached_ids, new_ids]).take(
            positions[chunks.indices.to_numpy()]
        )
        ids, byte_offsets = get_binary_buffers(encoded)
        return ids.view("<u4"), byte_offsets[split_points.searchsorted(offsets)] // 4

    def _recall(self, slots: np.ndarray) -> pa.Array:
        rows = self._slots[slots]
        ids = rows[:, 1:][np.arange(_SLOT_IDS) < rows[:, :1]]
        return binary_array(ids.astype("<u4"), lengths_to_offsets(rows[:, 0]))

    def _learn(self, chunks: pa.Array, keys: np.ndarray, slots: np.ndarray) -> pa.Array:
        """Encode chunks and cache those that fit in a slot, evicting the previous entries."""
        flat_ids, bounds = array("I"), [0]
        for chunk in to_python_list(chunks):
            flat_ids.fromlist(self._encode_chunk(chunk))
            bounds.append(len(flat_ids))
        ids = np.array(flat_ids, "<u4")
        offsets = np.array(bounds)
        rows = np.column_stack(
            [np.diff(offsets), _sequence_prefixes(ids, offsets, _SLOT_IDS)]
        )
        cacheable = (rows[:, 0] <= _SLOT_IDS) & (
            pc.binary_length(chunks).to_numpy() < _KEY_BYTES
        )
        cacheable = np.flatnonzero(
            cacheable & (rows.max(axis=1) <= np.iinfo(self._slots.dtype).max)
        )
        target_slots, first = np.unique(slots[cacheable], return_index=True)
        self._keys[target_slots], self._slots[target_slots] = (
            keys[cacheable[first]],
            rows[cacheable[first]],
        )
        return binary_array(ids, offsets)


def _cache_keys(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's cache key (bytes and length packed into integers) and its hash slot."""
    data, offsets = get_binary_buffers(chunks)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = _sequence_prefixes(data, offsets, _KEY_BYTES)
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    keys = keys.view(np.uint64)
    hashes = reduce(lambda acc, part: mix64(acc + part), keys.T, np.uint64(0))
    return keys, (hashes >> (64 - CACHE_BITS)).view(np.int64)


def _sequence_prefixes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the `width` values starting at each sequence's offset."""
    return sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]


def _byte_classes(config: dict) -> bytes:
    """Build a translation table from bytes to class flags, all zero if splitting is unsafe."""
    added_tokens = config["added_tokens"]
    reserved = {*"".join(token["content"] for token in added_tokens).encode()}
    has_match_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word", "normalized")
    )
    is_splittable = (
        config["normalizer"],
        config["pre_tokenizer"],
    ) in _SPLITTABLE_CONFIGS
    whitespace = {*string.whitespace.encode()}
    if not is_splittable or has_match_flags or reserved & whitespace:
        return bytes(256)
    token_start_bytes = {token["content"].encode()[0] for token in added_tokens}
    bytes_by_class = {
        _BLANK: whitespace,
        _BREAK: whitespace - {ord(" ")},
        _SOLID: {*range(0x21, 0x7F), *range(0xC0, 0x100)}
        - {*_WHITESPACE_LEAD_BYTES}
        - token_start_bytes,
        _LETTER: {*string.ascii_letters.encode()},
        _MARK: {*string.punctuation.encode()} - reserved,
    }
    return bytes(
        sum(bit for bit in bytes_by_class if byte in bytes_by_class[bit])
        for byte in range(256)
    )


def _find_safe_split_points(classes: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a text can be split.

    Splits go before the last whitespace byte preceding a word, after that byte unless it is a
    space, and between a letter and following punctuation.
    """

    def is_transition(left: int, right: int) -> np.ndarray:
        return (classes[:-1] & left != 0) & (classes[1:] & right != 0)

    is_split = np.zeros(len(classes) + 1, dtype=bool)
    is_split[:-2] = is_transition(_BLANK, _SOLID)
    is_split[1:-1] |= is_transition(_BREAK, _SOLID) | is_transition(_LETTER, _MARK)
    return is_split
