"""BPE encoding and decoding of a corpus using a `TokenAutomaton`.

Texts are split into words by the normalizer and pre-tokenizer from the tokenizer file, so Unicode
handling matches what its models expect. The automaton then encodes each word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer

from pennytrail.llm.arrays import binary_array, list_array, lengths_to_offsets, runs
from pennytrail.llm.automaton import TokenAutomaton
from pennytrail.llm.chunks import (
    ChunkedEncoder,
    byte_alphabet,
    cache_per_worker,
    read_tokenizer,
)
from pennytrail.llm.frames import apply_text_udf, unique_column_name

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

_DECODE_BATCH_SIZE = 1 << 20


class Codec:
    """Batch encoder and decoder matching the tokenizer defined by the JSON string `source`."""

    def __init__(self, source: str) -> None:
        config = json.loads(source)
        model = config["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"Only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
            )
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        suffix = model.get("end_of_word_suffix") or ""
        self._automaton = TokenAutomaton(model["vocab"], merges, suffix)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._labels, self._separator = _build_arc_labels(
            model["vocab"], self._added, config["decoder"]
        )
        self.encode = ChunkedEncoder(config, self._encode_chunk).encode

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes, or to null if it contains an unknown id."""
        labels = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        return pc.binary_join(list_array(labels, offsets), pa.scalar(self._separator))

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        ids = []
        for part in self._around_added(chunk.decode()):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._automaton.encode(word)
        return ids


def encode(
    docs: DataFrame, tokenizer_path: str, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids` and `n_tokens` columns.

    No special tokens are added, but those present in the text are recognized. Null and empty texts
    produce no ids, and duplicate rows are kept. If `packed` is set, ids are stored as little-endian
    uint32 bytes instead of an array. If `decoded` is set, the decoded text is added as `decoded`.
    Existing columns with these names are overwritten. Empty input produces empty output.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, Codec, read_tokenizer(tokenizer_path)
    )
    fields = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    fields |= {"decoded": "binary"} if decoded else {}

    def run(texts: pa.Array) -> pa.Array:
        ids, offsets = get_codec().encode(texts)
        sequences = (
            binary_array(ids, offsets)
            if packed
            else list_array(ids.view("<i4"), offsets)
        )
        columns = [sequences, np.diff(offsets)]
        columns += [get_codec().decode(ids, offsets)] if decoded else []
        return pa.StructArray.from_arrays(columns, list(fields))

    result_col = unique_column_name(docs, "tokens")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    columns = {name: col(result_col)[name] for name in fields}
    columns |= {"decoded": _decode_utf8(columns["decoded"])} if decoded else {}
    encoded_df = docs.withColumn(result_col, apply_text_udf(run, schema, "text"))
    return encoded_df.withColumns(columns).drop(result_col)


def decode(spark: SparkSession, token_ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array is treated as empty. An array containing a null or unknown id decodes to null.
    """
    get_codec = cache_per_worker(spark, Codec, read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for batch_slice in runs(lengths, _DECODE_BATCH_SIZE):
                ids = batch[batch_slice].flatten().fill_null(-1).to_numpy()
                yield get_codec().decode(ids, lengths_to_offsets(lengths[batch_slice]))

    return _decode_utf8(arrow_udf(run, "binary").asNondeterministic()(token_ids))


def _decode_utf8(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))


def _build_arc_labels(
    vocabulary: dict[str, int], added_tokens: dict[str, int], decoder: dict | None
) -> tuple[pa.Array, bytes]:
    """Return the lookup table from token id to bytes, and the separator used to join tokens."""
    if decoder is None:
        labels = {idx: token.encode() for token, idx in vocabulary.items()}
        separator = b" "
    elif decoder["type"] == "ByteLevel":
        byte_map = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        labels = {
            idx: token.translate(byte_map).encode("latin-1")
            for token, idx in vocabulary.items()
        }
        separator = b""
    else:
        raise ValueError(f"The decoder {decoder['type']} is not supported")
    labels |= {idx: token.encode() for token, idx in added_tokens.items()}
    return pa.array(map(labels.get, range(max(labels) + 1)), pa.binary()), separator
