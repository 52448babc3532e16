"""Dictionary-encode the words of texts so that expensive operations run once per distinct word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pennytrail.llm.arrays import (
    distinct,
    lengths_to_offsets,
    sequence_indices,
    to_python_list,
)

# Characters to strip from both ends of a word.
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—、。，！？"


class TokenizedTexts(NamedTuple):
    """Texts stored as flattened `codes` into a `vocabulary`, with their `lengths` in words."""

    codes: np.ndarray
    vocabulary: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on whitespace."""
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().to_numpy()
        return cls(
            encoded.indices.to_numpy(), encoded.dictionary, lengths
        )._without_empty()

    def bare(self) -> TokenizedTexts:
        """Lowercase words and strip surrounding punctuation, dropping punctuation-only tokens."""
        return self.renamed(normalize_words(self.vocabulary))

    def renamed(self, replacements: pa.Array) -> TokenizedTexts:
        """Replace each vocabulary entry, merging duplicate entries and dropping empty tokens."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return TokenizedTexts(codes, encoded.dictionary, self.lengths)._without_empty()

    def once_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and code of each word, deduplicated within each text."""
        pairs = distinct(sequence_indices(self.lengths) << 32 | self.codes)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _without_empty(self) -> TokenizedTexts:
        is_nonempty = self.codes != pc.index(self.vocabulary, "").as_py()
        lengths = np.diff(
            lengths_to_offsets(is_nonempty)[lengths_to_offsets(self.lengths)]
        )
        return TokenizedTexts(self.codes[is_nonempty], self.vocabulary, lengths)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = to_python_list(words.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
