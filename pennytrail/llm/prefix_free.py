"""Phrase counting over the dictionary of a prefix-free parse (Boucher et al., 2019).

A *trigger* is a window of words whose hash is divisible by a modulus. A *chunk* runs from the start
of one trigger to the end of the next; the start and end of a clause also act as triggers. Chunk
boundaries are content-defined, so a repeated passage always produces the same chunks. The
dictionary stores each distinct chunk with its occurrence count.

Adjacent chunks overlap by one window, so a phrase of up to `window + 1` words is fully contained in
the chunk where it starts. Start positions in the overlap belong to the later chunk, which avoids
double counting.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

from pennytrail.functions.screens import build_bloom_filter, screened
from pennytrail.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    ranges,
    mix64,
)
from pennytrail.llm.frames import apply_text_udf

# Word separators and clause delimiters. Phrases never span a clause delimiter.
SPACES, PIECE_ENDS = " \t", ".,;:!?\n\v\f\r"


def build_chunk_dictionary(docs: DataFrame, window: int, modulus: int) -> DataFrame:
    """Build the chunk dictionary from rows of `lang` and `text`, lowercasing ASCII letters.

    Rows are grouped by language and distinct `chunk` (its words joined by spaces). `uses` is the
    occurrence count, and `owns` is the number of leading words that count as phrase starts.
    """
    chunker = partial(_split_into_chunks, window=window, modulus=modulus)
    chunks = apply_text_udf(
        chunker, "array<struct<chunk: string, owns: bigint>>", "text"
    )
    return (
        docs.select("lang", chunks.alias("chunks"))
        .select("lang", inline("chunks"))
        .groupBy("lang", "chunk", "owns")
        .agg(count("*").alias("uses"))
    )


def count_words_by_language(dictionary_df: DataFrame) -> DataFrame:
    """Return the total word count `n` for each language."""
    return dictionary_df.groupBy("lang").agg(
        F.sum(col("owns") * col("uses")).alias("n")
    )


def find_frequent_phrases(
    dictionary_df: DataFrame,
    length: int,
    min_count: int,
    shorter_phrases_df: DataFrame | None = None,
) -> DataFrame:
    """Return each `phrase` of `length` words with a per-language `count` of at least `min_count`.

    `shorter_phrases_df` is the result for `length - 1`. A phrase cannot be more frequent than its
    subphrases, so a Bloom filter of those prunes most rare phrases before the shuffle without
    dropping any frequent ones.
    """
    last_start = least(col("owns") - 1, size("words") - length)
    words = [get("words", col("start") + offset) for offset in range(length)]
    candidates_df = dictionary_df.select(
        "lang", "owns", "uses", split("chunk", " ").alias("words")
    ).select(
        "*", explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("start")
    )
    if shorter_phrases_df is not None:
        # Hashing an array is equivalent to passing its elements as separate arguments.
        bloom_filter = build_bloom_filter(
            shorter_phrases_df, xxhash64("lang", split("phrase", " "))
        )
        for subphrase in (words[:-1], words[1:]):
            candidates_df = screened(
                candidates_df, xxhash64("lang", *subphrase), bloom_filter
            )
    return (
        candidates_df.groupBy("lang", concat_ws(" ", *words).alias("phrase"))
        .agg(F.sum("uses").alias("count"))
        .where(col("count") >= min_count)
    )


def _split_into_chunks(texts: pa.Array, window: int, modulus: int) -> pa.Array:
    """Split each text into the chunks of its prefix-free parse."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    data, text_offsets = get_binary_buffers(
        pc.binary_join_element_wise(lowercased, PIECE_ENDS[0], "")
    )
    is_delimiter = np.isin(np.arange(256), list(PIECE_ENDS.encode()))[data]
    keep_mask = ~is_delimiter & ~np.isin(np.arange(256), list(SPACES.encode()))[data]
    word_starts, word_ends = (
        np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    )
    clause_ids = np.flatnonzero(is_delimiter).searchsorted(word_starts)
    clause_ends = np.bincount(clause_ids).cumsum()[clause_ids]

    keep_mask[word_ends] = True
    word_bytes = data[keep_mask]
    word_offsets = lengths_to_offsets(word_ends - word_starts + 1)
    word_bytes[word_offsets[1:] - 1] = ord(" ")
    word_hashes = np.add.reduceat(
        mix64(np.arange(256, dtype=np.uint64))[word_bytes], word_offsets[:-1]
    )
    window_hashes = mix64(
        sum(np.roll(word_hashes, -shift) << shift for shift in range(window))
    )
    is_trigger = (window_hashes % modulus == 0) & (
        np.arange(len(word_hashes)) + window <= clause_ends
    )

    chunk_starts = np.flatnonzero(is_trigger | (np.diff(clause_ids, prepend=-1) > 0))
    owned_counts = np.diff(chunk_starts, append=len(word_hashes))
    lengths = (
        word_offsets[
            np.minimum(chunk_starts + owned_counts + window, clause_ends[chunk_starts])
        ]
        - word_offsets[chunk_starts]
        - 1
    )
    chunk_bytes = binary_array(
        word_bytes[ranges(word_offsets[chunk_starts], lengths)],
        lengths_to_offsets(lengths),
    )
    chunks = pa.StructArray.from_arrays(
        [chunk_bytes.cast(pa.string()), owned_counts], ["chunk", "owns"]
    )
    return list_array(chunks, word_starts[chunk_starts].searchsorted(text_offsets))
