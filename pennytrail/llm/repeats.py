"""Exact substring deduplication of a corpus using suffix sorting (Lee et al., 2022).

A *window* is any `length` consecutive bytes of a text. Its *anchor* is its minimizer: the substring
of three quarters that length with the smallest hash. Equal windows therefore have equal anchors.
The windows that share one occurrence of an anchor form a *piece*. Partitioning pieces by anchor
splits the global suffix array into independent collections while keeping equal windows together.
The Burrows-Wheeler transform (BWT) of each collection is built column by column (see `bwt`), and
its longest common prefixes identify the repeated windows.

Within a collection the anchor is encoded as a single symbol, so a window consists of that symbol
and its *flanks*, the bytes on either side. Duplicate texts and pieces are counted and sent once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm import bwt
from pennytrail.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    sequence_indices,
    ranges,
    runs,
)
from pennytrail.llm.frames import (
    join_lookup,
    broadcast_if_small,
    checkpoint,
    digest,
    distil,
    apply_text_udf,
    task_count,
    unique_column_name,
    text_or_empty,
)
from pennytrail.llm.words import TokenizedTexts, word_hashes
from pennytrail.sources import files
from pennytrail.sources.scratch import release, new_scratch_path

REPEAT_BYTES = 400
REPEAT_WORDS = 50

# Skew threshold: an anchor with more distinct pieces than this is split by window.
PIECES_PER_ANCHOR = 4096

# Approximate number of pieces in each BWT collection that a task builds from its anchors.
PIECES_PER_COLLECTION = 8192

_HASH_BATCH_SIZE = 1 << 15
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_PIECES_SCHEMA = (
    "text_id bigint, start int, copies bigint, anchor binary, lead int, flanks binary"
)


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Add columns holding each text with its repeated substrings of `length` bytes removed.

    A byte is removed if it lies in a window that also occurs at any other position, in the same or
    another row, overlapping or not. Every occurrence is removed, including all copies of a
    duplicate row. `removed` lists the maximal spans of such UTF-8 bytes, `kept_bytes` concatenates
    the rest, and `kept_text` is the same with U+FFFD for each character split by a span boundary.

    Null texts are treated as empty, and texts shorter than `length` are kept intact. The three
    columns overwrite existing columns of the same names. Empty input gives an empty result.
    """
    if not 4 <= length <= bwt.UINT16_MAX:
        raise ValueError(f"length must be between 4 and {bwt.UINT16_MAX}")
    spans = distil(
        docs.sparkSession,
        "repeats",
        lambda: _find_repeated_spans(docs, length, pieces_per_anchor),
    )
    joined = join_lookup(
        docs, digest(text_or_empty()), spans, "removed", 32 * F.size("value")
    )
    removed = col("removed")
    parts_col = unique_column_name(joined, "parts")
    return (
        joined.withColumn("removed", coalesce(removed, array().cast(_SPANS_TYPE)))
        .withColumn(
            parts_col,
            transform(array(text_or_empty().cast("binary")), _retained_segments)[0],
        )
        .withColumn("kept_bytes", array_join(parts_col, "").cast("binary"))
        .withColumn("kept_text", array_join(transform(parts_col, make_valid_utf8), ""))
        .drop(parts_col)
    )


def mark_repeated_words(docs: DataFrame, words: int = REPEAT_WORDS) -> DataFrame:
    """Add `repeated_words`, the maximal spans of word positions covered by repeated passages.

    Fifty short words take far fewer than 400 bytes, so `remove_repeats` misses many such passages.
    This runs the same search with each word hashed to one of 128 symbols, ignoring whitespace.
    Every repeat of at least `words` words is found. Passages that differ in a single word have a
    false positive rate of 1 in 128. Edge cases are handled as in `remove_repeats`.
    """
    if not 4 <= words <= bwt.UINT16_MAX:
        raise ValueError(f"words must be between 4 and {bwt.UINT16_MAX}")

    def find_word_spans() -> DataFrame:
        symbols = apply_text_udf(_encode_words_as_symbols, "string", "text").alias(
            "text"
        )
        encoded = checkpoint(
            docs.select(digest(text_or_empty()).alias("source"), symbols), "spelled"
        )
        spans = checkpoint(
            _find_repeated_spans(encoded, words, PIECES_PER_ANCHOR), "spans"
        )
        key_mapping = encoded.select(
            "source", digest(col("text")).alias("key")
        ).distinct()
        joined = skew_aware_join(key_mapping, spans, ["key"], "inner")
        return joined.selectExpr("source AS key", "value")

    spans = distil(docs.sparkSession, "repeats", find_word_spans)
    joined = join_lookup(
        docs, digest(text_or_empty()), spans, "repeated_words", 32 * F.size("value")
    )
    return joined.withColumn(
        "repeated_words", coalesce("repeated_words", array().cast(_SPANS_TYPE))
    )


def _encode_words_as_symbols(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    symbols = (word_hashes(words.vocabulary) % 128).astype(np.uint8)
    return binary_array(symbols[words.codes], lengths_to_offsets(words.lengths)).cast(
        pa.string()
    )


def _retained_segments(data: Column) -> Column:
    """Return the segments of `data` outside the `removed` spans."""
    starts = array_prepend(col("removed.end"), 0)
    ends = array_append(col("removed.start"), F.length(data))
    return zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the digest (`key`) and spans to remove (`value`) for each text with repeats."""
    long_docs = docs.select(text_or_empty().alias("text")).where(
        octet_length("text") >= length
    )
    long_docs = long_docs.withColumn("key", digest(col("text")))
    anchors = apply_text_udf(
        partial(_anchor_hashes, length=length), "array<bigint>", "text"
    )
    texts = checkpoint(
        long_docs.select(
            "key", octet_length("text").alias("size"), anchors.alias("anchors")
        )
        .groupBy("key", "size", "anchors")
        .agg(count("*").alias("copies"))
        .withColumn("text_id", monotonically_increasing_id()),
        "texts",
    )
    pieces = _find_shared_pieces(long_docs, texts, length)
    repeated = skew_aware_join(
        pieces.select("piece", "text_id", "start"),
        _find_repeated_windows(pieces, length // 4, pieces_per_anchor),
        ["piece"],
        "inner",
    )
    start = col("start")
    span = struct(start + col("first"), start + col("last") + length)
    spans = repeated.groupBy("text_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    full_span = array(struct(lit(0), "size")).cast(_SPANS_TYPE)
    value = when(col("copies") > 1, full_span).otherwise(_merge_spans(col("spans")))
    return (
        texts.join(
            spans.withColumn("spans", col("spans").cast(_SPANS_TYPE)), "text_id", "left"
        )
        .where((col("copies") > 1) | isnotnull("spans"))
        .select("key", value.alias("value"))
    )


def _find_shared_pieces(
    long_docs: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once among the distinct texts."""
    occurrences = texts.select("text_id", explode("anchors").alias("anchor"))
    shared_anchors = (
        occurrences.groupBy("anchor").count().where(col("count") > 1).select("anchor")
    )
    shared_anchors = checkpoint(shared_anchors, "shared-anchors")
    candidates = occurrences.join(
        broadcast_if_small(shared_anchors), "anchor", "semi"
    ).groupBy("text_id")
    candidates = candidates.agg(collect_set("anchor").alias("shared"))
    candidates = checkpoint(
        candidates.join(texts.select("text_id", "key", "copies"), "text_id"), "wanted"
    )
    candidate_docs = skew_aware_join(
        long_docs, broadcast_if_small(candidates.select("key")), ["key"], "semi"
    )
    candidate_docs = candidate_docs.distinct().join(candidates, "key")
    pieces = candidate_docs.mapInArrow(
        partial(_extract_pieces, length=length), _PIECES_SCHEMA
    )
    piece_id = digest(
        concat("anchor", encode(format_string("%d:", "lead"), "UTF-8"), "flanks")
    )
    pieces = checkpoint(pieces.withColumn("piece", piece_id), "pieces")
    release(shared_anchors, candidates)
    return pieces


def _find_repeated_windows(
    pieces: DataFrame, flank: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the `first` and `last` repeated window index for each distinct `piece` with repeats.

    All windows of a piece overlap, so those two cover every window between them.
    """
    spark = pieces.sparkSession
    unique_pieces = pieces.groupBy("piece", "anchor", "lead", "flanks").agg(
        F.sum("copies").alias("copies")
    )
    unique_pieces = checkpoint(unique_pieces, "forms")
    multi_piece_anchors = (
        unique_pieces.groupBy("anchor").count().where(col("count") > 1)
    )
    multi_piece_anchors = broadcast_if_small(
        checkpoint(multi_piece_anchors, "mixed-anchors")
    )
    unique_pieces = skew_aware_join(
        unique_pieces, multi_piece_anchors, ["anchor"], "left"
    )
    last_window = F.length("flanks") - flank

    # An anchor with one distinct piece needs no sorting: its windows repeat if it has duplicates.
    singletons = unique_pieces.where(isnull("count") & (col("copies") > 1))
    singletons = singletons.select(
        "piece", lit(0).alias("first"), last_window.alias("last")
    )

    folder = files.resolve_uri(spark, new_scratch_path(spark, "transforms"))
    compare = partial(_compare_pieces, flank=flank, folder=folder)
    bwt_repeats = (
        unique_pieces.where(col("count") <= pieces_per_anchor)
        .repartition(task_count(spark), "anchor")
        .groupBy("anchor")
        .agg(collect_list(struct("piece", "lead", "flanks", "copies")).alias("pieces"))
        .mapInArrow(compare, "piece binary, first int, last int")
    )

    # Skewed anchors need no sorting either: explode them into windows and count by content.
    window_idx = col("number")
    content = struct(
        "anchor", col("lead") - window_idx, substring("flanks", window_idx + 1, flank)
    )
    windows = (
        unique_pieces.where(col("count") > pieces_per_anchor)
        .withColumn("number", explode(sequence(lit(0), last_window)))
        .select("piece", "number", "copies", content.alias("content"))
    )
    duplicates = (
        windows.groupBy("content")
        .agg(F.sum("copies").alias("uses"))
        .where(col("uses") > 1)
    )
    skewed = skew_aware_join(windows, duplicates, ["content"], "semi").groupBy("piece")
    return singletons.union(bwt_repeats).union(
        skewed.agg(F.min(window_idx), F.max(window_idx))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_idx = F.size(spans) - 1
    closing = F.filter(
        spans, lambda span, i: (i == last_idx) | (span.end < get(spans, i + 1).start)
    )
    return arrays_zip(opening["start"], closing["end"]).cast(_SPANS_TYPE)


def _anchor_hashes(texts: pa.Array, length: int) -> pa.Array:
    """Return a list of anchor hashes for each text, one per piece."""
    data, offsets = get_binary_buffers(texts)
    starts, _, anchors = _find_pieces(data, offsets, length)
    hashes = _anchor_digests(data, anchors, length)[:, 0].copy()
    return list_array(hashes, starts.searchsorted(offsets))


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces of each text whose anchor is listed in the `shared` column."""
    flank = length // 4
    for batch in batches:
        for chunk in runs(np.diff(get_binary_buffers(batch["text"])[1]), SLICE_BYTES):
            rows = batch[chunk]
            data, offsets = get_binary_buffers(rows["text"])
            starts, window_counts, anchors = _find_pieces(data, offsets, length)
            digests = _anchor_digests(data, anchors, length)
            shared_idx = np.flatnonzero(
                np.isin(digests[:, 0], rows["shared"].flatten().to_numpy())
            )
            for piece_idx in np.array_split(
                shared_idx, len(shared_idx) // PIECES_PER_COLLECTION + 1
            ):
                start = starts[piece_idx]
                size = window_counts[piece_idx] + flank - 1
                lead = anchors[piece_idx] - start
                flank_starts = np.column_stack(
                    [start, start + lead + length - flank]
                ).ravel()
                flanks = data[
                    ranges(flank_starts, np.column_stack([lead, size - lead]).ravel())
                ]
                text_idx = offsets.searchsorted(start, side="right") - 1
                yield pa.record_batch(
                    {
                        "text_id": rows["text_id"].take(text_idx),
                        "start": (start - offsets[text_idx]).astype(np.int32),
                        "copies": rows["copies"].take(text_idx),
                        "anchor": binary_array(
                            digests[piece_idx], 2 * np.arange(len(piece_idx) + 1)
                        ),
                        "lead": lead.astype(np.int32),
                        "flanks": binary_array(flanks, lengths_to_offsets(size)),
                    }
                )


def _find_pieces(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor offset of each piece.

    Every text must have at least `length` bytes.
    """
    anchors = np.concatenate(
        [
            _choose_anchors(data[pos : pos + _HASH_BATCH_SIZE + length - 1], length)
            + np.uint32(pos)
            for pos in range(0, len(data) - length + 1, _HASH_BATCH_SIZE)
        ]
    )
    start_limits = offsets[1:] - length + 1
    is_boundary = np.ones(len(anchors) + 1, dtype=bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    is_valid = starts < start_limits[offsets.searchsorted(starts, side="right") - 1]
    return (
        starts[is_valid],
        np.diff(bounds)[is_valid],
        anchors[starts[is_valid]].astype(np.int64),
    )


def _choose_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the offset of each window's minimum-hash substring, taking the leftmost on ties."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ (left >> 15)) + right * np.uint32(0x85EBCA6B)) * np.uint32(
            0x9E3779B1
        )

    hashes = _rolling_reduce(
        combine_hashes, data.astype(np.uint32), length - length // 4
    )
    sort_keys = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    return _rolling_reduce(np.minimum, sort_keys, length // 4 + 1).astype(np.uint32)


def _rolling_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered range on each pass."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _anchor_digests(data: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """Return the 128-bit hash of each anchor as two int64 values."""
    text, size = data.tobytes(), length - length // 4
    digests = b"".join(
        [xxhash.xxh3_128_digest(text[pos : pos + size]) for pos in anchors.tolist()]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _compare_pieces(
    batches: Iterator[pa.RecordBatch], flank: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows using the BWT, keeping each anchor's pieces in one collection."""
    for batch in batches:
        sizes = batch["pieces"].value_lengths().to_numpy()
        for chunk in runs(sizes, PIECES_PER_COLLECTION):
            ids, leads, flanks, copies = batch["pieces"][chunk].flatten().flatten()
            data, bounds = get_binary_buffers(flanks)
            anchors = bounds[:-1] + leads.to_numpy()
            symbols = (
                np.insert(
                    data.astype(np.uint16),
                    anchors,
                    256 + sequence_indices(sizes[chunk]),
                )
                + 1
            )
            offsets = bounds + np.arange(len(bounds))
            match_lengths = bwt.longest_matches(
                bwt.transform(symbols, offsets, folder), offsets
            )
            piece_idx = sequence_indices(np.diff(offsets))
            is_full_window = np.arange(len(piece_idx)) + flank < offsets[1:][piece_idx]
            repeats = np.flatnonzero(
                (match_lengths > flank)
                | is_full_window & (copies.to_numpy() > 1)[piece_idx]
            )
            repeat_bounds = repeats.searchsorted(offsets)
            matched = np.flatnonzero(np.diff(repeat_bounds))
            yield pa.record_batch(
                {
                    "piece": ids.take(matched),
                    "first": (
                        repeats[repeat_bounds[matched]] - offsets[matched]
                    ).astype(np.int32),
                    "last": (
                        repeats[repeat_bounds[matched + 1] - 1] - offsets[matched]
                    ).astype(np.int32),
                }
            )
