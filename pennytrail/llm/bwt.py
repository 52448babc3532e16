"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

This is the external-memory algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each step extends
the longest suffix of every string by one symbol to the left. The partial BWT is stored in a file
that is only read and written sequentially, so memory holds one entry per string and one chunk of
the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from pennytrail.llm.arrays import lengths_to_offsets

# Sentinel that precedes the first symbol of every string. All input symbols are larger.
MARKER = 0

CHUNK_RECORDS = 1 << 16

# Per sorted suffix: its preceding symbol and longest common prefix (LCP) with the previous suffix.
RECORD = np.dtype([("symbol", "<u2"), ("lcp", "<u2")])
UINT16_MAX = np.iinfo(np.uint16).max


class _SuffixUpdates(NamedTuple):
    """The suffix insertions and LCP updates of one step, sorted by new position."""

    positions: np.ndarray
    lcps: np.ndarray
    # Index of the suffix that was extended, or -1 for an existing suffix with a new predecessor.
    origins: np.ndarray


def transform(
    symbols: np.ndarray,
    offsets: np.ndarray,
    folder: str,
    chunk_records: int = CHUNK_RECORDS,
) -> np.ndarray:
    """Return a `RECORD` per sorted suffix, empty suffixes first, breaking ties by string index.

    Symbols and string lengths must be between 1 and `UINT16_MAX`; strings may also be empty. The
    two temporary files are kept in a new subfolder of the URI `folder` and deleted afterwards.
    """
    lengths = np.diff(offsets)
    if lengths.max(initial=0) > UINT16_MAX:
        raise ValueError(f"A string is longer than {UINT16_MAX} symbols")
    fs, root = FileSystem.from_uri(folder)
    temp_dir = f"{root}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)

    def read_chunks(step: int) -> Iterator[np.ndarray]:
        with fs.open_input_stream(f"{temp_dir}/{step}") as stream:
            while data := stream.read_buffer(chunk_records * RECORD.itemsize):
                yield np.frombuffer(data, RECORD)

    def write_chunks(step: int, chunks: Iterator[np.ndarray]) -> None:
        with fs.open_output_stream(f"{temp_dir}/{step}") as stream:
            for chunk in chunks:
                stream.write(chunk.view(np.uint8))

    def build_column(string_ids: np.ndarray, step: int) -> np.ndarray:
        records = np.zeros(len(string_ids), RECORD)
        is_active = lengths[string_ids] > step
        records["symbol"][is_active] = symbols[
            offsets[1:][string_ids[is_active]] - step - 1
        ]
        return records

    try:
        string_ids = positions = np.arange(len(lengths))
        alphabet_size = int(symbols.max(initial=MARKER)) + 1
        num_steps = lengths.max(initial=0)
        write_chunks(0, iter([build_column(string_ids, 0)]))
        for step in range(num_steps):
            updates = _locate_insertions(
                read_chunks(step), positions, alphabet_size, len(lengths)
            )
            is_new = updates.origins >= 0
            string_ids, positions = (
                string_ids[updates.origins[is_new]],
                updates.positions[is_new],
            )
            write_chunks(
                step + 1,
                _insert_records(
                    read_chunks(step),
                    positions,
                    build_column(string_ids, step + 1),
                    updates,
                ),
            )
            fs.delete_file(f"{temp_dir}/{step}")
        return np.concatenate([np.zeros(0, RECORD), *read_chunks(num_steps)])
    finally:
        fs.delete_dir(temp_dir)


def longest_matches(records: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each input position, the maximum LCP of its suffix with any other suffix."""
    lengths = np.diff(offsets)
    symbols = records["symbol"]
    # Last-to-first mapping. There are as many markers as empty suffixes, so ranks are positions.
    lf_mapping = np.empty(len(records), dtype=np.int64)
    lf_mapping[symbols.argsort(kind="stable")] = np.arange(len(records))
    max_lcps = np.maximum(records["lcp"], np.roll(records["lcp"], -1))
    matches = np.zeros(offsets[-1], dtype=np.uint16)
    string_ids = positions = np.arange(len(lengths))
    for step in range(lengths.max(initial=0)):
        is_active = lengths[string_ids] > step
        string_ids = string_ids[is_active]
        positions = lf_mapping[positions[is_active]]
        matches[offsets[1:][string_ids] - step - 1] = max_lcps[positions]
    return matches


def _locate_insertions(
    chunks: Iterator[np.ndarray],
    positions: np.ndarray,
    alphabet_size: int,
    num_strings: int,
) -> _SuffixUpdates:
    """Scan the BWT to find where to insert the extensions of the suffixes at `positions`.

    A suffix extended by `c` sorts after those extended from earlier occurrences of `c`. Its LCP
    with the last of them is one more than the minimum LCP in between. Only the last occurrence of
    each symbol is carried over from previous chunks.
    """
    total_counts = np.zeros(alphabet_size, dtype=np.int64)
    symbols = np.zeros(0, np.uint16)
    lcps = np.zeros(0, np.uint16)
    origins = np.zeros(0, np.int32)
    updates = []
    chunk_start = 0
    for chunk in chunks:
        start, stop = positions.searchsorted([chunk_start, chunk_start + len(chunk)])
        chunk_origins = np.full(len(chunk), -1, dtype=np.int32)
        chunk_origins[positions[start:stop] - chunk_start] = np.arange(start, stop)
        origins = np.concatenate([origins, chunk_origins])
        symbols = np.concatenate([symbols, chunk["symbol"]])
        lcps = np.concatenate([lcps, chunk["lcp"], np.zeros(1, np.uint16)])
        order = symbols.argsort(kind="stable")
        bounds = symbols.searchsorted(
            np.arange(alphabet_size, dtype=np.uint16), sorter=order
        )
        counts = np.diff(bounds, append=len(order))
        rank_offsets = total_counts - (total_counts > 0)

        is_affected = origins[order] >= 0
        is_affected[1:] |= is_affected[:-1].copy()
        slots = np.flatnonzero(is_affected)
        indices = order[slots]
        symbol = symbols[indices]
        has_prev = slots > bounds[symbol]
        in_chunk = indices >= len(order) - len(chunk)
        changed = in_chunk & (symbol != MARKER) & (has_prev | (origins[indices] >= 0))
        slots, indices, symbol, has_prev = (
            values[changed] for values in (slots, indices, symbol, has_prev)
        )
        new_lcps = np.zeros(len(slots), dtype=np.uint16)
        new_lcps[has_prev] = 1 + _range_minima(
            lcps, order[slots[has_prev] - 1] + 1, indices[has_prev] + 1
        )
        updates.append(
            (
                symbol,
                rank_offsets[symbol] + slots - bounds[symbol],
                new_lcps,
                origins[indices],
            )
        )

        last_occurrences = np.sort(order[(bounds + counts - 1)[counts > 0]])
        lcps = np.minimum.reduceat(lcps[:-1], np.append(0, last_occurrences[:-1] + 1))
        symbols = symbols[last_occurrences]
        origins = origins[last_occurrences]
        total_counts = rank_offsets + counts
        chunk_start = chunk_start + len(chunk)
    symbol, rank, new_lcps, origin = map(np.concatenate, zip(*updates, strict=True))
    total_counts[MARKER] = num_strings
    new_positions = lengths_to_offsets(total_counts)[symbol] + rank
    order = symbol.argsort(kind="stable")
    return _SuffixUpdates(new_positions[order], new_lcps[order], origin[order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, working right to left to avoid reducing the gaps."""
    order = np.argsort(-starts)
    minima = np.empty(len(starts), dtype=values.dtype)
    bounds = np.column_stack([starts, stops])[order].ravel()
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _insert_records(
    chunks: Iterator[np.ndarray],
    positions: np.ndarray,
    records: np.ndarray,
    updates: _SuffixUpdates,
) -> Iterator[np.ndarray]:
    """Yield BWT chunks with `records` inserted at `positions` and the LCP values updated."""
    insertion_points = positions - np.arange(len(positions))
    num_read = num_written = start = 0
    for chunk in chunks:
        stop = insertion_points.searchsorted(num_read + len(chunk), side="right")
        is_existing = np.ones(len(chunk) + stop - start, dtype=bool)
        is_existing[positions[start:stop] - num_written] = False
        merged = np.empty(len(is_existing), RECORD)
        merged.view("<u4")[is_existing] = chunk.view("<u4")
        merged.view("<u4")[positions[start:stop] - num_written] = records.view("<u4")[
            start:stop
        ]
        update_slice = slice(
            *updates.positions.searchsorted([num_written, num_written + len(merged)])
        )
        merged["lcp"][updates.positions[update_slice] - num_written] = updates.lcps[
            update_slice
        ]
        yield merged
        num_read = num_read + len(chunk)
        num_written = num_written + len(merged)
        start = stop
