"""Static range asymmetric numeral system (rANS) coding (Duda, 2013), interleaved per Giesen (2014).

Symbols are assigned round-robin to coder states (lanes) that share one stream of 32-bit words, so
each row of symbols is coded with a few vectorized operations. A checkpoint stores all states, the
stream position and a checksum, so a decoder can start there without decoding earlier rows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable
from functools import cached_property

import numpy as np

MAX_LANES = 2048
CHECKPOINT_ROWS = 1024

# Each state adds 8 bytes per checkpoint, so short inputs use fewer lanes.
_SYMBOLS_PER_LANE = 256

# States stay between this bound and 2**63.
_STATE_LOWER_BOUND = 1 << 31

# Header fields: symbol count, lane count, and rows per checkpoint.
_HEADER_FORMAT = "<QII"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)


class CorruptDataError(ValueError):
    """Encoded data fails its checksum or was encoded with a different frequency table."""


class RansCoder:
    """A static rANS coder whose frequency table is built deterministically from symbol `counts`."""

    def __init__(self, counts: np.ndarray) -> None:
        self.precision = max(12, len(counts).bit_length() + 4)
        self.frequencies = _normalize(counts, 1 << self.precision)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = zlib.crc32(self.frequencies.astype("<u4"))

    def encode(
        self, symbols: np.ndarray, checkpoint_rows: int = CHECKPOINT_ROWS
    ) -> bytes:
        """Encode symbols as a header, checkpoints and stream. Each symbol needs a nonzero count."""
        num_lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 1), MAX_LANES)
        block_size = num_lanes * checkpoint_rows
        checkpoints = np.zeros(
            -(-len(symbols) // block_size), _checkpoint_dtype(num_lanes)
        )
        states = np.full(num_lanes, _STATE_LOWER_BOUND, dtype=np.int64)
        stream, words_written = [], 0
        for start in reversed(range(0, len(symbols), num_lanes)):
            row = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(row)]
            frequency = self.frequencies[row]
            if not frequency.all():
                raise ValueError("A symbol is missing from the frequency table")
            (renorm_lanes,) = (state >> (63 - self.precision) >= frequency).nonzero()
            renorm_states = state[renorm_lanes]
            stream.append(renorm_states.astype("<u4"))
            state[renorm_lanes] = renorm_states >> 32
            quotient = state // frequency
            state += quotient * ((1 << self.precision) - frequency) + self.starts[row]
            words_written += len(renorm_lanes)
            if start % block_size == 0:
                checksum = _checksum(symbols[start : start + block_size])
                checkpoints[start // block_size] = words_written, checksum, states
        header = struct.pack(_HEADER_FORMAT, len(symbols), num_lanes, checkpoint_rows)
        return b"".join([header, checkpoints.tobytes(), *reversed(stream)])

    def decode(
        self, encoded: bytes, block_indices: Iterable[int] | None = None
    ) -> np.ndarray:
        """Decode all symbols, or only the given blocks, each from one checkpoint to the next."""
        num_symbols, num_lanes, checkpoint_rows = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        block_size = num_lanes * checkpoint_rows
        num_blocks = -(-num_symbols // block_size)
        checkpoints = np.frombuffer(
            encoded, _checkpoint_dtype(num_lanes), num_blocks, _HEADER_SIZE
        )
        stream = np.frombuffer(encoded, "<u4", offset=_HEADER_SIZE + checkpoints.nbytes)
        blocks = [np.zeros(0, "<u4")]
        for block_idx in range(num_blocks) if block_indices is None else block_indices:
            words_left, checksum, states = checkpoints[block_idx]
            words = stream[len(stream) - int(words_left) :]
            states = states.astype(np.int64)
            blocks.append(
                self._decode_stretch(
                    states, words, min(block_size, num_symbols - block_idx * block_size)
                )
            )
            expected_states = (
                checkpoints["states"][block_idx + 1]
                if block_idx + 1 < num_blocks
                else _STATE_LOWER_BOUND
            )
            if _checksum(blocks[-1]) != checksum or (states != expected_states).any():
                raise CorruptDataError(
                    f"The symbols after checkpoint {block_idx} are damaged"
                )
        return np.concatenate(blocks)

    @cached_property
    def _slot_symbols(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies)

    def _decode_stretch(
        self, states: np.ndarray, words: np.ndarray, num_symbols: int
    ) -> np.ndarray:
        """Decode the next `num_symbols` symbols, updating `states` in place."""
        symbols = np.empty(num_symbols, "<u4")
        words_read = 0
        for start in range(0, num_symbols, len(states)):
            state = states[: num_symbols - start]
            slot = state & ((1 << self.precision) - 1)
            row = self._slot_symbols[slot].astype(np.intp)
            symbols[start : start + len(row)] = row
            state >>= self.precision
            state *= self.frequencies[row]
            state += slot - self.starts[row]
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptDataError("The stream ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        return symbols


def _normalize(counts: np.ndarray, total_slots: int) -> np.ndarray:
    """Scale `counts` to frequencies that sum to `total_slots`, at least 1 per observed symbol."""
    free_slots = total_slots - int(np.count_nonzero(counts))
    total_count = max(int(counts.sum()), 1)
    # Use Python integers to avoid overflow on large corpora.
    frequencies = np.array(
        [count and 1 + count * free_slots // total_count for count in counts.tolist()]
    )
    frequencies[counts.argmax()] += total_slots - frequencies.sum()
    return frequencies


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("words_left", "<u4"), ("checksum", "<u4"), ("states", "<i8", (num_lanes,))]
    )


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))
