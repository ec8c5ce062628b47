"""Serialise rows of small integers into compact binary blocks, so a shuffle moves one value per destination.

Integers are stored as varints with seven data bits per byte, and the first column is delta-encoded. Operations are
vectorised across blocks, so a single-row block costs no more per row than a large one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tierline.llm.batches import binary_array, get_binary_buffers, lengths_to_offsets

_VALUE_START_BIT = 128
# Number of values encoded or bytes decoded at a time, small enough to keep the arrays in the CPU cache.
_CHUNK_SIZE = 2**15


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned values as varints, returning the bytes and each value's byte offset."""
    sizes, digits = np.ones(len(values), np.int64), []
    pending = np.flatnonzero(values > 127)
    high_bits = values[pending] >> 7
    while len(pending):
        digits.append((pending, high_bits.astype(np.uint8) & 127))
        sizes[pending] = len(digits) + 1
        overflow = np.flatnonzero(high_bits > 127)
        pending = pending[overflow]
        high_bits = high_bits[overflow] >> 7

    offsets = np.cumsum(sizes) - sizes
    data = np.empty(sizes.sum(), np.uint8)
    data[offsets] = values.astype(np.uint8) | _VALUE_START_BIT
    for byte_idx, (pending, digit) in enumerate(digits, 1):
        data[byte_idx:][offsets[pending]] = digit
    return data, offsets


def _decode(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> None:
    """Decode the varints at ``offsets`` into ``values`` in place. A start byte must follow the last varint."""
    values[:] = data[offsets] & 127
    pending = np.flatnonzero(data[1:][offsets] < _VALUE_START_BIT)
    byte_idx = 1
    while len(pending):
        pending_offsets = offsets[pending]
        values[pending] |= (
            data[byte_idx:][pending_offsets].astype(np.uint64) << 7 * byte_idx
        )
        pending = pending[
            np.flatnonzero(data[byte_idx + 1 :][pending_offsets] < _VALUE_START_BIT)
        ]
        byte_idx = byte_idx + 1


def pack_rows(rows: np.ndarray, starts: np.ndarray | None = None) -> pa.Array:
    """Pack int64 ``rows`` into one block per start index in ``starts``, or a single block by default.

    Sort the rows by the first column beforehand for better compression.
    """
    rows = rows.copy()
    starts = np.zeros(1, np.int64) if starts is None else starts
    deltas = np.diff(rows[:, 0], prepend=0)
    valid_starts = starts[starts < len(rows)]
    deltas[valid_starts] = rows[valid_starts, 0]
    rows[:, 0] = deltas
    values = rows.reshape(-1).view(np.uint64)
    value_starts = valid_starts * rows.shape[1]

    chunks = [np.empty(0, np.uint8)]
    block_offsets = []
    n_bytes = 0
    for pos in range(0, len(values), _CHUNK_SIZE):
        data, offsets = _encode(values[pos : pos + _CHUNK_SIZE])
        block_offsets.append(
            n_bytes
            + offsets[
                value_starts[
                    slice(*np.searchsorted(value_starts, [pos, pos + _CHUNK_SIZE]))
                ]
                - pos
            ]
        )
        chunks.append(data)
        n_bytes += len(data)
    block_offsets.append(np.full(len(starts) - len(valid_starts) + 1, n_bytes))
    return binary_array(np.concatenate(block_offsets), np.concatenate(chunks))


def unpack_rows(
    blocks: pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack all blocks in order, returning the rows and the index of each block's first row."""
    data, block_offsets = get_binary_buffers(blocks.combine_chunks())
    is_start = data >= _VALUE_START_BIT
    terminated_data = np.append(data, np.uint8(_VALUE_START_BIT))
    values = np.empty(np.count_nonzero(is_start), np.uint64)
    n_decoded = 0
    starts = np.full(len(block_offsets), len(values))
    for pos in range(0, len(data), _CHUNK_SIZE):
        offsets = np.flatnonzero(is_start[pos : pos + _CHUNK_SIZE])
        block_slice = slice(*np.searchsorted(block_offsets, [pos, pos + _CHUNK_SIZE]))
        _decode(
            terminated_data[pos:], offsets, values[n_decoded : n_decoded + len(offsets)]
        )
        starts[block_slice] = n_decoded + np.searchsorted(
            offsets, block_offsets[block_slice] - pos
        )
        n_decoded += len(offsets)

    rows = values.view(np.int64).reshape(-1, n_columns)
    starts = starts // n_columns
    prefix_sums = lengths_to_offsets(rows[:, 0])
    rows[:, 0] = prefix_sums[1:] - np.repeat(prefix_sums[starts[:-1]], np.diff(starts))
    return rows, starts[:-1]
