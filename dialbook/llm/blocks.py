"""Pack integer columns into binary blocks, so that one shuffle row carries thousands of n-grams.

Stored one per row, n-grams would take five times the space of their source text.

As the corpus grows, each batch is partitioned across more shards and its blocks get smaller. Small blocks are
varint-encoded and decoded in bulk, so the cost scales with the number of n-grams rather than the number of blocks.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import ArrayLike

# Blocks are shuffled between document batches and table shards.
BLOCK_SCHEMA = "batch long, shard long, block binary"

_HEADER = struct.Struct("<qB")

# Blocks with fewer values are varint-encoded instead. They start with a zero byte, which compressed blocks never do.
_MIN_COMPRESS_SIZE = 1024


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer arrays of any length. Byte planes are stored separately, so small values compress well."""
    stream, parts = _compressor().compressobj(), []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        parts.append(stream.compress(_HEADER.pack(len(values), width)))
        for byte_index in range(width):
            parts.append(stream.compress(values.view(np.uint8)[byte_index::8].copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(block: bytes) -> list[np.ndarray]:
    data = _decompressor().decompressobj().decompress(block)
    columns = []
    offset = 0
    while offset < len(data):
        length, width = _HEADER.unpack_from(data, offset)
        offset += _HEADER.size
        values = np.zeros(length, "<i8")
        for byte_index in range(width):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
        columns.append(values)
    return columns


def unpack_blocks(blocks: pa.Array | pa.ChunkedArray) -> Iterator[list[np.ndarray]]:
    return (unpack(block.as_py()) for block in blocks)


def pack_runs(columns: Sequence[np.ndarray], sizes: ArrayLike) -> pa.Array:
    """Pack each run of the columns into a block. ``sizes`` holds run lengths: one shared row, or one per column."""
    sizes = np.broadcast_to(sizes, (len(columns), np.shape(sizes)[-1]))
    ends = sizes.cumsum(axis=1)
    is_large = sizes.sum(axis=0) >= _MIN_COMPRESS_SIZE
    bounds = list(zip(columns, ends - sizes, ends))
    compressed = [
        pack([column[start[i] : end[i]] for column, start, end in bounds])
        for i in np.flatnonzero(is_large)
    ]
    small_runs = [
        column[_concat_ranges(start[~is_large], (end - start)[~is_large])]
        for column, start, end in bounds
    ]
    blocks = pa.concat_arrays(
        [
            _encode_varint_blocks(small_runs, sizes[:, ~is_large]),
            pa.array(compressed, pa.binary()),
        ]
    )
    return blocks.take(np.argsort(is_large, kind="stable").argsort(kind="stable"))


def unpack_runs(
    blocks: pa.Array, column_count: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack the blocks and return the concatenated columns and the run lengths of each column."""
    is_varint = pc.starts_with(blocks, "\0").to_numpy(zero_copy_only=False)
    sizes = np.zeros((column_count, len(blocks)), np.int64)
    varint_columns, sizes[:, is_varint] = _decode_varint_blocks(
        blocks.filter(is_varint), column_count
    )
    decompressed = dict(
        zip(np.flatnonzero(~is_varint), unpack_blocks(blocks.filter(~is_varint)))
    )
    for run, run_columns in decompressed.items():
        sizes[:, run] = list(map(len, run_columns))
    columns = [np.empty(total, np.int64) for total in sizes.sum(axis=1)]
    for i, (column, starts) in enumerate(zip(columns, sizes.cumsum(axis=1) - sizes)):
        column[_concat_ranges(starts[is_varint], sizes[i, is_varint])] = varint_columns[
            i
        ]
        for run, run_columns in decompressed.items():
            column[starts[run] : starts[run] + len(run_columns[i])] = run_columns[i]
    return columns, sizes


def runs_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort by shard, the distinct shards, and the run length of each."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    return order, *run_length_encode(shards[order])


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array of non-negative integers, and their counts."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def delta_encode(positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Delta-encode positions that ascend within each run, to keep the values small. Runs must be non-empty."""
    deltas = np.diff(positions, prepend=0)
    run_starts = sizes.cumsum() - sizes
    deltas[run_starts] = positions[run_starts]
    return deltas


def delta_decode(deltas: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    totals = deltas.cumsum()
    run_starts = sizes.cumsum() - sizes
    return totals - np.repeat(totals[run_starts] - deltas[run_starts], sizes)


def to_block_batch(
    batch: ArrayLike, shard: ArrayLike, blocks: pa.Array
) -> pa.RecordBatch:
    """Build a ``BLOCK_SCHEMA`` record batch. ``batch`` and ``shard`` are scalars or have one value per block."""
    batches, shards = (np.full(len(blocks), ids, np.int64) for ids in (batch, shard))
    return pa.record_batch({"batch": batches, "shard": shards, "block": blocks})


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())


def _encode_varint_blocks(columns: Sequence[np.ndarray], sizes: np.ndarray) -> pa.Array:
    """Encode each block as LEB128 varints (seven bits per byte): a zero marker, the column sizes, then the values."""
    bounds = np.append(0, (1 + len(columns) + sizes.sum(axis=0)).cumsum())
    values = np.zeros(bounds[-1], np.int64)
    cursors = bounds[:-1] + 1 + len(columns)
    for i, (column, run_sizes) in enumerate(zip(columns, sizes), 1):
        values[bounds[:-1] + i], values[_concat_ranges(cursors, run_sizes)] = (
            run_sizes,
            column,
        )
        cursors += run_sizes

    remaining = values.view(np.uint64)
    limits = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    offsets = np.append(
        0, (1 + np.searchsorted(limits, remaining, side="right")).cumsum()
    ).astype(np.int32)
    data = np.empty(offsets[-1], np.uint8)
    cursors = offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[cursors] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        cursors = cursors[has_more] + 1
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _decode_varint_blocks(
    blocks: pa.Array, column_count: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode ``_encode_varint_blocks`` output into columns and sizes. ``blocks`` must not be an array slice."""
    offsets = np.append(0, pc.binary_length(blocks).to_numpy().cumsum())
    data = np.frombuffer(blocks.buffers()[2] or b"", np.uint8, offsets[-1])
    starts = np.flatnonzero(np.roll(data <= 0x7F, 1))
    values = (data[starts] & 0x7F).astype(np.int64)
    pending = np.flatnonzero(data[starts] > 0x7F)
    byte_index = 1
    while len(pending):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 0x7F).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 0x7F]
        byte_index = byte_index + 1

    header_starts = np.searchsorted(starts, offsets[:-1]) + 1
    sizes = values[header_starts + np.arange(column_count)[:, None]]
    column_starts = header_starts + column_count + sizes.cumsum(axis=0) - sizes
    return [
        values[_concat_ranges(run_starts, run_sizes)]
        for run_starts, run_sizes in zip(column_starts, sizes)
    ], sizes


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            1, min_match=7
        )
    )


@cache
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
