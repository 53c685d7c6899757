"""Compress slices of integer columns into a binary column.

Spark shuffles array elements at full width, and its default codec compresses small integers
poorly. Splitting IDs and counts into byte planes before applying zstd more than halves their size.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthscore.llm.arrays import sizes_to_offsets

COMPRESSED_SCHEMA = "records int, widths array<tinyint>, data binary"

_MIN_COMPRESSION_BYTES = 256
_DTYPE_BY_WIDTH = {0: np.uint8, 1: np.uint8, 2: np.uint16, 3: np.uint32, 4: np.uint32}


def compress(
    keys: np.ndarray, values: Sequence[np.ndarray], offsets: np.ndarray
) -> dict:
    """Return the ``COMPRESSED_SCHEMA`` columns, one row per slice. Ascending keys compress best."""
    keys, sizes = _as_uint64(keys), np.diff(offsets)
    deltas = keys
    if keys.any():
        deltas = np.diff(keys.astype(np.uint64, copy=False), prepend=np.uint64(0))
        deltas[offsets[:-1]] = keys[offsets[:-1]]
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    widths = []
    byte_planes = [pa.repeat(b"", len(sizes))]
    for column in map(_as_uint64, (deltas, *values)):
        max_value = int(column.max(initial=0))
        column = column.astype(np.min_scalar_type(max_value), copy=False)
        widths.append((max_value.bit_length() + 7) // 8)
        for byte_index in range(widths[-1]):
            column = column >> 8 if byte_index else column
            buffers = [
                None,
                offsets_buffer,
                pa.py_buffer(np.ascontiguousarray(column, np.uint8)),
            ]
            byte_planes.append(pa.Array.from_buffers(pa.binary(), len(sizes), buffers))
    codec = pa.Codec("zstd", 1)
    data = pc.binary_join_element_wise(*byte_planes, b"")
    all_widths = pa.FixedSizeListArray.from_arrays(
        np.tile(widths, len(sizes)), len(widths)
    )
    return {
        "records": sizes,
        "widths": all_widths.cast(pa.list_(pa.int8())),
        "data": _apply_codec(
            data, sizes * sum(widths), lambda buffer, _: codec.compress(buffer)
        ),
    }


def decompress(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decompress all slices and return their keys and values, concatenated in row order.

    Each value column uses the narrowest dtype that fits.
    """
    if not table.num_rows:
        return np.zeros(0, np.uint64), []
    sizes = table["records"].to_numpy()
    all_widths = pc.list_flatten(table["widths"]).to_numpy().reshape(len(sizes), -1).T
    record_bytes = all_widths.sum(axis=0)
    slices = table["data"].cast(pa.binary()).combine_chunks()
    data = _apply_codec(
        slices, sizes * record_bytes, pa.Codec("zstd").decompress
    ).buffers()[2]
    # Each slice has one plane per record byte. Narrower slices are padded with zero planes.
    byte_planes = _pieces(data, np.repeat(sizes, record_bytes))
    padding_indices = len(byte_planes) + np.arange(len(sizes))
    if np.ptp(all_widths, axis=1).any():
        byte_planes = pa.concat_arrays(
            [byte_planes, _pieces(bytes(sizes.sum()), sizes)]
        )
    cursor = sizes_to_offsets(record_bytes)[:-1]
    columns = []
    for widths in all_widths:
        column = np.zeros(sizes.sum(), _DTYPE_BY_WIDTH.get(widths.max(), np.int64))
        for byte_index in reversed(range(widths.max())):
            plane = byte_planes.take(
                np.where(byte_index < widths, cursor + byte_index, padding_indices)
            ).buffers()[2]
            column |= np.frombuffer(plane, np.uint8, len(column))
            if byte_index:
                column <<= 8
        columns.append(column)
        cursor += widths
    if not all_widths[0].any():
        return np.broadcast_to(np.uint64(0), sizes.sum()), columns[1:]
    deltas = columns[0].astype(np.uint64)
    slice_starts = sizes_to_offsets(sizes)[:-1]
    deltas[slice_starts[1:]] -= np.add.reduceat(deltas, slice_starts)[:-1]
    return np.cumsum(deltas, out=deltas), columns[1:]


def _as_uint64(column: np.ndarray) -> np.ndarray:
    if column.dtype.kind == "u":
        return column
    return column.astype(np.int64, copy=False).view(np.uint64)


def _pieces(data: pa.Buffer | bytes, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _apply_codec(
    slices: pa.Array, raw_sizes: np.ndarray, codec_fn: Callable[..., pa.Buffer]
) -> pa.Array:
    """Compress or decompress slices whose raw size is at least ``_MIN_COMPRESSION_BYTES``."""
    is_large = raw_sizes >= _MIN_COMPRESSION_BYTES
    outputs = [
        codec_fn(slices[row].as_buffer(), raw_sizes[row])
        for row in np.flatnonzero(is_large)
    ]
    output_sizes = np.array([len(buffer) for buffer in outputs], np.int64)
    outputs = _pieces(b"".join(outputs), output_sizes).cast(pa.binary())
    return (
        outputs if is_large.all() else pc.replace_with_mask(slices, is_large, outputs)
    )
