"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. A block stores its minimum and the low ``width`` bits of each value's delta from
that minimum. The width is chosen to fit a percentile of the block, so a few outliers do not inflate it. Values that
do not fit are exceptions: their high bits are stored separately and patched in on decoding. Block layout, in bytes:

    4               minimum, little-endian
    1, 1, 1         bit width, exception count, and bytes of high bits per exception
    16 * width      bit planes, lowest bit first; each holds one bit of all 128 values, first value in the lowest bit
    1 each          exception positions within the block, ascending
    0 to 4 each     exception high bits, little-endian

The last block is padded with its minimum. Blocks vary in size, so they come with an index of start offsets.
"""

import math

import numpy as np

BLOCK_SIZE = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8

# Bounds working memory regardless of input size.
_BLOCK_BATCH_SIZE = 1024


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the bytes and an index of block start offsets plus the end offset."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    n_padding = -len(values) % BLOCK_SIZE
    padding = np.full(n_padding, values[n_padding - BLOCK_SIZE :].min())
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    rank = math.ceil(percentile * BLOCK_SIZE / 100) - 1
    batches = [
        _pack_blocks(blocks[i : i + _BLOCK_BATCH_SIZE], rank)
        for i in range(0, len(blocks), _BLOCK_BATCH_SIZE)
    ]
    buffers, sizes = zip(*batches, strict=True)
    return b"".join(buffers), np.cumsum(np.concatenate([[0], *sizes]))


def unpack(buffer: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, which must not be empty. Other blocks are not read."""
    buffer = np.frombuffer(buffer, np.uint8)
    batches = [
        starts[i : i + _BLOCK_BATCH_SIZE]
        for i in range(0, len(starts), _BLOCK_BATCH_SIZE)
    ]
    return np.concatenate(
        [_unpack_blocks(buffer, batch.astype(np.int64)) for batch in batches],
        dtype="<u4",
    )


def _pack_blocks(blocks: np.ndarray, rank: int) -> tuple[bytes, np.ndarray]:
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    width = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> width[:, None].astype(np.uint32)
    block_ids, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    n_exceptions = np.bincount(block_ids, minlength=len(blocks))
    high_bytes = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    sizes = _HEADER.itemsize + _PLANE_BYTES * width + n_exceptions * (1 + high_bytes)
    starts = np.cumsum(sizes) - sizes

    headers = np.rec.fromarrays([minimum, width, n_exceptions, high_bytes], _HEADER)
    planes = np.zeros((len(blocks), width.max(), _PLANE_BYTES), np.uint8)
    delta_bytes = [
        (deltas >> shift).astype(np.uint8) for shift in range(0, width.max(), 8)
    ]
    for bit in range(width.max()):
        planes[:, bit] = np.packbits(
            delta_bytes[bit // 8] & (1 << bit % 8), bitorder="little"
        ).reshape(len(blocks), -1)

    buffer = np.empty(sizes.sum(), np.uint8)
    plane_idx, position_idx, high_idx = _section_indices(starts, headers)
    buffer[_concat_ranges(starts, _HEADER.itemsize)] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    buffer[plane_idx] = planes[_prefix_mask(width, width.max())].ravel()
    buffer[position_idx] = positions
    buffer[high_idx] = (
        high_bits[block_ids, positions]
        .astype("<u4")
        .view(np.uint8)[_prefix_mask(high_bytes[block_ids], 4).ravel()]
    )
    return buffer.tobytes(), sizes


def _unpack_blocks(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    headers = buffer[_concat_ranges(starts, _HEADER.itemsize)].view(_HEADER)
    plane_idx, position_idx, high_idx = _section_indices(starts, headers)
    width = headers["width"]
    planes = np.zeros((len(starts), width.max(), _PLANE_BYTES), np.uint8)
    planes[_prefix_mask(width, width.max())] = buffer[plane_idx].reshape(
        -1, _PLANE_BYTES
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for shift in range(0, width.max(), 8):
        bits = np.unpackbits(
            planes[:, shift : shift + 8].swapaxes(0, 1), bitorder="little"
        ).reshape(-1, *deltas.shape)
        deltas |= (
            sum(plane * (1 << bit) for bit, plane in enumerate(bits)).astype(np.uint32)
            << shift
        )

    block_ids = np.repeat(np.arange(len(starts)), headers["n_exceptions"])
    high_bits = np.zeros(len(block_ids), "<u4")
    high_bits.view(np.uint8)[
        _prefix_mask(headers["high_bytes"][block_ids], 4).ravel()
    ] = buffer[high_idx]
    deltas[block_ids, buffer[position_idx]] |= high_bits << width[block_ids]
    return (deltas + headers["minimum"][:, None]).ravel()


def _section_indices(starts: np.ndarray, headers: np.ndarray) -> list[np.ndarray]:
    """Return the byte indices of the blocks' bit planes, exception positions and exception high bits."""
    width, n_exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    sizes = np.array([_PLANE_BYTES * width, n_exceptions, n_exceptions * high_bytes])
    return list(
        map(
            _concat_ranges,
            starts + _HEADER.itemsize + np.cumsum(sizes, axis=0) - sizes,
            sizes,
        )
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    sizes = np.broadcast_to(sizes, starts.shape)
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _prefix_mask(counts: np.ndarray, row_length: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``counts[i]`` elements of row ``i``."""
    return np.arange(row_length) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
