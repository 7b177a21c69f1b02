"""Patched frame-of-reference (PFOR) encoding of token ids (Zukowski et al., ICDE 2006).

Each block stores 128 unsigned 32-bit ids as deltas from their minimum, at a bit width that fits a
chosen percentile of them. An id that needs more bits is an exception, and its high bits are stored
separately as a patch:

    minimum (4 bytes) | width | exception count | bytes per patch (1 byte each)
    low `width` bits of each delta | exception positions (1 byte each) | exception patches

All values are little-endian. Encoding and decoding are vectorised, with one block per matrix row.
"""

import math

import numpy as np

from moodwire.llm.batches import enumerate_runs
from moodwire.llm.tokens import ID_TYPE

IDS_PER_BLOCK = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)

_WORD_BITS = 32


def encode(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. `ids` must fill a whole number of blocks."""
    blocks = ids.reshape(-1, IDS_PER_BLOCK)
    sorted_ids = np.sort(blocks, axis=1)
    minimum = sorted_ids[:, 0]
    width = _bit_length(
        sorted_ids[:, math.ceil(percentile * IDS_PER_BLOCK) - 1] - minimum
    )
    deltas = blocks - minimum[:, None]
    high_bits = deltas >> width[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(high_bits != 0), IDS_PER_BLOCK)

    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, width
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["patch"] = (_bit_length(sorted_ids[:, -1] - minimum) - width + 7) // 8
    sizes = _packed_end(headers) + headers["exceptions"] * (
        headers["patch"].astype(np.int64) + 1
    )
    offsets = np.cumsum(sizes) - sizes

    data = np.empty(sizes.sum(), np.uint8)
    _sliding_windows(data, HEADER_DTYPE.itemsize)[offsets] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bits in np.unique(width[width > 0]).tolist():
        mask = width == bits
        packed = _pack(deltas[mask] & ((1 << bits) - 1), bits)
        _sliding_windows(data, packed.shape[1])[
            offsets[mask] + HEADER_DTYPE.itemsize
        ] = packed
    position_offsets, patch_offsets, is_stored = _exception_layout(headers, offsets)
    data[position_offsets] = positions
    data[patch_offsets] = (
        high_bits[block_idx, positions]
        .astype(ID_TYPE)[:, None]
        .view(np.uint8)[is_stored]
    )
    return data, sizes


def decode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the ids from the blocks at the given byte `offsets` in `data`."""
    headers = _sliding_windows(data, HEADER_DTYPE.itemsize)[offsets].view(HEADER_DTYPE)[
        :, 0
    ]
    width = headers["width"]
    deltas = np.zeros((len(offsets), IDS_PER_BLOCK), ID_TYPE)
    for bits in np.unique(width[width > 0]).tolist():
        mask = width == bits
        packed = _sliding_windows(data, bits * IDS_PER_BLOCK // 8)[
            offsets[mask] + HEADER_DTYPE.itemsize
        ]
        deltas[mask] = _unpack(packed, bits)
    position_offsets, patch_offsets, is_stored = _exception_layout(headers, offsets)
    patches = np.zeros(is_stored.shape, np.uint8)
    patches[is_stored] = data[patch_offsets]
    block_idx = np.repeat(np.arange(len(offsets)), headers["exceptions"])
    deltas[block_idx, data[position_offsets]] |= (
        patches.view(ID_TYPE)[:, 0] << width[block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _packed_end(headers: np.ndarray) -> np.ndarray:
    return HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        IDS_PER_BLOCK // 8
    )


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a matrix view whose row `i` is the `length` bytes starting at offset `i`."""
    return np.lib.stride_tricks.sliding_window_view(
        data, length, writeable=data.flags.writeable
    )


def _exception_layout(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return offsets of exception positions and patch bytes, and a mask of stored patch bytes."""
    block_idx, exception_idx = enumerate_runs(headers["exceptions"])
    list_starts = (offsets + _packed_end(headers))[block_idx]
    patch_bytes = headers["patch"][block_idx]
    patch_starts = (
        list_starts + headers["exceptions"][block_idx] + exception_idx * patch_bytes
    )
    byte_idx = np.arange(ID_TYPE.itemsize)
    is_stored = byte_idx < patch_bytes[:, None]
    return (
        list_starts + exception_idx,
        (patch_starts[:, None] + byte_idx)[is_stored],
        is_stored,
    )


def _pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack each group of 32 values into `bits` words and return one row of bytes per block."""
    lanes = values.reshape(-1, _WORD_BITS).T.copy()
    words = np.zeros((bits, lanes.shape[1]), ID_TYPE)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, _WORD_BITS)
        words[word_idx] |= lane << shift
        if shift + bits > _WORD_BITS:
            words[word_idx + 1] |= lane >> (_WORD_BITS - shift)
    return words.T.copy().view(np.uint8).reshape(len(values), -1)


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    words = packed.view(ID_TYPE).reshape(-1, bits).T.copy()
    lanes = np.empty((_WORD_BITS, words.shape[1]), ID_TYPE)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, _WORD_BITS)
        lane[:] = words[word_idx] >> shift
        if shift + bits > _WORD_BITS:
            lane |= words[word_idx + 1] << (_WORD_BITS - shift)
    return (lanes & ((1 << bits) - 1)).T.reshape(-1, IDS_PER_BLOCK)
