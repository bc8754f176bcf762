"""Integers as byte or bit planes, each compressed on its own.

The values of a block are transposed, so that the first plane holds the lowest byte (or bit) of every
value, the next plane the next one, and so on. High planes of small numbers are all zero and vanish.
"""

from __future__ import annotations

import numpy as np
import zstandard

BLOCK = 1 << 16


def split(values: np.ndarray, bits: bool = False, level: int = 3) -> list[bytes]:
    """Compressed planes of a block of unsigned integers, lowest first."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    packed = np.ascontiguousarray(rows.T)
    if bits:
        packed = np.packbits(np.unpackbits(packed[:, :, None], axis=2, bitorder="little")
                             .transpose(0, 2, 1).reshape(8 * values.itemsize, -1), axis=1)
    compressor = zstandard.ZstdCompressor(level=level)
    return [compressor.compress(plane.tobytes()) for plane in packed]


def join(planes: list[bytes], count: int, kind: type = np.uint32, bits: bool = False) -> np.ndarray:
    """The block that ``split`` took apart."""
    expand = zstandard.ZstdDecompressor()
    size = np.dtype(kind).itemsize
    packed = np.stack([np.frombuffer(expand.decompress(x), np.uint8) for x in planes])
    if bits:
        packed = np.packbits(np.unpackbits(packed, axis=1, count=count).reshape(size, 8, count)
                             .transpose(0, 2, 1), axis=2, bitorder="little")[:, :, 0]
    return np.ascontiguousarray(packed.T).view(kind).reshape(count)
