"""NumPy arrays as compressed binary columns, for rows that hold many numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def packed_arrays(values: np.ndarray, bounds: np.ndarray, rising: bool = False) -> pa.Array:
    """The slices of ``values`` between ``bounds`` as a compressed binary column.

    Bytes of equal place come together, and of ``rising`` values only the
    steps are kept, so that the higher bytes take hardly any room.
    """
    codec, out = zstandard.ZstdCompressor(level=1), []
    for a, b in zip(bounds, bounds[1:]):
        own = np.diff(values[a:b], prepend=np.zeros(1, values.dtype)) if rising else values[a:b]
        out.append(codec.compress(own.view(np.uint8).reshape(len(own), values.itemsize).T.tobytes()))
    return pa.array(out, pa.binary())


def unpacked_arrays(column: pa.Array | pa.ChunkedArray, kind: str, rising: bool = False) -> list[np.ndarray]:
    """The slices again, as numbers of the same ``kind``."""
    codec, out = zstandard.ZstdDecompressor(), []
    for x in column:
        own = np.frombuffer(codec.decompress(x.as_buffer()), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]
        out.append(np.cumsum(own, dtype=kind) if rising else own)
    return out
