"""Serialize numeric arrays as compressed binary values, for data too large to shuffle as individual rows."""

import numpy as np
import zstandard


def compress_array(values: np.ndarray) -> bytes:
    """Compress a 1-D array with Zstandard, splitting it into byte planes first so that similar bytes are adjacent."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_array(compressed: bytes, dtype: np.dtype | type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)
