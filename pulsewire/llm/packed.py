"""Arrays of whole numbers as short byte strings, for columns that Spark shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones and so on, since the high ones are mostly zero."""
    return pa.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``packed`` holds."""
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1)
