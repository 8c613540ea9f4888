"""Handle the texts of an Arrow batch in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(texts: pa.Array, most_bytes: int = 16_000_000) -> Iterator[pa.Array]:
    """Slices of a column of texts that hold about ``most_bytes`` each, or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])
