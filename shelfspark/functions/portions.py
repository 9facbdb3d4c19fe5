"""Chunked processing to bound a Python function's memory use regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def map_in_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, chunk_bytes: int
) -> pa.Array:
    """Apply ``func`` to ``texts`` in chunks of about ``chunk_bytes``, never splitting a text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // chunk_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return pa.concat_arrays(
        [func(texts[start:end]) for start, end in pairwise(boundaries)]
    )
