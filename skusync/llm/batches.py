"""Text columns of Arrow batches as flat byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``block_bytes``.

    Row ``first + i`` of the column is ``bytes[offsets[i]:offsets[i + 1]]``. A null is an
    empty text. A text is never divided: one longer than the limit is a block of its own.
    """
    column = column.fill_null("").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def id_type(documents: DataFrame) -> str:
    """The type of doc_id in results: binary keys stay binary."""
    return "binary" if dict(documents.dtypes)["doc_id"] == "binary" else "bigint"


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices that walk through each run [start, start + length), one run after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
