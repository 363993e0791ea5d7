"""Packing of token sequences without padding: documents are cut into powers of two.

A document's length, written in binary, says which pieces it is cut into: 1,300 tokens make
pieces of 1,024, 256, 16 and 4. Each piece is a training sequence of its own, so none holds
text of two documents. Each task deals its pieces into one bucket for each length, and fills
batches from them, so a batch needs no padding either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.llm.batches import text_blocks
from skusync.llm.bpe import PART_CHARACTERS, binary_column, encoder

SEQUENCE_TOKENS = 2048
#: Tokens of a full batch.
BATCH_TOKENS = 1 << 16


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """The powers of two, largest first and none over ``longest``, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class LengthBuckets:
    """Deals pieces into buckets of equal length, each of which fills one batch after the other."""

    def __init__(self, batch_tokens: int):
        self.batch_tokens = batch_tokens
        self.held: dict[int, int] = {}

    def batches(self, lengths: np.ndarray) -> np.ndarray:
        """The number of each piece's batch: how many of its length came before, with the length's exponent in the last six bits."""
        numbers = np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            before = self.held.get(length, 0)
            numbers[own] = (before + np.arange(len(own))) // max(1, self.batch_tokens // length) << 6 | length.bit_length() - 1
            self.held[length] = before + len(own)
        return numbers


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, longest: int = SEQUENCE_TOKENS,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Cut every document's tokens, ``end_id`` last, into sequences whose lengths are powers of two.

    ``documents`` needs doc_id and text; other columns are left aside. Every row is packed, also
    repeated ones. Null counts as the empty text, of which only ``end_id`` remains. Returns one
    row for each piece: doc_id, start (how many of the document's tokens come before it), length,
    ids (little-endian unsigned 32-bit integers), doc_tokens (the document's length), sequence_id
    (unique), offset (where the piece begins in its sequence: always 0) and batch_id. Pieces that share
    a batch_id have the same length, and ``batch_tokens`` tokens together, or fewer in a task's last batch
    of a length.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, buckets = encoder(tokenizer), LengthBuckets(batch_tokens)
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for first, _, ends in text_blocks(texts, PART_CHARACTERS):
                rows = len(ends) - 1
                ids, offsets = bpe.encode([t or "" for t in texts.slice(first, rows).to_pylist()])
                ids = np.insert(ids, offsets[1:], end_id)
                tokens = np.diff(offsets) + 1
                pieces = [piece_lengths(n, longest) for n in tokens.tolist()]
                counts = np.fromiter(map(len, pieces), np.int64, rows)
                lengths = np.array([n for p in pieces for n in p], np.int64)
                edges = np.concatenate([[0], np.cumsum(lengths)])
                document = np.repeat(np.arange(rows), counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.slice(first, rows).take(pa.array(document)),
                    "start": pa.array(edges[:-1] - (np.cumsum(tokens) - tokens)[document]),
                    "length": pa.array(lengths),
                    "ids": binary_column(ids.astype("<u4"), edges * 4, pa.binary()),
                    "doc_tokens": pa.array(tokens[document]),
                    "batch": pa.array(buckets.batches(lengths)),
                })

    pieces = documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, batch bigint")
    task = F.shiftleft(F.spark_partition_id().cast("long"), 40)
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"), task.bitwiseOR(F.col("batch")).alias("batch_id"))


def write_length_buckets(pieces: DataFrame, folder: str) -> None:
    """Write packed pieces with one subfolder for each length, from which batches can be read."""
    pieces.write.partitionBy("length").parquet(folder)
