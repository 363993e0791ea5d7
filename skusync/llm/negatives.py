"""Hard negatives for contrastive training, found through rotated one-bit codes.

Each vector is turned by a fixed random rotation and coded by its signs, one bit for each dimension.
What that code leaves is coded by its signs again, five times over. With every code its alignment is
stored: how far the vector reaches in the code's direction. The inner product of two vectors is estimated
from the bits in which their codes differ, and by Cauchy and Schwarz's inequality the lengths of what
both codings leave bound the error. Only vectors whose interval reaches the scores asked for are
multiplied out, in whole numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skusync.session import ensure_checkpoint_dir

#: Codes for each vector. Each leaves about 0.6 of the length that the ones before left.
CODES = 5
#: Vectors, and vectors asked about, that one task compares at a time.
INDEX_BLOCK, ASKED_BLOCK = 1 << 14, 1 << 13
#: Candidates that are multiplied out first, to know which scores the others must reach.
FIRST_TRIED = 128
#: Scaled components must be smaller, so that products fit a long integer.
COMPONENT_LIMIT = 1 << 25
_ANY = (-(1 << 63), (1 << 63) - 1)
FOUND = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task. Dimensions are filled up to whole 64-bit words."""
    whole = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(13).normal(size=(whole, whole)))[0][:size]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (vector, code, word), the alignment of each, and the length that all of them leave."""
    rest = vectors @ rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(CODES):
        positive = rest >= 0
        alignment = np.abs(rest).mean(axis=1)
        rest -= np.where(positive, 1, -1) * alignment[:, None]
        codes.append(np.packbits(positive, axis=1).view(np.uint64))
        alignments.append(alignment)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


def numbers(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """A column of lists of equal lengths as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.array(column.flatten(), kind).reshape(len(column), -1)


class CodedVectors:
    """Vectors of a block with their codes, as the index stores them."""

    def __init__(self, rows: pa.Table):
        self.vectors = numbers(rows.column("vector"), np.int64)
        self.labels = np.array(rows.column("label").to_pylist(), object)
        bits = b"".join(rows.column("codes").to_pylist())
        self.codes = np.frombuffer(bits, np.uint64).reshape(len(rows), CODES, -1).transpose(1, 2, 0).copy()
        lengths = numbers(rows.column("lengths"), np.float32)
        self.alignments, self.rest, self.length = lengths[:, :CODES].T.copy(), lengths[:, CODES], lengths[:, CODES + 1]

    def estimates(self, other: CodedVectors, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of the vectors in ``part`` with all of ``other``, and how far they may be off."""
        bits = 64 * self.codes.shape[1]
        total = np.zeros((len(self.length[part]), len(other.length)), np.float32)
        for own, alignment in zip(self.codes[:, :, part], self.alignments[:, part]):
            differing = np.zeros_like(total)
            for codes, weight in zip(other.codes, other.alignments):
                for mine, theirs in zip(own, codes):
                    differing += np.bitwise_count(mine[:, None] ^ theirs) * weight
            total += alignment[:, None] * (bits * other.alignments.sum(axis=0) - 2 * differing)
        # <a, b> is <a', b'> + <a, rest of b> + <rest of a, b'>, where a' and b' are what the codes say.
        length, rest = self.length[part][:, None], self.rest[part][:, None]
        error = length * other.rest + rest * (other.length + other.rest)
        return total, error * 1.001 + 1e-4 * length * other.length + 1


def best_in_ranges(estimate: np.ndarray, error: np.ndarray, exact, ranges: list[tuple[int, int]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that can be among the best ``count`` of any range of scores, and their exact scores."""
    most = max(high for _, high in ranges)
    likely = np.where(estimate <= most, estimate, -np.inf)
    tried = np.argpartition(likely, -FIRST_TRIED)[-FIRST_TRIED:] if len(likely) > FIRST_TRIED else np.arange(len(likely))
    scores = exact(tried)
    least = []
    for low, high in ranges:
        inside = np.sort(scores[(scores >= low) & (scores <= high)])
        least.append(int(inside[-count]) if len(inside) >= count else low)
    left = np.flatnonzero((estimate + error >= min(least)) & (estimate - error <= most))
    return left, exact(left)


def search_block(index: pa.Table, asked: pa.Table, same_label: bool, count: int, between: tuple[int, int] | None) -> pa.Table:
    """For each vector asked about and each of its reference scores, the best ``count`` of a block of the index."""
    out: dict[str, list] = {"entry": [], "reference": [], "found": []}
    if len(index) and len(asked):
        own, other = CodedVectors(asked), CodedVectors(index)
        ids = index.column("ids").to_pylist()
        smallest = np.array([i[0] for i in ids])
        step = max(1, (1 << 16) // len(ids))
        references = asked.column("references").to_pylist()
        entries = asked.column("entry").to_pylist()
        for begin in range(0, len(entries), step):
            estimates, errors = own.estimates(other, slice(begin, begin + step))
            for i, estimate, error in zip(range(begin, begin + step), estimates, errors):
                allowed = np.flatnonzero((other.labels == own.labels[i]) == same_label)
                asked_for = {r: _ANY if between is None else (-(-between[0] * r // 100), between[1] * r // 100) for r in references[i]}
                asked_for = {r: (low, high) for r, (low, high) in asked_for.items() if low <= high}
                if not len(allowed) or not asked_for:
                    continue
                left, scores = best_in_ranges(estimate[allowed], error[allowed], lambda at: other.vectors[allowed[at]] @ own.vectors[i],
                                              list(asked_for.values()), count)
                left = allowed[left]
                for reference, (low, high) in asked_for.items():
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    inside = inside[np.lexsort((smallest[left[inside]], -scores[inside]))[:count]]
                    found = heapq.nsmallest(count, ((-s, v) for s, at in zip(scores[inside].tolist(), left[inside].tolist()) for v in ids[at]))
                    if found:
                        out["entry"].append(entries[i])
                        out["reference"].append(reference)
                        out["found"].append([{"score": -s, "vec_id": v} for s, v in found])
    return pa.table({"entry": pa.array(out["entry"], pa.int64()), "reference": pa.array(out["reference"], pa.int64()), "found": pa.array(out["found"], FOUND)})


def search(index: DataFrame, asked: DataFrame, same_label: bool, count: int, between: tuple[int, int] | None = None) -> DataFrame:
    """The best ``count`` vectors of ``index`` for each of ``asked``: entry, reference, place, vec_id, score.

    Both are divided into blocks, and each block of one meets each of the other; where labels must be equal,
    only blocks of one label do.
    """
    # Without labels there is one room; Spark must not see that its number is constant, or it plans a cross join.
    room = F.xxhash64("label") if same_label else F.pmod(F.xxhash64("label"), F.lit(1).cast("long"))
    # Both may come from one table; new names for the columns of one side tell them apart.
    index, asked = index.withColumn("room", room), asked.select(*[F.col(c).alias(c) for c in asked.columns], room.alias("room"))

    def parts(rows: DataFrame, block: int, name: str) -> DataFrame:
        return rows.groupBy("room").agg(F.ceil(F.count("*") / block).alias(name))

    sizes = parts(index, INDEX_BLOCK, "index_part").join(parts(asked, ASKED_BLOCK, "asked_part"), "room")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(sizes, "room").withColumn(own, F.pmod(F.xxhash64("entry"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    keys = ("room", "index_part", "asked_part")
    found = (spread(index, "index_part", "asked_part").groupBy(*keys).cogroup(spread(asked, "asked_part", "index_part").groupBy(*keys))
             .applyInArrow(lambda mine, other: search_block(mine, other, same_label, count, between),
                           "entry bigint, reference bigint, found array<struct<score: bigint, vec_id: bigint>>"))
    best = Window.partitionBy("entry", "reference").orderBy(F.desc("score"), "vec_id")
    return found.select("entry", "reference", F.inline("found")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= count)


def usable_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector in whole numbers, one row for each vec_id."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fits: Column = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x * scale) < COMPONENT_LIMIT))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits & (F.size("embedding") > 0))
    rows = rows.select("vec_id", "label", scaled.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def mine_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   between: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest of other labels.

    ``embeddings`` needs vec_id, label and embedding (an array of numbers), ``anchors`` the vec_id of those to
    search for; other columns are left aside. Scores are inner products of the vectors multiplied by ``scale``
    and rounded down; ties go to smaller ids. A negative's score must lie ``between`` these percentages of the
    positive's, so a positive below zero has none. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score, with fewer rows where there are fewer vectors.

    Vectors without an id or a label take no part, nor do those that are null or empty, not of the usual length,
    or hold nulls, non-finite numbers or numbers from COMPONENT_LIMIT / ``scale`` on. Of rows that repeat a vec_id,
    that with the smallest label, then vector, counts.

    Vectors that are equal and have the same label are one entry of the index, with as many of their smallest ids as
    a result can hold, so a vector that fills a third of the table is compared once.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = usable_vectors(embeddings, scale).checkpoint()
    held = max(positives, negatives) + 1  # an anchor finds itself too
    by_vector = Window.partitionBy("label", "vector").orderBy("vec_id")
    distinct = (rows.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= held)
                .groupBy("label", "vector").agg(F.min("vec_id").alias("entry"), F.array_sort(F.collect_list("vec_id")).alias("ids")))

    def add_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = numbers(batch.column("vector"), np.float64)
            codes, alignments, rest = encode(vectors)
            lengths = np.column_stack([alignments, rest, np.linalg.norm(vectors, axis=1)])
            yield (batch.append_column("codes", pa.array([c.tobytes() for c in codes], pa.binary()))
                   .append_column("lengths", pa.array(lengths.tolist(), pa.list_(pa.float64()))))

    label = dict(rows.dtypes)["label"]
    index = distinct.mapInArrow(add_codes, f"label {label}, vector array<bigint>, entry bigint, ids array<bigint>, "
                                           "codes binary, lengths array<double>").checkpoint()
    asked = (rows.join(anchors.select("vec_id").distinct(), "vec_id").join(index.select("label", "vector", "entry"), ["label", "vector"])
             .select(F.col("vec_id").alias("anchor_id"), "entry").checkpoint())
    searched = index.join(asked.select("entry").distinct(), "entry", "left_semi")
    nearest = search(index, searched.withColumn("references", F.array(F.lit(0).cast("long"))), True, positives + 1)
    order = Window.partitionBy("anchor_id").orderBy("place")
    pairs = (asked.join(nearest, "entry").where("vec_id != anchor_id").withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= positives).select("anchor_id", "entry", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
             .checkpoint())
    references = pairs.groupBy("entry").agg(F.collect_set("positive_score").alias("references"))
    found = search(index, index.join(references, "entry"), False, negatives, between)
    return pairs.join(found.withColumnRenamed("reference", "positive_score"), ["entry", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
