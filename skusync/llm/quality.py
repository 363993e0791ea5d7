"""Quality of texts by a regularised quadratic discriminant over their statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skusync.llm.batches import id_type, text_blocks
from skusync.session import ensure_checkpoint_dir

UPPER, LOWER, DIGIT, BLANK, SYMBOL = range(5)
PUNCTUATION = ".,;:'\"?-()"
#: For each statistic, what prose usually has, and the length at which a text's own share counts as much.
TYPICAL = {"symbols": (3e-4, 400), "capitals": (0.017, 200), "repeats": (0.005, 50),
           "digits": (4e-4, 400), "word_length": (5.0, 20), "variety": (0.9, 50)}
#: How fast the share of distinct words falls as texts grow.
VARIETY_FALL = 0.25
#: Added to each variance, so that a statistic that never varies does no harm.
LEAST_VARIANCE = 1e-3


def _byte_kinds() -> np.ndarray:
    """One column for each kind of byte; bytes of non-ASCII characters count as lower-case letters."""
    kinds = np.zeros((256, 5))
    for byte in range(256):
        c = chr(byte)
        if byte >= 0x80 or c.islower():
            kinds[byte, LOWER] = 1
        elif c.isupper():
            kinds[byte, UPPER] = 1
        elif c.isdigit():
            kinds[byte, DIGIT] = 1
        elif c.isspace():
            kinds[byte, BLANK] = 1
        elif c not in PUNCTUATION:
            kinds[byte, SYMBOL] = 1
    return kinds


BYTE_KINDS = _byte_kinds()


def text_statistics(text: bytes) -> list[float]:
    """Logarithms of the shares named in ``TYPICAL``; short texts are drawn towards usual prose."""
    upper, lower, digits, _, symbols = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_KINDS
    words = text.split()
    letters, n_words = upper + lower, len(words)
    counts = {"symbols": (symbols, len(text)), "capitals": (upper, letters),
              "repeats": (sum(map(eq, words, words[1:])), n_words), "digits": (digits, len(text)),
              "word_length": (letters, n_words), "variety": (len(set(words)), n_words)}
    shares = {k: (part + usual * weight) / (whole + weight)
              for k, (usual, weight) in TYPICAL.items() for part, whole in [counts[k]]}
    shares["variety"] *= (1 + n_words / 100) ** VARIETY_FALL
    return np.log(list(shares.values())).tolist()


def statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text; null counts as empty."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(data[a:b].tobytes())
                     for _, data, ends in text_blocks(batch.column("text"))
                     for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "stats": pa.array(found, pa.list_(pa.float64()))})

    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type(documents)}, stats array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes, each as its mean, inverse Cholesky factor and constant log term."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> QuadraticDiscriminant:
        """``sums`` and ``products`` add up each class's statistics and their outer products."""
        means, factors, constants = [], [], []
        for n, total, outer in zip(counts, sums, products):
            mean = total / n
            covariance = outer / n - np.outer(mean, mean)
            variances = np.maximum(np.diag(covariance), 0)
            covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(variances) + LEAST_VARIANCE * np.eye(len(mean))
            factor = np.linalg.cholesky(covariance)
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            constants.append(np.log(n / counts.sum()) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(factors), np.array(constants))

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """The probability of class 1, from the difference of the classes' log densities."""
        zero, one = (c - 0.5 * (((stats - m) @ f.T) ** 2).sum(axis=1)
                     for m, f, c in zip(self.means, self.factors, self.constants))
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def fit_discriminant(stats: DataFrame, labels: DataFrame, shrinkage: float) -> QuadraticDiscriminant | float:
    """Fit both classes on all labelled rows; only sums leave the executors.

    Where labels name fewer than two classes there is nothing to tell apart, and the result is the
    smoothed share of class 1.
    """
    size = len(TYPICAL)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = (stats.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").groupBy("quality")
            .agg(F.count("*").alias("n"), *[F.sum(F.col("stats")[i]).alias(f"s{i}") for i in range(size)],
                 *[F.sum(F.col("stats")[i] * F.col("stats")[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect())
    by_class = {r["quality"]: r for r in rows}
    if len(by_class) < 2:
        ones, n = sum(r["n"] * r["quality"] for r in rows), sum(r["n"] for r in rows)
        return (ones + 1) / (n + 2)
    both = [by_class[0], by_class[1]]
    products = np.array([[[r[f"p{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)] for r in both])
    sums = np.array([[r[f"s{i}"] for i in range(size)] for r in both])
    return QuadraticDiscriminant.from_moments(np.array([r["n"] for r in both], float), sums, products, shrinkage)


def quality_scores(documents: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """Score each whole text: the higher, the likelier it has ``quality`` 1.

    ``documents`` needs doc_id (bigint or binary) and text, ``labels`` doc_id and quality; other columns are left aside,
    and labels that are null or neither 0 nor 1 teach nothing. Returns one row for each row of
    ``documents``: doc_id and score (0 to 1). Null texts count as empty ones, which score as short
    prose does.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    stats = statistics(documents).checkpoint()
    model = fit_discriminant(stats, labels, shrinkage)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column("stats").flatten()).reshape(-1, len(TYPICAL))
            found = np.full(len(values), model) if isinstance(model, float) else model.scores(values)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(found)})

    return stats.mapInArrow(score, f"doc_id {id_type(documents)}, score double")
