"""Text quality by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of whole
documents.  Covariances are shrunk towards the pooled one and its diagonal,
so that a class with few documents or a constant statistic keeps a usable
one.  The score comes from the difference of the log densities, whose
Mahalanobis terms use Cholesky factors kept with the model.

Learning needs only sums over the labelled documents, which Spark adds up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What a document is measured by, in this order.
STATISTICS = [
    "characters", "lower_case", "upper_case", "digits", "spaces", "line_breaks", "symbols", "stops_and_commas",
    "words", "word_length", "distinct_words", "distinct_lines", "repeated_neighbours", "compressed",
]
#: Text is compressed piece by piece, so that a long one is measured like a short one.
PIECE = 1 << 14
SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'\"-" for b in range(256)])


def measure(text: str) -> list[float]:
    """The transformed statistics of one whole text; zeros for an empty one.

    Shares enter as square roots, which evens out their spread, and counts
    as logarithms.
    """
    data = text.encode("utf-8", "replace")
    if not data:
        return [0.0] * len(STATISTICS)
    n = len(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = text.split()
    total = max(1, len(words))
    lines = [x for x in text.split("\n") if x.strip()]
    pieces = range(0, n, PIECE)
    shares = [
        (counts[97:123].sum() + counts[128:].sum()) / n,
        counts[65:91].sum() / n,
        counts[48:58].sum() / n,
        counts[32] / n,
        counts[10] / n,
        counts[SYMBOL].sum() / n,
        (counts[44] + counts[46]) / n,
    ]
    return [
        np.log1p(n),
        *np.sqrt(shares),
        np.log1p(len(words)),
        np.log1p(sum(map(len, words)) / total),
        len(set(words)) / total * np.log1p(total),
        len(set(lines)) / max(1, len(lines)),
        np.sqrt(sum(a == b for a, b in zip(words, words[1:], strict=False)) / total),
        sum(len(zlib.compress(data[i : i + PIECE], 1)) for i in pieces) / (n + 12 * len(pieces)),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Array of the ``STATISTICS`` of each text; a null text counts as empty."""
    for batch in texts:
        yield pa.array([measure(t.as_py() or "") for t in batch], pa.list_(pa.float64()))


class Discriminant(NamedTuple):
    """For each class: mean, inverse Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray
    temper: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        density = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiteners, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) * self.temper, -500, 500)))


def fit(measured: DataFrame, label: str = "label", statistic: str = "statistics", shrink: float = 0.2, ridge: float = 0.02, temper: float = 0.5) -> Discriminant | None:
    """Learn from every labelled row; None unless both labels occur.

    ``shrink`` mixes each class's covariance with the pooled one, ``ridge``
    that with its diagonal.  ``temper`` flattens log-density differences,
    which correlated statistics make too sure.
    """
    size = len(STATISTICS)
    values = [F.col(statistic)[i] for i in range(size)]
    products = [F.sum(values[i] * values[j]) for i in range(size) for j in range(i, size)]
    rows = measured.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)), F.array(*map(F.sum, values)), F.array(*products)).collect()
    if len(rows) < 2:
        return None
    counts, means, spreads = [], [], []
    for _, n, sums, upper in sorted(rows):
        mean = np.array(sums) / n
        square = np.zeros((size, size))
        square[np.triu_indices(size)] = upper
        square = square + np.triu(square, 1).T
        counts.append(n)
        means.append(mean)
        spreads.append(square / n - np.outer(mean, mean))
    share = np.array(counts) / sum(counts)
    pooled = np.tensordot(share, spreads, 1)
    scale = np.diag(np.diag(pooled)) + 1e-6 * np.eye(size)
    pooled = (1 - ridge) * pooled + ridge * scale + 1e-6 * np.eye(size)
    factors = [np.linalg.cholesky((1 - shrink) * s + shrink * pooled) for s in spreads]
    offsets = np.log(share) - [np.log(np.diag(f)).sum() for f in factors]
    return Discriminant(np.array(means), np.array([np.linalg.inv(f) for f in factors]), offsets, temper)


def quality_of(model: Discriminant | None, measured: Column) -> Column:
    """Score from 0 to 1 for a column of ``statistics``; 0.5 when there was nothing to learn from."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(batch.flatten().to_numpy().reshape(-1, len(STATISTICS))), pa.float64())

    return score(measured)
