"""Whitening of vectors by an incremental eigendecomposition.

1. Exact sums give the mean of every dimension.
2. Tasks keep the spectrum (eigenvalues and eigenvectors) of the scatter of
   the rows that they have read.  A block of centred rows is first reduced to
   at most as many rows as it has dimensions, with the same scatter, and each
   of these is a rank-one update of the spectrum: the new eigenvalues are the
   roots of the secular equation, after deflation of those that don't move.
3. Spectra are combined some at a time, adding the components of one to
   another by further rank-one updates, until one is left.
4. One more pass over the vectors projects them on its components and corrects
   what rounding left (Rayleigh-Ritz): the scatter of the projections is
   nearly diagonal, and its own eigenvectors turn the components into place.

What tasks return and the driver holds is a square matrix of the dimensions,
however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriform.llm.common import stored

#: Vector entries become whole numbers: their multiple of this, rounded down, plus an offset.
STEPS, OFFSET = 1024, 100_000
#: Entries beyond this count as this, so that sums stay whole numbers.
LARGEST = 2.0**30
#: Rows that are reduced together, and spectra that one task combines.
BLOCK, FAN_IN = 4096, 16
EPS = np.finfo(np.float64).eps
#: A share of all variance below which a component has none.
FLAT = 1e-12


def secular_roots(d: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of 1 + sum(weight / (d - x)) = 0 for ascending ``d``, one above each of them.

    A root is returned as the number of the nearest pole and the distance
    from it, so that its distance from every pole is precise however close
    they are.  Steps fit a fraction to the poles on either side of the root;
    a step that leaves the known bounds is replaced by bisection.
    """
    k = np.arange(len(d))
    last = k == len(d) - 1
    # The last root has no pole above it; it is at most the sum of all weights away.
    gap = np.append(np.diff(d), 2 * weight.sum())
    middle = 1 + (weight / (d - d[:, None] - gap[:, None] / 2)).sum(axis=1)
    near = np.where(~last & (middle < 0), k + 1, k)
    low, high = np.where(near == k, 0.0, -gap / 2), np.where(near == k, np.where(last, gap, gap / 2), 0.0)
    poles = d - d[near][:, None]
    below = k <= k[:, None]
    a, b = poles[k, k], np.where(last, 1.0, poles[k, np.minimum(k + 1, len(d) - 1)])
    x = (low + high) / 2
    with np.errstate(all="ignore"):
        for _ in range(80):
            part = weight / (poles - x[:, None])
            f = 1 + part.sum(axis=1)
            found = np.abs(f) <= EPS * len(d) * (1 + np.abs(part).sum(axis=1))
            if found.all():
                break
            low, high = np.where(f < 0, x, low), np.where(f > 0, x, high)
            # f is near c + s / (a - x) + t / (b - x), s and t taking the slopes of either side.
            slope = part / (poles - x[:, None])
            s, t = (slope * below).sum(axis=1) * (a - x) ** 2, (slope * ~below).sum(axis=1) * (b - x) ** 2
            c = f - s / (a - x) - t / (b - x)
            m, q = c * (a + b) + s + t, c * a * b + s * b + t * a
            root = np.sqrt(np.maximum(m * m - 4 * c * q, 0.0))
            one, other = 2 * q / (m + root), (m + root) / (2 * c)
            one, other = np.where(m > 0, one, (m - root) / (2 * c)), np.where(m > 0, other, 2 * q / (m - root))
            one = np.where(last, a + s / c, one)
            inside = lambda y: (y > low) & (y < high)
            x = np.where(found, x, np.where(inside(one), one, np.where(inside(other) & ~last, other, (low + high) / 2)))
    return near, x


def rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of a matrix plus the outer product of ``v`` with itself; ``values`` ascend."""
    z = vectors.T @ v
    size = values[-1] + z @ z
    if not size > 0:
        return values, vectors
    d, q = values.copy(), vectors.copy()
    # Deflation: of equal eigenvalues only one direction moves, and a direction without a share in v stays.
    for i in np.flatnonzero(np.diff(d) <= 8 * EPS * size):
        r = np.hypot(z[i], z[i + 1])
        if r > 0:
            c, s = z[i + 1] / r, z[i] / r
            q[:, i], q[:, i + 1] = c * q[:, i] - s * q[:, i + 1], s * q[:, i] + c * q[:, i + 1]
            z[i], z[i + 1] = 0.0, r
    moving = np.flatnonzero(np.abs(z) > EPS * np.sqrt(size))
    if len(moving):
        poles = d[moving]
        near, shift = secular_roots(poles, z[moving] ** 2)
        apart = poles[:, None] - poles[near] - shift  # pole i minus root j
        # Shares for which the roots found are exact, so that eigenvectors stay at right angles.
        others = ~np.eye(len(poles), dtype=bool)
        ratio = np.divide(apart, poles[:, None] - poles, out=-apart, where=others)
        turn = (np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z[moving]))[:, None] / apart
        d[moving] = poles[near] + shift
        q[:, moving] = q[:, moving] @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(d, kind="stable")
    return d[order], q[:, order]


def updated(state: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum after a rank-one update for each row."""
    for v in rows:
        state = rank_one(*state, v)
    return state


def whole_numbers(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors of ``dims`` entries as rows of whole numbers."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.floor(np.clip(x, -LARGEST, LARGEST) * STEPS).astype(np.int64) + OFFSET


def merged(vectors: DataFrame, dims: int, first: Callable, merge: Callable) -> np.ndarray:
    """One array from all rows: ``first`` takes an array (None to begin) and a block of rows, ``merge`` two arrays.

    Each task makes one array, and arrays meet ``FAN_IN`` at a time until one
    is left.
    """

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                state = first(state, whole_numbers(batch["vector"].slice(at, BLOCK), dims))
        if state is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "array": [state]})

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        arrays = [a.values.to_numpy() for a in table["array"]]
        state = arrays[0]
        for other in arrays[1:]:
            state = merge(state, other)
        return pa.table({"part": [table["part"][0].as_py() // FAN_IN], "array": [state]})

    found = stored(vectors.select("vector").mapInArrow(begin, "part long, array array<double>"), "arrays")
    while found.count() > 1:
        grouped = found.groupBy(F.floor(F.col("part") / FAN_IN))
        found = stored(grouped.applyInArrow(meet, found.schema), "arrays")
    return np.array(found.first()["array"])


def sums(vectors: DataFrame, dims: int) -> list[int]:
    """The exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, np.int64)
        for batch in batches:
            total += whole_numbers(batch["vector"], dims).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(dims), "total": total})

    found = vectors.select("vector").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    return [r["total"] for r in found.orderBy("at").collect()]


def directions(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, of the scatter of ``vectors`` around ``mean``."""
    dims = len(mean)
    pack = lambda state: np.concatenate([state[0], state[1].reshape(-1)])
    unpack = lambda array: (array[:dims], array[dims:].reshape(dims, dims))

    def take(array: np.ndarray | None, x: np.ndarray) -> np.ndarray:
        centred = x - mean
        state = (np.zeros(dims), np.eye(dims)) if array is None else unpack(array)
        return pack(updated(state, np.linalg.qr(centred, mode="r") if len(x) > dims else centred))

    def merge(array: np.ndarray, other: np.ndarray) -> np.ndarray:
        values, vecs = unpack(other)
        return pack(updated(unpack(array), (vecs * np.sqrt(np.maximum(values, 0.0))).T))

    return unpack(merged(vectors, dims, take, merge))[1]


def principal_components(vectors: DataFrame, n: int, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit components, as columns, of ``n`` vectors."""
    dims = len(mean)
    basis = directions(vectors, mean)

    def scatter(array: np.ndarray | None, x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return (y.T @ y).reshape(-1) + (0.0 if array is None else array)

    projected = merged(vectors, dims, scatter, np.add).reshape(dims, dims) / n
    values, turn = np.linalg.eigh((projected + projected.T) / 2)
    components = basis @ turn[:, ::-1]
    return values[::-1], components / np.linalg.norm(components, axis=0)


def whitened_alike(usable: DataFrame, n: int, dims: int, most: int) -> DataFrame:
    """:func:`whitened` for ``n`` vectors of ``dims`` entries each."""
    total = np.array(sums(usable, dims), np.int64)
    mean = total / n
    values, components = principal_components(usable, n, mean)
    kept, trace = min(most, dims), max(values.sum(), 0.0)
    varied = values[:kept] > FLAT * trace
    scale = components[:, :kept] / np.sqrt(np.where(varied, values[:kept], np.inf))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch["vector"], dims)
            apart = n * x - total
            exact = (apart * apart).sum(axis=1)
            rough = (apart.astype(np.float64) ** 2).sum(axis=1)
            scores = pa.array(list((x - mean) @ scale), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "deviation": pa.array(exact, mask=rough > 9.2e18), "scores": scores})

    found = stored(usable.mapInArrow(project, "vec_id long, deviation long, scores array<double>"), "scores")
    used = [i for i in range(kept) if varied[i]]
    at = lambda i: F.col("scores")[i]
    covariances = [F.abs(F.covar_pop(at(i), at(j)) - (1.0 if i == j else 0.0)) for i in used for j in used if i <= j]
    error = found.agg(F.array_max(F.array(*covariances)) if used else F.lit(0.0)).first()[0]
    share = F.array(*[F.lit(float(v / trace) if there else 0.0) for v, there in zip(values[:kept], varied)])
    rows = found.select("vec_id", "deviation", F.posexplode("scores").alias("i", "score"))
    return rows.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.when(F.get(share, F.col("i")) > 0, F.col("score")).alias("whitened"),
        F.get(share, F.col("i")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened(table: DataFrame, most: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's place along the first ``most`` principal components, in standard deviations.

    Vectors that are null, empty or hold null or non-finite entries are left
    out; vectors of different lengths are fitted apart.  There is a row for
    each vector and component with ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors fitted), ``deviation`` (the squared
    distance of n times the vector from the sum of all, null beyond the range
    of a long), ``whitened`` (null along a component without variance),
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest difference of the results' covariance from
    the identity).
    """
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(sound & (F.size("vector") > 0))
    lengths = usable.groupBy(F.size("vector").alias("dims")).count().orderBy("dims").collect()
    if not lengths:
        empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return table.sparkSession.createDataFrame([], empty)
    alike = [whitened_alike(usable.where(F.size("vector") == r["dims"]), r["count"], r["dims"], most) for r in lengths]
    found = alike[0]
    for more in alike[1:]:
        found = found.unionByName(more)
    return found
