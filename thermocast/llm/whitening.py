"""Whitening of vectors: uncorrelated components of variance 1, from the covariance's eigenvectors.

Spark sums the statistics of all vectors.  These are whole numbers (embeddings in fixed
steps), so their means are exact whatever the order of the rows.  The covariance, one row
for each dimension, is then split by spectral projectors: the polar factor of the covariance less
a shift tells the directions above the shift from those below, and both sides are split
again until each is diagonal.  The polar factor comes from Halley's iteration with dynamic
weights, which settles in a few steps whatever the spectrum.  The basis found goes
out to all tasks, which whiten their own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.vectors import matrix

EPSILON = float(np.finfo(np.float64).eps)
LARGEST_LONG = 2**63 - 1


def polar_factor(symmetric: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor: the same eigenvectors, with the signs of the eigenvalues."""
    x, identity = symmetric / np.linalg.norm(symmetric), np.eye(len(symmetric))
    least = EPSILON  # a lower bound of the singular values, which the weights depend on
    for _ in range(30):
        square = least * least
        root = np.sqrt(1 + (4 * (1 - square) / square**2) ** (1 / 3))
        a = root + np.sqrt(max(0.0, 12 - 4 * root**2 + 8 * (2 - square) / (square * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        # A Halley step by a QR factorisation, which needs no inverse.
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, identity]))[0]
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[: len(x)] @ q[len(x) :].T
        moved, x = np.linalg.norm(after - x), (after + after.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if moved < EPSILON ** (1 / 3) and 1 - least < 10 * EPSILON:
            break
    return x


def eigenvectors(symmetric: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size, diagonal = len(symmetric), np.diag(symmetric)
    scale = np.linalg.norm(symmetric) if scale is None else scale
    if np.linalg.norm(symmetric - np.diag(diagonal)) > EPSILON * scale:
        for shift in (np.median(diagonal), diagonal.mean()):
            above = (polar_factor(symmetric - shift * np.eye(size)) + np.eye(size)) / 2
            rank = round(np.trace(above))
            if not 0 < rank < size:
                continue
            # The projector's range comes first in the basis, what it leaves out after it.
            basis = np.random.default_rng(0).standard_normal((size, size))
            for _ in range(2):
                basis = np.linalg.qr(above @ basis)[0]
            values, vectors = [], []
            for side in (basis[:, :rank], basis[:, rank:]):
                inner = side.T @ symmetric @ side
                own_values, own_vectors = eigenvectors((inner + inner.T) / 2, scale)
                values.append(own_values)
                vectors.append(side @ own_vectors)
            return np.concatenate(values), np.hstack(vectors)
    # Diagonal, or its eigenvalues differ by no more than rounding errors.
    order = np.argsort(-diagonal, kind="stable")
    return diagonal[order], np.eye(size)[:, order]


@dataclass(frozen=True)
class Whitening:
    """``sums`` and ``n`` of the fitted vectors, and one column of ``basis`` for each component."""

    n: int
    sums: list[int]
    basis: np.ndarray
    explained: np.ndarray

    @property
    def pivot(self) -> np.ndarray:
        """Whole numbers next to the means; what is left after taking them away is small."""
        return np.array([round(total / self.n) if self.n else 0 for total in self.sums], dtype=np.int64)

    @property
    def remainder(self) -> list[int]:
        return [total - self.n * int(p) for total, p in zip(self.sums, self.pivot)]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.pivot) - np.array(self.remainder) / self.n

    def transform(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.basis


def _sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, n = np.zeros(size, dtype=np.int64), 0
        for batch in batches:
            sums, n = sums + matrix(batch["vector"], size).astype(np.int64).sum(axis=0), n + len(batch)
        yield pd.DataFrame({"dimension": range(size), "total": sums, "n": n})

    found = vectors.select("vector").mapInPandas(run, "dimension int, total long, n long").groupBy("dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    rows = sorted(found.collect())
    return (rows[0]["n"] if rows else 0), [r["total"] for r in rows]


def covariance(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int, n: int) -> np.ndarray:
    """The mean of products of all vectors after ``centred``; each task sums its own rows first."""
    width = len(centred(np.zeros((1, size)))[0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((width, width))
        for batch in batches:
            x = centred(matrix(batch["vector"], size))
            products += x.T @ x
        yield pd.DataFrame({"dimension": range(width), "products": list(products)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dimension": rows["dimension"][:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})

    schema = "dimension int, products array<double>"
    rows = vectors.select("vector").mapInPandas(run, schema).groupBy("dimension").applyInPandas(add, schema).collect()
    return np.array([r["products"] for r in sorted(rows)]).reshape(width, width) / n


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Finds the components of largest variance; those without any are left out."""
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    n, sums = _sums(vectors, size)
    whole = Whitening(n, sums, np.eye(size), np.zeros(0))
    if not n or not size:
        return whole
    found = covariance(vectors, whole.centred, size, n)
    values, directions = eigenvectors(found)
    used = (values > size * EPSILON * max(values[0], 0))[:components].nonzero()[0]
    return Whitening(n, sums, directions[:, used] / np.sqrt(values[used]), values[used] / np.trace(found))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's whitened components, one row for each.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers below 2**53; shorter ones are
    filled up with zeros, and repeated rows count each time.  Returns vec_id, component (from 1, by
    falling variance), n (vectors fitted), deviation (the squared distance from the mean, times
    n * n, exactly; null beyond a long), whitened, explained (the component's share of all
    variance) and identity_error (how far the whitened covariance is from the identity).
    Without any variance there are no components and so no rows.
    """
    model = fit(vectors, components)
    size, width = len(model.sums), len(model.explained)
    schema = "vec_id long, deviation long, whitened array<double>"
    if not width:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = float(np.abs(covariance(vectors, model.transform, size, model.n) - np.eye(width)).max())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, remainder = model.n, model.remainder
        rest = sum(r * r for r in remainder)
        for batch in batches:
            x = matrix(batch["vector"], size)
            steps = (x - model.pivot).astype(np.int64).astype(object)
            squares, cross = (steps * steps).sum(axis=1), steps @ np.array(remainder, dtype=object)
            exact = [int(n * n * s - 2 * n * c + rest) for s, c in zip(squares, cross)]
            deviation = pd.array([d if d <= LARGEST_LONG else None for d in exact], dtype="Int64")
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": list(model.transform(x))})

    found = vectors.select("vec_id", "vector").mapInPandas(run, schema).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*[F.lit(float(e)) for e in model.explained]), F.col("at") + 1)
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
