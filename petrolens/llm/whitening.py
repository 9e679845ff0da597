"""Whiten vectors by the principal components of their covariance.

The covariance is summed up in the tasks; only its entries reach the driver.
Its largest eigenvalues are found by contour integration (FEAST).  For an
interval of the spectrum, solving with the covariance shifted to points on a
circle around the interval, and adding up the solutions by quadrature, projects
a few random vectors onto the eigenvectors inside.  A Rayleigh-Ritz step then
separates these.  How many there must be is known beforehand: the inertia of the
shifted matrix, the signs of its pivots, counts the eigenvalues above a level, so
none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.llm.common import read, stored

#: Components kept, at most.
COMPONENTS = 16
#: Steps of the grid in which entries are counted, so that sums are exact.
STEPS = 64
#: Eigenvalues that one contour encloses, unless they lie too close to be told apart.
TOGETHER = 8
#: Points of the quadrature on half a circle.
POINTS = 8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    rest = matrix.copy()
    for k in range(len(rest) - 2):
        mirror = rest[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= length
        if mirror.any():
            mirror /= np.linalg.norm(mirror)
            image = rest[k + 1 :, k + 1 :] @ mirror
            image -= (mirror @ image) * mirror
            rest[k + 1 :, k + 1 :] -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
            rest[k + 1, k] = length
    return rest.diagonal().copy(), rest.diagonal(-1).copy()


def above(diagonal: np.ndarray, beside: np.ndarray, level: float) -> int:
    """Number of eigenvalues above ``level``: the positive pivots of the tridiagonal matrix shifted by it."""
    least = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for entry, coupling in zip((diagonal - level).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - coupling / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def intervals(matrix: np.ndarray, most: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) with at least the ``most`` largest eigenvalues."""
    top = float(np.abs(matrix).sum(1).max(initial=0)) * 1.01  # no eigenvalue exceeds the largest sum of a row
    if top == 0:
        return []
    bands = tridiagonal(matrix)
    whole, done = [(-0.01 * top, top, len(matrix))], []
    while whole:
        low, high, inside = whole.pop()
        over = sum(n for _, _, n in done)  # the upper halves are settled first
        if over >= most:
            break
        # A level next to an eigenvalue is a bad place to cut.
        for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):
            cut, clear = low + share * (high - low), 1e-6 * (high - low)
            if inside > TOGETHER and high - low > 1e-9 * top and above(*bands, cut - clear) == (upper := above(*bands, cut + clear)):
                whole += [(low, cut, inside + over - upper), (cut, high, upper - over)]
                break
        else:
            done += [(low, high, inside)] if inside else []
    return done


def eigenpairs(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high``, rising, and their unit eigenvectors as columns."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    middle, radius, scale = (low + high) / 2, (high - low) / 2, np.abs(matrix).sum(1).max()
    block = np.random.default_rng(3).normal(size=(size, min(size, 2 * inside + 8)))
    for _ in range(50):
        projected = np.zeros_like(block)
        for turn, weight in zip(turns, weights):
            shifted = (middle + radius * turn) * np.eye(size) - matrix
            projected += weight / 2 * (radius * turn * np.linalg.solve(shifted, block)).real
        basis, sizes, _ = np.linalg.svd(projected, full_matrices=False)
        basis = basis[:, sizes > 1e-14 * sizes[0]]
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mixes
        left = np.abs(matrix @ block - block * values).max(0)
        settled = (values > low) & (values <= high) & (left <= 1e-13 * scale)
        if settled.sum() == inside:
            return values[settled], block[:, settled]
    raise ArithmeticError(f"{int(settled.sum())} of {inside} eigenvalues found between {low} and {high}")


def principal_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as rows."""
    pairs = [eigenpairs(matrix, *interval) for interval in intervals(matrix, most)]
    if not pairs:
        return np.zeros(0), np.zeros((0, len(matrix)))
    values, vectors = np.concatenate([v for v, _ in pairs]), np.hstack([x for _, x in pairs]).T
    order = np.argsort(-values)[:most]
    order = order[values[order] > 1e-12 * np.trace(matrix)]  # the rest is rounding: nothing varies that way
    vectors = vectors[order]
    signs = np.sign(vectors[np.arange(len(order)), np.abs(vectors).argmax(1)])
    return values[order], vectors * signs[:, None]


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64) if len(vectors) and width else np.zeros((len(vectors), width), np.int64)


def _products(vectors: DataFrame, width: int, out: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all ``vectors`` of the outer product of ``prepare(vector)``, of length ``out``, with itself."""
    rows, columns = np.triu_indices(out)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((out, out))
        for batch in batches:
            x = prepare(_stack(batch["x"], width))
            total += x.T @ x
        yield pd.DataFrame({"i": rows, "j": columns, "v": total[rows, columns]})

    whole = np.zeros((out, out))
    for r in vectors.mapInPandas(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toLocalIterator():
        whole[r["i"], r["j"]] = whole[r["j"], r["i"]] = r["v"]
    return whole


@dataclass(frozen=True)
class Whitening:
    """Mean and scaled principal components of ``n`` different vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float  #: trace of the covariance
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // max(1, self.n)
        return (x - whole) - (self.sums - self.n * whole) / max(1, self.n)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def apply(self, x: Column) -> Column:
        """Struct of ``deviation``, the squared length of n * x - sums (null beyond a long), and ``whitened``."""
        width = len(self.sums)

        @F.pandas_udf("deviation long, whitened array<double>")
        def of(vectors: pd.Series) -> pd.DataFrame:
            x = _stack(vectors, width)
            apart = self.n * x - self.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            exact = pd.Series((apart**2).sum(1), dtype="Int64").where(pd.Series(fits))
            return pd.DataFrame({"deviation": exact, "whitened": list(self.whitened(x))})

        return of(x)


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Whitening of the different vectors in the column ``x`` (arrays of whole numbers, equally long)."""
    fit = stored(vectors.select("x").distinct(), "vectors")
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, sums = n + len(batch), sums + _stack(batch["x"], width).sum(0)
        yield pd.DataFrame({"i": range(-1, width), "v": [n, *sums]})

    added = {r["i"]: r["v"] for r in fit.mapInPandas(add, "i int, v long").groupBy("i").agg(F.sum("v").alias("v")).collect()}
    n, sums = added.get(-1, 0), np.array([added.get(i, 0) for i in range(width)], np.int64)
    raw = Whitening(n, sums, np.zeros(0), np.zeros((0, width)), 0.0)
    covariance = _products(fit, width, width, raw.centred) / max(1, n)
    values, axes = principal_components(covariance, components)
    model = Whitening(n, sums, values, axes, float(np.trace(covariance)))
    measured = _products(fit, width, len(values), model.whitened) / max(1, n)
    return Whitening(n, sums, values, axes, model.total, float(np.abs(measured - np.eye(len(values))).max(initial=0)))


def on_grid(vectors: DataFrame, column: str, steps: int = STEPS) -> DataFrame:
    """``vectors`` with ``x``, the entries of ``column`` in whole steps of a grid, rounded down.

    Vectors that are null or hold null, infinite or NaN entries are left out.
    Shorter vectors count as having zeros up to the length of the longest.
    """
    usable = F.coalesce(F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    sound = vectors.where(usable)
    width = sound.agg(F.coalesce(F.max(F.size(column)), F.lit(0))).first()[0]
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    return sound.withColumn("x", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(column))))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the principal components, one row for each.

    A component in which nothing varies can't be scaled and has no rows.
    """
    vectors = on_grid(read(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    model = learn_whitening(vectors)
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.values)).cast("array<double>")
    rows = vectors.select("vec_id", model.apply(F.col("x")).alias("made"))
    return rows.select("vec_id", "made.deviation", F.posexplode("made.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
