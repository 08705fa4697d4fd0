"""Whitening embeddings: coordinates on the main axes of their spread, each scaled to variance 1.

Vectors are put on a grid of whole numbers first, so that counts, sums and centring are exact. The axes are the
unit eigenvectors of the covariance of the distinct vectors, largest eigenvalue first. They are found by
Chebyshev-filtered subspace iteration:

1. A block of vectors, three times as wide as wanted, is multiplied by the covariance again and again. Each
   product is one pass over the distributed table: a task centres its rows X and adds XᵀXQ up, and Spark adds up
   the tasks. The covariance itself is never formed.
2. The products are combined by the recurrence of a Chebyshev polynomial, which stays small on the unwanted part
   of the spectrum and grows fast above it. The lower end of that part is bounded by a few Lanczos steps.
3. The block is made orthonormal (QR) and turned to the best axes within it (Rayleigh-Ritz). This is repeated
   until the residual of every wanted axis is at the limit of double precision.

Rows are left out if their vector is NULL, empty, holds NULL, NaN or infinite entries or such beyond
:data:`LARGEST`, or has another length than the longest vector left. Repeated vectors count once for the covariance, and every row of them gets its own result.
Axes without variance are left out, so fewer come back where the vectors span fewer dimensions, and none for an
empty table or a single vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of the grid per unit, and what is added to make usual entries positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries from this size on have no place on the grid.
LARGEST = 2.0 ** 46
#: Degree of the polynomial between two orthonormalisations, Lanczos steps, and most repetitions.
DEGREE, LANCZOS, MOST_ROUNDS = 10, 8, 200
#: Residual, relative to the largest eigenvalue, at which an axis is certified.
RESIDUAL = 1e-13
#: Eigenvalues below this share of the largest one count as no variance.
NO_VARIANCE = 1e-12
#: Vectors per packed block.
BLOCK = 4096
#: Tasks that add up the results of the others.
SUMMING_TASKS = 4


@dataclass
class Whitening:
    """What :func:`fit` learned; all sizes depend on the number of dimensions only."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centre(x, self.n, self.sums)


def centre(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, with the whole part taken off before rounding to doubles."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


def on_grid(vector: Column) -> Column:
    """The vector in whole steps; NULL unless all entries are numbers that the grid holds."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.when((F.size(entries) > 0) & finite,
                  F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + SHIFT))


def with_grid(df: DataFrame, vector: str, out: str) -> DataFrame:
    """The rows of ``df`` that take part, with their vector on the grid in ``out``."""
    placed = df.withColumn(out, on_grid(F.col(vector))).where(F.col(out).isNotNull())
    dimensions = placed.agg(F.max(F.size(out))).first()[0] or 0
    return placed.where(F.size(out) == dimensions)


def packed(grid: DataFrame, column: str) -> DataFrame:
    """The distinct vectors as binary blocks of 64-bit numbers, with their count."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                x = np.stack(batch[column].iloc[low:low + BLOCK].to_list()).astype("<i8")
                yield pd.DataFrame({"n": [len(x)], "block": [x.tobytes()]})

    return grid.select(column).distinct().mapInPandas(pack, "n long, block binary")


def added_up(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``part`` makes of each block of them, as a flat array."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for n, block in zip(batch["n"], batch["block"]):
                value = part(np.frombuffer(block, dtype="<i8").reshape(n, -1)).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    # The sums are as many as a vector or a small matrix has entries, so few tasks can add them up.
    rows = (blocks.mapInPandas(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
            .coalesce(SUMMING_TASKS).toArrow().to_pandas().sort_values("at"))
    return rows["value"].to_numpy()


def lower_bound(multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, random: np.random.Generator) -> float:
    """A bound below all eigenvalues but those that a random start hardly holds, by Lanczos steps."""
    steps = min(LANCZOS, dimensions)
    q = [np.linalg.qr(random.standard_normal((dimensions, 1)))[0]]
    small = np.zeros((steps, steps))
    for i in range(steps):
        w = multiply(q[i])
        for _ in range(2):
            for j, other in enumerate(q):
                h = (other.T @ w).item()
                small[j, i] += h
                w = w - h * other
        rest = np.linalg.norm(w)
        if rest <= 1e-12 * abs(small[0, 0]) or i + 1 == steps:
            break
        q.append(w / rest)
    return max(0.0, np.linalg.eigvalsh((small + small.T)[:i + 1, :i + 1] / 2)[0] - rest)


def filtered(multiply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, low: float, high: float,
             top: float) -> np.ndarray:
    """The Chebyshev polynomial of the covariance, small between ``low`` and ``high``, applied to ``q``."""
    half, middle = max((high - low) / 2, 1e-6 * top), (high + low) / 2
    first = scale = half / (top - middle)
    before, now = q, (multiply(q) - middle * q) * (scale / half)
    for _ in range(DEGREE - 1):
        next_scale = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - middle * now) * (2 * next_scale / half) - scale * next_scale * before
        scale = next_scale
    return now


def main_axes(multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int,
              seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors, as columns."""
    random = np.random.default_rng(seed)
    width = min(dimensions, 3 * wanted)
    low = lower_bound(multiply, dimensions, random) if width < dimensions else 0.0
    q, last = np.linalg.qr(random.standard_normal((dimensions, width)))[0], np.inf
    for _ in range(MOST_ROUNDS):
        product = multiply(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        top = values[0]
        if top <= 0:
            return values[:0], q[:, :0]
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max() / top
        # Rounding may keep the residual just above its goal; then it no longer falls.
        if residual <= RESIDUAL or (residual < 1e-11 and residual > last / 2):
            kept = values[:wanted] > NO_VARIANCE * top
            return values[:wanted][kept], q[:, :wanted][:, kept]
        last = residual
        # A second product with the same block wouldn't help a full one: it only needs to be turned again.
        if width < dimensions:
            q = filtered(multiply, q, min(low, values[-1]), values[-1], top)
        q = np.linalg.qr(q)[0]
    raise ArithmeticError(f"No axes within {MOST_ROUNDS} rounds: residual {last:.1e}")


def fit(grid: DataFrame, column: str, components: int = 16) -> Whitening | None:
    """Learn the axes from the distinct vectors of ``column``; None for a table without rows."""
    blocks = packed(grid, column).checkpoint()
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    # Every pass over the vectors starts a task for each partition, so none should hold just a few vectors.
    blocks = blocks.coalesce(-(-n // BLOCK))
    sums = added_up(blocks, lambda x: x.sum(axis=0), "long")
    dimensions = len(sums)

    def multiply(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centre(x, n, sums)
            return c.T @ (c @ q)
        return added_up(blocks, part).reshape(q.shape) / n

    total = added_up(blocks, lambda x: np.square(centre(x, n, sums)).sum(axis=0)).sum() / n
    values, axes = main_axes(multiply, dimensions, min(components, dimensions)) if total > 0 else (
        np.zeros(0), np.zeros((dimensions, 0)))
    error = 0.0
    if len(values):
        def spread(x: np.ndarray) -> np.ndarray:
            z = centre(x, n, sums) @ (axes / np.sqrt(values))
            return z.T @ z
        covariance = added_up(blocks, spread).reshape(len(values), -1) / n
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, axes, values, values / total if total > 0 else values, error)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of ``(n * x - sums) ** 2``, exactly; None where it exceeds 64 bits."""
    far = np.abs(x - sums // n).max(initial=0) + 1
    if float(far) ** 2 * float(n) ** 2 * len(sums) < 2 ** 62 and float(np.abs(x).max(initial=0)) * n < 2 ** 62:
        return np.square(n * x - sums).sum(axis=1).tolist()
    exact = np.square(n * x.astype(object) - sums.astype(object)).sum(axis=1)
    return [int(v) if v < 2 ** 63 else None for v in exact]


def whiten(df: DataFrame, vector: str, components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """The rows of ``df`` that take part, with ``deviation`` and ``whitened``, and what was learned.

    ``deviation`` is the squared distance to the mean times the squared number of distinct vectors, on the grid,
    and ``whitened`` an array with one coordinate per axis. Columns of these names are replaced.
    """
    grid = with_grid(df.drop("deviation", "whitened"), vector, "_grid")
    learned = fit(grid, "_grid", components)

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = np.stack(x.to_list())
        z = learned.centred(x) @ (learned.axes / np.sqrt(learned.variances))
        return pd.DataFrame({"deviation": pd.Series(deviations(x, learned.n, learned.sums), dtype="Int64"),
                             "whitened": list(z)})

    return grid.withColumn("_placed", place("_grid")).select(*df.drop("deviation", "whitened").columns, "_placed.*"), learned
