"""Whitening of embeddings: principal components of unit variance that don't correlate.

Each task keeps the spectrum of the vectors that it has seen and updates it for every
further one: a centred vector changes a covariance by an outer product, and the new
eigenvalues are the roots of a secular equation between the old ones.  Spectra of tasks are
combined by such updates too.  A last pass over the vectors measures their covariance along
the directions found and removes the rounding errors of the updates (Rayleigh-Ritz).

Vectors are whole numbers, so their sums are exact however they are dealt out to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stage

#: States that one task merges.
FAN_IN = 32
EPS = np.finfo(float).eps
MOST = float(1 << 52)
#: Error of a root, relative to its distance from the nearest old eigenvalue.
ROOT_ERROR = 1e-12


def fixed_point(vector: str, scale: int, offset: int) -> Column:
    """Entries as ``floor(scale * entry) + offset``; null for a vector that is null or has an entry that is null, not finite or over 2**52."""
    entry = lambda c: c.cast("double") * scale
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) < MOST, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: F.floor(entry(c)) + F.lit(offset).cast("bigint")))


def roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, one above each of the rising poles, and all ``poles - root`` (a row a root).

    Places are measured from the nearest pole, which keeps small distances precise.
    """
    n, whole = len(poles), weights.sum()
    gaps = np.append(np.diff(poles), whole)
    row, middle = np.arange(n), gaps / 2
    distance = poles - poles[:, None]
    left = 1 + (weights / (distance - middle[:, None])).sum(1) >= 0
    left[-1] = True
    near = np.where(left, row, np.minimum(row + 1, n - 1))
    distance = poles - poles[near][:, None]
    low, high = np.where(left, 0, -middle), np.where(left, middle, 0)
    high[-1] = whole
    below = np.tri(n)
    x = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (distance - x[:, None])
        value, one, other = 1 + inverse @ weights, 1 / inverse[row, row], 1 / np.append(inverse[row[:-1], row[1:]], np.inf)
        inverse *= inverse
        slope, lower = inverse @ weights, (inverse * below) @ weights
        done = np.abs(value) <= ROOT_ERROR * slope * np.abs(x)
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The sums over the poles below and above are each replaced by one pole: the nearest of its side.
        c = value - one * lower - other * (slope - lower)
        a, b = (one + other) * value - one * other * slope, one * other * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = one[-1] + one[-1] ** 2 * lower[-1] / (value[-1] - one[-1] * lower[-1])
        x = np.where(done, x, np.where((x + step > low) & (x + step < high), x + step, (low + high) / 2))
    return poles[near] + x, distance - x[:, None]


def add_outer(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and eigenvectors (columns) of a symmetric matrix after the outer product of ``change`` with itself is added."""
    z = vectors.T @ change
    small = 8 * EPS * max(values[-1], float(z @ z))
    for i in np.flatnonzero(np.diff(values) <= small):  # turn directions of equal eigenvalues until the change meets one only
        size = np.hypot(z[i], z[i + 1])
        if size > 0:
            c, s = z[i + 1] / size, z[i] / size
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            z[i], z[i + 1] = 0, size
    moved = z * z > small * EPS
    if not moved.any():
        return values, vectors
    poles, z = values[moved], z[moved]
    found, apart = roots(poles, z * z)
    ratio = poles[:, None] - poles
    np.fill_diagonal(ratio, 1)
    exact = np.sqrt(np.abs((apart / ratio).prod(0))) * np.sign(z)  # the change that has precisely these roots
    turned = (exact / apart).T
    turned /= np.sqrt((turned * turned).sum(0))
    values, vectors = np.concatenate([values[~moved], found]), np.hstack([vectors[:, ~moved], vectors[:, moved] @ turned])
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sum of some vectors, and the eigenvalues and eigenvectors of their scatter matrix."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    @classmethod
    def load(cls, state: bytes, width: int) -> Spectrum:
        whole, rest = np.frombuffer(state, np.int64, 1 + width), np.frombuffer(state, float, offset=8 * (1 + width))
        return cls(int(whole[0]), whole[1:].copy(), rest[:width].copy(), rest[width:].reshape(width, width).copy())

    def dump(self) -> bytes:
        return np.append(self.n, self.sums).astype(np.int64).tobytes() + self.values.tobytes() + self.vectors.tobytes()

    def add(self, vector: np.ndarray) -> None:
        if self.n:
            change = vector - self.sums / self.n
            self.values, self.vectors = add_outer(self.values, self.vectors, change * np.sqrt(self.n / (self.n + 1)))
        self.n, self.sums = self.n + 1, self.sums + vector

    def merge(self, other: Spectrum) -> None:
        if self.n and other.n:
            apart = (self.sums / self.n - other.sums / other.n) * np.sqrt(self.n / (self.n + other.n) * other.n)
            for change in [apart, *(other.vectors * np.sqrt(np.maximum(other.values, 0))).T]:
                self.values, self.vectors = add_outer(self.values, self.vectors, change)
        elif other.n:
            self.values, self.vectors = other.values, other.vectors
        self.n, self.sums = self.n + other.n, self.sums + other.sums


def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(-1, width)


def gathered(states: DataFrame, merge: Callable[[list[bytes]], bytes]) -> bytes:
    """All states of a table merged into one, ``FAN_IN`` a task, so that neither a task nor the driver gets many."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := [s for batch in batches for s in batch["state"].to_pylist()]:
            yield pa.RecordBatch.from_arrays([pa.array([merge(own)], pa.binary())], names=["state"])

    states = stage(states, "states")
    left = states.count()
    while left > 1:
        left = -(-left // FAN_IN)
        states = states.repartition(left).mapInArrow(run, "state binary")
    return states.first()["state"]


def moments(rows: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of ``rows`` along the columns of ``directions``."""
    size = directions.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            along = (n * matrix(batch, "x", len(sums)) - sums) / n @ directions
            total += along.T @ along / n
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["state"])

    add = lambda states: sum(np.frombuffer(s, float) for s in states).tobytes()
    return np.frombuffer(gathered(rows.mapInArrow(run, "state binary"), add), float).reshape(size, size)


@dataclass
class Whitening:
    """Components (columns of ``directions``) by falling variance; those without variance are left out.

    ``explained`` is each one's share of the total variance, ``identity_error`` the largest
    difference between the whitened vectors' covariance and the identity.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, column: str, most: int) -> Whitening | None:
    """Up to ``most`` components of the distinct vectors of a column of ``array<bigint>``.

    Null and empty vectors don't count, nor do vectors of another length than the most frequent
    one (of equally frequent ones the largest).  None if no vector is left.
    """
    rows = vectors.select(F.col(column).alias("x")).where(F.size("x") > 0)
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not widths:
        return None
    width = widths["width"]
    # Updates take far longer than reading does: deal the vectors out to as many tasks as a shuffle has.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stage(rows.where(F.size("x") == width).distinct().repartition(tasks), "vectors")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for batch in batches:
            for vector in matrix(batch, "x", width):
                own.add(vector)
        yield pa.RecordBatch.from_arrays([pa.array([own.dump()], pa.binary())], names=["state"])

    def merge(states: list[bytes]) -> bytes:
        own = Spectrum.empty(width)
        for state in states:
            own.merge(Spectrum.load(state, width))
        return own.dump()

    found = Spectrum.load(gathered(rows.mapInArrow(run, "state binary"), merge), width)
    basis = np.linalg.qr(found.vectors)[0]
    variances, turned = np.linalg.eigh(moments(rows, found.n, found.sums, basis))
    total = variances.sum()
    order = np.argsort(-variances)[:most]
    order = order[variances[order] > width * EPS * total]
    directions, variances = (basis @ turned)[:, order], variances[order]
    white = moments(rows, found.n, found.sums, directions / np.sqrt(variances)) - np.eye(len(order))
    return Whitening(found.n, found.sums, directions, variances, variances / total, float(np.abs(white).max(initial=0)))


def squares(rows: np.ndarray) -> list[int | None]:
    """Exact sums of squares; null where one is too large for 64 bits."""
    if not len(rows) or (rows.astype(float) ** 2).sum(1).max() < 2.0**62:
        return (rows * rows).sum(1).tolist()
    exact = [sum(int(v) ** 2 for v in row) for row in rows]
    return [v if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, column: str, model: Whitening | None, keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with ``deviation`` and ``whitened``, for the rows whose vector fits the model.

    ``deviation`` is the sum of squares of ``n * vector - sums``; ``whitened`` has an entry for each component.
    """
    kept = [c for c in (vectors.columns if keep is None else keep) if c not in ("deviation", "whitened")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*kept).schema), "deviation bigint, whitened array<double>"])
    width = len(model.sums) if model else -2
    rows = vectors.select(*kept, vectors[column].alias("_x")).where(F.size("_x") == width)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.directions / np.sqrt(model.variances)
        for batch in batches:
            apart = model.n * matrix(batch, "_x", width) - model.sums
            white = apart / model.n @ scaled
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], pa.int32())
            made = [pa.array(squares(apart), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *made], names=[*kept, "deviation", "whitened"])

    return rows.mapInArrow(run, schema)
