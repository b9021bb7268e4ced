"""Whitening of embeddings: leading principal components by Jacobi-Davidson.

The covariance matrix is never formed. Its product with a few vectors at a time
is one Spark job over the centred embeddings, which adds up small blocks. A
search space gives approximate eigenpairs (Rayleigh-Ritz). For each pair that is
not yet exact, a correction orthogonal to it and to all finished pairs is found
by a few MINRES steps, one joint product per step, and widens the space. A pair
whose residual reaches double precision is locked and leaves the space.

Vectors hold whole numbers, as quantised embeddings do, so that means and
distances from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored, vector_sum

# Rows of a block hold about this many numbers together.
_BLOCK = 1 << 19


def quantised(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` of each entry; null unless all entries are finite and fit a long."""
    whole = F.transform(vector, lambda c: F.when(
        F.abs(c.cast("double") * scale) < 2.0 ** 62, F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")))
    return F.when(~F.exists(whole, lambda x: x.isNull()), whole)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    """The vectors as a stored table of a few hundred kilobytes per row."""
    rows = max(1, _BLOCK // size)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(0), size)
            for at in range(0, len(values), rows):
                yield pa.RecordBatch.from_pydict({"block": [values[at:at + rows].tobytes()]})

    return stored(vectors.select(vector).mapInArrow(packed, "block binary"), "whitening_blocks")


def _summed(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """Sum over all blocks of what ``part`` makes of each."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                one = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"vector": [total.astype(dtype).tobytes()]})

    return vector_sum(blocks.mapInArrow(added, "vector binary"), dtype, fan_in=1)


def _corrections(product: Callable[[np.ndarray], np.ndarray], locked: np.ndarray, ritz: np.ndarray, values: np.ndarray,
                 residuals: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of the correction equations, one column per Ritz pair.

    ``steps`` MINRES steps: of all combinations of the Krylov vectors, the one
    that leaves the least residual. All pairs share each product.
    """
    outside = [np.c_[locked, ritz[:, k]] for k in range(len(values))]
    project = lambda columns: np.stack([c - outside[k] @ (outside[k].T @ c) for k, c in enumerate(columns.T)], axis=1)
    target = -project(residuals)
    krylov, images = [target / np.linalg.norm(target, axis=0)], []
    for step in range(steps):
        image = project(product(krylov[-1]) - krylov[-1] * values)
        images.append(image)
        if step + 1 < steps:
            for _ in range(2):
                for known in krylov:
                    image = image - known * (known * image).sum(axis=0)
            krylov.append(image / np.maximum(np.linalg.norm(image, axis=0), 1e-300))
    columns = []
    for k in range(len(values)):
        mix = np.linalg.lstsq(np.stack([i[:, k] for i in images], axis=1), target[:, k], rcond=None)[0]
        columns.append(np.stack([v[:, k] for v in krylov], axis=1) @ mix)
    return np.stack(columns, axis=1)


def _new_directions(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``columns`` outside the span of ``known``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
    for _ in range(2):
        columns = columns - known @ (known.T @ columns)
        left, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, size > 1e-10]
    return columns


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, steps: int = 3,
                  precision: float = 64 * np.finfo(float).eps, most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and unit eigenvectors of a symmetric matrix given by its ``product``.

    Residuals end below ``precision`` times the largest eigenvalue. If that
    takes more than ``most_rounds`` rounds, an error is raised.
    """
    count = min(count, size)
    widest = min(size, 8 * count)
    space = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(size, 2 * count))))[0]
    image = product(space)
    locked, top = np.zeros((size, 0)), 0.0
    for _ in range(most_rounds):
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        top = max(top, float(values[0]))
        need = min(count - locked.shape[1], space.shape[1])
        residuals = image[:, :need] - space[:, :need] * values[:need]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= precision * top
        done = need if exact.all() else int(np.argmin(exact))  # the largest first, so that none is passed over
        locked = np.c_[locked, space[:, :done]]
        if locked.shape[1] == count:
            break
        space, image = space[:, done:], image[:, done:]
        open_pairs = slice(done, need)
        found = _corrections(product, locked, space[:, :need - done], values[open_pairs], residuals[:, open_pairs], steps)
        if space.shape[1] + found.shape[1] > widest:
            space, image = space[:, :2 * count], image[:, :2 * count]
        fresh = _new_directions(found, np.c_[locked, space])
        if not fresh.shape[1]:  # nothing is left outside: start the products anew
            image = product(space)
            continue
        space, image = np.c_[space, fresh], np.c_[image, product(fresh)]
    else:
        raise RuntimeError(f"{locked.shape[1]} of {count} eigenpairs after {most_rounds} rounds")
    locked = np.linalg.qr(locked)[0]
    small = locked.T @ product(locked)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], (locked @ turn)[:, ::-1]


def _deviations(values: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distance of each row from the mean, times n squared; null where a long can't hold it."""
    rough = ((values.astype(float) * n - sums) ** 2).sum(axis=1)
    fits = rough < 2.0 ** 62
    exact = np.zeros(len(values), np.int64)
    exact[fits] = ((values[fits] * n - sums) ** 2).sum(axis=1)
    for row in np.flatnonzero(~fits & (rough < 2.0 ** 64)).tolist():
        whole = sum((n * x - s) ** 2 for x, s in zip(values[row].tolist(), sums.tolist(), strict=True))
        if whole < 1 << 63:
            exact[row], fits[row] = whole, True
    return pa.array(exact, mask=~fits)


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """Per row and component: ``key``, component, n, deviation, whitened, explained, identity_error.

    ``whitened`` is the centred vector along the component over the component's
    standard deviation, ``explained`` the component's share of all variance,
    ``deviation`` the squared distance from the mean times n squared, and
    ``identity_error`` how far the covariance of all whitened values is from the
    identity at most.

    ``vector`` holds whole numbers. Rows where it is null or has another length
    than most vectors are left out; so are components without variance. Repeated
    rows and null keys count as rows of their own.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    vectors = vectors.select(key, vector).filter(F.size(vector) > 0)
    common = vectors.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = common["size"]
    vectors = vectors.filter(F.size(vector) == size)
    blocks = _blocks(vectors, vector, size)
    counted = _summed(blocks, size, lambda x: np.r_[len(x), x.sum(axis=0)], np.int64)
    n, sums = int(counted[0]), counted[1:]
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)
        return _summed(blocks, size, part, np.float64).reshape(columns.shape) / n

    variance = float(_summed(blocks, size, lambda x: np.array([((x - mean) ** 2).sum()]), np.float64)[0]) / n
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_pairs(product, size, components)
    real = values > 1e-12 * variance
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    count = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.r_[white.sum(axis=0), (white.T @ white).ravel()]

    total = _summed(blocks, size, moments, np.float64) / n
    covariance = total[count:].reshape(count, count) - np.outer(total[:count], total[:count])
    error = float(np.abs(covariance - np.eye(count)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), _deviations(x, n, sums).take(row), pa.array(((x - mean) @ scaled).ravel()),
                 pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(row), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(projected, schema)
