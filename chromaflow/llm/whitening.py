"""Whitening directions of vectors from a bidiagonal singular value decomposition.

The vectors are never multiplied with each other to form a covariance matrix, which would square their rounding
errors.  Instead each task reduces its centred vectors to a small triangle (QR), triangles are stacked and reduced
again until one is left, and that one has the singular values of all centred vectors.  Householder reflections
make it bidiagonal; the differential qd algorithm with shifts (dqds) finds its singular values, each to high relative
accuracy; and the direction of each comes from a twisted factorisation, which starts where the equations fit best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaflow.session import new_work_dir

ROWS_PER_QR, TRIANGLES_PER_TASK = 4096, 64
EPS = np.finfo(float).eps


def householder(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis; zero if ``x`` is."""
    v = x.astype(float)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of the upper bidiagonal B, and the orthogonal V, with r = U B V^T for some orthogonal U."""
    b, size = r.astype(float), r.shape[1]
    v = np.eye(size)
    for k in range(size):
        u = householder(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k + 2 < size:
            w = householder(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One dqds transform: the qd array of the same matrix less ``shift``, and the smallest d on the way (negative: shift too large)."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    least = d
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if not new_q[i] > 0:
            return q, e, -np.inf
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found, parts = [], [(diagonal ** 2, above ** 2, 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]  # the same singular values, found faster from the small end
        while len(q) > 1:
            gaps = np.flatnonzero(e <= EPS ** 2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(gaps):
                # a vanished entry above the diagonal leaves two separate matrices
                parts.append((q[:gaps[-1] + 1], e[:gaps[-1]], shifted))
                q, e = q[gaps[-1] + 1:], e[gaps[-1] + 1:]
                continue
            # the smaller eigenvalue of the last two rows is never below the smallest of all, and soon close to it
            half, apart = (q[-2] + e[-1] + q[-1]) / 2, (q[-2] + e[-1] - q[-1]) / 2
            guess = max(half - np.hypot(apart, np.sqrt(q[-1] * e[-1])), 0.0)
            for shift in (guess * (1 - 4 * EPS), guess / 2, guess / 16, 0.0):
                next_q, next_e, least = qd_step(q, e, shift)
                if least >= 0:
                    break
            q, e, shifted = next_q, next_e, shifted + shift
        found.append(q[0] + shifted)
    return np.sort(found)[::-1]


def bidiagonal_directions(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (columns) of an upper bidiagonal B for the given squared singular values.

    B^T B - s I is factorised from the top and from the bottom; where both meet with the least remainder, the vector
    is set to 1 and follows from there by two short recurrences.  Values so close that their vectors mix are kept
    apart by trying other meeting points and taking out the directions already found.
    """
    q, e, product, size = diagonal ** 2, above ** 2, diagonal[:-1] * above, len(diagonal)
    found = np.zeros((size, 0))
    for square in squares:
        tiny = EPS * square
        down, up = np.empty(size), np.empty(size)
        from_top, from_bottom = np.zeros(size - 1), np.zeros(size - 1)
        down[0], up[-1] = -square, q[-1] - square
        for i in range(size - 1):
            pivot = down[i] + q[i] or tiny
            from_top[i], down[i + 1] = product[i] / pivot, e[i] * down[i] / pivot - square
        for i in reversed(range(size - 1)):
            pivot = e[i] + up[i + 1] or tiny
            from_bottom[i], up[i] = product[i] / pivot, q[i] * up[i + 1] / pivot - square
        best, most = None, 0.0
        for meeting in np.argsort(np.abs(down + up + square), kind="stable"):
            z = np.zeros(size)
            z[meeting] = 1
            for i in reversed(range(meeting)):
                z[i] = -from_top[i] * z[i + 1]
            for i in range(meeting, size - 1):
                z[i + 1] = -from_bottom[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found @ (found.T @ z)
            left = np.linalg.norm(z)
            if left > most:
                best, most = z / left, left
            if most > 0.5:
                break
        found = np.column_stack([found, best])
    return found


def principal_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``triangle``, and the right singular vectors (columns) of the largest ones above rounding error."""
    diagonal, above, v = bidiagonalise(triangle)
    squares = squared_singular_values(diagonal, above)
    real = squares[:components][squares[:components] > (len(squares) * EPS) ** 2 * squares[0]]
    return squares, v @ bidiagonal_directions(diagonal, above, real)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def triangle_of(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The R of a QR decomposition of all vectors ``x`` less their mean, from blocks that are reduced and stacked again."""
    size = len(mean)

    def reduce(batches: Iterator[pa.RecordBatch], less: np.ndarray | float) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            block = matrix(batch["x"], size) - less
            for at in range(0, len(block), ROWS_PER_QR):
                r = np.linalg.qr(np.vstack([r, block[at:at + ROWS_PER_QR]]), mode="r")
        yield pa.record_batch([pa.array(list(r), pa.list_(pa.float64()))], ["x"])

    path = new_work_dir(rows.sparkSession, "whitening-triangles")
    rows.select("x").mapInArrow(lambda b: reduce(b, mean), "x array<double>").write.parquet(path)
    stacked = rows.sparkSession.read.parquet(path)
    tasks = -(-stacked.count() // (size * TRIANGLES_PER_TASK))
    while tasks > 1:
        stacked = stacked.repartition(tasks).mapInArrow(lambda b: reduce(b, 0.0), "x array<double>")
        tasks = -(-tasks // TRIANGLES_PER_TASK)
    r = next(reduce(iter(stacked.repartition(1).mapInArrow(lambda b: reduce(b, 0.0), "x array<double>").toArrow().to_batches()), 0.0))
    r = matrix(r["x"], size)
    return np.vstack([r, np.zeros((size - len(r), size))])


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * c)`` of every component; NULL for vectors that are NULL, empty or hold a NULL or non-finite component."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def exact_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of ``(n x - sums)^2`` over the components of each row; None where it exceeds 64 bits."""
    apart = n * x.astype(object) - sums.astype(object) if n * int(np.abs(x).max(initial=0)) > 2 ** 62 else n * x - sums
    if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] >= 2 ** 63:
        return [int(d) if d < 2 ** 63 else None for d in (apart.astype(object) ** 2).sum(1)]
    return (apart * apart).sum(1).tolist()


def whiten(df: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)``: every vector along the main directions, at unit variance.

    Components are turned into whole numbers x, ``floor(scale * c)``.  Mean and covariance are those of the ``n``
    distinct vectors, with ``n`` as divisor, so copies weigh nothing.  ``component`` counts from 1 by falling variance,
    ``explained`` is its share of the whole variance, ``whitened`` the centred vector's coordinate over the standard
    deviation.  ``deviation`` is the squared distance from the mean times n^2, exact, or NULL beyond 64 bits.
    ``identity_error`` is the largest difference between the covariance of the whitened vectors and the identity.

    Rows whose vector is NULL, empty, of another than the most common length (the longer one of equals), or holds a
    NULL or non-finite component are left out; repeated rows and NULL keys are kept.  Directions without variance have
    no rows, so there are fewer than ``components`` if the vectors span fewer, and none if all are equal.
    """
    spark = df.sparkSession
    rows = df.select(df[key].alias("key"), whole_numbers(df[vector], scale).alias("x")).where("x is not null")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"key {rows.schema['key'].dataType.simpleString()}, deviation bigint, whitened array<double>"
    names = [F.col("key").alias(key), (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", "explained", "identity_error"]
    size = common["size"] if common else 1
    rows = rows.where(F.size("x") == size)
    path = new_work_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    totals = sorted(distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).collect())
    n, sums = (totals[0][2] if totals else 1), np.array([t[1] for t in totals] or [0], np.int64)
    mean = sums / n
    squares, directions = principal_directions(triangle_of(distinct, mean), components)
    along = directions / np.sqrt(squares[:directions.shape[1]] / n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], size)
            yield pa.record_batch([batch["key"], pa.array(exact_deviation(x, n, sums), pa.int64()), pa.array(list((x - mean) @ along), pa.list_(pa.float64()))],
                                  ["key", "deviation", "whitened"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = (matrix(batch["x"], size) - mean) @ along
            yield pa.record_batch([pa.array([(w.T @ w).ravel()], pa.list_(pa.float64()))], ["p"])

    sums_of_products = distinct.mapInArrow(products, "p array<double>").select(F.posexplode("p")).groupBy("pos").agg(F.sum("col")).collect()
    covariance = np.array([p for _, p in sorted(sums_of_products)]) / n
    error = float(np.abs(covariance - np.eye(directions.shape[1]).ravel()).max(initial=0)) if len(covariance) else 0.0
    share = F.get(F.array(*map(F.lit, (squares / (squares.sum() or 1)).tolist())), F.col("at"))
    return (rows.mapInArrow(project, schema).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .withColumns({"n": F.lit(n).cast("bigint"), "explained": share, "identity_error": F.lit(error)}).select(*names))
