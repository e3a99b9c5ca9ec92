"""Whiten embeddings: centre them, turn them onto their principal axes and give every axis variance one.

The axes come from shifted Cholesky QR. Each pass over the rows adds up one
Gram matrix, whose Cholesky factor makes the rows more nearly orthogonal in
the next pass. The factors multiply to the R of a QR decomposition of the
centred rows, and the singular vectors of R are the axes. A small shift keeps
the factorisation from breaking down where entries depend on each other; later
passes make up for it. Only matrices of the width of a vector leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import with_batch_columns

GRAM_PASSES = 3
# Partial sums meet in this many tasks before the driver adds the rest.
SUMMING_TASKS = 16
# Axes along which the rows spread less than this share of the widest are rounding errors.
LEAST_SPREAD = 1e-9


def whole_number_vector(vector: str, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` of each entry; null for a vector that is null or has a null or non-finite entry."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    entries = F.col(vector).cast("array<double>")
    whole = F.transform(entries, lambda x: F.floor(x * scale) + offset)
    return F.when(~F.exists(entries, unusable), whole)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added_up(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``measure`` of their rows (a flat array)."""
    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        whole = None
        for part in parts:
            whole = part if whole is None else whole + part
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array([whole.tolist()])], names=["part"])

    kind = "double" if measure(np.zeros((1, width), np.int64)).dtype.kind == "f" else "long"
    parts = vectors.mapInArrow(lambda batches: total(measure(_matrix(b.column(0), width)) for b in batches if b.num_rows), f"part array<{kind}>")
    few = parts.repartition(SUMMING_TASKS).mapInArrow(
        lambda batches: total(x for b in batches if b.num_rows for x in _matrix(b.column(0), len(b.column(0)[0]))), f"part array<{kind}>")
    return np.sum([r.part for r in few.collect()], axis=0)


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learnt from ``n`` vectors.

    ``base`` and ``rest`` give the mean exactly, as base + rest / n. ``axes`` has
    one unit vector a row, by falling variance; ``explained`` is each one's share of
    the whole variance. ``identity_error`` is the largest entry by which the
    covariance of the whitened vectors differs from the identity.
    """

    n: int
    base: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, df: DataFrame, vector: str) -> DataFrame:
        """Add ``whitened`` (one number for each axis) and ``deviation`` to each row.

        ``deviation`` is the exact sum over all entries of (n * entry - sum of that
        entry)^2, null if beyond a long. Both are null where the vector is null or
        of another length than those learnt from.
        """
        at, width = df.columns.index(vector), len(self.base)

        def each(batch: pa.RecordBatch) -> list:
            column = batch.column(at)
            fits = pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False)
            rows = _matrix(column.filter(pa.array(fits)), width)
            whitened = np.full((len(fits), len(self.axes)), np.nan)
            whitened[fits] = _centred(rows, self.n, self.base, self.rest) @ self.axes.T / np.sqrt(self.variances)
            apart = self.n * (rows - self.base) - self.rest
            deviation, exact = np.zeros(len(fits), np.int64), fits.copy()
            deviation[fits] = (apart * apart).sum(axis=1)
            exact[fits] = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            return [[x if ok else None for x, ok in zip(whitened.tolist(), fits)],
                    pa.array(deviation, mask=~exact)]

        return with_batch_columns(df, "whitened array<double>, deviation long", lambda: each)


def _centred(rows: np.ndarray, n: int, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Entries less their mean; whole numbers are subtracted first, so that large ones lose no digits."""
    return (rows - base) - rest / n


def fit_whitening(df: DataFrame, vector: str, components: int) -> Whitening | None:
    """Learn the axes of greatest variance, ``components`` at most, from a column of whole-number vectors.

    All vectors count except null ones and those of another length than most
    (of equally frequent lengths the longest counts). Axes without variance can't
    be whitened and are left out, so equal vectors have none. Without any vector
    there is nothing to learn and the result is None.
    """
    vectors = df.select(F.col(vector).cast("array<long>").alias("v")).filter("size(v) > 0")
    common = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width, n = common
    vectors = vectors.filter(F.size("v") == width)
    base, rest = np.divmod(_added_up(vectors, width, lambda rows: rows.sum(axis=0)), n)

    def gram(turned: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        def measure(rows: np.ndarray) -> np.ndarray:
            q = turned(_centred(rows, n, base, rest))
            return (q.T @ q).ravel()
        return _added_up(vectors, width, measure).reshape(size, size)

    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    product = gram(orthogonalised, width)
    whole = np.trace(product)
    if not whole:
        return Whitening(n, base, rest, np.empty((0, width)), np.empty(0), np.empty(0), 0.0)
    for _ in range(GRAM_PASSES - 1):
        shift = 100 * width * np.finfo(float).eps * np.trace(product)
        factors.append(np.linalg.cholesky(product + shift * np.eye(width)).T)
        product = gram(orthogonalised, width)
    # What the last pass still found apart from orthogonal belongs to R too.
    sizes, turns = np.linalg.eigh(product)
    r = np.sqrt(np.maximum(sizes, 0))[:, None] * turns.T
    for factor in reversed(factors):
        r = r @ factor
    _, spreads, axes = np.linalg.svd(r)
    kept = min(components, int((spreads > LEAST_SPREAD * spreads[0]).sum()))
    variances, axes = spreads[:kept] ** 2 / n, axes[:kept]
    covariance = gram(lambda rows: rows @ axes.T / np.sqrt(variances), kept) / n
    return Whitening(n, base, rest, axes, variances, variances * n / whole, float(np.abs(covariance - np.eye(kept)).max()))
