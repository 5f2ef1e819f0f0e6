"""Whitening of embedding vectors with covariances recovered from squares.

The variance of a sum of two dimensions is the sum of their variances and twice
their covariance.  So it is enough to add up squares: of each dimension and of the
sum of each two.  Entries are whole numbers and centred before they are squared,
so every sum is exact and the order in which tasks finish changes nothing.

Only sums go through Spark's driver: one row for each dimension and each two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.sources.workspace import stored

# An entry c counts as the whole number floor(STEPS * c) + OFFSET.
STEPS = 1024
OFFSET = 100_000
# Vectors with an entry of this size or more count as damaged.
TOO_LARGE = 2.0**20
COMPONENTS = 8

WHITENED_DDL = "struct<exact_deviation: decimal(38,0), whitened: array<double>>"
_ROWS_AT_ONCE = 4096


def whole_numbers(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """The entries as whole numbers, one row for each vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * STEPS).astype(np.int64).reshape(-1, n_dims) + OFFSET


def sums_of_squares(numbers: np.ndarray) -> np.ndarray:
    """Exact sum of the squares in each column, as Python integers."""
    high, low = numbers >> 24, numbers & 0xFFFFFF
    parts = [(a * b).sum(0).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return parts[0] * 2**48 + parts[1] * 2**25 + parts[2]


def _sums(n_dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_dims, object)
        for batch in batches:
            total += whole_numbers(batch.column(0), n_dims).sum(0).astype(object)
        yield pa.record_batch({"i": pa.array(range(n_dims), pa.int32()), "total": pa.array(total.tolist(), pa.decimal128(38))})

    return run


def _squares(centre: np.ndarray):
    """Squares of every dimension and every sum of two, measured from ``centre``."""
    n_dims = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = np.zeros(n_dims, object)
        of_sums = [np.zeros(n_dims - i - 1, object) for i in range(n_dims)]
        for batch in batches:
            whole = whole_numbers(batch.column(0), n_dims) - centre
            for start in range(0, len(whole), _ROWS_AT_ONCE):
                part = whole[start : start + _ROWS_AT_ONCE]
                alone += sums_of_squares(part)
                for i in range(n_dims - 1):
                    of_sums[i] += sums_of_squares(part[:, i : i + 1] + part[:, i + 1 :])
        first = np.repeat(np.arange(n_dims), np.arange(n_dims, 0, -1))
        second = np.concatenate([np.arange(i, n_dims) for i in range(n_dims)])
        squares = [x for i in range(n_dims) for x in (alone[i], *of_sums[i])]
        yield pa.record_batch({
            "i": pa.array(first, pa.int32()), "j": pa.array(second, pa.int32()),
            "squares": pa.array(squares, pa.decimal128(38)),
        })

    return run


def covariance(n: int, offsets: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances (divisor ``n``) from exact sums.

    ``offsets`` has each dimension's sum, and ``squares`` that of the squares of
    dimension i (key ``(i, i)``) and of dimensions i + j (key ``(i, j)``), all from one centre.
    """
    variance = [n * squares[i, i] - offsets[i] ** 2 for i in range(len(offsets))]
    out = np.empty((len(offsets), len(offsets)))
    for (i, j), total in squares.items():
        if i == j:
            out[i, i] = variance[i] / n**2
        else:
            of_sum = n * total - (offsets[i] + offsets[j]) ** 2
            out[i, j] = out[j, i] = (of_sum - variance[i] - variance[j]) / (2 * n**2)
    return out


@dataclass
class Whitening:
    """A fitted whitening: ``directions`` has one column for each component, already
    scaled; NaN where the vectors don't vary."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def column(self, vector: str | Column) -> Column:
        """Per vector its ``exact_deviation``, the sum over dimensions of (n * x - sum of all x) squared,
        and its ``whitened`` components."""
        n, sums, directions = self.n, self.sums, self.directions

        @F.arrow_udf(WHITENED_DDL)
        def whitened(vectors: pa.Array) -> pa.Array:
            from_mean = n * whole_numbers(vectors, len(sums)) - sums
            deviation = (from_mean.astype(object) ** 2).sum(1)
            values = (from_mean / n) @ directions
            ends = np.arange(len(values) + 1, dtype=np.int32) * directions.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), from_pandas=True))
            return pa.StructArray.from_arrays(
                [pa.array(deviation.tolist(), pa.decimal128(38)), lists], ["exact_deviation", "whitened"]
            )

        return whitened(vector)


def usable_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key`` and ``vector`` of the rows that whitening can use.

    Left out are vectors that are null or empty or have an entry that is null, not finite
    or ``TOO_LARGE``, and those of another length than most (of equally frequent lengths
    the greater counts).
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < TOO_LARGE, F.lit(False)))
    sound = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(
        F.col(vector).isNotNull() & (F.size(vector) > 0) & usable
    )
    lengths = sound.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size("vector") == (usual["length"] if usual else 0))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits a whitening to all rows of :func:`usable_vectors`; None if there are none."""
    counted = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("n_dims")).first()
    n, n_dims = counted["n"], counted["n_dims"]
    if not n:
        return None
    only = vectors.select("vector")
    totals = only.mapInArrow(_sums(n_dims), "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("total"))
    sums = [int(row["total"]) for row in totals.orderBy("i").collect()]
    # The nearest whole number to the mean; what is left of the mean is taken off exactly.
    centre = [round(total / n) for total in sums]
    squares = only.mapInArrow(_squares(np.array(centre)), "i int, j int, squares decimal(38,0)")
    found = squares.groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()
    v = covariance(n, [s - n * c for s, c in zip(sums, centre, strict=True)], {(r["i"], r["j"]): int(r["squares"]) for r in found})

    values, directions = np.linalg.eigh(v)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varies = values > np.trace(v) * n_dims * np.finfo(float).eps
    scale = np.where(varies, np.sqrt(np.where(varies, values, 1)), np.nan)
    explained = np.where(varies, values, 0) / (np.trace(v) or 1)
    return Whitening(n, np.array(sums), directions / scale, explained)


def identity_error(whitened: DataFrame, n_components: int) -> float | None:
    """Largest distance of the covariances of the column ``whitened`` from those of independent
    components with variance 1; components that don't vary are left out."""
    pairs = list(combinations_with_replacement(range(n_components), 2))
    found = whitened.agg(*[
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"{i}_{j}") for i, j in pairs
    ]).first()
    errors = [abs(c - (i == j)) for (i, j), c in zip(pairs, found, strict=True) if c is not None]
    return max(errors, default=None)


def whiten(rows: DataFrame, components: int = COMPONENTS, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """One row for each usable vector and component, greatest variance first.

    Columns: ``key``; ``component`` from 1; ``n``, the number of vectors; ``exact_deviation``;
    ``whitened``, null for a component that doesn't vary; ``explained``, the component's share of
    all variance; ``identity_error``, how far the result is from white, measured on it.
    Vectors of fewer dimensions have fewer components.  Repeated rows count every time.
    See :func:`usable_vectors` for the rows left out; without usable ones the result is empty.
    """
    vectors = usable_vectors(rows, vector, key)
    fitted = fit(vectors, components)
    if fitted is None:
        fitted = Whitening(0, np.zeros(1, np.int64), np.zeros((1, 1)), np.zeros(1))
    result = stored(vectors.select("key", fitted.column("vector").alias("w")).select("key", "w.*"), "whitened")
    n_components = fitted.directions.shape[1]
    return result.select(
        "key", "exact_deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        F.col("key").alias(key),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "exact_deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, fitted.explained.tolist())), F.col("at") + 1).alias("explained"),
        F.lit(identity_error(result, n_components)).cast("double").alias("identity_error"),
    )
