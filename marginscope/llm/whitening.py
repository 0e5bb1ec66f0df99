"""Whitening of embeddings with covariances found from variances alone.

The variance of a sum of two dimensions is both variances plus twice their covariance.  So
it is enough to add up squares: of every dimension, and of every sum of two dimensions.
Entries are whole numbers (64ths of the embedding's unit) and are centred on a whole number
next to their mean before they are squared, so all sums are exact in whatever order tasks
add them, and every run gives the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginscope.operators.ranking import stable

STEPS = 64  # whole numbers for each unit of an embedding

# Rows that are squared together: bounds the memory of a task.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of the distinct vectors a model is fitted on."""

    n: int
    sums: tuple[int, ...]  # by dimension
    vectors: np.ndarray  # one column for each component
    values: np.ndarray  # variances along them, falling
    covariance: np.ndarray

    def identity_error(self, components: int) -> float:
        """Largest entry of the covariance of whitened vectors, less the identity."""
        scaled = self.vectors[:, :components] / np.sqrt(self.values[:components])
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0.0))


def whole_entries(embedding: Column) -> Column:
    """A vector in whole 64ths, rounded down; null unless all its entries are finite."""
    steps = F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    # a finite number minus itself is 0; NaN and infinity give NaN, and null stays null
    finite = F.forall(embedding, lambda c: F.coalesce(c - c == 0, F.lit(False)))
    return F.when(embedding.isNotNull() & finite, steps)


def _fits(largest: int, rows: int) -> bool:
    """Whether ``rows`` squares of sums of two entries add up to less than 2**63."""
    return 4 * largest * largest * rows < 1 << 63


def _square_sums(centre: np.ndarray):
    """For ``mapInPandas``: sums of entries (``j`` null), of their squares (``j`` = ``i``) and
    of squared sums of two dimensions, for the rows of a task."""
    d = len(centre)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        singles, squares = [0] * d, [[0] * (d - i) for i in range(d)]
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                x = np.stack(batch["x"].iloc[at : at + BLOCK_ROWS]) - centre
                if not _fits(int(np.abs(x).max()), len(x)):
                    x = x.astype(object)  # Python's integers have no limit
                singles = [a + int(b) for a, b in zip(singles, x.sum(axis=0))]
                for i in range(d):
                    pair = x[:, i:] + x[:, i : i + 1]
                    pair[:, 0] = x[:, i]
                    squares[i] = [a + int(b) for a, b in zip(squares[i], (pair * pair).sum(axis=0))]
        rows = [(i, None, s) for i, s in enumerate(singles)]
        rows += [(i, i + k, s) for i, of_i in enumerate(squares) for k, s in enumerate(of_i)]
        yield pd.DataFrame({"i": [r[0] for r in rows], "j": pd.array([r[1] for r in rows], "Int32"), "s": [str(r[2]) for r in rows]})

    return run


def _distinct(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The distinct vectors ``x`` of the most common length, and that length."""
    fit = stable(vectors.select("x").filter("x is not null").distinct())
    lengths = fit.groupBy(F.size("x").alias("d")).count()
    best = lengths.agg(F.max(F.struct("count", "d")).alias("best")).first().best
    d = best.d if best else 0
    return fit.filter(F.size("x") == d), d


def fit(vectors: DataFrame) -> Whitening:
    """Fit on each distinct vector ``x`` (see :func:`whole_entries`) once.

    Only sums reach the driver: one for each dimension and pair of dimensions.  Components
    along which nothing varies are left out, so a table with fewer than two distinct vectors
    gives none.
    """
    distinct, d = _distinct(vectors)
    n = distinct.count()
    if not n or not d:
        return Whitening(0, (0,) * d, np.zeros((d, 0)), np.zeros(0), np.zeros((d, d)))
    entry = lambda i: F.sum(F.col("x")[i].cast("decimal(38,0)"))
    sums = [int(s) for s in distinct.agg(F.array(*[entry(i) for i in range(d)]).alias("s")).first().s]
    centre = np.array([s // n for s in sums], dtype=np.int64)
    parts = distinct.mapInPandas(_square_sums(centre), "i int, j int, s string")
    totals = parts.groupBy("i", "j").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    found = {(r.i, r.j): int(r.s) for r in totals}
    # n**2 times the variance of each dimension, and of each sum of two
    spread = lambda squares, total: n * squares - total * total
    single = [spread(found[i, i], found[i, None]) for i in range(d)]
    covariance = np.zeros((d, d))
    for i in range(d):
        covariance[i, i] = Fraction(single[i], n * n)
        for j in range(i + 1, d):
            both = spread(found[i, j], found[i, None] + found[j, None])
            covariance[i, j] = covariance[j, i] = Fraction(both - single[i] - single[j], 2 * n * n)
    values, columns = np.linalg.eigh(covariance)
    keep = [k for k in reversed(range(d)) if values[k] > d * np.finfo(float).eps * values[-1]]
    values, columns = values[keep], columns[:, keep]
    return Whitening(n, tuple(sums), columns, values, covariance)


def _project(model: Whitening, components: int):
    """For ``mapInArrow``: whitened values and deviation of each row."""
    centre = np.array([s // model.n for s in model.sums], dtype=np.int64)
    rest = np.array([s % model.n for s in model.sums], dtype=np.int64)  # of the mean, in n-ths
    scaled = model.vectors[:, :components] / np.sqrt(model.values[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(centre)) - centre
            whitened = (x - rest / model.n) @ scaled
            largest = int(np.abs(x).max(initial=0)) * model.n + model.n
            far = (x if len(centre) * largest * largest < 1 << 63 else x.astype(object)) * model.n - rest
            squares = [str(s) for s in (far * far).sum(axis=1)]
            ends = pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32())
            whitened = pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(squares, pa.string()), whitened], ["row", "deviation", "whitened"])

    return run


def whiten(table: DataFrame, key: str = "vec_id", embedding: str = "embedding", components: int = 16) -> DataFrame:
    """Whitened coordinates of every vector, along the first ``components`` components.

    The model is fitted on the table itself (see :func:`fit`).  Returns, for each row and
    component (from 1, by falling variance): ``key``, ``component``, ``n`` (distinct vectors),
    ``deviation`` (squared distance of n times the vector from the sum of all, in 64ths;
    exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` of the components shown.  Entries may be up to 2**50 in magnitude.

    Rows whose vector is null, holds a null or a number that is not finite, or has another
    length than most, are left out.  Repeated rows each have a result.  A table without two
    distinct vectors has no components and gives no rows.  Other columns are ignored.
    """
    rows = table.select(F.struct(F.col(key)).alias("row"), whole_entries(F.col(embedding)).alias("x"))
    model = fit(rows)
    shown = min(components, len(model.values))
    key_type = table.schema[key].dataType.simpleString()
    result = f"row struct<`{key}`: {key_type}>, deviation string, whitened array<double>"
    if not shown:
        projected = rows.limit(0).selectExpr("row", "'0' as deviation", "array(0d) as whitened")
    else:
        usable = rows.filter(F.size("x") == len(model.sums))
        projected = usable.mapInArrow(_project(model, shown), result)
    explained = F.array(*[F.lit(float(v / np.trace(model.covariance))) for v in model.values[:shown]] or [F.lit(0.0)])
    return projected.select("row", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col(f"row.{key}").alias(key),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error(shown)).alias("identity_error"),
    )
