"""Whitened embeddings: uncorrelated components of equal spread, largest first.

The covariance is never formed from the data as it is, since that would lose the small components. Instead
the centred rows are made orthogonal by repeated Cholesky steps: the products of their columns are summed over
all tasks, the triangular factor of that small matrix is divided out of the rows, and the next pass does the
same with what is left. The factors multiply to the R of a QR decomposition, whose singular vectors are the
components. Only such small matrices leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.session import new_output_dir
from respira.sources.tables import table_path

# A component is kept if its spread is above this share of the largest one's; below it is rounding.
LEAST_SPREAD = 1e-11
PASSES = 3
ROUNDING = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What the fit found: ``count`` and ``sums`` of the fitted vectors, and per component its direction
    (a column), variance and share of the whole variance."""
    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _vectors(column: pa.Array) -> np.ndarray:
    """Rows of whole numbers, stored as bytes."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.int64).reshape(len(column), -1)


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    # Whole numbers up to the division, so that close values keep all their digits.
    return (x * count - sums) / count


def whole_vectors(rows: DataFrame, scale: int, shift: int) -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``scale``, rounded down, plus ``shift``, as bytes. Rows without a
    vector, and those with missing or endless entries, are left out."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = set(pc.list_value_length(vectors).to_pylist())
            if len(sizes) > 1:
                raise ValueError(f"vectors of different lengths: {sorted(sizes)}")
            x = np.floor(scale * vectors.flatten().to_numpy().astype(float)).astype(np.int64) + shift
            x = x.reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in x], pa.binary())],
                                             ["vec_id", "x"])

    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    usable = rows.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return usable.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, x binary")


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum over all rows of ``of(x)``, a small matrix for each batch; None without rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_vectors(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["line", "cells"])

    lines = vectors.select("x").mapInArrow(partial, f"line long, cells array<{kind}>")
    cells = lines.select("line", F.posexplode("cells").alias("at", "cell"))
    sums = cells.groupBy("line", "at").agg(F.sum("cell").alias("cell")).toPandas()
    if sums.empty:
        return None
    out = np.zeros((sums.line.max() + 1, sums["at"].max() + 1), np.int64 if kind == "long" else float)
    out[sums.line, sums["at"]] = sums.cell
    return out


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the different vectors among ``vectors`` (column ``x``), each once; None if there are none.

    Directions without spread, as in columns that never change, give no component."""
    spark = vectors.sparkSession
    target = new_output_dir(spark, "vectors")
    vectors.select("x").distinct().write.parquet(target)
    vectors = spark.read.parquet(target)
    sums = _total(vectors, lambda x: np.concatenate([x.sum(0), [len(x)]])[None], "long")
    if sums is None:
        return None
    count, sums = int(sums[0, -1]), sums[0, :-1]
    whole = np.eye(len(sums))
    variance = 0.0
    for step in range(PASSES):
        left = np.linalg.inv(whole)

        def products(x: np.ndarray, left: np.ndarray = left) -> np.ndarray:
            rows = _centred(x, count, sums) @ left
            return rows.T @ rows

        gram = _total(vectors, products, "double")
        variance = variance or np.trace(gram) / count
        if not variance:
            return Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
        # The shift keeps the factor defined where columns depend on each other; later passes take it out.
        shift = 11 * len(sums) * (count + len(sums) + 1) * ROUNDING * np.trace(gram) if step == 0 else 0.0
        whole = _factor(gram, shift) @ whole
    _, spread, directions = np.linalg.svd(whole)
    kept = np.flatnonzero(spread > LEAST_SPREAD * spread[0])[:components]
    directions = directions[kept].T
    # Either sign would do; the largest entry of each direction is made positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(kept))])
    variances = spread[kept] ** 2 / count
    return Whitening(count, sums, directions, variances, variances / variance)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of ``gram``, with as much added to its diagonal as that needs."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, ROUNDING * np.trace(gram))


def whiten(rows: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """One row for each vector and component: ``vec_id``, ``component`` (from 1), ``n`` (different vectors),
    ``deviation`` (squared distance from the mean, times n squared; null beyond a long), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the covariance of all
    components is from the identity at most).

    Repeated vectors count once in the fit, and each of their rows is returned. Rows with a null vector or with
    null or non-finite entries are left out; a null ``vec_id`` stays null; other columns are not read. Without
    any spread there are no components and no rows. Vectors of different lengths are an error.
    """
    spark = rows.sparkSession
    target = new_output_dir(spark, "vectors")
    whole_vectors(rows, scale, shift).write.parquet(target)
    vectors = spark.read.parquet(target)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    found = fit(vectors, components)
    if found is None or not len(found.variances):
        return spark.createDataFrame([], schema)
    axes = found.directions / np.sqrt(found.variances)
    count, sums, kept = found.count, found.sums, len(found.variances)

    def products(x: np.ndarray) -> np.ndarray:
        white = _centred(x, count, sums) @ axes
        return white.T @ white

    error = float(np.abs(_total(vectors.select("x").distinct(), products, "double") / count - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch.column("x"))
            apart = x * count - sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((apart ** 2).sum(1), mask=~fits)
            size = len(x) * kept
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), kept))),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(size, count)),
                 deviation.take(pa.array(np.repeat(np.arange(len(x)), kept))),
                 pa.array((_centred(x, count, sums) @ axes).ravel()), pa.array(np.tile(found.explained, len(x))),
                 pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
