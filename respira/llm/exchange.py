"""Arrays as rows: tasks send each other many small values as few compressed byte planes.

The number of groups that values are dealt into (bins) grows with the corpus. If a task wrote a row for
each of them, the rows of a large corpus would hold a few values each and be mostly overhead. So values go
to at most ``FAN_OUT`` coarse bins first, and are dealt on from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respira.llm import planes
from respira.llm.words import Texts, slices

PARCEL = "bin long, sizes array<long>, data array<binary>"
PARCEL_SCHEMA = pa.schema([("bin", pa.int64()), ("sizes", pa.list_(pa.int64())), ("data", pa.list_(pa.binary()))])
PARCEL_NAMES = PARCEL_SCHEMA.names
FAN_OUT = 1024
# Values that a task deals on at once, and the bins' worth of values that it deals on in all.
DEALT_AT_ONCE, BINS_A_TASK = 2_000_000, 64


class Exchange:
    """Deals values into ``bins`` groups: columns of equal length, and arrays that some of their rows share.

    ``kinds`` are the types of the columns. Each value can belong to a row of the ``shared`` arrays, such as its
    document's id; only what a group's values refer to goes along, once.
    """

    def __init__(self, bins: int, kinds: list[type], shared: list[type] = ()):
        self.bins, self.kinds, self.shared = bins, list(kinds), list(shared)
        self.fan_out = FAN_OUT

    def widths(self) -> list[int]:
        """How many bins a row stands for after each dealing; 1 after the last."""
        found = [-(-self.bins // self.fan_out)]
        while found[-1] > 1:
            found.append(-(-found[-1] // self.fan_out))
        return found

    def pack(self, bins: np.ndarray, columns: list[np.ndarray], rows: np.ndarray | None = None,
             shared: list[np.ndarray] = (), width: int | None = None) -> pa.RecordBatch:
        """A row for each (coarse) bin. ``rows`` are the values' places in the shared arrays."""
        width = width or self.widths()[0]
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        keys, starts = np.unique(bins // width if width > 1 else bins, return_index=True)
        columns = [x[order] for x in columns] + ([bins.astype(np.uint32)] if width > 1 else [])
        if rows is not None:
            rows = rows[order]
            used, place = np.zeros(len(shared[0]), bool), np.zeros(len(shared[0]), np.uint32)
        sizes, data = [], []
        for start, end in zip(starts.tolist(), np.append(starts, len(order))[1:].tolist(), strict=True):
            part = [x[start:end] for x in columns]
            if rows is not None:
                own = rows[start:end]
                used[own] = True
                found = np.flatnonzero(used)
                used[found] = False
                place[found] = np.arange(len(found))
                part += [place[own], *(x[found] for x in shared)]
            sizes.append([len(x) for x in part])
            data.append([p for x in part for p in planes.split(x, level=1)])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.astype(np.int64)), pa.array(sizes, pa.list_(pa.int64())),
             pa.array(data, pa.list_(pa.binary()))], PARCEL_NAMES)

    def _unpack(self, table: pa.Table | pa.RecordBatch, coarse: bool = False) -> Iterator[list[np.ndarray]]:
        """The arrays of each row: columns, bins if they are coarse, places in shared arrays, and these."""
        kinds = self.kinds + [np.uint32] * coarse + ([np.uint32, *self.shared] if self.shared else [])
        for sizes, data in zip(table.column("sizes").to_pylist(), table.column("data"), strict=True):
            frames, out = data.as_py(), []
            for size, kind in zip(sizes, kinds, strict=True):
                width = np.dtype(kind).itemsize
                out.append(planes.join(frames[:width], size, kind) if size else np.zeros(0, kind))
                frames = frames[width:]
            yield out

    def read(self, table: pa.Table) -> list[np.ndarray]:
        """All values of the rows: the columns, then what they share, repeated for each value."""
        n = len(self.kinds)
        parts = [[*x[:n], *(y[x[n]] for y in x[n + 1:])] for x in self._unpack(table)]
        return [np.concatenate(x) for x in zip(*parts, strict=True)] or [
            np.zeros(0, x) for x in (*self.kinds, *self.shared)]

    def deal_on(self, sent: DataFrame) -> DataFrame:
        """Rows of single bins from those that ``pack`` made; for few bins, these are the same."""
        for width, finer in zip(self.widths(), self.widths()[1:]):
            # Any task can deal on any row; a coarse bin too large for one task is spread by sender.
            tasks = -(-width // BINS_A_TASK)
            sent = (sent.withColumn("_task", F.spark_partition_id() % tasks).repartition("bin", "_task")
                    .drop("_task").sortWithinPartitions("bin").mapInArrow(self._finer(finer), PARCEL))
        return sent

    def _finer(self, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        n = len(self.kinds)

        def pack(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
            columns = [np.concatenate(x) for x in zip(*(x[:n + 1] for x in parts), strict=True)]
            if not self.shared:
                return self.pack(columns[n].astype(np.int64), columns[:n], width=width)
            before = np.cumsum([0, *(len(x[n + 2]) for x in parts[:-1])])
            rows = np.concatenate([x[n + 1] + at for x, at in zip(parts, before, strict=True)])
            shared = [np.concatenate(x) for x in zip(*(x[n + 2:] for x in parts), strict=True)]
            return self.pack(columns[n].astype(np.int64), columns[:n], rows, shared, width)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, size, last = [], 0, None
            for batch in batches:
                for key, part in zip(batch.column("bin").to_pylist(), self._unpack(batch, coarse=True), strict=True):
                    if parts and (key != last or size >= DEALT_AT_ONCE):
                        yield pack(parts)
                        parts, size = [], 0
                    parts.append(part)
                    size, last = size + len(part[n]), key
            if parts:
                yield pack(parts)

        return deal


def lists(values: np.ndarray, heads: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Runs of values as lists; ``heads`` are the first places of the runs."""
    return pa.ListArray.from_arrays(pa.array(np.append(heads, len(values)).astype(np.int32)), pa.array(values, kind))


def frequent(docs: DataFrame, keys: Callable[[Texts], np.ndarray], bits: int, limit: int) -> tuple[np.ndarray, int]:
    """Buckets of more than ``limit`` keys, sorted, and the number of all keys of all documents.

    A key's bucket is its first ``bits`` bits. At most one bucket for each ``limit`` keys comes back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, _, texts in slices(batch):
                total += np.bincount((keys(texts) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.agg(F.sum("n").alias("n"), F.collect_list(
        F.when(F.col("n") > limit, F.col("bucket"))).alias("buckets")).first()
    return np.array(sorted(found.buckets), np.int64), found.n or 0
