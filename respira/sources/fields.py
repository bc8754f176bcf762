"""Chosen fields of archives, from bytes in a table or straight from files.

    spark.dataSource.register(ArchiveSource)
    spark.read.format("dbc").schema("DIAG_PRINC string, VAL_TOT string, _path string").load("/mnt/landing/dbc/2020")

Only the fields in the schema are read from the records. Filters on ``_path`` skip whole archives."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringContains,
                                    StringEndsWith, StringStartsWith)
from pyspark.sql.types import StringType, StructType

from respira.sources import dbc
from respira.sources.archives import read_bytes, spread
from respira.sources.landing import filesystem_for

PATH, POSITION, ERROR = "_path", "_position", "_error"
KINDS = {POSITION: pa.int64()}


def field_batches(raw: bytes, path: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The records of an archive with the columns ``names``: its fields in any letter case (null if it lacks
    one), ``_path``, ``_position`` and ``_error``. An archive that can't be decoded gives one row with the error,
    or raises it if ``_error`` is not asked for."""
    schema = pa.schema([(name, KINDS.get(name, pa.string())) for name in names])
    try:
        for positions, columns in dbc.dbf_blocks(dbc.dbc_to_dbf(raw), only={name.upper() for name in names}):
            found = {name.upper(): column for name, column in columns.items()}
            found[POSITION.upper()] = positions
            data = [pa.array([path] * len(positions)) if name == PATH
                    else pa.array(found[name.upper()], schema.field(name).type) if name.upper() in found
                    else pa.nulls(len(positions), pa.string()) for name in names]
            yield pa.RecordBatch.from_arrays(data, schema=schema)
    except dbc.ArchiveError as error:
        if ERROR not in names:
            raise
        row = {PATH: path, ERROR: str(error)}
        yield pa.RecordBatch.from_pylist([{name: row.get(name) for name in names}], schema=schema)


def archive_columns(archives: DataFrame, fields: list[str]) -> DataFrame:
    """Records of archives held as bytes (``file_name``, ``content``): ``_path`` (the name), ``_error`` and
    ``fields`` as text."""
    names = [PATH, ERROR, *fields]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, raw in zip(batch.column("file_name"), batch.column("content")):
                yield from field_batches(raw.as_py() or b"", path.as_py(), names)

    return spread(archives.select("file_name", "content")).mapInArrow(read, ", ".join(f"`{n}` string" for n in names))


@dataclass
class Archive(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.names, self.wanted = folder, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        tests = {EqualTo: lambda p, v: p == v, In: lambda p, v: p in v, StringContains: lambda p, v: v in p,
                 StringStartsWith: str.startswith, StringEndsWith: str.endswith}
        for one in filters:
            if type(one) in tests and one.attribute == (PATH,):
                self.wanted.append((tests[type(one)], one.value))
            else:
                yield one

    def partitions(self) -> list[Archive]:
        fs, base = filesystem_for(self.folder)
        prefix = self.folder[:len(self.folder) - len(base)] if self.folder.endswith(base) else ""
        found = fs.get_file_info(pafs.FileSelector(base, recursive=True))
        paths = sorted(prefix + x.path for x in found if x.is_file and re.search(r"\.dbc$", x.base_name, re.I))
        return [Archive(p) for p in paths if all(test(p, value) for test, value in self.wanted)]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        # Without any archive Spark asks for a single empty partition.
        return field_batches(read_bytes(partition.path), partition.path, self.names) if partition else iter(())


class ArchiveSource(DataSource):
    """Archives of a folder and those below it, one task each."""

    @classmethod
    def name(cls) -> str:
        return "dbc"

    def schema(self) -> str:
        raise ValueError("name the fields to read with .schema(...), all of type string")

    def reader(self, schema: StructType) -> ArchiveReader:
        other = [f.name for f in schema if f.name != POSITION and f.dataType != StringType()]
        if other:
            raise ValueError(f"fields are read as text; cast {', '.join(other)} afterwards")
        return ArchiveReader(self.options["path"].rstrip("/"), schema)
