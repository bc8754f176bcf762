"""Bronze layer: decoded records with standard names and types, lineage and file descriptors.

No deep cleaning happens here: names are trimmed and upper-cased, blank text becomes null, a few
listed columns become numbers, and each row is tagged with the archive it came from. Writes are
partitioned by system, year folder and source file so that re-ingesting one archive replaces
exactly its own output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.functions import cleaning as c
from respira.functions import names
from respira.operators.silver import DEFAULT_LANDING_ROOT, LISTING_SQL, number_sql
from respira.session import new_output_dir, small_splits
from respira.sources import listing as L
from respira.sources.tables import read_table

# Columns of the admission (SIH) layout, in file order.
ADMISSION_COLUMNS = (
    "UF_ZI", "ANO_CMPT", "MES_CMPT", "MUNIC_RES", "NASC", "SEXO", "IDADE", "PROC_REA", "VAL_TOT",
    "DIAS_PERM", "DT_INTER", "DT_SAIDA", "DIAG_PRINC", "MORTE", "NACIONAL", "CEP", "ESPEC",
    "N_AIH", "IDENT", "COBRANCA", "NATUREZA", "GESTAO", "MUNIC_MOV", "COD_IDADE", "CAR_INT",
    "HOMONIMO", "NUM_FILHOS", "INSTRU", "VINCPREV", "SEQUENCIA", "ARQUIVO_ORIGEM",
)
# Columns of the seven-column layout of death, birth, outpatient and unknown-prefix files.
GENERIC_COLUMNS = ("REGISTRO", "UF", "ANO", "MES", "CODIGO", "VALOR", "ARQUIVO_ORIGEM")
# Columns made numeric on conversion: counts, then amounts. Names absent from a layout are skipped.
COUNT_COLUMNS = ("IDADE", "ANO", "MES", "PESO", "APGAR1", "APGAR5", "QTDFILVIVO", "QTDFILMORT",
                 "DIAS_PERM")
AMOUNT_COLUMNS = ("VAL_TOT", "VALOR")
PARTITION_COLUMNS = ("system", "dir_year", "source_stem")
LINEAGE_COLUMNS = ("file_id",)
# Defaults stamped when the archive name lacks a part: state code 35, year 2020, month 1.
DEFAULT_STATE, DEFAULT_YEAR, DEFAULT_MONTH = "35", 2020, 1

BRONZE_ADMISSION_SHOWN = ["file_id", "record_no", "ARQUIVO_ORIGEM", "IDADE", "DIAS_PERM", "VAL_TOT",
                          "DIAG_PRINC", "DT_INTER", "MUNIC_RES", "SEXO", "PROC_REA", "MORTE",
                          "N_AIH", "system", "dir_year", "source_stem"]


def standardize(records: DataFrame, keep=LINEAGE_COLUMNS) -> DataFrame:
    """Trimmed upper-case column names; empty or all-blank text becomes null. Columns in
    ``keep`` pass through untouched."""
    cols = []
    for field in records.schema.fields:
        if field.name in keep:
            cols.append(F.col(field.name))
            continue
        col = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            col = c.blank_to_null(col)
        cols.append(col.alias(field.name.strip().upper()))
    return records.select(*cols)


def coerce_numbers(records: DataFrame, columns=COUNT_COLUMNS + AMOUNT_COLUMNS) -> DataFrame:
    """Listed text columns that exist become double; unreadable values become null."""
    present = {f.name for f in records.schema.fields if f.dataType.simpleString() == "string"}
    return records.withColumns({name: c.parse_number(F.col(name))
                                for name in columns if name in present})


def non_null_counts(records: DataFrame, columns, by=None) -> DataFrame:
    """Per group (or overall), how many rows hold a value in each column. One pass, partial
    aggregation, one small row per group."""
    aggs = [F.count(F.col(f"`{name}`")).alias(name) for name in columns]
    return records.groupBy(*by).agg(*aggs) if by else records.agg(*aggs)


def drop_null_columns(records: DataFrame, keep=()) -> DataFrame:
    """Drop columns null in every row; an empty input keeps its schema. Only one aggregated row
    comes back to the driver."""
    candidates = [n for n in records.columns if n not in keep]
    counts = (records.agg(F.count(F.lit(1)).alias("__rows"),
                          *[F.count(F.col(f"`{n}`")).alias(n) for n in candidates])
              .first().asDict())
    if counts["__rows"] == 0:
        return records
    return records.drop(*[n for n in candidates if counts[n] == 0])


def null_columns_per_file(records: DataFrame, key: str = "file_id") -> DataFrame:
    """(file, column) pairs where the column is null in every row of the file; an empty string
    is a value. A file's rows are combined inside each task before the shuffle, so one huge
    archive costs no more than many small ones."""
    columns = [n for n in records.columns if n != key]
    counts = non_null_counts(records, columns, by=[key])
    stacked = counts.unpivot(key, columns, "column_name", "present")
    return stacked.filter(F.col("present") == 0).select(key, "column_name")


def with_archive(records: DataFrame, archive_files: DataFrame, root: str | None = None) -> DataFrame:
    """Attach the archive's name parts (file_name, dir_year, source_stem, system, ...) by file_id."""
    parts = L.with_name_parts(archive_files, root).drop("length", "modification_time")
    return records.join(parts, "file_id", "left")


def descriptor_columns(upper_name_col="upper_name") -> dict:
    """State, year and month from the archive name, with defaults for missing parts."""
    upper = F.col(upper_name_col)
    month = names.file_month(upper)
    return {
        "state": F.coalesce(names.file_state(upper), F.lit(DEFAULT_STATE)),
        "year": F.coalesce(names.file_year(upper), F.lit(DEFAULT_YEAR)),
        "month": F.when(month.isNull() | (month == 0), F.lit(DEFAULT_MONTH)).otherwise(month),
    }


def records_of_listed(records: DataFrame, archive_files: DataFrame, root: str) -> DataFrame:
    """Rows of listed archives with their name parts; repeats kept."""
    listed = L.listed_archives(archive_files, root).select(
        "file_id", "dir_year", "source_stem", "system", "file_name")
    return records.join(listed, "file_id")


def bronze_admissions(admissions_raw: DataFrame, archive_files: DataFrame, root: str,
                      null_columns=None) -> DataFrame:
    """Bronze admission records of listed archives: standard names, blanks as null, listed counts
    and amounts numeric, all-null columns dropped, lineage and partition columns added.

    ``null_columns`` may name the columns null in every row when they are already known (from a
    per-file profile); otherwise an extra aggregation pass finds them."""
    rows = records_of_listed(standardize(admissions_raw), archive_files, root).drop("file_name")
    rows = rows.withColumn("record_no", F.col("SEQUENCIA"))
    # The drop runs before coercion: a column of unreadable numbers is kept, as nulls.
    if null_columns is None:
        rows = drop_null_columns(rows, keep=("file_id", "record_no") + PARTITION_COLUMNS)
    else:
        rows = rows.drop(*null_columns)
    return coerce_numbers(rows)


def bronze_generic_records(other_records: DataFrame, archive_files: DataFrame, root: str) -> DataFrame:
    """Bronze records of the seven-column layout, with numeric year, month and amount."""
    rows = records_of_listed(standardize(other_records), archive_files, root).drop("file_name")
    return rows.withColumns({name: c.parse_trimmed_number(F.col(name))
                             for name in ("ANO", "MES", "VALOR")})


def write_partitioned(rows: DataFrame, target: str, mode: str = "overwrite",
                      max_records_per_file: int = 5_000_000) -> None:
    """Write Snappy Parquet partitioned by system, year folder and source file. Null systems go
    under 'unknown'. Only partitions present in ``rows`` are replaced, so other archives' output
    stays. No shuffle is added: each task writes the partitions of its own rows, which keeps a
    single huge archive spread over many writers. Tasks read little each, since they sort what they write."""
    out = rows.withColumn("system", F.coalesce(F.col("system"), F.lit(names.UNKNOWN_SYSTEM)))
    with small_splits(rows.sparkSession):
        (out.write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy")
         .option("maxRecordsPerFile", max_records_per_file)
         .partitionBy(*PARTITION_COLUMNS)
         .parquet(target))


def read_partitioned(spark: SparkSession, target: str, data_schema) -> DataFrame:
    """Read a partitioned output back with partition values kept as text."""
    from pyspark.sql.types import StringType, StructField, StructType

    fields = [f for f in data_schema.fields if f.name not in PARTITION_COLUMNS]
    schema = StructType(fields + [StructField(n, StringType()) for n in PARTITION_COLUMNS])
    return spark.read.schema(schema).option("mergeSchema", "true").parquet(target)


def per_file_outputs(records: DataFrame, key: str = "file_id") -> list[DataFrame]:
    """The records without the columns that are null throughout their file. Files that lack the same columns
    share an output, so there are as many as there are different layouts, not files."""
    names = [n for n in records.columns if n != key]
    lacking = F.array_compact(F.array(*[F.when(F.count(n) == 0, F.lit(n)) for n in names]))
    layouts = records.groupBy(key).agg(lacking.alias("_lacking"))
    # One row per layout comes back.
    found = [r["_lacking"] for r in layouts.select("_lacking").distinct().collect()]
    files = {tuple(x): layouts.filter(F.col("_lacking") == F.array(*map(F.lit, x)).cast("array<string>")) for x in found}
    return [records.join(some.select(key), key, "left_semi").drop(*x) for x, some in sorted(files.items())] or [records]


def union_batches(frames) -> DataFrame:
    """Concatenate per-file outputs with different column sets by name; repeats kept and a
    column missing from one output is null in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables in a folder.

def _t(spark, folder, name):
    return read_table(spark, folder, name)


def bronze_standardize_job(spark: SparkSession, folder: str) -> DataFrame:
    return standardize(_t(spark, folder, "admissions_raw")).select(
        "file_id", "SEQUENCIA", "IDADE", "VAL_TOT", "DIAS_PERM", "DT_INTER", "DIAG_PRINC",
        "MUNIC_RES", "SEXO", "GESTAO")


def source_lineage(records: DataFrame, archive_files: DataFrame, record_no: str) -> DataFrame:
    """Each record with the base name of its archive (case kept) and its position in it."""
    return (records.select("file_id", F.col(record_no).alias("record_no"))
            .join(archive_files.select("file_id", names.base_name(F.col("path")).alias("source_file")),
                  "file_id", "left")
            .select("file_id", "source_file", "record_no"))


def source_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    files = _t(spark, folder, "archive_files")
    return (source_lineage(_t(spark, folder, "admissions_raw"), files, "SEQUENCIA")
            .unionByName(source_lineage(_t(spark, folder, "other_records"), files, "REGISTRO")))


def descriptor_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_archive(_t(spark, folder, "other_records").select("file_id", "REGISTRO"),
                        _t(spark, folder, "archive_files").select("file_id", "path"))
    return rows.select("file_id", "REGISTRO", *[v.alias(k) for k, v in descriptor_columns().items()])


def drop_null_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_columns_per_file(_t(spark, folder, "admissions_raw"))


def coerce_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_numbers(_t(spark, folder, "admissions_raw").select(
        "file_id", "SEQUENCIA", "IDADE", "DIAS_PERM"))


def coerce_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    adm = _t(spark, folder, "admissions_raw").select(
        "file_id", F.col("SEQUENCIA").alias("record_no"), c.parse_number(F.col("VAL_TOT")).alias("amount"))
    other = _t(spark, folder, "other_records").select(
        "file_id", F.col("REGISTRO").alias("record_no"), c.parse_number(F.col("VALOR")).alias("amount"))
    return adm.unionByName(other)


def bronze_admissions_job(spark: SparkSession, folder: str,
                          root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Build Bronze admissions, write them partitioned to a new folder and read them back."""
    bronze = bronze_admissions(_t(spark, folder, "admissions_raw"), _t(spark, folder, "archive_files"), root)
    target = new_output_dir(spark, "bronze-admissions")
    write_partitioned(bronze, target)
    back = read_partitioned(spark, target, bronze.schema)
    return back.select(*[n for n in BRONZE_ADMISSION_SHOWN if n in back.columns])


def bronze_generic_records_job(spark: SparkSession, folder: str,
                               root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Build Bronze generic records, write them partitioned (unknown systems under 'unknown')
    and return the rows as built."""
    bronze = bronze_generic_records(_t(spark, folder, "other_records"), _t(spark, folder, "archive_files"), root)
    bronze = bronze.select("file_id", "REGISTRO", "UF", "ANO", "MES", "CODIGO", "VALOR",
                           "ARQUIVO_ORIGEM", "system", "dir_year", "source_stem")
    write_partitioned(bronze, new_output_dir(spark, "bronze-generic"))
    return bronze


def union_batches_job(spark: SparkSession, folder: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """The admissions of all listed files, each file with only the columns it fills, combined by name."""
    rows = records_of_listed(_t(spark, folder, "admissions_raw"), _t(spark, folder, "archive_files"), root)
    rows = rows.filter(F.col("system") == "SIH").select("file_id", "SEQUENCIA", "CEP", "HOMONIMO", "NUM_FILHOS", "GESTAO")
    return union_batches(per_file_outputs(rows)).select(*rows.columns)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_TRIMMED_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"


def _blank(x: str) -> str:
    return rf"CASE WHEN NOT regexp_matches({x}, '^\s*$') THEN {x} END"


def _trimmed_number(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), {_TRIMMED_NUMBER}) THEN try_cast(trim({x}) AS DOUBLE) END"


BRONZE_STANDARDIZE_SQL = f"""
SELECT file_id, SEQUENCIA, {_blank('IDADE')} AS IDADE, {_blank('VAL_TOT')} AS VAL_TOT,
       {_blank('DIAS_PERM')} AS DIAS_PERM, {_blank('DT_INTER')} AS DT_INTER,
       {_blank('DIAG_PRINC')} AS DIAG_PRINC, {_blank('MUNIC_RES')} AS MUNIC_RES,
       {_blank('SEXO')} AS SEXO, {_blank('GESTAO')} AS GESTAO
FROM admissions_raw"""

SOURCE_LINEAGE_SQL = """
SELECT r.file_id, regexp_extract(f.path, '[^/]*$') AS source_file, r.SEQUENCIA AS record_no
FROM admissions_raw r LEFT JOIN archive_files f USING (file_id)
UNION ALL
SELECT r.file_id, regexp_extract(f.path, '[^/]*$') AS source_file, r.REGISTRO AS record_no
FROM other_records r LEFT JOIN archive_files f USING (file_id)"""

DESCRIPTOR_DEFAULTS_SQL = """
WITH n AS (
  SELECT r.file_id, r.REGISTRO, upper(regexp_extract(f.path, '[^/]*$')) AS u
  FROM other_records r LEFT JOIN archive_files f USING (file_id)
),
d AS (
  SELECT file_id, REGISTRO,
         CASE WHEN length(u) >= 8 THEN substr(u, 3, 2) END AS state,
         CASE WHEN length(u) >= 8 AND regexp_matches(substr(u, 5, 2), '^[0-9]{2}$')
              THEN CAST(substr(u, 5, 2) AS INTEGER)
                   + CASE WHEN CAST(substr(u, 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END END AS year,
         CASE WHEN length(u) >= 8 AND regexp_matches(substr(u, 7, 2), '^[0-9]{2}$')
              THEN CAST(substr(u, 7, 2) AS INTEGER) END AS month
  FROM n
)
SELECT file_id, REGISTRO, coalesce(state, '35') AS state, CAST(coalesce(year, 2020) AS INTEGER) AS year,
       CAST(CASE WHEN month IS NULL OR month = 0 THEN 1 ELSE month END AS INTEGER) AS month
FROM d"""

DROP_NULL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_id, '{name}' AS column_name FROM admissions_raw GROUP BY file_id HAVING count({name}) = 0"
    for name in ADMISSION_COLUMNS)

COERCE_COUNTS_SQL = f"""
SELECT file_id, SEQUENCIA, {number_sql('IDADE')} AS IDADE, {number_sql('DIAS_PERM')} AS DIAS_PERM
FROM admissions_raw"""

COERCE_AMOUNTS_SQL = f"""
SELECT file_id, SEQUENCIA AS record_no, {number_sql('VAL_TOT')} AS amount FROM admissions_raw
UNION ALL
SELECT file_id, REGISTRO AS record_no, {number_sql('VALOR')} AS amount FROM other_records"""

_SYSTEM_SQL = """CASE WHEN upper(substr(file_name, 1, 2)) IN ('RD', 'ER', 'RJ', 'SP', 'CH') THEN 'SIH'
         WHEN upper(substr(file_name, 1, 2)) = 'DO' THEN 'SIM' WHEN upper(substr(file_name, 1, 2)) = 'DN' THEN 'SINASC'
         WHEN upper(substr(file_name, 1, 2)) = 'PA' THEN 'SIA' END"""

BRONZE_ADMISSIONS_SQL = "WITH " + LISTING_SQL + f"""
SELECT r.file_id, r.SEQUENCIA AS record_no, r.ARQUIVO_ORIGEM,
       {number_sql(_blank('r.IDADE'))} AS IDADE, {number_sql(_blank('r.DIAS_PERM'))} AS DIAS_PERM,
       {number_sql(_blank('r.VAL_TOT'))} AS VAL_TOT,
       {_blank('r.DIAG_PRINC')} AS DIAG_PRINC, {_blank('r.DT_INTER')} AS DT_INTER,
       {_blank('r.MUNIC_RES')} AS MUNIC_RES, {_blank('r.SEXO')} AS SEXO, {_blank('r.PROC_REA')} AS PROC_REA,
       {_blank('r.MORTE')} AS MORTE, {_blank('r.N_AIH')} AS N_AIH,
       coalesce({_SYSTEM_SQL}, 'unknown') AS system, l.dir_year, l.source_stem
FROM admissions_raw r JOIN listed l USING (file_id)"""

BRONZE_GENERIC_RECORDS_SQL = "WITH " + LISTING_SQL + f"""
SELECT r.file_id, r.REGISTRO, {_blank('r.UF')} AS UF, {_trimmed_number(_blank('r.ANO'))} AS ANO,
       {_trimmed_number(_blank('r.MES'))} AS MES, {_blank('r.CODIGO')} AS CODIGO,
       {_trimmed_number(_blank('r.VALOR'))} AS VALOR, {_blank('r.ARQUIVO_ORIGEM')} AS ARQUIVO_ORIGEM,
       {_SYSTEM_SQL} AS system, l.dir_year, l.source_stem
FROM other_records r JOIN listed l USING (file_id)"""

UNION_BATCHES_SQL = "WITH " + LISTING_SQL + f"""
SELECT r.file_id, r.SEQUENCIA, r.CEP, r.HOMONIMO, r.NUM_FILHOS, r.GESTAO
FROM admissions_raw r JOIN listed l USING (file_id)
WHERE {_SYSTEM_SQL} = 'SIH'"""

