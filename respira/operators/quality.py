"""Data-quality tests. Each returns the violating rows or values, so an empty result is a pass.

The tests are grouped aggregations or filters: they scale with the table and never pull rows
to the driver. ``enforce`` turns a report into a failed load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.sources.tables import read_table


def check_unique(df: DataFrame, columns) -> DataFrame:
    """Non-null key values present more than once, with ``n`` their row count."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return (df.dropna(subset=cols).groupBy(*cols).agg(F.count("*").alias("n"))
            .filter(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str, show=None) -> DataFrame:
    """Rows where ``column`` is null (blank text is a value), projected to ``show``."""
    rows = df.filter(F.col(column).isNull())
    return rows.select(*show) if show else rows


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-null values outside ``values`` (compared exactly), with ``n`` their row count."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count("*").alias("n")))


class QualityGateError(RuntimeError):
    """Raised when a load fails one of its data-quality tests."""


def enforce(report: DataFrame) -> None:
    """Fail the load when any test of a gate report (test, table_name, column_name, failures)
    counted a failure. The report is a few rows, one per test."""
    failed = report.filter(F.col("failures") > 0).collect()
    if failed:
        detail = ", ".join(f"{r.test}({r.table_name}.{r.column_name})={r.failures}" for r in failed)
        raise QualityGateError("quality gate failed: " + detail)


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique(read_table(spark, folder, "municipalities"), "municipality_code")


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(read_table(spark, folder, "admissions_raw"), "DIAG_PRINC",
                          show=["file_id", "SEQUENCIA"])


# Sex codes accepted in the raw admission records.
ACCEPTED_SEX_CODES = ("1", "2", "3")


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_accepted_values(read_table(spark, folder, "admissions_raw"), "SEXO",
                                 ACCEPTED_SEX_CODES)


CHECK_UNIQUE_SQL = """
SELECT municipality_code, CAST(count(*) AS BIGINT) AS n FROM municipalities
WHERE municipality_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "SELECT file_id, SEQUENCIA FROM admissions_raw WHERE DIAG_PRINC IS NULL"

CHECK_ACCEPTED_VALUES_SQL = """
SELECT SEXO, CAST(count(*) AS BIGINT) AS n FROM admissions_raw
WHERE SEXO IS NOT NULL AND SEXO NOT IN ('1', '2', '3') GROUP BY 1"""
