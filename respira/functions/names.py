"""Parse archive paths and names of the form TTUUYYMM.dbc (type, state, two-digit year, month).

Every function maps Columns to a Column with built-in expressions, so they run inside
whole-stage code generation and can be applied to any listing size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-type prefixes and the health information system each belongs to:
# hospital admissions (SIH), deaths (SIM), live births (SINASC), outpatient care (SIA).
SYSTEM_BY_PREFIX = {
    "RD": "SIH", "ER": "SIH", "RJ": "SIH", "SP": "SIH", "CH": "SIH",
    "DO": "SIM",
    "DN": "SINASC",
    "PA": "SIA",
}
# Prefixes of the admission (SIH) layout.
ADMISSION_PREFIXES = ("RD", "ER", "RJ", "SP", "CH")
# Partition value used for archives whose prefix names no known system.
UNKNOWN_SYSTEM = "unknown"

_TWO_DIGITS = "^[0-9]{2}$"


def base_name(path: Column) -> Column:
    """Last path segment, case kept."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """Path up to (not including) its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def upper_name(name: Column) -> Column:
    return F.upper(name)


def source_stem(name: Column) -> Column:
    """Name without its last '.' and what follows; a name without '.' is kept whole."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def file_type(name_upper: Column) -> Column:
    """The two-letter prefix when it is a known type, else null."""
    prefix = F.substring(name_upper, 1, 2)
    return F.when(prefix.isin(list(SYSTEM_BY_PREFIX)), prefix)


def classify_system(name_upper: Column) -> Column:
    """System of an upper-cased name, or null for an unknown prefix."""
    prefix = F.substring(name_upper, 1, 2)
    expr = None
    for code, system in SYSTEM_BY_PREFIX.items():
        expr = (F.when(prefix == code, F.lit(system)) if expr is None
                else expr.when(prefix == code, F.lit(system)))
    return expr


def _long_enough(name_upper: Column) -> Column:
    # The extension counts towards the length of eight.
    return F.length(name_upper) >= 8


def file_state(name_upper: Column) -> Column:
    """Characters 3-4, unvalidated, when the name has at least eight characters."""
    return F.when(_long_enough(name_upper), F.substring(name_upper, 3, 2))


def file_year(name_upper: Column) -> Column:
    """Characters 5-6 as a year with a century pivot at 50; null unless two ASCII digits."""
    yy = F.substring(name_upper, 5, 2)
    value = yy.cast("int")
    return F.when(_long_enough(name_upper) & yy.rlike(_TWO_DIGITS),
                  value + F.when(value < 50, F.lit(2000)).otherwise(F.lit(1900)))


def file_month(name_upper: Column) -> Column:
    """Characters 7-8 as a number, without range check; null unless two ASCII digits."""
    mm = F.substring(name_upper, 7, 2)
    return F.when(_long_enough(name_upper) & mm.rlike(_TWO_DIGITS), mm.cast("int"))


def landing_path(root: str, name: Column) -> Column:
    """Where a downloaded archive lands: root/20YY/name, always the 21st century."""
    return F.concat(F.lit(root.rstrip("/") + "/20"), F.substring(name, 5, 2), F.lit("/"), name)


def lake_key(base: str, system: Column, dir_year: Column, stem: Column) -> Column:
    """Logical key of a converted file: base/system/year folder/stem.parquet."""
    return F.concat_ws("/", F.lit(base), F.lower(F.coalesce(system, F.lit(UNKNOWN_SYSTEM))),
                       dir_year, F.concat(stem, F.lit(".parquet")))
