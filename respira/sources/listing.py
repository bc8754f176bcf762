"""The archive listing: which landed files exist now, where they sit and what their names say.

``archive_files`` holds one row per landed copy of an archive. A re-issued archive lands again at
the same path with a later ``load_id``; the current listing keeps the latest copy of each path.
The listing grows with the number of archives (a few per million records), so everything here is
a narrow projection that later joins can broadcast once adaptive execution has measured it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from respira.functions import names

YEAR_FOLDER_PATTERN = "^[0-9]{4}$"


def current_listing(archive_files: DataFrame) -> DataFrame:
    """Per path, the row with the greatest load_id (file_id breaks a tie)."""
    latest = Window.partitionBy("path").orderBy(F.col("load_id").desc(), F.col("file_id").desc())
    return (archive_files
            .withColumn("_version_rank", F.row_number().over(latest))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def listing_as_of(archive_files: DataFrame, load_id: int) -> DataFrame:
    """The listing as it stood after landing run ``load_id``."""
    return current_listing(archive_files.filter(F.col("load_id") <= F.lit(load_id)))


def with_name_parts(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Add directory, file_name, upper_name, source_stem, dir_year and the name descriptor
    (system, type, state, year, month). ``dir_year`` is the folder directly holding the file."""
    path = F.col("path")
    name = names.base_name(path)
    upper = names.upper_name(name)
    directory = names.parent_dir(path)
    derived = ("directory", "file_name", "upper_name", "source_stem", "dir_year", "system", "type",
               "state", "year", "month", "in_year_folder")
    out = listing.drop(*derived).select(
        "*",
        directory.alias("directory"),
        name.alias("file_name"),
        upper.alias("upper_name"),
        names.source_stem(name).alias("source_stem"),
        names.base_name(directory).alias("dir_year"),
        names.classify_system(upper).alias("system"),
        names.file_type(upper).alias("type"),
        names.file_state(upper).alias("state"),
        names.file_year(upper).alias("year"),
        names.file_month(upper).alias("month"),
    )
    if root is not None:
        out = out.withColumn("in_year_folder", in_year_folder(path, root))
    return out


def _relative(path: Column, root: str) -> Column:
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def in_year_folder(path: Column, root: str) -> Column:
    """True when the file sits directly inside a four-digit folder directly under ``root``."""
    parts = F.split(_relative(path, root), "/")
    return (F.coalesce(F.size(parts) == 2, F.lit(False))
            & F.coalesce(F.element_at(parts, 1).rlike(YEAR_FOLDER_PATTERN), F.lit(False)))


def has_archive_extension(name: Column) -> Column:
    """Names ending in exactly '.dbc' or '.DBC'; mixed case such as '.Dbc' is not listed."""
    return name.endswith(".dbc") | name.endswith(".DBC")


def any_case_archive(name: Column) -> Column:
    """Names ending in '.dbc' in any letter case."""
    return F.lower(name).endswith(".dbc")


def listed_archives(archive_files: DataFrame, root: str) -> DataFrame:
    """Archives an ingestion run picks up: current copies directly inside a year folder under
    ``root`` whose name ends in '.dbc' or '.DBC'."""
    listing = with_name_parts(current_listing(archive_files), root)
    return listing.filter(F.col("in_year_folder") & has_archive_extension(F.col("file_name")))


def file_manifest(archive_files: DataFrame) -> DataFrame:
    """Archives directly inside each folder, listed against their own directory, with size."""
    listing = with_name_parts(current_listing(archive_files))
    return (listing.filter(has_archive_extension(F.col("file_name")))
            .select("path", "directory", "file_name", "length"))


def year_discovery(archive_files: DataFrame, root: str) -> DataFrame:
    """Year batches: distinct four-digit folders directly under ``root`` that hold something."""
    parts = F.split(_relative(F.col("path"), root), "/")
    folders = (current_listing(archive_files)
               .select(parts.alias("parts"))
               .filter(F.size("parts") >= 2)
               .select(F.element_at("parts", 1).alias("dir_year"))
               .filter(F.col("dir_year").rlike(YEAR_FOLDER_PATTERN))
               .distinct())
    return folders.select("dir_year",
                          F.concat(F.lit(root.rstrip("/") + "/"), F.col("dir_year")).alias("year_path"))


def filter_extension(archive_files: DataFrame) -> DataFrame:
    """Current archives whose name ends in '.dbc' in any case."""
    listing = with_name_parts(current_listing(archive_files))
    return listing.filter(any_case_archive(F.col("file_name"))).select("file_id", "file_name")


def select_files(archive_files: DataFrame, file_type: str = "RD", state: str = "MA",
                 yy: str = "25") -> DataFrame:
    """The download filter: type prefix (case-sensitive), state (any case) and two-digit year."""
    listing = with_name_parts(current_listing(archive_files))
    name = F.col("file_name")
    return listing.filter(
        any_case_archive(name)
        & name.startswith(file_type)
        & (F.upper(F.substring(name, 3, 2)) == F.lit(state.upper()))
        & (F.substring(name, 5, 2) == F.lit(yy))
    )
