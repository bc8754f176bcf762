"""Command line for the lake's jobs.

    spark-submit --py-files respira.zip respira/cli.py ingest --landing /mnt/landing/dbc --lake s3a://bucket/lake
    spark-submit --py-files respira.zip respira/cli.py land --tables s3a://bucket/inputs --raw-root /mnt/raw
    spark-submit --py-files respira.zip respira/cli.py report top_respiratory_diseases --tables s3a://bucket/inputs

Locally, ``python -m respira.cli ...`` does the same with a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from respira.operators import (archives, audit, bronze, estimates, gold, hospitals, metrics, mortality, patients,
                               quality, silver)
from respira.plans import (burden, conversion, folders, incremental, lake, materialize, patient_counts,
                           publishing)
from respira.session import build_session

# Reports that take the folder of input tables and return a DataFrame.
REPORTS = {
    name[: -len("_job")]: fn
    for module in (archives, audit, bronze, estimates, gold, hospitals, metrics, mortality, patients, quality, silver,
                   burden, conversion, folders, incremental, lake, materialize, patient_counts, publishing)
    for name, fn in vars(module).items()
    if name.endswith("_job") and callable(fn)
}


def _print(table) -> None:
    """All rows, fetched a partition at a time."""
    print("\t".join(table.columns))
    for row in table.toLocalIterator():
        print(*row, sep="\t")


def _manifest(listing):
    return (listing.withColumn("file_id", F.xxhash64("path", "modification_time"))
            .withColumn("load_id", F.unix_timestamp("modification_time")))


def _ingest(spark, args) -> None:
    from respira.sources.archives import list_archives, year_folders

    run = lake.ingest_archives(spark, _manifest(list_archives(spark, args.landing)), args.lake, root=args.landing,
                               years=args.years, folders=year_folders(spark, args.landing))
    _print(run.summary.orderBy("dir_year"))
    run.totals.show(truncate=False)
    _print(run.failures.orderBy("path"))


def _ingest_folder(spark, args) -> None:
    from respira.session import new_output_dir
    from respira.sources.archives import list_folder

    work = new_output_dir(spark, "ingest-work")
    sources = lake.sources_from_archives(spark, _manifest(list_folder(spark, args.folder)), work)
    batch = spark.createDataFrame([(args.folder.rstrip("/"),)], "folder string")
    _print(folders.ingest_folders(spark, sources, batch, args.lake))
    lake.keep_fields(spark, work, args.lake)


def _apply(spark, args) -> None:
    batch, replaced = materialize.landed_batch(spark, args.tables, args.since)
    table = materialize.apply_incremental(spark, args.fact, batch, replaced, args.out)
    print(f"rows applied: {batch.count()}, rows in {args.out}: {table.count()}")


def _land(spark, args) -> None:
    from respira.sources import listing as L
    from respira.sources.landing import land_raw
    from respira.sources.tables import read_table

    files = read_table(spark, args.tables, "archive_files")
    selected = L.with_name_parts(L.select_files(files, args.type, args.state, args.yy)
                                 .select("file_id", "path", "length", "load_id"))
    outcomes = land_raw(selected, args.raw_root, connections=args.connections)
    outcomes.write.mode("overwrite").parquet(args.raw_root.rstrip("/") + "/_landing_outcomes")
    print(f"files selected: {selected.count()}")


def _refresh(spark, args) -> None:
    from respira.plans.layers import refresh_layers

    layers = refresh_layers(spark, args.tables, args.target)
    print(f"bronze: {layers.bronze}\nsilver: {layers.silver}")
    for name, path in sorted(layers.gold.items()):
        print(f"{name}: {path}")


def _update(spark, args) -> None:
    from respira.plans.incremental import refresh
    from respira.sources.tables import read_table

    tables = [read_table(spark, args.tables, n) for n in ("archive_files", "admissions_raw", "municipalities")]
    _print(refresh(spark, *tables, args.lake).filter("action != 'unchanged'").orderBy("path"))


def _report(spark, args) -> None:
    options = {} if args.load_id is None else {"load_id": args.load_id}
    df = REPORTS[args.name](spark, args.tables, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="respira", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="decode, publish and summarise every archive of a landing folder")
    ing.add_argument("--landing", required=True, help="root holding four-digit year folders")
    ing.add_argument("--lake", required=True, help="lake URI (partitioned by system, year, source file)")
    ing.add_argument("--years", nargs="*", help="only these year folders")
    one = sub.add_parser("ingest-folder", help="decode and publish the archives of one folder as one batch")
    one.add_argument("--folder", required=True, help="folder holding the archives, whatever its name")
    one.add_argument("--lake", required=True)
    inc = sub.add_parser("apply", help="apply the archives landed after a run to a stored admission fact")
    inc.add_argument("--tables", required=True, help="folder of input tables")
    inc.add_argument("--fact", required=True, help="the fact as it stands; it is left unchanged")
    inc.add_argument("--since", required=True, type=int, help="last landing run that the fact includes")
    inc.add_argument("--out", required=True, help="new location of the updated fact")
    land = sub.add_parser("land", help="copy the archives of one type, state and year into the raw layer")
    land.add_argument("--tables", required=True, help="folder holding the archive_files listing")
    land.add_argument("--raw-root", required=True)
    land.add_argument("--type", default="RD")
    land.add_argument("--state", default="MA")
    land.add_argument("--yy", default="25")
    land.add_argument("--connections", type=int, default=8, help="copies running at once")
    ref = sub.add_parser("refresh", help="write the Bronze, Silver and Gold layers (quality gate enforced)")
    ref.add_argument("--tables", required=True, help="folder of input tables")
    ref.add_argument("--target", required=True, help="where the layers are written")
    upd = sub.add_parser("update", help="bring all layers up to date, redoing only new and re-issued archives")
    upd.add_argument("--tables", required=True, help="folder of input tables")
    upd.add_argument("--lake", required=True, help="layers kept by earlier updates; built by the first one")
    rep = sub.add_parser("report", help="run one report over a folder of input tables")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", help="write the report here as Parquet instead of printing it")
    rep.add_argument("--rows", type=int, default=50)
    rep.add_argument("--load-id", type=int, help="landing run, for reports as of a run such as snapshot_as_of")
    return p


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    spark = build_session("respira-" + args.command)
    {"ingest": _ingest, "ingest-folder": _ingest_folder, "apply": _apply, "land": _land, "refresh": _refresh,
     "update": _update, "report": _report}[args.command](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
