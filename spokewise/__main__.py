"""Command line for scheduled runs, meant for ``spark-submit`` (ship the package with
``--py-files``) or ``python -m spokewise`` locally.

    spark-submit --py-files spokewise.zip spokewise/__main__.py load      --source SRC --dataset DIR --run-date 2024-04-30
    spark-submit --py-files spokewise.zip spokewise/__main__.py backfill  --source SRC --dataset DIR --first 2024-05-01 --last 2024-05-03
    spark-submit --py-files spokewise.zip spokewise/__main__.py catch-up  --source SRC --dataset DIR --first 2023-12-13 [--last ...]
    spark-submit --py-files spokewise.zip spokewise/__main__.py full-load --source SRC --dataset DIR
    spark-submit --py-files spokewise.zip spokewise/__main__.py register  --dataset DIR --table bikeshare
    spark-submit --py-files spokewise.zip spokewise/__main__.py report    --dataset DIR --name busiest_day [--out DIR]

``load`` with ``--table`` registers the table after a successful load. The source
format defaults to Parquet; ``--format`` and repeated ``--option key=value`` change it.
"""

import argparse
import csv
import sys

from pyspark.sql import SparkSession

from spokewise.plans import loads, reports
from spokewise.sources.catalog import register_table
from spokewise.sources.dataset import read_partitioned
from spokewise.sources.trips import read_source

REPORTS = {
    "trips_per_day": reports.trips_per_day,
    "avg_duration_per_day": reports.avg_duration_per_day,
    "top_start_stations": reports.top_start_stations,
    "top_start_stations_with_ties": reports.top_start_stations_with_ties,
    "avg_trips_per_hour": reports.avg_trips_per_hour,
    "most_common_route": reports.most_common_route,
    "trips_per_month": reports.trips_per_month,
    "longest_avg_duration_station": reports.longest_avg_duration_station,
    "busiest_hour": reports.busiest_hour,
    "busiest_day": reports.busiest_day,
    "trips_per_day_hour": reports.trips_per_day_hour,
    "partition_inventory": reports.partition_inventory,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokewise")
    sub = parser.add_subparsers(dest="command", required=True)

    def with_source(p):
        p.add_argument("--source", help="path; leave out for a connector that its options name in full")
        p.add_argument("--format", default="parquet")
        p.add_argument("--option", action="append", default=[], help="key=value reader option")
        p.add_argument("--dataset", required=True)
        p.add_argument("--offset", type=int, default=loads.DAY_OFFSET)
        return p

    load = with_source(sub.add_parser("load", help="load the day before a run date"))
    load.add_argument("--run-date", required=True)
    load.add_argument("--table")
    backfill = with_source(sub.add_parser("backfill", help="load a range of run dates in one job"))
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)
    catch = with_source(sub.add_parser("catch-up", help="load the days not stored yet"))
    catch.add_argument("--first", default=loads.SCHEDULE_START)
    catch.add_argument("--last")
    with_source(sub.add_parser("full-load", help="load every day in the source"))
    register = sub.add_parser("register", help="register the dataset as a table")
    register.add_argument("--dataset", required=True)
    register.add_argument("--table", required=True)
    report = sub.add_parser("report", help="run a report over the dataset")
    report.add_argument("--dataset", required=True)
    report.add_argument("--name", required=True, choices=sorted(REPORTS))
    report.add_argument("--out", help="write the report as Parquet here instead of printing it as CSV")
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"spokewise-{args.command}").getOrCreate()
    if hasattr(args, "source"):
        options = dict(o.split("=", 1) for o in args.option)
        source = read_source(spark, args.source, args.format, options)
    if args.command == "load":
        result = loads.daily_load(source, args.dataset, args.run_date, args.offset)
        if args.table:
            register_table(spark, args.table, args.dataset)
    elif args.command == "backfill":
        result = loads.range_backfill(source, args.dataset, args.first, args.last, args.offset)
    elif args.command == "catch-up":
        result = loads.catch_up(source, args.dataset, args.first, args.last, args.offset)
    elif args.command == "full-load":
        result = loads.full_history_load(source, args.dataset)
    elif args.command == "register":
        register_table(spark, args.table, args.dataset)
        return 0
    else:
        df = REPORTS[args.name](read_partitioned(spark, args.dataset))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            rows = csv.writer(sys.stdout)
            rows.writerow(df.columns)
            rows.writerows(df.toLocalIterator())
        return 0
    print(f"wrote {len(result.written)} partitions, cleared {len(result.cleared)}, {result.written_rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
