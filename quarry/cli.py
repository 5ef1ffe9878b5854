"""Command line: run the rental reports or the room loads over a folder of tables.

    python -m quarry.cli reports --data DIR --out OUT [--report NAME ...] [--as-of ISO]
                                 [--format csv|json|xml]
    python -m quarry.cli load-rooms --data DIR --rooms-table PATH --students-table PATH
    python -m quarry.cli room-reports --data DIR --out OUT [--report NAME ...]
                                      [--as-of ISO] [--format csv|json|xml]
"""

from __future__ import annotations

import argparse
import datetime as dt

from quarry.plans import rentals, rooms
from quarry.session import build_session, use_utc
from quarry.sources.reports import export_named
from quarry.sources.tables import read_table, read_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="write rental reports as CSV folders")
    rep.add_argument("--data", required=True, help="folder with <table>.parquet files")
    rep.add_argument("--out", required=True, help="folder that receives one CSV folder per report")
    rep.add_argument("--report", action="append", help="report name; repeat for several; default all")
    rep.add_argument("--as-of", help="ISO instant that closes open rentals (default: now)")
    rep.add_argument("--format", default="csv", choices=["csv", "json", "xml"])
    rooms_rep = sub.add_parser("room-reports", help="write room reports as folders")
    rooms_rep.add_argument("--data", required=True, help="folder with rooms and students tables")
    rooms_rep.add_argument("--out", required=True)
    rooms_rep.add_argument("--report", action="append", help="report name; default all four")
    rooms_rep.add_argument("--as-of", help="ISO date at which ages count (default: today)")
    rooms_rep.add_argument("--format", default="json", choices=["csv", "json", "xml"])
    load = sub.add_parser("load-rooms", help="load rooms, then students, into Parquet tables")
    load.add_argument("--data", required=True)
    load.add_argument("--rooms-table", required=True)
    load.add_argument("--students-table", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    use_utc(spark)
    if args.command == "reports":
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
        tables = read_tables(spark, args.data, rentals.RENTAL_TABLES)
        rentals.export_reports(spark, tables, args.out, args.report, as_of,
                               fmt=args.format).show(truncate=False)
    elif args.command == "room-reports":
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).date()
        reports = rooms.room_reports(read_table(spark, args.data, "rooms"),
                                     read_table(spark, args.data, "students"), as_of)
        export_named(spark, reports, args.out, args.report, args.format).show(truncate=False)
    else:
        loaded = rooms.load_rooms(spark, read_table(spark, args.data, "rooms"), args.rooms_table)
        if not loaded.accepted:
            print(f"rooms rejected; the violating rows are in {loaded.rejected_path}")
        students = rooms.load_students(spark, read_table(spark, args.data, "students"),
                                       args.students_table, args.rooms_table)
        if not students.accepted:
            print(f"students rejected; the violating rows are in {students.rejected_path}")


if __name__ == "__main__":
    main()
