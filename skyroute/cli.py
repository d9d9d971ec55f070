"""Command-line entry: run the zone pipelines on a lake folder.

    spark-submit -m skyroute daily-refresh --root s3a://lake/airlines --run-date 2024-04-01
    python -m skyroute gold --root /data/lake --load-type FL

``--root`` holds the ``landing``, ``bronze``, ``silver`` and ``gold`` folders.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from skyroute.plans import zones
from skyroute.session import build_session
from skyroute.sources import landing


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyroute", description=__doc__.splitlines()[0])
    parser.add_argument("--root", required=True, help="lake folder holding the zones")
    parser.add_argument("--format", default="parquet", help="table format of the zones")
    parser.add_argument("--silver-db", default="skyroute_silver")
    parser.add_argument("--gold-db", default="skyroute_gold")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-refresh", help="landing -> bronze -> silver -> gold")
    daily.add_argument("--run-date", type=_date, default=dt.date.today())
    daily.add_argument("--load-type", default="FL", choices=["FL", "IL"])
    ingest = sub.add_parser("ingest", help="load waiting landing files into bronze")
    ingest.add_argument("--run-date", type=_date, default=dt.date.today())
    silver = sub.add_parser("silver", help="rebuild silver from all of bronze")
    silver.add_argument("--keep-values", action="store_true", help="do not sanitize values")
    backfill = sub.add_parser("backfill", help="recompute silver for a range of load dates")
    backfill.add_argument("--first", type=_date, required=True)
    backfill.add_argument("--last", type=_date, required=True)
    gold = sub.add_parser("gold", help="publish the gold reports from silver")
    gold.add_argument("--load-type", default="FL", choices=["FL", "IL"])
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"skyroute-{args.command}")
    z = zones.Zones(args.root, silver_db=args.silver_db, gold_db=args.gold_db, fmt=args.format)
    if args.command == "daily-refresh":
        result = zones.daily_refresh(spark, z, args.run_date, args.load_type)
    elif args.command == "ingest":
        result = landing.ingest_landing(spark, z.landing, z.bronze, args.run_date, z.fmt)
    elif args.command in ("silver", "backfill"):
        bronze = {t: landing.read_bronze(spark, z.bronze, t, z.fmt) for t in zones.SOURCE_TABLES}
        if args.command == "silver":
            result = zones.bronze_to_silver(spark, bronze, z, clean_values=not args.keep_values)
        else:
            result = zones.silver_date_backfill(spark, bronze, z, args.first, args.last)
    else:
        silver = zones.read_silver(spark, z, zones.GOLD_SOURCES)
        result = zones.publish_gold(spark, silver, z, args.load_type)
    result.show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
