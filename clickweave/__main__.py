"""Command line: run one named job over a table folder.

    python -m clickweave event_type_summary /data/shop --show 20
    python -m clickweave daily_active_users /data/shop --output /data/reports/dau
    python -m clickweave event_type_summary /data/shop --stored
    python -m clickweave --list

``python -m clickweave.ingest`` runs the ingestion stream.
"""

from __future__ import annotations

import argparse
import sys

from clickweave.plans.catalog import JOBS
from clickweave.plans.stored import REPORTS
from clickweave.session import build_session
from clickweave.streaming.ingest import IngestTables, read_serving_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="table folder holding event_messages, users, ...")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--stored", action="store_true", help="read the serving table that ingestion stored in the folder, not the topic")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.job or not args.root or args.job not in JOBS:
        parser.error("give a job name from --list and a table folder")
    if args.stored and args.job not in REPORTS:
        parser.error(f"reports over stored tables: {', '.join(REPORTS)}")
    spark = build_session(args.master)
    if args.stored:
        result = REPORTS[args.job](read_serving_table(spark, IngestTables.under(args.root)))
    else:
        result = JOBS[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
