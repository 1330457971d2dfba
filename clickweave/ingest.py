"""Command line: run the ingestion stream until it is stopped.

    python -m clickweave.ingest s3://bucket/shop --users s3://bucket/dim \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=user_events
    python -m clickweave.ingest /data/shop --users jdbc:postgresql://db/shop --database jdbc:postgresql://db/shop \\
        --source parquet --path /data/topic --until-now

Databases are entered with the name and password in the environment variables
``DATABASE_USER`` and ``DATABASE_PASSWORD``. Their drivers and the Kafka
connector have to be on Spark's class path.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import build_session
from clickweave.sources.jdbc import jdbc_dimension_scan
from clickweave.sources.stream import read_event_stream
from clickweave.sources.tables import load_users
from clickweave.streaming.ingest import IngestTables, jdbc_sink, lakehouse_sink, serving_sink, start_ingest_stream


def _login() -> dict[str, str | None]:
    return {"user": os.environ.get("DATABASE_USER"), "password": os.environ.get("DATABASE_PASSWORD")}


def users_reader(spark: SparkSession, users: str, table: str = "users") -> Callable[[], DataFrame]:
    """Reads the user dimension anew for every batch, from a database or a table folder."""
    if users.startswith("jdbc:"):
        return lambda: jdbc_dimension_scan(spark, users, table, **_login())
    return lambda: load_users(spark, users)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickweave.ingest", description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of the lakehouse, serving and reject tables")
    parser.add_argument("--users", required=True, help="table folder with the users, or a jdbc: address")
    parser.add_argument("--users-table", default="users", help="database table of the users")
    parser.add_argument("--database", help="jdbc: address that receives the serving rows too")
    parser.add_argument("--database-table", default="user_events_enriched", help="database table for the serving rows")
    parser.add_argument("--source", default="kafka", help="kafka, or the format of stored topic files")
    parser.add_argument("--path", help="folder of stored topic files")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the source")
    parser.add_argument("--until-now", action="store_true", help="stop when everything that has arrived is stored")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    tables = IngestTables.under(args.tables)
    sinks = [lakehouse_sink(tables), serving_sink(tables)]
    if args.database:
        sinks.append(jdbc_sink(args.database, args.database_table, **_login()))
    messages = read_event_stream(spark, args.source, dict(o.split("=", 1) for o in args.option), args.path)
    query = start_ingest_stream(
        spark, messages, tables, f"{args.tables.rstrip('/')}/_checkpoint", users_reader(spark, args.users, args.users_table),
        sinks=sinks, available_now=args.until_now,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
