"""Reports over the serving table that ingestion has stored, without parsing the topic again."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators import behavior as B
from clickweave.operators import reports as R
from clickweave.plans.tables import ingest_stored_topic
from clickweave.session import new_work_dir
from clickweave.streaming.ingest import read_serving_table

# Reports that need nothing but serving rows. The others count every event id
# once, by its earliest message, and the table does not keep message positions.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "event_type_summary": R.event_type_summary,
    "country_device_activity": R.country_device_activity,
    "premium_user_spend": R.premium_user_spend,
    "event_time_series": R.event_time_series,
    "daily_active_users": R.daily_active_users,
    "retention_cohorts": R.retention_cohorts,
    "conversion_funnel": B.conversion_funnel,
}

# The columns that identify a row of each dashboard table.
DASHBOARD = {
    "event_type_summary": ["event_type"],
    "country_device_activity": ["country", "device_type"],
    "premium_user_spend": ["username", "email"],
    "conversion_funnel": ["step", "event_type"],
    "event_time_series": ["window_start", "event_type"],
}


def _text(rows: DataFrame, name: str) -> Column:
    if isinstance(rows.schema[name].dataType, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.col(name).cast("string")


def _measures(rows: DataFrame, report: str, keys: list[str]) -> DataFrame:
    """One row per report row and measure; whole numbers and fractions stand in columns of their own."""
    groups = [_text(rows, k) for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    measures = [
        F.struct(
            F.lit(f.name).alias("measure"),
            (F.lit(None) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).cast("bigint").alias("count_value"),
            (F.col(f.name) if isinstance(f.dataType, T.DoubleType) else F.lit(None)).cast("double").alias("number_value"),
        )
        for f in rows.schema
        if f.name not in keys and f.name != "window_end"
    ]
    return rows.select(F.lit(report).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"), F.inline(F.array(*measures)))


def refresh_dashboard(serving: DataFrame, folder: str) -> DataFrame:
    """Write every dashboard report to a table of its own under ``folder``; all measures in one list back."""
    written = []
    for report, keys in DASHBOARD.items():
        rows = REPORTS[report](serving)
        rows.write.mode("errorifexists").parquet(f"{folder}/{report}")
        stored = serving.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{report}")
        written.append(_measures(stored, report, keys))
    return reduce(DataFrame.unionByName, written)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the stored topic once, then refresh all dashboard tables from the serving table."""
    tables = ingest_stored_topic(spark, root, "dashboard")
    return refresh_dashboard(read_serving_table(spark, tables), f"{new_work_dir(spark, 'dashboard')}/reports")
