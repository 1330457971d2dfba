"""User dimension jobs: applying sign-ups and auditing users the dimension lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import dimension as D
from clickweave.plans import serving as S
from clickweave.schemas import USER_COLUMNS, USERS_SCHEMA
from clickweave.session import new_work_dir
from clickweave.sources.tables import load_user_signups, load_users


def insert_missing_users(spark: SparkSession, root: str) -> DataFrame:
    """Copy the user table, append the sign-ups' new users to the copy, and read it back.

    Applying the same sign-ups again appends nothing, because every id they
    name is then in the table.
    """
    path = f"{new_work_dir(spark, 'users')}/users"
    load_users(spark, root).select(*USER_COLUMNS).write.parquet(path)
    apply_signups(spark, path, load_user_signups(spark, root))
    return spark.read.schema(USERS_SCHEMA).parquet(path)


def apply_signups(spark: SparkSession, dimension_path: str, signups: DataFrame) -> int:
    """Append the new users of ``signups`` to the dimension folder; returns how many were added."""
    current = spark.read.schema(USERS_SCHEMA).parquet(dimension_path)
    before = current.count()
    D.signups_to_insert(current, signups).write.mode("append").parquet(dimension_path)
    return spark.read.schema(USERS_SCHEMA).parquet(dimension_path).count() - before


def signup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What happened to each staged sign-up: inserted, exists, superseded or invalid."""
    return D.signup_outcomes(load_users(spark, root), load_user_signups(spark, root))


def unknown_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Activity of user ids missing from the user table, and whether they signed up."""
    return D.unknown_user_events(
        S.serving(spark, root, once=True), load_users(spark, root), load_user_signups(spark, root)
    )
