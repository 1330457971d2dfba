"""Tables that readers know by a catalog view, so that a change of many files shows at once.

Every version of a table is a view of its own: the first reads the table's
folder, and each later one reads the version before it without the parts that
it replaces, and these from a folder of new files. The view that readers use
only points at the newest version, so one catalog update moves them all. Earlier
versions stay readable until somebody drops their views and folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _newest(spark: SparkSession, name: str) -> int:
    version = -1
    while spark.catalog.tableExists(f"{name}_v{version + 1}"):
        version += 1
    return version


def _point(spark: SparkSession, name: str, version: int) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_v{version}")


def _columns(schema: str) -> str:
    """Columns of a DDL schema, each read in its type: the type of a folder's name is only guessed."""
    fields = [field.split() for field in schema.split(", ")]
    return ", ".join(f"CAST(`{column}` AS {kind}) AS `{column}`" for column, kind in fields)


def publish_first_version(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Make the Parquet folder readable as ``name``; ``schema`` is like ``id bigint, day date``."""
    if _newest(spark, name) >= 0:
        raise ValueError(f"{name} has been published before")
    spark.sql(f"CREATE VIEW {name}_v0 AS SELECT {_columns(schema)} FROM parquet.`{path}`")
    _point(spark, name, 0)


def publish_replacement(spark: SparkSession, name: str, replaced: str, path: str, schema: str) -> None:
    """Show the rows in ``path`` in place of those for which the SQL condition ``replaced`` is true.

    The condition should name partition columns only, so that replaced files are
    not read. Rows that are stored later and do not meet it show as before.
    """
    version = _newest(spark, name) + 1
    kept = f"SELECT * FROM {name}_v{version - 1} WHERE NOT coalesce({replaced}, false)"
    spark.sql(f"CREATE VIEW {name}_v{version} AS {kept} UNION ALL SELECT {_columns(schema)} FROM parquet.`{path}`")
    _point(spark, name, version)
