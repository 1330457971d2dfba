"""Appending conforming serving rows to a relational table over JDBC.

Rows are sent in batches of 1,000 without a transaction. Delivery is at
least once: a run that fails part-way may leave some rows written, and
running it again may write them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickweave.schemas import ENRICHED_COLUMNS


def jdbc_append(
    accepted: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append serving rows (already conformed, so every required column is set)."""
    rows = accepted.select(*ENRICHED_COLUMNS)
    if num_partitions is not None:
        rows = rows.coalesce(num_partitions)
    writer = (
        rows.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "NONE")
    )
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            writer = writer.option(key, value)
    writer.save()
