"""Exact and approximate quantiles per group.

Exact nearest-rank quantiles are found by ranking values inside range
partitions: a range shuffle on (group, value) splits even one huge group over
many tasks, each task ranks its slice locally, and a small table of slice
sizes turns local ranks into ranks within the group. No group is ever held
by one task, and no value-to-count map grows with the data.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.lineage import materialize


def _rank_expr(q: float):
    """ceil(q * n) in exact integer arithmetic, at least 1."""
    frac = Fraction(str(q)).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    return F.greatest(F.expr(f"({num} * _n + {den - 1}) div {den}"), F.lit(1))


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Per group: for each named quantile q, the smallest value v such that at
    least q of the group's values are <= v (nearest rank, no interpolation)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(*group_cols, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    sliced = values.repartitionByRange(n_parts, *group_cols, "_v").withColumn("_slice", F.spark_partition_id())
    sliced = materialize(sliced)
    local = Window.partitionBy("_slice", *group_cols).orderBy("_v")
    ranked = sliced.withColumn("_local_rank", F.row_number().over(local))
    sizes = sliced.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    totals = sizes.groupBy(*group_cols).agg(F.sum("_size").alias("_n"))
    targets = totals.select(
        *group_cols,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("_name"), _rank_expr(q).alias("_k"))
                    for name, q in quantiles.items()
                ]
            )
        ).alias("_t"),
    ).select(*group_cols, "_n", "_t._name", "_t._k")
    with_rank = ranked.join(sizes.select("_slice", *group_cols, "_offset"), ["_slice", *group_cols]).select(
        *group_cols, "_v", (F.col("_offset") + F.col("_local_rank")).alias("_k")
    )
    picked = with_rank.join(targets, [*group_cols, "_k"])
    out = picked.groupBy(*group_cols, "_n").agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in quantiles]
    )
    return out.withColumnRenamed("_n", "count")

