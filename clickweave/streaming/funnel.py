"""A conversion funnel that follows users live, with late events counted as if they had come in time."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickweave.operators.behavior import funnel_rows
from clickweave.schemas import DEFAULT_FUNNEL, SERVING_REQUIRED
from clickweave.streaming.stateful import VERSION, append_versions, parsed_stream

_REACHED = "step int, users bigint"


def settle(times: list[list[int]]) -> int:
    """Steps that a user has reached, given the sorted times of each step's events.

    A step is reached at its first event after the step before it. An event that
    comes late can only move these moments back, so times after them are dropped.
    """
    moment = None
    for step, own in enumerate(times):
        at = 0 if moment is None else bisect_right(own, moment)
        if at == len(own):
            return step
        moment = own[at]
        del own[at + 1 :]
    return len(times)


def funnel_progress(messages: DataFrame, steps: tuple[str, ...] = tuple(DEFAULT_FUNNEL)) -> DataFrame:
    """One row (user_id, step) when a user reaches a step, on the stream.

    Only events that the serving table accepts count, at whole seconds. The state
    of a user is the times of events that can still matter; it has no time limit,
    because any event may come late.
    """
    events = parsed_stream(messages, keep=())
    required = [c for c in SERVING_REQUIRED if c != "processed_at"]
    usable = events.dropna(subset=required).where(F.col("event_type").isin(*steps))
    timed = usable.select("user_id", "event_type", F.unix_seconds(F.date_trunc("second", "event_time")).alias("at"))

    def follow(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times = [list(map(int, own)) for own in state.get[0]] if state.exists else [[] for _ in steps]
        before = settle(times)
        for batch in batches:
            for step, kind in enumerate(steps):
                times[step] = sorted({*times[step], *batch["at"][batch["event_type"] == kind].tolist()})
            after = settle(times)
        state.update((times,))
        yield pd.DataFrame({"user_id": [key[0]] * (after - before), "step": range(before + 1, after + 1)})

    return timed.groupBy("user_id").applyInPandasWithState(follow, "user_id string, step int", "times array<array<bigint>>", "update", GroupStateTimeout.NoTimeout)


def keep_funnel(path: str, steps: tuple[str, ...] = tuple(DEFAULT_FUNNEL)) -> Callable[[DataFrame, int], None]:
    """A sink that stores how many users reached each step in a batch, and then the funnel as it stands."""
    store_reached, store_funnel = append_versions(f"{path}/reached"), append_versions(f"{path}/funnel")

    def write(progress: DataFrame, batch_id: int) -> None:
        store_reached(progress.groupBy("step").agg(F.count(F.lit(1)).alias("users")), batch_id)
        spark = progress.sparkSession
        so_far = spark.read.schema(f"{_REACHED}, {VERSION} bigint").parquet(f"{path}/reached").where(F.col(VERSION) <= batch_id)
        store_funnel(_funnel(so_far, steps), batch_id)

    return write


def _funnel(reached: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    return funnel_rows(reached.groupBy("step").agg(F.sum("users").alias("users")), list(steps), [])


def funnel_after_batches(spark: SparkSession, path: str) -> DataFrame:
    """The funnel after every batch: batch_id, step, event_type, users, conversion."""
    schema = f"step int, event_type string, users bigint, conversion double, {VERSION} bigint"
    return spark.read.schema(schema).parquet(f"{path}/funnel").withColumnRenamed(VERSION, "batch_id")


def current_funnel(spark: SparkSession, path: str, steps: tuple[str, ...] = tuple(DEFAULT_FUNNEL)) -> DataFrame:
    """The funnel after the last batch; a step that nobody has reached has 0 users."""
    return _funnel(spark.read.schema(f"{_REACHED}, {VERSION} bigint").parquet(f"{path}/reached"), steps)
