"""Container metric queries over a table of samples (metric, labels, ts, value).

A series is a metric name with its whole label map. Range queries are
evaluated at steps that are whole multiples of the step since the epoch.
Instead of joining samples to a grid of steps, each sample is exploded to the
few steps whose look-back window holds it (at most range / step + 1), and the
value at a step is an aggregate over that (series, step) group.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.sequence import with_previous

LOOKBACK_SECONDS = 300
RATE_RANGE_SECONDS = 300
DEFAULT_STEP_SECONDS = 60
DEFAULT_RANGE_SECONDS = 6 * 3600


@dataclass(frozen=True)
class TimeRange:
    """Evaluation range and step of a panel query; ``start`` and ``end`` are inclusive."""

    start: dt.datetime
    end: dt.datetime
    step_seconds: int = DEFAULT_STEP_SECONDS

    def first_step_micros(self) -> int:
        s = _micros(self.start)
        step = self.step_seconds * 1_000_000
        return -(-s // step) * step

    def last_step_micros(self) -> int:
        step = self.step_seconds * 1_000_000
        return (_micros(self.end) // step) * step

    def step_count(self) -> int:
        first, last = self.first_step_micros(), self.last_step_micros()
        return 0 if last < first else (last - first) // (self.step_seconds * 1_000_000) + 1


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * 1_000_000))


def label(name: str) -> Column:
    """A label's value, with a missing label read as the empty string."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def full_match(c: Column, pattern: str) -> Column:
    """Whether the pattern matches the whole text, line breaks included."""
    return c.rlike(rf"(?s)\A(?:{pattern})\z")


def series_key() -> Column:
    """Series text: metric{k1="v1",k2="v2"} with labels sorted by key."""
    pairs = F.transform(
        F.array_sort(F.map_entries(F.col("labels"))),
        lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')),
    )
    return F.concat(F.col("metric"), F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def default_range(samples: DataFrame, start=None, end=None, step_seconds: int = DEFAULT_STEP_SECONDS) -> TimeRange:
    """The panel range: ``end`` defaults to the latest sample time, ``start`` to six hours before."""
    if end is None:
        latest = samples.agg(F.unix_micros(F.max("ts"))).first()[0]
        end = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest or 0)
    if start is None:
        start = end - dt.timedelta(seconds=DEFAULT_RANGE_SECONDS)
    return TimeRange(start, end, step_seconds)


def select_series(
    samples: DataFrame,
    metric: str,
    time_range: TimeRange,
    host: str = ".*",
    container: str = ".*",
) -> DataFrame:
    """Samples of ``metric`` whose instance and (non-empty) name labels fully match the patterns."""
    return samples.where(
        (F.col("metric") == metric)
        & full_match(label("instance"), host)
        & (label("name") != "")
        & full_match(label("name"), container)
        & (F.col("ts") >= F.timestamp_micros(F.lit(_micros(time_range.start))))
        & (F.col("ts") <= F.timestamp_micros(F.lit(_micros(time_range.end))))
    )


def _explode_to_steps(df: DataFrame, time_range: TimeRange, window_seconds: int) -> DataFrame:
    """One row per (sample, step) with step in [ts, ts + window] and inside the range."""
    step_us = time_range.step_seconds * 1_000_000
    ts_us = F.unix_micros("ts")
    first = F.greatest(F.ceil(ts_us / F.lit(step_us)) * F.lit(step_us), F.lit(time_range.first_step_micros()))
    last = F.least(
        F.floor((ts_us + F.lit(window_seconds * 1_000_000)) / F.lit(step_us)) * F.lit(step_us),
        F.lit(time_range.last_step_micros()),
    )
    bounded = df.withColumn("_first", first.cast("bigint")).withColumn("_last", last.cast("bigint"))
    bounded = bounded.where(F.col("_first") <= F.col("_last"))
    steps = F.sequence(F.col("_first"), F.col("_last"), F.lit(step_us).cast("bigint"))
    return bounded.withColumn("_step_us", F.explode(steps)).drop("_first", "_last")


def _series_columns(df: DataFrame) -> DataFrame:
    return df.select(
        series_key().alias("series"),
        F.col("labels")["name"].alias("name"),
        F.col("labels")["instance"].alias("instance"),
        "ts",
        "value",
    )


def sample_at_steps(selected: DataFrame, time_range: TimeRange, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Each series' value at each step: its latest sample in [t - lookback, t]; none if that is NaN."""
    rows = _explode_to_steps(_series_columns(selected), time_range, lookback_seconds)
    latest = rows.groupBy("series", "_step_us").agg(
        F.first("name").alias("name"),
        F.first("instance").alias("instance"),
        # Samples stored twice at one time carry one value; the larger wins if they differ.
        F.max_by("value", F.struct("ts", "value")).alias("value"),
    )
    return latest.where(~F.isnan("value")).select(
        "series", "name", "instance", F.timestamp_micros("_step_us").alias("step_time"), "value"
    )


def counter_rate(selected: DataFrame, time_range: TimeRange, range_seconds: int = RATE_RANGE_SECONDS) -> DataFrame:
    """Per-second increase of each counter series at each step, corrected for resets and extrapolated."""
    r_us = range_seconds * 1_000_000
    clean = (
        _series_columns(selected)
        .where(~F.isnan("value"))
        .groupBy("series", "ts")
        .agg(F.first("name").alias("name"), F.first("instance").alias("instance"), F.max("value").alias("value"))
    )
    linked = with_previous(clean, ["series"], "ts", ["value"])
    rows = _explode_to_steps(linked, time_range, range_seconds)
    window_start = F.col("_step_us") - F.lit(r_us)
    pair_inside = F.col("prev_ts").isNotNull() & (F.unix_micros("prev_ts") >= window_start)
    reset_add = F.when(pair_inside & (F.col("value") < F.col("prev_value")), F.col("prev_value")).otherwise(0.0)
    agg = rows.groupBy("series", "_step_us").agg(
        F.first("name").alias("name"),
        F.first("instance").alias("instance"),
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("value", "ts").alias("first_value"),
        F.max_by("value", "ts").alias("last_value"),
        F.sum(reset_add).alias("resets"),
    ).where(F.col("n") >= 2)
    increase = F.col("last_value") - F.col("first_value") + F.col("resets")
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    gap = span / (F.col("n") - 1)
    head0 = (F.unix_micros("first_ts") - (F.col("_step_us") - F.lit(r_us))) / F.lit(1e6)
    tail0 = (F.col("_step_us") - F.unix_micros("last_ts")) / F.lit(1e6)
    capped = F.when(
        (increase > 0) & (F.col("first_value") >= 0), F.least(head0, span * F.col("first_value") / increase)
    ).otherwise(head0)
    head = F.when(capped >= 1.1 * gap, gap / 2).otherwise(capped)
    tail = F.when(tail0 >= 1.1 * gap, gap / 2).otherwise(tail0)
    rate = increase * (span + head + tail) / span / F.lit(float(range_seconds))
    return agg.select(
        "series", "name", "instance", F.timestamp_micros("_step_us").alias("step_time"), rate.alias("rate")
    )


def sum_by_name(per_series: DataFrame, value_col: str, out_col: str, scale: float = 1.0) -> DataFrame:
    """Sum a per-series value by the series' name label at each step."""
    total = F.sum(value_col)
    if scale != 1.0:
        total = total * F.lit(scale)
    return per_series.groupBy("name", "step_time").agg(total.alias(out_col))


def series_summary(panel: DataFrame, panel_name: str, value_col: str, time_range: TimeRange) -> DataFrame:
    """Mean and peak per container name; gaps count as zero except on network panels."""
    steps = time_range.step_count()
    if panel_name.startswith("network"):
        mean = F.avg(value_col)
    else:
        mean = F.sum(value_col) / F.lit(float(steps))
    return panel.groupBy("name").agg(mean.alias("mean"), F.max(value_col).alias("peak")).select(
        F.lit(panel_name).alias("panel"), "name", "mean", "peak"
    )


def container_samples(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("metric").startswith("container"))


def label_values_hosts(samples: DataFrame) -> DataFrame:
    """Distinct non-empty instance values of container metrics, ranked ignoring case."""
    hosts = container_samples(samples).select(label("instance").alias("host")).where(F.col("host") != "").distinct()
    w = Window.orderBy(F.lower("host"), "host")
    return hosts.withColumn("position", F.row_number().over(w))


def label_values_containers(samples: DataFrame, host: str = ".*") -> DataFrame:
    """Distinct non-empty container names of container metrics on hosts matching ``host``."""
    chosen = container_samples(samples).where(full_match(label("instance"), host))
    return chosen.select(label("name").alias("name")).where(F.col("name") != "").distinct()


def container_restarts(samples: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per (instance, name) with a start-time series: restarts, CPU counter resets, last start."""
    named = samples.where(label("name") != "").where(~F.isnan("value"))
    keyed = named.select(label("instance").alias("instance"), label("name").alias("name"), "metric", "ts", "value")

    def per_ts(metric: str) -> DataFrame:
        return (
            keyed.where(F.col("metric") == metric)
            .groupBy("instance", "name", "ts")
            .agg(F.max("value").alias("value"))
        )

    def changes(metric: str, rising: bool, out: str) -> DataFrame:
        linked = with_previous(per_ts(metric), ["instance", "name"], "ts", ["value"], bucket_seconds)
        moved = (F.col("value") > F.col("prev_value")) if rising else (F.col("value") < F.col("prev_value"))
        return linked.groupBy("instance", "name").agg(F.count_if(moved).alias(out))

    start_metric = "container_start_time_seconds"
    starts = per_ts(start_metric).groupBy("instance", "name").agg(
        F.timestamp_micros((F.max_by("value", "ts") * 1_000_000).cast("bigint")).alias("last_start")
    )
    restarts = changes(start_metric, True, "restarts")
    resets = changes("container_cpu_usage_seconds_total", False, "cpu_resets")
    return (
        starts.join(restarts, ["instance", "name"], "left")
        .join(resets, ["instance", "name"], "left")
        .select(
            "instance",
            "name",
            F.coalesce("restarts", F.lit(0)).cast("bigint").alias("restarts"),
            F.coalesce("cpu_resets", F.lit(0)).cast("bigint").alias("cpu_resets"),
            "last_start",
        )
    )


def metric_gaps(samples: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per series: distinct sample times, duplicates, stale markers, first/last time, longest gap."""
    keyed = samples.select(series_key().alias("series"), "ts", "value")
    per_ts = keyed.groupBy("series", "ts").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.isnan("value")).alias("nan_rows")
    )
    linked = with_previous(per_ts, ["series"], "ts", [], bucket_seconds)
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    return linked.groupBy("series").agg(
        F.count(F.lit(1)).alias("samples"),
        (F.sum("rows") - F.count(F.lit(1))).alias("duplicates"),
        F.sum("nan_rows").alias("stale"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.max(gap), F.lit(0.0)).alias("longest_gap_seconds"),
    )


def container_uptime(samples: DataFrame, at: dt.datetime, lookback_seconds: int = LOOKBACK_SECONDS,
                     host: str = ".*", container: str = ".*") -> DataFrame:
    """Days each container has been running at instant ``at``, with its descriptive labels.

    The start time of each start-time series is its latest sample in
    [at - lookback, at]; a stale marker there means the container is gone.
    """
    window = TimeRange(at - dt.timedelta(seconds=lookback_seconds), at)
    selected = select_series(samples, "container_start_time_seconds", window, host, container)
    latest = selected.groupBy("metric", "labels").agg(F.max_by("value", F.struct("ts", "value")).alias("start"))
    at_seconds = _micros(at) / 1e6
    return latest.where(~F.isnan("start")).select(
        label("instance").alias("instance"),
        label("name").alias("name"),
        F.col("labels")["image"].alias("registry_image"),
        F.col("labels")["container_label_com_docker_compose_project"].alias("label"),
        F.col("labels")["container_label_com_docker_compose_project_working_dir"].alias("working_dir"),
        F.col("labels")["container_label_com_docker_compose_service"].alias("service"),
        ((F.lit(at_seconds) - F.col("start")) / F.lit(86400.0)).alias("running"),
    )
