"""Container monitoring jobs over the metric sample table, as the dashboard panels ask them.

Every job takes optional host and container patterns and a range; the range
ends by default at the latest stored sample and starts six hours earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import metrics as M
from clickweave.sources.tables import load_metric_samples

CPU = "container_cpu_usage_seconds_total"
RX = "container_network_receive_bytes_total"
TX = "container_network_transmit_bytes_total"
RSS = "container_memory_rss"
CACHE = "container_memory_cache"


def _selected(spark, root, metric, host, container, start, end, step_seconds):
    samples = load_metric_samples(spark, root)
    time_range = M.default_range(samples, start, end, step_seconds)
    return M.select_series(samples, metric, time_range, host, container), time_range


def select_series(
    spark: SparkSession,
    root: str,
    metric: str = CPU,
    host: str = ".*",
    container: str = ".*",
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Samples of one metric on the chosen hosts and containers within the range."""
    selected, _ = _selected(spark, root, metric, host, container, start, end, M.DEFAULT_STEP_SECONDS)
    return selected


def sample_at_steps(
    spark: SparkSession,
    root: str,
    metric: str = RSS,
    host: str = ".*",
    container: str = ".*",
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    step_seconds: int = M.DEFAULT_STEP_SECONDS,
) -> DataFrame:
    """Each selected gauge series at every step: its latest sample within five minutes."""
    selected, time_range = _selected(spark, root, metric, host, container, start, end, step_seconds)
    return M.sample_at_steps(selected, time_range)


def counter_rate(
    spark: SparkSession,
    root: str,
    metric: str = CPU,
    host: str = ".*",
    container: str = ".*",
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    step_seconds: int = M.DEFAULT_STEP_SECONDS,
) -> DataFrame:
    """Per-second increase of each selected counter series at every step."""
    selected, time_range = _selected(spark, root, metric, host, container, start, end, step_seconds)
    return M.counter_rate(selected, time_range)


def _rate_panel(spark, root, metric, out_col, scale, host, container, start, end, step_seconds):
    selected, time_range = _selected(spark, root, metric, host, container, start, end, step_seconds)
    return M.sum_by_name(M.counter_rate(selected, time_range), "rate", out_col, scale), time_range


def _gauge_panel(spark, root, metric, host, container, start, end, step_seconds):
    selected, time_range = _selected(spark, root, metric, host, container, start, end, step_seconds)
    return M.sum_by_name(M.sample_at_steps(selected, time_range), "value", "bytes"), time_range


def container_cpu_percent(spark, root, host=".*", container=".*", start=None, end=None, step_seconds=60) -> DataFrame:
    """CPU use per container name as a percentage of one core, at every step."""
    return _rate_panel(spark, root, CPU, "cpu_percent", 100.0, host, container, start, end, step_seconds)[0]


def container_network_receive(spark, root, host=".*", container=".*", start=None, end=None, step_seconds=60) -> DataFrame:
    """Bytes received per second per container name, at every step."""
    return _rate_panel(spark, root, RX, "bytes_per_second", 1.0, host, container, start, end, step_seconds)[0]


def container_network_transmit(spark, root, host=".*", container=".*", start=None, end=None, step_seconds=60) -> DataFrame:
    """Bytes sent per second per container name, at every step."""
    return _rate_panel(spark, root, TX, "bytes_per_second", 1.0, host, container, start, end, step_seconds)[0]


def container_memory_rss(spark, root, host=".*", container=".*", start=None, end=None, step_seconds=60) -> DataFrame:
    """Resident memory per container name, at every step."""
    return _gauge_panel(spark, root, RSS, host, container, start, end, step_seconds)[0]


def container_memory_cache(spark, root, host=".*", container=".*", start=None, end=None, step_seconds=60) -> DataFrame:
    """Cached memory per container name, at every step."""
    return _gauge_panel(spark, root, CACHE, host, container, start, end, step_seconds)[0]


PANELS = {
    "cpu_percent": (CPU, "cpu_percent"),
    "network_receive": (RX, "bytes_per_second"),
    "network_transmit": (TX, "bytes_per_second"),
    "memory_rss": (RSS, "bytes"),
    "memory_cache": (CACHE, "bytes"),
}


def series_summary(
    spark: SparkSession,
    root: str,
    panel: str = "cpu_percent",
    host: str = ".*",
    container: str = ".*",
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    step_seconds: int = M.DEFAULT_STEP_SECONDS,
) -> DataFrame:
    """Mean and peak of each container's curve in one panel, as the legend shows."""
    metric, value_col = PANELS[panel]
    if value_col == "bytes":
        rows, time_range = _gauge_panel(spark, root, metric, host, container, start, end, step_seconds)
    else:
        scale = 100.0 if panel == "cpu_percent" else 1.0
        rows, time_range = _rate_panel(spark, root, metric, value_col, scale, host, container, start, end, step_seconds)
    return M.series_summary(rows, panel, value_col, time_range)


def label_values_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The host picker: distinct hosts of container metrics with their sorted position."""
    return M.label_values_hosts(load_metric_samples(spark, root))


def label_values_containers(spark: SparkSession, root: str, host: str = ".*") -> DataFrame:
    """The container picker: distinct container names on the chosen hosts."""
    return M.label_values_containers(load_metric_samples(spark, root), host)


def container_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Restarts and CPU counter resets per container in the sampled range."""
    return M.container_restarts(load_metric_samples(spark, root))


def metric_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Scrape health per series: samples, duplicates, stale markers and the longest gap."""
    return M.metric_gaps(load_metric_samples(spark, root))


def container_uptime(
    spark: SparkSession, root: str, at: dt.datetime | None = None, host: str = ".*", container: str = ".*"
) -> DataFrame:
    """Uptime in days of each container at ``at`` (default: the latest stored sample time)."""
    samples = load_metric_samples(spark, root)
    instant = at or M.default_range(samples).end
    return M.container_uptime(samples, instant, host=host, container=container)
