"""Counter rates and step sampling on small hand-made series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clickweave.operators import metrics as M

EPOCH = dt.datetime(1970, 1, 1)


def _samples(spark, series):
    rows = []
    for name, points in series.items():
        for second, value in points:
            rows.append(("c", {"name": name, "instance": "h"}, EPOCH + dt.timedelta(seconds=second), float(value)))
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_counter_rate_golden_cases(spark):
    series = {
        "steady": [(0, 100), (100, 200), (200, 300), (300, 400)],
        "reset": [(0, 100), (100, 200), (200, 50), (300, 150)],
        "short": [(200, 1000), (250, 1050), (300, 1100)],
        "young": [(200, 10), (250, 60), (300, 110)],
        "single": [(300, 5)],
    }
    rng = M.TimeRange(EPOCH + dt.timedelta(seconds=300), EPOCH + dt.timedelta(seconds=300), 300)
    got = {r["name"]: r["rate"] for r in M.counter_rate(_samples(spark, series), rng).collect()}
    assert set(got) == {"steady", "reset", "short", "young"}
    assert got["steady"] == pytest.approx(1.0)
    assert got["reset"] == pytest.approx(0.833333, abs=1e-6)
    assert got["short"] == pytest.approx(0.416667, abs=1e-6)
    assert got["young"] == pytest.approx(0.366667, abs=1e-6)


def test_sample_at_steps_lookback_and_stale_marker(spark):
    series = {
        "a": [(0, 1), (290, 2), (610, math.nan)],
        "b": [(30, 7), (30, 7)],
    }
    rng = M.TimeRange(EPOCH, EPOCH + dt.timedelta(seconds=900), 300)
    got = sorted((r["name"], int(r["step_time"].timestamp() - EPOCH.replace(tzinfo=dt.timezone.utc).timestamp()), r["value"])
                 for r in M.sample_at_steps(_samples(spark, series), rng).collect())
    # a: 0 -> 1; 300 -> 2 (290 is within [0, 300]); 600 has no sample in [300, 600];
    # 900's latest sample is the stale marker at 610, so no row.
    # b: 300 -> 7 (the doubled sample at 30 counts once); 0 has no sample at or before it.
    assert got == [("a", 0, 1.0), ("a", 300, 2.0), ("b", 300, 7.0)]


def test_select_series_full_match_missing_labels_and_range(spark):
    rows = [
        ("m", {"instance": "host-1:9100", "name": "api-0"}, EPOCH + dt.timedelta(seconds=10), 1.0),
        ("m", {"instance": "host-1:9100", "name": "api-01"}, EPOCH + dt.timedelta(seconds=10), 2.0),
        ("m", {"instance": "host-1:9100"}, EPOCH + dt.timedelta(seconds=10), 3.0),  # host-level: no name
        ("m", {"instance": "xhost-1:9100", "name": "api-0"}, EPOCH + dt.timedelta(seconds=10), 4.0),
        ("m", {"instance": "host-1:9100", "name": "api-0"}, EPOCH + dt.timedelta(seconds=400), 5.0),
        ("other", {"instance": "host-1:9100", "name": "api-0"}, EPOCH + dt.timedelta(seconds=10), 6.0),
    ]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    rng = M.TimeRange(EPOCH, EPOCH + dt.timedelta(seconds=300))
    got = sorted(r.value for r in M.select_series(df, "m", rng, host="host-.*", container="api-0").collect())
    assert got == [1.0]
    everything = sorted(r.value for r in M.select_series(df, "m", rng).collect())
    assert everything == [1.0, 2.0, 4.0]


def test_metric_gaps_and_restarts(spark):
    rows = []
    for name, points in {"a": [(0, 1.0), (10, 1.0), (10, 1.0), (40, math.nan)]}.items():
        for s, v in points:
            rows.append(("container_start_time_seconds", {"name": name, "instance": "h"}, EPOCH + dt.timedelta(seconds=s), v))
    rows += [("container_start_time_seconds", {"name": "a", "instance": "h"}, EPOCH + dt.timedelta(seconds=50), 50.0)]
    rows += [("container_cpu_usage_seconds_total", {"name": "a", "instance": "h"}, EPOCH + dt.timedelta(seconds=s), v)
             for s, v in [(0, 5.0), (10, 6.0), (20, 0.5), (30, 1.0)]]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    gaps = {r.series.split("{")[0]: r for r in M.metric_gaps(df).collect()}
    start = gaps["container_start_time_seconds"]
    assert (start.samples, start.duplicates, start.stale, start.longest_gap_seconds) == (4, 1, 1, 30.0)
    restarts = M.container_restarts(df).collect()
    assert [(r.name, r.restarts, r.cpu_resets) for r in restarts] == [("a", 1, 1)]
    assert restarts[0].last_start == dt.datetime(1970, 1, 1, 0, 0, 50)


def test_label_patterns_match_the_whole_value(spark):
    values = ["web", "web\n", "a\nweb", "web2", "db"]
    table = spark.createDataFrame([(v,) for v in values], "v string")
    matching = lambda pattern: {r.v for r in table.where(M.full_match(F.col("v"), pattern)).collect()}
    assert matching("web") == {"web"} and matching("web|db") == {"web", "db"} and matching(".*") == set(values)
