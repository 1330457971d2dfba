"""Reports and commands over stored tables."""

import random
import datetime as dt

from clickweave import __main__ as report_command
from clickweave import ingest as ingest_command
from clickweave.functions.text import referrer_host
from clickweave.operators import behavior as B
from clickweave.operators import reports as R
from clickweave.plans import serving as S
from clickweave.plans.stored import dashboard_refresh


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_commands_ingest_a_topic_and_report_on_the_stored_table(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    arguments = [f"{tmp_path}/shop", "--users", root, "--source", "parquet", "--path", root, "--option", "pathGlobFilter=event_messages.parquet", "--until-now"]
    assert ingest_command.main(arguments) == 0 and ingest_command.main(arguments) == 0
    out = f"{tmp_path}/out"
    assert report_command.main(["event_type_summary", f"{tmp_path}/shop", "--stored", "--show", "0", "--output", out]) == 0
    assert _rows(spark.read.parquet(out)) == _rows(R.event_type_summary(S.serving(spark, root)))


def test_dashboard_lists_every_measure_of_its_reports(spark, data_dir):
    root = str(data_dir / "odd")
    got = dashboard_refresh(spark, root).collect()
    serving = S.serving(spark, root)
    expected = []
    for r in R.event_type_summary(serving).collect():
        expected += [("event_type_summary", r.event_type, None, m, r[m], None) for m in ("total_events", "unique_users")]
        expected.append(("event_type_summary", r.event_type, None, "avg_item_price", None, r.avg_item_price))
    for r in B.conversion_funnel(serving).collect():
        expected += [("conversion_funnel", str(r.step), r.event_type, "users", r.users, None), ("conversion_funnel", str(r.step), r.event_type, "conversion", None, r.conversion)]
    own = [tuple(r) for r in got if r.report in ("event_type_summary", "conversion_funnel")]
    assert sorted(own, key=str) == sorted(expected, key=str)
    assert {r.report for r in got} == {"event_type_summary", "country_device_activity", "premium_user_spend", "conversion_funnel", "event_time_series"}
    assert all(r.group_1.endswith(":00:00Z") for r in got if r.report == "event_time_series")


def test_checkouts_are_credited_to_the_last_referral(spark):
    draw, start = random.Random(3), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    hosts = [None, "no host", "https://a.test/x", "https://b.test", "http://c.test?q"]
    events = [
        (f"e{i}", f"u{draw.randrange(4)}", start + dt.timedelta(minutes=30 * draw.randrange(600)), draw.choice(["checkout", "click"]), draw.choice(hosts), draw.choice([None, 2.5, -1.0]))
        for i in range(400)
    ]
    schema = "event_id string, user_id string, event_time timestamp, event_type string, referrer string, price double"
    rows = spark.createDataFrame(events, schema)
    host = dict(map(tuple, rows.select("event_id", referrer_host("referrer")).collect()))
    lookback, expected = dt.timedelta(hours=5), {}
    for _, user, t, kind, _, price in events:
        if kind == "checkout":
            before = [(s, i) for i, u, s, *_ in events if u == user and t - lookback <= s < t and host[i] is not None]
            # The latest referral of all decides, so one outside the range leaves none inside it.
            count, buyers, prices = expected.setdefault(host[max(before)[1]] if before else None, (0, set(), []))
            expected[host[max(before)[1]] if before else None] = (count + 1, buyers | {user}, prices + [price] * (price is not None))
    got = {r.referrer_host: (r.checkouts, r.buyers, r.revenue) for r in B.checkout_attribution(rows, 5 * 3600).collect()}
    assert got == {h: (n, len(b), round(sum(p), 2) if p else None) for h, (n, b, p) in expected.items()}
    assert None in got and len(got) == 4
