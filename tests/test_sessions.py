"""Order in a subscriber's flows: gaps, sessions and generated sessions, against plain loops."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flowlens.plans import sessions

START = datetime(2025, 6, 2, 23, 58, 50)
FLOWS = "subscriberId string, dstIP string, startTime timestamp, publishTime timestamp, txBytes long, rxBytes long"


def _flows(spark, rows):
    return spark.createDataFrame([(s, d, t, None, b, None) for s, d, t, b in rows], FLOWS)


def _at(seconds):
    return START + timedelta(seconds=seconds)


def test_sessions_end_after_more_than_ten_seconds(spark):
    # Exactly 10 s continue a session, across minutes and midnight too; a microsecond more does not.
    offsets = [0, 10, 20, 30, 40, 50, 60, 70, 80, 90.000001, 90.000001]
    rows = [("s", "d", _at(o), 1) for o in offsets] + [("s", None, _at(5), None), ("t", "d", _at(5), 7)]
    got = sessions.rebuild_sessions(_flows(spark, rows)).orderBy("subscriberId", "dstIP", "sessionStart").collect()
    assert [tuple(r) for r in got] == [
        ("s", None, _at(5), _at(5), 1, None, None),
        ("s", "d", _at(0), _at(80), 9, 9, None),
        ("s", "d", _at(90.000001), _at(90.000001), 2, 2, None),
        ("t", "d", _at(5), _at(5), 1, 7, None),
    ]


def test_sessions_equal_a_plain_loop(spark):
    draw = random.Random(3)
    times = sorted(draw.choice([draw.uniform(0, 9000), draw.randrange(0, 9000, 10)]) for _ in range(1500))
    want = []
    for t in (_at(round(t, 6)) for t in times):
        if want and t - want[-1][1] <= timedelta(seconds=10):
            want[-1] = (want[-1][0], t, want[-1][2] + 1)
        else:
            want.append((t, t, 1))
    flows = _flows(spark, [("s", "d", _at(round(t, 6)), 1) for t in times]).repartition(5)
    got = sessions.rebuild_sessions(flows).orderBy("sessionStart").select("sessionStart", "lastStart", "flows")
    assert [tuple(r) for r in got.collect()] == want


def test_gaps_belong_to_the_hour_of_the_later_request(spark):
    rows = [("s", "d", datetime(2025, 6, 2, 10, 59, 50), 1), ("s", "e", datetime(2025, 6, 2, 11), 1)]
    rows += [("s", "d", datetime(2025, 6, 2, 11, 0, 4), 1), ("t", "d", START, 1), ("t", "e", START, 1)]
    got = sessions.request_gaps(_flows(spark, rows)).orderBy("subscriberId", "hourStart").collect()
    assert [tuple(r) for r in got] == [
        ("s", datetime(2025, 6, 2, 10), 1, 0, None, None),
        ("s", datetime(2025, 6, 2, 11), 2, 2, 7.0, 10.0),
        ("t", datetime(2025, 6, 2, 23), 2, 1, 0.0, 0.0),
    ]


def test_running_sessions_equal_a_double_loop(spark):
    draw = random.Random(5)
    specs = [
        (n, draw.choice("st"), draw.choice([-1, 0, 1, 20, 20, 20, 3000]), _at(draw.randrange(-9000, 9000)), draw.choice(["normal", "Normal"]))
        for n in range(300)
    ]
    specs.append((300, "s", 2**31 - 1, _at(-10), "anomaly"))
    rows = [(draw.choice("stu"), str(n), _at(draw.randrange(-9000, 9000)), 1) for n in range(200)]
    rows += [("s", "none", None, 1), rows[0], (specs[2][1], "edge", specs[2][3], 1)]
    want = []
    for sub, dst, at, _ in rows:
        met = [s for s in specs if at and s[1] == sub and s[3] <= at and (at - s[3]).total_seconds() < s[2] * 10]
        latest = max(((s[3], s[0]) for s in met), default=(None, None))[1]
        want.append((sub, dst, len(met), sum(s[4] != "normal" for s in met), latest))
    table = spark.createDataFrame(specs, "session_id long, subscriberId string, max_events int, started_at timestamp, event_type string")
    got = sessions.running_sessions(_flows(spark, rows), table).drop("startTime", "publishTime")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    none = sessions.running_sessions(_flows(spark, rows), table.where(F.lit(False)))
    assert none.count() == len(rows) and none.where("sessions > 0 OR latest_session IS NOT NULL").isEmpty()
