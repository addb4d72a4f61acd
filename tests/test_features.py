"""Window features: hand-computed windows and a brute-force check on the test tables."""

from datetime import datetime

import pandas as pd
import pytest

from flowlens.operators.features import approx_unique_sources, flow_features, subscriber_features
from flowlens.plans import messages, raw_log

# Four flows of one subscriber and destination (made up for the test).
ROWS = [
    ("s1", "10.0.0.1", "192.0.2.1", 1000, 100, 50, 2.0, datetime(2024, 1, 1, 10, 25, 0)),
    ("s1", "10.0.0.1", "192.0.2.1", 1001, 300, 70, 4.0, datetime(2024, 1, 1, 10, 25, 30)),
    ("s1", "10.0.0.1", "192.0.2.2", 1000, 200, 0, 0.0, datetime(2024, 1, 1, 10, 25, 59)),
    ("s1", "10.0.0.1", "192.0.2.1", 1000, 4000, 2000, 10.0, datetime(2024, 1, 1, 10, 26, 0)),
]
SCHEMA = "subscriberId string, dstIP string, srcIP string, srcPort bigint, txBytes bigint, rxBytes bigint, duration double, t timestamp"


def _features(spark, seconds):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return {r.windowStart: r for r in flow_features(df, "t", seconds).collect()}


def test_hand_computed_60s(spark):
    got = _features(spark, 60)
    a = got[datetime(2024, 1, 1, 10, 25)]
    assert (a.UniqueIPs, a.UniquePorts, a.NumRecords) == (2, 2, 3)
    assert (a.MinTxBytes, a.MaxTxBytes, a.AvgTxBytes) == (100, 300, 200.0)
    assert (a.MinRxBytes, a.MaxRxBytes, a.AvgRxBytes) == (0, 70, 40.0)
    assert (a.MinDuration, a.MaxDuration, a.AvgDuration) == (0.0, 4.0, 2.0)
    assert a.windowEnd == datetime(2024, 1, 1, 10, 26)
    b = got[datetime(2024, 1, 1, 10, 26)]
    assert (b.UniqueIPs, b.UniquePorts, b.NumRecords, b.MinTxBytes, b.AvgRxBytes, b.MaxDuration) == (1, 1, 1, 4000, 2000.0, 10.0)


def test_hand_computed_120s(spark):
    got = _features(spark, 120)
    assert set(got) == {datetime(2024, 1, 1, 10, 24), datetime(2024, 1, 1, 10, 26)}
    assert got[datetime(2024, 1, 1, 10, 24)].NumRecords == 3
    assert got[datetime(2024, 1, 1, 10, 26)].windowEnd == datetime(2024, 1, 1, 10, 28)


def test_nulls_count_as_one_value_and_null_destination_is_a_group(spark):
    rows = [
        ("s1", None, None, None, None, 5, 1.0, datetime(2024, 1, 1, 0, 0, 1)),
        ("s1", None, None, None, 7, None, 1.0, datetime(2024, 1, 1, 0, 0, 2)),
        ("s1", None, "1.1.1.1", 9, 9, 9, 1.0, datetime(2024, 1, 1, 0, 0, 3)),
    ]
    r = flow_features(spark.createDataFrame(rows, SCHEMA), "t", 60).collect()
    assert len(r) == 1 and r[0].dstIP is None
    assert (r[0].UniqueIPs, r[0].UniquePorts, r[0].NumRecords) == (2, 2, 3)
    assert (r[0].MinTxBytes, r[0].AvgTxBytes, r[0].MinRxBytes) == (7, 8.0, 5)


def test_subscriber_features_sum_records(spark):
    df = spark.createDataFrame(ROWS + [("s2", "10.0.0.2", "x", 1, 1, 1, 1.0, datetime(2024, 1, 1, 10, 25, 1))], SCHEMA)
    got = {(r.windowStart, r.subscriberId): r.Records for r in subscriber_features(df, "t", 60).collect()}
    assert got[(datetime(2024, 1, 1, 10, 25), "s1")] == 3
    assert got[(datetime(2024, 1, 1, 10, 25), "s2")] == 1


def _brute_force(pdf: pd.DataFrame, time_col: str, seconds: int) -> dict:
    out = {}
    pdf = pdf[pdf[time_col].notna()].copy()
    us = pdf[time_col].astype("datetime64[us, UTC]").astype("int64")
    pdf["w"] = (us // (seconds * 1_000_000)) * (seconds * 1_000_000)
    for (w, s, d), g in pdf.groupby(["w", "subscriberId", "dstIP"], dropna=False):
        out[(w, s, None if pd.isna(d) else d)] = (
            g["srcIP"].nunique(dropna=False), g["srcPort"].nunique(dropna=False), len(g),
            g["txBytes"].min(), g["txBytes"].max(), g["rxBytes"].mean(), g["duration"].max(),
        )
    return out


@pytest.mark.parametrize("time_col,seconds,job", [
    ("publishTime", 60, raw_log.raw_log_features_job),
    ("endTime", 120, raw_log.raw_log_features_by_end_time_job),
])
def test_raw_log_features_brute_force(spark, small, time_col, seconds, job):
    pdf = pd.read_parquet(f"{small}/flow_log.parquet")
    expected = _brute_force(pdf, time_col, seconds)
    got = {}
    for r in job(spark, small).collect():
        w = int(pd.Timestamp(r.windowStart).tz_localize("UTC").value // 1000)
        got[(w, r.subscriberId, r.dstIP)] = (r.UniqueIPs, r.UniquePorts, r.NumRecords, r.MinTxBytes, r.MaxTxBytes, r.AvgRxBytes, r.MaxDuration)
    assert set(got) == set(expected)
    for k, v in expected.items():
        g = got[k]
        assert g[:3] == tuple(int(x) for x in v[:3]), k
        for a, b in zip(g[3:], v[3:]):
            assert (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b), k


def test_features_laws(spark, small):
    f60 = messages.features_60s_job(spark, small)
    valid = messages.parse_messages_job(spark, small).count()
    rows = f60.collect()
    assert sum(r.NumRecords for r in rows) == valid
    for r in rows:
        assert 1 <= r.UniqueIPs <= r.NumRecords and 1 <= r.UniquePorts <= r.NumRecords
        assert r.MinTxBytes <= r.AvgTxBytes + 1e-9 and r.AvgTxBytes <= r.MaxTxBytes + 1e-9
        assert r.MinDuration <= r.AvgDuration + 1e-9 <= r.MaxDuration + 2e-9
    f120 = messages.features_120s_job(spark, small).collect()
    assert sum(r.NumRecords for r in f120) == valid


def test_approx_sources_within_error(spark, small):
    got = {(r.windowStart, r.subscriberId, r.dstIP): r for r in raw_log.approx_unique_sources_job(spark, small).collect()}
    exact = spark.read.parquet(f"{small}/flow_log.parquet")
    from pyspark.sql import functions as F

    ex = exact.groupBy(F.window("publishTime", "60 seconds").start.alias("w"), "subscriberId", "dstIP").agg(
        F.countDistinct("srcIP").alias("ips"), F.countDistinct("srcPort").alias("ports"), F.count("*").alias("n")
    ).collect()
    assert len(ex) == len(got)
    for r in ex:
        g = got[(r.w, r.subscriberId, r.dstIP)]
        assert g.NumRecords == r.n
        assert g.UniquePorts == r.ports
        assert (g.UniqueIPs == 0) == (r.ips == 0)
        assert abs(g.UniqueIPs - r.ips) <= max(0.1 * r.ips, 0.5)


def test_hot_group_rows_are_all_counted(spark):
    # One subscriber and destination holding most rows (made up): partial
    # aggregation must not lose or duplicate any of them.
    rows = [("hot", "10.0.0.9", f"1.1.1.{i % 24}", 1000 + i % 50, i, i, 1.0, datetime(2024, 1, 1, 0, 0, i % 60)) for i in range(3000)]
    rows += [("cold", "10.0.0.1", "2.2.2.2", 1, 1, 1, 1.0, datetime(2024, 1, 1, 0, 0, 5))]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = {r.subscriberId: r for r in flow_features(df, "t", 60).collect()}
    assert got["hot"].NumRecords == 3000 and got["hot"].UniqueIPs == 24 and got["hot"].UniquePorts == 50
    assert got["hot"].AvgTxBytes == pytest.approx(sum(range(3000)) / 3000)
    assert approx_unique_sources(df, "t", 60).count() == 2
