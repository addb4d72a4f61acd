"""Reruns replace what they wrote, late and redelivered messages, and odd payloads. All rows are made up."""

import json
import os
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flowlens.functions.parsing import parse_payloads
from flowlens.plans import feature_store, messages, model
from flowlens.plans.raw_log import create_raw_log_table
from flowlens.schemas import MESSAGE
from flowlens.streaming import jobs

EVENT = {
    "subscriberId": "s1", "srcIP": "192.0.2.1", "srcPort": 1000, "dstIP": "10.0.0.1", "dstPort": 4000,
    "txBytes": 100, "rxBytes": 50, "startTime": "2024-01-01T10:24:58", "endTime": "2024-01-01T10:25:00",
    "tcpFlag": "SYN", "protocolName": "TCP", "protocolNumber": 6,
}
NOON = datetime(2024, 1, 1, 12)


def _send(spark, topic, *rows):
    data = [(m, t, None, json.dumps(EVENT).encode() if good else b"{") for m, t, good in rows]
    spark.createDataFrame(data, MESSAGE).coalesce(1).write.mode("append").parquet(topic)


def test_only_publish_time_may_be_added(spark):
    extras = [{}, {"publishTime": "x"}, {"publishTime": {"rxBytes": 1, "z": [1]}}, {"publishTime": "x", "region": "eu"},
              {"publishTime": 1, "retries": 2}, {"publishTime": {"a": 1}, "rack": {"b": 2}}, {"retries": 1}]
    df = spark.createDataFrame([(i, json.dumps(EVENT | e).encode()) for i, e in enumerate(extras)], "i int, data binary")
    stages = {r.i: r.stage for r in parse_payloads(df).collect()}
    assert stages == {0: None, 1: None, 2: None, 3: "json", 4: "json", 5: "json", 6: "json"}


def test_a_replayed_batch_writes_nothing_twice(spark):
    base = tempfile.mkdtemp(prefix="replay-")
    table = "raw_" + os.path.basename(base).replace("-", "_")
    create_raw_log_table(spark, table, f"{base}/raw")
    _send(spark, f"{base}/one", ("a", NOON, True), ("b", NOON, False))
    batch = spark.read.parquet(f"{base}/one")
    for number in (0, 0, 1):
        jobs.land_batch(batch, number, table, None, f"{base}/ledger")
        jobs.land_batch(batch, number, None, f"{base}/badletters", f"{base}/dead-ledger")
    assert spark.table(table).count() == 1 and spark.read.parquet(f"{base}/badletters").count() == 1


def test_copies_of_a_message_are_parsed_once(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="copies-")
    table = "raw_" + os.path.basename(base).replace("-", "_")
    create_raw_log_table(spark, table, f"{base}/raw")
    _send(spark, f"{base}/one", *[("a", NOON, True)] * 3, *[("b", NOON, False)] * 2)
    parse, seen = jobs.parse_messages, []
    monkeypatch.setattr(jobs, "parse_messages", lambda messages: seen.append(messages.count()) or parse(messages))
    batch = spark.read.parquet(f"{base}/one")
    jobs.land_batch(batch, 0, table, None, f"{base}/ledger")
    jobs.land_batch(batch, 0, None, f"{base}/badletters", f"{base}/dead-ledger")
    assert seen == [2, 2]
    assert spark.table(table).count() == 1 and spark.read.parquet(f"{base}/badletters").count() == 1


def test_a_replay_completes_a_half_written_batch(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="half-")
    table = "raw_" + os.path.basename(base).replace("-", "_")
    create_raw_log_table(spark, table, f"{base}/raw")
    # Two days, and two messages with equal events.
    times = [NOON, NOON, NOON + timedelta(seconds=1), NOON + timedelta(days=1), NOON + timedelta(days=2)]
    _send(spark, f"{base}/one", *((str(i), t, True) for i, t in enumerate(times)))
    batch, insert = spark.read.parquet(f"{base}/one"), jobs.insert_day_partitioned

    def stop_half_way(rows, *args, **options):
        insert(rows.orderBy("publishTime").limit(3), *args, **options)
        raise RuntimeError("executor lost")

    monkeypatch.setattr(jobs, "insert_day_partitioned", stop_half_way)
    with pytest.raises(RuntimeError, match="executor lost"):
        jobs.land_batch(batch, 0, table, None, f"{base}/ledger")
    assert spark.table(table).count() == 3
    monkeypatch.setattr(jobs, "insert_day_partitioned", insert)
    for _ in range(2):
        jobs.land_batch(batch, 0, table, None, f"{base}/ledger")
        assert sorted(r.publishTime for r in spark.table(table).collect()) == times


def test_an_interrupted_backfill_leaves_every_day_old_or_new(spark, small, monkeypatch):
    base = tempfile.mkdtemp(prefix="stopped-")
    table = "features_" + os.path.basename(base).replace("-", "_")
    feature_store.create_feature_table(spark, table, f"{base}/table")
    features = spark.read.parquet(f"{small}/window_features.parquet")
    feature_store.load_store(features, table)
    first, second = date(2025, 6, 2), date(2025, 6, 3)
    new = features.where(F.to_date("windowStart") == F.lit(first)).withColumn("NumRecords", F.lit(-1).cast("long"))

    def state():
        rows = spark.table(table).groupBy("day").agg(F.count("*"), F.min("NumRecords") == -1).collect()
        return {r[0]: (r[1], r[2]) for r in rows if r[0] in (first, second)}

    old = state()
    after = {first: (new.count(), True)}

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as at:
        at.setattr(feature_store, "insert_day_partitioned", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            feature_store.replace_days(new, table, first, second)
    assert state() == old
    with monkeypatch.context() as at:
        at.setattr(spark.__class__, "sql", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            feature_store.replace_days(new, table, first, second)
    assert state() == old | after
    for _ in range(2):
        feature_store.replace_days(new, table, first, second)
        assert state() == after


def test_smaller_reruns_replace_the_archive_and_the_anomalies(spark, small):
    base = tempfile.mkdtemp(prefix="rerun-")
    whole = spark.read.parquet(f"{small}/flow_messages.parquet")
    whole.where(F.col("publish_time") < F.lit(datetime(2025, 6, 2, 12))).write.parquet(f"{base}/half/flow_messages.parquet")
    messages.avro_backfill_job(spark, small, f"{base}/out")
    again = messages.avro_backfill_job(spark, f"{base}/half", f"{base}/out").drop("ProcessingTime")
    fresh = messages.avro_backfill_job(spark, f"{base}/half", f"{base}/new").drop("ProcessingTime")
    assert again.count() > 0 and again.exceptAll(fresh).isEmpty() and fresh.exceptAll(again).isEmpty()
    flagged = model.flagged_features(spark, small, 2)
    assert model.write_outliers(flagged.withColumn("flag", F.lit(1)), f"{base}/outliers").count() > 0
    assert model.write_outliers(flagged.withColumn("flag", F.lit(0)), f"{base}/outliers").count() == 0


def test_emptied_days_stay_empty(spark, small):
    base = tempfile.mkdtemp(prefix="days-")
    table = "features_" + os.path.basename(base).replace("-", "_")
    feature_store.create_feature_table(spark, table, f"{base}/table")
    features = spark.read.parquet(f"{small}/window_features.parquet")
    feature_store.load_store(features, table)
    day = date(2025, 6, 3)
    others = spark.table(table).where(F.col("day") != F.lit(day)).count()
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    feature_store.replace_days(features.where("false"), table, day, day)
    feature_store.load_store(features.where(F.to_date("windowStart") == F.lit(day)).limit(1), table)
    assert spark.table(table).count() == others + 1
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_rows_the_raw_log_refuses_are_written_apart(spark, small, tmp_path, monkeypatch):
    rows = messages.raw_log_rows(messages.read_messages_table(spark, small), NOON).limit(5).cache()
    # Made up for the test: one more event, without a subscriber.
    lost = rows.limit(1).withColumn("subscriberId", F.lit(None).cast("string"))
    monkeypatch.setattr(messages, "raw_log_rows", lambda *_: rows.unionByName(lost))
    create_raw_log_table(spark, "raw_log_refusals", f"{tmp_path}/table")
    loaded = messages.raw_log_load_job(spark, small, "raw_log_refusals", NOON, str(tmp_path))
    assert loaded.count() == 5
    assert [r.stage for r in spark.read.parquet(f"{tmp_path}/badletters").collect()] == ["row"]
