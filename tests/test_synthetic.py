"""Seeded synthetic traffic: repeatable, within its ranges, and valid as messages."""

from pyspark.sql import functions as F

from flowlens.operators.flows import parse_messages
from flowlens.plans import synthetic
from flowlens.sources.tables import read_table


def _flows(spark, small, seed=11, parts=None):
    sessions = read_table(spark, small, "traffic_sessions")
    if parts:
        sessions = sessions.repartition(parts)
    return synthetic.synth_flows(sessions, read_table(spark, small, "dest_pool"), seed)


def test_same_seed_same_rows_whatever_the_partitioning(spark, small):
    a = _flows(spark, small, parts=1).drop("publish_time")
    b = _flows(spark, small, parts=7).drop("publish_time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = _flows(spark, small, seed=12).drop("publish_time")
    assert a.exceptAll(c).count() > 0


def test_ranges(spark, small):
    flows = _flows(spark, small)
    sessions = read_table(spark, small, "traffic_sessions")
    per = flows.groupBy("session_id").agg(
        F.count("*").alias("n"), F.countDistinct("dstIP", "dstPort", "protocolName").alias("k"),
        F.min("label").alias("lo"), F.max("label").alias("hi"),
    ).join(sessions, "session_id")
    assert per.where((F.col("n") < 5) | (F.col("n") > F.greatest("max_events", F.lit(5)))).count() == 0
    assert per.where((F.col("k") != 1) | (F.col("lo") != F.col("hi"))).count() == 0
    assert per.where((F.col("hi") == 1) != (F.col("event_type") != "normal")).count() == 0
    j = flows.join(sessions.select("session_id", "started_at"), "session_id")
    assert j.where(F.col("startTime") < F.col("started_at")).count() == 0
    assert flows.where((F.col("duration") < 0) | (F.col("duration") > 9)).count() == 0
    normal = flows.where(F.col("label") == 0)
    assert normal.where((F.col("txBytes") < 0) | (F.col("txBytes") > 1000) | (F.col("rxBytes") > 1000)).count() == 0
    assert flows.where(F.col("publish_time") < F.col("endTime")).count() == 0
    assert sessions.count() == per.count()


def test_envelopes_are_valid_messages(spark, small):
    env = synthetic.envelopes(_flows(spark, small))
    parsed = parse_messages(env)
    assert parsed.where(F.col("stage").isNotNull()).count() == 0
    assert env.select("message_id").distinct().count() == env.count()


def test_labelled_features_laws(spark, small):
    feats = synthetic.synth_labelled_features_job(spark, small, seed=11)
    assert feats.agg(F.sum("NumRecords")).first()[0] == _flows(spark, small).count()
    assert feats.where((F.col("MinDuration") < 0) | (F.col("MaxDuration") > 10)).count() == 0
    assert feats.where((F.col("label") == 0) & (F.col("MaxTxBytes") > 1000)).count() == 0


def test_paced_publishing_sends_one_file_per_trigger(spark, small):
    import os
    import tempfile

    from flowlens.streaming.jobs import publish_paced

    base = tempfile.mkdtemp(prefix="paced-")
    msgs = synthetic.envelopes(_flows(spark, small))
    files = synthetic.write_paced(msgs, f"{base}/landed", sessions_per_minute=40)
    sessions = msgs.select("session_id").distinct().count()
    assert files == -(-sessions // 40)
    q = publish_paced(spark, f"{base}/landed", f"{base}/topic", f"{base}/cp", interval="1 second")
    q.processAllAvailable()
    q.stop()
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == files
    assert spark.read.parquet(f"{base}/topic").count() == msgs.count()
    assert os.path.isdir(f"{base}/cp")
