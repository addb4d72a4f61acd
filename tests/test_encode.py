"""Encoded raw rows parse back to the same values."""

from pyspark.sql import functions as F

from flowlens.operators.flows import parse_lines
from flowlens.plans import raw_log
from flowlens.schemas import EVENT_KEYS
from flowlens.sources.tables import read_table


def test_encode_then_parse_gives_rows_back(spark, small):
    # Ids are fixed once (cached) so that both sides of the comparison agree on them.
    raw = read_table(spark, small, "flow_log").withColumn("_id", F.monotonically_increasing_id()).cache()
    enc = raw.select("_id", raw_log.payload_column().alias("payload"))
    parsed = parse_lines(enc.select("_id", F.col("payload").cast("string").alias("line"))).select("_id", "stage")
    back = parsed.join(raw, "_id")
    bad_bytes = F.col("txBytes").isNull() | F.col("rxBytes").isNull()
    assert back.where(bad_bytes & (F.col("stage") != "row")).count() == 0
    good = back.where(~bad_bytes)
    assert good.where(F.col("stage").isNotNull()).count() == good.where(
        F.col("startTime").isNull() | F.col("endTime").isNull()
    ).count()
    ok = good.where(F.col("stage").isNull())
    p = parse_lines(enc.select("_id", F.col("payload").cast("string").alias("line"))).where(F.col("stage").isNull())
    cols = [c for c in EVENT_KEYS if c not in ("startTime", "endTime")]
    mine = p.select("_id", *cols, F.col("startTs").alias("startTime"), F.col("endTs").alias("endTime"))
    theirs = raw.join(ok.select("_id"), "_id").select("_id", *cols, "startTime", "endTime")
    assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0


def test_encoded_payload_writes_every_key(spark):
    # A raw row made up for the test, with nulls.
    row = [("s", None, None, None, None, 1, 2, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(row, raw_log.RAW_LOG)
    text = raw_log.encode_events(df).first().payload.decode("utf-8")
    for key in EVENT_KEYS:
        assert f'"{key}":' in text
    assert '"srcIP":null' in text
