"""From archived history to the live stream, and the busiest destinations of a stream."""
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowlens.operators.features import busiest_destinations
from flowlens.plans.feature_store import create_feature_table

SWITCH = datetime(2025, 6, 3, 13, 45)


def _append(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_busiest_destinations_stay_within_their_error(spark):
    # Far more destinations than are tracked: a few busy ones, and 60,000 with one flow each.
    flows = spark.range(0, 90_000, numPartitions=6).select(
        F.lit(datetime(2025, 1, 1)).alias("time"),
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("busy"), F.floor(F.sqrt(F.col("id") / 3 % 400)))).otherwise(F.col("id").cast("string")).alias("dstIP"),
    )
    true = {r.dstIP: r["count"] for r in flows.groupBy("dstIP").count().orderBy(F.desc("count")).limit(30).collect()}
    rows = busiest_destinations(flows, "time", tracked=3000).orderBy("rank").collect()
    assert len({r.dstIP for r in rows}) == 10
    for r in rows:
        assert r.flows - r.max_error <= true[r.dstIP] <= r.flows and 0 < r.max_error <= 90
    left_out = max(n for name, n in true.items() if name not in {r.dstIP for r in rows})
    assert left_out <= rows[-1].flows
