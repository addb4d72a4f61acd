"""Alerts on anomalous traffic: one for each episode of a subscriber, as its first window closes.

A second stream reads the flagged windows that detection writes, and keeps the
start of each subscriber's last flagged window as state. A flagged window raises
an alert unless another one of the subscriber, to any destination, began within
the gap before it. So a long run of flagged windows raises one alert.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowlens.operators.vae import VAEModel
from flowlens.session import ship_package
from flowlens.streaming.jobs import StreamRun, run_detect_stream, start_parquet_sink, state_partitions
from flowlens.streaming.sources import read_file_stream

ALERT = "subscriberId string, windowStart timestamp, destinations long, max_score double"
SCORED = "windowStart timestamp, subscriberId string, dstIP string, NumRecords long, score double, flag int"


def alert_stream(scored: DataFrame, gap: timedelta = timedelta(minutes=10), lateness: str = "10 minutes") -> DataFrame:
    """Alerts from a stream of scored windows (``windowStart, subscriberId, score, flag``).

    Returns ``subscriberId, windowStart``, the number of flagged
    ``destinations`` in that window, and the largest score, NaN above all.
    Windows must arrive in order, all of a subscriber's rows of one window
    together, as detection writes them; how they are cut into micro-batches
    does not matter. State ends by a timer once no later window can belong to
    the episode any more.
    """

    def alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # One entry for each window of the micro-batch, however many destinations it has.
        windows: dict[pd.Timestamp, tuple[int, float]] = {}
        for rows in batches:
            for start, scores in rows.groupby("windowStart")["score"]:
                count, most = windows.get(start, (0, -np.inf))
                windows[start] = count + len(scores), float(np.maximum(most, np.max(scores.to_numpy())))
        last = pd.Timestamp(state.get[0], unit="us") if state.exists else None
        raised = []
        for start in sorted(windows):
            if last is None or start - last > gap:
                raised.append((key[0], start, *windows[start]))
            last = start if last is None else max(last, start)
        state.update((last.value // 1000,))
        end = int((last + gap).value // 1_000_000)
        state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs()) + 1)
        if raised:
            yield pd.DataFrame(raised, columns=["subscriberId", "windowStart", "destinations", "max_score"])

    # The watermark follows all windows, flagged or not, so that state ends while traffic is normal.
    timed = scored.select("subscriberId", "windowStart", "score", "flag").withWatermark("windowStart", lateness)
    raised = (
        timed.where("flag = 1")
        .drop("flag")
        .groupBy("subscriberId")
        .applyInPandasWithState(alerts, ALERT, "last long", "append", GroupStateTimeout.EventTimeTimeout)
    )
    # Flagged rows have a score, so a null here is a NaN on its way back from pandas.
    return raised.withColumn("max_score", F.coalesce("max_score", F.lit(float("nan"))))


def run_alert_stream(
    messages: DataFrame, model: VAEModel, threshold: float, out: str, *, gap: timedelta = timedelta(minutes=10),
    seconds: int = 120, delay=0, trigger: dict | None = None, partitions: int | None = None,
) -> StreamRun:
    """Detect anomalies in ``messages`` and append an alert for each episode to ``out/alerts``.

    Starts the queries of :func:`flowlens.streaming.jobs.run_detect_stream` and
    one more, which reads their scored windows. Restarting with the same
    ``out`` resumes all of them, without repeating or losing an alert.
    """
    spark: SparkSession = messages.sparkSession
    ship_package(spark)
    run = run_detect_stream(messages, model, threshold, out, seconds, delay, trigger)
    run.paths["alerts"] = f"{out}/alerts"
    # The folder has to exist before it can be read as a stream.
    path = spark._jvm.org.apache.hadoop.fs.Path(run.paths["scored"])
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    schema = spark.createDataFrame([], SCORED).schema
    with state_partitions(spark, partitions):
        run.queries["alerts"] = start_parquet_sink(
            alert_stream(read_file_stream(spark, run.paths["scored"], schema), gap),
            run.paths["alerts"], f"{out}/_checkpoints/alerts", trigger,
        )
    return run
