"""Start a feature store from archived messages, then go on with the live stream.

History and stream meet at one publish time, the switch: messages published
before it count from the archive, all others from the stream. Copies of a
message share its publish time, so none counts on both sides, however long the
time for which both hold the same messages. The window in which the switch lies
needs both. Its archived messages are put aside by :func:`load_history`, and the
stream reads them first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.times import stamp_text
from flowlens.operators.features import flow_features
from flowlens.operators.flows import dedup_messages, parse_messages, rejected, to_flows, valid
from flowlens.plans.feature_store import with_day
from flowlens.plans.layout import insert_day_partitioned, on_days_of
from flowlens.plans.messages import write_dead_letters
from flowlens.schemas import MESSAGE, STORED_FEATURE_COLUMNS
from flowlens.session import configure, ensure_checkpoint_dir
from flowlens.streaming.jobs import StreamRun, feature_stream, spread_stream, start_landing, state_partitions
from flowlens.streaming.sources import read_message_stream

KEY = ("windowStart", "subscriberId", "dstIP")


def window_start(time: datetime, seconds: int) -> Column:
    """The start of the window of ``seconds`` that holds ``time``."""
    return F.window(F.lit(time).cast("timestamp"), f"{int(seconds)} seconds").start


def add_features(features: DataFrame, table: str) -> None:
    """Append those feature rows to the store ``table`` whose window, subscriber and destination it lacks.

    So a run that was interrupted while it wrote can be repeated. Of the
    stored rows, only the keys within the new rows' time are read.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    stamped = features.withColumn("ProcessingTime", stamp_text(F.current_timestamp())).withColumn(
        "injected", F.lit(None).cast("int")
    )
    new = with_day(stamped).select(*STORED_FEATURE_COLUMNS, "day").checkpoint(eager=True)
    first, last = new.agg(F.min("windowStart"), F.max("windowStart")).first()
    if first is None:
        return
    stored = spark.table(table).where(on_days_of(new) & F.col("windowStart").between(F.lit(first), F.lit(last)))
    stored = stored.select(*(F.col(k).alias(f"stored_{k}") for k in KEY))
    same = [new[k].eqNullSafe(stored[f"stored_{k}"]) for k in KEY]
    insert_day_partitioned(new.join(stored, same, "left_anti"), table, tiebreak="windowEnd")


def load_history(archive: DataFrame, table: str, switch: datetime, out: str, seconds: int = 120) -> None:
    """Fill the feature store ``table`` with the windows that end by ``switch``.

    ``archive`` holds message envelopes, complete up to the switch; later ones
    are ignored, and it may be empty. Rejected payloads go to ``out/badletters/history``, and the
    messages of the window that holds the switch to ``out/handover``. Parsed
    messages are stored once for both outputs. The job can be repeated after
    an interruption, but not once the stream has started.
    """
    spark = configure(archive.sparkSession)
    before = archive.where(F.col("publish_time") < F.lit(switch))
    start = window_start(switch, seconds)
    columns = [F.col(f.name) if f.name in archive.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGE]
    before.where(F.col("publish_time") >= start).select(*columns).write.mode("overwrite").parquet(f"{out}/handover")

    parsed = parse_messages(before.select("message_id", "publish_time", "data"))
    parsed = parsed.withColumn("data", F.when(F.col("stage").isNotNull(), F.col("data")))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    # The stream rejects what belongs to its first window itself.
    parsed = parsed.where(F.col("publish_time") < start)
    dead = rejected(parsed).select("message_id", "data", "stage", "error")
    write_dead_letters(dedup_messages(dead), f"{out}/badletters/history")
    flows = to_flows(valid(parsed)).select(
        "message_id", "eventTime", "subscriberId", "dstIP", "srcIP", "srcPort", "txBytes", "rxBytes", "duration"
    )
    add_features(flow_features(dedup_messages(flows), "eventTime", seconds), table)


def run_live(
    messages: DataFrame, table: str, switch: datetime, out: str, *, seconds: int = 120, delay: str | int | float = 0,
    trigger: dict | None = None, partitions: int | None = None,
) -> StreamRun:
    """Go on with the stream ``messages`` after :func:`load_history`, with the same ``switch`` and ``out``.

    The stream has to hold all messages published from the switch on; earlier
    ones are ignored. Closed windows are added to ``table``, and rejected
    payloads go to ``out/badletters/live``. Restarting with the same ``out``
    resumes from the checkpoints.
    """
    spark: SparkSession = configure(messages.sparkSession)
    names = [f.name for f in MESSAGE]
    live = messages.where(F.col("publish_time") >= F.lit(switch)).select(*names)
    joined = spread_stream(read_message_stream(spark, f"{out}/handover").select(*names).union(live))
    run = StreamRun(paths={"dead_letters": f"{out}/badletters"})
    run.count_late_rows(spark)
    with state_partitions(spark, partitions):
        features = feature_stream(joined, seconds, delay).drop("ProcessingTime")
        writer = features.writeStream.foreachBatch(lambda batch, _: add_features(batch, table))
        writer = writer.option("checkpointLocation", f"{out}/_checkpoints/features")
        run.queries["features"] = (writer.trigger(**trigger) if trigger else writer).start()
        run.queries["dead_letters"] = start_landing(
            joined, f"{out}/_checkpoints/dead_letters", dead_letters=f"{out}/badletters/live", trigger=trigger
        )
    return run
