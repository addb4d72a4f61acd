"""Column names and schemas of the flow tables.

Column names keep the spelling of the upstream tables (``subscriberId``,
``NumRecords``, ``ProcessingTime``), since other systems read them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 keys of a flow event payload, in the order publishers send them.
EVENT_KEYS = [
    "subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
    "startTime", "endTime", "tcpFlag", "protocolName", "protocolNumber",
]
# JSON type of each event key: strings, or integers.
STRING_KEYS = ["subscriberId", "srcIP", "dstIP", "startTime", "endTime", "tcpFlag", "protocolName"]
INTEGER_KEYS = ["srcPort", "dstPort", "txBytes", "rxBytes", "protocolNumber"]
# An envelope may carry this key in the payload; it is ignored in favour of the
# broker's publish time. In landed lines, which have no envelope, it is invalid.
PUBLISH_TIME_KEY = "publishTime"

ENVELOPE = T.StructType([
    T.StructField("data", T.BinaryType()),
    T.StructField("publish_time", T.TimestampType()),
])

MESSAGE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

# The raw log table, in table order; only subscriberId is required.
RAW_LOG_COLUMNS = [
    "subscriberId", "srcIP", "dstIP", "srcPort", "dstPort", "txBytes", "rxBytes",
    "startTime", "endTime", "duration", "publishTime", "ProcessingTime",
    "tcpFlag", "protocolName", "protocolNumber",
]
RAW_LOG = T.StructType([
    T.StructField("subscriberId", T.StringType(), False),
    T.StructField("srcIP", T.StringType()),
    T.StructField("dstIP", T.StringType()),
    T.StructField("srcPort", T.LongType()),
    T.StructField("dstPort", T.LongType()),
    T.StructField("txBytes", T.LongType()),
    T.StructField("rxBytes", T.LongType()),
    T.StructField("startTime", T.TimestampType()),
    T.StructField("endTime", T.TimestampType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("publishTime", T.TimestampType()),
    T.StructField("ProcessingTime", T.TimestampType()),
    T.StructField("tcpFlag", T.StringType()),
    T.StructField("protocolName", T.StringType()),
    T.StructField("protocolNumber", T.LongType()),
])

# The twelve window features, after the window bounds and the two keys.
FEATURE_MEASURES = [
    "UniqueIPs", "UniquePorts", "NumRecords",
    "MinTxBytes", "MaxTxBytes", "AvgTxBytes",
    "MinRxBytes", "MaxRxBytes", "AvgRxBytes",
    "MinDuration", "MaxDuration", "AvgDuration",
]
FEATURE_COLUMNS = ["windowStart", "windowEnd", "subscriberId", "dstIP"] + FEATURE_MEASURES

FEATURES = T.StructType([
    T.StructField("windowStart", T.TimestampType()),
    T.StructField("windowEnd", T.TimestampType()),
    T.StructField("subscriberId", T.StringType()),
    T.StructField("dstIP", T.StringType()),
    T.StructField("UniqueIPs", T.LongType()),
    T.StructField("UniquePorts", T.LongType()),
    T.StructField("NumRecords", T.LongType()),
    T.StructField("MinTxBytes", T.LongType()),
    T.StructField("MaxTxBytes", T.LongType()),
    T.StructField("AvgTxBytes", T.DoubleType()),
    T.StructField("MinRxBytes", T.LongType()),
    T.StructField("MaxRxBytes", T.LongType()),
    T.StructField("AvgRxBytes", T.DoubleType()),
    T.StructField("MinDuration", T.DoubleType()),
    T.StructField("MaxDuration", T.DoubleType()),
    T.StructField("AvgDuration", T.DoubleType()),
])

# The feature store: features, the text stamp of the run that wrote them, and a label.
STORED_FEATURES = T.StructType(
    FEATURES.fields
    + [T.StructField("ProcessingTime", T.StringType()), T.StructField("injected", T.IntegerType())]
)
STORED_FEATURE_COLUMNS = [f.name for f in STORED_FEATURES.fields]

# The nine model inputs, in model order.
MODEL_INPUTS = [
    "MinTxBytes", "MaxTxBytes", "AvgTxBytes",
    "MinRxBytes", "MaxRxBytes", "AvgRxBytes",
    "MinDuration", "MaxDuration", "AvgDuration",
]

# The outlier (anomalies) table; the first three fields are required.
OUTLIER = T.StructType([
    T.StructField("ProcessingTime", T.StringType(), False),
    T.StructField("subscriberId", T.StringType(), False),
    T.StructField("dstIP", T.StringType(), False),
    T.StructField("UniqueIPs", T.LongType()),
    T.StructField("UniquePorts", T.LongType()),
    T.StructField("Records", T.LongType()),
    T.StructField("MinTxBytes", T.LongType()),
    T.StructField("MaxTxBytes", T.LongType()),
    T.StructField("AvgTxBytes", T.DoubleType()),
    T.StructField("MinRxBytes", T.LongType()),
    T.StructField("MaxRxBytes", T.LongType()),
    T.StructField("AvgRxBytes", T.DoubleType()),
    T.StructField("MinDuration", T.LongType()),
    T.StructField("MaxDuration", T.LongType()),
    T.StructField("AvgDuration", T.DoubleType()),
])
OUTLIER_COLUMNS = [f.name for f in OUTLIER.fields]

# Dead letters: the rejected input unchanged, the stage that rejected it and why.
DEAD_LETTER_STAGES = ("json", "row")

# Protocol name and number pairs the publishers emit.
PROTOCOLS = [("TCP", 6), ("UDP", 17), ("HTTP", 80), ("HTTPS", 443)]
# TCP flags the publishers emit.
TCP_FLAGS = ["SYN", "ACK", "FIN", "RST", "PSH", "URG"]

WEIGHTS = T.StructType([
    T.StructField("model_version", T.LongType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])
