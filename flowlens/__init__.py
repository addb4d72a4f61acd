"""flowlens: anomaly detection over network flow logs on Spark.

The package parses JSON flow events strictly, sets bad records aside, keeps a
day-partitioned raw log, computes event-time window features per subscriber
and destination, and scores windows with a small variational autoencoder.
Every function takes and returns DataFrames, so the same code runs on batch
tables and on Structured Streaming queries.
"""

from flowlens.session import configure, shared_dir

__all__ = ["configure", "shared_dir"]
