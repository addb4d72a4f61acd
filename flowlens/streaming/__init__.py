"""Structured Streaming jobs: the same operators as the batch jobs, run
incrementally with watermarks, exactly-once file and table sinks and
one checkpoint per output."""
