"""End-to-end jobs over a dataset folder: each takes ``(spark, root, ...)`` and
returns its result as a DataFrame, writing tables or files where the job does."""
