"""Day-partitioned, clustered tables: the raw log, the feature store, the anomalies table.

Tables are Parquet, partitioned by a ``day`` column and clustered on
``dstIP, subscriberId`` inside each day: rows are range-partitioned on
``(day, dstIP, subscriberId, tiebreak)`` and sorted within each file, so file
and row-group statistics let day and key filters skip data. The tiebreak
column spreads one hot ``(dstIP, subscriberId)`` pair over several files
instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLUSTER_COLUMNS = ("dstIP", "subscriberId")
#: Days up to which a job lists those it touches. One that touches more reads the whole table.
LISTED_DAYS = 2000
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _ddl(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        cols.append(f"`{f.name}` {f.dataType.simpleString()}")
    return ", ".join(cols)


def create_day_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create an external Parquet table ``name`` at ``location``, partitioned by ``day``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}, `day` date) "
        f"USING parquet PARTITIONED BY (day) LOCATION '{location}'"
    )


def on_days_of(rows: DataFrame) -> Column:
    """A filter on ``day`` for the days of ``rows``, so that a scan reads only those partitions.

    The days are looked up at once, so ``rows`` should be cached or stored.
    """
    found = [r.day for r in rows.select("day").distinct().limit(LISTED_DAYS + 1).collect()]
    if len(found) > LISTED_DAYS:
        return F.lit(True)
    known = F.col("day").isin([day for day in found if day is not None])
    return known | F.col("day").isNull() if None in found else known


def clustered(df: DataFrame, tiebreak: str | None = None) -> DataFrame:
    """Range-partition on day and the cluster keys, then sort within each partition."""
    keys = ["day", *CLUSTER_COLUMNS] + ([tiebreak] if tiebreak else [])
    return df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)


def write_day_partitioned(
    df: DataFrame, path: str, tiebreak: str | None = None, mode: str = "overwrite", whole: bool = False
) -> None:
    """Write ``df`` (with a ``day`` column) under ``path``, one folder per day.

    Overwrites replace only the days present in ``df`` (dynamic partition
    overwrite), so a rerun of some days leaves the others untouched, and each
    day folder is swapped in by the commit protocol: old or new, never half.
    With ``whole`` the rows are the complete table, and other days go.
    """
    (
        clustered(df, tiebreak)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def insert_day_partitioned(df: DataFrame, table: str, tiebreak: str | None = None, overwrite: bool = False) -> None:
    """Insert into an existing day-partitioned catalog table by position.

    Appends by default; with ``overwrite`` only the days present in ``df`` are
    replaced. Fails when the table does not exist, before writing anything.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    columns = [c.name for c in spark.catalog.listColumns(table)]
    data = [c for c in columns if c != "day"] + ["day"]
    out = clustered(df.select(*data), tiebreak)
    # An insert takes the mode from the session alone; as a writer's option it is ignored.
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        out.write.insertInto(table, overwrite=overwrite)
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)
