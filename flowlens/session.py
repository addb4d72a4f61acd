"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every flowlens job depends on.

    * Flow times carry no zone and are defined as UTC, so the session zone is UTC.
    * Payloads may repeat a key; like Python's ``json``, the last value wins,
      which needs duplicate keys allowed when parsing to VARIANT.
    * Adaptive execution coalesces small shuffles and splits skewed ones
      (one carrier-NAT subscriber can carry a large share of all flows).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(CHECKPOINT_KEY, None)
        except Exception:
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def _base_dir(spark: SparkSession) -> str:
    base = _checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder before running flowlens jobs"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; return that folder."""
    return _base_dir(spark)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the cluster's shared folder.

    The shared folder is the one the cluster names in ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a folder of its own,
    as in tests; a cluster session without it is a configuration error, since
    a machine-local folder would not survive the loss of an executor.
    """
    base = _base_dir(spark)
    return f"{base.rstrip('/')}/flowlens/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``flowlens`` importable in the executors' Python workers.

    Jobs that run Python on executors (training) pickle functions of this
    package by reference. Where the package is not installed on the cluster,
    it is zipped once per application into the shared folder and added with
    ``addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = shared_dir(spark, "pyfiles")
    if "://" in target and not target.startswith("file:"):
        # A distributed shared folder: deploy the package with the job
        # (--py-files or an installed wheel), as for any Spark application.
        _SHIPPED.add(app)
        return
    target = target.removeprefix("file:")
    os.makedirs(target, exist_ok=True)
    path = os.path.join(target, "flowlens.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)


def job(fn):
    """Mark a function of ``(spark, root, ...)`` as a job: it pins the session
    settings of :func:`configure` before building its plan."""
    import functools

    @functools.wraps(fn)
    def wrapper(spark: SparkSession, *args, **kwargs):
        configure(spark)
        return fn(spark, *args, **kwargs)

    return wrapper
