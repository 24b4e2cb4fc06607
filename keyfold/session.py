"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keyfold") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without one gets a fresh folder of its own;
    a cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running keyfold jobs")
    path = tempfile.mkdtemp(prefix="keyfold-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    path = os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex[:12])
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    The table survives lost executors, cuts the lineage and gives the planner
    true sizes.  Whoever reads it in several branches does the work below it once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_CONF = "keyfold.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs with Python stateful processors run library code on the executors.
    When the package is not installed there, it is zipped into the shared
    folder and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil

    here = os.path.dirname(os.path.abspath(__file__))
    target = shared_dir(spark)
    if "://" in target and not target.startswith("file:"):
        # A remote shared folder: ship the package with --py-files instead.
        spark.conf.set(_SHIPPED_CONF, "true")
        return
    local = target[len("file:") :] if target.startswith("file:") else target
    base = os.path.join(local, "packages", uuid.uuid4().hex[:12], "keyfold")
    os.makedirs(os.path.dirname(base), exist_ok=True)
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(here), base_dir=os.path.basename(here))
    sc = spark.sparkContext
    sc.addPyFile(archive)
    # Python runners started on the driver (stateful processors are checked
    # there before a query starts) take their path from the function's
    # environment rather than from the added files.
    prior = sc.environment.get("PYTHONPATH")
    sc.environment["PYTHONPATH"] = archive if not prior else archive + os.pathsep + prior
    spark.conf.set(_SHIPPED_CONF, "true")
