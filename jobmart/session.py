"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

WORK_CONF = "spark.jobmart.workDir"
_SHIPPED: set[str] = set()


def build_session(master: str = "local[8]", app: str = "jobmart", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce at small scale and skewed joins
    split at large scale; the UI stays off; timestamps are rendered in UTC.
    Case mapping (``lower``/``upper``) uses the JVM's Unicode tables rather than
    ICU's: the results agree for the postings' text, and each executor skips
    loading ICU's case data (about ten seconds on the first call).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", conf.pop("shuffle_partitions", "8"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.icu.caseMappings.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", conf.pop("driver_memory", "8g"))
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session.  Only a local session without one gets a fresh
    folder of its own; a cluster session without it is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobmart jobs")
    folder = tempfile.mkdtemp(prefix="jobmart-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for the layers a job writes: ``spark.jobmart.workDir`` or the checkpoint folder."""
    configured = spark.conf.get(WORK_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/jobmart"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make the ``jobmart`` package importable in Python workers, once per application.

    Python UDFs are pickled by reference to their module, so every worker must
    import the package.  A zip of the installed package is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="jobmart-pkg-")
    archive = os.path.join(folder, "jobmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
