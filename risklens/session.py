"""Spark session and shared-folder helpers.

Every job in the library runs on a caller-supplied ``SparkSession``. The helpers
here build a sensible local session for development and tests, and find the
shared folder (``spark.checkpoint.dir``) where jobs write intermediate tables
that must outlive an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "12g",
}


def build_session(master: str = "local[*]", app_name: str = "risklens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables that must survive executor loss.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a private folder is created, but only for a local master:
    on a cluster a machine-local folder would vanish with its executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running risklens jobs")
    local = tempfile.mkdtemp(prefix="risklens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one intermediate table."""
    return os.path.join(shared_dir(spark), f"risklens-{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def _workers_import_library(spark: SparkSession) -> bool:
    def probe(_):
        import importlib.util

        return importlib.util.find_spec("risklens") is not None

    return bool(spark.sparkContext.parallelize([0], 1).map(probe).first())


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas functions need it).

    Where executors already have the package installed nothing is shipped.
    Otherwise (a development checkout) the package is zipped once per
    application and registered with ``addPyFile``, which distributes it.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if _workers_import_library(spark):
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="risklens-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
