"""Written intermediate tables shared by the jobs of one Spark application.

The feature build, the rule run and the scoring job each end in a table that
many analytics read. Writing it once to the shared folder (``spark.checkpoint.dir``)
cuts the lineage, so a lost executor re-reads Parquet instead of recomputing
the whole chain, and later jobs in the same application reuse the written copy
for as long as the input files stay the same.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from risklens.session import scratch_path
from risklens.sources.sinks import compiled_methods, path_exists, write_intermediate

#: Steps of a run that may go on at the same time.
STEPS_AT_ONCE = 3

# One lock per table or object: a step waits only for what it needs itself.
_LOCKS: dict[tuple, threading.RLock] = {}
_TABLES: dict[tuple, str] = {}
_OBJECTS: dict[tuple, object] = {}


def _files(spark: SparkSession, folder: str) -> tuple:
    """Names, sizes and times of what lies in ``folder``: replaced inputs give another key."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ()
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(path)))


def _app_key(spark: SparkSession, key: tuple) -> tuple:
    # Folder names are compared without a trailing slash, so "x/" and "x" share tables.
    norm = tuple((k.rstrip("/"), _files(spark, k)) if isinstance(k, str) and "/" in k else k for k in key)
    return (spark.sparkContext.applicationId, *norm)


def written(spark: SparkSession, name: str, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the table for ``key``, writing ``build()`` to the shared folder on first use."""
    full = _app_key(spark, (name, *key))
    with _LOCKS.setdefault(full, threading.RLock()):
        path = _TABLES.get(full)
        if path is None or not path_exists(spark, path):
            path = scratch_path(spark, name)
            write_intermediate(build(), path)
            _TABLES[full] = path
    return spark.read.parquet(path)


def is_written(spark: SparkSession, name: str, key: tuple) -> bool:
    """Whether this application has written the table for ``key`` already."""
    path = _TABLES.get(_app_key(spark, (name, *key)))
    return path is not None and path_exists(spark, path)


def remembered(spark: SparkSession, name: str, key: tuple, build: Callable[[], object]) -> object:
    """Keep a small driver-side result (such as a trained model package) per application."""
    full = _app_key(spark, (name, *key))
    with _LOCKS.setdefault(full, threading.RLock()):
        if full not in _OBJECTS:
            _OBJECTS[full] = build()
        return _OBJECTS[full]


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Results of steps that don't need each other, ``STEPS_AT_ONCE`` of them at a time.

    A step is a row of Spark jobs, many of them short. While one is planned or
    waits for its last tasks, the jobs of the others use the free cores.
    """
    with compiled_methods(spark), ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
