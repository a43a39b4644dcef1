"""Sinks: published catalog tables, and Parquet and CSV folders replaced as a whole.

``publish_table`` replaces a table in one step: the new content is written
beside the old one, and the name then turns to it. A folder can't be replaced
in one step on every file system, so ``replace_table`` moves the old one aside
first. Older copies are kept (folders as ``.<name>.retired-<id>``, which Spark
readers skip); removing them is left to their owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from risklens.session import scratch_path
from risklens.sources.exports import read_table, require_identifier


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _sibling(spark: SparkSession, path: str, tag: str):
    jvm = spark.sparkContext._jvm
    _, hpath = _fs(spark, path)
    return jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{tag}-{uuid.uuid4().hex[:10]}")


#: Java runs longer methods (in bytes) uncompiled, many times slower.
LONGEST_COMPILED_METHOD = 8000


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark splits those generated methods that Java wouldn't compile.

    Cleaning and scoring have many expressions per row, which Spark would put into one method.
    """
    limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", min(int(limit), LONGEST_COMPILED_METHOD))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", limit)


def write_intermediate(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``, compressed for tables that are read back soon."""
    with compiled_methods(df.sparkSession):
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, however often it is used."""
    path = scratch_path(df.sparkSession, name)
    write_intermediate(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, name: str, folder: str, check: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """Make ``df`` the content of the catalog table ``name`` and return that table.

    The rows go to a new folder below ``folder``. ``check`` may look at them
    there and raise. Only then does the catalog's view ``name`` turn to the new
    folder, which is one change of the catalog: a reader finds the old rows or
    the new ones, wherever a job stops.
    """
    spark = df.sparkSession
    version = f"{folder.rstrip('/')}/{require_identifier(name)}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(version)
    if check is not None:
        check(spark.read.parquet(version))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{version.replace('`', '``')}`")
    return read_table(spark, name)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as the complete new content of ``path`` and swap it in.

    The new copy is written to a hidden sibling folder first; only after the
    write job succeeds is the old folder moved aside (kept, for rollback) and
    the new one renamed into place.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, path)
    staging = _sibling(spark, path, "staging")
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(staging.toString())
    retired = None
    if fs.exists(target):
        retired = _sibling(spark, path, "retired")
        if not fs.rename(target, retired):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(staging, target):
        if retired is not None:
            fs.rename(retired, target)
        raise OSError(f"could not move the new copy into {path}")
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet table at ``path`` with ``df``."""
    return replace_table(df, path, "parquet")


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV export at ``path``: header row, null written as '', quotes doubled, blanks kept, UTF-8 without BOM."""
    return replace_table(df, path, "csv", header="true", nullValue="", emptyValue="", escape='"', encoding="UTF-8",
                         ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
