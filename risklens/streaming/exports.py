"""Exports read as a stream of files, and tables that grow by one append per batch.

A job keeps everything in one folder: the stream's checkpoint, which records the
files already applied, and the tables that its batches append to. A stopped job
goes on from the checkpoint. Spark then may repeat the last batch, so what a
batch appends must be harmless when it is there twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from risklens.operators.cleaning import clean_export
from risklens.sources.exports import EXPORTS
from risklens.sources.sinks import is_file, path_exists


def export_stream(spark: SparkSession, name: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The cleaned rows of an export as its Parquet files arrive; ``source`` is a folder of files or one file."""
    reader = spark.readStream.schema(EXPORTS[name].raw_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, source):  # streams read folders: look for this name alone
        source, _, file = source.rpartition("/")
        reader = reader.option("pathGlobFilter", file)
    return clean_export(reader.parquet(source), name)


def follow(stream: DataFrame, folder: str, append: Callable[[DataFrame, int], None],
           interval: str | None = None) -> StreamingQuery:
    """Call ``append(batch, batch_id)`` for each batch of ``stream``; progress is saved in ``folder``.

    With ``interval`` the query keeps running and looks for new files that
    often. Without it, the call returns once all files now there are applied.
    """
    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{folder}/checkpoint")
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before the first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
