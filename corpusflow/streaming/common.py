"""Stream sources, per-batch sinks and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corpusflow.session import table_path

BatchFn = Callable[[DataFrame, int], None]

#: Files read per micro-batch. A batch is planned, run and committed once, however many files it holds.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the files of table ``name`` with the table's declared schema.

    A table stored as a folder streams its files; a table stored as one file
    streams that file from its parent folder through a file-name filter.
    """
    path = table_path(base_dir, name)
    batch = spark.read.parquet(path)
    reader = (spark.readStream.schema(batch.schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def batch_writer(out_dir: str, build: Callable[[DataFrame], DataFrame]) -> BatchFn:
    """A foreachBatch function writing ``build(batch)`` to ``out_dir/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def start(stream: DataFrame, on_batch: BatchFn, checkpoint_dir: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query with its checkpoint."""
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(stream: DataFrame, on_batch: BatchFn, checkpoint_dir: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = start(stream, on_batch, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All batch folders written so far (empty when none)."""
    return spark.read.schema(schema).option("basePath", out_dir).parquet(f"{out_dir}/batch=*") \
        if _has_batches(spark, out_dir) else spark.createDataFrame([], schema)


def _has_batches(spark: SparkSession, out_dir: str) -> bool:
    try:
        spark.read.option("basePath", out_dir).parquet(f"{out_dir}/batch=*").inputFiles()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
