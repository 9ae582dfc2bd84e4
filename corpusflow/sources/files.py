"""Folders of files: line scans, whole-file scans and text output."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path, value``: one row per line of every file matching ``folder/*``."""
    return spark.read.text(f"{folder.rstrip('/')}/*").select(
        F.col("_metadata.file_path").alias("path"), "value")


def scan_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content``: one row per file, its whole content as UTF-8.

    Spark's scans pass over empty files, so these come from the file listing.
    """
    files = spark.read.format("binaryFile").load(folder)
    full = files.select(F.col("_metadata.file_path").alias("path"), F.col("content").cast("string"))
    # The listing writes local files as file:///, the scan as file:/.
    names = [(re.sub("^file:/+", "file:/", path),) for path in files.inputFiles()]
    listed = spark.createDataFrame(names, "path string")
    return full.unionByName(listed.join(full.select("path"), "path", "left_anti").withColumn("content", F.lit("")))


def write_lines(df: DataFrame, column: str, out_dir: str) -> None:
    """Write one text line per row into a new folder; fail if it exists."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(out_dir)
