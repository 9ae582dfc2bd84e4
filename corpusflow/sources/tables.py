"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corpusflow.session import new_dir, table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it as read back.

    Later steps then start from files that outlive any executor instead of
    repeating the work, and see the exact sizes of what they join.
    """
    path = new_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to as many tasks as a shuffle has, however small the rows are.

    For texts whose terms are looked at next: these are many times larger.
    """
    spark = df.sparkSession
    target = max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(target, *keys)


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Give a scan at least as many partitions as the session has cores.

    A Parquet file is split only at row-group boundaries, so a table written
    as one large row group is read by one task. When the scan already has
    enough partitions (the normal case for large inputs) it is returned
    unchanged and costs no shuffle. Otherwise it is hash-partitioned on
    ``keys`` (or round-robin), which later per-record aggregations reuse.
    """
    return df if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism else dealt(df, *keys)


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None,
               spread_by: Sequence[str] | None = None) -> DataFrame:
    """Read ``base_dir/name.parquet``, optionally pruned and spread."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    if spread_by is not None:
        df = spread(df, spread_by)
    return df


def articles(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None,
             spread_rows: bool = True) -> DataFrame:
    """The article export, spread by ``row_id`` when the scan is narrow."""
    return read_table(spark, base_dir, "articles", columns,
                      ("row_id",) if spread_rows else None)
