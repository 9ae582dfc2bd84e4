"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring. A document goes to the first point
clockwise of its own hash; if that shard is full, it continues clockwise. The
shards' capacities add up to the number of documents, so their row counts
differ by one at most, and a changed number of shards moves few documents.

The ring has a fixed number of cells. Only the cells' row counts reach Spark's
driver, which settles how many rows of each cell go to which shard; the rows
themselves are ranked within their cell and never gathered.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.session import table_path

CELL_BITS = 16


def ring_points(n_shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise."""
    points = []
    for shard in range(n_shards):
        for i in range(points_per_shard):
            digest = hashlib.blake2b(f"{shard}/{i}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big") >> (64 - CELL_BITS), shard))
    return sorted(points)


def place_cells(counts: np.ndarray, n_shards: int, points_per_shard: int) -> pa.Table:
    """Split every cell's rows among shards with equal capacities.

    ``counts`` holds the rows of each cell. Returns ``cell, from_rank, to_rank,
    shard, slot_shift``; a row of that cell and rank has slot rank + slot_shift.
    """
    points = ring_points(n_shards, points_per_shard)
    size, rest = divmod(int(counts.sum()), n_shards)
    free = [size + (shard < rest) for shard in range(n_shards)]
    after = np.searchsorted([cell for cell, _ in points], np.arange(len(counts)))
    waiting = [(int(c), 0, int(counts[c]), int(after[c])) for c in np.flatnonzero(counts)]
    placed = []
    while waiting:
        moved_on = []
        for cell, start, n, point in waiting:
            shard = points[point % len(points)][1]
            taken = min(n, free[shard])
            free[shard] -= taken
            if taken:
                placed.append((cell, start, start + taken, shard))
            if n > taken:
                moved_on.append((cell, start + taken, n - taken, point + 1))
        waiting = moved_on
    placed.sort()
    used = [0] * n_shards
    shifts = []
    for _, start, end, shard in placed:
        shifts.append(used[shard] - start)
        used[shard] += end - start
    columns = list(zip(*placed)) if placed else [(), (), (), ()]
    return pa.table({
        "_cell": pa.array(columns[0], pa.int32()), "_from": pa.array(columns[1], pa.int64()),
        "_to": pa.array(columns[2], pa.int64()), "shard": pa.array(columns[3], pa.int32()),
        "_shift": pa.array(shifts, pa.int64())})


def assign_shards(rows: DataFrame, key: Column, n_shards: int = 16, points_per_shard: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Rows that share a key, a null key included, are told apart by their whole
    content; rows equal in everything are interchangeable. Columns of ``rows``
    named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    content = [c for c in rows.columns if c not in ("shard", "slot")]
    ringed = rows.select(F.struct(*content).alias("_row"), F.xxhash64(key).alias("_at"))
    ringed = ringed.withColumn("_cell", F.shiftrightunsigned("_at", 64 - CELL_BITS).cast("int"))
    counts = np.zeros(1 << CELL_BITS, np.int64)
    found = ringed.groupBy("_cell").count().toArrow()
    counts[found["_cell"].to_numpy()] = found["count"].to_numpy()
    pieces = rows.sparkSession.createDataFrame(place_cells(counts, n_shards, points_per_shard))
    ranked = ringed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_at", F.xxhash64("_row"))) - 1)
    # One row per cell and shard border: bounded by the ring, whatever the input.
    return ranked.join(F.broadcast(pieces), "_cell").where(
        (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))).select(
        "_row.*", "shard", (F.col("_rank") + F.col("_shift")).alias("slot"))


def shard_documents(spark: SparkSession, base_dir: str, n_shards: int = 16) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    The row counts of the shards are at most one apart (``law`` is ``rows``), so
    no shard is set aside for growth and ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(table_path(base_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    placed = assign_shards(rows, F.col("doc_id"), n_shards)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))
