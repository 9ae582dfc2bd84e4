"""Change-feed operators: de-duplication, revision order, merging, lateness.

Revision order follows the store: the higher generation (integer before
``-`` in ``_rev``) wins, and among equal generations the larger ``_rev``
string wins. Picking a winner is a maximum over that order, so merging is
associative, commutative and idempotent: applying a feed twice, in pieces or
out of order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import generation

FEED_COLUMNS = ["seq", "_id", "_rev", "docName", "text", "deleted", "changed_at"]

# Width, in order-column units, of the blocks a running maximum is cut into.
PREFIX_BLOCK = 1 << 16


def feed_once(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` with its columns and ``deliveries``.

    Redelivered rows are identical copies, so any copy's values stand for
    the change; the aggregation is partial on the map side.
    """
    others = [c for c in FEED_COLUMNS if c != "seq"]
    return (changes.groupBy("seq")
            .agg(*[F.any_value(c).alias(c) for c in others],
                 F.count(F.lit(1)).alias("deliveries"))
            .select(*FEED_COLUMNS, "deliveries"))


def prefix_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
               partition_cols: Sequence[str] = (), block: int = PREFIX_BLOCK) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    Computed in blocks of ``block`` order values so that no window holds a
    whole partition: block maxima are aggregated map-side, a running maximum
    over blocks gives each block's carry-in, and a window inside each block
    finishes the job. Rows must be unique in ``order_col`` per partition.
    """
    keyed = df.withColumn("_block", F.floor(F.col(order_col) / block))
    per_block = keyed.groupBy(*partition_cols, "_block").agg(F.max(value_col).alias("_block_max"))
    carry = per_block.withColumn(
        "_carry", F.max("_block_max").over(
            Window.partitionBy(*partition_cols).orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1))).drop("_block_max")
    inside = keyed.withColumn(
        "_inside", F.max(value_col).over(
            Window.partitionBy(*partition_cols, "_block").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)))
    return (inside.join(carry, [*partition_cols, "_block"])
            .withColumn(out_col, F.greatest("_carry", "_inside"))
            .drop("_block", "_carry", "_inside"))


def late_changes(changes_once: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Changes whose event time is over ``tolerance`` before the latest seen."""
    seen = prefix_max(changes_once.select("seq", "_id", "changed_at"), "seq", "changed_at", "seen_max")
    late = seen.where(F.col("changed_at") <
                      F.col("seen_max") - F.make_dt_interval(secs=F.lit(tolerance_seconds)))
    lateness = F.floor((F.unix_micros("seen_max") - F.unix_micros("changed_at")) / 1_000_000)
    return late.select("seq", "_id", "changed_at", "seen_max", lateness.cast("long").alias("lateness_seconds"))


def candidates(export: DataFrame, changes_once: DataFrame) -> DataFrame:
    """Every known revision of every document, from the export and the feed.

    Columns: _id, _rev, generation, docName, text, deleted, updated_at,
    from_feed, seq (null for export rows), row_id (null for feed rows).
    """
    from_export = export.select(
        "_id", "_rev", "docName", "text", F.lit(False).alias("deleted"),
        F.col("stored_at").alias("updated_at"), F.lit(False).alias("from_feed"),
        F.lit(None).cast("long").alias("seq"), F.col("row_id"))
    from_feed = changes_once.select(
        "_id", "_rev", "docName", "text", "deleted",
        F.col("changed_at").alias("updated_at"), F.lit(True).alias("from_feed"),
        "seq", F.lit(None).cast("long").alias("row_id"))
    return from_export.unionByName(from_feed).withColumn("generation", generation("_rev"))


def revision_order() -> F.Column:
    """Sort key of candidates: generation, _rev, feed over export, later seq.

    Among export rows holding the same revision the smallest ``row_id``
    wins, so the choice never depends on row order.
    """
    return F.struct("generation", "_rev", "from_feed", F.coalesce("seq", F.lit(-1)).alias("seq"),
                    (-F.coalesce("row_id", F.lit(0))).alias("row_rank"))


def merge_revisions(cands: DataFrame) -> DataFrame:
    """Winning revision per ``_id``, tombstones kept.

    Columns: _id, _rev, generation, docName, text, deleted, updated_at,
    from_feed, seq, row_id, deleted_before. ``max_by`` is aggregated partially, so a
    document edited very often does not gather its history in one task.
    """
    payload = F.struct("_rev", "generation", "docName", "text", "deleted",
                       "updated_at", "from_feed", "seq", "row_id")
    merged = cands.groupBy("_id").agg(
        F.max_by(payload, revision_order()).alias("w"),
        F.bool_or("deleted").alias("deleted_before"))
    return merged.select("_id", "w.*", "deleted_before")


def upsert(current: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge the ``candidates`` of newer changes into documents merged before; same columns as ``current``."""
    known = current.unionByName(newer.withColumn("deleted_before", F.col("deleted")))
    merged = merge_revisions(known.drop("deleted_before"))
    before = known.groupBy("_id").agg(F.bool_or("deleted_before").alias("deleted_before"))
    return merged.drop("deleted_before").join(before, "_id").select(current.columns)


def revision_spans(written: DataFrame) -> DataFrame:
    """``_id, _rev, valid_from, valid_to`` of the revisions that were ever current.

    ``written`` has ``_id, _rev, written_at`` once per revision. At any moment the
    highest revision written by then is current. Times are compared in blocks of a
    week, so a document that is edited all the time needs no task of its own.
    """
    rank = F.struct(generation("_rev").alias("generation"), F.col("_rev"))
    week = 7 * 86400 * 1_000_000
    at_once = written.groupBy("_id", F.unix_micros("written_at").alias("at")).agg(F.max(rank).alias("rank"))
    seen = prefix_max(at_once, "at", "rank", "seen", ["_id"], week)
    current = seen.where("seen is null or rank > seen").select(
        "_id", F.col("rank._rev").alias("_rev"), (-F.col("at")).alias("back"))
    # Backwards in time, the latest moment before a row is the start of the next revision.
    spans = prefix_max(current.withColumn("start", F.col("back")), "back", "start", "next", ["_id"], week)
    return spans.select("_id", "_rev", F.timestamp_micros(-F.col("back")).alias("valid_from"),
                        F.timestamp_micros(-F.col("next")).alias("valid_to"))


def live(merged: DataFrame) -> DataFrame:
    """Documents whose winning revision is not a deletion."""
    return merged.where(~F.col("deleted"))
