"""Jobs over the store's change feed (``article_changes``), delivered at least
once, and over the feed merged into the export (``articles``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import generation, words
from corpusflow.operators import feed
from corpusflow.session import new_dir
from corpusflow.sources.tables import read_table
from corpusflow.sources.versioned import latest_commit, read_latest, write_version


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "article_changes", feed.FEED_COLUMNS)


def export(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "articles",
                      ["row_id", "_id", "_rev", "docName", "text", "stored_at"])


def change_feed_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change once, with the number of times it was delivered."""
    return feed.feed_once(changes(spark, base_dir))


def document_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: changes, deletions, revisions and redeliveries."""
    once = feed.feed_once(changes(spark, base_dir))
    return (once.groupBy("_id")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if("deleted").alias("deletions"),
                 F.count_distinct("_rev").alias("revisions"),
                 F.max(generation("_rev")).alias("max_generation"),
                 F.min("changed_at").alias("first_change"),
                 F.max("changed_at").alias("last_change"),
                 (F.sum("deliveries") - F.count(F.lit(1))).alias("redeliveries")))


def late_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes over an hour older than the latest event time seen before them."""
    return feed.late_changes(feed.feed_once(changes(spark, base_dir)))


def merged_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winning revision per document over export and feed, tombstones kept."""
    cands = feed.candidates(export(spark, base_dir), feed.feed_once(changes(spark, base_dir)))
    return feed.merge_revisions(cands)


def update_current(spark: SparkSession, table_dir: str, rows: DataFrame, feed_rows: DataFrame) -> None:
    """Bring the table of current revisions up to date with the feed.

    The first run starts from the exported ``rows``. Later ones read only changes
    after the last ``seq`` that the table has seen; without any, nothing is written.
    An interrupted run leaves the table as it was.
    """
    commit = latest_commit(spark, table_dir)
    if commit is None:
        once = feed.feed_once(feed_rows)
        merged = feed.merge_revisions(feed.candidates(rows, once))
    else:
        feed_rows = feed_rows.where(F.col("seq") > commit.applied)
        merged = feed.upsert(read_latest(spark, table_dir), feed.candidates(rows.limit(0), feed.feed_once(feed_rows)))
    last = feed_rows.agg(F.max("seq")).first()[0]
    if commit is None or last is not None:
        write_version(merged, table_dir, applied=-1 if last is None else last)


def current_articles(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The export with the feed applied: live winner per ``_id``, from the updated table in ``table_dir``."""
    table_dir = table_dir or new_dir(spark, "current-articles")
    update_current(spark, table_dir, export(spark, base_dir), changes(spark, base_dir))
    return (feed.live(read_latest(spark, table_dir))
            .select("_id", "_rev", "docName", "text", "deleted_before", "updated_at"))


def article_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every revision that was ever current, with the time span in which it was.

    The spans are worked out from all that is known, so late changes correct
    earlier ones; the table in ``table_dir`` is replaced when the run succeeds.
    """
    table_dir = table_dir or new_dir(spark, "article-history")
    known = feed.candidates(export(spark, base_dir), feed.feed_once(changes(spark, base_dir)))
    revisions = known.groupBy("_id", "_rev").agg(
        F.min("updated_at").alias("written_at"),
        F.max_by(F.struct("deleted", "docName", "text"), feed.revision_order()).alias("r"))
    spans = feed.revision_spans(known.groupBy("_id", "_rev").agg(F.min("updated_at").alias("written_at")))
    write_version(spans.join(revisions, ["_id", "_rev"]).select("_id", "_rev", "valid_from", "valid_to", "r.*"), table_dir)
    return read_latest(spark, table_dir)


def word_count_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words whose frequency over all documents changes when the feed is applied to the export.

    Only documents with a new current revision are counted again; their
    differences are added to the counts of the export.
    """
    rows, once = export(spark, base_dir), feed.feed_once(changes(spark, base_dir))
    before = feed.merge_revisions(feed.candidates(rows, once.limit(0)))
    after = feed.merge_revisions(feed.candidates(rows, once))
    # A change can bring the very revision that was exported, with another text.
    same = F.col("n.from_feed") | ~F.col("n.row_id").eqNullSafe(F.col("o.row_id"))
    changed = after.alias("n").join(before.alias("o"), "_id", "left").where(same).select(
        F.when(~F.col("n.deleted"), F.col("n.text")).alias("new"), F.col("o.text").alias("old"))
    moved = changed.select(F.explode(words("new")).alias("word"), F.lit(1).alias("n")).union(
        changed.select(F.explode(words("old")), F.lit(-1)))
    difference = moved.groupBy("word").agg(F.sum("n").alias("more")).where("more <> 0")
    old = before.select(F.explode(words("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("old_frequency"))
    new_frequency = F.col("old_frequency") + F.col("more")
    action = F.when(F.col("old_frequency") == 0, "insert").when(new_frequency == 0, "delete").otherwise("update")
    return difference.join(old, "word", "left").fillna(0, ["old_frequency"]).select(
        "word", "old_frequency", new_frequency.alias("new_frequency"), action.alias("action"))


def deleted_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows whose document's winning revision is a feed deletion."""
    rows = export(spark, base_dir)
    once = feed.feed_once(changes(spark, base_dir))
    revs = (rows.select("_id", "_rev").unionByName(once.select("_id", "_rev"))
            .withColumn("generation", generation("_rev")))
    winners = revs.groupBy("_id").agg(
        F.max(F.struct("generation", "_rev")).getField("_rev").alias("_rev"))
    deletions = (once.where(F.col("deleted")).join(winners, ["_id", "_rev"])
                 .groupBy("_id")
                 .agg(F.min_by(F.struct("seq", "changed_at"), "seq").alias("d")))
    return (rows.join(deletions, "_id")
            .select("row_id", "_id", "docName",
                    F.col("d.seq").alias("deleted_seq"), F.col("d.changed_at").alias("deleted_at")))


def revision_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with two or more revisions at their highest generation."""
    rows = export(spark, base_dir).select("_id", "_rev", F.lit(False).alias("deleted"))
    once = feed.feed_once(changes(spark, base_dir)).select("_id", "_rev", "deleted")
    revs = (rows.unionByName(once).groupBy("_id", "_rev")
            .agg(F.bool_or("deleted").alias("deleted"))
            .withColumn("generation", generation("_rev")))
    top = revs.groupBy("_id").agg(F.max("generation").alias("top"))
    at_top = revs.join(top, "_id").where(F.col("generation") == F.col("top"))
    return (at_top.groupBy("_id")
            .agg(F.max("generation").alias("generation"),
                 F.count(F.lit(1)).alias("revisions"),
                 F.max("_rev").alias("winner"),
                 F.bool_or("deleted").alias("any_deleted"))
            .where(F.col("revisions") >= 2))


def stale_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes older than a revision already known for their document."""
    once = (feed.feed_once(changes(spark, base_dir))
            .select("seq", "_id", "_rev", generation("_rev").alias("generation")))
    exported = (export(spark, base_dir).groupBy("_id")
                .agg(F.max(generation("_rev")).alias("_export_gen")))
    seen = feed.prefix_max(once, "seq", "generation", "_feed_gen", partition_cols=["_id"])
    known = (seen.join(exported, "_id", "left")
             .withColumn("known_generation", F.greatest("_export_gen", "_feed_gen")))
    return (known.where(F.col("generation") < F.col("known_generation"))
            .select("seq", "_id", "_rev", "generation", "known_generation"))


# --- reference SQL (DuckDB) ------------------------------------------------------

SQL_FEED_ONCE = """
WITH once AS (SELECT seq, any_value(_id) AS _id, any_value(_rev) AS _rev, any_value(docName) AS docName,
                     any_value(text) AS text, any_value(deleted) AS deleted,
                     any_value(changed_at) AS changed_at, count(*) AS deliveries
              FROM article_changes GROUP BY seq)
"""

SQL_GEN = "TRY_CAST(regexp_extract(_rev, '^([0-9]+)-', 1) AS BIGINT)"

CHANGE_FEED_ONCE_SQL = SQL_FEED_ONCE + "SELECT * FROM once"

DOCUMENT_ACTIVITY_SQL = SQL_FEED_ONCE + f"""
SELECT _id, count(*) AS changes, count(*) FILTER (WHERE deleted) AS deletions,
       count(DISTINCT _rev) AS revisions, max({SQL_GEN}) AS max_generation,
       min(changed_at) AS first_change, max(changed_at) AS last_change,
       (sum(deliveries) - count(*))::BIGINT AS redeliveries
FROM once GROUP BY _id
"""

LATE_CHANGES_SQL = SQL_FEED_ONCE + """,
s AS (SELECT seq, _id, changed_at,
             max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
      FROM once)
SELECT seq, _id, changed_at, seen_max,
       floor((epoch_us(seen_max) - epoch_us(changed_at)) / 1000000)::BIGINT AS lateness_seconds
FROM s WHERE changed_at < seen_max - INTERVAL 1 HOUR
"""

SQL_CANDIDATES = SQL_FEED_ONCE + f""",
cand AS (
  SELECT _id, _rev, docName, text, false AS deleted, stored_at AS updated_at, false AS from_feed,
         -1::BIGINT AS seq, row_id FROM articles
  UNION ALL
  SELECT _id, _rev, docName, text, deleted, changed_at, true, seq, NULL FROM once),
ranked AS (SELECT *, {SQL_GEN} AS generation,
                  bool_or(deleted) OVER (PARTITION BY _id) AS deleted_before,
                  row_number() OVER (PARTITION BY _id ORDER BY {SQL_GEN} DESC NULLS LAST, _rev DESC,
                                     from_feed DESC, seq DESC, row_id ASC) AS rn
           FROM cand)
"""

CURRENT_ARTICLES_SQL = SQL_CANDIDATES + """
SELECT _id, _rev, docName, text, deleted_before, updated_at FROM ranked WHERE rn = 1 AND NOT deleted
"""

DELETED_ARTICLES_SQL = SQL_FEED_ONCE + f""",
revs AS (SELECT _id, _rev FROM articles UNION ALL SELECT _id, _rev FROM once),
win AS (SELECT _id, arg_max(_rev, ({SQL_GEN}, _rev)) AS _rev FROM revs GROUP BY _id),
del AS (SELECT o._id, arg_min(o.seq, o.seq) AS deleted_seq, arg_min(o.changed_at, o.seq) AS deleted_at
        FROM once o JOIN win w ON o._id = w._id AND o._rev = w._rev WHERE o.deleted GROUP BY o._id)
SELECT a.row_id, a._id, a.docName, d.deleted_seq, d.deleted_at FROM articles a JOIN del d USING (_id)
"""

REVISION_CONFLICTS_SQL = SQL_FEED_ONCE + f""",
revs AS (SELECT _id, _rev, bool_or(deleted) AS deleted FROM (
           SELECT _id, _rev, false AS deleted FROM articles UNION ALL SELECT _id, _rev, deleted FROM once)
         GROUP BY _id, _rev),
g AS (SELECT *, {SQL_GEN} AS generation FROM revs),
top AS (SELECT _id, max(generation) AS generation FROM g GROUP BY _id)
SELECT _id, generation, count(*) AS revisions, max(_rev) AS winner, bool_or(deleted) AS any_deleted
FROM g JOIN top USING (_id, generation) GROUP BY _id, generation HAVING count(*) >= 2
"""

STALE_CHANGES_SQL = SQL_FEED_ONCE + f""",
c AS (SELECT seq, _id, _rev, {SQL_GEN} AS generation FROM once),
k AS (SELECT *, max(generation) OVER (PARTITION BY _id ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS feed_gen FROM c),
e AS (SELECT _id, max({SQL_GEN}) AS export_gen FROM articles GROUP BY _id),
j AS (SELECT k.*, greatest(coalesce(feed_gen, export_gen), coalesce(export_gen, feed_gen)) AS known_generation
      FROM k LEFT JOIN e USING (_id))
SELECT seq, _id, _rev, generation, known_generation FROM j WHERE generation < known_generation
"""

ARTICLE_HISTORY_SQL = SQL_CANDIDATES + """,
revisions AS (SELECT _id, _rev, any_value(generation) AS generation, min(updated_at) AS written_at FROM ranked GROUP BY ALL),
latest AS (SELECT _id, _rev, deleted, docName, text FROM ranked
           QUALIFY row_number() OVER (PARTITION BY _id, _rev ORDER BY seq DESC, row_id) = 1),
current AS (SELECT a.* FROM revisions a WHERE NOT EXISTS (
              FROM revisions b WHERE b._id = a._id AND b.written_at <= a.written_at
              AND (b.generation, b._rev) > (a.generation, a._rev)))
SELECT _id, _rev, written_at AS valid_from, lead(written_at) OVER (PARTITION BY _id ORDER BY written_at) AS valid_to,
       deleted, docName, text
FROM current JOIN latest USING (_id, _rev)
"""

SQL_COUNTED = "regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9_]+')"

WORD_COUNT_UPDATES_SQL = SQL_CANDIDATES + f""",
exported AS (SELECT text FROM ranked WHERE NOT from_feed
             QUALIFY row_number() OVER (PARTITION BY _id ORDER BY generation DESC, _rev DESC, row_id) = 1),
old AS (SELECT word, count(*) AS n FROM (SELECT unnest({SQL_COUNTED}) AS word FROM exported) GROUP BY word),
new AS (SELECT word, count(*) AS n FROM (SELECT unnest({SQL_COUNTED}) AS word FROM ranked WHERE rn = 1 AND NOT deleted)
        GROUP BY word)
SELECT word, coalesce(old.n, 0) AS old_frequency, coalesce(new.n, 0) AS new_frequency,
       CASE WHEN old.n IS NULL THEN 'insert' WHEN new.n IS NULL THEN 'delete' ELSE 'update' END AS action
FROM old FULL JOIN new USING (word) WHERE old.n IS DISTINCT FROM new.n
"""
