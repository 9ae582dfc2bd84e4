"""Streaming jobs over the change feed, the page-fetch log and text lines.

Each job has a ``run_*`` function that processes what is available and a
``*_result`` function that reads the current result from its output table;
the plan-style function ``(spark, base_dir)`` does both with fresh folders.
Restarting ``run_*`` with the same ``checkpoint_dir`` and ``out_dir``
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions.text import REFERENCE_CORPUS_SIZE
from corpusflow.operators import feed, tfidf
from corpusflow.operators.counts import count_words
from corpusflow.plans import views as view_jobs
from corpusflow.plans.articles import SQL_TERMS, utc_day
from corpusflow.session import new_dir
from corpusflow.sources import views
from corpusflow.sources.tables import dealt, read_table, stored
from corpusflow.streaming.common import batch_writer, read_batches, run_available, table_stream


def _hour_start(ts: F.Column) -> F.Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


# --- hourly change counts -------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("_id", T.StringType()),
    T.StructField("changes", T.LongType()), T.StructField("deletions", T.LongType())])


def run_hourly_change_counts(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Count changes per event-time hour and document, each seq once."""
    once = feed_stream.select("seq", "_id", "deleted", "changed_at").dropDuplicates(["seq"])

    def per_batch(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(_hour_start(F.col("changed_at")).alias("window_start"), "_id")
                .agg(F.count(F.lit(1)).alias("changes"), F.count_if("deleted").alias("deletions")))
    run_available(once, batch_writer(out_dir, per_batch), checkpoint_dir)


def hourly_change_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    per_doc = (read_batches(spark, out_dir, HOURLY_SCHEMA)
               .groupBy("window_start", "_id")
               .agg(F.sum("changes").alias("changes"), F.sum("deletions").alias("deletions")))
    return (per_doc.groupBy("window_start")
            .agg(F.sum("changes").cast("long").alias("changes"),
                 F.sum("deletions").cast("long").alias("deletions"),
                 F.count(F.lit(1)).alias("documents")))


def hourly_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly change, deletion and document counts of the feed read as a stream."""
    out = new_dir(spark, "hourly-change-counts")
    run_hourly_change_counts(table_stream(spark, base_dir, "article_changes"), out, out + "-checkpoint")
    return hourly_change_counts_result(spark, out)


# --- daily term counts -------------------------------------------------------------

DAILY_TERMS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("term", T.StringType()),
    T.StructField("occurrences", T.LongType()), T.StructField("changes", T.LongType())])


def run_daily_terms(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Term occurrences written per event day, each seq once, late ones too."""
    once = feed_stream.select("seq", "text", "changed_at").dropDuplicates(["seq"])

    def per_batch(batch: DataFrame) -> DataFrame:
        bags = tfidf.term_bags(batch.withColumn("day", utc_day(F.col("changed_at"))), ["seq", "day"])
        return (bags.groupBy("day", "term")
                .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("changes")))
    run_available(once, batch_writer(out_dir, per_batch), checkpoint_dir)


def daily_terms_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_batches(spark, out_dir, DAILY_TERMS_SCHEMA)
            .groupBy("day", "term")
            .agg(F.sum("occurrences").cast("long").alias("occurrences"),
                 F.sum("changes").cast("long").alias("changes")))


def changes_daily_terms_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily term occurrences of the feed read as a stream."""
    out = new_dir(spark, "daily-terms")
    run_daily_terms(table_stream(spark, base_dir, "article_changes"), out, out + "-checkpoint")
    return daily_terms_result(spark, out)


# --- running word count ----------------------------------------------------------

WORD_UPDATES_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def run_word_count(lines_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Running word counts; each batch writes the words whose count changed.

    The counts live in the stream's aggregation state (update mode), so each
    batch emits the new running total of every word it touched.
    """
    counts = count_words(lines_stream, "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))
    query = (counts.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def word_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_batches(spark, out_dir, WORD_UPDATES_SCHEMA)
    latest = updates.groupBy("word").agg(F.max_by("frequency", "batch_id").alias("frequency"))
    return latest.select("word", F.col("frequency").cast("long").alias("frequency"))


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word count over text lines arriving as a stream of files."""
    out = new_dir(spark, "word-count-stream")
    run_word_count(table_stream(spark, base_dir, "text_lines"), out, out + "-checkpoint")
    return word_count_result(spark, out)


# --- page-fetch log ----------------------------------------------------------------

PAGE_CANDIDATE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("db_name", T.StringType()),
    T.StructField("page_offset", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType())])

PAGE_REJECT_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("db_name", T.StringType()),
    T.StructField("page_offset", T.LongType()), T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType())])


def run_view_pages(log_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Decode fetches as they arrive: good pages to ``pages``, bad ones to ``rejects``.

    A fetch delivered again is written again; the results count it once, so the
    stream keeps no state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = views.decode(batch, "body").withColumn(
            "good", (F.col("status") == 200) & F.col("usable"))
        (decoded.where("good").select(*PAGE_CANDIDATE_SCHEMA.names)
         .write.mode("overwrite").parquet(f"{out_dir}/pages/batch={batch_id}"))
        (view_jobs.rejects(decoded).write.mode("overwrite")
         .parquet(f"{out_dir}/rejects/batch={batch_id}"))
    query = (log_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def view_pages_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the latest good fetch of every page seen so far."""
    pages = read_batches(spark, f"{out_dir}/pages", PAGE_CANDIDATE_SCHEMA).select(
        *PAGE_CANDIDATE_SCHEMA.names).dropDuplicates(["fetch_id"])
    decoded = views.decode(pages, "body").withColumn("good", F.lit(True))
    rows = view_jobs.page_rows(decoded, extra_fields=False)
    return rows


def view_pages_rejects_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", PAGE_REJECT_SCHEMA).select(
        *PAGE_REJECT_SCHEMA.names).dropDuplicates(["fetch_id"])


def view_pages_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """View rows decoded from the page-fetch log read as a stream."""
    out = new_dir(spark, "view-pages-stream")
    run_view_pages(table_stream(spark, base_dir, "view_pages"), out, out + "-checkpoint")
    return view_pages_result(spark, out)


# --- incremental TF-IDF -------------------------------------------------------------

MERGED_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("_rev", T.StringType()),
    T.StructField("generation", T.LongType()), T.StructField("docName", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("deleted", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("from_feed", T.BooleanType()),
    T.StructField("seq", T.LongType()), T.StructField("row_id", T.LongType()),
    T.StructField("deleted_before", T.BooleanType())])


def run_feed_merge(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Write each batch's winning revision per document.

    Winners combine by the revision order, so the current state is the
    winner over the export and all written batches, whatever the batch
    boundaries or how often a batch or a change was delivered. The stream
    therefore keeps no state.
    """

    def per_batch(batch: DataFrame) -> DataFrame:
        empty_export = batch.sparkSession.createDataFrame(
            [], "row_id BIGINT, _id STRING, _rev STRING, docName STRING, text STRING, stored_at TIMESTAMP")
        return feed.merge_revisions(feed.candidates(empty_export, batch)).select(*MERGED_SCHEMA.names)
    run_available(feed_stream.select(*feed.FEED_COLUMNS), batch_writer(out_dir, per_batch), checkpoint_dir)


def live_articles(spark: SparkSession, export: DataFrame, out_dir: str) -> DataFrame:
    """Live documents: winners over the export and every merged batch."""
    batches = read_batches(spark, out_dir, MERGED_SCHEMA).select(*MERGED_SCHEMA.names)
    exported = feed.merge_revisions(feed.candidates(export, export.sparkSession.createDataFrame(
        [], "seq BIGINT, _id STRING, _rev STRING, docName STRING, text STRING, deleted BOOLEAN, "
            "changed_at TIMESTAMP"))).select(*MERGED_SCHEMA.names)
    both = exported.unionByName(batches)
    payload = F.struct("_rev", "generation", "docName", "text", "deleted", "updated_at",
                       "from_feed", "seq", "row_id")
    merged = both.groupBy("_id").agg(F.max_by(payload, feed.revision_order()).alias("w"),
                                     F.bool_or("deleted_before").alias("deleted_before"))
    return feed.live(merged.select("_id", "w.*", "deleted_before"))


def live_vectors(live_docs: DataFrame, corpus_size: int = REFERENCE_CORPUS_SIZE) -> DataFrame:
    """One vector per live document; df over the live documents.

    Documents are merged once, and their texts are dealt out by id, so that a vector
    is built where its text lies.
    """
    live_docs = stored(live_docs.select("_id", "docName", "text"), "live-documents")
    bags = tfidf.term_bags(dealt(live_docs, "_id"), ["_id", "docName"])
    frequency = stored(tfidf.doc_frequency(tfidf.term_bags(live_docs, ["_id"])), "term-frequency")
    return tfidf.vectors(tfidf.scored_postings(bags, corpus_size, frequency), ["_id", "docName"])


def incremental_tfidf_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF vectors of the live articles after streaming the whole feed."""
    out = new_dir(spark, "feed-merge")
    run_feed_merge(table_stream(spark, base_dir, "article_changes"), out, out + "-checkpoint")
    export = read_table(spark, base_dir, "articles",
                        ["row_id", "_id", "_rev", "docName", "text", "stored_at"])
    return live_vectors(live_articles(spark, export, out))


# --- reference SQL (DuckDB) ------------------------------------------------------
# Batch formulations of the streams' final results, used by the tests.

HOURLY_CHANGE_COUNTS_SQL = """
WITH once AS (SELECT DISTINCT ON (seq) seq, _id, deleted, changed_at FROM article_changes)
SELECT date_trunc('hour', changed_at) AS window_start, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE deleted)::BIGINT AS deletions, count(DISTINCT _id)::BIGINT AS documents
FROM once GROUP BY 1
"""

DAILY_TERMS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (seq) seq, text, changed_at FROM article_changes),
tok AS (SELECT seq, (changed_at AT TIME ZONE 'UTC')::DATE AS day, unnest({SQL_TERMS}) AS term FROM once),
bags AS (SELECT seq, day, term, count(*) AS n FROM tok GROUP BY ALL)
SELECT day, term, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS changes FROM bags GROUP BY day, term
"""


__all__ = [
    "hourly_change_counts", "changes_daily_terms_stream", "word_count_stream",
    "view_pages_stream", "incremental_tfidf_stream",
]
