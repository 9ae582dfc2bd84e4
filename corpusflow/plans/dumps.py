"""Jobs over saved view dumps (``view_dumps``: one row per file, whole content).

A file is usable when its whole content, compact or spread over lines, is
one JSON object holding a ``rows`` array. Each file is decoded whole; copies
of a dump under other paths give their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import REFERENCE_CORPUS_SIZE, is_blank
from corpusflow.operators import tfidf
from corpusflow.plans.articles import render_text_lines
from corpusflow.session import new_dir
from corpusflow.sources import views
from corpusflow.sources.files import write_lines
from corpusflow.sources.tables import read_table


def dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """``path, content`` of every dump file, spread over the cores."""
    return read_table(spark, base_dir, "view_dumps", ["path", "content"], spread_by=["path"])


def decode_dumps(files: DataFrame) -> DataFrame:
    """Decoded dump files with ``usable`` and a ``reason`` when unusable."""
    decoded = views.decode(files, "content")
    reason = (F.when(F.col("usable"), F.lit(None).cast("string"))
              .when(is_blank("content"), "empty")
              .when(~F.col("complete"), "invalid_json")
              .otherwise("no_rows"))
    return decoded.withColumn("reason", reason)


def dump_rows(decoded: DataFrame) -> DataFrame:
    """One article row per element of rows of every usable file."""
    rows = views.unnest_rows(decoded, ["path", "total_rows"])
    return rows.select("path", "position", "row_key", "key_type", *views.ARTICLE_FIELDS, "total_rows")


def view_dump_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unnested article rows of all usable dump files."""
    return dump_rows(decode_dumps(dump_files(spark, base_dir)))


def dump_rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("usable")).select("path", "reason", "error")


def view_dump_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump files that are not usable view responses, with the reason."""
    return dump_rejects(decode_dumps(dump_files(spark, base_dir)))


def dump_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stated ``total_rows`` against the rows each usable file holds."""
    decoded = decode_dumps(dump_files(spark, base_dir)).where("usable")
    with_value = F.size(F.filter("rows", lambda r: views.value_is_object(r["value"])))
    return decoded.select("path", "total_rows", "offset",
                          F.size("rows").cast("long").alias("rows_held"),
                          with_value.cast("long").alias("rows_with_value"))


def duplicate_dumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump files whose content is identical to another file's."""
    files = read_table(spark, base_dir, "view_dumps", ["path", "content"]).select(
        "path", F.sha2("content", 256).alias("digest"))
    groups = (files.groupBy("digest")
              .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return files.join(groups, "digest").select("path", "first_path", "copies")


def dump_scores(rows: DataFrame, corpus_size: int = REFERENCE_CORPUS_SIZE) -> DataFrame:
    """Scored postings of dump records (path, position)."""
    bags = tfidf.term_bags(rows, ["path", "position", "docName"])
    return tfidf.scored_postings(bags, corpus_size)


def tfidf_dumps_to_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one text line ``(name,[(term,score),...])`` per article name of the dumps to a new folder.

    Unusable files go to ``<out_dir>-rejects`` with path and reason. Returns
    ``docName, line``, kept in a table so that scores are computed once: the
    text lines do not give the names back.
    """
    target, table = out_dir or new_dir(spark, "dump-vectors"), new_dir(spark, "dump-vectors-table")
    decoded = decode_dumps(dump_files(spark, base_dir))
    dump_rejects(decoded).write.mode("errorifexists").json(f"{target}-rejects")
    scored = render_text_lines(dump_scores(dump_rows(decoded)))
    scored.write.parquet(table)
    lines = spark.read.schema(scored.schema).parquet(table)
    write_lines(lines, "line", target)
    return lines
