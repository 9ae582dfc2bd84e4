"""Taking exported articles apart into mail headers, body and signature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import ascii_lower
from corpusflow.session import new_dir
from corpusflow.sources.tables import articles

WHITE = " \t\r\n"


def trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE))


def split_posts(rows: DataFrame) -> DataFrame:
    """Add ``fields, below, reason`` to rows with ``text``.

    ``fields`` are the header's fields, each with its continuation lines; ``below`` is
    what follows the first empty line. ``reason`` tells why a text has no header.
    """
    lines = F.regexp_replace(F.ltrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), r"\r(?=\n|\z)", "")
    parted = rows.withColumn("_lines", lines).withColumn(
        "_end", F.length(F.regexp_extract("_lines", r"(?s)^(.*?)\n(?:\n|\z)", 1)))
    header = F.substring("_lines", F.lit(1), F.col("_end"))
    fields = F.split(header, r"\n(?![ \t\r])", -1)
    proper = F.forall(fields, lambda f: F.regexp_like(f, F.lit(r"^[A-Za-z0-9-]+:")))
    reason = (F.when(F.col("_lines") == "", "empty").when(F.col("_end") == 0, "no_empty_line")
              .when(~proper, "not_a_field"))
    return parted.select(*rows.columns, fields.alias("fields"), F.expr("substring(_lines, _end + 3)").alias("below"),
                         reason.alias("reason"))


def field_value(name: str) -> Column:
    """Value of the first field of a name, its lines joined by a space; null without one."""
    found = F.get(F.filter("fields", lambda f: ascii_lower(F.substring_index(f, ":", 1)) == name), F.lit(0))
    return F.array_join(F.transform(F.split(F.substring(found, F.lit(len(name) + 2), F.length(found)), "\n", -1), trimmed), " ")


def parse_posts(rows: DataFrame) -> DataFrame:
    """``row_id, sender, newsgroups, subject, is_reply, body, signature`` of the split posts with a header."""
    groups = F.filter(F.transform(F.split(field_value("newsgroups"), ",", -1), trimmed), lambda g: g != "")
    # A line feed before and after lets the first and the last line match, too.
    whole = F.concat(F.lit("\n"), "below", F.lit("\n"))
    before = F.regexp_extract(whole, r"(?s)^(.*\n)-- \n", 1)
    signed = before != ""
    after = F.substring(whole, F.length(before) + 5, F.length(whole) - F.length(before) - 5)
    body = F.when(signed, F.substring(before, F.lit(2), F.length(before) - 2)).otherwise(F.col("below"))
    return rows.where("reason is null").select(
        "row_id", field_value("from").alias("sender"), groups.alias("newsgroups"), field_value("subject").alias("subject"),
        "below", body.alias("body"), F.when(signed, after).alias("signature")).select(
        "row_id", "sender", "newsgroups", "subject",
        F.coalesce(ascii_lower("subject").startswith("re:"), F.lit(False)).alias("is_reply"), "body", "signature")


def parsed_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a table of all articles with a mail header, taken apart, and return it.

    Rows without a header go to ``<out_dir>-rejects`` with the reason.
    """
    out_dir = out_dir or new_dir(spark, "posts")
    rows = split_posts(articles(spark, base_dir, ["row_id", "text"]))
    rows.where("reason is not null").select("row_id", "reason").write.mode("errorifexists").json(f"{out_dir}-rejects")
    posts = parse_posts(rows)
    posts.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(posts.schema).parquet(out_dir)
