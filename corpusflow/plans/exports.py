"""Jobs that hand the export on: id ranges to read by, groups to write, one archive of all saved articles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import REFERENCE_CORPUS_SIZE, generation, terms
from corpusflow.operators.documents import WRITE_BUCKETS
from corpusflow.operators.ranking import dense_index, ordered_index
from corpusflow.operators.tfidf import scored_postings, term_bags, vectors
from corpusflow.plans import dumps, views
from corpusflow.plans.articles import stored_frequency
from corpusflow.session import new_dir
from corpusflow.sources.tables import articles, dealt, stored
from corpusflow.sources.versioned import read_latest, write_version

PAGE_DOCUMENTS = 100
#: Entries of a vector document; longer vectors go on in further parts.
PART_ENTRIES = 100_000
#: A name's rows are numbered in so many pieces, so that a name with very many rows is shared by many tasks.
PIECES = 1024
#: Tasks that may write to one group.
SLOTS = 32


def key_range_pages(spark: SparkSession, base_dir: str, page_size: int = PAGE_DOCUMENTS) -> DataFrame:
    """Ranges of ``page_size`` document ids each, so that every range can be read without skipping the rows before it.

    A document that was exported twice lies in one range.
    """
    ids = articles(spark, base_dir, ["_id"], spread_rows=False).groupBy("_id").agg(F.count(F.lit(1)).alias("copies"))
    page = F.floor(F.col("index") / page_size).alias("page_index")
    return ordered_index(ids, "_id").groupBy(page).agg(
        F.min("_id").alias("first_id"), F.max("_id").alias("last_id"), F.count(F.lit(1)).alias("documents"),
        F.sum("copies").alias("rows"))


def numbered_entries(scored: DataFrame) -> DataFrame:
    """Add ``entry``: the entries of each ``name`` numbered from 0 by row and term, in pieces."""
    pieces = scored.withColumn("_piece", F.pmod(F.xxhash64("row_id"), F.lit(PIECES)))
    before = Window.partitionBy("name").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("name", "_piece").agg(F.count(F.lit(1)).alias("_size")).select(
        "name", "_piece", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("name", "_piece").orderBy("row_id", "term")) - 1
    return pieces.withColumn("entry", inside).join(starts, ["name", "_piece"]).withColumn(
        "entry", F.col("entry") + F.col("_start")).drop("_piece", "_start")


def bucketed_write(spark: SparkSession, base_dir: str, out_dir: str | None = None, part_entries: int = PART_ENTRIES,
                   buckets: int = WRITE_BUCKETS) -> DataFrame:
    """Write the names' vectors in even groups, a folder ``bucket=..`` each, and read them back.

    A vector fills documents of ``part_entries`` entries; the last takes the rest.
    Which group a document goes to depends only on the set of documents. Each run
    writes a new folder.
    """
    out_dir = out_dir or new_dir(spark, "vector-groups")
    name = F.coalesce(F.concat(F.lit("s"), F.col("docName")), F.lit("n"))  # null is a name of its own
    rows = articles(spark, base_dir, ["row_id", "docName", "text"], spread_rows=False).withColumn("name", name)
    size = F.sum(F.size(F.array_distinct(terms("text"))))
    last = F.floor((F.col("size") - 1) / part_entries).cast("int")
    documents = rows.groupBy("name").agg(size.alias("size")).where("size > 0").select(
        "name", (last > 0).alias("long"), F.explode(F.sequence(F.lit(0), last)).alias("part"))
    groups = stored(dense_index(documents.withColumn("document", F.struct("name", "part")), "document").select(
        "name", "part", "long", F.pmod(F.col("doc_index"), F.lit(buckets)).cast("int").alias("bucket")), "vector-places")
    frequency = stored_frequency(spark, base_dir)

    def scored(some: DataFrame, keys: list[str]) -> DataFrame:
        return scored_postings(term_bags(some, keys), REFERENCE_CORPUS_SIZE, frequency)

    # The texts of a document that takes a whole name meet where its group is written.
    place = ["bucket", "slot", "name", "docName"]
    whole = rows.join(groups.where("not long").select("name", "bucket"), "name").withColumn(
        "slot", F.pmod(F.xxhash64("name"), F.lit(SLOTS)))
    short = vectors(scored(dealt(whole, "bucket", "slot"), place), place).select(
        "docName", F.lit(0).alias("part"), F.size("values").cast("long").alias("entries"), "values", "bucket")
    cut = dealt(rows.join(groups.where("long").select("name").distinct(), "name", "left_semi"), "row_id")
    part = F.floor(F.col("entry") / part_entries).cast("int")
    long = numbered_entries(scored(cut, ["row_id", "name", "docName"])).groupBy("name", "docName", part.alias("part")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.collect_list(F.struct(F.col("term").alias("string"), F.col("score").alias("value"))).alias("values"))
    parts = long.join(groups, ["name", "part"]).select("docName", "part", "entries", "values", "bucket")
    written = short.union(parts.hint("rebalance", "bucket"))
    written.write.mode("errorifexists").partitionBy("bucket").parquet(out_dir)
    return spark.read.schema(written.schema).parquet(out_dir).select("docName", "part", "bucket", "entries", "values")


def text_of(value: Column, name: str) -> Column:
    """A field of a JSON object if it is a string."""
    field = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(value, f"$.{name}", "string"))


def saved_rows(decoded: DataFrame, place: Column) -> DataFrame:
    """``place, element`` and article fields of every row in usable responses."""
    rows = decoded.where("usable").select(place.alias("place"), F.posexplode("rows").alias("element", "row"))
    return rows.select("place", "element", *[text_of(F.col("row.value"), c).alias(c) for c in ("_id", "_rev", "docName", "text")])


def article_archive(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """One article table from the export, the paged view reads and the view dumps: each document's newest revision.

    A revision found in several places is taken from the export, else from the
    latest page read, else from the first dump. Responses and elements that can't be
    used are added to ``<table_dir>-rejects`` with the reason. The table is replaced only
    when the run succeeds.
    """
    table_dir = table_dir or new_dir(spark, "article-archive")
    fetches, files = views.fetches(spark, base_dir), dumps.decode_dumps(dumps.dump_files(spark, base_dir))
    # Places sort by preference: the smallest row, the largest fetch, the smallest path.
    fetch_place, file_place = F.struct(-F.col("fetch_id"), F.lit("")), F.struct(F.lit(0).cast("long"), F.col("path"))
    saved = [saved_rows(fetches.withColumn("usable", F.col("good")), fetch_place), saved_rows(files, file_place)]
    export = articles(spark, base_dir, ["row_id", "_id", "_rev", "docName", "text"]).select(
        F.struct(F.col("row_id"), F.lit("")).alias("place"), F.lit(0).alias("element"), "_id", "_rev", "docName", "text")
    names = ("export", "pages", "dumps")
    place = "struct<number:bigint,path:string>"
    records = reduce(DataFrame.union, [
        r.select(F.lit(i).alias("source"), F.col("place").cast(place), "element", "_id", "_rev", "docName", "text")
        for i, r in enumerate([export, *saved])])
    whole = F.col("_id").isNotNull() & F.col("_rev").isNotNull()

    rejected = [views.rejects(fetches).select(F.lit("pages").alias("source"), F.col("fetch_id").cast("string").alias("place"),
                                              F.lit(None).cast("int").alias("element"), "reason"),
                dumps.dump_rejects(files).select(F.lit("dumps"), "path", F.lit(None), "reason"),
                records.where(~whole).select(F.get(F.array(*map(F.lit, names)), F.col("source")),
                                             F.when(F.col("source") == 1, (-F.col("place.number")).cast("string"))
                                             .otherwise(F.col("place.path")), "element", F.lit("no_id_or_revision"))]
    reduce(DataFrame.union, rejected).write.mode("append").json(f"{table_dir}-rejects")

    records = records.where(whole)
    newest = records.groupBy("_id").agg(
        F.max(F.struct(generation("_rev").alias("generation"), "_rev")).getField("_rev").alias("_rev"),
        *[F.bool_or(F.col("source") == i).alias(f"in_{n}") for i, n in enumerate(names)])
    chosen = records.join(newest, ["_id", "_rev"]).groupBy("_id", "_rev", *[f"in_{n}" for n in names]).agg(
        F.min_by(F.struct("docName", "text"), F.struct("source", "place", "element")).alias("a"))
    write_version(chosen.select("_id", "_rev", "a.docName", "a.text", *[f"in_{n}" for n in names]), table_dir)
    return read_latest(spark, table_dir)


KEY_RANGE_PAGES_SQL = """
WITH ids AS (SELECT _id, count(*) AS copies, (row_number() OVER (ORDER BY _id) - 1) // 100 AS page_index
             FROM articles GROUP BY _id)
SELECT page_index, min(_id) AS first_id, max(_id) AS last_id, count(*) AS documents, sum(copies)::BIGINT AS "rows"
FROM ids GROUP BY page_index
"""
