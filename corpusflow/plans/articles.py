"""Jobs over the article export (``articles``: one row per exported view row).

Every job takes ``(spark, base_dir)``, reads ``base_dir/articles.parquet``
and returns a DataFrame. Records are export rows (``row_id``), never names:
two rows sharing a name, or a document exported twice, count separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import formats, text
from corpusflow.functions.text import REFERENCE_CORPUS_SIZE
from corpusflow.operators import cooccurrence, ranking, search_index, tfidf
from corpusflow.session import new_dir
from corpusflow.sources.tables import articles, dealt, read_table, stored

ROW_KEYS = ["row_id", "docName"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return articles(spark, base_dir, ["row_id", "docName", "text"])


def article_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term bags of the export rows: row_id, docName, term, n, total."""
    return tfidf.term_bags(_records(spark, base_dir), ROW_KEYS)


def article_scores(spark: SparkSession, base_dir: str,
                   corpus_size: int | None = REFERENCE_CORPUS_SIZE) -> DataFrame:
    """Scored postings of the export rows; ``corpus_size=None`` counts rows."""
    bags = article_bags(spark, base_dir)
    n_docs = corpus_size if corpus_size is not None else tfidf.counted_corpus_size(
        articles(spark, base_dir, ["row_id"], spread_rows=False))
    return tfidf.scored_postings(bags, n_docs, stored_frequency(spark, base_dir))


def stored_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``term, df`` of the export as a stored table.

    Its size is known when a query is planned. A table that fits into memory is then
    brought to the postings, which stay where their texts were read.
    """
    return stored(tfidf.doc_frequency(article_bags(spark, base_dir)), "term-frequency")


# --- tokens and counts -------------------------------------------------------

def term_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every term occurrence of every export row with its position."""
    return tfidf.term_tokens(articles(spark, base_dir, ["row_id", "text"]), ["row_id"])


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence (case kept, ``_`` kept) with its position."""
    return tfidf.word_tokens(articles(spark, base_dir, ["row_id", "text"]), ["row_id"])


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences ``n`` of each term within each export row."""
    return article_bags(spark, base_dir).select("row_id", "docName", "term", "n")


def doc_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term count (TF denominator) and distinct terms of every export row."""
    rows = tfidf.with_terms(_records(spark, base_dir), ROW_KEYS)
    return rows.select("row_id", "docName", "total",
                       F.size(F.array_distinct("terms")).cast("long").alias("distinct_terms"))


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``tf = n / total`` for every term of every export row."""
    return (article_bags(spark, base_dir)
            .select("row_id", "docName", "term", tfidf.term_frequency_col().alias("tf")))


def doc_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of export rows holding each term."""
    return tfidf.doc_frequency(article_bags(spark, base_dir))


def corpus_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record counts usable as the TF-IDF corpus size, in one pass."""
    rows = articles(spark, base_dir, ["docName", "text"], spread_rows=False)
    has_term = F.coalesce(F.col("text"), F.lit("")).rlike("[A-Za-z0-9]{3}")
    return rows.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(has_term).alias("with_terms"),
        F.count_distinct("docName").alias("distinct_names"),
    ).withColumn("reference_size", F.lit(REFERENCE_CORPUS_SIZE).cast("long"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all export rows."""
    from corpusflow.operators.counts import count_words
    return count_words(articles(spark, base_dir, ["row_id", "text"]), "text")


# --- scores and vectors --------------------------------------------------------

def tfidf_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw TF-IDF of every (row, term) with the fixed corpus size 18828."""
    return article_scores(spark, base_dir).select("row_id", "docName", "term", "score")


def tfidf_scores_counted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw TF-IDF with the corpus size counted from the export rows."""
    return article_scores(spark, base_dir, None).select("row_id", "docName", "term", "score")


def record_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sparse vector per export row (no merging by name)."""
    vec = tfidf.vectors(article_scores(spark, base_dir), ROW_KEYS)
    return vec.withColumn("entries", F.size("values").cast("int"))


#: A name with more rows than this is put together from pieces.
CROWD_ROWS = 256


def name_documents(spark: SparkSession, base_dir: str, pieces: Callable[[DataFrame, list[str]], DataFrame],
                   joined: Callable[[Column], Column]) -> DataFrame:
    """One document per article name, from all entries of its rows in the order of their terms.

    ``pieces`` makes a column ``piece`` from the scored postings of each group of the
    columns it is given; ``joined`` puts an array of pieces together. The texts of a name meet
    in one task, so its postings need not move. A name that very many rows share has
    a piece for each beginning of a term: no task sorts or writes out all of its
    entries, the last one only puts the pieces one after the other.
    """
    rows = articles(spark, base_dir, ["row_id", "docName", "text"], spread_rows=False)
    frequency = stored_frequency(spark, base_dir)
    crowded = stored(rows.groupBy("docName").count().where(F.col("count") > CROWD_ROWS)
                     .select(F.col("docName").alias("crowded")), "crowded-names")
    same_name = F.col("docName").eqNullSafe(F.col("crowded"))

    def scored(some: DataFrame) -> DataFrame:
        return tfidf.scored_postings(tfidf.term_bags(some, ROW_KEYS), REFERENCE_CORPUS_SIZE, frequency)

    few = pieces(scored(dealt(rows.join(crowded, same_name, "left_anti"), "docName")), ["docName"])
    many = scored(dealt(rows.join(crowded, same_name, "left_semi"), "row_id")).withColumn("start", F.substring("term", 1, 2))
    parts = pieces(many, ["docName", "start"]).groupBy("docName").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("parts"))
    return few.select("docName", joined(F.array("piece")).alias("document")).union(
        parts.select("docName", joined(F.col("parts.piece"))))


def name_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vector per article name: every (row, term) entry of its rows."""
    def pieces(scored: DataFrame, keys: list[str]) -> DataFrame:
        return tfidf.vectors(scored, keys).withColumnRenamed("values", "piece")
    return name_documents(spark, base_dir, pieces, F.flatten).withColumnRenamed("document", "values")


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting list (docName, tf) of every term, one entry per export row.

    The flat form of the same data is :func:`term_frequency`; this nested
    form holds a frequent term's whole list in one row.
    """
    postings = F.collect_list(F.struct(F.col("docName"), tfidf.term_frequency_col().alias("tf")))
    return (article_bags(spark, base_dir)
            .groupBy("term")
            .agg(F.count(F.lit(1)).alias("df"), F.array_sort(postings).alias("postings")))


def vectors_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name's vector as ``(name,[(term,score),...])``, Java number text."""
    lines = name_documents(spark, base_dir, entry_texts, lambda pieces: formats.vector_line("docName", pieces))
    return lines.withColumnRenamed("document", "line")


def entry_texts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``piece``: the text ``(term,score),...`` of each group's entries."""
    entries = scored.withColumn("_entry", formats.entry_text("term", formats.java_double("score")))
    return (entries.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("term", "score", "_entry"))).alias("_e"))
            .select(*keys, F.array_join("_e._entry", ",").alias("piece")))


def render_text_lines(scored: DataFrame) -> DataFrame:
    """``docName, line`` from scored postings carrying ``docName``."""
    return entry_texts(scored, ["docName"]).select(
        "docName", formats.vector_line("docName", F.array("piece")).alias("line"))


def vectors_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name's vector as the JSON document the store receives."""
    def pieces(scored: DataFrame, keys: list[str]) -> DataFrame:
        return tfidf.vectors(scored, keys).select(*keys, formats.json_items("values").alias("piece"))
    documents = name_documents(spark, base_dir, pieces, lambda found: formats.vector_json_of_items("docName", found))
    return documents.withColumnRenamed("document", "doc_json")


def top_terms_per_name(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring entries of each name's vector."""
    scored = article_scores(spark, base_dir).select("docName", "term", "score")
    ranked = ranking.top_k_per_group(scored, ["docName"],
                                     [F.col("score").desc(), F.col("term").asc()], k)
    return ranked.select("docName", "rank", "term", "score")


def top_terms_by_df(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms found in most export rows, with their share of rows."""
    dfs = doc_frequency(spark, base_dir)
    n_rows = tfidf.counted_corpus_size(articles(spark, base_dir, ["row_id"], spread_rows=False))
    top = ranking.top_k(dfs, [F.col("df").desc(), F.col("term").asc()], k)
    return top.select("rank", "term", "df", (F.col("df") / n_rows.cast("double")).alias("share"))


def group_term_profile(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Per newsgroup, the ``k`` terms with the highest summed score."""
    scored = article_scores(spark, base_dir).withColumn("group_name", text.group_of_name("docName"))
    per_term = (scored.where(F.col("group_name").isNotNull())
                .groupBy("group_name", "term")
                .agg(F.sum("score").alias("total_score"),
                     F.count(F.lit(1)).alias("rows_with_term")))
    ranked = ranking.top_k_per_group(per_term, ["group_name"],
                                     [F.col("total_score").desc(), F.col("term").asc()], k)
    return ranked.select("group_name", "rank", "term", "total_score", "rows_with_term")


def group_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw TF-IDF taking each newsgroup's rows together as one document."""
    bags = article_bags(spark, base_dir).withColumn("group_name", text.group_of_name("docName"))
    per_group = (bags.where(F.col("group_name").isNotNull())
                 .groupBy("group_name", "term").agg(F.sum("n").alias("n")))
    totals = per_group.groupBy("group_name").agg(F.sum("n").alias("total"))
    n_groups = per_group.select(F.count_distinct("group_name")).scalar()
    return tfidf.scored_postings(per_group.join(totals, "group_name"), n_groups).select(
        "group_name", "term", "n", "score")


# --- shape of the corpus ---------------------------------------------------------

def length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per power-of-two bucket of their term count."""
    rows = tfidf.with_terms(articles(spark, base_dir, ["row_id", "text"]), ["row_id"])
    bucket = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.length(F.bin("total")))
    return (rows.groupBy(bucket.cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("total").alias("terms"))
            .select("bucket",
                    F.expr("IF(bucket = 0, 0L, shiftleft(1L, bucket - 1))").alias("lower"),
                    "rows", "terms"))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_new_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: rows stored, terms first seen, vocabulary so far."""
    rows = articles(spark, base_dir, ["row_id", "text", "stored_at"]).withColumn(
        "day", utc_day(F.col("stored_at")))
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    first_seen = (rows.select("day", F.explode(F.array_distinct(text.terms("text"))).alias("term"))
                  .groupBy("term").agg(F.min("day").alias("day"))
                  .groupBy("day").agg(F.count(F.lit(1)).alias("new_terms")))
    from pyspark.sql import Window
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.join(first_seen, "day", "left")
            .fillna(0, ["new_terms"])
            .withColumn("vocabulary", F.sum("new_terms").over(running).cast("long"))
            .select("day", "rows", "new_terms", "vocabulary"))


def name_vector_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How large each name's merged vector is, and how much of it repeats."""
    bags = article_bags(spark, base_dir)
    return (bags.groupBy("docName")
            .agg(F.count_distinct("row_id").alias("records"),
                 F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("term").alias("distinct_terms"))
            .withColumn("repeated_entries", F.col("entries") - F.col("distinct_terms")))


def term_search(spark: SparkSession, base_dir: str, q: str = "kernel driver optics lens bikes",
                k: int = 20, index_dir: str | None = None) -> DataFrame:
    """Rank names by the summed score of their entries for the query's terms.

    With the ``index_dir`` of a stored search index, only the blocks of these terms are read.

    Only postings of query terms are built: each row's term count still comes
    from its whole text, and df is counted for the query terms alone, so the
    work is one pass over the export plus a join with a table of at most the
    query's terms.
    """
    if index_dir:
        return search_index.search_names(spark, index_dir, q, k)
    query_terms = spark.createDataFrame([(t,) for t in sorted(set(text.terms_of(q)))], "term string")
    rows = tfidf.with_terms(_records(spark, base_dir), ROW_KEYS)
    hits = (rows.select(*ROW_KEYS, "total", F.explode("terms").alias("term"))
            .join(F.broadcast(query_terms), "term")
            .groupBy("row_id", "docName", "term")
            .agg(F.count(F.lit(1)).alias("n"), F.first("total").alias("total")))
    scored = tfidf.scored_postings(hits, REFERENCE_CORPUS_SIZE)
    per_name = (scored.groupBy("docName")
                .agg(F.sum("score").alias("relevance"),
                     F.count_distinct("term").cast("int").alias("matched_terms"))
                .where(F.col("relevance") > 0))
    top = ranking.top_k(per_name, [F.col("relevance").desc(), F.col("docName").asc_nulls_last()], k)
    return top.select("rank", "docName", "relevance", "matched_terms")


def term_cooccurrence(spark: SparkSession, base_dir: str, min_rows: int = 50) -> DataFrame:
    """Pairs of terms found together in at least ``min_rows`` export rows.

    A pair can only reach the threshold if both terms do, so rows are first
    reduced to their frequent terms. Those terms are numbered densely, and
    pairs of numbers are counted in tiles. Only pairs that reach the threshold
    become rows and are turned back into terms.
    """
    bags = article_bags(spark, base_dir).select("row_id", "term")
    dfs = tfidf.doc_frequency(bags)
    frequent = ranking.dense_index(dfs.where(F.col("df") >= min_rows), "term").select(
        "term", "df", F.col("doc_index").alias("tid"))
    kept = bags.join(frequent.select("term", "tid"), "term").select("row_id", "tid")
    counts = cooccurrence.frequent_pairs(kept, min_rows)
    fa = frequent.select(F.col("tid").alias("tid_a"), F.col("term").alias("name_a"), F.col("df").alias("df_x"))
    fb = frequent.select(F.col("tid").alias("tid_b"), F.col("term").alias("name_b"), F.col("df").alias("df_y"))
    named = counts.withColumnsRenamed({"x": "tid_a", "y": "tid_b"}).join(fa, "tid_a").join(fb, "tid_b")
    first = F.col("name_a") < F.col("name_b")
    return named.select(
        F.when(first, F.col("name_a")).otherwise(F.col("name_b")).alias("term_a"),
        F.when(first, F.col("name_b")).otherwise(F.col("name_a")).alias("term_b"),
        "rows",
        F.when(first, F.col("df_x")).otherwise(F.col("df_y")).alias("df_a"),
        F.when(first, F.col("df_y")).otherwise(F.col("df_x")).alias("df_b"))


def batch_search(spark: SparkSession, base_dir: str, index_dir: str | None = None) -> DataFrame:
    """Store a search index of the export; answer the subject of every post in the text files from it.

    Gives the ten most relevant rows for each subject. An earlier index in
    ``index_dir`` is replaced when the new one is complete.
    """
    index_dir = index_dir or new_dir(spark, "search-index")
    search_index.write_index(article_scores(spark, base_dir), index_dir)
    subject = F.regexp_extract("value", r"(?s)^Subject: (.*?)\r?\z", 1)
    lines = read_table(spark, base_dir, "text_lines", ["value"]).where(F.col("value").startswith("Subject: "))
    return search_index.search_batch(spark, index_dir, lines.select(subject.alias("search")))


# --- estimates ---------------------------------------------------------------

def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct terms and distinct words of the export.

    A HyperLogLog++ sketch tight enough for a 2% bound at high confidence
    needs 2^16 registers, whose aggregation buffer is slower to generate and
    merge than de-duplicating the vocabulary itself, so both counts are exact:
    tokens are de-duplicated map-side and shuffled once by token.
    """
    rows = articles(spark, base_dir, ["row_id", "text"])
    tagged = F.concat(F.transform(F.array_distinct(text.terms("text")), lambda t: F.concat(F.lit("t"), t)),
                      F.transform(F.array_distinct(text.words("text")), lambda w: F.concat(F.lit("w"), w)))
    vocab = rows.select(F.explode(tagged).alias("tok")).distinct()
    return vocab.agg(
        F.count_if(F.col("tok").startswith("t")).alias("distinct_terms"),
        F.count_if(F.col("tok").startswith("w")).alias("distinct_words"))


def approx_doc_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null names per term.

    The allowed error is zero below 100 names, and a HyperLogLog buffer fine
    enough for 5% costs more per term than the (term, name) pairs it would
    replace, so names are counted exactly: pairs are de-duplicated map-side,
    shuffled once by (term, name), then counted per term.
    """
    pairs = article_bags(spark, base_dir).select("term", "docName").distinct()
    return pairs.groupBy("term").agg(F.count("docName").alias("names"))


# --- quality checks ------------------------------------------------------------

def invalid_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows that cannot give a usable named vector, first reason only."""
    rows = articles(spark, base_dir, ["row_id", "docName", "text"], spread_rows=False)
    name, body = F.col("docName"), F.col("text")
    reason = (F.when(body.isNull(), "null_text")
              .when(text.is_blank(body), "blank_text")
              .when(~body.rlike("[A-Za-z0-9]{3}"), "no_terms")
              .when(name.isNull(), "null_name")
              .when(text.is_blank(name), "blank_name")
              .when(name.rlike(r"^\s|\s$"), "padded_name"))
    return rows.select("row_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that differ only in ``A-Z`` case or surrounding white space."""
    rows = articles(spark, base_dir, ["docName"], spread_rows=False).where(F.col("docName").isNotNull())
    normal = text.ascii_lower(text.strip_ws("docName"))
    return (rows.groupBy(normal.alias("normal_name"))
            .agg(F.count_distinct("docName").alias("variants"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("variants") >= 2))


def text_digest(c: str = "text") -> F.Column:
    """SHA-256 of a text, used as its identity when grouping copies."""
    return F.sha2(F.col(c), 256)


def shared_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names carried by rows with at least two different texts."""
    rows = articles(spark, base_dir, ["_id", "docName", "text"], spread_rows=False).where(
        F.col("docName").isNotNull())
    return (rows.groupBy("docName")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.count_distinct(text_digest()) + F.max(F.col("text").isNull().cast("long")))
                 .alias("distinct_texts"),
                 F.count_distinct("_id").alias("distinct_ids"))
            .where(F.col("distinct_texts") >= 2))


def duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose text equals another row's text (null and blank left out).

    Texts are grouped by their SHA-256 digest, so only 32 bytes per row are
    shuffled; group statistics are aggregated map-side and joined back, which
    keeps a group of copies holding many rows out of any single task.
    """
    rows = (articles(spark, base_dir, ["row_id", "_id", "text"], spread_rows=False)
            .where(F.col("text").isNotNull() & ~text.is_blank("text"))
            .select("row_id", "_id", text_digest().alias("digest")))
    groups = (rows.groupBy("digest")
              .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"),
                   F.count_distinct("_id").alias("distinct_ids"))
              .where(F.col("copies") >= 2))
    return rows.join(groups, "digest").select("row_id", "first_row_id", "copies", "distinct_ids")


def export_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """(_id, _rev) pairs the export holds under two or more row ids."""
    rows = articles(spark, base_dir, ["row_id", "_id", "_rev", "docName", "text", "key_json"],
                    spread_rows=False)
    content = F.struct("docName", text_digest().alias("digest"), "key_json")
    return (rows.groupBy("_id", "_rev")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id"),
                 (F.count_distinct(content) == 1).alias("same_content"))
            .where(F.col("rows") >= 2))


# --- encodings -------------------------------------------------------------------

def article_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode each row's raw view key into its JSON type and typed value."""
    rows = articles(spark, base_dir, ["row_id", "key_json"], spread_rows=False)
    parsed = F.try_parse_json("key_json")
    kind = formats.json_type("key_json")
    return rows.select(
        "row_id", kind.alias("key_type"),
        F.when(kind == "string", F.try_variant_get(parsed, "$", "string")).alias("key_string"),
        F.when(kind == "number", F.try_variant_get(parsed, "$", "double")).alias("key_number"),
        F.when(kind == "array", F.json_array_length("key_json")).cast("int").alias("key_items"))


def articles_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export row as the stored JSON document; null fields left out."""
    rows = articles(spark, base_dir, ["row_id", "_id", "_rev", "docName", "text"], spread_rows=False)
    return rows.select("row_id", F.to_json(F.struct("_id", "_rev", "docName", "text")).alias("doc_json"))


# --- output documents --------------------------------------------------------------

DEFAULT_RUN_ID = "corpusflow"


def vector_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of the output vector documents (rows with a term; null kept)."""
    return article_bags(spark, base_dir).select("docName").distinct()


def assign_doc_ids(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """A stable ``_id`` per output document, derived from run id and name."""
    from corpusflow.operators.documents import assign_ids
    return assign_ids(vector_names(spark, base_dir), run_id).select("docName", "_id")


def bucketed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents numbered by name and dealt round-robin into 19 buckets."""
    from corpusflow.operators.documents import bucketed
    return bucketed(vector_names(spark, base_dir)).select("docName", "doc_index", "bucket")


def bulk_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vector documents packed into bulk-insert payloads of at most 100."""
    from corpusflow.operators.documents import bulk_payloads as pack
    return pack(vectors_json(spark, base_dir))


def tfidf_articles_to_vectors(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the name vectors as a new version of a vector table; read it back."""
    from corpusflow.sources.versioned import read_latest, write_version
    target = table_dir or new_dir(spark, "vector-table")
    write_version(name_vectors(spark, base_dir), target)
    return read_latest(spark, target)


# --- similarity ---------------------------------------------------------------

NEAR_DUPLICATE_JACCARD = 0.8
SIMILAR_COSINE = 0.5


def near_duplicate_articles(spark: SparkSession, base_dir: str,
                            threshold: float = NEAR_DUPLICATE_JACCARD) -> DataFrame:
    """Pairs of export rows (5+ distinct terms) whose term sets have J >= threshold.

    Every listed similarity is exact; a pair at the threshold is missed with a
    probability of 1 in 100,000.
    """
    from corpusflow.operators.similarity import near_duplicate_rows
    postings = article_bags(spark, base_dir).select("row_id", "term")
    return near_duplicate_rows(postings, threshold, min_terms=5)


def similar_articles_approx(spark: SparkSession, base_dir: str,
                            threshold: float = SIMILAR_COSINE, k: int = 5) -> DataFrame:
    """Per export row, its ``k`` most cosine-similar other rows among those with
    cosine >= ``threshold``, by the TF-IDF vectors of :func:`record_vectors`.

    Rows whose nearest neighbours all lie below the threshold list fewer
    (or none); every listed cosine is exact and no qualifying pair is missed.
    """
    from corpusflow.operators.similarity import nearest_rows
    scored = article_scores(spark, base_dir).select("row_id", "term", "score", "df")
    return nearest_rows(scored, threshold, k)


# --- reference SQL (DuckDB) ------------------------------------------------------
# Independent formulations of the jobs above over the same tables, used by the
# tests. Terms: lowercase A-Z with translate(), then maximal runs of 3+ ASCII
# letters or digits; words: maximal runs of ASCII letters, digits and '_'.

SQL_TERMS = ("regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
             "'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9]{3,}')")
SQL_WORDS = "regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9_]+')"

SQL_ARTICLE_BAGS = f"""
WITH tok AS (SELECT row_id, docName, unnest({SQL_TERMS}) AS term FROM articles),
bags AS (SELECT row_id, docName, term, count(*) AS n FROM tok GROUP BY ALL),
totals AS (SELECT row_id, sum(n) AS total FROM bags GROUP BY row_id),
dfs AS (SELECT term, count(*) AS df FROM bags GROUP BY term)
"""

TFIDF_SCORES_SQL = SQL_ARTICLE_BAGS + """
SELECT row_id, docName, term, ((n::DOUBLE / total::DOUBLE) * 18828.0) / df::DOUBLE AS score
FROM bags JOIN totals USING (row_id) JOIN dfs USING (term)
"""

TFIDF_SCORES_COUNTED_SQL = SQL_ARTICLE_BAGS + """
SELECT row_id, docName, term,
       ((n::DOUBLE / total::DOUBLE) * (SELECT count(*) FROM articles)::DOUBLE) / df::DOUBLE AS score
FROM bags JOIN totals USING (row_id) JOIN dfs USING (term)
"""

TERM_TOKENS_SQL = f"""
SELECT row_id, (generate_subscripts(t, 1) - 1)::BIGINT AS position, unnest(t) AS term
FROM (SELECT row_id, {SQL_TERMS} AS t FROM articles)
"""

WORD_TOKENS_SQL = f"""
SELECT row_id, (generate_subscripts(w, 1) - 1)::BIGINT AS position, unnest(w) AS word
FROM (SELECT row_id, {SQL_WORDS} AS w FROM articles)
"""

TERM_COUNTS_SQL = SQL_ARTICLE_BAGS + "SELECT row_id, docName, term, n FROM bags"

TERM_FREQUENCY_SQL = SQL_ARTICLE_BAGS + """
SELECT row_id, docName, term, n::DOUBLE / total::DOUBLE AS tf FROM bags JOIN totals USING (row_id)
"""

DOC_FREQUENCY_SQL = SQL_ARTICLE_BAGS + "SELECT term, df FROM dfs"

DOC_LENGTHS_SQL = f"""
SELECT row_id, docName, len({SQL_TERMS})::BIGINT AS total,
       len(list_distinct({SQL_TERMS}))::BIGINT AS distinct_terms
FROM articles
"""

CORPUS_SIZE_SQL = """
SELECT count(*) AS records,
       count(*) FILTER (WHERE regexp_matches(coalesce(text, ''), '[A-Za-z0-9]{3}')) AS with_terms,
       count(DISTINCT docName) AS distinct_names, 18828::BIGINT AS reference_size
FROM articles
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS frequency FROM (SELECT unnest({SQL_WORDS}) AS word FROM articles) GROUP BY word
"""

TOP_TERMS_BY_DF_SQL = SQL_ARTICLE_BAGS + """
SELECT row_number() OVER (ORDER BY df DESC, term)::INTEGER AS rank, term, df,
       df::DOUBLE / (SELECT count(*) FROM articles)::DOUBLE AS share
FROM dfs ORDER BY df DESC, term LIMIT 100
"""

TOP_TERMS_PER_NAME_SQL = SQL_ARTICLE_BAGS + """,
scores AS (SELECT docName, term, ((n::DOUBLE / total::DOUBLE) * 18828.0) / df::DOUBLE AS score
           FROM bags JOIN totals USING (row_id) JOIN dfs USING (term)),
ranked AS (SELECT docName, row_number() OVER (PARTITION BY docName ORDER BY score DESC, term)::INTEGER AS rank,
                  term, score FROM scores)
SELECT * FROM ranked WHERE rank <= 10
"""

SQL_GROUP = ("CASE WHEN strpos(docName, '/') > 1 THEN substr(docName, 1, strpos(docName, '/') - 1) END")

GROUP_TERM_PROFILE_SQL = SQL_ARTICLE_BAGS + f""",
scores AS (SELECT {SQL_GROUP} AS group_name, term,
                  ((n::DOUBLE / total::DOUBLE) * 18828.0) / df::DOUBLE AS score
           FROM bags JOIN totals USING (row_id) JOIN dfs USING (term)),
per_term AS (SELECT group_name, term, sum(score) AS total_score, count(*) AS rows_with_term
             FROM scores WHERE group_name IS NOT NULL GROUP BY ALL),
ranked AS (SELECT group_name,
                  row_number() OVER (PARTITION BY group_name ORDER BY total_score DESC, term)::INTEGER AS rank,
                  term, total_score, rows_with_term FROM per_term)
SELECT * FROM ranked WHERE rank <= 20
"""

GROUP_TFIDF_SQL = SQL_ARTICLE_BAGS + f""",
g AS (SELECT {SQL_GROUP} AS group_name, term, sum(n) AS n FROM bags
      WHERE {SQL_GROUP} IS NOT NULL GROUP BY ALL),
gt AS (SELECT group_name, sum(n) AS total FROM g GROUP BY ALL),
gdf AS (SELECT term, count(*) AS df FROM g GROUP BY ALL)
SELECT group_name, term, n::BIGINT AS n,
       ((n::DOUBLE / total::DOUBLE) * (SELECT count(DISTINCT group_name) FROM g)::DOUBLE) / df::DOUBLE AS score
FROM g JOIN gt USING (group_name) JOIN gdf USING (term)
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH t AS (SELECT len({SQL_TERMS}) AS total FROM articles),
b AS (SELECT total, CASE WHEN total = 0 THEN 0 ELSE floor(log2(total))::INTEGER + 1 END AS bucket FROM t)
SELECT bucket::INTEGER AS bucket,
       (CASE WHEN bucket = 0 THEN 0 ELSE 2 ** (bucket - 1) END)::BIGINT AS lower,
       count(*) AS rows, sum(total)::BIGINT AS terms
FROM b GROUP BY bucket
"""

DAILY_NEW_TERMS_SQL = f"""
WITH r AS (SELECT (stored_at AT TIME ZONE 'UTC')::DATE AS day, text FROM articles),
per_day AS (SELECT day, count(*) AS rows FROM r GROUP BY day),
first AS (SELECT term, min(day) AS day FROM (SELECT day, unnest({SQL_TERMS}) AS term FROM r) GROUP BY term),
new AS (SELECT day, count(*) AS new_terms FROM first GROUP BY day)
SELECT day, rows, coalesce(new_terms, 0) AS new_terms,
       sum(coalesce(new_terms, 0)) OVER (ORDER BY day)::BIGINT AS vocabulary
FROM per_day LEFT JOIN new USING (day)
"""

NAME_VECTOR_SIZES_SQL = SQL_ARTICLE_BAGS + """
SELECT docName, count(DISTINCT row_id) AS records, count(*) AS entries,
       count(DISTINCT term) AS distinct_terms, count(*) - count(DISTINCT term) AS repeated_entries
FROM bags GROUP BY docName
"""

APPROX_DOC_FREQUENCY_SQL = SQL_ARTICLE_BAGS + """
SELECT term, count(DISTINCT docName) AS names FROM bags GROUP BY term
"""

APPROX_VOCABULARY_SIZE_SQL = f"""
SELECT (SELECT count(DISTINCT t) FROM (SELECT unnest({SQL_TERMS}) AS t FROM articles)) AS distinct_terms,
       (SELECT count(DISTINCT w) FROM (SELECT unnest({SQL_WORDS}) AS w FROM articles)) AS distinct_words
"""

INVALID_ARTICLES_SQL = """
SELECT row_id, reason FROM (
  SELECT row_id, CASE
    WHEN text IS NULL THEN 'null_text'
    WHEN regexp_matches(text, '^[ \\t\\n\\x0B\\f\\r]*$') THEN 'blank_text'
    WHEN NOT regexp_matches(text, '[A-Za-z0-9]{3}') THEN 'no_terms'
    WHEN docName IS NULL THEN 'null_name'
    WHEN regexp_matches(docName, '^[ \\t\\n\\x0B\\f\\r]*$') THEN 'blank_name'
    WHEN regexp_matches(docName, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$') THEN 'padded_name'
  END AS reason FROM articles) WHERE reason IS NOT NULL
"""

NAME_VARIANTS_SQL = """
SELECT normal_name, count(DISTINCT docName) AS variants, count(*) AS rows FROM (
  SELECT docName, translate(regexp_replace(docName, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal_name
  FROM articles WHERE docName IS NOT NULL)
GROUP BY normal_name HAVING count(DISTINCT docName) >= 2
"""

SHARED_NAME_CONFLICTS_SQL = """
SELECT docName, count(*) AS rows,
       count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS distinct_texts,
       count(DISTINCT _id) AS distinct_ids
FROM articles WHERE docName IS NOT NULL GROUP BY docName
HAVING count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) >= 2
"""

DUPLICATE_TEXTS_SQL = """
WITH r AS (SELECT row_id, _id, text FROM articles
           WHERE text IS NOT NULL AND NOT regexp_matches(text, '^[ \\t\\n\\x0B\\f\\r]*$')),
g AS (SELECT text, min(row_id) AS first_row_id, count(*) AS copies, count(DISTINCT _id) AS distinct_ids
      FROM r GROUP BY text HAVING count(*) >= 2)
SELECT row_id, first_row_id, copies, distinct_ids FROM r JOIN g USING (text)
"""

EXPORT_DUPLICATES_SQL = """
SELECT _id, _rev, count(*) AS rows, min(row_id) AS first_row_id,
       count(DISTINCT (docName, text, key_json)) = 1 AS same_content
FROM articles GROUP BY _id, _rev HAVING count(*) >= 2
"""

BATCH_SEARCH_SQL = SQL_ARTICLE_BAGS + """,
asked AS (SELECT DISTINCT regexp_replace(substr(value, 10), '\\r$', '') AS search
          FROM text_lines WHERE starts_with(value, 'Subject: ')),
wanted AS (SELECT DISTINCT search, unnest(regexp_extract_all(translate(search, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                                      'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9]{3,}')) AS term
           FROM asked),
found AS (SELECT search, row_id, docName, round(sum(((n::DOUBLE / total) * 18828) / df), 9) AS relevance,
                 count(*)::INT AS matched_terms
          FROM wanted JOIN bags USING (term) JOIN totals USING (row_id) JOIN dfs USING (term) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY relevance DESC, row_id)::INT AS "rank" FROM found)
SELECT search, "rank", row_id, docName, relevance, matched_terms FROM ranked WHERE "rank" <= 10
"""

ARTICLE_KEYS_SQL = """
WITH k AS (SELECT row_id, key_json, CASE WHEN json_valid(key_json) THEN json_type(key_json::JSON) END AS t
           FROM articles)
SELECT row_id,
       CASE WHEN t IS NULL THEN 'invalid' WHEN t = 'NULL' THEN 'null' WHEN t = 'VARCHAR' THEN 'string'
            WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object'
            ELSE 'number' END AS key_type,
       CASE WHEN t = 'VARCHAR' THEN key_json::JSON ->> '$' END AS key_string,
       CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN (key_json::JSON ->> '$')::DOUBLE END AS key_number,
       CASE WHEN t = 'ARRAY' THEN json_array_length(key_json::JSON)::INTEGER END AS key_items
FROM k
"""

TERM_COOCCURRENCE_SQL = SQL_ARTICLE_BAGS + """,
f AS (SELECT b.row_id, b.term FROM bags b JOIN dfs USING (term) WHERE df >= 50)
SELECT a.term AS term_a, c.term AS term_b, count(*) AS rows,
       (SELECT df FROM dfs WHERE dfs.term = a.term) AS df_a, (SELECT df FROM dfs WHERE dfs.term = c.term) AS df_b
FROM f a JOIN f c ON a.row_id = c.row_id AND a.term < c.term
GROUP BY a.term, c.term HAVING count(*) >= 50
"""

BUCKET_SIZES_SQL = SQL_ARTICLE_BAGS + """
SELECT count(DISTINCT docName) + max(CASE WHEN docName IS NULL THEN 1 ELSE 0 END) AS documents FROM bags
"""


# --- learning -----------------------------------------------------------------------

def group_classifier(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict every row's newsgroup; train on even row ids, save the model."""
    from corpusflow.operators.learning import train_group_classifier
    run = train_group_classifier(_records(spark, base_dir), model_dir or new_dir(spark, "group-classifier"))
    return run.predictions


def article_clusters(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Cluster export rows by their TF-IDF vectors with k-means."""
    from corpusflow.operators.learning import cluster_articles
    return cluster_articles(_records(spark, base_dir), k=k)

NEAR_DUPLICATE_ARTICLES_SQL = SQL_ARTICLE_BAGS + """,
sizes AS (SELECT row_id, count(*) AS s FROM bags GROUP BY row_id HAVING count(*) >= 5),
kept AS (SELECT row_id, term FROM bags WHERE row_id IN (SELECT row_id FROM sizes)),
shared AS (SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, count(*) AS k
           FROM kept a JOIN kept b ON a.term = b.term AND a.row_id < b.row_id GROUP BY ALL)
SELECT row_id_a, row_id_b, k::DOUBLE / (sa.s + sb.s - k)::DOUBLE AS jaccard
FROM shared JOIN sizes sa ON sa.row_id = row_id_a JOIN sizes sb ON sb.row_id = row_id_b
WHERE k::DOUBLE / (sa.s + sb.s - k)::DOUBLE >= 0.8
"""

# Every pair's exact cosine from a full postings self-join (no threshold).
ARTICLE_COSINES_SQL = SQL_ARTICLE_BAGS + """,
scores AS (SELECT row_id, term, ((n::DOUBLE / total::DOUBLE) * 18828.0) / df::DOUBLE AS score
           FROM bags JOIN totals USING (row_id) JOIN dfs USING (term)),
norms AS (SELECT row_id, sqrt(sum(score * score)) AS norm FROM scores GROUP BY row_id),
dots AS (SELECT a.row_id AS row_id, b.row_id AS neighbour_id, sum(a.score * b.score) AS dot
         FROM scores a JOIN scores b ON a.term = b.term AND a.row_id <> b.row_id GROUP BY ALL)
SELECT row_id, neighbour_id, dot / (na.norm * nb.norm) AS cosine
FROM dots JOIN norms na USING (row_id) JOIN norms nb ON nb.row_id = neighbour_id
"""
