"""Jobs over plain-text files delivered as lines (``text_lines``).

``text_lines`` holds one row per line: ``path``, ``line_no`` (from 1) and
``value`` (without the newline). A file's text is its lines in ``line_no``
order joined by ``\\n``. Because ``\\n`` is a cut for both tokenizers, word
and term counts are taken line by line and summed per file; files are only
assembled where their whole text is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import terms
from corpusflow.operators import ranking, tfidf
from corpusflow.operators.counts import count_words, word_frequency_json as to_record_json
from corpusflow.session import new_dir
from corpusflow.sources.tables import read_table


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line row, spread over the cores when the scan is narrow."""
    return read_table(spark, base_dir, "text_lines", ["path", "line_no", "value"], spread_by=["path"])


def assemble_files(line_rows: DataFrame) -> DataFrame:
    """``path, text, n_lines, n_chars`` from line rows.

    One group per file, bounded by the file's size. Repeated copies of the
    same (path, line_no) row are one line.
    """
    once = line_rows.groupBy("path", "line_no").agg(F.any_value("value").alias("value"))
    files = once.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("_lines"))
    return files.select(
        "path",
        F.array_join(F.col("_lines.value"), "\n").alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
    ).withColumn("n_chars", F.char_length("text").cast("long"))


def whole_file_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's whole text, line count and length in code points."""
    return assemble_files(lines(spark, base_dir))


def duplicate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose whole content equals another file's, by SHA-256 digest."""
    files = assemble_files(lines(spark, base_dir)).select("path", F.sha2("text", 256).alias("digest"))
    groups = (files.groupBy("digest")
              .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return files.join(groups, "digest").select("path", "first_path", "copies")


def word_count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over every line of every file (copies included)."""
    return count_words(lines(spark, base_dir), "value")


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies of each file separately."""
    return count_words(lines(spark, base_dir), "value", keys=["path"])


def word_frequency_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word-count record as ``{"word": ..., "frequency": ...}``."""
    return to_record_json(word_count_lines(spark, base_dir))


def write_json_lines(counts: DataFrame, out_dir: str) -> None:
    """Write records as JSON lines into ``out_dir``; fail if it exists."""
    counts.write.mode("errorifexists").json(out_dir)


def word_count_json_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word counts as JSON lines to a new folder and read them back."""
    target = out_dir or new_dir(spark, "word-count-json")
    write_json_lines(word_count_lines(spark, base_dir), target)
    return spark.read.schema("word STRING, frequency BIGINT").json(target)


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are exact: word counting aggregates map-side, so the shuffle
    carries each task's distinct words once, and the top ``k`` is taken per
    partition before a merge of at most ``k`` rows per partition. Exact counts
    meet any stated overestimate bound.
    """
    counts = word_count_lines(spark, base_dir)
    top = ranking.top_k(counts, [F.col("frequency").desc(), F.col("word").asc()], k)
    return top.select("word", "frequency")


def tfidf_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw TF-IDF with each file as one document; N counts the files."""
    rows = lines(spark, base_dir).select("path", terms("value").alias("terms"))
    totals = rows.groupBy("path").agg(F.sum(F.size("terms")).cast("long").alias("total"))
    bags = (rows.select("path", F.explode("terms").alias("term"))
            .groupBy("path", "term").agg(F.count(F.lit(1)).alias("n")))
    n_files = read_table(spark, base_dir, "text_lines", ["path"]).select(
        F.count_distinct("path")).scalar()
    scored = tfidf.scored_postings(bags.join(totals, "path"), n_files)
    return scored.select("path", "term", "score")


def repeated_lines(spark: SparkSession, base_dir: str, min_files: int = 5) -> DataFrame:
    """Boilerplate lines (signatures and the like) found in many files."""
    form = F.regexp_replace("value", r"^[ \t\r]+|[ \t\r]+$", "")
    rows = lines(spark, base_dir).select("path", form.alias("line")).where(F.col("line") != "")
    return (rows.groupBy("line")
            .agg(F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("files") >= min_files))


# --- reference SQL (DuckDB) ------------------------------------------------------

WORD_COUNT_LINES_SQL = """
SELECT word, count(*) AS frequency
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = """
SELECT path, word, count(*) AS frequency
FROM (SELECT path, unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM text_lines)
GROUP BY path, word
"""

WORD_FREQUENCY_JSON_SQL = """
SELECT word, json_object('word', word, 'frequency', frequency)::VARCHAR AS record_json FROM (
  SELECT word, count(*) AS frequency
  FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM text_lines) GROUP BY word)
"""

WHOLE_FILE_TEXT_SQL = """
SELECT path, string_agg(value, chr(10) ORDER BY line_no) AS text, count(*) AS n_lines,
       length(string_agg(value, chr(10) ORDER BY line_no))::BIGINT AS n_chars
FROM (SELECT DISTINCT path, line_no, value FROM text_lines) GROUP BY path
"""

DUPLICATE_FILES_SQL = """
WITH f AS (SELECT path, string_agg(value, chr(10) ORDER BY line_no) AS text
           FROM (SELECT DISTINCT path, line_no, value FROM text_lines) GROUP BY path),
g AS (SELECT text, min(path) AS first_path, count(*) AS copies FROM f GROUP BY text HAVING count(*) >= 2)
SELECT path, first_path, copies FROM f JOIN g USING (text)
"""

TFIDF_TEXT_FILES_SQL = """
WITH tok AS (SELECT path, unnest(regexp_extract_all(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9]{3,}')) AS term FROM text_lines),
bags AS (SELECT path, term, count(*) AS n FROM tok GROUP BY ALL),
totals AS (SELECT path, sum(n) AS total FROM bags GROUP BY path),
dfs AS (SELECT term, count(*) AS df FROM bags GROUP BY term)
SELECT path, term,
       ((n::DOUBLE / total::DOUBLE) * (SELECT count(DISTINCT path) FROM text_lines)::DOUBLE) / df::DOUBLE AS score
FROM bags JOIN totals USING (path) JOIN dfs USING (term)
"""

REPEATED_LINES_SQL = """
SELECT line, count(DISTINCT path) AS files, count(*) AS occurrences
FROM (SELECT path, regexp_replace(value, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS line FROM text_lines)
WHERE line <> '' GROUP BY line HAVING count(DISTINCT path) >= 5
"""
