"""Jobs over a generic document table ``documents (doc_id, text, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import tfidf
from corpusflow.operators.counts import count_words
from corpusflow.sources.tables import read_table


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents", ["doc_id", "text"], spread_by=["doc_id"])


def tfidf_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw TF-IDF of every (doc_id, term); N counts every document row."""
    docs = _documents(spark, base_dir)
    n_docs = tfidf.counted_corpus_size(read_table(spark, base_dir, "documents", ["doc_id"]))
    scored = tfidf.scored_postings(tfidf.term_bags(docs, ["doc_id"]), n_docs)
    return scored.select("doc_id", "term", "score")


def word_count_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all document rows."""
    return count_words(_documents(spark, base_dir), "text")


# --- reference SQL (DuckDB) ------------------------------------------------------

TFIDF_DOCUMENTS_SQL = """
WITH tok AS (SELECT doc_id, unnest(regexp_extract_all(translate(coalesce(text, ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9]{3,}')) AS term
             FROM documents),
bags AS (SELECT doc_id, term, count(*) AS n FROM tok GROUP BY ALL),
totals AS (SELECT doc_id, sum(n) AS total FROM bags GROUP BY doc_id),
dfs AS (SELECT term, count(*) AS df FROM bags GROUP BY term)
SELECT doc_id, term,
       ((n::DOUBLE / total::DOUBLE) * (SELECT count(*) FROM documents)::DOUBLE) / df::DOUBLE AS score
FROM bags JOIN totals USING (doc_id) JOIN dfs USING (term)
"""

WORD_COUNT_DOCUMENTS_SQL = """
SELECT word, count(*) AS frequency
FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9_]+')) AS word FROM documents)
GROUP BY word
"""
