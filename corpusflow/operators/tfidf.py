"""Raw TF-IDF over records: term bags, document frequency and scores.

The score is the one the original jobs compute, with no logarithm,
smoothing or normalisation::

    tf    = n / total              (n: occurrences of the term in the record,
                                    total: term occurrences of the record)
    score = ((tf * N) / df)        (df: records holding the term,
                                    N: corpus size)

evaluated in double precision left to right. Records are rows, never names:
two rows sharing a name each get their own tf and each count towards df.

Plan shape. A record's term bag is built inside the task that reads the
record (sort the record's terms, cut runs of equal terms), so postings need
no shuffle to be counted. Document frequency is a plain ``groupBy(term)``,
which Spark aggregates partially on the map side, so even a term present in
every record sends one row per task. The postings then meet the df table in
an equi-join on ``term``; adaptive execution broadcasts the df side only when
its measured size is under the broadcast threshold and otherwise runs a
sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import REFERENCE_CORPUS_SIZE, terms, words

Keys = Sequence[str]


def with_terms(records: DataFrame, keys: Keys, text_col: str = "text") -> DataFrame:
    """Keep ``keys`` and add ``terms`` (array, text order) and ``total``."""
    return (records
            .select(*keys, terms(text_col).alias("terms"))
            .withColumn("total", F.size("terms").cast("long")))


def term_tokens(records: DataFrame, keys: Keys, text_col: str = "text") -> DataFrame:
    """One row per term occurrence: ``keys``, ``position`` (from 0), ``term``."""
    return (records
            .select(*keys, F.posexplode(terms(text_col)).alias("position", "term"))
            .withColumn("position", F.col("position").cast("long")))


def word_tokens(records: DataFrame, keys: Keys, text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``keys``, ``position`` (from 0), ``word``."""
    return (records
            .select(*keys, F.posexplode(words(text_col)).alias("position", "word"))
            .withColumn("position", F.col("position").cast("long")))


def _run_lengths(sorted_terms: str, total: str) -> Column:
    """Bag of a sorted term array as ``array<struct<term, n>>``.

    Run starts are the positions whose term differs from the previous one;
    each run ends where the next starts (or at ``total``).
    """
    s = F.col(sorted_terms)
    starts = F.filter(F.sequence(F.lit(0), F.col(total) - 1),
                      lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
    return starts


def term_bags(records: DataFrame, keys: Keys, text_col: str = "text") -> DataFrame:
    """One row per record and distinct term: ``keys``, ``term``, ``n``, ``total``.

    Records without terms give nothing. The counting happens inside the task
    that holds the record, so the result keeps the input's partitioning.
    """
    sorted_terms = (with_terms(records, keys, text_col)
                    .select(*keys, F.sort_array("terms").alias("_sorted"), "total"))
    with_starts = sorted_terms.select(*keys, "_sorted", "total",
                                      _run_lengths("_sorted", "total").alias("_starts"))
    ends = F.concat(F.slice("_starts", 2, F.size("_starts")), F.array(F.col("total").cast("int")))
    bag = F.zip_with("_starts", ends,
                     lambda a, b: F.struct(F.get(F.col("_sorted"), a).alias("term"),
                                           (b - a).cast("long").alias("n")))
    # A record without terms yields a null bag, which inline() drops; a
    # filter here would be pushed below the projection and tokenize twice.
    return (with_starts
            .select(*keys, "total", F.inline(F.when(F.col("total") > 0, bag)))
            .select(*keys, "term", "n", "total"))


def term_bags_by_shuffle(records: DataFrame, keys: Keys, text_col: str = "text") -> DataFrame:
    """Same result as :func:`term_bags`, counted by a shuffle on (keys, term)."""
    counted = (with_terms(records, keys, text_col)
               .select(*keys, "total", F.explode("terms").alias("term"))
               .groupBy(*keys, "term")
               .agg(F.count(F.lit(1)).alias("n"), F.first("total").alias("total")))
    return counted.select(*keys, "term", "n", "total")


def doc_frequency(bags: DataFrame) -> DataFrame:
    """``term, df``: number of bag records holding each term."""
    return bags.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def term_frequency(bags: DataFrame) -> Column:
    return F.col("n") / F.col("total")


def raw_score(corpus_size: Column | int) -> Column:
    """``((tf * N) / df)`` in double, left to right."""
    n_docs = F.lit(corpus_size) if isinstance(corpus_size, int) else corpus_size
    return (term_frequency_col() * n_docs.cast("double")) / F.col("df").cast("double")


def term_frequency_col() -> Column:
    return F.col("n").cast("double") / F.col("total").cast("double")


def scored_postings(bags: DataFrame, corpus_size: Column | int = REFERENCE_CORPUS_SIZE,
                    df_table: DataFrame | None = None) -> DataFrame:
    """Bags joined with df and scored: adds ``tf``, ``df`` and ``score``."""
    dfs = df_table if df_table is not None else doc_frequency(bags)
    return (bags.join(dfs, "term")
            .withColumn("tf", term_frequency_col())
            .withColumn("score", raw_score(corpus_size)))


def counted_corpus_size(records: DataFrame) -> Column:
    """Number of records, as a scalar subquery evaluated once per query."""
    return records.select(F.count(F.lit(1))).scalar()


def vectors(scored: DataFrame, keys: Keys, sort_entries: bool = True) -> DataFrame:
    """Group scored postings into ``values: array<struct<string, value>>``.

    Entries are sorted by term, then score, so output is reproducible. The
    aggregation is partial on the map side; the size of one output row is the
    size of its vector, which for a name shared by many records grows with
    them.
    """
    entries = F.collect_list(F.struct(F.col("term").alias("string"), F.col("score").alias("value")))
    values = F.sort_array(entries) if sort_entries else entries
    return scored.groupBy(*keys).agg(values.alias("values"))
