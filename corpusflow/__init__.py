"""corpusflow: term statistics over document-store exports on Spark.

The package turns raw article exports, change feeds, paged view reads and
plain-text folders into word counts, TF-IDF postings and document vectors.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole chain.

Layout:

* ``functions`` - column expressions (tokenizers, JSON typing, formats).
* ``operators`` - table operators (TF-IDF, vectors, change merging, ...).
* ``sources``   - readers for tables, folders, view dumps, view page logs and
  the document store data source.
* ``plans``     - named jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the feed-driven jobs.
"""

__all__ = ["session"]
