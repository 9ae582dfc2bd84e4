"""Readers: Parquet tables, folders of files, view dumps, view page logs and
the document-store data source."""
