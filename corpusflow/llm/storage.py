"""Cutting lineage by written tables in the folder all executors share."""

from __future__ import annotations

from corpusflow.sources.tables import stored

__all__ = ["stored"]
