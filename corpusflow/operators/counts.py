"""Word counting (the word-count job and its variants)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import words


def count_words(lines: DataFrame, text_col: str = "value", keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., word, frequency`` over every row of ``lines``.

    Words keep case, digits and ``_``; every other character cuts. The count
    is aggregated partially in each task before the shuffle by word.
    """
    tokens = lines.select(*keys, F.explode(words(text_col)).alias("word"))
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("frequency"))


def word_frequency_json(counts: DataFrame) -> DataFrame:
    """``word, record_json`` with the record ``{"word": w, "frequency": f}``."""
    return counts.select("word", F.to_json(F.struct("word", "frequency")).alias("record_json"))
