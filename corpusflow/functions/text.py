"""Tokenizers and text expressions, all evaluated inside the JVM.

Two tokenizers exist, as in the word-count and TF-IDF jobs:

* words: maximal runs of ASCII letters, digits and ``_``; case kept.
* terms: maximal runs of ASCII letters and digits of length 3 or more,
  then ``A-Z`` mapped to ``a-z``.

Every character outside those ASCII classes cuts, so accented, Cyrillic,
full-width and Kelvin-sign characters never become part of a token. Only
``A-Z`` is lowercased: the mapping is a plain ``translate`` applied before
matching, which cannot turn a non-ASCII character into an ASCII letter the
way Unicode lowercasing does (the Kelvin sign lowercases to ``k``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# Java regular expressions used by the tokenizers.
WORD_PATTERN = "[A-Za-z0-9_]+"
TERM_PATTERN = "[a-z0-9]{3,}"
MIN_TERM_LENGTH = 3

# Fixed corpus size the original TF-IDF jobs use whatever their input.
REFERENCE_CORPUS_SIZE = 18828

# Java's whitespace class, used for blank and padded checks.
BLANK_PATTERN = r"^\s*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Map ``A-Z`` to ``a-z`` and leave every other character alone."""
    return F.translate(col_of(c), UPPER, LOWER)


def words(text: Column | str) -> Column:
    """Array of words of ``text`` in text order; null text gives ``[]``."""
    return F.regexp_extract_all(F.coalesce(col_of(text), F.lit("")), F.lit(WORD_PATTERN), 0)


def terms(text: Column | str, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Array of lowercase terms of ``text`` in text order; null gives ``[]``."""
    pattern = TERM_PATTERN if min_length == MIN_TERM_LENGTH else f"[a-z0-9]{{{min_length},}}"
    lowered = ascii_lower(F.coalesce(col_of(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


def terms_of(text: str) -> list[str]:
    """The terms of one text that is not in a table."""
    return re.findall(TERM_PATTERN, text.translate(str.maketrans(UPPER, LOWER)))


def is_blank(c: Column | str) -> Column:
    """True when the string is empty or only white space (null stays null)."""
    return col_of(c).rlike(BLANK_PATTERN)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def group_of_name(doc_name: Column | str) -> Column:
    """Newsgroup of an article name: the part before the first ``/``.

    Null when the name has no ``/`` or the part before it is empty.
    """
    name = col_of(doc_name)
    pos = F.instr(name, "/")
    return F.when(pos > 1, F.substring(name, F.lit(1), pos - 1))


def generation(rev: Column | str) -> Column:
    """Revision generation: the integer before ``-`` in ``_rev``."""
    digits = F.regexp_extract(col_of(rev), r"^([0-9]+)-", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
