"""Output formats: vector text lines, vector JSON, record JSON, JSON typing."""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corpusflow.functions.text import col_of

# Ship this module's Python code to executors with the UDF itself, so the
# package need not be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def java_double_string(x: float) -> str:
    """Render a double the way Java's ``Double.toString`` does (JDK 19+).

    The digits are the shortest decimal that reads back to the same double
    (Python's ``repr`` finds it). Magnitudes in [1e-3, 1e7) print as plain
    decimals with at least one fractional digit; others print as
    ``d.dddE<exp>``.
    """
    if 1e-3 <= x < 1e7:
        text = repr(x)
        if len(text) > 6:  # only shorter fractions can have a single digit, where Java may choose two
            return text
    return _composed(x)


def _composed(x: float) -> str:
    """:func:`java_double_string` put together from its digits, for any double."""
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp_text = repr(abs(x)).partition("e")
    int_part, _, frac_part = mantissa.partition(".")
    all_digits = int_part + frac_part
    significant = all_digits.lstrip("0")
    exponent = (len(significant) - 1) + (int(exp_text or 0) - len(frac_part))
    digits = significant.rstrip("0") or "0"
    if len(digits) == 1:
        digits = _two_digit_choice(abs(x), digits, exponent)
    if -3 <= exponent < 7:
        if exponent >= 0:
            whole = digits[:exponent + 1].ljust(exponent + 1, "0")
            frac = digits[exponent + 1:] or "0"
            return f"{sign}{whole}.{frac}"
        return f"{sign}0.{'0' * (-exponent - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def _two_digit_choice(x: float, digit: str, exponent: int) -> str:
    """Java prints at least two significant digits' worth of precision.

    When the shortest form has one digit, Java picks the two-digit decimal
    closest to the exact binary value among those that read back to ``x``.
    """
    exact = Decimal(x)
    best, best_err = digit, None
    base = int(digit) * 10
    for cand in range(max(base - 9, 10), min(base + 10, 100)):
        value = Decimal(cand).scaleb(exponent - 1)
        if float(value) != x:
            continue
        err = abs(value - exact)
        if best_err is None or err < best_err:
            best, best_err = str(cand).rstrip("0") if cand % 10 == 0 else str(cand), err
    return best


@F.pandas_udf(StringType())
def _java_double_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or pd.isna(v) else java_double_string(float(v)))


def java_double(c: Column | str) -> Column:
    """Column version of :func:`java_double_string` (Arrow-batched)."""
    return _java_double_udf(col_of(c))


def name_or_null(name: Column | str) -> Column:
    """The article name, or the text ``null`` for a null name."""
    return F.coalesce(col_of(name), F.lit("null"))


def vector_line(name: Column | str, entry_texts: Column | str) -> Column:
    """``(name,[e1,e2,...])`` from an array of rendered ``(term,score)`` entries."""
    return F.concat(F.lit("("), name_or_null(name), F.lit(",["),
                    F.array_join(col_of(entry_texts), ","), F.lit("])"))


def entry_text(term: Column | str, score_text: Column | str) -> Column:
    """``(term,score)`` with no spaces or escaping."""
    return F.concat(F.lit("("), col_of(term), F.lit(","), col_of(score_text), F.lit(")"))


def vector_json(name: Column | str, values: Column | str) -> Column:
    """``{"docName": name, "values": [{"string": t, "value": s}, ...]}``.

    The name is escaped as JSON requires; a null name is written as the
    string ``"null"``, as the store has always received it.
    """
    return F.to_json(F.struct(name_or_null(name).alias("docName"), col_of(values).alias("values")))


def json_items(values: Column | str) -> Column:
    """The items of an array as JSON, without its brackets."""
    text = F.to_json(col_of(values))
    return F.substring(text, F.lit(2), F.length(text) - 2)


def vector_json_of_items(name: Column | str, items: Column | str) -> Column:
    """:func:`vector_json` from an array of :func:`json_items` texts."""
    head = F.to_json(F.struct(name_or_null(name).alias("docName")))
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"values":['),
                    F.array_join(col_of(items), ","), F.lit("]}"))


def wrapped(text: Column) -> Column:
    """``{"body": <text>, "end": 1}`` around a JSON text."""
    return F.concat(F.lit('{"body":'), text, F.lit(',"end":1}'))


def is_complete_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value; false for null.

    JSON readers ignore what follows the value they were asked for. Text after
    it would have to close an array of one item and also go on as an object,
    which no text does.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.from_json(wrapped(text), "end int")["end"] == 1
    return F.coalesce(alone & followed, F.lit(False))


def json_type(raw: Column | str) -> Column:
    """JSON type of a text value: null, string, number, boolean, array,
    object, or ``invalid`` when the text is not one complete JSON value.

    The first character of a complete value tells its type."""
    text = col_of(raw)
    first = F.substring(F.ltrim(F.translate(text, "\t\r\n", "   ")), 1, 1)
    return (F.when(~is_complete_json(text), "invalid")
            .when(first == "n", "null").when(first == '"', "string").when(first.isin("t", "f"), "boolean")
            .when(first == "[", "array").when(first == "{", "object").otherwise("number"))


def json_type_of_variant(v: Column) -> Column:
    """JSON type name of a variant value; a missing value counts as null."""
    kind = F.schema_of_variant(v)
    typed = (F.when(F.is_variant_null(v), F.lit("null"))
             .when(kind == "STRING", F.lit("string"))
             .when(kind == "BOOLEAN", F.lit("boolean"))
             .when(kind.startswith("ARRAY"), F.lit("array"))
             .when(kind.startswith("OBJECT"), F.lit("object"))
             .otherwise(F.lit("number")))
    return F.when(v.isNull(), "null").otherwise(typed)
