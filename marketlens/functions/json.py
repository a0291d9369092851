"""Reading landed JSON bodies through VARIANT.

Bodies are parsed once with ``try_parse_json``: unreadable text becomes SQL
NULL, while the JSON literal ``null`` becomes a variant null.  VARIANT keeps
the difference between an absent key (SQL NULL from ``variant_get``) and an
explicit JSON null (``is_variant_null``), which typed ``from_json`` loses.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_body(body: Column | str) -> Column:
    """The whole text as one JSON value; null when anything follows the value.

    An object may repeat a key, the last value counts; the session is set to allow that.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    col = F.col(body) if isinstance(body, str) else body
    # The parser stops after a first complete value.  So the text is read as the first of two
    # elements; the second is the text's own hash, which no text can bring along.
    mark = F.xxhash64(col)
    parsed = F.try_parse_json(F.concat(F.lit("["), col, F.lit(","), mark.cast("string"), F.lit("]")))
    # As the element of an array the parsed text is computed once for both of its uses.
    return F.get(F.transform(F.array(parsed), lambda both: F.when(
        value(both, "$[1]", "bigint") == mark, member(both, "$[0]"))), F.lit(0))


def unreadable(body: Column | str) -> Column:
    """Body that is null, empty or not valid JSON."""
    return parse_body(body).isNull()


def json_array(v: Column, path: str = "$") -> Column:
    """Array of variants at ``path``; null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def member(v: Column, path: str) -> Column:
    """The variant at ``path``: SQL NULL when absent, a variant null when JSON null."""
    return F.variant_get(v, path, "variant")


def is_json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(member(v, path)), F.lit(False))


def value(v: Column, path: str, data_type: str) -> Column:
    """Typed value at ``path``; null when absent, JSON null or not convertible."""
    return F.try_variant_get(v, path, data_type)


def value_absent_as(v: Column, path: str, data_type: str, default) -> Column:
    """Typed value where an absent key means ``default`` and a JSON null stays null."""
    return F.when(member(v, path).isNull(), F.lit(default).cast(data_type)) \
        .otherwise(value(v, path, data_type))
