"""JSON parsing that accepts one whole JSON value and nothing else.

A parser stops at the end of the first value, so text after it would pass
unnoticed. The text is therefore read as one field of an object whose last field
is a hash of the text: a text that closes the object early, or adds fields to it,
leaves that field out or wrong.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _enclosed(text: Column) -> Column:
    return F.concat(F.lit('{"value":'), text, F.lit(',"end":'), F.xxhash64(text).cast("string"), F.lit("}"))


def _once(parsed: Column, body: Callable[[Column], Column]) -> Column:
    """``body(parsed)`` with ``parsed`` computed once."""
    return F.get(F.transform(F.array(parsed), body), F.lit(0))


def read_json(text: Column, kind: T.DataType) -> Column:
    """``struct<valid, value>``: whether ``text`` is one JSON value, and that value where it is of the given kind."""
    fields = T.StructType([T.StructField("value", kind), T.StructField("end", T.LongType())])
    return _once(F.from_json(_enclosed(text), fields, _STRICT), lambda found: F.struct(
        F.coalesce(found["end"] == F.xxhash64(text), F.lit(False)).alias("valid"),
        F.when(found["end"] == F.xxhash64(text), found["value"]).alias("value")))


def strict_variant(text: Column) -> Column:
    """The value that ``text`` holds, whatever its kind; null unless it is exactly one JSON value."""
    return _once(F.try_parse_json(_enclosed(text)), lambda found: F.when(
        F.try_variant_get(found, "$.end", "long") == F.xxhash64(text), F.variant_get(found, "$.value", "variant")))


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one valid JSON value of any kind."""
    return F.coalesce(read_json(text, T.StringType())["valid"], F.lit(False))


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once for each row, however many later steps and filters use it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))
