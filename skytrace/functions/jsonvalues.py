"""Typed, lenient extraction of JSON values held in Spark VARIANT columns.

Messages and snapshot vectors arrive as JSON whose values may have the wrong
type: quoted numbers, text where a number belongs, arrays in a text field.
Each value is taken only when its JSON type fits the target column, and
anything else becomes null instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON text that holds an integer, and one that holds a decimal number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# First characters of a JSON number.
_DIGIT_START = ["-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9"]
# Characters JSON allows around a value.
JSON_SPACE = "[ \\t\\n\\r]*"


# A JSON string: no raw control characters, quotes only as escapes.
JSON_STRING = r'"(?:[^"\\\x00-\x1F]|\\.)*+"'
# What a JSON object may hold besides strings, from its opening brace on.
JSON_REST = r"^[ \t\n\r]*\{[ \t\n\r{}\[\]:,0-9.eE+\-truefalsn]*$"


def is_single_object(text: Column) -> Column:
    """Whether the whole text (JSON white space aside) is one JSON object.

    A byte-order mark, truncation, trailing text, arrays, scalars, empty text,
    single-quoted strings and raw control characters in strings are not.
    Between "[" and "]" one complete value makes a one-element array, and with
    ",0" after it one of two; text after the value breaks one of these.
    """
    strict = F.regexp_like(F.regexp_replace(text, JSON_STRING, "0"), F.lit(JSON_REST))
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == F.lit(2)
    return F.coalesce(strict & one & two, F.lit(False))


def parse_with_schema(text: Column, schema: T.StructType) -> tuple[Column, Column]:
    """Parse text that must be exactly one JSON object with an explicit schema.

    Returns ``(record, ok)``: the parsed struct (VARIANT fields keep each
    value's JSON type) and whether the text is kept.
    """
    record = F.from_json(text, schema)
    return record, is_single_object(text) & record.isNotNull()


def kind(v: Column) -> Column:
    """JSON type name of a VARIANT value (STRING, BIGINT, DECIMAL(..), ...)."""
    return F.schema_of_variant(v)


def as_array(v: Column) -> Column:
    """The VARIANT as an array of VARIANT values; null when it is no array."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_parts(v: Column, name: str) -> list[Column]:
    """The value and its compact JSON text, as two columns to compute once.

    Callers select these in their own projection and then type them with
    :func:`typed_value`, so the text is built once per value however many
    rules look at it.
    """
    return [v.alias(f"{name}__v"), F.to_json(v).alias(f"{name}__j")]


def typed_value(
    name: str, dtype: T.DataType, containers_as_text: bool = True, arrays_only: bool = False
) -> Column:
    """Lenient conversion of one JSON value (see :func:`json_parts`) to ``dtype``.

    * text: JSON strings as is; arrays and objects as compact JSON text
      (when ``containers_as_text``; only arrays when ``arrays_only``);
      anything else null.
    * integers: numbers whose value is integral, or strings holding an
      integer.
    * doubles: numbers, or strings holding a number.
    * booleans: ``true`` and ``false`` only.

    The JSON type is read from the first character of the compact text.
    """
    v, j = F.col(f"{name}__v"), F.col(f"{name}__j")
    first = F.substring(j, 1, 1)
    is_text = first == F.lit('"')
    is_number = first.isin(*_DIGIT_START)
    text = F.variant_get(v, "$", "string")
    if isinstance(dtype, T.StringType):
        if arrays_only:
            return F.when(first == F.lit("["), j)
        out = F.when(is_text, text)
        if containers_as_text:
            out = out.when(first.isin("[", "{"), j)
        return out
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        target = dtype.simpleString()
        d = j.try_cast("double")
        return (
            F.when(is_number & F.regexp_like(j, F.lit(INTEGER_TEXT)), j.try_cast(target))
            .when(is_number & (d == F.floor(d)), F.try_variant_get(v, "$", "decimal(38,0)").try_cast(target))
            .when(is_text & F.regexp_like(text, F.lit(INTEGER_TEXT)), text.try_cast(target))
        )
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(is_number, j.try_cast("double")).when(
            is_text & F.regexp_like(text, F.lit(NUMBER_TEXT)), text.try_cast("double")
        )
    if isinstance(dtype, T.BooleanType):
        return F.when(j == F.lit("true"), F.lit(True)).when(j == F.lit("false"), F.lit(False))
    raise TypeError(f"unsupported type {dtype}")


def json_double(v: Column) -> Column:
    """A single VARIANT as a double by the lenient rules (inside lambdas)."""
    j = F.to_json(v)
    text = F.variant_get(v, "$", "string")
    first = F.substring(j, 1, 1)
    return F.when(first.isin(*_DIGIT_START), j.try_cast("double")).when(
        (first == F.lit('"')) & F.regexp_like(text, F.lit(NUMBER_TEXT)), text.try_cast("double")
    )


def json_long(v: Column) -> Column:
    """A single VARIANT as a BIGINT by the lenient rules."""
    j = F.to_json(v)
    text = F.variant_get(v, "$", "string")
    first = F.substring(j, 1, 1)
    d = j.try_cast("double")
    return (
        F.when(first.isin(*_DIGIT_START) & F.regexp_like(j, F.lit(INTEGER_TEXT)), j.try_cast("bigint"))
        .when(
            first.isin(*_DIGIT_START) & (d == F.floor(d)),
            F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"),
        )
        .when((first == F.lit('"')) & F.regexp_like(text, F.lit(INTEGER_TEXT)), text.try_cast("bigint"))
    )
