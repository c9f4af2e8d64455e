"""Text encodings of cleaned statement rows.

Publishing and key-value export render every field as text: dates as
``YYYY-MM-DD``, numbers as plain decimal text without an exponent that reads
back to the same value, infinite durations as ``Infinity``.  Decoding is the
inverse, done with Spark's JSON and variant functions so it stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.schema import CLEAN_SCHEMA

INFINITY = float("inf")
ROW_WIDTH = len(CLEAN_SCHEMA.fields)

# Reasons a message value is not a statement row.
NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
NOT_ROW = "not_row"


def _trim_zeros(decimal_text: Column) -> Column:
    """``12.50`` to ``12.5`` and ``12.00`` to ``12.0``."""
    trimmed = F.rtrim(decimal_text, F.lit("0"))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


# Spark's text of a float or double with an exponent: sign, one digit, point,
# digits, ``E`` and the exponent.
EXPONENT_TEXT = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _expand_exponent(text: Column) -> Column:
    """``3.5716E7`` to ``35716000.0`` and ``1.5E-3`` to ``0.0015``: the
    mantissa's digits shifted by the exponent, padded with zeros."""
    sign = F.regexp_extract(text, EXPONENT_TEXT, 1)
    raw_digits = F.concat(F.regexp_extract(text, EXPONENT_TEXT, 2), F.regexp_extract(text, EXPONENT_TEXT, 3))
    stripped = F.rtrim(raw_digits, F.lit("0"))
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    exponent = F.regexp_extract(text, EXPONENT_TEXT, 4).cast("int")
    whole_width = exponent + 1
    whole = F.when(exponent >= 0, F.rpad(digits, whole_width, "0")).otherwise(F.lit("0"))
    rest = F.when(
        exponent >= 0, F.substring(digits, whole_width + 1, F.length(digits))
    ).otherwise(F.concat(F.repeat(F.lit("0"), -exponent - 1), digits))
    fraction = F.when(rest == "", F.lit("0")).otherwise(rest)
    return F.concat(sign, whole, F.lit("."), fraction)


def number_text(col: Column) -> Column:
    """Shortest decimal text of a finite float or double, without an exponent
    (``3.5716E7`` becomes ``35716000.0``; both zeros are ``0.0``);
    ``Infinity``, ``-Infinity`` and ``NaN`` for the special values.

    A value with at most two decimals (every money amount) is written from a
    two-decimal cast that converts back to the same value, with trailing zeros
    trimmed; below 10^18 two-decimal values are further apart than doubles, so
    that text is the shortest.  Any other value uses Spark's shortest text,
    with an exponent expanded into plain digits.
    """
    cents = col.try_cast("decimal(20,2)")
    text = col.cast("string")
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(col), F.lit("NaN"))
        .when(col == F.lit(INFINITY), F.lit("Infinity"))
        .when(col == F.lit(-INFINITY), F.lit("-Infinity"))
        .when(col == F.lit(0), F.lit("0.0"))
        .when(cents.cast("double") == col.cast("double"), _trim_zeros(cents.cast("string")))
        .when(text.contains("E"), _expand_exponent(text))
        .otherwise(text)
    )


def field_text(name: str, dtype: T.DataType) -> Column:
    """One cleaned field as text; NULL stays NULL."""
    col = F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return number_text(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def row_json_array(schema: T.StructType = CLEAN_SCHEMA) -> Column:
    """A JSON array of a row's fields as strings, in column order, NULL as ''."""
    return F.to_json(F.array(*[F.coalesce(field_text(f.name, f.dataType), F.lit("")) for f in schema.fields]))


def is_json_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else: it can stand as a single element of an array and as a
    single member of an object."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit(',"e":0}')))
    return F.coalesce(alone & (keys == F.array(F.lit("v"), F.lit("e"))), F.lit(False))


def decode_row_array(value: Column, width: int = ROW_WIDTH) -> Column:
    """Decode a message value into ``struct(fields array<string>, reason)``.

    A value decodes when it is valid UTF-8 JSON holding an array of ``width``
    strings, or a JSON string whose text is such an array (a payload encoded
    twice).  Otherwise ``fields`` is NULL and ``reason`` says why.
    """
    text = value.cast("string")
    parsed = F.try_parse_json(text)
    again = F.try_variant_get(parsed, "$", "string")
    inner = F.when(
        F.schema_of_variant(parsed) == "STRING", F.when(is_json_value(again), F.try_parse_json(again))
    ).otherwise(parsed)
    # An object that repeats a key is JSON, though it can't be parsed to a variant.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    repeats_key = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict)["v"].isNotNull()
    is_json = is_json_value(text) & (parsed.isNotNull() | (text.contains("{") & repeats_key))
    strings = F.try_variant_get(inner, "$", "array<string>")
    # A JSON null element is not a string, though the array's schema says STRING.
    is_row = (
        (F.schema_of_variant(inner) == "ARRAY<STRING>")
        & (F.array_size(strings) == width)
        & (F.array_size(F.array_compact(strings)) == width)
    )
    reason = (
        F.when(value.isNull(), F.lit(NOT_JSON))
        .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
        .when(~is_json, F.lit(NOT_JSON))
        .when(F.coalesce(is_row, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(NOT_ROW))
    )
    return F.struct(F.when(reason.isNull(), strings).alias("fields"), reason.alias("reason"))


def typed_fields(fields: Column, schema: T.StructType = CLEAN_SCHEMA) -> list[Column]:
    """Typed columns from an array of field texts: ``''`` becomes NULL and a
    field that does not parse to its type becomes NULL."""
    out = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        text = F.when(raw != "", raw)
        if isinstance(f.dataType, T.StringType):
            out.append(text.alias(f.name))
        else:
            out.append(text.try_cast(f.dataType).alias(f.name))
    return out
