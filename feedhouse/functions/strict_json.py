"""Strict JSON parsing that rejects malformed documents instead of returning partial results."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, size, when
from pyspark.sql.types import ArrayType, DataType, StructType

from feedhouse.functions.arrays import let
from feedhouse.schemas import TEXT, record

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random so that producers cannot forge it. Round-trips exactly as a string, bigint or double.
_SENTINEL = 2**52 + secrets.randbits(52)
_WRAPPER_KEY = f"values_{_SENTINEL}"


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse ``text``, returning null unless it is one well-formed JSON value matching ``schema``.

    Keys outside the schema are ignored and missing ones are null. ``from_json`` alone would return
    partial results for a truncated document and ignore trailing content. To detect both, the text
    is wrapped in an array followed by a sentinel, and accepted only if the parsed array holds
    exactly those two elements. Input that closes the array early can neither forge the sentinel
    nor reopen the array. The schema's first leaf field holds the sentinel, so it must be a string
    or a 64-bit number.
    """
    wrapper = record(**{_WRAPPER_KEY: ArrayType(schema)}, rejected=TEXT)
    wrapped_text = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f",{_sentinel_json(schema)}]}}")
    )
    parsed = from_json(
        wrapped_text,
        wrapper,
        {**STANDARD_JSON, "columnNameOfCorruptRecord": "rejected"},
    )

    def unwrap_if_valid(result: Column) -> Column:
        values = result[_WRAPPER_KEY]
        has_sentinel = _first_leaf(get(values, 1), schema).try_cast("long") == _SENTINEL
        is_valid = result["rejected"].isNull() & (size(values) == 2) & has_sentinel
        return when(is_valid, get(values, 0))

    return let(parsed, unwrap_if_valid)


def _sentinel_json(schema: DataType) -> str:
    if isinstance(schema, StructType):
        return f"{{{json.dumps(schema[0].name)}:{_sentinel_json(schema[0].dataType)}}}"
    if isinstance(schema, ArrayType):
        return f"[{_sentinel_json(schema.elementType)}]"
    return str(_SENTINEL)


def _first_leaf(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        return _first_leaf(value[schema[0].name], schema[0].dataType)
    if isinstance(schema, ArrayType):
        return _first_leaf(get(value, 0), schema.elementType)
    return value
