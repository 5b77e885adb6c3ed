"""Strict JSON parsing on top of ``from_json``.

By default ``from_json`` accepts single quotes and ``NaN``, ignores content after the first value,
and returns partial results for a truncated document. Such responses must be rejected rather than
partially loaded. This module wraps the document in an array between two random sentinels. The
parser must consume the whole input, any error invalidates the result, and a document that closes
the array early fails the sentinel check.
"""

import json
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, from_json, get, lit, size, when
from pyspark.sql.types import ArrayType, DataType, StructType

from feedtide.schemas import TEXT, build_schema

STANDARD_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL = uuid4().hex


def try_parse(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as a struct, string or string array. See `succeeded` and `parsed_value`."""
    if isinstance(schema, StructType):
        schema = build_schema(schema, _seal=TEXT)
        sentinel = json.dumps({"_seal": _SENTINEL})
    else:
        sentinel = json.dumps(
            [_SENTINEL] if isinstance(schema, ArrayType) else _SENTINEL
        )
    wrapper_schema = build_schema(values=ArrayType(schema), error=TEXT)
    wrapped_json = concat(lit(f'{{"values":[{sentinel},'), text, lit(f",{sentinel}]}}"))
    return from_json(
        wrapped_json,
        wrapper_schema,
        {**STANDARD_SYNTAX, "columnNameOfCorruptRecord": "error"},
    )


def succeeded(parse_result: Column) -> Column:
    """Check that the input was exactly one JSON value that fully conforms to the schema."""
    values = parse_result["values"]
    has_start_sentinel, has_end_sentinel = (
        get(values, index).cast(TEXT).contains(_SENTINEL) for index in (0, 2)
    )
    is_complete = (
        parse_result["error"].isNull()
        & (size(values) == 3)
        & has_start_sentinel
        & has_end_sentinel
    )
    return coalesce(is_complete, lit(False))


def parsed_value(parse_result: Column) -> Column:
    """Return the parsed value, or null if parsing failed."""
    return when(succeeded(parse_result), get(parse_result["values"], 1))


def is_valid(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value of any type."""
    return succeeded(try_parse(text, TEXT))
