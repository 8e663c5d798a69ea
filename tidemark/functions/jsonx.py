"""JSON expressions for messages that carry a post encoded once or twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unwrap_json_string(value: Column) -> Column:
    """The JSON text inside a message.

    A message whose first non-blank character is a quote holds a JSON string whose content
    is JSON; its content is returned unescaped, or null if the string is cut off or text follows it. Any other message is returned as it is, so an
    object encoded once is parsed only once.
    """
    content = F.when(is_complete_json(value), F.get_json_object(value, "$"))
    return F.when(value.rlike(r'^\s*"'), content).otherwise(value)


def is_complete_json(value: Column) -> Column:
    """True when the text is exactly one JSON value: not cut off, and nothing after it.

    ``from_json`` alone accepts both: it returns the fields read before a text ends inside a
    nested object, and ignores what follows the first value.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))


def parse_complete(value: Column, schema: StructType | str) -> Column:
    """Parse a complete JSON object into a struct; any other text gives null."""
    return F.when(is_complete_json(value), F.from_json(value, schema))


def parse_object(value: Column, schema: StructType) -> Column:
    """Parse a message encoded once or twice into a struct; null unless it is complete JSON."""
    return parse_complete(unwrap_json_string(value), schema)


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add the parsed value as column ``name``, computed once per row.

    The value is bound through a one-element explode. Filters on its fields then stay above
    the parse instead of being pushed below it, where the optimizer would repeat the parse
    once per referenced field.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def is_json_object(value: Column) -> Column:
    """True when the text is one complete JSON object; false for other JSON, bad JSON, null."""
    return F.coalesce(F.json_object_keys(value).isNotNull(), F.lit(False)) & is_complete_json(value)


def has_top_level_key(value: Column, key: str) -> Column:
    """True when the text is a JSON object with the top-level key ``key``."""
    return F.coalesce(F.array_contains(F.json_object_keys(value), key), F.lit(False)) & is_complete_json(value)


def encode_twice(fields: list[Column]) -> Column:
    """Encode a struct of fields as a JSON object, then encode that text as a JSON string.

    Null fields are written as null rather than left out. The outer encoding turns the object
    text into a JSON string literal by way of a variant, which escapes quotes and backslashes.
    """
    inner = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.to_json(inner.cast("variant"))
