"""JSON access for the text columns that carry JSON (event metadata, feed payloads)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

METADATA_FIELDS = ("campaign_id", "subject", "url", "agent")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, kind: str) -> Column:
    """The JSON object that ``text`` holds, read as ``kind`` (a struct or map type); null for anything else.

    A parser stops at the end of the first value.  Read as the first of an array's two elements,
    a value with other text behind it breaks the array or changes its length."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{kind}>", _STRICT)
    return F.when(F.size(pair) == 2, F.get(pair, F.lit(0)))


def metadata_struct(text: Column, fields: Sequence[str] = METADATA_FIELDS) -> Column:
    """Parse event metadata once into a struct of its string fields.

    Fields are null when the text is null or no valid JSON object, and when the key is
    missing or its value is no string.  JSON escapes are decoded.
    """
    found = json_object(text, f"struct<{', '.join(f'{f}: variant' for f in fields)}>")

    def string(field: str) -> Column:
        value = found.getField(field)
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    return F.struct(*[string(f).alias(f) for f in fields])


def json_keys(text: Column) -> Column:
    """Top-level keys of a JSON object, null when the text is not one."""
    return F.map_keys(json_object(text, "map<string, variant>"))


def is_json_object(text: Column) -> Column:
    """True when the text is a valid JSON object and nothing else, false otherwise, null for null text."""
    return F.when(text.isNotNull(), json_keys(text).isNotNull())
