"""Strict, standards-compliant JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_FIELD = "_seal"


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse one JSON object as the struct type ``schema``.

    Returns null unless ``text`` is a single well-formed object whose declared fields all match the
    schema or are null or absent. ``from_json`` alone ignores trailing content after the closing brace,
    so the text is parsed in an array between two sentinel elements. The sentinels hold the text's hash,
    so input that closes the array early cannot forge them.
    """
    text_hash = F.xxhash64(text).cast("string")
    sentinel_parts = [F.lit(f'{{"{_SENTINEL_FIELD}":"'), text_hash, F.lit('"}')]
    wrapped_json = F.concat(
        F.lit('{"items":['),
        *sentinel_parts,
        F.lit(","),
        text,
        F.lit(","),
        *sentinel_parts,
        F.lit("]}"),
    )
    item_schema = f"{schema.removesuffix('>')}, {_SENTINEL_FIELD}: string>"

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        sentinels_match = (
            (F.array_size(items) == 3)
            & (F.get(items, 0)[_SENTINEL_FIELD] == text_hash)
            & (F.get(items, 2)[_SENTINEL_FIELD] == text_hash)
        )
        return F.when(
            parsed["damaged"].isNull() & sentinels_match,
            F.get(items, 1).dropFields(_SENTINEL_FIELD),
        )

    return let(
        F.from_json(
            wrapped_json,
            f"items array<{item_schema}>, damaged string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_payload,
    )


def is_present(value: Column) -> Column:
    """Check whether a variant field exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_value(value: Column) -> Column:
    """Extract a JSON number from a variant, returning null for any other type, including quoted numbers."""
    return F.to_json(value).try_cast("double")
