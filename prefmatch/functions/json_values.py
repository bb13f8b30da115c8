"""Typed access to JSON documents with arbitrary content.

Documents are parsed to Spark's variant type, which preserves each value's JSON type. This distinguishes a missing
key from a JSON null, and the array ``["a"]`` from the string ``'["a"]'``.

The variant parser rejects valid documents that have duplicate keys or exceed its limits on strings, numbers, keys
and nesting. Rejected documents fall back to ``from_json`` without those limits, with equivalent results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VariantType

from prefmatch.functions.conditions import null_as_false

# Accept only standard JSON, with no size limits.
JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"
_FALSE_OR_ZERO_PATTERN = r"\A(?:false|-?0(?:\.0++)?(?:E[+-]?[0-9]++)?)\z"

# The key length limit is not configurable. The pattern matches a long key, or otherwise captures a whole string.
_LONG_KEY_THRESHOLD = 10_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_KEY_OR_STRING_PATTERN = rf'"(?:{_JSON_CHAR_PATTERN}{{{_LONG_KEY_THRESHOLD},}}+(?="\s*+:)|((?:[^"\\]++|\\.)*+))"'


def is_single_json_object(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in an
    array followed by its checksum, which is parsed as the second element only if there is no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_checksum":'), checksum.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped_json, "array<struct<_checksum: bigint>>", JSON_OPTIONS
    )
    return null_as_false(
        text.rlike(r"\A\s*\{") & (F.get(elements, 1)["_checksum"] == checksum)
    )


def blank_long_keys(text: Column) -> Column:
    """Replace oversized JSON keys with the empty string. Such keys are far longer than any that is queried."""
    return F.when(
        F.octet_length(text) > _LONG_KEY_THRESHOLD,
        F.regexp_replace(text, _LONG_KEY_OR_STRING_PATTERN, '"$1"'),
    ).otherwise(text)


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct of typed ``fields`` and their source variants.

    ``schema_ddl`` describes a struct of strings, string arrays and nested structs. A value of the wrong type becomes
    null, or its JSON text if a string is expected. ``fields`` is null unless the text is exactly one object.
    For duplicate keys, the last value is used.
    """
    checksum = F.xxhash64(text)
    variant = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get(variant, "$[1]", "bigint") == checksum
    fallback_text = blank_long_keys(text)
    schema = _with_variant_leaves(DataType.fromDDL(schema_ddl))
    # Keep the conditions nested: if combined, Spark evaluates common subexpressions for all rows, not just rejected ones.
    leaves = F.when(
        variant.isNull(),
        F.when(
            is_single_json_object(fallback_text),
            F.from_json(fallback_text, schema, JSON_OPTIONS),
        ),
    )
    typed_fields = F.when(
        is_single_value, F.try_variant_get(variant, "$[0]", schema_ddl)
    ).otherwise(leaves.try_cast(schema_ddl))
    return F.struct(
        typed_fields.alias("fields"), variant.alias("variant"), leaves.alias("leaves")
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return VariantType()
    return StructType(
        [
            StructField(field.name, _with_variant_leaves(field.dataType))
            for field in data_type
        ]
    )


class JsonValue:
    """A string field of a parsed object. The variant is inspected only when the text alone is ambiguous."""

    def __init__(self, parsed: str, path: str):
        self.text = F.col(f"{parsed}.fields.{path}")
        value = F.try_variant_get(f"{parsed}.variant", f"$[0].{path}", "variant")
        self._kind = F.schema_of_variant(F.coalesce(value, f"{parsed}.leaves.{path}"))

    def scalar(self) -> Column:
        """Return a string, number or boolean as text, and null for any other type."""
        return F.when(
            ~F.substring(self.text, 1, 1).isin("[", "{") | (self._kind == "STRING"),
            self.text,
        )

    def unless_false_or_zero(self) -> Column:
        """Return the value as text, or null for ``false`` and numeric zero. The strings ``"false"`` and ``"0"`` are kept."""
        return F.when(
            ~self.text.rlike(_FALSE_OR_ZERO_PATTERN) | (self._kind == "STRING"),
            self.text,
        )

    def whole_number(self) -> Column:
        """Parse a 64-bit integer written as ``3`` or ``"3"``. Return null for anything else, including ``3.0``."""
        is_integer = self.text.rlike(_INTEGER_PATTERN) & self._kind.isin(
            "BIGINT", "STRING"
        )
        return F.when(is_integer, self.text.try_cast("bigint"))

    def loose_number(self) -> Column:
        """Cast a number or decimal string to double. JSON null and ``""`` become 0, and anything else becomes null."""
        is_numeric = self.text.rlike(_DECIMAL_PATTERN) | (self._kind == "DOUBLE")
        return F.when(is_numeric, self.text.try_cast("double")).when(
            (self.text == "") | (self._kind == "VOID"), 0.0
        )
