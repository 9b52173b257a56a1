"""Helpers for string columns that may contain any JSON type or malformed JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.text import (
    WHITESPACE,
    first_non_empty,
    has_content,
    null_to_empty,
)

# Whitespace that the JSON spec allows around a value.
JSON_WHITESPACE = " \t\n\r"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_json_columns(
    df: DataFrame, columns: Sequence[str], trim_chars: str = WHITESPACE
) -> DataFrame:
    """Strip ``trim_chars`` from the given columns and parse each once for use with :class:`JsonColumn`.

    Spark's parser ignores trailing content after the first value. Each string is therefore parsed
    as ``[text, checksum]``: it holds exactly one value only if the checksum is the second element.
    Duplicate keys resolve to the last value. Spark only supports this through a session config that
    must still be set when the plan executes, so the config is enabled and never restored.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    df = df.withColumns({name: F.btrim(name, F.lit(trim_chars)) for name in columns})
    df = df.withColumns(
        {
            f"{name}_json": F.expr(
                f"try_parse_json(concat('[', {name}, ',', xxhash64({name}), ']'))"
            )
            for name in columns
        }
    )
    unwrap = "IF(try_variant_get({0}_json, '$[1]', 'bigint') = xxhash64({0}), try_variant_get({0}_json, '$[0]'), NULL)"
    return df.withColumns(
        {f"{name}_json": F.expr(unwrap.format(name)) for name in columns}
    )


class JsonColumn:
    """Lenient accessors for a column parsed by :func:`parse_json_columns`. They never raise on bad data."""

    def __init__(self, name: str):
        self._text = F.col(name)
        self._value = F.col(f"{name}_json")

    def members(self) -> Column:
        """Return a JSON object as a map, or null for any other type."""
        return get_variant_map(self._value)

    def shape(self) -> Column:
        """Return the value's JSON type, or ``missing``, ``blank`` or ``invalid``."""
        first_char = F.substring(self._text, 1, 1)
        return (
            F.when(self._text.isNull(), "missing")
            .when(~has_content(self._text), "blank")
            .when(self._value.isNull(), "invalid")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char == '"', "string")
            .when(first_char == "n", "null")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    def item_count(self, path: str = "$") -> Column:
        """Return the length of the array at ``path``, or 0 for any other type."""
        return F.coalesce(F.array_size(get_variant_array(self._value, path)), F.lit(0))

    def key_count(self) -> Column:
        """Return the number of keys in an object, or 0 for any other type."""
        return F.greatest(F.size(get_variant_map(self._value)), F.lit(0))

    def size(self) -> Column:
        """Return the array length, object key count or string length, or 0 for any other type."""
        string_length = F.coalesce(
            F.length(F.try_variant_get(self._value, "$", "string")), F.lit(0)
        )
        return (
            F.when(self._text.startswith("["), self.item_count())
            .when(self._text.startswith('"'), string_length)
            .otherwise(self.key_count())
        )

    def text(self, path: str) -> Column:
        """Return the string at ``path``, or null if missing. Other types are serialized as compact JSON."""
        is_object = get_variant_map(self._value, path).isNotNull()
        ordered_json = F.to_json(self._members_as_written(path))
        return F.when(is_object, ordered_json).otherwise(
            F.try_variant_get(self._value, path, "string")
        )

    def display_name(self, path: str) -> Column:
        """Return the string at ``path``, never null. For a language map, prefer English, then the first entry."""
        translations = self._members_as_written(path)
        preferred_name = first_non_empty(
            get_variant_string(self._value, f"{path}.en"),
            get_variant_string(F.get(F.map_values(translations), 0)),
        )
        is_object = get_variant_map(self._value, path).isNotNull()
        return null_to_empty(
            F.when(is_object, preferred_name).otherwise(
                get_variant_string(self._value, path)
            )
        )

    def first_contact(self) -> Column:
        """Return the first contact in an array of strings or ``{"value": ...}`` objects, never null."""

        def extract_contact(item: Column) -> Column:
            return F.when(
                get_variant_map(item).isNotNull(),
                null_to_empty(get_variant_string(item, "$.value")),
            ).otherwise(get_variant_string(item))

        return null_to_empty(
            F.get(
                F.array_compact(
                    F.transform(get_variant_array(self._value), extract_contact)
                ),
                0,
            )
        )

    def _members_as_written(self, path: str) -> Column:
        """Parse the object at ``path`` from the raw text to preserve key order, since variants sort their keys."""
        return F.from_json(F.get_json_object(self._text, path), "map<string,variant>")


def get_variant_map(variant: Column, path: str = "$") -> Column:
    """Extract the object at ``path`` as a map, or null for any other type."""
    return F.try_variant_get(variant, path, "map<string,variant>")


def get_variant_array(variant: Column, path: str = "$") -> Column:
    """Extract the array at ``path``, or null for any other type."""
    return F.try_variant_get(variant, path, "array<variant>")


def get_variant_string(variant: Column, path: str = "$") -> Column:
    """Extract the string at ``path``, or null for any other type."""
    is_string = (
        F.schema_of_variant(F.try_variant_get(variant, path, "variant")) == "STRING"
    )
    return F.when(is_string, F.try_variant_get(variant, path, "string"))
