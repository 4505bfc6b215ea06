"""Parse a JSON object's top-level fields together with their JSON types.

Spark can parse an object into a map of strings, but that makes ``21.5`` and ``"21.5"`` identical.
Its variant type distinguishes them, but rejects the unquoted ``NaN`` that producers emit. Instead,
every string literal is prefixed with a one-letter tag before parsing, so that a value's first
character identifies its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    from_json,
    get,
    lit,
    map_entries,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

STRICT_JSON = {"allowSingleQuotes": "false"}

_STRING_TAG = "s"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+)"'


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1"')


def _strip_tag(value: Column) -> Column:
    return substr(value, lit(len(_STRING_TAG) + 1))


def _infer_json_type(value: Column) -> Column:
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def may_have_nonstandard_infinity(text: Column) -> Column:
    """Check whether ``text`` may contain ``+INF``, ``-INF`` or ``+Infinity``.

    Spark parses these unquoted tokens as numbers, but we treat them as invalid.
    """
    return text.contains("INF") | text.contains("+Inf")


def parse_tagged_object(text: Column) -> Column:
    """Parse ``text`` into a map of tagged strings, or null if it is not a JSON object."""
    has_nonstandard_infinity = may_have_nonstandard_infinity(
        text
    ) & may_have_nonstandard_infinity(regexp_replace(text, _STRING_LITERAL, ""))
    return when(
        ~has_nonstandard_infinity,
        from_json(_tag_strings(text), "map<string,string>", STRICT_JSON),
    )


def is_string_field(tagged_fields: Column, name: str) -> Column:
    return tagged_fields[_STRING_TAG + name].startswith(_STRING_TAG)


def get_raw_scalar(text: Column, name: str) -> Column:
    """Extract a top-level string or number field, keeping numbers exactly as written in ``text``."""
    quoted_json = regexp_replace(text, rf"{_STRING_LITERAL}|([-+.\w]+)", '"$1$2"')
    return from_json(quoted_json, "map<string,string>", STRICT_JSON)[name]


def parse_field_types(text: Column) -> Column:
    """Return an array of (name, type) in source order, or null if ``text`` is not a JSON object."""
    return transform(
        map_entries(parse_tagged_object(text)),
        lambda entry: struct(
            _strip_tag(entry["key"]).alias("name"),
            _infer_json_type(entry["value"]).alias("type"),
        ),
    )


def parse_typed_fields(text: Column) -> Column:
    """Extend ``parse_field_types`` with each ``value``: string content, or JSON text otherwise."""
    values = map_values(from_json(text, "map<string,string>", STRICT_JSON))
    return zip_with(
        parse_field_types(text),
        values,
        lambda field, value: field.withField("value", value),
    )


def get_last_field(fields: Column, name: str, ignore_case: bool = False) -> Column:
    """Return the last field called ``name``, or null if there is none.

    ``name`` must contain only letters. Case-insensitive matching applies to ASCII only.
    """

    def matches_name(field: Column) -> Column:
        return (
            field["name"].rlike(rf"(?i)\A{name}\z")
            if ignore_case
            else field["name"] == name
        )

    return try_element_at(F.filter(fields, matches_name), lit(-1))


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate ``fields`` by name, keeping the last occurrence."""

    def is_last_occurrence(field: Column, index: Column) -> Column:
        later_names = F.slice(fields["name"], index + 2, size(fields))
        return ~array_contains(later_names, field["name"])

    has_duplicates = size(array_distinct(fields["name"])) < size(fields)
    return when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(fields)


def unwrap_single_object(text: Column) -> Column:
    """Extract the object from a single-element JSON array; return any other text unchanged."""
    elements = from_json(text, "array<string>", STRICT_JSON)
    is_wrapped = text.rlike(r"\A\s*\[\s*\{") & (size(elements) == 1)
    return when(is_wrapped, get(elements, 0)).otherwise(text)
