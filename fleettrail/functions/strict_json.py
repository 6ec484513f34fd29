"""Strict, type-preserving JSON parsing on top of `from_json`.

With a string map schema, `from_json` preserves member order and duplicate keys. However, it
ignores trailing text, does not distinguish `"1"` from `1`, and reformats numbers. To avoid this,
a regular expression first adds type markers to scalars: the string `"a"` becomes `":a"` and the
number `1.50` becomes `"1.50:"`. The first character of a *marked value* then identifies its type.
These functions accept and return *members*: maps from marked keys to marked values.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, array_to_struct, to_column, let

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# The closing quote is optional, and numbers only match after a separator, to keep the scan
# linear on malicious input. Malformed JSON is still malformed after marking.
_SCALAR_PATTERN = (
    rf'"({_STRING_BODY_PATTERN})"?|(?<=[\s:,\[])({_NUMBER_PATTERN})(?!\s*+:)'
)
_MARKED_SCALAR_PATTERN = rf'("):({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN}):"'

_MEMBERS_SCHEMA = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_object(text: ColumnOrName) -> Column:
    """Parse `text` into members, or return null unless it is exactly one JSON object."""
    # The parser only reaches the sentinel object if the input has no trailing text. The input
    # cannot forge the sentinel, because all of its own keys are marked.
    wrapped = F.concat(
        F.lit("["),
        F.regexp_replace(text, _SCALAR_PATTERN, '"$2:$1"'),
        F.lit(',{"end":0}]'),
    )
    return let(
        F.from_json(wrapped, f"array<{_MEMBERS_SCHEMA}>", _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            (F.size(parsed) == 2) & F.get(parsed, 1)["end"].isNotNull(),
            F.get(parsed, 0),
        ),
    )


def is_null_document(text: ColumnOrName) -> Column:
    return to_column(text).rlike(r"\A[ \t\r\n]*+null[ \t\r\n]*+\z")


def get_members(
    members: Column, names: Iterable[str], *, any_case: bool = False
) -> Column:
    """Return an array of the marked values for `names`, with null for each missing key.

    For duplicate keys, the last value is used. The result is null if `members` is null.
    """
    lookup_keys = F.lit([":" + (name.lower() if any_case else name) for name in names])

    def reverse_entries(member_map: Column) -> Column:
        keys = (
            F.transform(F.map_keys(member_map), F.lower)
            if any_case
            else F.map_keys(member_map)
        )
        values = F.transform(
            F.map_values(member_map), lambda value: F.coalesce(value, F.lit("null"))
        )
        return F.struct(
            F.reverse(keys).alias("keys"), F.reverse(values).alias("values")
        )

    def look_up_values(entries: Column) -> Column:
        keys, values = entries["keys"], entries["values"]
        matched_values = F.transform(
            lookup_keys,
            lambda name: F.get(values, (F.array_position(keys, name) - 1).cast("int")),
        )
        return F.when(keys.isNotNull(), matched_values)

    return let(let(members, reverse_entries), look_up_values)


def get_string_members(members: Column, fields: Mapping[str, str]) -> Column:
    """Extract a struct using `fields`, which maps struct fields to case-insensitive JSON keys.

    Return null unless every selected member is absent, null or a string.
    """

    def parse_strings(values: Column) -> Column:
        return F.when(
            F.forall(values, is_optional_string), F.transform(values, as_string)
        )

    return array_to_struct(
        let(get_members(members, fields.values(), any_case=True), parse_strings), fields
    )


def drop_members(members: Column, names: Iterable[str]) -> Column:
    """Drop members whose key is in `names`, ignoring case."""
    excluded_keys = [":" + name.lower() for name in names]
    return F.map_filter(members, lambda name, _: ~F.lower(name).isin(excluded_keys))


def member_names(members: Column) -> Column:
    """Return the sorted, distinct keys in their original form."""
    return F.array_sort(F.array_distinct(F.transform(F.map_keys(members), as_string)))


def is_missing(value: Column) -> Column:
    """Check whether the value is absent or JSON null."""
    return value.isNull() | (value == "null")


def is_optional_string(value: Column) -> Column:
    return is_missing(value) | value.startswith(":")


def is_object(value: Column) -> Column:
    return value.startswith("{")


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def as_object(value: Column) -> Column:
    """Return the members of a JSON object, or null for any other value."""
    return F.when(is_object(value), F.from_json(value, _MEMBERS_SCHEMA))


def as_objects(value: Column) -> Column:
    """Parse an array of objects or nulls into member maps; return null for any other value."""
    return F.when(
        value.startswith("["), F.from_json(value, f"array<{_MEMBERS_SCHEMA}>")
    )


def as_text(value: Column) -> Column:
    """Return a string's content or any other value's JSON text; null if the value is missing."""
    return (
        F.when(value.startswith(":"), F.substr(value, F.lit(2)))
        .when(value.endswith(":"), F.substring_index(value, ":", 1))
        .when(~is_missing(value), _unmark(value))
    )


def serialize_members(members: Column) -> Column:
    """Serialize members as JSON text without the enclosing braces; null if there are none."""

    def serialize_member(member: Column) -> Column:
        value = F.coalesce(member["value"], F.lit("null"))
        is_marked = value.startswith(":") | value.endswith(":")
        value_json = F.when(is_marked, _quote(value)).otherwise(value)
        return F.concat(_quote(member["key"]), F.lit(":"), value_json)

    return let(
        F.transform(F.map_entries(members), serialize_member),
        lambda parts: F.when(F.size(parts) > 0, _unmark(F.array_join(parts, ","))),
    )


def serialize_object(fields: Mapping[str, str]) -> Column:
    """Serialize columns as a JSON object under the mapped keys, keeping nulls and microseconds."""
    renamed_cols = [F.col(source).alias(name) for source, name in fields.items()]
    return F.to_json(F.struct(*renamed_cols), _WRITE_OPTIONS)


def _quote(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _unmark(marked_json: Column) -> Column:
    return F.regexp_replace(marked_json, _MARKED_SCALAR_PATTERN, "$1$2$3")
