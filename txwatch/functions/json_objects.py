"""Strict parsing of strings that should each contain exactly one JSON object.

`from_json` alone is too permissive for a raw feed: it ignores trailing content and reformats
numbers that it reads into string fields (1.50 becomes 1.5). These expressions fix both problems
without leaving the JVM.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    regexp_replace,
    rlike,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SPACE = r"[ \t\r\n]*+"
_COLON = f"{_SPACE}:{_SPACE}"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Each match is anchored to the end of the previous one, so neither can begin inside a string.
_NEXT_STRING = rf'\G([^"]*+)"({_STRING_BODY})"'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?!\s*:)'
_TAGGED_TOKEN = rf'(")s({_STRING_BODY}")|"n([^"]*+)"'


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse the text with `schema`; return null unless it is exactly one JSON object.

    The schema must have at least one string field. String fields preserve numbers, booleans and
    nested values as written. Input is parsed twice only if it may contain such a value, or an
    unquoted NaN or Infinity, which is not valid JSON.
    """
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    non_string_fields = (
        re.escape(name) for name in schema.names if name not in string_fields
    )
    after_string_field = "".join(f'(?<!"{name}")' for name in non_string_fields)
    irregular_value_pattern = (
        rf'"(?:{_COLON}(?:[\[{{NI+]|-I)|{after_string_field}{_COLON}[-\d])'
    )
    needs_normalization = rlike(text, lit(irregular_value_pattern))

    def coerce_string_field(member: Column) -> Column:
        should_coerce = member["name"].isin(string_fields) & (member["kind"] != "null")
        return member.withField(
            "kind", when(should_coerce, "string").otherwise(member["kind"])
        )

    normalized = members_to_json(transform(object_members(text), coerce_string_field))
    text = col(text) if isinstance(text, str) else text
    return _parse_single_object(
        when(needs_normalization, normalized).otherwise(text), schema, string_fields[0]
    )


def has_only_strings(text: Column | str, names: Iterable[str]) -> Column:
    """Check that the text is a JSON object with only keys from `names` and string or null values.

    This is much cheaper than `object_members`, which is then needed only for rows that fail.
    """
    name_pattern = "|".join(map(re.escape, names))
    member_pattern = rf'{_SPACE}"(?:{name_pattern})"{_SPACE}:{_SPACE}(?:{_VALID_STRING}|null){_SPACE}'
    return rlike(
        text, lit(rf"^{_SPACE}\{{{member_pattern}(?:,{member_pattern})*+\}}{_SPACE}\z")
    )


def blank_out_strings(text: Column | str) -> Column:
    """Replace string values with empty strings in an object that passes `has_only_strings`."""
    return regexp_replace(text, f":{_SPACE}{_VALID_STRING}", ':""')


def object_members(text: Column | str) -> Column:
    """Return the top-level members in source order, or null unless the text is one JSON object.

    Each member is a struct of `name`, `kind` (string, number, boolean, struct, array or null) and
    `text`: a string's content, a number or boolean as written, or nested JSON without
    whitespace. For duplicate keys, the last value is kept.
    """
    # Prefix every string with s, and quote every number with the prefix n. These type tags
    # preserve both the type and the original text of each value through the parser.
    tagged = regexp_replace(text, _NEXT_STRING, '$1"s$2"')
    tagged = regexp_replace(tagged, _NEXT_NUMBER, '$1"n$2"')
    pairs = map_entries(
        _parse_single_object(tagged, MapType(StringType(), StringType()), "seal")
    )
    return transform(_bind_once(pairs, _deduplicate_keys), _parse_member)


def members_to_json(members: Column) -> Column:
    """Serialize members returned by `object_members` as a JSON object."""

    def serialize_member(member: Column) -> Column:
        value = when(member["kind"] == "string", _quote_json_string(member["text"]))
        value = coalesce(value, member["text"], lit("null"))
        return concat(_quote_json_string(member["name"]), lit(":"), value)

    return concat(
        lit("{"), array_join(transform(members, serialize_member), ","), lit("}")
    )


def _parse_single_object(text: Column, schema: DataType, string_field: str) -> Column:
    """Parse one JSON object, returning null if there is trailing content.

    The text is wrapped in an array, followed by a sentinel object containing its hash. Trailing
    content then makes the array malformed, changes its length, or fails the hash check.
    """
    # Spark only accepts a quoted "NaN" as a number if unquoted NaN is also allowed.
    allow_nan = str(isinstance(schema, StructType)).lower()
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": allow_nan}

    def parse(text: Column) -> Column:
        checksum = xxhash64(text).cast("string")
        wrapped = concat(
            lit("["), text, lit(f',{{"{string_field}":"'), checksum, lit('"}]')
        )

        def unwrap_if_valid(items: Column) -> Column:
            is_valid = (size(items) == 2) & (get(items, 1)[string_field] == checksum)
            return when(is_valid, get(items, 0))

        return _bind_once(
            from_json(wrapped, ArrayType(schema), options), unwrap_if_valid
        )

    return _bind_once(text, parse)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound to a lambda variable so that it is evaluated only once."""
    return get(transform(array(value), func), 0)


def _deduplicate_keys(pairs: Column) -> Column:
    def is_last_occurrence(pair: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(pairs["key"], index + 2, size(pairs)), pair["key"]
        )

    all_distinct = size(array_distinct(pairs["key"])) == size(pairs)
    return when(all_distinct, pairs).otherwise(F.filter(pairs, is_last_occurrence))


def _parse_member(pair: Column) -> Column:
    value = pair["value"]
    tag = substring(value, 1, 1)
    kind = (
        when(tag == "s", "string")
        .when(tag == "n", "number")
        .when(tag == "{", "struct")
        .when(tag == "[", "array")
        .when(isnotnull(value), "boolean")
        .otherwise("null")
    )
    text = when(tag.isin("s", "n"), _strip_type_tag(value)).otherwise(
        regexp_replace(value, _TAGGED_TOKEN, "$1$2$3")
    )
    return struct(
        _strip_type_tag(pair["key"]).alias("name"),
        kind.alias("kind"),
        text.alias("text"),
    )


def _strip_type_tag(text: Column) -> Column:
    return substr(text, lit(2))


def _quote_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))
