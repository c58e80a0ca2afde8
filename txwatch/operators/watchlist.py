"""Parse watchlist file lines into normalized entries and report on data quality."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_contains_key,
    map_from_entries,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from txwatch.functions.columns import evaluate_once
from txwatch.functions.json_objects import (
    has_only_strings,
    members_to_json,
    object_members,
    blank_out_strings,
)
from txwatch.functions.text import is_not_blank, upper_case
from txwatch.functions.times import parse_listing_time
from txwatch.schemas import WATCHLIST_ENTRY_SCHEMA

_TEXT_COLUMN = "line_text"
_BYTE_ORDER_MARK = "\ufeff"
# Objects and arrays are stored as JSON in string columns.
_COLUMN_TYPES = {"long": LongType(), "double": DoubleType(), "boolean": BooleanType()}
# Column names reserved by the typed table or its storage layer.
_RESERVED_COLUMNS = ("", "source_file", "_rescued_data", "version", "write")
# Entry fields that are upper-cased during normalization.
_CASE_INSENSITIVE_FIELDS = ("watchlist_id", "status", "risk_level", "action")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` and add the entry fields, `_rescued_data` and `is_object`.

    No data is dropped: unknown fields, entry fields that hold an object or array, and the text of
    corrupt lines all go into `_rescued_data`, a JSON object that is null if there are none.
    """
    fast_path_entry = col("plain")
    members = col("members")
    field_pairs = transform(
        F.filter(members, _is_known_scalar), lambda m: struct(m["name"], m["text"])
    )
    parsed = (
        lines.withColumn(
            "plain",
            evaluate_once(
                when(
                    _is_fast_path_line(),
                    from_json(_TEXT_COLUMN, WATCHLIST_ENTRY_SCHEMA),
                )
            ),
        )
        .withColumn(
            "members",
            evaluate_once(
                when(isnull(fast_path_entry), object_members(_line_without_bom()))
            ),
        )
        .withColumn("fields", map_from_entries(field_pairs))
        .withColumn(
            "strays", F.filter(members, lambda member: ~_is_known_scalar(member))
        )
    )
    is_object = isnotnull(fast_path_entry) | isnotnull(members)
    return parsed.select(
        *(
            coalesce(fast_path_entry[name], try_element_at("fields", lit(name))).alias(
                name
            )
            for name in WATCHLIST_ENTRY_SCHEMA.names
        ),
        _rescued_data(is_object),
        is_object.alias("is_object"),
        *lines.columns,
    )


def project_watchlist(lines: DataFrame) -> DataFrame:
    """Return one raw entry per non-blank line, with its rescued data and `source_file`."""
    entries = parse_lines(lines.filter(is_not_blank(_line_without_bom())))
    return entries.select(*WATCHLIST_ENTRY_SCHEMA.names, "_rescued_data", "source_file")


def normalize_watchlist(entries: DataFrame) -> DataFrame:
    """Upper-case the id and the labels and parse `effective_from`. No row is dropped."""
    normalized_cols = {name: upper_case(name) for name in _CASE_INSENSITIVE_FIELDS}
    return entries.withColumns(
        {**normalized_cols, "effective_from": parse_listing_time("effective_from")}
    )


def explode_rescued_data(lines: DataFrame) -> DataFrame:
    """Return one row per unknown field, mistyped field and corrupt line."""

    def build_issue(name: Column, kind: Column, text: Column) -> Column:
        return struct(
            name.alias("field_name"), kind.alias("kind"), text.alias("value_text")
        )

    def build_field_issue(member: Column) -> Column:
        kind = when(_is_known_field(member["name"]), "MISTYPED").otherwise("UNKNOWN")
        return build_issue(member["name"], kind, member["text"])

    issues = coalesce(
        transform(
            F.filter("members", lambda member: ~_is_known_scalar(member)),
            build_field_issue,
        ),
        array(build_issue(lit(""), lit("BROKEN"), col(_TEXT_COLUMN))),
    )
    slow_path_lines = _with_members(
        lines.filter(is_not_blank(_line_without_bom()) & ~_is_fast_path_line())
    )
    return slow_path_lines.select("file_name", "line_number", inline(issues))


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each top-level field, inferring the narrowest type that holds all its values."""
    line_template = when(
        _is_fast_path_line(), blank_out_strings(_TEXT_COLUMN)
    ).otherwise(col(_TEXT_COLUMN))
    template_counts = lines.groupBy(line_template.alias(_TEXT_COLUMN)).count()
    members = _with_members(template_counts).select("count", inline("members"))
    value_type = _value_type(col("kind"), col("text"))
    profile = members.groupBy(col("name").alias("field_name")).agg(
        sort_array(collect_set(value_type)).alias("types"),
        expr("sum(count) AS line_count"),
        expr("sum(if(kind = 'null', count, 0)) AS null_count"),
    )
    inferred_type = (
        when(size("types") == 1, get("types", 0))
        .when(col("types") == lit(["double", "long"]), "double")
        .otherwise("string")
    )
    return profile.select(
        "field_name",
        inferred_type.alias("inferred_type"),
        "line_count",
        "null_count",
        _is_known_field(col("field_name")).alias("is_known"),
    )


def typed_entries(lines: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse each non-blank line into `source_file`, `_rescued_data` and a typed column per field.

    `column_types` comes from `profile_fields`. Reserved names are prefixed with underscores.
    """
    members = col("members")
    type_map = _map_literal(column_types)

    def coerce_member_kind(member: Column) -> Column:
        is_string_column = ~try_element_at(type_map, member["name"]).isin(
            *_COLUMN_TYPES
        )
        return member.withField(
            "kind", when(is_string_column, "string").otherwise(member["kind"])
        )

    def should_rescue(member: Column) -> Column:
        is_known_null = (member["kind"] == "null") & map_contains_key(
            type_map, member["name"]
        )
        return ~is_known_null & ~_matches_column_type(member, type_map)

    entries = _with_members(lines.filter(is_not_blank(_line_without_bom()))).withColumn(
        "strays", F.filter(members, should_rescue)
    )
    metadata_cols = ["source_file", _rescued_data(isnotnull(members))]
    if not column_types:
        return entries.select(*metadata_cols)
    schema = StructType()
    output_names = ["source_file", "_rescued_data"]
    for name, column_type in column_types.items():
        schema.add(name, _COLUMN_TYPES.get(column_type, StringType()))
    used_names = set(_RESERVED_COLUMNS)
    for name in column_types:
        while name.lower() in used_names:
            name = f"_{name}"
        used_names.add(name.lower())
        output_names.append(name)
    valid_members = transform(
        F.filter(members, lambda member: _matches_column_type(member, type_map)),
        coerce_member_kind,
    )
    typed_cols = inline_outer(array(from_json(members_to_json(valid_members), schema)))
    return entries.select(*metadata_cols, typed_cols).toDF(*output_names)


def typing_counts(lines: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count the values that `typed_entries` parses and rescues, per field.

    Corrupt lines are counted under a null field name.
    """
    type_map = _map_literal(column_types)
    member = col("member")
    corrupt_placeholder = expr(
        "array(struct(string(NULL) AS name, 'line' AS kind, string(NULL) AS text))"
    )
    values = _with_members(lines.filter(is_not_blank(_line_without_bom()))).select(
        explode(coalesce("members", corrupt_placeholder)).alias("member")
    )
    return (
        values.filter("member.kind != 'null'")
        .groupBy(member["name"].alias("field_name"))
        .agg(
            count_if(_matches_column_type(member, type_map)).alias("typed_count"),
            count_if(~_matches_column_type(member, type_map)).alias("rescued_count"),
        )
        .withColumn("column_type", try_element_at(type_map, "field_name"))
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Count the lines in each file that are blank, corrupt, incomplete or have rescued fields."""
    is_entry = col("is_object")
    is_blank = ~is_not_blank(_line_without_bom())
    return (
        normalize_watchlist(parse_lines(lines))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_blank).alias("blank_count"),
            count_if(is_entry).alias("entry_count"),
            count_if(~is_entry & ~is_blank).alias("broken_count"),
            count_if(is_entry & isnotnull("_rescued_data")).alias("rescued_count"),
            count_if(is_entry & isnull("watchlist_id")).alias("missing_id_count"),
            count_if(is_entry & isnull("effective_from")).alias("missing_time_count"),
            F.min("effective_from").alias("first_effective"),
            F.max("effective_from").alias("last_effective"),
        )
    )


def listed_cards(watchlist: DataFrame) -> DataFrame:
    """Return the distinct ids of a normalized watchlist as `card_number`, with `is_listed` true."""
    ids = watchlist.filter("watchlist_id IS NOT NULL").selectExpr(
        "watchlist_id AS card_number"
    )
    return ids.distinct().withColumn("is_listed", lit(True))


def _line_without_bom() -> Column:
    """Strip the leading byte-order mark, which can also appear mid-file after concatenation."""
    return ltrim(col(_TEXT_COLUMN), lit(_BYTE_ORDER_MARK))


def _rescued_data(is_object: Column) -> Column:
    corrupt_record = to_json(struct(col(_TEXT_COLUMN).alias("_corrupt_record")))
    rescued_fields = when(size("strays") > 0, members_to_json(col("strays")))
    return (
        when(is_object, rescued_fields).otherwise(corrupt_record).alias("_rescued_data")
    )


def _value_type(kind: Column, text: Column) -> Column:
    is_long = text.rlike(r"^-?\d+$") & isnotnull(text.try_cast("long"))
    number_type = when(is_long, "long").otherwise("double")
    return when(kind == "number", number_type).when(kind != "null", kind)


def _matches_column_type(member: Column, type_map: Column) -> Column:
    column_type = try_element_at(type_map, member["name"])
    kind = member["kind"]
    is_compatible = (
        when(column_type == "string", kind.isin("string", "number", "boolean"))
        .when(column_type == "double", kind == "number")
        .otherwise(column_type == _value_type(kind, member["text"]))
    )
    return coalesce(is_compatible, lit(False))


def _map_literal(mapping: Mapping[str, str]) -> Column:
    return from_json(lit(json.dumps(mapping)), "map<string, string>")


def _is_fast_path_line() -> Column:
    """Check whether a line has no fields to rescue or convert, which is the common case."""
    return has_only_strings(_TEXT_COLUMN, WATCHLIST_ENTRY_SCHEMA.names)


def _with_members(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "members", evaluate_once(object_members(_line_without_bom()))
    )


def _is_known_field(name: Column) -> Column:
    return name.isin(WATCHLIST_ENTRY_SCHEMA.names)


def _is_known_scalar(member: Column) -> Column:
    return _is_known_field(member["name"]) & ~member["kind"].isin("struct", "array")
