"""Verify column expressions against hand-written expected values and Python's built-in parsers."""

import html
import json
from datetime import date, datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.builders import create_dataframe, session_settings
from tests.comparison import rows
from txwatch.functions import json_objects, money, text, times

NAN, INFINITY = float("nan"), float("inf")


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_dataframe(spark, enumerate(values), f"place int, value {data_type}")
    results = dict(rows(df.select("place", function(col("value")))))
    return [results[index] for index in range(len(results))]


def assert_maps(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(request, spark):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parses_iso_timestamps(spark, any_zone):
    valid = {
        "2025-03-05": datetime(2025, 3, 5),
        "2025-03-05T10:15": datetime(2025, 3, 5, 10, 15),
        "2025-03-05T10:15+01:00": datetime(2025, 3, 5, 9, 15),
        " 2025-03-05 10:00:00 ": datetime(2025, 3, 5, 10),
        "2025-03-05T10:00:00+02:00": datetime(2025, 3, 5, 8),
        "2025-03-05T10:00:00-0530": datetime(2025, 3, 5, 15, 30),
        "2025-03-05T10:00:00.123456789Z": datetime(2025, 3, 5, 10, 0, 0, 123456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    malformed = [None, "", "now", "2025", "10:15", "1741600000000", "17/03/2025 09:41"]
    out_of_range = [
        "2025-02-30T10:15:00Z",
        "2025-03-05T25:00:00",
        "2025-03-05T10:00:00+25:00",
    ]
    assert_maps(
        spark, times.parse_iso_time, valid | dict.fromkeys(malformed + out_of_range)
    )


def test_parses_watchlist_timestamps(spark, any_zone):
    valid = dict.fromkeys(
        ["09-Mar-2025 02:03:09", "09-MAR-2025 02:03:09", "09-mar-2025 02:03:09"],
        datetime(2025, 3, 9, 2, 3, 9),
    )
    malformed = [
        None,
        "9-Mar-2025 02:03:09",
        "09-March-2025 02:03:09",
        "09-Mar-2025 02:03:09 ",
    ]
    out_of_range = [
        "31-Feb-2025 01:02:03",
        "09-Mar-2025 24:00:00",
        "09-Xyz-2025 01:02:03",
    ]
    assert_maps(
        spark, times.parse_listing_time, valid | dict.fromkeys(malformed + out_of_range)
    )


def test_dates_and_formatted_timestamps_use_utc(spark, any_zone):
    timestamps = ["2025-03-10T00:30:00.25Z", "1969-12-31T23:59:59.5Z"]
    dates = apply_column_function(
        spark, lambda value: times.utc_date(times.parse_iso_time(value)), timestamps
    )
    formatted = apply_column_function(
        spark,
        lambda value: times.format_utc_timestamp(times.parse_iso_time(value)),
        timestamps,
    )
    assert dates == [date(2025, 3, 10), date(1969, 12, 31)]
    assert formatted == ["2025-03-10 00:30:00.25 UTC", "1969-12-31 23:59:59.5 UTC"]


def test_formats_amounts_to_two_decimals_rounded_half_up(spark):
    cases = {
        1234.5: "1234.50 USD",
        2.675: "2.68 USD",
        -0.005: "-0.01 USD",
        12345678.5: "12345678.50 USD",
        1e40: f"1{'0' * 40}.00 USD",
        **dict.fromkeys([None, NAN, INFINITY, -0.001], "0.00 USD"),
    }
    assert_maps(
        spark, lambda value: money.format_amount(value, lit(None)), cases, "double"
    )


def test_totals_are_exact_in_cents_and_skip_non_finite_values(spark):
    amounts = [(0.1,)] * 1000 + [(None,), (NAN,), (INFINITY,), (-INFINITY,)]
    df = create_dataframe(spark, amounts, "amount double")
    assert rows(df.agg(money.total("amount"), money.mean("amount"))) == [(100.0, 0.1)]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = Random(1)
    fragments = [
        b"a",
        "é".encode(),
        "€".encode(),
        b"\xff",
        b"\xc3",
        b"\xe2\x82",
        b"\x80",
        b"\xf0\x9f",
    ]
    values = [b"".join(rng.choices(fragments, k=size % 6)) for size in range(300)]
    expected = [value.decode(errors="replace") for value in values]
    assert apply_column_function(spark, text.decode_utf8, values, "binary") == expected


def test_html_escaping_is_reversible_and_leaves_no_markup(spark):
    values = ["<b>Tom & 'Jo'</b>", '"&amp;"', ""]
    escaped = apply_column_function(spark, text.escape_html, values)
    assert [html.unescape(value) for value in escaped] == values
    assert not set("<>\"'") & set("".join(escaped))


def test_upper_case_ignores_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert_maps(
            spark, text.upper_case, {"très critique": "TRÈS CRITIQUE", "maß": "MASS"}
        )
    finally:
        locale.setDefault(original_locale)


def test_object_members_preserves_literals_and_keeps_last_duplicate_key(spark):
    line = (
        '{"a": 1, "b": 1.50, "c": {"z": [1e3, "n1"], "y": true}, "a": "s", "d": null}'
    )
    [members] = apply_column_function(spark, json_objects.object_members, [line])
    assert [tuple(member.values()) for member in members] == [
        ("b", "number", "1.50"),
        ("c", "struct", '{"z":[1e3,"n1"],"y":true}'),
        ("a", "string", "s"),
        ("d", "null", None),
    ]


def test_rejects_input_that_is_not_a_single_valid_json_object(spark):
    # Synthetic, deliberately malformed lines.
    malformed = [
        "",
        "null",
        "[{}]",
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}{}',
        '{"a": "x"},{}',
    ]
    malformed += [
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": 01}',
        "{1: 2}",
        '{"a": "\t"}',
        r'{"a": "\q"}',
    ]
    assert_maps(spark, json_objects.object_members, dict.fromkeys(malformed))
    assert not any(
        apply_column_function(
            spark, lambda value: json_objects.has_only_strings(value, "a"), malformed
        )
    )


_TEXTS = st.text(alphabet='ab1-:,"\\{}[] \néns', max_size=4)
_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | _TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXTS, children, max_size=3),
    max_leaves=4,
)
_OBJECTS = st.dictionaries(st.sampled_from("ab") | _TEXTS, _VALUES, max_size=3)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(objects=st.lists(_OBJECTS, min_size=40, max_size=40))
def test_json_objects_round_trip(spark, objects):
    def round_trip_and_classify(value):
        serialized = json_objects.members_to_json(json_objects.object_members(value))
        has_only_strings = json_objects.has_only_strings(value, "ab")
        return struct(serialized.alias("text"), has_only_strings.alias("is_plain"))

    for original, result in zip(
        objects,
        apply_column_function(spark, round_trip_and_classify, map(json.dumps, objects)),
        strict=True,
    ):
        assert json.loads(result["text"]) == original
        field_checks = [
            k in ("a", "b") and isinstance(v, str | None) for k, v in original.items()
        ]
        assert result["is_plain"] == (bool(field_checks) and all(field_checks))
