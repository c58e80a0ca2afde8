"""Tests for message and watchlist file ingestion. All corrupt input is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import to_json, at, entry, create_dataframe, line, message, payment
from tests.comparison import assert_same_rows, rows
from txwatch import tables as stored
from txwatch.operators import audits
from txwatch.operators.quality import Expectation, expect_or_drop, rule_counts
from txwatch.plans import intake, stages
from txwatch.schemas import PAYMENT_SCHEMA, WATCHLIST_ENTRY_SCHEMA
from txwatch.streaming import layers, progress
from txwatch.streaming.typed_watchlist import ingest_typed_watchlist

ID_FIELDS_JSON = '"transaction_id": "T", "customer_id": "C", "merchant_id": "M"'


def test_type_mismatch_nulls_only_the_affected_field(spark, tables):
    tables.add(
        "card_messages",
        message(
            f'{{"amount": "12.5", "is_international": "true", "card_number": "", {ID_FIELDS_JSON}}}'
        ),
        message(
            f'{{"amount": "Infinity", "card_number": 4000000000000001, "x": [], {ID_FIELDS_JSON}}}'
        ),
        message(
            f'{{"amount": {{"a": 1}}, "card_number": ["7"], "Status": "OK", {ID_FIELDS_JSON}}}'
        ),
        message(
            f'{{"amount": -3, "is_international": true,\n"card_number": " c ", {ID_FIELDS_JSON}}}'
        ),
    )
    cleaned_df = intake.clean_transactions(spark, tables.folder)
    assert_same_rows(
        rows(cleaned_df, "card_number", "amount", "is_international", "status"),
        [
            ("", None, None, None),
            ("4000000000000001", float("inf"), None, None),
            ('["7"]', None, None, None),
            (" c ", -3.0, True, None),
        ],
    )


def test_rule_counts_accumulate_across_runs_and_include_dropped_rows(
    spark, tables, warehouse
):
    for value in (payment(amount=0.0), payment(card_number=None), "not JSON"):
        tables.add("card_messages", message(value))
        intake.clean_transactions(spark, tables.folder, warehouse.root)
    counters = dict(rows(progress.counters(warehouse), "counter", "value"))
    assert counters["valid_amount.passed"] == 1
    assert counters["valid_amount.failed"] == 2
    assert counters["valid_card_number.failed"] == 2
    assert counters["valid_merchant_id.failed"] == 1
    assert rows(warehouse.read(stored.PAYMENTS), "amount") == [(0.0,)]


def test_quarantine_replay_applies_only_lossless_repairs(spark, tables, warehouse):
    def build_payload(card: str, field_name: str = "card_number") -> str:
        return f'{{"{field_name}" : "{card}", "city": "\\"AMOUNT\\": Amount", {ID_FIELDS_JSON}}}'

    unrecoverable = [
        f"[{build_payload('one')}, {build_payload('of two')}]",
        f"[[{build_payload('nested')}]]",
        build_payload("cut off")[:-1],
        build_payload("no such field", "card"),
        "[]",
        None,
    ]
    batches = [
        [build_payload("valid"), f" [\n{build_payload('wrapped')}] ", *unrecoverable],
        [
            build_payload("misspelt", "Card_Number"),
            f"[{build_payload('both', 'CARD_NUMBER')}]",
        ],
        [],
    ]
    for batch in batches:
        tables.add("card_messages", *map(message, batch))
        recovered_df = intake.quarantine_replay(spark, tables.folder, warehouse.root)
    assert rows(recovered_df, "card_number", "repair") == [
        ("both", "UNWRAPPED"),
        ("misspelt", "RECASED"),
        ("wrapped", "UNWRAPPED"),
    ]
    assert set(rows(recovered_df, "city")) == {('"AMOUNT": Amount',)}


def test_recovered_payments_match_originals(spark, tables):
    payments = generate_edge_case_tables(seed=3)["card_payments"][:100]
    payloads = [{name: row[name] for name in PAYMENT_SCHEMA.names} for row in payments]
    malformed = [[payload] for payload in payloads[:50]]
    malformed += [
        {name.title(): value for name, value in row.items()} for row in payloads[50:]
    ]
    tables.add("card_messages", *(message(to_json(value)) for value in malformed))
    recovered_df = intake.quarantine_replay(spark, tables.folder)
    assert_same_rows(
        rows(recovered_df, *PAYMENT_SCHEMA.names), (row.values() for row in payloads)
    )


def test_applies_custom_expectations(spark):
    df = create_dataframe(spark, [(1,), (5,), (None,)], "n int")
    rules = [
        Expectation("positive", "n > 0", "drop"),
        Expectation("small", "n < 3", "warn"),
    ]
    assert rows(expect_or_drop(df, rules)) == [(1,), (5,)]
    counts = rows(rule_counts(df, rules))
    assert counts == [("positive", "drop", 2, 1), ("small", "warn", 1, 2)]
    with pytest.raises(ValueError, match="drop or warn"):
        Expectation("positive", "n > 0", "ignore")


def expected_entry(text: str) -> tuple[list, dict | None]:
    """Return a line's expected entry fields and rescued data, using Python's JSON parser."""
    try:
        fields = json.loads(text)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return [None] * len(WATCHLIST_ENTRY_SCHEMA), {"_corrupt_record": text}
    known_fields = {
        name: value if isinstance(value, str | None) else json.dumps(value)
        for name, value in fields.items()
        if name in WATCHLIST_ENTRY_SCHEMA.names and not isinstance(value, list | dict)
    }
    rescued_fields = {
        name: value for name, value in fields.items() if name not in known_fields
    }
    return [
        known_fields.get(name) for name in WATCHLIST_ENTRY_SCHEMA.names
    ], rescued_fields or None


@pytest.mark.parametrize(
    "job", [intake.ingest_watchlist_files, stages.project_watchlist]
)
def test_raw_entries_match_python_json_parser(spark, awkward, job):
    entries_df = job(spark, awkward.folder).drop("ingestion_timestamp")
    assert_same_rows(
        [
            (fields, rescued and json.loads(rescued), file)
            for *fields, rescued, file in rows(entries_df)
        ],
        [
            (*expected_entry(text), file)
            for text, file in rows(
                awkward.read("watchlist_lines"), "line_text", "file_name"
            )
            if text.strip()
        ],
    )


def test_ingests_only_new_files_and_records_source_path(warehouse, tmp_path):
    landing_dir = Path(tmp_path, "landing")
    landing_dir.mkdir()
    for name in ("a", "b"):
        Path(landing_dir, f"{name}.json").write_text(
            f'{{"watchlist_id": "{name}"}}\r\n\n'
        )
        layers.ingest_watchlist(warehouse, str(landing_dir))
    entries_df = layers.ingest_watchlist(warehouse, str(landing_dir))
    assert rows(entries_df, "watchlist_id") == [("a",), ("b",)]
    for name, path in rows(entries_df, "watchlist_id", "source_file"):
        assert path.endswith(f"{landing_dir}/{name}.json")


def test_schema_evolution_pins_types_and_adds_columns_without_data_loss(
    spark, tables, warehouse
):
    first_batch = [
        '{"watchlist_id": 1.50, "score": 1}',
        '{"score": 2.5, "urgent": true}',
        "{",
        "",
    ]
    tables.add("watchlist_lines", *map(line, first_batch))
    intake.json_file_source(spark, tables.folder, warehouse.root)
    tables.add(
        "watchlist_lines",
        line('{"watchlist_id": "8", "score": "x", "n": 1}', "new.json"),
    )
    entries_df = intake.json_file_source(spark, tables.folder, warehouse.root)
    assert entries_df.columns[2:] == [
        *WATCHLIST_ENTRY_SCHEMA.names,
        "score",
        "urgent",
        "n",
    ]
    assert_same_rows(
        rows(
            entries_df,
            "watchlist_id",
            "score",
            "urgent",
            "n",
            "source_file",
            "_rescued_data",
        ),
        [
            ("1.50", 1.0, None, None, "list.json", None),
            (None, 2.5, True, None, "list.json", None),
            (None, None, None, None, "list.json", '{"_corrupt_record":"{"}'),
            ("8", None, None, 1, "new.json", '{"score":"x"}'),
        ],
    )


def test_schema_evolution_counts_typed_and_rescued_values_per_run(tables, expect):
    first_batch = [
        '{"n": 1, "x": 1.5, "Key": 1, "key": "a", "o": {}, "u": null}',
        "[]",
        " ",
    ]
    second_batch = [
        '{"n": 1, "n": 1.0, "x": 2, "key": true, "o": [], "u": {}, "U": 1, "new": false}'
    ] * 2
    tables.add("watchlist_lines", *map(line, first_batch))
    tables.add(
        "watchlist_lines",
        *(line(text, "b.json", datetime(2025, 3, 19)) for text in second_batch),
    )
    expect(
        "evolve_watchlist_schema",
        *[(1, "n", "long", 1, 0), (1, "x", "double", 1, 0), (1, "o", "struct", 1, 0)],
        *[(1, "key", "string", 1, 0), (1, "Key", None, 0, 1), (1, None, None, 0, 1)],
        *[(2, "n", "long", 0, 2), (2, "x", "double", 2, 0), (2, "o", "struct", 0, 2)],
        *[(2, "key", "string", 2, 0), (2, "u", "string", 0, 2), (2, "U", None, 0, 2)],
        (2, "new", "boolean", 2, 0),
    )


def test_fields_beyond_max_columns_are_rescued(warehouse, tmp_path):
    Path(tmp_path, "landing").mkdir()
    fields = {f"f{index:04}": index for index in range(1003)}
    Path(tmp_path, "landing", "wide.json").write_text(json.dumps(fields))
    [row] = ingest_typed_watchlist(
        warehouse, f"{tmp_path}/landing", max_columns=1001
    ).collect()
    assert list(row[2:]) == list(range(1001))
    assert json.loads(row["_rescued_data"]) == {"f1001": 1001, "f1002": 1002}


def test_string_fields_preserve_numeric_literals(tables, expect):
    literals = ["1.50", "12e3", "-0", "12345678901234567.10", '{"a":[1.0]}', "true"]
    tables.add(
        "card_messages",
        *(message(f'{{"card_number" : {n}, {ID_FIELDS_JSON}}}') for n in literals),
    )
    expect("clean_transactions", *zip(literals), columns="card_number")


def test_every_message_is_either_clean_or_quarantined_with_its_cause(tables, expect):
    valid = f'{{"card_number": "C", "amount": "NaN", {ID_FIELDS_JSON}}}'
    non_objects = [
        f"{valid},null] junk",
        f"{valid} {valid}",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"NaN"', "NaN"),
        valid.replace('"NaN"', "[1, -Infinity]"),
        "null",
    ]
    missing_ids = '{"transaction_id": "T", "Card_Number": "C", "customer_id": "", "merchant_id": null}'
    tables.add(
        "card_messages", *map(message, [valid, missing_ids, None, " \n", *non_objects])
    )
    all_id_rules = (
        "valid_transaction_id,valid_customer_id,valid_card_number,valid_merchant_id"
    )
    expect(
        "quarantine_transactions",
        ("MISSING_ID", "valid_card_number,valid_merchant_id", "T", missing_ids),
        *(("NO_VALUE", all_id_rules, None, value) for value in (None, " \n")),
        *(("NOT_AN_OBJECT", all_id_rules, None, value) for value in non_objects),
        columns="cause failed_rules transaction_id raw_value",
    )
    expect(
        "expectation_metrics",
        *[("valid_transaction_id", "drop", 2, 9), ("valid_customer_id", "drop", 2, 9)],
        *[("valid_card_number", "drop", 1, 10), ("valid_merchant_id", "drop", 1, 10)],
        ("valid_amount", "warn", 1, 10),
    )
    expect("layer_reconciliation", (0, 11, 1, 10, 0, 0))
    expect(
        "parse_transactions", ("T",), ("T",), *[(None,)] * 9, columns="transaction_id"
    )
    expect("expect_or_drop", ("C", float("nan")), columns="card_number amount")
    expect("expect_warn", ("C", ""), columns="card_number warnings")


def test_records_with_invalid_utf8_are_stored_as_strings(tables, expect):
    tables.add("card_messages", message(b"a\xffb", message_key=b"", kafka_offset=2**40))
    stored_record = ("", "a\ufffdb", "payments", 0, 2**40)
    for job in ("decode_envelope", "ingest_transaction_messages"):
        expect(job, stored_record, columns="key value topic partition offset")


def test_watchlist_jobs_agree_on_edge_case_lines_and_empty_file_name(tables, expect):
    malformed = '{"city": "x"},null] junk'
    lines = [
        '\ufeff{"watchlist_id": "a", "effective_from": "05-Mar-2025 10:00:00"}',
        '\ufeff{"watchlist_id": "b", "City": null, "x": 1, "x": 1.50, "status": [ 1e2 ]}',
        malformed,
        "{}",
        " ",
    ]
    tables.add("watchlist_lines", *(line(text, file_name="") for text in lines))
    entries = [("a", ""), ("b", ""), (None, ""), (None, "")]
    expect("ingest_watchlist_files", *entries, columns="watchlist_id source_file")
    expect("file_lineage", ("", 5, 1, 3, 1, 1, 1, 2, at(0), at(0)))
    expect(
        "rescue_fields",
        *[
            ("City", "UNKNOWN", None),
            ("x", "UNKNOWN", "1.50"),
            ("status", "MISTYPED", "[1e2]"),
        ],
        ("", "BROKEN", malformed),
        columns="field_name kind value_text",
    )
    cleaned = [("A", at(0)), ("B", None), (None, None), (None, None)]
    expect("normalize_watchlist", *cleaned, columns="watchlist_id effective_from")


def test_clean_watchlist_only_normalizes_label_case_and_parses_timestamps(
    tables, expect
):
    invalid_time_entry = entry(" é1", effective_from="5-Mar-2025 10:00:00", status=None)
    tables.add("watchlist_entries", invalid_time_entry, invalid_time_entry, entry(None))
    expect(
        "clean_watchlist",
        *[(" É1", "card", None, "HIGH", None)] * 2,
        (None, "card", "ACTIVE", "HIGH", at(0)),
        columns="watchlist_id watch_type status risk_level effective_from",
    )


def test_applies_only_latest_correction_per_rejected_message(tables, expect):
    def build_correction(
        correction_id: int, offset: int, minute: int, card: str | None
    ) -> dict:
        value = message(payment(card_number=card))["message_value"]
        kafka_position = {"kafka_partition": 0, "kafka_offset": offset}
        return kafka_position | {
            "correction_id": correction_id,
            "sent_at": at(minute),
            "corrected_value": value,
        }

    values = ["{", "{", payment()]
    tables.add(
        "card_messages",
        *(message(value, kafka_offset=n) for n, value in enumerate(values)),
    )
    candidates = [
        (3, 0, 0, "old"),
        (1, 0, 1, "tied"),
        (2, 0, 1, "last"),
        (2, 0, 1, "last"),
    ]
    ignored = [
        (4, 1, 0, "overtaken"),
        (5, 1, 1, None),
        (6, 2, 0, "sound"),
        (7, 9, 0, "unknown"),
    ]
    tables.add(
        "message_corrections",
        *(build_correction(*fields) for fields in candidates + ignored),
    )
    columns = "kafka_offset correction_id card_number"
    expect("apply_message_corrections", (0, 2, "last"), columns=columns)


def test_infers_narrowest_compatible_types(spark, tables):
    first = {
        "whole": 1,
        "huge": 2**63,
        "mixed": 1,
        "quoted": "1",
        "unset": None,
        "city": None,
    }
    second = {"whole": None, "huge": 1, "mixed": True, "nested": {}, "city": "x"}
    tables.add(
        "watchlist_lines",
        *(line(json.dumps(f)) for f in (first, second, {"city": "y"})),
    )
    fields_df = intake.infer_json_schema(spark, tables.folder)
    assert rows(fields_df.filter("is_known")) == [("city", "string", 3, 1, True)]
    types = dict(rows(fields_df, "field_name", "inferred_type"))
    assert {
        name: data_type for name, data_type in types.items() if data_type != "string"
    } == {
        "whole": "long",
        "huge": "double",
        "nested": "struct",
    }


def test_reconciliation_counts_missing_and_duplicate_records_separately(spark):
    def create_offsets_df(*offsets: int):
        return create_dataframe(
            spark, [(0, n) for n in offsets], "kafka_partition int, kafka_offset long"
        )

    raw_df = create_offsets_df(1, 2, 3).toDF("partition", "offset")
    assert rows(
        audits.reconcile(raw_df, create_offsets_df(1, 2), create_offsets_df(2))
    ) == [(0, 3, 2, 1, 1, 1)]


def test_detects_drift_when_producer_switches_to_cents(spark, tables):
    amounts = [3.5, 12.0, 48.0, 70.0] * 25
    tables.add("card_payments", *(payment(amount=amount) for amount in amounts))
    tables.add(
        "card_messages", *(message(payment(amount=100 * amount)) for amount in amounts)
    )
    drift = dict(
        rows(intake.feed_drift(spark, tables.folder), "field_name", "stability_index")
    )
    assert drift.pop("amount") > 0.25
    assert max(drift.values()) < 0.1


def test_typed_ingestion_handles_invalid_and_conflicting_column_names(spark, tables):
    tables.add(
        "watchlist_lines", line('{"": 1, "source_file": 2, "STATUS": 3, "a.b c": 4}')
    )
    typed_df = intake.json_file_source(spark, tables.folder).drop(
        *WATCHLIST_ENTRY_SCHEMA.names
    )
    assert typed_df.columns == [
        "source_file",
        "_rescued_data",
        "_",
        "a.b c",
        "_source_file",
    ]
    assert rows(typed_df) == [("list.json", '{"STATUS":3}', 1, 4, 2)]


def test_parse_event_time_validates_timestamps_and_allows_negative_delay(
    tables, expect
):
    timestamps = [
        " 2025-03-05 11:00:00.25+01:00 ",
        "2025-03-05",
        "2025-02-30",
        "",
        None,
    ]
    tables.add(
        "card_payments", *(payment(transaction_timestamp=text) for text in timestamps)
    )
    expect(
        "parse_event_time",
        *[(at(seconds=0.25), "OK", -250_000), (at(hours=-10), "OK", 36 * 10**9)],
        *[
            (None, "UNREADABLE", None),
            (None, "UNREADABLE", None),
            (None, "MISSING", None),
        ],
        columns="event_time verdict delay_micros",
    )
