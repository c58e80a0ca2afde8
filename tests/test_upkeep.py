"""Tests for incremental table maintenance: version precedence and partition pruning."""

from pathlib import Path

import pytest

from tests.builders import at, cardholder, entry, message, payment, update
from tests.comparison import rows
from txwatch import tables as stored
from txwatch.plans.catalog import JOBS
from txwatch.streaming.outbox import HIGH_VALUE_MAIL
from txwatch.streaming.watchlist_match import get_state_tables


def test_deduplicates_across_runs_and_keeps_corrections(tables, warehouse, expect):
    original = payment(None, transaction_id="T", amount="NaN", city=None)
    reformatted_json = message(original)["message_value"].replace(b", ", b" ,\n")
    tables.add("card_messages", message(original), message(original))
    expect(
        "deduplicate_transactions", ("APPROVED",), columns="status", root=warehouse.root
    )
    tables.add(
        "card_messages",
        message(reformatted_json),
        message(original | {"status": "REVERSED"}),
    )
    statuses = [("APPROVED",), ("REVERSED",)]
    expect("deduplicate_transactions", *statuses, columns="status", root=warehouse.root)


def test_upsert_takes_entire_latest_row_and_keeps_existing_row_on_tie(tables, expect):
    def make_version(
        txn_id: str, minute: int, offset: int, amount: float | None
    ) -> dict:
        return payment(transaction_id=txn_id, amount=amount, kafka_offset=offset) | {
            "kafka_timestamp": at(minute)
        }

    existing = [
        ("", 0, 1, 1.0),
        ("", 1, 2, 2.0),
        ("tie", 0, 3, 3.0),
        ("newer", 9, 4, 4.0),
    ]
    incoming = [
        ("", 1, 5, None),
        ("tie", 0, 3, 6.0),
        ("newer", 8, 7, 7.0),
        ("new", 0, 8, 8.0),
    ]
    tables.add("card_payments", *(make_version(*row) for row in existing))
    tables.add(
        "card_messages",
        *(
            message(make_version(*row), kafka_timestamp=at(row[1]), kafka_offset=row[2])
            for row in incoming
        ),
    )
    expect(
        "upsert_transactions",
        *[("", None, "UPDATE"), ("new", 8.0, "INSERT")],
        *[("tie", 3.0, "KEEP"), ("newer", 4.0, "KEEP")],
        columns="transaction_id amount change_type",
    )


def test_late_update_does_not_overwrite_newer_or_restore_deleted_rows(
    tables, warehouse, expect
):
    tables.add(
        "cardholders", *map(cardholder, ["C1", "C1", "GONE", "SAME", "SAME", None])
    )
    latest_update = update(at(5), limit=None)
    tables.add(
        "cardholder_updates", latest_update, update(at(5), "DELETE", customer_id="GONE")
    )
    expected = [
        ("C1", None, latest_update["update_id"]),
        *[("SAME", 100.0, None)] * 2,
        (None, 100.0, None),
    ]
    for _ in range(2):
        columns = "customer_id transaction_limit last_update_id"
        expect("upsert_cardholders", *expected, columns=columns, root=warehouse.root)
        tables.add(
            "cardholder_updates", update(at(4)), update(at(4), customer_id="GONE")
        )


def test_current_watchlist_selects_entry_with_latest_effective_time(tables, expect):
    backdated_entry = entry("A", at(-5), ingestion_timestamp=at(99))
    latest_entry = entry("a", at(0), status="inactive")
    tables.add(
        "watchlist_entries",
        latest_entry,
        backdated_entry,
        backdated_entry,
        entry("A", None),
        entry(None),
    )
    columns = "watchlist_id status effective_from first_effective_from entry_count"
    expect("current_watchlist", ("A", "INACTIVE", at(0), at(-5), 4), columns=columns)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("retroactive_matches", stored.CARD_ARRIVALS),
        ("upsert_transactions", stored.CURRENT_PAYMENTS),
        ("deduplicate_transactions", stored.DISTINCT_PAYMENTS),
        ("high_value_notification_sink", HIGH_VALUE_MAIL.messages),
        ("fraud_alerts", get_state_tables(stored.FRAUD_ALERTS)[0]),
    ],
)
def test_small_batch_prunes_unaffected_partitions(spark, tables, warehouse, job, table):
    def run_batch(*keys: str) -> None:
        payments = [
            payment(transaction_id=key, card_number=key, amount=500.0) for key in keys
        ]
        tables.add("card_payments", *payments)
        tables.add("card_messages", *map(message, payments))
        JOBS[job](spark, tables.folder, warehouse.root)

    def list_data_files() -> set[Path]:
        return {
            Path(file.removeprefix("file:"))
            for file in warehouse.read(table).inputFiles()
        }

    tables.add("cardholders", cardholder())
    run_batch("X")
    [target_partition] = {file.parent.name for file in list_data_files()}
    run_batch(*map(str, range(40)))
    other_files = {
        file: file.read_bytes()
        for file in list_data_files()
        if file.parent.name != target_partition
    }
    assert other_files
    # Corrupt the other partitions so that reading any of them fails.
    for file, content in other_files.items():
        file.write_bytes(bytes(len(content)))
    tables.add("watchlist_entries", entry("X", at(1)))
    run_batch("X")
    for file, content in other_files.items():
        file.write_bytes(content)
    assert rows(JOBS[job](spark, tables.folder, warehouse.root))
