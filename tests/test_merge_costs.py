"""Verify that upserting transactions shuffles existing rows once. All payments are synthetic."""

from random import Random

from tests.builders import at, message, payment, session_settings
from tests.comparison import rows
from tests.costs import measured
from txwatch import tables as stored
from txwatch.plans.upkeep import upsert_transactions


def test_upsert_shuffles_existing_rows_once_regardless_of_new_key_count(spark, tables):
    merchant_ids = [Random(seed).randbytes(2_000).hex() for seed in range(2_000)]
    existing_payments = [
        payment(merchant_id=merchant_id) for merchant_id in merchant_ids
    ]
    correction = existing_payments[0] | {"status": "REVERSED"}
    tables.add("card_payments", *existing_payments)
    new_payments = [
        payment(merchant_id=merchant_id[:100]) for merchant_id in merchant_ids
    ]
    tables.add("card_messages", *map(message, [correction, *new_payments]))
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with session_settings(spark, low_broadcast_threshold), measured(spark) as metrics:
        merged_rows = upsert_transactions(spark, tables.folder).collect()
    change_types = sorted(row.change_type for row in merged_rows)
    assert change_types == ["INSERT"] * 2_000 + ["KEEP"] * 1_999 + ["UPDATE"]
    assert metrics["shuffleWriteBytes"] < 1.5 * sum(map(len, merchant_ids))


def test_upsert_keeps_latest_row_for_hot_key_and_skips_stale_update(
    spark, tables, warehouse, as_if_large
):
    versions = [
        payment(at(n), transaction_id="", amount=float(n)) for n in range(1, 60)
    ]
    tables.add("card_payments", *versions, payment(transaction_id="other"))
    tables.add("card_messages", message(versions[0]))
    merged_df = upsert_transactions(spark, tables.folder, warehouse.root)
    expected = [("", 59.0, "KEEP"), ("other", 10.0, "KEEP")]
    assert rows(merged_df, "transaction_id", "amount", "change_type") == expected
    schema = warehouse.read(stored.CURRENT_PAYMENTS).schema
    assert (
        warehouse.versioned(stored.CURRENT_PAYMENTS, schema).read_version(1).isEmpty()
    )
