"""Customer data erasure across the pipeline's tables, from raw messages to emails.

Each table is rewritten without the customers' rows, after which no job reads its old files.
txwatch never deletes stored files itself. Erasure is complete once the retention job has expired
the paths returned by `Warehouse.superseded_paths`.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from txwatch import tables
from txwatch.operators.payments import RULE_FIELDS, parse_transactions
from txwatch.operators.skew import join_dimension, row_identity_columns
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.session import in_parallel
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Table, Warehouse
from txwatch.streaming.outbox import FRAUD_MAIL, HIGH_VALUE_MAIL
from txwatch.streaming.watchlist_match import get_state_tables


def erase(warehouse: Warehouse, customers: DataFrame) -> None:
    """Erase each `customer_id` in `customers`. The pipeline must be caught up and idle.

    Covers messages, emails, watchlist match state, and every table with a `customer_id` column.
    Watchlists, window counts and landed input are retained, as are emails whose alert was
    retracted by a rebuild. An interrupted erasure is safe to rerun.
    """
    ids = materialize(customers.select("customer_id").distinct())

    def get_delete_keys(df: DataFrame, *columns: str) -> DataFrame:
        matched_df = join_dimension(
            df, ids, "customer_id", "left_semi", spread_by=columns
        )
        return materialize(matched_df.select(*columns).distinct())

    erasable_tables = [
        table for table in warehouse.tables() if table != tables.TYPED_WATCHLIST
    ]
    direct_keys = {
        table: ids
        for table in erasable_tables
        if "customer_id" in warehouse.read(table).columns
    }
    indirect_keys = {}
    for mail in (
        mail for mail in (FRAUD_MAIL, HIGH_VALUE_MAIL) if mail.alerts in erasable_tables
    ):
        outbox_tables = (
            mail.messages,
            mail.deliveries,
            mail.retries,
            mail.dead_letters,
        )
        indirect_keys |= dict.fromkeys(
            outbox_tables, get_delete_keys(warehouse.read(mail.alerts), "alert_id")
        )
    if tables.RAW_MESSAGES in erasable_tables:
        positions = get_delete_keys(
            _get_message_owners(warehouse), *KAFKA_POSITION_COLUMNS
        )
        payment_state_table, _ = get_state_tables(tables.FRAUD_ALERTS)
        indirect_keys |= dict.fromkeys(
            [tables.QUARANTINE, payment_state_table], positions
        )
        direct_keys[tables.RAW_MESSAGES] = positions.toDF("partition", "offset")

    # Delete dependent rows first, while the parent rows needed to look them up still exist.
    for delete_keys in (indirect_keys, direct_keys):
        if jobs := [
            partial(_remove, warehouse, t, delete_keys[t])
            for t in erasable_tables
            if t in delete_keys
        ]:
            in_parallel(warehouse.spark, *jobs)


def _get_message_owners(warehouse: Warehouse) -> DataFrame:
    """Map each message's Kafka position to its `customer_id`, falling back to the message key.

    A repaired message also maps to the customer in its recovered payment.
    """
    raw = warehouse.read(tables.RAW_MESSAGES).withColumnRenamed("key", "sender")
    owners = parse_transactions(raw, RULE_FIELDS).select(
        *KAFKA_POSITION_COLUMNS, coalesce("customer_id", "sender").alias("customer_id")
    )
    if tables.RECOVERED_PAYMENTS in warehouse:
        return owners.union(
            warehouse.read(tables.RECOVERED_PAYMENTS).select(*owners.columns)
        )
    return owners


def _remove(warehouse: Warehouse, table: Table, unwanted: DataFrame) -> None:
    """Rewrite a table without rows matching `unwanted`, using all its columns as the join key."""
    df = warehouse.read(table)
    join = partial(
        join_dimension,
        df,
        unwanted,
        unwanted.columns,
        spread_by=row_identity_columns(df),
    )
    if not join("left_semi").isEmpty():
        warehouse.rewrite(table, join("left_anti"))
