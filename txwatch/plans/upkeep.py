"""Deduplication and upsert plans for the transaction, customer and watchlist tables."""

from pyspark.sql import DataFrame, SparkSession

from txwatch import tables
from txwatch.operators import changes
from txwatch.plans.inputs import Inputs
from txwatch.plans.shared_sql import FEED_CTES, STORED_CTES
from txwatch.schemas import PAYMENT_SCHEMA, KAFKA_POSITION_COLUMNS
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming import layers, merges

_TRANSACTION_SUMMARY = (
    "transaction_id",
    "customer_id",
    "card_number",
    "merchant_id",
    "amount",
    "currency",
    "status",
    "transaction_timestamp",
    *KAFKA_POSITION_COLUMNS,
)


def deduplicate_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate payments on their full payload and store the result.

    Producer retries create duplicates that would each trigger an alert. A message with a new status
    or amount is a correction and is retained.
    """
    payments = Inputs(spark, data_dir).accepted_message_stream()
    return layers.drop_copies(Warehouse(spark, root), payments).select(
        *PAYMENT_SCHEMA.names
    )


DEDUPLICATE_TRANSACTIONS_SQL = (
    f"{FEED_CTES} SELECT DISTINCT {', '.join(PAYMENT_SCHEMA.names)} FROM accepted"
)


def upsert_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest version of each transaction, starting from the stored payments.

    A reversal arrives as a new message with the original transaction ID. `change_type` indicates
    whether each row was inserted, updated or left unchanged.
    """
    data = Inputs(spark, data_dir)
    current = merges.merge_transactions(
        Warehouse(spark, root), data.payments(), data.accepted_message_stream()
    )
    return current.select(*_TRANSACTION_SUMMARY, "change_type")


UPSERT_TRANSACTIONS_SQL = f"""{FEED_CTES}, versions AS (
    SELECT * REPLACE (timezone('UTC', kafka_timestamp) AS kafka_timestamp), true AS was_stored
    FROM card_payments
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM accepted
)
SELECT {", ".join(_TRANSACTION_SUMMARY)},
    CASE WHEN was_stored THEN 'KEEP'
        WHEN bool_or(was_stored) OVER (PARTITION BY transaction_id) THEN 'UPDATE'
        ELSE 'INSERT' END AS change_type
FROM versions
QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC, was_stored DESC) = 1"""


def upsert_cardholders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the customer CDC stream to the customer table.

    The latest change takes precedence regardless of arrival order, so alerts use current limits.
    """
    data = Inputs(spark, data_dir)
    return merges.merge_cardholders(
        Warehouse(spark, root), data.cardholders(), data.stream("cardholder_updates")
    )


UPSERT_CARDHOLDERS_SQL = """
SELECT *, NULL::BIGINT AS last_update_id
FROM cardholders ANTI JOIN cardholder_updates USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_type, changed_at), update_id AS last_update_id
FROM cardholder_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type <> 'DELETE'"""


def cardholder_limit_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each customer's transaction limit.

    The customer table holds only the current limit, which cannot explain historical alerts.
    """
    periods = changes.limit_periods(Inputs(spark, data_dir).read("cardholder_updates"))
    return Warehouse(spark, root).replace(tables.LIMIT_HISTORY, periods)


CARDHOLDER_LIMIT_HISTORY_SQL = """
WITH states AS (
    SELECT customer_id, timezone('UTC', changed_at) AS valid_from, transaction_limit,
        if(change_type = 'DELETE', 'absent', coalesce(transaction_limit::TEXT, 'none')) AS state
    FROM cardholder_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    transaction_limit
FROM starts QUALIFY state <> 'absent'"""


def current_watchlist(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Keep the entry with the latest `effective_from` for each watchlist ID.

    Entries can be duplicated or backdated, so the last to arrive is often not the one in
    effect.
    """
    watchlist = Inputs(spark, data_dir).watchlist_stream()
    return merges.merge_watchlist(Warehouse(spark, root), watchlist)


CURRENT_WATCHLIST_SQL = f"""{STORED_CTES}
SELECT watchlist_id, status, risk_level, action, effective_from, source_file,
    min(effective_from) OVER id AS first_effective_from, count(*) OVER id AS entry_count
FROM watchlist WHERE watchlist_id IS NOT NULL
WINDOW id AS (PARTITION BY watchlist_id)
QUALIFY row_number() OVER (id ORDER BY effective_from DESC NULLS LAST, source_file DESC NULLS LAST,
    status DESC NULLS LAST, risk_level DESC NULLS LAST, action DESC NULLS LAST) = 1"""
