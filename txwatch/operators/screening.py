"""Stricter and broader variants of the two alert rules, and a report of the payments they miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from txwatch.functions.text import normalize_id
from txwatch.operators.alerts import over_limit
from txwatch.operators.changes import limit_changes
from txwatch.operators.ordered import as_of_join
from txwatch.operators.payments import filter_with_event_time, with_event_time
from txwatch.operators.skew import join_dimension
from txwatch.operators.watchlist import listed_cards
from txwatch.schemas import ENTITY_COLUMNS, KAFKA_POSITION_COLUMNS


def screen_active_listings(payments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return payments made while their card's latest watchlist entry was active.

    A later inactive entry deactivates a listing, and no entry applies before its `effective_from`.
    """
    entries = watchlist.filter("effective_from IS NOT NULL")
    listings = entries.groupBy(
        expr("watchlist_id AS card_number"), expr("effective_from AS listed_since")
    ).agg(expr("bool_or(status = 'ACTIVE') AS is_active"))
    ever_active_cards = listed_cards(entries.filter("status = 'ACTIVE'"))
    candidates = filter_with_event_time(
        join_dimension(payments, ever_active_cards, "card_number", "left_semi")
    ).select(
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "customer_id",
        "card_number",
        "event_time",
    )
    screened = as_of_join(
        candidates, listings, "card_number", "event_time", "listed_since"
    )
    return screened.filter("is_active").drop("is_active")


def filter_over_limit_as_of(
    payments: DataFrame, cardholders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return payments that exceed the limit in effect at their event time.

    Uses the customer's latest update as of that time, falling back to their lowest limit in the
    `cardholders` snapshot. Only payments above the customer's all-time minimum limit go through
    the sort in the as-of join.
    """
    limits = (
        cardholders.selectExpr(
            "customer_id", "transaction_limit", "transaction_limit AS snapshot"
        )
        .union(
            updates.selectExpr("customer_id", "transaction_limit", "NULL AS snapshot")
        )
        .groupBy("customer_id")
        .agg(
            F.min("transaction_limit").alias("lowest_ever"),
            F.min("snapshot").alias("snapshot"),
        )
    )
    over_min_limit = join_dimension(payments, limits, "customer_id").filter(
        "amount > lowest_ever"
    )
    output_columns = [
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "customer_id",
        "amount",
    ]
    candidates = with_event_time(over_min_limit).select(
        *output_columns, "event_time", "snapshot"
    )
    changes = limit_changes(updates)
    with_limits = as_of_join(
        candidates, changes, "customer_id", "event_time", "changed_at"
    )
    return over_limit(
        with_limits.selectExpr(
            *output_columns,
            "if(changed_at IS NULL, snapshot, transaction_limit) AS transaction_limit",
            "if(changed_at IS NULL, 'SNAPSHOT', 'UPDATE') AS limit_source",
        )
    )


def entity_matches(payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per payment and matching watchlist entity type, ignoring case and spaces."""
    join_keys = ["watch_type", "watched_id"]
    watchlist_entities = (
        entries.select(normalize_id("watch_type"), normalize_id("watchlist_id"))
        .toDF(*join_keys)
        .filter(
            col("watch_type").isin(list(ENTITY_COLUMNS)) & (col("watched_id") != "")
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("entry_count"))
    )
    entity_structs = [
        struct(
            lit(entity_type).alias("watch_type"),
            normalize_id(column).alias("watched_id"),
        )
        for entity_type, column in ENTITY_COLUMNS.items()
    ]
    payment_entities = payments.select(
        *KAFKA_POSITION_COLUMNS, "transaction_id", inline(array(*entity_structs))
    )
    return join_dimension(payment_entities, watchlist_entities, join_keys).select(
        *KAFKA_POSITION_COLUMNS,
        "watch_type",
        "transaction_id",
        "watched_id",
        "entry_count",
    )


def unknown_customers(
    payments: DataFrame, watchlist: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Summarize payments per customer ID missing from `cardholders`. These cannot raise alerts."""
    known_customer_ids = cardholders.select("customer_id").distinct()
    unmatched = join_dimension(payments, known_customer_ids, "customer_id", "left_anti")
    return (
        join_dimension(
            unmatched,
            listed_cards(watchlist),
            "card_number",
            "left",
            skew_from=payments,
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("card_number").alias("card_count"),
            count("is_listed").alias("listed_payments"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
    )
