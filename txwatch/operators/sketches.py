"""Approximate distinct counts, quantiles and frequent items using fixed-size sketches."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_micros,
)

from txwatch.functions import money
from txwatch.functions.times import to_microseconds, utc_date
from txwatch.operators.payments import filter_with_event_time, with_event_time
from txwatch.schemas import ENTITY_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, a frequent item's count is overestimated by under 0.05% of all rows.
_MAX_TRACKED_ITEMS = 6_000
# Per-task sketches are merged in this many groups first, so that no task has to read them all.
_MERGE_GROUPS = 256


def daily_sketches(payments: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of `cards` and `devices` per day and merchant category."""

    def build_hll_sketch(column: str) -> Column:
        # The sketch ignores empty strings, so prefix every value.
        return hll_sketch_agg(concat(lit("="), column), _REGISTER_BITS)

    grouped = filter_with_event_time(payments).groupBy(
        utc_date("event_time").alias("event_date"), "merchant_category"
    )
    return grouped.agg(
        build_hll_sketch("card_number").alias("cards"),
        build_hll_sketch("device_id").alias("devices"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards and devices per category, for each day and across all days."""
    overall = sketches.groupBy("merchant_category").agg(
        hll_union_agg("cards").alias("cards"), hll_union_agg("devices").alias("devices")
    )
    return sketches.unionByName(overall, allowMissingColumns=True).selectExpr(
        "if(event_date IS NULL, 'ALL', 'DAY') AS grain",
        "event_date",
        "merchant_category",
        "hll_sketch_estimate(cards) AS distinct_cards",
        "hll_sketch_estimate(devices) AS distinct_devices",
    )


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per merchant category and currency."""
    quantiles = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    grouped = payments.filter(money.is_spend("amount")).groupBy(
        "merchant_category", "currency"
    )
    return grouped.agg(
        count("*").alias("payment_count"),
        *_approx_quantile_columns("amount", quantiles),
    )


def latency_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate latency quantiles for the topic, bronze and silver stages per arrival date."""
    stages = {
        "TOPIC": ("event_time", "kafka_timestamp"),
        "BRONZE": ("kafka_timestamp", "bronze_ingestion_timestamp"),
        "SILVER": ("bronze_ingestion_timestamp", "silver_ingestion_timestamp"),
    }
    micros_per_second = to_microseconds(timedelta(seconds=1))
    latencies = with_event_time(payments).select(
        utc_date("kafka_timestamp").alias("arrival_date"),
        *(
            ((unix_micros(end) - unix_micros(start)) / micros_per_second).alias(stage)
            for stage, (start, end) in stages.items()
        ),
    )
    return (
        latencies.unpivot("arrival_date", list(stages), "stage", "seconds")
        .filter("seconds IS NOT NULL")
        .groupBy("arrival_date", "stage")
        .agg(
            count("*").alias("row_count"),
            F.max("seconds").alias("max_seconds"),
            *_approx_quantile_columns(
                "seconds", {"p50_seconds": 0.5, "p99_seconds": 0.99}
            ),
        )
    )


def frequency_summary(payments: DataFrame) -> DataFrame:
    """Return one row with the `payments` count and a frequent-items sketch per entity type."""
    grouped = payments.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
    sketches = (
        expr(f"approx_top_k_accumulate({column}, {_MAX_TRACKED_ITEMS}) AS {column}")
        for column in ENTITY_COLUMNS.values()
    )
    partial_summaries = grouped.groupBy("group").agg(
        count("*").alias("payments"), *sketches
    )
    return combine_summaries(partial_summaries)


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge frequency summaries into a single summary with the same size bound."""
    sketches = (
        expr(f"approx_top_k_combine({column}, {_MAX_TRACKED_ITEMS}) AS {column}")
        for column in ENTITY_COLUMNS.values()
    )
    # Group by a constant so that empty input yields no rows, rather than a row of empty sketches.
    grouped = summaries.groupBy(lit(True).alias("all"))
    return grouped.agg(F.sum("payments").alias("payments"), *sketches).drop("all")


def heavy_hitters(summary: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the entities that account for at least `min_share` of the payments.

    Counts are never underestimated, so none is missed; one just below the share may be included.
    """
    top_k = min(int(2 / min_share), _MAX_TRACKED_ITEMS)
    frequent_items = summary.selectExpr(
        "payments",
        *(
            f"approx_top_k_estimate({column}, {top_k}) AS {entity_type}"
            for entity_type, column in ENTITY_COLUMNS.items()
        ),
    )
    return (
        frequent_items.unpivot("payments", list(ENTITY_COLUMNS), "entity_type", "items")
        .selectExpr(
            "payments", "entity_type", "inline(items) AS (entity_id, estimated_count)"
        )
        .filter(
            isnotnull("entity_id") & (expr("estimated_count / payments") >= min_share)
        )
        .drop("payments")
    )


def _approx_quantile_columns(
    column: str, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
