"""Feed-level data quality checks for completeness and distribution drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln, sha2, struct, to_json, unhex, when

from txwatch.operators.ordered import forward_fill, with_running_aggregates
from txwatch.schemas import KAFKA_POSITION_COLUMNS, PROCESSING_TIME_COLUMNS

# Fields whose distribution should be stable. Amounts are compared by order of magnitude.
DRIFT_FIELDS = {
    "merchant_category": "merchant_category",
    "amount": "sign(amount) * floor(log10(1 + abs(amount)) + 1)",
    "currency": "currency",
    "transaction_type": "transaction_type",
    "payment_channel": "payment_channel",
    "country": "country",
    "is_international": "is_international",
    "status": "status",
}
# Added to every count to keep the stability index finite when a value appears on only one side.
_SMOOTHING = 0.5


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps per topic partition."""
    records = messages.selectExpr(
        *KAFKA_POSITION_COLUMNS,
        "kafka_timestamp",
        "zeroifnull(octet_length(message_value)) AS bytes",
    )
    previous = forward_fill(
        struct("kafka_offset", "kafka_timestamp"), includes_own_row=False
    )
    return (
        with_running_aggregates(
            records, ["kafka_partition"], ["kafka_offset"], previous=previous
        )
        .groupBy("kafka_partition")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(kafka_offset) AS first_offset"),
            F.expr("max(kafka_offset) AS last_offset"),
            F.expr("count_if(kafka_offset - previous.kafka_offset > 1) AS gap_count"),
            F.expr(
                "max(kafka_offset) - min(kafka_offset) - count(*) + 1 AS missing_offsets"
            ),
            F.expr(
                "count_if(kafka_timestamp < previous.kafka_timestamp) AS backward_steps"
            ),
            F.expr("sum(bytes) AS value_bytes"),
        )
    )


def reconcile(raw: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Report per topic partition whether each raw record was accepted or rejected exactly once.

    Records are matched by partition and offset, so a lost record and a duplicate cannot cancel out.
    """
    tagged = (
        raw.selectExpr("partition", "offset", "1", "0", "0")
        .union(accepted.selectExpr(*KAFKA_POSITION_COLUMNS, "0", "1", "0"))
        .union(rejected.selectExpr(*KAFKA_POSITION_COLUMNS, "0", "0", "1"))
        .toDF(*KAFKA_POSITION_COLUMNS, "raw", "accepted", "rejected")
    )
    record_counts = tagged.groupBy(*KAFKA_POSITION_COLUMNS).sum(
        "raw", "accepted", "rejected"
    )
    return (
        record_counts.toDF(*tagged.columns)
        .groupBy("kafka_partition")
        .agg(
            F.expr("sum(raw) AS raw_records"),
            F.expr("sum(accepted) AS accepted_records"),
            F.expr("sum(rejected) AS quarantined_records"),
            F.expr("count_if(accepted + rejected < raw) AS lost_records"),
            F.expr(
                "count_if(accepted + rejected > raw OR raw > 1) AS repeated_records"
            ),
        )
    )


def compute_field_drift(
    baseline: DataFrame, recent: DataFrame, fields: Mapping[str, str] = DRIFT_FIELDS
) -> DataFrame:
    """Measure each field's distribution drift between baseline and recent payments.

    `stability_index` is the population stability index (PSI). By convention, under 0.1 is stable
    and over 0.25 warrants investigating the producer. It is null if either input is empty.
    """
    string_exprs = [f"string({expr}) AS {name}" for name, expr in fields.items()]
    value_counts = (
        baseline.selectExpr("false AS is_recent", *string_exprs)
        .union(recent.selectExpr("true", *string_exprs))
        .unpivot("is_recent", list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .agg(
            F.expr("count_if(NOT is_recent) AS earlier"),
            F.expr("count_if(is_recent) AS recent"),
        )
    )
    # The totals inside the logarithm cancel, so no extra pass is needed to normalize the counts.
    old = col("earlier") + _SMOOTHING
    new = col("recent") + _SMOOTHING
    psi = F.sum(new * ln(new / old)) / F.sum(new) - F.sum(old * ln(new / old)) / F.sum(
        old
    )
    return value_counts.groupBy("field_name").agg(
        F.expr("count_if(earlier = 0) AS new_values"),
        F.expr("count_if(recent = 0) AS vanished_values"),
        *(
            F.expr(
                f"try_divide(sum(if(value IS NULL, {n}, 0)), sum({n})) AS {n}_null_share"
            )
            for n in ("earlier", "recent")
        ),
        when(F.expr("sum(earlier) > 0 AND sum(recent) > 0"), psi).alias(
            "stability_index"
        ),
    )


def summarize_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with a table's before, after, removed and added row counts.

    Processing-time columns are ignored, and duplicate rows are counted individually.
    """
    row_struct = struct(*before.drop(*PROCESSING_TIME_COLUMNS).columns)
    row_json = to_json(row_struct, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"})
    tagged = before.withColumn("is_new", lit(False)).union(
        after.withColumn("is_new", lit(True))
    )
    row_counts = tagged.groupBy(unhex(sha2(row_json, 256))).agg(
        F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
    )
    return row_counts.selectExpr(
        "zeroifnull(sum(old)) AS rows_before",
        "zeroifnull(sum(new)) AS rows_after",
        "zeroifnull(sum(greatest(old - new, 0))) AS removed_rows",
        "zeroifnull(sum(greatest(new - old, 0))) AS added_rows",
    )
