"""Emit velocity alerts for payment bursts when their windows close.

A streaming aggregation would keep state for every card and window (five windows per payment),
although very few produce an alert. Instead, this job keeps only the last few minutes of payments,
whose windows are still open, and aggregates only those that are clustered in time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from txwatch import tables
from txwatch.functions.times import shift_timestamp
from txwatch.operators import patterns
from txwatch.operators.payments import filter_with_event_time
from txwatch.operators.windows import LATENESS, compute_watermark
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse
from txwatch.streaming.runner import for_each_batch

_ALERT_SCHEMA = """card_number string, window_start timestamp_ltz, window_end timestamp_ltz,
    transaction_count bigint, declined_count bigint"""


def raise_velocity_alerts(
    warehouse: Warehouse,
    payments: DataFrame,
    min_payments: int = 5,
    window: timedelta = patterns.BURST_WINDOW,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Write one alert for each burst found by `patterns.detect_bursts`.

    Late payments do not count toward windows that have already closed.
    """
    events = filter_with_event_time(payments).select(
        *KAFKA_POSITION_COLUMNS, "card_number", "event_time", "status"
    )
    payment_state = warehouse.versioned(tables.OPEN_WINDOW_PAYMENTS, events.schema)
    alerts_table = warehouse.versioned(tables.VELOCITY_ALERTS, _ALERT_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The latest payment always stays in state, so the previous watermark can be recomputed.
        buffered = payment_state.read(before=batch_id)
        combined = materialize(buffered.union(batch))
        previous_watermark, watermark = (
            compute_watermark(df, "event_time", lateness) for df in (buffered, combined)
        )
        window_end = col("window_end")
        is_newly_closed = (window_end <= watermark) & coalesce(
            window_end > previous_watermark, lit(True)
        )
        alerts_table.append(
            patterns.detect_bursts(combined, window, min_payments).filter(
                is_newly_closed
            ),
            batch_id,
        )
        payment_state.replace(
            combined.filter(shift_timestamp("event_time", window) > watermark), batch_id
        )

    for_each_batch(events, warehouse, tables.VELOCITY_ALERTS, process_batch)
    return alerts_table.read()
