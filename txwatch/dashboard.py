"""Widget definitions and table refresh for the four-page monitoring dashboard."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from txwatch import stored, tables
from txwatch.functions.times import DAY
from txwatch.operators import widgets
from txwatch.session import in_parallel
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Table, Warehouse

TRAFFIC_RANGE = 7 * DAY


@dataclass(frozen=True)
class Snapshot:
    """Point-in-time dashboard inputs. Each DataFrame's file listing is fixed at creation."""

    as_of: datetime
    payments: DataFrame
    volumes: DataFrame
    fraud: DataFrame
    high_value: DataFrame
    minute_counts: DataFrame
    cardholders: DataFrame

    @classmethod
    def of_pipeline(
        cls, warehouse: Warehouse, cardholders: DataFrame, as_of: datetime
    ) -> Self:
        """Create a snapshot of the pipeline's current tables.

        `cardholders` is a fallback, used only if no job has merged customer changes into this
        warehouse.
        """
        payments = stored.payments(warehouse)
        return cls(
            as_of,
            payments,
            materialize(widgets.preaggregate_volume(payments)),
            warehouse.read(tables.FRAUD_ALERTS),
            warehouse.read(tables.HIGH_VALUE_ALERTS),
            warehouse.read(tables.MINUTE_COUNTS),
            stored.cardholders(warehouse) or cardholders,
        )


PAGES: dict[str, dict[str, Callable[[Snapshot], DataFrame]]] = {
    "monitoring": {
        "transaction_volume": lambda s: widgets.transaction_volume(s.volumes),
        "active_fraud_alerts": lambda s: widgets.active_fraud_alerts(s.fraud, s.as_of),
        "active_high_value_alerts": lambda s: widgets.active_high_value_alerts(
            s.high_value, s.as_of
        ),
        "alert_severity": lambda s: widgets.alert_severity(s.fraud),
        "transactions_per_minute": lambda s: widgets.transactions_per_minute(
            s.minute_counts, s.as_of - TRAFFIC_RANGE, s.as_of
        ),
        "alert_distribution": lambda s: widgets.alert_distribution(
            s.fraud, s.high_value
        ),
    },
    "transactions": {
        "merchant_category_volume": lambda s: widgets.volume_by(
            s.volumes, "merchant_category"
        ),
        "payment_channel_breakdown": lambda s: widgets.volume_by(
            s.volumes, "payment_channel"
        ),
        "international_split": lambda s: widgets.international_split(s.volumes),
        "amount_distribution": lambda s: widgets.amount_distribution(s.volumes),
        "top_merchants": lambda s: widgets.top_merchants(s.payments),
    },
    "fraud": {
        "fraud_hotspots": lambda s: widgets.fraud_hotspots(s.fraud),
        "top_watchlist_matches": lambda s: widgets.top_watchlist_matches(s.fraud),
        "device_alerts": lambda s: widgets.device_alerts(s.fraud),
        "fraud_alerts_over_time": lambda s: widgets.fraud_alerts_over_time(s.fraud),
    },
    "customers": {
        "risk_score_distribution": lambda s: widgets.risk_score_distribution(
            s.cardholders
        ),
        "high_risk_customers": lambda s: widgets.high_risk_customers(s.cardholders),
        "customer_segments": lambda s: widgets.customer_segments(s.cardholders),
    },
}


def get_widget_table(widget: str) -> Table:
    """Return the table that stores a widget's rows."""
    return Table(f"dashboard.{widget}", "The rows of one dashboard widget")


def refresh(warehouse: Warehouse, snapshot: Snapshot) -> DataFrame:
    """Overwrite every widget table and return the row counts.

    Each table is replaced atomically: readers see the old rows until the write completes.
    """

    def write_widget(widget: str, page: str) -> None:
        warehouse.replace(get_widget_table(widget), PAGES[page][widget](snapshot))

    targets = {
        (widget, page): get_widget_table(widget)
        for page in PAGES
        for widget in PAGES[page]
    }
    in_parallel(
        warehouse.spark,
        *(partial(write_widget, widget, page) for widget, page in targets),
    )
    return warehouse.row_counts(targets, "widget", "page")
