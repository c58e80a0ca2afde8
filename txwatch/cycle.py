"""End-of-day processing: backfill counts and refresh reports from the stored tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from txwatch import dashboard, stored, tables
from txwatch.operators import graph
from txwatch.session import in_parallel
from txwatch.streaming.pipeline import Pipeline

# Each report has exactly one of these columns, whose sum serves as its control total.
SUMMARY_METRICS = (
    "transaction_count",
    "alert_count",
    "active_alerts",
    "customer_count",
    "risk_score",
    "listed_cards",
)


def run_end_of_day(
    pipeline: Pipeline, cardholders_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Backfill the minute counts, then overwrite the dashboard and fraud ring tables.

    Return one row per `dataset`, with its `row_count` and the `total` of its summary metric.
    """
    warehouse = pipeline.warehouse

    def refresh_dashboard() -> None:
        pipeline.repair_counts()
        dashboard.refresh(
            warehouse, dashboard.Snapshot.of_pipeline(warehouse, cardholders_df, as_of)
        )

    def refresh_fraud_rings() -> None:
        links = graph.device_links(
            stored.payments(warehouse), warehouse.read(tables.WATCHLIST)
        )
        warehouse.replace(tables.FRAUD_RINGS, graph.find_fraud_rings(links))

    def summarize_report(dataset: str, df: DataFrame) -> DataFrame:
        [metric] = set(SUMMARY_METRICS) & set(df.columns)
        total_expr = f"zeroifnull(sum({metric})) AS total"
        return df.selectExpr(
            f"'{dataset}' AS dataset", "count(*) AS row_count", total_expr
        )

    in_parallel(warehouse.spark, refresh_dashboard, refresh_fraud_rings)
    reports = {
        w: dashboard.get_widget_table(w)
        for page in dashboard.PAGES.values()
        for w in page
    }
    reports["fraud_rings"] = tables.FRAUD_RINGS
    return reduce(
        DataFrame.union,
        map(summarize_report, reports, map(warehouse.read, reports.values())),
    )
