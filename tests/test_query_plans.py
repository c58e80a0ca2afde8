"""Check that query plans prune columns, push down filters and avoid Cartesian joins."""

import inspect
import re
from collections.abc import Iterator
from datetime import UTC
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.builders import at, session_settings
from txwatch.operators import widgets
from txwatch.plans import alerting
from txwatch.plans.catalog import JOBS

REPORTS = [
    name
    for name, job in JOBS.items()
    if "root" not in inspect.signature(job).parameters
]
WRITE_JOBS = [
    "fraud_notification_sink",
    "upsert_transactions",
    "retroactive_matches",
    "stale_pending_alerts",
    "card_testing_alerts",
    "duplicate_charges",
    "fraud_rings",
]
SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"


@pytest.fixture
def written_plans(spark, monkeypatch) -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the test, including temporary data."""

    def write_spy(
        writer: DataFrameWriter, path: str, parquet=DataFrameWriter.parquet
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        parquet(writer, path)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_no_nested_loop_joins_or_python_udfs(spark, tables, plan_of, name):
    plan = plan_of(JOBS[name](spark, tables.folder))
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("transaction_volume", "amount:double,currency:string"),
        ("alert_severity", "customer_id:string,card_number:string"),
        ("expectation_metrics", "message_value:binary"),
    ],
)
def test_scan_prunes_unused_columns(spark, tables, plan_of, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(JOBS[name](spark, tables.folder))


def test_quality_rules_parse_typical_message_only_once(spark, tables, plan_of):
    plan = plan_of(JOBS["expect_warn"](spark, tables.folder))
    assert plan.count("from_json(ArrayType(StructType") == 1
    assert re.findall(r"CASE WHEN RLIKE.*?from_json\(ArrayType\((\w+)", plan) == [
        "MapType"
    ]
    assert plan.count("from_json") == 2


@pytest.mark.parametrize("name", ["active_fraud_alerts", "active_high_value_alerts"])
def test_active_alerts_filter_by_time_before_shuffle(
    spark, tables, plan_of, as_if_large, name
):
    # Plan nodes are numbered bottom-up, starting from the payments scan.
    nodes = re.split(r"\n\(\d+\) ", plan_of(JOBS[name](spark, tables.folder)))[1:]
    before_shuffle = list(
        takewhile(lambda node: not node.startswith("Exchange"), nodes)
    )
    assert "transaction_timestamp" in before_shuffle[0]
    assert any(
        re.match(r"(?s)Filter.*event_time#\d+ >", node) for node in before_shuffle
    )


def test_dashboard_refresh_scans_payments_five_times(spark, tables, written_plans):
    JOBS["dashboard_refresh"](spark, tables.folder)
    assert (
        sum(len(re.findall("Location.*card_payments", plan)) for plan in written_plans)
        == 5
    )


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_writes_have_no_nested_loop_joins_or_python_udfs(
    spark, small_data, written_plans, name
):
    JOBS[name](spark, small_data)
    assert written_plans and not re.search(
        SLOW_OPERATOR_PATTERN, "".join(written_plans)
    )


def test_time_filter_is_pushed_down_to_stored_alerts_scan(spark, tables, plan_of):
    alerts_df = alerting.fraud_alerts(spark, tables.folder)
    plan = plan_of(widgets.active_fraud_alerts(alerts_df, at().replace(tzinfo=UTC)))
    assert re.search(r"PushedFilters: .*GreaterThan\(transaction_timestamp", plan)
