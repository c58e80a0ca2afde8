"""Check that sketch estimates stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tests.builders import TableArchive, at, payment
from tests.comparison import rows
from txwatch.plans import reports
from txwatch.schemas import ENTITY_COLUMNS


@pytest.fixture(scope="module")
def payments() -> list[dict]:
    """Generate payments with edge cases and a cardinality too high for any sketch to be exact."""
    rng = Random(1)

    def generate_payment() -> dict:
        time = at(rng.uniform(0, 2000))
        arrival_time = time.replace(tzinfo=UTC) + timedelta(
            seconds=rng.expovariate(0.1) - 2
        )
        valid_amount = rng.lognormvariate(3, 1)
        skewed_id = int(rng.paretovariate(0.7))
        return payment(
            rng.choice([time] * 30 + [None]),
            card_number=rng.choice(
                [f"K{rng.randrange(10**6)}"] * 4 + [f"H{skewed_id}", ""]
            ),
            device_id=rng.choice([f"D{rng.randrange(9000)}", f"D{skewed_id}", None]),
            merchant_category=rng.choice(["RETAIL"] * 50 + [None]),
            currency=rng.choice(["EUR"] * 50 + ["eur", None]),
            amount=rng.choice(
                [valid_amount] * 50 + [0.0, -1.0, None, math.nan, math.inf]
            ),
            kafka_timestamp=arrival_time,
            silver_ingestion_timestamp=arrival_time
            + timedelta(seconds=rng.randrange(3)),
        )

    rare_category_payment = payment(merchant_category="RARE", device_id=None)
    return [rare_category_payment, *(generate_payment() for _ in range(24_000))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, payments) -> str:
    tables = TableArchive(spark, str(tmp_path_factory.mktemp("sketches")))
    for part in range(3):
        tables.add("card_payments", *payments[part::3])
    return tables.folder


def event_time(row: dict) -> datetime | None:
    raw_timestamp = row["transaction_timestamp"]
    return raw_timestamp and datetime.fromisoformat(raw_timestamp).replace(tzinfo=UTC)


def assert_quantiles(values: list[float], estimates: dict[float, float]) -> None:
    values = sorted(values)
    for quantile, estimate in estimates.items():
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.002) * len(values)
        assert upper_rank >= (quantile - 0.002) * len(values)


def test_distinct_counts(spark, folder, payments):
    groups = defaultdict(list)
    for row in filter(event_time, payments):
        groups["DAY", event_time(row).date(), row["merchant_category"]].append(row)
        groups["ALL", None, row["merchant_category"]].append(row)
    estimates = rows(reports.approx_distinct_cards(spark, folder))
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        for column, estimate in zip(["card_number", "device_id"], row[3:], strict=True):
            exact = len({record[column] for record in groups[row[:3]]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_amount_quantiles(spark, folder, payments):
    groups = defaultdict(list)
    for row in payments:
        if row["amount"] is not None and 0 < row["amount"] < math.inf:
            groups[row["merchant_category"], row["currency"]].append(row["amount"])
    estimates = rows(reports.approx_amount_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(v) for key, v in groups.items()
    }
    for category, currency, _, p50, p90, p99 in estimates:
        assert_quantiles(groups[category, currency], {0.5: p50, 0.9: p90, 0.99: p99})


def test_latency_quantiles(spark, folder, payments):
    groups = defaultdict(list)
    for row in payments:
        layers = ("kafka", "bronze_ingestion", "silver_ingestion")
        times = [event_time(row), *(row[f"{layer}_timestamp"] for layer in layers)]
        for stage, start, end in zip(
            ["TOPIC", "BRONZE", "SILVER"], times, times[1:], strict=False
        ):
            if start:
                groups[times[1].date(), stage].append((end - start).total_seconds())
    estimates = rows(reports.layer_latency_quantiles(spark, folder))
    exact = {key: (len(latencies), max(latencies)) for key, latencies in groups.items()}
    assert {row[:2]: row[2:4] for row in estimates} == exact
    for day, stage, _, _, p50, p99 in estimates:
        assert_quantiles(groups[day, stage], {0.5: p50, 0.99: p99})


@pytest.mark.parametrize("batches", [1, 4])
def test_heavy_hitters(spark, tables, warehouse, payments, batches):
    for batch in range(batches):
        tables.add("card_payments", *payments[batch::batches])
        result_df = reports.heavy_hitters(spark, tables.folder, warehouse.root)
    exact = Counter(
        (entity_type, row[column])
        for row in payments
        for entity_type, column in ENTITY_COLUMNS.items()
        if row[column] is not None
    )
    estimates = {row[:2]: row[2] for row in rows(result_df)}
    total = len(payments)
    assert {entity for entity, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for entity, estimate in estimates.items():
        assert exact[entity] >= 0.004 * total
        assert abs(estimate - exact[entity]) <= 0.001 * total
