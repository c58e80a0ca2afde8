"""Model evaluation on held-out data, using both synthetic traffic and the sample dataset."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.builders import TableArchive, cardholder, create_dataframe, payment
from tests.comparison import collect_records, rows
from txwatch.models import fraud_score
from txwatch.plans import learning
from txwatch.plans.inputs import Inputs

FIRST_DAY = datetime(2025, 3, 3)
SCORED_FROM = datetime(2025, 3, 13)
FORECAST_FROM = datetime(2025, 3, 14)
HOUR = timedelta(hours=1)


def generate_synthetic_traffic() -> dict[str, list[dict]]:
    """Generate two weeks of daytime payments for four customer types, with fraud and bad rows."""
    rng, payments, labels = Random(1), [], []
    for _ in range(14_000):
        hour = rng.triangular(6, 22, 17)
        time = FIRST_DAY + timedelta(days=rng.randrange(14), hours=hour)
        customer = rng.randrange(120)
        is_fraud = rng.random() < 0.04
        fields = {
            "customer_id": f"C{customer}",
            "card_number": f"K{customer}",
            "device_id": f"D{customer}",
            "merchant_category": rng.choice(["RETAIL"] * 8 + ["FUEL", None]),
            "amount": rng.lognormvariate(3, 0.5),
            "payment_channel": (
                "ONLINE" if customer % 2 and rng.random() < 0.9 else "POS"
            ),
            "is_international": customer % 4 > 1 and rng.random() < 0.5,
            "status": "DECLINED" if customer % 2 and rng.random() < 0.3 else "APPROVED",
        }
        if is_fraud:
            fields |= {"amount": rng.lognormvariate(5, 1), "payment_channel": "ONLINE"}
            fields |= {
                "device_id": f"X{rng.random()}",
                "country": rng.choice(["DE", "BR"]),
            }
        edge_cases = [
            {"amount": math.nan},
            {"amount": -5.0},
            {"amount": None},
            {"customer_id": ""},
        ]
        edge_cases += [
            dict.fromkeys(["device_id", "country", "status", "transaction_timestamp"])
        ]
        payments.append(payment(time, **fields | rng.choice([{}] * 200 + edge_cases)))
        if is_fraud or rng.random() < 0.2:
            label = {"is_fraud": is_fraud, "decided_at": time + 9 * HOUR}
            labels.append({"transaction_id": payments[-1]["transaction_id"], **label})
    customers = [cardholder(f"C{number}") for number in [1, *range(110)]]
    customers += [cardholder(None), cardholder("C110", 0.0), cardholder("C111", None)]
    return {"card_payments": payments, "fraud_labels": labels, "cardholders": customers}


def populate_tables(
    tables: TableArchive, records_by_table: dict[str, list[dict]]
) -> TableArchive:
    for name, records in records_by_table.items():
        tables.add(name, *records)
    return tables


@pytest.fixture(scope="module")
def traffic() -> dict[str, list[dict]]:
    return generate_synthetic_traffic()


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory, traffic) -> Inputs:
    return populate_tables(
        TableArchive(spark, str(tmp_path_factory.mktemp("models"))), traffic
    )


@pytest.fixture(params=["made up", "sample"])
def data(request, spark, made_up, sample_data) -> Inputs:
    return made_up if request.param == "made up" else Inputs(spark, sample_data)


def area_under_roc(scores: list[tuple[str, float]], data: Inputs) -> float:
    label_rows = rows(
        data.read("fraud_labels"), "decided_at", "is_fraud", "transaction_id"
    )
    labels = {
        transaction_id: is_fraud for _, is_fraud, transaction_id in sorted(label_rows)
    }
    fraud_scores, legitimate_scores = (
        np.array(
            [
                score
                for transaction_id, score in scores
                if labels.get(transaction_id) is label
            ]
        )
        for label in (True, False)
    )
    assert min(len(fraud_scores), len(legitimate_scores)) >= 30
    return (np.sign(fraud_scores[:, None] - legitimate_scores).mean() + 1) / 2


def test_fraud_model_meets_and_reports_holdout_auc(spark, data, warehouse):
    scored_df = learning.fraud_score_model(spark, data.folder, warehouse.root)
    scores = rows(scored_df, "transaction_id", "fraud_score")
    arrival_times = rows(data.payments(), "kafka_timestamp")
    assert len(scores) == sum(time >= SCORED_FROM for (time,) in arrival_times)
    assert all(0 <= score <= 1 for _, score in scores)
    auc = area_under_roc(scores, data)
    assert auc >= 0.8
    [(reported_auc,)] = rows(warehouse.read(fraud_score.QUALITY), "area_under_roc")
    assert reported_auc == pytest.approx(auc, abs=0.001)


def test_labels_after_cutoff_do_not_leak_into_scores(spark, tables, made_up, traffic):
    flipped_labels = [
        label | {"is_fraud": label["is_fraud"] != (label["decided_at"] >= SCORED_FROM)}
        for label in traffic["fraud_labels"]
    ]
    populate_tables(tables, traffic | {"fraud_labels": flipped_labels})
    before, after = (
        dict(
            rows(
                learning.fraud_score_model(spark, folder), "kafka_offset", "fraud_score"
            )
        )
        for folder in (made_up.folder, tables.folder)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_anomaly_scores_detect_fraud_without_labels(spark, data):
    scored_df = learning.payment_anomaly_scores(spark, data.folder)
    scores = rows(scored_df, "transaction_id", "anomaly_score")
    assert len(scores) == data.payments().count()
    assert all(0 <= score < math.inf for _, score in scores)
    assert area_under_roc(scores, data) >= 0.75


def test_clusters_meet_explained_variance_threshold(spark, data):
    features_by_customer = defaultdict(list)
    for row in collect_records(data.payments()):
        is_remote = row["payment_channel"] in ("ONLINE", "MOBILE")
        features = (
            is_remote,
            row["is_international"] is True,
            row["status"] == "DECLINED",
        )
        features_by_customer[row["customer_id"]].append(features)
    customers = rows(learning.customer_behavior_clusters(spark, data.folder))
    assert len(customers) == len(features_by_customer)
    for customer_id, count, *shares, _ in customers:
        assert count == len(features_by_customer[customer_id])
        assert shares == pytest.approx(
            np.mean(features_by_customer[customer_id], axis=0)
        )

    points = np.array(
        [[math.log(count), *shares] for _, count, *shares, _ in customers]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array([row[-1] for row in customers])
    assert set(cluster_ids) <= set(range(5))
    clusters = [points[cluster_ids == cluster_id] for cluster_id in set(cluster_ids)]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.55 * (points**2).sum()


def test_forecast_outperforms_mean_baseline(spark, data):
    counts = Counter(
        (category, time.replace(minute=0, second=0, microsecond=0))
        for category, time in rows(
            data.payments(), "merchant_category", "kafka_timestamp"
        )
    )
    categories = {category for category, hour in counts if hour < FORECAST_FROM}
    hours = [FORECAST_FROM + n * HOUR for n in range(72)]
    forecasts = {
        row[:2]: row[2:] for row in rows(learning.traffic_forecast(spark, data.folder))
    }
    assert {key: actual for key, (actual, _) in forecasts.items()} == {
        (category, hour): counts[category, hour]
        for category in categories
        for hour in hours
    }
    evaluated_count = 0
    for series in [categories, *([category] for category in categories)]:
        actual, forecast = np.sum(
            [[forecasts[c, hour] for hour in hours] for c in series], 0
        ).T
        if actual.sum() >= 2000:
            last_week = [
                counts[c, FORECAST_FROM - n * HOUR]
                for c in series
                for n in range(1, 169)
            ]
            assert (
                abs(actual - forecast).sum()
                <= 0.6 * abs(actual - sum(last_week) / 168).sum()
            )
            evaluated_count += 1
    assert evaluated_count > 0


def test_payments_after_cutoff_do_not_leak_into_forecast(
    spark, tables, made_up, traffic
):
    cutoff = FORECAST_FROM.replace(tzinfo=UTC)
    training_rows = (
        row for row in traffic["card_payments"] if row["kafka_timestamp"] < cutoff
    )
    tables.add("card_payments", *training_rows)
    with_holdout, without_holdout = (
        {row[:2]: row[-1] for row in rows(learning.traffic_forecast(spark, folder))}
        for folder in (made_up.folder, tables.folder)
    )
    assert with_holdout == pytest.approx(without_holdout)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (learning.fraud_score_model, "fraud_score"),
        (learning.payment_anomaly_scores, "anomaly_score"),
        (learning.customer_behavior_clusters, "cluster_id"),
        (learning.traffic_forecast, "forecast_count"),
    ],
)
def test_edge_case_rows_produce_finite_predictions(spark, awkward, job, column):
    predictions = rows(job(spark, awkward.folder), column)
    assert predictions and all(
        0 <= prediction < math.inf for (prediction,) in predictions
    )


def test_new_device_is_more_anomalous_than_hundreds_of_known_devices(spark, tables):
    def make_online_payment(device: str, day: int) -> dict:
        time = FIRST_DAY + timedelta(days=day)
        return payment(
            time, transaction_id=device, device_id=device, payment_channel="ONLINE"
        )

    history = (
        make_online_payment(f"D{number}", day)
        for number in range(500)
        for day in range(5)
    )
    tables.add("card_payments", *history, make_online_payment("new", 4))
    scored_df = learning.payment_anomaly_scores(spark, tables.folder)
    device_scores = dict(rows(scored_df, "transaction_id", "device_surprise"))
    assert device_scores.pop("new") > max(device_scores.values()) + 2


def test_forecast_uses_history_of_any_age(spark, tables):
    old_timestamps = (
        FIRST_DAY - timedelta(days=400 + day, hours=-9) for day in range(10)
    )
    tables.add(
        "card_payments", *(payment(time) for time in old_timestamps for _ in range(6))
    )
    forecast_df = learning.traffic_forecast(spark, tables.folder).filter(
        "forecast_count > 0"
    )
    by_hour = [(hour.hour, count) for _, hour, _, count in rows(forecast_df)]
    assert by_hour == [(9, pytest.approx(6))] * 3


def test_auc_distinguishes_nearly_equal_scores(spark, as_if_large):
    scores = [(str(n), 0.5 + n // 2 * 1e-12) for n in range(40)]
    labels = [(str(n), n >= 19, FIRST_DAY) for n in range(40)]
    metrics_df = fraud_score.evaluate_scores(
        create_dataframe(
            spark, scores, "transaction_id string, fraud_score double"
        ).selectExpr(
            "*", "0 AS kafka_partition", "bigint(transaction_id) AS kafka_offset"
        ),
        create_dataframe(
            spark,
            labels,
            "transaction_id string, is_fraud boolean, decided_at timestamp",
        ),
    )
    assert metrics_df.first().area_under_roc == pytest.approx(1 - 0.5 / (19 * 21))
