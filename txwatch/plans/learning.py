"""ML jobs: fraud scoring, anomaly detection, customer clustering and traffic forecasting."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txwatch.models import anomaly, behavior_clusters, fraud_score
from txwatch.models.traffic_forecast import forecast, hourly_counts
from txwatch.plans.inputs import Inputs
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Warehouse


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = datetime(2025, 3, 13, tzinfo=UTC),
) -> DataFrame:
    """Train on data available before `as_of` and score later payments with the saved model.

    Ranking metrics for scored payments that have labels go to `models.fraud_score_quality`.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    labels = data.read("fraud_labels")
    features = materialize(
        fraud_score.build_features(data.payments(), data.cardholders())
    )
    before_cutoff = col("kafka_timestamp") < as_of

    train_labels = labels.filter(col("decided_at") < as_of)
    model = fraud_score.train(features.filter(before_cutoff), train_labels)
    fraud_score.save(model, warehouse)

    saved_model = fraud_score.load(warehouse)
    scores = materialize(
        fraud_score.score(saved_model, features.filter(~before_cutoff))
    )
    metrics = fraud_score.evaluate_scores(scores, labels)
    warehouse.versioned(fraud_score.QUALITY, metrics.schema).append(metrics)
    return scores


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score each payment's deviation from the customer's baseline, per feature and in total.

    Scoring is unsupervised, so it can detect fraud patterns that have not been labelled yet.
    """
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    features = anomaly.extract_features(data.payments())
    habits = warehouse.replace(anomaly.HABITS, anomaly.build_habits(features))
    profiles = anomaly.build_profiles(features, habits, data.cardholders())
    return anomaly.score(
        features, warehouse.replace(anomaly.PROFILES, profiles), habits
    )


def customer_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by payment frequency, method and location.

    Unlike bank-assigned segments, these clusters reflect observed behavior.
    """
    features = behavior_clusters.payment_behavior(Inputs(spark, data_dir).payments())
    return behavior_clusters.cluster_customers(features)


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 14, tzinfo=UTC),
) -> DataFrame:
    """Return forecast and actual hourly payment counts by category for three days from `as_of`.

    Traffic has daily and weekly seasonality, so only deviations from the forecast signal incidents.
    """
    return forecast(hourly_counts(Inputs(spark, data_dir).payments()), as_of)
