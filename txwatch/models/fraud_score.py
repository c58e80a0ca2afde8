"""Supervised fraud scoring, trained on labels from investigated payments.

The model is a regularized logistic regression on binned, hashed features. Its optimum is unique,
so the same labels give the same model regardless of partitioning. Feature hashing avoids a
vocabulary that could grow with the data.
"""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, upper

from txwatch.functions import money
from txwatch.functions.times import utc_hour
from txwatch.operators.insights import latest_verdicts
from txwatch.operators.ordered import forward_fill, with_running_aggregates, total
from txwatch.operators.skew import join_dimension
from txwatch.schemas import KAFKA_POSITION_COLUMNS
from txwatch.storage.scratch import materialize
from txwatch.storage.warehouse import Table, Warehouse

MODELS = Table("models.fraud_score", "Where the current fraud model is saved")
QUALITY = Table(
    "models.fraud_score_quality", "How well each fraud model ranked later payments"
)

# Amounts, ratios and time gaps are binned on a log scale, since both very small and very large
# values are suspicious.
_FEATURES = {
    "channel": "payment_channel",
    "status": "status",
    "category": "merchant_category",
    "abroad": "is_international",
    "amount": "floor(log2(amount))",
    "share_of_limit": "floor(ln(try_divide(amount, transaction_limit)))",
    "time_of_day": "hour div 3",
    "risk": "risk_score div 20",
    "pause": "floor(ln(1 + unix_seconds(kafka_timestamp) - unix_seconds(previous.arrived_at)))",
    "previous_status": "previous.status",
    "same_device": "device_id = previous.device_id",
    "same_country": "country = previous.country",
}
_INTERACTIONS = (
    ("channel", "amount"),
    ("channel", "abroad"),
    ("abroad", "same_country"),
    ("pause", "same_device"),
    ("status", "previous_status"),
)
_NUM_HASH_FEATURES = 4096


def build_features(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Build features (`traits`) from each payment, its card's previous payment and its customer."""
    df = payments.select(
        *KAFKA_POSITION_COLUMNS,
        "transaction_id",
        "kafka_timestamp",
        "customer_id",
        "card_number",
        "device_id",
        "is_international",
        money.finite_or_null("amount").alias("amount"),
        utc_hour("kafka_timestamp").alias("hour"),
        *(
            upper(name).alias(name)
            for name in ("payment_channel", "status", "merchant_category", "country")
        ),
    )
    lag_fields = struct(
        F.expr("kafka_timestamp AS arrived_at"), "status", "device_id", "country"
    )
    df = with_running_aggregates(
        df,
        ["card_number"],
        ["kafka_timestamp", *KAFKA_POSITION_COLUMNS],
        previous=forward_fill(lag_fields, includes_own_row=False),
    )
    customers = cardholders.groupBy("customer_id").agg(
        F.min(money.finite_or_null("transaction_limit")).alias("transaction_limit"),
        F.max("risk_score").alias("risk_score"),
    )
    base_columns = [*KAFKA_POSITION_COLUMNS, "transaction_id", "kafka_timestamp"]
    df = join_dimension(df, customers, "customer_id", "left", skew_from=payments)
    hash_exprs = (
        f"hash('{name}', {expr}) AS {name}" for name, expr in _FEATURES.items()
    )
    features = array(*_FEATURES, *(F.hash(*pair) for pair in _INTERACTIONS))
    return df.selectExpr(*base_columns, *hash_exprs).select(
        *base_columns, features.alias("traits")
    )


def train(
    features: DataFrame, labels: DataFrame, regularization: float = 0.05
) -> LogisticRegressionModel:
    """Fit the model on labeled payments only. Unlabeled payments are not assumed to be genuine."""
    examples = join_dimension(
        features, latest_verdicts(labels), "transaction_id"
    ).selectExpr("traits", "double(is_fraud) AS label")
    # One featureless example per class acts as a prior: the model stays defined when there are
    # no labels yet, or only one class is present.
    prior = features.sparkSession.range(2, numPartitions=1).selectExpr(
        "array()", "double(id)"
    )
    estimator = LogisticRegression(regParam=regularization, tol=1e-5)
    # Few payments are labeled, so rebalance: each iteration needs far fewer tasks than the scan.
    return estimator.fit(
        _hash_features(materialize(examples.union(prior).hint("rebalance")))
    )


def save(model: LogisticRegressionModel, warehouse: Warehouse) -> None:
    """Save the model and register it as the current version. Earlier versions are retained."""
    path = warehouse.path(f"models.saved.fraud_score_{uuid4().hex}")
    model.save(path)
    pointer = warehouse.spark.range(1, numPartitions=1).select(lit(path).alias("path"))
    warehouse.replace(MODELS, pointer)


def load(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the most recently saved model."""
    return LogisticRegressionModel.load(warehouse.read(MODELS).first().path)


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Predict a `fraud_score` between 0 and 1 for each payment."""
    probability = vector_to_array(col("probability"))[1].alias("fraud_score")
    return model.transform(_hash_features(features)).select(
        *KAFKA_POSITION_COLUMNS, "transaction_id", probability
    )


def evaluate_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of scored payments per class and the ROC AUC."""
    counts_by_score = materialize(
        join_dimension(scores, latest_verdicts(labels), "transaction_id")
        .groupBy("fraud_score")
        .agg(
            F.expr("count_if(is_fraud) AS frauds"),
            F.expr("count_if(NOT is_fraud) AS genuine"),
        )
    )
    ranked = with_running_aggregates(
        counts_by_score, [], ["fraud_score"], genuine_so_far=total(col("genuine"))
    )
    return ranked.withColumn(
        "outranked", F.expr("genuine_so_far - genuine / 2")
    ).selectExpr(
        "current_timestamp() AS measured_at",
        "zeroifnull(sum(frauds)) AS fraud_payments",
        "zeroifnull(sum(genuine)) AS genuine_payments",
        "try_divide(sum(frauds * outranked), double(sum(frauds)) * sum(genuine)) AS area_under_roc",
    )


def _hash_features(features: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(features)
