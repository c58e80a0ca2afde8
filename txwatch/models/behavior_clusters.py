"""K-means clustering of customers by payment behavior."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
)

from txwatch.operators.payments import REMOTE_CHANNELS
from txwatch.session import in_parallel
from txwatch.storage.scratch import materialize


def payment_behavior(payments: DataFrame) -> DataFrame:
    """Compute each customer's payment count and remote, international and declined shares."""

    def share_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return payments.groupBy("customer_id").agg(
        count("*").alias("payment_count"),
        share_where(F.col("payment_channel").isin(*REMOTE_CHANNELS)).alias(
            "remote_share"
        ),
        share_where(F.col("is_international")).alias("international_share"),
        share_where(F.col("status") == "DECLINED").alias("declined_share"),
    )


def cluster_customers(
    behavior: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add `cluster_id` to the output of `payment_behavior`.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    """
    behavior = materialize(behavior)
    features = [
        ln("payment_count"),
        *(F.col(c) for c in behavior.columns if c.endswith("_share")),
    ]
    feature_stats = behavior.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ),
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(
            features, feature_stats, strict=True
        )
        if has_variance
    ]
    if not scaled_features:
        return behavior.withColumn("cluster_id", lit(0))

    dataset = behavior.withColumn("features", array_to_vector(array(*scaled_features)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, tol=0.02, predictionCol="cluster_id"
        ).fit(dataset)

    models = in_parallel(
        dataset.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(dataset).drop("features")
