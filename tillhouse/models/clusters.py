"""Customer segmentation by k-means clustering of spending patterns."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import is_discounted, safe_divide, total
from tillhouse.models.features import assemble_feature_vector, standardize_features
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.runtime.scratch import materialize

FEATURES = ("log_transactions", "log_mean_amount", "discount_share")


def build_spending_features(facts: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each customer with at least one transaction."""
    mean_amount = safe_divide(F.greatest(total(), F.lit(0)), F.count("*"))
    return facts.groupBy("customer_id").agg(
        F.ln(F.count("*")).alias("log_transactions"),
        F.log1p(mean_amount).alias("log_mean_amount"),
        safe_divide(F.count_if(is_discounted()), F.count("*")).alias("discount_share"),
    )


def cluster_customers(
    facts: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return each customer's features and k-means ``cluster_id``, fitted on standardized features.

    A single run can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is
    used.
    """
    customer_features = materialize(build_spending_features(facts))
    scaled_cols = standardize_features(customer_features, FEATURES)
    if not scaled_cols:
        # MLlib fails on fewer than two distinct points.
        return customer_features.withColumn("cluster_id", F.lit(0))
    training_df = customer_features.withColumn(
        "features", assemble_feature_vector(scaled_cols)
    )
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
        )
        for seed in range(num_runs)
    )
    models = run_in_parallel(
        facts.sparkSession,
        *(partial(estimator.fit, training_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_df).drop("features")
