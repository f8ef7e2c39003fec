"""Predict which customers will make a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import select_dated_sales
from tillhouse.models.features import assemble_feature_vector
from tillhouse.runtime.scratch import materialize

_FEATURES = (
    "log1p(recency_days)",
    "log1p(days_last_month)",
    "log1p(days_last_half_year)",
)


def predict_repeat_purchases(
    facts: DataFrame, cutoff_date: date, horizon_days: int = 60
) -> DataFrame:
    """Predict the probability that each customer known on ``cutoff_date`` buys within the horizon.

    Training uses a cutoff one horizon earlier, so its labels are fully observed by ``cutoff_date``.
    Later facts only populate ``bought_again``, the actual outcome used for evaluation.
    """
    visits = materialize(
        select_dated_sales(facts).select("customer_id", "sale_date").distinct()
    )
    train_df = materialize(
        _build_features_and_labels(
            visits, cutoff_date - timedelta(days=horizon_days), horizon_days
        )
    )
    scoring_df = _build_features_and_labels(visits, cutoff_date, horizon_days)

    num_customers, num_repeat_buyers = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < num_repeat_buyers < num_customers:
        features = assemble_feature_vector(_FEATURES)
        examples = train_df.select(
            features.alias("features"), F.expr("double(bought_again) AS label")
        )
        model = LogisticRegression(maxIter=25, regParam=0.001, tol=1e-4).fit(examples)
        scoring_df = model.transform(scoring_df.withColumn("features", features))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes to train; fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_repeat_buyers + 1) / (num_customers + 2))
    return scoring_df.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _build_features_and_labels(
    visits: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build each customer's features as of ``cutoff_date`` and the ``bought_again`` label."""
    return (
        visits.withColumn("age", F.datediff(F.lit(cutoff_date), "sale_date"))
        .filter(F.col("age") >= -horizon_days)
        .groupBy("customer_id")
        .agg(
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("count_if(age BETWEEN 0 AND 29) AS days_last_month"),
            F.expr("count_if(age BETWEEN 0 AND 179) AS days_last_half_year"),
            F.expr("any(age < 0) AS bought_again"),
        )
        .filter("recency_days IS NOT NULL")
    )
