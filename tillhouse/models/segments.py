"""Learn customer segments from purchase behaviour to classify unlabelled customers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.features import assemble_feature_vector
from tillhouse.runtime.scratch import materialize

# Per-customer aggregates of purchase frequency, discount usage, quantity and price.
BEHAVIOUR_FEATURES = {
    "frequency": "ln(count(*))",
    "discount_share": "avg(int(discount_pct > 0))",
    "discount_depth": "avg(double(discount_pct))",
    "units": "avg(ln(double(quantity)))",
    "list_price": "avg(ln(double(original_price)))",
}
HOLDOUT_MODULUS = 5


def classify_segments(
    facts: DataFrame, customers: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the stored and predicted segment for every customer with sales.

    A hash of the customer ID holds out 20% of labelled customers, so accuracy can be measured from
    the result. Averages over few sales are noisy, so the multinomial regression also includes each
    feature's interaction with frequency, allowing reliable averages to carry more weight.
    """
    customer_features = facts.groupBy("customer_id").agg(
        *(
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in BEHAVIOUR_FEATURES.items()
        )
    )
    labels = customers.select("customer_id", "customer_segment")
    df = materialize(
        customer_features.join(labels, "customer_id").selectExpr(
            "*",
            "customer_segment IS NOT NULL"
            f" AND pmod(xxhash64({seed}, customer_id), {HOLDOUT_MODULUS}) = 0 AS held_out",
        )
    )
    feature_exprs = [
        *BEHAVIOUR_FEATURES,
        *(f"frequency * {name}" for name in BEHAVIOUR_FEATURES),
    ]
    df = df.withColumn("features", assemble_feature_vector(feature_exprs))
    train_df = df.filter("customer_segment IS NOT NULL AND NOT held_out")

    indexer = StringIndexer(inputCol="customer_segment", outputCol="label").fit(
        train_df
    )
    segments = indexer.labels
    if len(segments) > 1:
        model = LogisticRegression(maxIter=30, regParam=0.001).fit(
            indexer.transform(train_df)
        )
        df = model.transform(df)
    else:
        df = df.withColumn("prediction", F.lit(0))
    predicted_segment = F.get(
        F.lit(segments).cast("array<string>"), F.col("prediction").cast("int")
    )
    return df.select(
        "customer_id",
        "customer_segment",
        "held_out",
        predicted_segment.alias("predicted_segment"),
    )
