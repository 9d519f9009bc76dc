"""Predict a product's price from its category, brand and supplier.

Log price is modelled as a global mean plus one effect per attribute. The effects are fitted
sequentially, each by a single aggregation over the residuals of the previous ones.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.models.holdout import TRAIN, role
from cardmill.plans.joins import lookup_join

# Pseudo-counts per attribute, in fitting order. Each effect is shrunk as if this many extra
# products had a zero residual, which avoids overfitting to rare values.
SHRINKAGE = {"category_id": 0.5, "brand": 3.0, "supplier": 20.0}

# Clip residuals at a factor of ten to limit the influence of outliers such as unit errors.
_MAX_LOG_RESIDUAL = math.log(10)


def predict_price(products: DataFrame) -> DataFrame:
    """Train on 80% of the priced products and predict ``expected_price`` for all products."""
    predictions = products.select(
        "id",
        role("id", F.col("price") > 0, "unpriced").alias("role"),
        "price",
        *SHRINKAGE
    )
    is_train = F.col("role") == TRAIN
    global_mean = predictions.filter(is_train).agg(F.avg(F.log("price"))).first()[0]
    predictions = predictions.withColumn("level", F.lit(global_mean).cast("double"))

    residual = F.log("price") - F.col("level")
    target = residual
    for attribute, shrinkage in SHRINKAGE.items():
        effects = (
            predictions.filter(is_train)
            .groupBy(attribute)
            .agg((F.sum(target) / (F.count("*") + shrinkage)).alias("effect"))
        )
        predictions = (
            lookup_join(predictions, effects, attribute, spread_by="id")
            .withColumn("level", F.col("level") + F.zeroifnull("effect"))
            .drop("effect")
        )
        # A category can legitimately be far from the global mean, so clip only for later effects.
        target = F.greatest(
            F.least(residual, F.lit(_MAX_LOG_RESIDUAL)), F.lit(-_MAX_LOG_RESIDUAL)
        )
    return predictions.select(
        "id", "role", "price", F.exp("level").alias("expected_price")
    )
