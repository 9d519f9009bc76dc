"""Estimate the probability that an id is a real product from the probe results of nearby ids.

Ids are allocated in ranges of unknown length. The live rate is therefore estimated on nested
blocks from coarse to fine, each using its parent block's estimate as the prior.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.models.holdout import TRAIN, role
from cardmill.plans.evaluation import checkpoint_with_metrics

# The blocks are 2**bits ids wide.
BLOCK_BITS = (26, 24, 23, 22, 21, 19)
# Prior strength: the probe count at which a block's observed rate and its prior have equal weight.
PRIOR_PROBES = 25


def _block_prefix(bits: int) -> Column:
    return F.shiftright("block", bits - BLOCK_BITS[-1])


def predict_live_ids(probed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Predict ``chance`` for each probed ``(nm_id, live)`` row and distinct candidate ``nm_id``.

    The model trains on 80% of the probed ids. Group sizes are bounded regardless of data volume:
    the block widths cap both the ids per finest block and the finest blocks per coarsest block.
    """
    train_label = F.when(F.col("role") == TRAIN, F.col("live"))
    aggregations = {"probes": F.count(train_label), "hits": F.count_if(train_label)}
    ids, totals = checkpoint_with_metrics(
        probed.join(candidates, "nm_id", "full")
        .withColumn("role", role("nm_id", F.isnotnull("live"), "unprobed"))
        .withColumn("block", F.shiftright("nm_id", BLOCK_BITS[-1])),
        **aggregations,
    )

    probability = F.lit((totals["hits"] + 1) / (totals["probes"] + 2))
    for bits in BLOCK_BITS:
        block_window = Window.partitionBy("widest", _block_prefix(bits))
        hits = F.sum("hits").over(block_window)
        probes = F.sum("probes").over(block_window)
        probability = (hits + probability * PRIOR_PROBES) / (probes + PRIOR_PROBES)
    block_probabilities = (
        ids.groupBy("block")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumn("widest", _block_prefix(BLOCK_BITS[0]))
        .repartition("widest")
        .select("block", probability.alias("chance"))
    )
    return ids.join(block_probabilities, "block").select(
        "nm_id", "role", "live", "chance"
    )
