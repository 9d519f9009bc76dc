"""Predict a product's category from its text.

Each term casts a weighted vote for every category it makes more likely. The model is a table of
these votes, trained and applied with aggregations and joins, so neither the vocabulary nor the set
of categories has to fit on one machine.

Common terms have small votes for many categories, so joining all votes would effectively cross join
products with categories. Prediction therefore uses only the top-k votes per term, and increases k
only while the remaining votes could change the winner. The predicted category is the same as if all
votes were counted.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.text import terms
from cardmill.models.holdout import TRAIN, role
from cardmill.plans.evaluation import checkpoint, checkpoint_with_metrics
from cardmill.plans.joins import lookup_join
from cardmill.plans.partitioning import spread

_INITIAL_DEPTH = 4
_DEPTH_GROWTH_FACTOR = 8

# Votes are scaled to integers so that totals do not depend on summation order.
_VOTE_SCALE = 1_000_000
# Sentinel term added to every product. It counts products per category; its tiny votes break ties.
_ALL_PRODUCTS_TERM = ""


def _extract_features(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct ``term``, plus ``name:``-prefixed name terms."""
    name_terms = terms("name")
    features = F.concat(
        F.array(F.lit(_ALL_PRODUCTS_TERM)),
        terms(F.concat_ws("\n", "name", "description")),
        F.coalesce(
            F.transform(name_terms, lambda term: F.concat(F.lit("name:"), term)),
            F.array(),
        ),
    )
    exploded = products.withColumn("term", F.explode(F.array_distinct(features)))
    return exploded.drop("name", "description")


def fit_term_votes(train_df: DataFrame) -> DataFrame:
    """Compute a ``vote`` for each ``term`` and positively associated ``candidate`` category.

    A vote is the category's share of the products containing the term, minus its prior (its share
    of all products).
    """
    is_sentinel = F.col("term") == _ALL_PRODUCTS_TERM
    pair_counts, metrics = checkpoint_with_metrics(
        _extract_features(train_df)
        .groupBy("term", F.col("category_id").alias("candidate"))
        .count(),
        products=F.sum(F.when(is_sentinel, F.col("count"))),
    )
    prior = F.col("count") / (metrics["products"] or 1)
    priors = pair_counts.filter(is_sentinel).select("candidate", prior.alias("prior"))

    # Each window partition has at most one row per category.
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("term")) + 1)
    lift = F.when(is_sentinel, share / 1_000).otherwise(share - F.col("prior"))
    return (
        lookup_join(pair_counts, priors, "candidate", spread_by="term")
        .select("term", "candidate", F.ceil(lift * _VOTE_SCALE).alias("vote"))
        .filter("vote > 0")
    )


def predict_from_votes(products: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the top-scoring ``predicted_category_id`` for each product ``id``.

    Ties go to the lowest category id. ``confidence`` is the category's share of the votes counted.
    """
    rank_window = Window.partitionBy("term").orderBy(F.desc("vote"), "candidate")
    ranked_votes = checkpoint(
        votes.withColumn("place", F.row_number().over(rank_window))
    )
    pending_df = products.select("id", "name", "description")
    top_k = _INITIAL_DEPTH
    predictions = []
    while True:
        scored_df = _count_votes(
            _extract_features(spread(pending_df, "id")), ranked_votes, top_k
        )
        scored_df, metrics = checkpoint_with_metrics(
            scored_df, open=F.count_if(~F.col("sure"))
        )
        predictions.append(scored_df.filter("sure").drop("sure"))
        if not metrics["open"]:
            return reduce(DataFrame.union, predictions)
        pending_df = pending_df.join(scored_df.filter("NOT sure"), "id", "left_semi")
        top_k *= _DEPTH_GROWTH_FACTOR


def _count_votes(features: DataFrame, ranked_votes: DataFrame, top_k: int) -> DataFrame:
    """Predict from each term's ``top_k`` votes, setting ``sure`` if the winner cannot change.

    ``unread`` is an upper bound on a term's vote for any category outside its ``top_k``.
    """
    max_remaining_vote = F.max(
        F.when(F.col("place") > top_k, F.col("vote")).otherwise(0)
    )
    top_votes = (
        ranked_votes.filter(F.col("place") <= top_k + 1)
        .withColumn("unread", max_remaining_vote.over(Window.partitionBy("term")))
        .filter(F.col("place") <= top_k)
    )
    top_candidate = F.min_by("candidate", F.struct(-F.col("votes"), "candidate"))
    runner_up_upper_bound = F.expr(
        "max(if(candidate = leader, 0, surplus)) + sum(unread)"
    )
    return (
        lookup_join(features, top_votes, "term", spread_by="id", how="inner")
        .groupBy("id", "candidate")
        .agg(
            F.sum("vote").alias("votes"),
            F.expr("sum(vote - unread) AS surplus"),
            F.expr("sum(if(place = 1, unread, 0)) AS unread"),
        )
        .withColumn("leader", top_candidate.over(Window.partitionBy("id")))
        .groupBy("id")
        .agg(
            F.min("leader").alias("predicted_category_id"),
            (F.max("votes") / (F.sum("votes") + _VOTE_SCALE)).alias("confidence"),
            ((F.sum("unread") == 0) | (F.max("votes") > runner_up_upper_bound)).alias(
                "sure"
            ),
        )
    )


def predict_category(products: DataFrame) -> DataFrame:
    """Train on 80% of the categorized products and predict a category for all products."""
    split_df = products.withColumn(
        "role", role("id", F.isnotnull("category_id"), "missing")
    )
    votes = fit_term_votes(split_df.filter(F.col("role") == TRAIN))
    return split_df.select("id", "role", "category_id").join(
        predict_from_votes(products, votes), "id", "left"
    )
