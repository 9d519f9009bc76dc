"""Reconcile and merge the id state with the written dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.sources.state import select_state_keys


def _count_id_occurrences(state: DataFrame, products: DataFrame) -> DataFrame:
    """Return each id in either input as a string, with ``state_rows`` and ``in_dataset``."""
    tagged_ids = [
        select_state_keys(df).withColumn("from_state", F.lit(from_state))
        for df, from_state in ((state, True), (products, False))
    ]
    return (
        DataFrame.union(*tagged_ids)
        .groupBy("id")
        .agg(
            F.count_if("from_state").alias("state_rows"),
            (~F.bool_and("from_state")).alias("in_dataset"),
        )
    )


def merge_state(state: DataFrame, written: DataFrame) -> DataFrame:
    """Return the distinct ids in ``state`` and ``written``, flagging new ones as ``added``.

    Ids are compared as strings, so a state value such as "0123" stays distinct from "123".
    """
    return _count_id_occurrences(state, written).select(
        "id", (F.col("state_rows") == 0).alias("added")
    )


def reconcile_state(state: DataFrame, products: DataFrame) -> DataFrame:
    """Return ids where the state and dataset disagree, which an append would duplicate or skip."""
    problem = (
        F.when(F.col("state_rows") == 0, "missing_from_state")
        .when(~F.col("in_dataset"), "missing_from_dataset")
        .when(F.col("state_rows") > 1, "repeated_in_state")
    )
    id_counts = _count_id_occurrences(state, products)
    return id_counts.select("id", problem.alias("problem"), "state_rows").dropna(
        subset="problem"
    )
