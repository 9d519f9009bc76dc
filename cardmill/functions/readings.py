"""Two-pass column parsing: the JVM handles most rows, with a Python fallback for the rest.

Each Python step in a task has its own worker process, and all of them run concurrently. Parsers
that are applied together share one step.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.plans.evaluation import evaluate_once


class TwoPassParser(NamedTuple):
    """The steps that compute a parsed column with a given name.

    ``first`` adds the column in the JVM. ``second`` runs the Python fallback for rows where it is
    null. ``settle`` merges the two result columns into the final value.
    """

    first: Callable[[DataFrame, str], DataFrame]
    second: Callable[[SparkSession, str], Column]
    settle: Callable[[str, str], Column] = F.coalesce


def with_parsed_columns(
    df: DataFrame, parsers: Mapping[str, TwoPassParser]
) -> DataFrame:
    """Add a column for each parser. Later parsers may use the JVM results of earlier ones."""
    for name, parser in parsers.items():
        df = parser.first(df, name)
    fallback_cols = {
        f"_{n}_again": p.second(df.sparkSession, n) for n, p in parsers.items()
    }
    df = df.withColumns(fallback_cols)
    for (name, parser), fallback_col in zip(parsers.items(), fallback_cols):
        df = evaluate_once(df, name, parser.settle(name, fallback_col))
    return df.drop(*fallback_cols)
