"""Connected components via the large-star/small-star algorithm, using only DataFrame operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count never
increases, and the number of iterations is logarithmic in the size of the largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.plans.evaluation import checkpoint_with_metrics
from cardmill.plans.joins import salted_join

EDGES_PER_TASK = 250_000


def star_components(edges: DataFrame) -> DataFrame:
    """Given ``(a, b)`` edges, return each ``node`` with its component's minimum node as ``label``.

    The minimum node itself is omitted. Each iteration is checkpointed to the shared directory.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS label", "true AS moved"
    )
    while True:
        edges, metrics = checkpoint_with_metrics(
            edges, size=F.count("*"), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select("node", "label")
        edges = _contract_stars(
            edges.select("node", "label"), metrics["size"] <= EDGES_PER_TASK
        )


def _contract_stars(edges: DataFrame, fits_one_task: bool) -> DataFrame:
    """Relink each edge to the minimum neighbour of its smaller endpoint, then of its larger one.

    If ``fits_one_task``, coalesce to one partition to avoid a shuffle. Otherwise, salt the joins to
    handle skew at star centres.
    """

    def with_min_neighbour(df: DataFrame, join_key: str, salt_col: str) -> DataFrame:
        min_neighbours = (
            df.groupBy("node").agg(F.min("label")).toDF(join_key, "smallest")
        )
        if fits_one_task:
            return df.join(F.broadcast(min_neighbours), join_key, "left")
        return salted_join(df, min_neighbours, join_key, spread_by=salt_col)

    edges = edges.coalesce(1) if fits_one_task else edges
    large_star_edges = with_min_neighbour(edges, "label", "node").selectExpr(
        "node", "coalesce(smallest, label) AS label", "smallest IS NOT NULL AS moved"
    )
    return (
        with_min_neighbour(large_star_edges, "node", "label")
        .selectExpr(
            "if(label = smallest, node, label) AS node",
            "smallest AS label",
            "moved OR label != smallest AS moved",
        )
        .groupBy("node", "label")
        .agg(F.bool_or("moved").alias("moved"))
    )
