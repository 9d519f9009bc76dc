"""Track product prices from a stream of product records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmill.operators.recrawls import RECORD_ORDER
from cardmill.plans.grouping import top_per_group
from cardmill.schemas import PRICE_WATCH, PRODUCT_RECORDS
from cardmill.sources.storage import PathLike
from cardmill.streaming.keyed_table import KeyedTable
from cardmill.streaming.running import AVAILABLE_NOW, TriggerOptions

_OBSERVATION_COLUMNS = (*RECORD_ORDER, "price")


def price_watch_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    """Return the table written by :func:`stream_price_watch`."""
    return KeyedTable(spark, path, PRICE_WATCH, merge_watches)


def stream_price_watch(
    spark: SparkSession,
    records_path: PathLike,
    output: PathLike,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each product's current, previous and lowest price, allowing arbitrarily late data.

    Each row stores its two latest observations, which is enough to merge new records, so the table
    is the only state. Unlike a per-key stateful function, this pre-aggregates each micro-batch
    before the shuffle, even when the batch is skewed toward one product.
    """
    table = price_watch_table(spark, output)

    def upsert_batch(watches: DataFrame, batch_id: int) -> None:
        table.upsert(merge_watches(watches), batch_id)

    stream = trigger.reader(spark).schema(PRODUCT_RECORDS).parquet(str(records_path))
    watches = stream.filter("id > 0 AND price > 0").select(
        "id",
        F.col("price").alias("lowest_price"),
        F.array(F.struct(*_OBSERVATION_COLUMNS)).alias("latest"),
    )
    return trigger.start(
        watches.writeStream.foreachBatch(upsert_batch), table.progress_folder
    )


def merge_watches(watches: DataFrame) -> DataFrame:
    """Merge partial ``lowest_price`` values and ``latest`` observations into one row per ``id``.

    The result is independent of merge order and unaffected by duplicate observations.
    """
    observations = watches.select("id", F.inline("latest")).distinct()
    latest = (
        top_per_group(observations, ["id"], [F.desc(name) for name in RECORD_ORDER], 2)
        .groupBy("id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_OBSERVATION_COLUMNS)), asc=False
            ).alias("latest")
        )
    )
    lowest_prices = watches.groupBy("id").agg(
        F.min("lowest_price").alias("lowest_price")
    )
    return latest.join(lowest_prices, "id").selectExpr(
        "id",
        "latest[0].price AS price",
        "get(latest, 1).price AS previous_price",
        "lowest_price",
        "latest[0].fetched_at AS last_seen",
        "coalesce(latest[0].price < get(latest, 1).price, false) AS dropped",
        "latest",
    )
