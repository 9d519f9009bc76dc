"""Approximate aggregations and membership tests using small, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.plans.partitioning import coalesce_to_cores
from cardmill.sources.state import select_state_keys
from cardmill.sources.storage import Location, PathLike, replacing

# 2**14 registers take 8 KB and give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalized rank error of about 0.15%.
_KLL_SIZE = 2_000


def sketch_crawls(records: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of each crawl's distinct ``products`` and ``suppliers``."""
    product_id = F.when(F.col("id") > 0, F.col("id"))
    # Hash the supplier because the sketch ignores empty strings.
    supplier_hash = F.when(F.isnotnull("supplier"), F.xxhash64("supplier"))
    return (
        coalesce_to_cores(records)
        .groupBy("crawl_id")
        .agg(
            F.hll_sketch_agg(product_id, _HLL_LOG_REGISTERS).alias("products"),
            F.hll_sketch_agg(supplier_hash, _HLL_LOG_REGISTERS).alias("suppliers"),
        )
    )


def estimate_crawl_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and suppliers per crawl, and cumulative distinct products.

    Takes the output of :func:`sketch_crawls`. Partial or repeated sketches of a crawl are merged.
    """
    per_crawl = sketches.groupBy("crawl_id").agg(
        *[F.hll_union_agg(name).alias(name) for name in ("products", "suppliers")]
    )
    # The unpartitioned window is safe: it holds only one sketch per crawl.
    cumulative_sketch = F.hll_union_agg("products").over(Window.orderBy("crawl_id"))
    return per_crawl.select(
        "crawl_id",
        F.hll_sketch_estimate("products").alias("products"),
        F.hll_sketch_estimate("suppliers").alias("suppliers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("products_so_far"),
    )


def price_quantiles(
    products: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of positive prices per category, without interpolation."""
    sketches = (
        coalesce_to_cores(products.filter("price > 0"))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("products"),
            F.kll_sketch_agg_bigint("price", _KLL_SIZE).alias("prices"),
        )
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("prices", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    return sketches.select("category_id", "products", *quantiles)


def most_requested_ids(responses: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all ids with at least ``share`` of a source's requests, and none below half that.

    Uses a frequent-items sketch to avoid shuffling all ids. The error in each estimated frequency
    is less than a fifth of ``share``.
    """
    top_k = round(2 / share)
    top_items = F.call_function(
        "approx_top_k", F.col("nm_id"), F.lit(top_k), F.lit(16 * top_k)
    )
    return (
        coalesce_to_cores(responses)
        .groupBy("source")
        .agg(top_items.alias("top"), F.count("*").alias("source_rows"))
        .select("source", F.inline("top").alias("nm_id", "requests"), "source_rows")
        .filter(F.col("requests") >= F.col("source_rows") * (0.75 * share))
    )


@dataclass(frozen=True)
class LoadedIdBloomFilter:
    """A Bloom filter over the id state, stored as a table so it can scale beyond one machine.

    Each id sets a few ``bits`` of one 64-bit ``word``. At four ids per word, the table takes four
    bytes per id and the false positive rate is about 0.5%.
    """

    words: DataFrame
    word_count: int

    IDS_PER_WORD = 4
    BITS_PER_ID = 6
    SPARE_WORDS = 2**15
    _SIZE_FILE = "_word_count"

    @classmethod
    def build(cls, state: DataFrame) -> LoadedIdBloomFilter:
        ids = select_state_keys(state)
        word_count = ids.count() // cls.IDS_PER_WORD + cls.SPARE_WORDS
        masks = ids.select(*cls._place(F.col("id"), word_count))
        return cls(
            masks.groupBy("word").agg(F.bit_or("mask").alias("bits")), word_count
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> LoadedIdBloomFilter:
        word_count = int((Location(spark, path) / cls._SIZE_FILE).read_bytes())
        return cls(
            spark.read.schema("word long, bits long").parquet(str(path)), word_count
        )

    def save(self, path: PathLike) -> None:
        with replacing(Location(self.words.sparkSession, path)) as folder:
            self.words.sortWithinPartitions("word").write.parquet(str(folder))
            (folder / self._SIZE_FILE).write_bytes(str(self.word_count).encode())

    def screen(self, ids: DataFrame) -> DataFrame:
        """Add a ``maybe_loaded`` flag to distinct ``nm_id`` rows, with no false negatives."""
        hashed = ids.select(
            "*", *self._place(F.col("nm_id").cast("string"), self.word_count)
        )
        maybe_loaded = F.expr("coalesce(bits & mask = mask, false)").alias(
            "maybe_loaded"
        )
        return hashed.join(self.words, "word", "left").select(
            *ids.columns, maybe_loaded
        )

    @classmethod
    def _place(cls, key: Column, word_count: int) -> tuple[Column, Column]:
        # A bit offset within a word takes six bits, so a single hash supplies all the offsets.
        bit_hash = F.xxhash64(F.lit("bits"), key)
        one = F.lit(1).cast("long")
        mask = F.lit(0)
        for index in range(cls.BITS_PER_ID):
            bit_offset = F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_offset))
        return F.pmod(F.xxhash64(key), F.lit(word_count)).alias("word"), mask.alias(
            "mask"
        )
