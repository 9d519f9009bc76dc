"""Jobs that publish tables for downstream use: normalized products, index documents, summaries."""

import logging

from pyspark.sql import DataFrame

from cardmill.operators import attributes, documents, sketches
from cardmill.sources.storage import PathLike
from cardmill.sources.tables import write_and_count

log = logging.getLogger(__name__)


def publish_normalized_products(
    products: DataFrame,
    categories: DataFrame,
    output_path: PathLike,
    price_divisor: float = 1,
) -> DataFrame:
    """Overwrite ``output_path`` with the normalized products, and log how many were dropped."""
    normalized_df, num_written = write_and_count(
        documents.to_normalized(products, categories, price_divisor), output_path
    )
    num_dropped = products.count() - num_written
    log.info(
        "Wrote %d products to %s; %d had no title or description",
        num_written,
        output_path,
        num_dropped,
    )
    return normalized_df


def publish_index_docs(
    products: DataFrame,
    categories: DataFrame,
    output_path: PathLike,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``output_path`` with one search index document per product."""
    docs_df, num_written = write_and_count(
        documents.to_index_docs(products, categories, vectors), output_path
    )
    log.info("Wrote %d index documents to %s", num_written, output_path)
    return docs_df


def publish_attributes(
    payloads: DataFrame, products: DataFrame, output_path: PathLike
) -> DataFrame:
    """Overwrite ``output_path`` with the product attributes, and return their search facets."""
    attributes_df, num_written = write_and_count(
        attributes.product_attributes(payloads, products), output_path
    )
    log.info("Wrote %d product attributes to %s", num_written, output_path)
    return attributes.attribute_facets(attributes_df)


def record_crawl_reach(records: DataFrame, sketches_path: PathLike) -> DataFrame:
    """Append crawl sketches to ``sketches_path``, and estimate the reach of all stored crawls.

    Incremental and idempotent: a new crawl needs only its own records, and appending the same
    records again does not change the estimates.
    """
    sketches_df = sketches.sketch_crawls(records)
    sketches_df.write.parquet(str(sketches_path), mode="append")
    stored_df = records.sparkSession.read.schema(sketches_df.schema).parquet(
        str(sketches_path)
    )
    return sketches.estimate_crawl_reach(stored_df)
