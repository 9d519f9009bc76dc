"""Build the published product formats: normalized rows and search index documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.text import clean_text, digest, text_index
from cardmill.operators.categories import with_category_name
from cardmill.operators.recrawls import latest_valid_records
from cardmill.plans.evaluation import evaluate_once
from cardmill.schemas import INDEX_DOC, NORMALIZED_PRODUCT
from cardmill.sources.tables import conform_to_schema

_METADATA_COLUMNS = ("brand", "category_id", "price", "rating", "feedbacks")


def to_normalized(
    products: DataFrame, categories: DataFrame, price_divisor: float = 1
) -> DataFrame:
    """Products with clean text and category names, less those left without title or description."""
    cleaned = F.struct(
        clean_text("name").alias("title"),
        clean_text("description").alias("description"),
    )
    normalized = (
        evaluate_once(products, "cleaned", cleaned)
        .select("id", "cleaned.*", *_METADATA_COLUMNS)
        .filter("title != '' AND description != ''")
        .withColumn("price", F.col("price") / float(price_divisor))
    )
    return conform_to_schema(
        with_category_name(normalized, categories), NORMALIZED_PRODUCT
    )


def to_index_docs(
    products: DataFrame, categories: DataFrame, vectors: DataFrame | None = None
) -> DataFrame:
    """Build one index document per product, with its ``embedding`` from ``vectors`` if present."""
    documents = products.select(
        "id", text_index().alias("text_index"), *_METADATA_COLUMNS
    )
    documents = with_category_name(documents, categories)
    if vectors is not None:
        documents = documents.join(vectors.select("id", "embedding"), "id", "left")
    return conform_to_schema(documents, INDEX_DOC)


def index_changes(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return the documents to upsert into an index of ``products``, given recrawled ``records``.

    The ``action`` is insert for a new product, reembed if the text changed, and patch if only the
    metadata changed.
    """
    indexed = products.select(
        "id",
        digest(text_index()).alias("indexed_text"),
        F.struct(*_METADATA_COLUMNS).alias("indexed_metadata"),
    )
    latest = latest_valid_records(records).select(
        "id", text_index().alias("text_index"), *_METADATA_COLUMNS
    )
    action = (
        F.when(F.isnull("indexed_text"), "insert")
        .when(digest("text_index") != F.col("indexed_text"), "reembed")
        .when(F.struct(*_METADATA_COLUMNS) != F.col("indexed_metadata"), "patch")
    )
    return (
        evaluate_once(latest.join(indexed, "id", "left"), "action", action)
        .select("id", "action", "text_index", *_METADATA_COLUMNS)
        .dropna(subset="action")
        .withColumn("price", F.col("price").cast("double"))
    )
