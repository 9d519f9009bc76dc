"""Machine learning queries: predictions, embeddings and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.text import text_index
from cardmill.models import category, clusters, liveness, misfiling, neighbors, price
from cardmill.models.embedding import TextEmbedder
from cardmill.models.semantic_search import SemanticIndex
from cardmill.operators.crawl_reports import probed_ids
from cardmill.operators.documents import to_index_docs
from cardmill.operators.ids import distinct_ids
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import read_table, write_table


def embed_index_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a text embedding model, and return each product's index text and embedding."""
    documents = read_table(spark, tables, "products").select(
        "id", text_index().alias("text_index")
    )
    model = TextEmbedder.fit(documents, "text_index")
    model.save(spark, scratch_folder(spark, "text_model"))
    return model.with_embedding(documents, "text_index")


def semantic_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten semantic matches rated 4 to 5 for each user-entered category name."""
    products, categories = (
        read_table(spark, tables, name) for name in ("products", "categories")
    )
    index = SemanticIndex.build(
        to_index_docs(products, categories), scratch_folder(spark, "index")
    )
    queries = read_table(spark, tables, "category_selectors").select(
        "selector_id", "name"
    )
    return index.search(queries, "name", among="rating BETWEEN 4 AND 5").select(
        "selector_id",
        "place",
        "document.id",
        "document.category",
        "similarity",
        "query_embedding",
        "document.embedding",
    )


def similar_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find five similar products for each product with a valid embedding."""
    products = read_table(spark, tables, "products")
    return neighbors.find_similar_products(
        products, read_table(spark, tables, "product_vectors")
    )


def misfiled_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find each embedded product's nearest category and flag likely misclassifications."""
    products = read_table(spark, tables, "products")
    return misfiling.find_misclassified_products(
        products, read_table(spark, tables, "product_vectors")
    )


def cluster_products(spark: SparkSession, tables: str) -> DataFrame:
    """Group embeddings into twenty clusters, save the centroids, and return each id's cluster."""
    clustering = clusters.cluster_vectors(read_table(spark, tables, "product_vectors"))
    write_table(clustering.centres, scratch_folder(spark, "cluster_centres"))
    return clustering.members


def predict_category(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a category from the text of every product, including uncategorized ones."""
    return category.predict_category(read_table(spark, tables, "products"))


def predict_price(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each product's price, to impute invalid prices and detect outliers."""
    return price.predict_price(read_table(spark, tables, "products"))


def predict_live_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each probed or input id is a product, to prioritize crawling."""
    probed = probed_ids(read_table(spark, tables, "responses"))
    return liveness.predict_live_ids(
        probed, distinct_ids(read_table(spark, tables, "id_lines"))
    )
