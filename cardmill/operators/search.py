"""Inverted index over product text, and BM25 keyword search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.text import terms, text_index
from cardmill.plans.evaluation import checkpoint, evaluate_once
from cardmill.plans.grouping import top_per_group
from cardmill.plans.joins import lookup_join, salted_join
from cardmill.sources.tables import snapshot

# Sentinel that never occurs in text. It is added to every product to compute corpus statistics.
_ALL_PRODUCTS_TERM = ""
# Scores are rounded for ranking so that floating-point summation order cannot affect the result.
_DECIMALS = 6


def _product_terms(products: DataFrame) -> DataFrame:
    return evaluate_once(products, "terms", terms(text_index())).select("id", "terms")


def build_term_postings(products: DataFrame) -> DataFrame:
    """Return ``term_count``, ``first_position`` and ``doc_count`` for each term in each product.

    Terms are sorted and counted within each product's row, so only the vocabulary is shuffled.
    """
    sorted_terms = F.expr("sort_array(arrays_zip(terms, positions))")
    run_starts = F.expr("filter(positions, i -> NOT terms[i] <=> get(terms, i - 1))")
    postings = snapshot(
        _product_terms(products)
        .filter(F.size("terms") > 0)
        .withColumn("positions", F.expr("sequence(0, size(terms) - 1)"))
        .transform(evaluate_once, "sorted", sorted_terms)
        .selectExpr("id", "positions", "sorted.terms", "sorted.positions AS origins")
        .transform(evaluate_once, "starts", run_starts)
        .select("*", F.posexplode("starts").alias("number", "start"))
        .selectExpr(
            "terms[start] AS term",
            "id",
            "bigint(coalesce(get(starts, number + 1), size(terms)) - start) AS term_count",
            "origins[start] AS first_position",
        )
    )
    doc_counts = postings.groupBy("term").agg(F.count("*").alias("doc_count"))
    return lookup_join(postings, doc_counts, "term", spread_by="id")


def keyword_search(
    products: DataFrame,
    queries: DataFrame,
    top_k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the exact ``top_k`` products by BM25 score for each ``(query_id, text)`` query.

    Products are scanned once, keeping only postings for the query terms. Queries with the same
    terms are deduplicated into one search, which scores only products that could reach its top k.
    """
    tokenized_queries = checkpoint(
        queries.select(
            "query_id", F.sort_array(F.array_distinct(terms("text"))).alias("terms")
        )
    ).filter(F.size("terms") > 0)
    searches = tokenized_queries.groupBy("terms").agg(F.min("query_id").alias("search"))
    search_terms = searches.select("search", F.explode("terms").alias("term"))

    postings = _postings_for_terms(products, search_terms.select("term"))
    corpus_stats = postings.filter(F.col("term") == _ALL_PRODUCTS_TERM).agg(
        F.count("*"), F.avg("length")
    )
    product_count, mean_length = corpus_stats.first()
    saturation = F.col("count") + k1 * (
        1 - b + b * F.col("length") / (mean_length or 1)
    )
    hits = postings.filter(F.col("term") != _ALL_PRODUCTS_TERM).select(
        "term", "id", (F.col("count") * (k1 + 1) / saturation).alias("weight")
    )

    term_stats = _term_statistics(hits, product_count, top_k)
    matched_terms = salted_join(
        search_terms, term_stats, "term", spread_by="search", how="inner"
    )
    scores = (
        _select_candidates(hits, checkpoint(_pruning_thresholds(matched_terms)))
        .join(hits, ["term", "id"])
        .groupBy("search", "id")
        .agg(F.sum(F.col("rarity") * F.col("weight")).alias("score"))
    )
    ranked = top_per_group(
        scores, ["search"], [F.round("score", _DECIMALS).desc(), "id"], top_k
    )
    results = searches.join(ranked, "search")
    per_query = salted_join(
        tokenized_queries, results, "terms", spread_by="query_id", how="inner"
    )
    return per_query.select("query_id", "place", "id", "score")


def _term_statistics(hits: DataFrame, product_count: int, top_k: int) -> DataFrame:
    """Compute each term's IDF (``rarity``) and its highest and ``top_k``-th highest weights."""
    doc_freq = F.count("*")
    idf = F.log1p((product_count - doc_freq + 0.5) / (doc_freq + 0.5))
    kth_weight = F.max(F.when(F.col("place") == top_k, F.col("weight")).otherwise(0))
    top_hits = top_per_group(hits, ["term"], [F.desc("weight")], top_k).groupBy("term")
    weights = top_hits.agg(
        F.max("weight").alias("best"), kth_weight.alias("last_listed")
    )
    return hits.groupBy("term").agg(idf.alias("rarity")).join(weights, "term")


def _pruning_thresholds(matched_terms: DataFrame) -> DataFrame:
    """Compute the minimum weight (``least_weight``) a candidate needs, per search and term.

    This is MaxScore pruning (Turtle and Flood, 1995). The k-th highest score from any single term
    is a lower bound for the top k. A product can reach it only if its highest-impact term makes up
    what all lower-impact terms combined cannot. This prunes most postings of common terms.
    """
    search_window = Window.partitionBy("search")
    max_score = F.col("rarity") * F.col("best")
    preceding = search_window.orderBy(max_score, "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = (
        F.max(F.col("rarity") * F.col("last_listed")).over(search_window)
        - 2 * 10**-_DECIMALS
    )
    required_score = cutoff - F.zeroifnull(F.sum(max_score).over(preceding))
    return matched_terms.select(
        "search",
        "term",
        "best",
        (required_score / F.col("rarity")).alias("least_weight"),
        F.collect_list(F.struct("term", "rarity"))
        .over(search_window)
        .alias("rarities"),
    ).filter("least_weight <= best")


def _select_candidates(hits: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per search, candidate product and search ``term``, with its ``rarity``."""

    def filter_by_threshold(
        postings: DataFrame, term_thresholds: DataFrame
    ) -> DataFrame:
        joined = lookup_join(
            postings, term_thresholds, "term", spread_by="id", how="inner"
        )
        return joined.filter("weight >= least_weight").drop("least_weight")

    # Pre-filter on each term's lowest threshold to limit the fan-out of the per-search join.
    min_thresholds = thresholds.groupBy("term").agg(
        F.min("least_weight").alias("least_weight")
    )
    candidates = filter_by_threshold(
        filter_by_threshold(hits, min_thresholds), thresholds
    )
    return candidates.select("search", "id", F.inline("rarities")).distinct()


def _postings_for_terms(products: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Count each search term and the sentinel per product, keeping the document ``length``."""
    sentinel = products.sparkSession.range(1).select(F.lit(_ALL_PRODUCTS_TERM))
    occurrences = (
        _product_terms(products)
        .withColumn("length", F.size("terms"))
        .select(
            "id",
            "length",
            F.explode(F.array_append("terms", _ALL_PRODUCTS_TERM)).alias("term"),
        )
    )
    vocabulary = search_terms.union(sentinel).distinct()
    matches = lookup_join(
        occurrences, vocabulary, "term", spread_by="id", how="left_semi"
    )
    return snapshot(matches.groupBy("id", "length", "term").count())
