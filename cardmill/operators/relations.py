"""Product and category relationships: variants, families, redirects and the category tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.text import digest
from cardmill.operators.cards import card_id, with_card
from cardmill.plans.evaluation import checkpoint
from cardmill.plans.graphs import connected_components, follow_pointers, list_ancestors
from cardmill.plans.joins import salted_join


def variant_groups(products: DataFrame) -> DataFrame:
    """Return one row per known root, with its variants, price range and most reviewed variant.

    Only the variant ids are collected into an array, at eight bytes each. If a root may have too
    many variants to fit in one row, use :func:`product_variants`.
    """
    variants = products.filter("root > 0")
    ids = variants.groupBy("root").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    groups = _summarize_variants(variants)
    return groups.join(ids, "root").select(
        "root", "variants", "ids", *groups.columns[2:]
    )


def product_variants(products: DataFrame) -> DataFrame:
    """Like :func:`variant_groups`, but return one row per variant to support roots of any size."""
    variants = products.filter("root > 0")
    members = variants.select("id", "root")
    return salted_join(
        members, _summarize_variants(variants), "root", spread_by="id", how="inner"
    )


def _summarize_variants(variants: DataFrame) -> DataFrame:
    positive_price = F.when(F.col("price") > 0, F.col("price"))
    # Structs sort nulls first. Bitwise NOT breaks ties by lowest id without risking overflow.
    most_reviewed = F.max_by(
        F.struct("id", "name"), F.struct("feedbacks", F.bitwise_not("id"))
    )
    return variants.groupBy("root").agg(
        F.count("*").alias("variants"),
        F.min(positive_price).alias("min_price"),
        F.max(positive_price).alias("max_price"),
        most_reviewed["id"].alias("lead_id"),
        most_reviewed["name"].alias("lead_name"),
        F.count_distinct("category_id").alias("categories"),
    )


def product_families(products: DataFrame) -> DataFrame:
    """Assign each product to a family using connected components.

    Products are linked if they share a root, or both supplier and description. Each product is
    connected to the lowest id with the same link key, so a group of n produces n - 1 edges.
    """
    relisting_key = F.concat(
        F.octet_length("supplier"), F.lit(" "), "supplier", "description"
    )
    members = checkpoint(
        products.select(
            "id",
            F.when(F.col("root") > 0, F.col("root")).alias("root"),
            digest(relisting_key).alias("relisting"),
        )
    )
    link_keys = F.array(F.col("root").cast("string").cast("binary"), "relisting")
    links = members.select("id", F.explode(link_keys).alias("link")).dropna()
    hubs = links.groupBy("link").agg(
        F.min("id").alias("hub"), F.count("*").alias("size")
    )
    edges = (
        salted_join(links, hubs.filter("size > 1"), "link", spread_by="id", how="inner")
        .filter("id != hub")
        .selectExpr("id AS a", "hub AS b")
    )

    labels = connected_components(edges).toDF("id", "label")
    labelled = checkpoint(
        members.join(labels, "id", "left").selectExpr(
            "id", "root", "coalesce(label, id) AS label"
        )
    )
    families = labelled.groupBy("label").agg(
        F.min("id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.count_distinct("root").alias("roots"),
    )
    return salted_join(labelled, families, "label", spread_by="id").drop(
        "label", "root"
    )


def resolve_id_redirects(payloads: DataFrame) -> DataFrame:
    """Resolve each id to its ``final_id`` by following merged cards, which return a different id.

    An id's latest payload determines its redirect target. ``looped`` flags ids whose redirect
    chain ends in a cycle.
    """
    returned_ids = checkpoint(
        with_card(payloads)
        .select("nm_id", "payload_id", card_id().alias("answered_as"))
        .groupBy("nm_id")
        .agg(F.max_by("answered_as", "payload_id").alias("answered_as"))
    )
    is_redirect = F.expr("answered_as > 0 AND answered_as != nm_id")
    targets = follow_pointers(returned_ids.filter(is_redirect).toDF("node", "target"))
    return returned_ids.join(
        targets.withColumnRenamed("node", "nm_id"), "nm_id", "left"
    ).select(
        "nm_id",
        F.when(is_redirect, F.col("target"))
        .otherwise(F.col("nm_id"))
        .alias("final_id"),
        F.when(is_redirect, F.col("hops")).otherwise(0).alias("hops"),
        (is_redirect & F.isnull("target")).alias("looped"),
    )


def category_tree(products: DataFrame) -> DataFrame:
    """Build the category tree from each node's most frequent parent, with product counts."""
    edge_counts = products.groupBy("category_id", "category_parent_id").count()
    # Include each parent as a node, even if it has no products of its own.
    node_entries = F.expr(
        "array(named_struct('node', category_id, 'parent', category_parent_id, 'votes', count),"
        " named_struct('node', category_parent_id, 'parent', NULL, 'votes', 0))"
    )
    parent_mode = F.min_by(
        "parent", F.struct(-F.col("votes"), F.isnull("parent"), "parent")
    )
    nodes = checkpoint(
        edge_counts.select(F.inline(node_entries))
        .dropna(subset="node")
        .groupBy("node")
        .agg(
            F.nullif(parent_mode, "node").alias("parent"),
            F.sum("votes").alias("own_products"),
        )
    )

    hierarchy = nodes.join(list_ancestors(nodes), "node")
    descendant_totals = (
        hierarchy.select(F.explode("ancestors").alias("node"), "own_products")
        .groupBy("node")
        .agg(F.sum("own_products").alias("below"))
    )
    return hierarchy.join(descendant_totals, "node", "left").selectExpr(
        "node AS category_id",
        "parent AS parent_id",
        "ancestors",
        "looped",
        "own_products",
        "own_products + zeroifnull(below) AS total_products",
    )
