"""Graph reports on the catalog's category tree and the also-bought edges between items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from ratingyard.operators import graphs
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ratings import (
    mean_from_totals,
    get_rated_reviews,
    compute_rating_totals,
    sum_totals_exprs,
)
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import stash


def roll_up_tree_ratings(
    nodes: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate product counts and ratings over each category node and its descendants.

    Reviews are pre-aggregated by item and then by node, so only node totals are rolled up.
    """
    item_totals = compute_rating_totals(
        get_rated_reviews(reviews, required=["item"]), ["item"]
    )
    node_totals = (
        products.select("item", col("node_id").alias("node"))
        .dropDuplicates(["item"])
        .join(item_totals, "item", "left")
        .groupBy("node")
        .agg(count("*").alias("n_products"), *sum_totals_exprs())
    )
    subtree_totals = (
        graphs.find_ancestors(
            nodes.select("node_id", "parent_id").toDF("node", "parent")
        )
        .join(node_totals, "node", "left")
        .groupBy(col("ancestor").alias("node_id"))
        .agg(
            count("*").alias("n_nodes"),
            F.sum("n_products").alias("n_products"),
            *sum_totals_exprs(),
        )
        .fillna(0, ["n_products", "n_ratings"])
    )
    return nodes.join(subtree_totals, "node_id").select(
        "node_id", "node_name", "n_nodes", "n_products", "n_ratings", mean_from_totals()
    )


def category_tree_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings rolled up the category tree."""
    return roll_up_tree_ratings(
        load_table(spark, data_dir, "category_nodes"),
        load_table(spark, data_dir, "products"),
        load_table(spark, data_dir, "reviews"),
    )


TREE_RATINGS_SQL = """
    WITH RECURSIVE covers AS (
        SELECT node_id, node_name, node_id AS below FROM category_nodes
        UNION
        SELECT covers.node_id, covers.node_name, child.node_id
        FROM covers JOIN category_nodes AS child ON child.parent_id = below
    )
    SELECT node_id, node_name, count(DISTINCT below) AS n_nodes,
           count(DISTINCT item) AS n_products, count(rating) AS n_ratings, avg(rating) AS avg_rating
    FROM covers
    LEFT JOIN (SELECT DISTINCT item, node_id AS below FROM products) USING (below)
    LEFT JOIN (
        SELECT DISTINCT review_id, item, rating FROM reviews WHERE rating BETWEEN 1 AND 5
    ) USING (item)
    GROUP BY node_id, node_name
"""


def build_also_bought_edges(products: DataFrame) -> DataFrame:
    """Build the distinct (``src``, ``dst``) edges between catalog items, excluding self-loops."""
    raw_edges = products.select(
        col("item").alias("src"), explode("also_bought").alias("dst")
    )
    edges = raw_edges.filter(col("src") != col("dst")).distinct()
    catalog_items = products.select(col("item").alias("dst")).distinct()
    return lookup_join(
        edges, catalog_items, ["dst"], "left_semi", like=raw_edges
    ).select("src", "dst")


_EDGES_SQL = """
    SELECT DISTINCT * FROM (SELECT item AS src, unnest(also_bought) AS dst FROM products)
    WHERE src <> dst AND dst IN (SELECT item FROM products)
"""


def find_product_components(products: DataFrame) -> DataFrame:
    """Label each item with the smallest item ID and the size of its connected component."""
    components = graphs.connected_components(build_also_bought_edges(products))
    members = stash(
        products.select(col("item").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("item"), coalesce("component", "node").alias("component")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("item").alias("family_item"), count("*").alias("family_size")
    )
    return lookup_join(members, component_stats, ["component"]).drop("component")


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog items into families, the connected components of the also-bought graph."""
    return find_product_components(load_table(spark, data_dir, "products"))


PRODUCT_COMPONENTS_SQL = f"""
    WITH RECURSIVE links AS ({_EDGES_SQL}),
    arcs AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
    smallest (item, family_item) USING KEY (item) AS (
        SELECT DISTINCT item, item FROM products
        UNION ALL
        SELECT dst, min(changed.family_item)
        FROM smallest AS changed
        JOIN arcs ON src = changed.item
        JOIN recurring.smallest AS known ON known.item = dst
        WHERE changed.family_item < known.family_item
        GROUP BY dst
    )
    SELECT item, family_item, count(*) OVER (PARTITION BY family_item) AS family_size FROM smallest
"""


def compute_product_pagerank(
    products: DataFrame, damping: float = 0.85, n_iterations: int = 20
) -> DataFrame:
    """Compute each item's PageRank ``score`` and in-degree in the also-bought graph."""
    edges = stash(build_also_bought_edges(products))
    nodes = products.select(col("item").alias("node")).distinct()
    in_degrees = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("n_in_links")
    )
    return (
        graphs.page_rank(nodes, edges, damping, n_iterations)
        .join(in_degrees, "node", "left")
        .fillna(0, ["n_in_links"])
        .withColumnRenamed("node", "item")
    )


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog item's PageRank in the also-bought graph."""
    return compute_product_pagerank(load_table(spark, data_dir, "products"))


_PAGERANK_STEP_SQL = """
    scores_{this} AS MATERIALIZED (
        SELECT item, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores_{last}
                                     WHERE item NOT IN (SELECT src FROM links))) / n_items
                     + 0.85 * coalesce(received, 0) AS score
        FROM items
        LEFT JOIN (
            SELECT dst AS item, sum(score / n_out) AS received
            FROM links JOIN scores_{last} ON item = src GROUP BY dst
        ) USING (item)
    )
"""
PAGERANK_SQL = f"""
    WITH links AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY src) AS n_out FROM ({_EDGES_SQL})
    ),
    items AS MATERIALIZED (SELECT item, count(*) OVER () AS n_items FROM products GROUP BY item),
    scores_0 AS (SELECT item, 1 / n_items AS score FROM items),
    {",".join(_PAGERANK_STEP_SQL.format(last=step, this=step + 1) for step in range(20))}
    SELECT item, score, (SELECT count(*) FROM links WHERE dst = item) AS n_in_links FROM scores_20
"""
