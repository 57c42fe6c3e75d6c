"""Graph analytics: PageRank of pages over session moves, and product components over lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.graph import connected_components, pagerank
from docmart.plans.sessions import page_pairs
from docmart.plans.tables import merged_sessions
from docmart.sources.documents import read_documents


def page_rank(spark: SparkSession, source_dir: str, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of pages over the weighted graph of page-to-page moves in merged sessions."""
    moves = page_pairs(merged_sessions(spark, source_dir)).groupBy(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return pagerank(moves, damping, tol).select(F.col("node").alias("page"), "rank")


def product_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of products that share a recommendation list (any delivery).

    Each list is turned into a star on its smallest product, which links the same products as
    all pairs within the list without emitting them.
    """
    docs = read_documents(spark, source_dir, "recommendation_docs")
    lists = docs.select(F.array_distinct(F.filter("recommended_products", lambda p: p.isNotNull())).alias("items")) \
        .where(F.size("items") > 0)
    members = lists.select(F.array_min("items").alias("hub"), F.explode("items").alias("product_id"))
    edges = members.where(F.col("hub") != F.col("product_id")).select(
        F.col("hub").alias("src"), F.col("product_id").alias("dst"))
    components = connected_components(edges)
    products = members.select("product_id").distinct()
    return products.join(components.withColumnRenamed("node", "product_id"), "product_id", "left").select(
        "product_id", F.coalesce("component", "product_id").alias("component"))
