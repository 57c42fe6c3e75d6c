"""Products that are recommended to the same users, for the product pages of the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.schemas import DOC_SCHEMAS, RECOMMENDATIONS
from docmart.session import materialize, prepare_session, source_path

LEAST_COMMON = 3
MOST_RELATED = 5


def related_products(spark: SparkSession, source_dir: str, export: str = "market_recommendation_docs") -> DataFrame:
    """Per product up to five others, by the share of their users that have both (Jaccard); at least three
    users must. A user has every product that any delivered list of theirs holds.

    Pairs come from each user's products, which would explode for a crawler that was shown everything.
    But two users alone never relate two products. So the two with the most products make no pairs; they
    are counted in those that other users make.
    """
    prepare_session(spark)
    docs = spark.read.schema(DOC_SCHEMAS[RECOMMENDATIONS.docs_table]).parquet(source_path(source_dir, export))
    held = materialize(docs.where("user_id is not null").select("user_id", F.explode("recommended_products").alias(
        "product_id")).where("product_id is not null").distinct())
    largest = [r.user_id for r in held.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(
        LEAST_COMMON - 1).collect()]
    by_largest = [F.coalesce(F.bool_or(F.col("user_id") == u), F.lit(False)).cast("int") for u in largest]
    products = materialize(held.groupBy("product_id").agg(
        F.count("*").alias("users"), F.array(*by_largest).cast("array<int>").alias("large")))
    others = held.where(~F.col("user_id").isin(largest)) if largest else held
    pairs = others.withColumnRenamed("product_id", "a").join(others.withColumnRenamed("product_id", "b"), "user_id").where(
        "a < b").groupBy("a", "b").agg(F.count("*").alias("n"))
    of = lambda end: products.select(*(F.col(c).alias(f"{c}_{end}" if c != "product_id" else end) for c in products.columns))
    both = F.aggregate(F.zip_with("large_a", "large_b", lambda x, y: x * y), F.lit(0), lambda total, x: total + x)
    common = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("common_users", F.col("n") + both).where(
        F.col("common_users") >= LEAST_COMMON)
    scored = common.select("a", "b", "common_users", (
        F.col("common_users") / (F.col("users_a") + F.col("users_b") - F.col("common_users"))).alias("score"))
    directed = scored.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias(
        "p"), "common_users", "score")
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), "related_product_id")
    return directed.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("related_product_id"), "common_users", "score").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= MOST_RELATED).select(
        "product_id", "rank", "related_product_id", "common_users", "score")
