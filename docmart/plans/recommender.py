"""Fresh product recommendations learned from recommendation lists and reviews.

Affinities: every (user, product) pair a delivered list contains counts once per occurrence, and a
review adds its rating (1 to 5; other ratings add 1). Implicit-feedback ALS (Spark ML) learns user
and product factors from those strengths.

Scoring goes by blocks of users and products. For each pair of blocks one matrix product gives all
scores, those of known products are struck out, and each user keeps the best ``k`` of the rest. So a
user with a very long history costs no more than any other, and memory holds one pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.plans.tables import merged_reviews
from docmart.session import materialize, new_run_dir
from docmart.sources.documents import distinct_deliveries, read_documents

USERS_PER_BLOCK = 8192
PRODUCTS_PER_BLOCK = 16384
#: Users whose scores are held at once, and neighbouring products that are first compared by their best score.
_SLICE, _RUN = 256, 64


def affinities(spark: SparkSession, source_dir: str) -> DataFrame:
    """(user_id, product_id, strength) from list occurrences and reviews."""
    lists = distinct_deliveries(read_documents(spark, source_dir, "recommendation_docs")).where(
        F.col("user_id").isNotNull()
    ).select("user_id", F.explode("recommended_products").alias("product_id"), F.lit(1.0).alias("w"))
    reviews = merged_reviews(spark, source_dir).select(
        "user_id", "product_id",
        F.when(F.col("rating").between(1, 5), F.col("rating").cast("double")).otherwise(F.lit(1.0)).alias("w"),
    )
    return (lists.unionByName(reviews)
            .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("user_id", "product_id").agg(F.sum("w").alias("strength")))


def dense_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """Consecutive integer ids for the distinct values of one column, in value order.

    The distinct values are range-partitioned and sorted; an id is a value's place in its partition
    plus the rows of all partitions before it, so the ids depend only on the values.
    """
    placed = materialize(materialize(values.select(column).distinct().orderBy(column)).select(
        column, F.monotonically_increasing_id().alias("_at")))
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row for each partition, so a single window over them all is small.
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    return placed.withColumn("_part", part).join(F.broadcast(before), "_part").select(
        column, (F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).cast("int").alias(id_column))


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, in no order, after their columns. They lie in the ``k`` runs of
    columns with the highest maxima, so only these are searched."""
    at = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    if len(at[0]) > k * _RUN:
        runs = np.maximum.reduceat(scores, np.arange(0, len(at[0]), _RUN), axis=1)
        inside = np.argpartition(-runs, k - 1, axis=1)[:, :k, None] * _RUN + np.arange(_RUN)
        inside = inside.reshape(len(scores), -1)
        # The last run may be shorter; what lies beyond it has no score.
        at = np.minimum(inside, scores.shape[1] - 1)
        scores = np.where(inside == at, np.take_along_axis(scores, at, axis=1), -np.inf)
    best = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(at, best, axis=1), np.take_along_axis(scores, best, axis=1)


def _factors(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and factors of a block."""
    ids, factors = (block.values.field(n) for n in ("id", "features"))
    return ids.to_numpy(), factors.flatten().to_numpy().reshape(len(ids), -1)


def best_unseen(users: DataFrame, products: DataFrame, known: DataFrame, k: int, users_per_block: int = USERS_PER_BLOCK,
                products_per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """(uid, pid, score): for each user at least the ``k`` products with the highest inner products that aren't
    among the pairs (uid, pid) of ``known``. ``users`` and ``products`` have an id and its features."""
    block = lambda column, size: F.floor(F.col(column) / size).cast("int")
    blocks = lambda rows, size, name: rows.groupBy(block("id", size).alias(f"{name}_block")).agg(
        F.array_sort(F.collect_list(F.struct("id", "features"))).alias(name))

    def search(pair: pa.Table, seen: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))]
        if len(pair):
            (uids, u), (pids, p) = (_factors(pair[n][0]) for n in ("users", "products"))
            row, column = np.searchsorted(uids, seen["uid"].to_numpy()), np.searchsorted(pids, seen["pid"].to_numpy())
            order = np.argsort(row)
            row, column = row[order], column[order]
            for begin in range(0, len(uids), _SLICE):
                scores = u[begin:begin + _SLICE] @ p.T
                struck = slice(*np.searchsorted(row, [begin, begin + _SLICE]))
                scores[row[struck] - begin, column[struck]] = -np.inf
                at, best = _best(scores, k)
                fresh = np.isfinite(best)
                # How a matrix product rounds depends on the place in it. Equal products must get equal scores.
                best = np.einsum("uf,ukf->uk", u[begin:begin + _SLICE], p[at], dtype=np.float64).astype(np.float32)
                out.append((np.repeat(uids[begin:begin + _SLICE], fresh.sum(axis=1)), pids[at[fresh]], best[fresh]))
        uid, pid, score = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.table({"uid": uid.astype(np.int32), "pid": pid.astype(np.int32), "score": score.astype(np.float64)})

    pairs = blocks(users, users_per_block, "users").crossJoin(blocks(products, products_per_block, "products"))
    seen = known.select("uid", "pid", block("uid", users_per_block).alias("users_block"),
                        block("pid", products_per_block).alias("products_block"))
    by = ["users_block", "products_block"]
    return pairs.groupBy(*by).cogroup(seen.groupBy(*by)).applyInArrow(search, "uid int, pid int, score double")


def product_recommender(spark: SparkSession, source_dir: str, k: int = 10, rank: int = 16,
                        model_dir: str | None = None) -> DataFrame:
    """Top ``k`` unseen products per user: user_id, rank, product_id, score."""
    strengths = materialize(affinities(spark, source_dir))
    users = materialize(dense_ids(strengths, "user_id", "uid"))
    products = materialize(dense_ids(strengths, "product_id", "pid"))
    ratings = materialize(strengths.join(users, "user_id").join(products, "product_id").select("uid", "pid", "strength"))
    if ratings.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, product_id string, score double")
    als = ALS(userCol="uid", itemCol="pid", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.05, alpha=5.0, seed=7, coldStartStrategy="drop", nonnegative=False)
    model = als.fit(ratings)
    model.save(f"{model_dir or new_run_dir(spark, 'models')}/product_recommender")

    fresh = best_unseen(model.userFactors, model.itemFactors, ratings, k)
    ranked = fresh.withColumn("rank", F.row_number().over(
        Window.partitionBy("uid").orderBy(F.desc("score"), F.asc("pid"))))
    top = ranked.where(F.col("rank") <= k)
    return top.join(users, "uid").join(products, "pid").select(
        "user_id", F.col("rank").cast("int"), "product_id", "score")
