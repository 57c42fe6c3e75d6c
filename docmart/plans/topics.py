"""Review topics: review texts clustered by their words, each review labelled with its topic.

K-means over normalised word weights finds the clusters; a naive Bayes model of their words then says
how surely each review belongs to its topic. Every word counts: words are hashed into a fixed number of features, so neither the vocabulary nor
its size ever reaches one machine. The words that describe a topic come from a grouped count of the
words of its reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.plans.tables import merged_reviews
from docmart.session import materialize, new_run_dir

WORD_FEATURES = 1 << 16


def topic_terms(words: DataFrame, terms: int) -> DataFrame:
    """(topic, topic_terms) from rows (topic, words): the words most over-represented in each topic,
    by how far their count exceeds the one that their overall share would give."""
    counts = materialize(words.select("topic", F.explode("words").alias("word"))
                         .groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n")))
    by_topic = counts.groupBy("topic").agg(F.sum("n").alias("in_topic"))
    by_word = counts.groupBy("word").agg(F.sum("n").alias("of_word"))
    total = counts.select(F.sum("n")).scalar()
    surplus = F.col("n") - F.col("of_word") * F.col("in_topic") / total
    ranked = counts.join(by_word, "word").join(by_topic, "topic").withColumn("place", F.row_number().over(
        Window.partitionBy("topic").orderBy(surplus.desc(), "word"))).where(F.col("place") <= terms)
    return ranked.groupBy("topic").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(
        "place", "word"))), lambda t: t["word"]), ", ").alias("topic_terms"))


def review_topics(spark: SparkSession, source_dir: str, k: int = 8, terms_per_topic: int = 6,
                  seed: int = 5, model_dir: str | None = None) -> DataFrame:
    """review_id, topic (0..k-1), topic_weight (its probability) and topic_terms for every
    review; all three are NULL for a review without a word."""
    reviews = merged_reviews(spark, source_dir).select(
        "review_id", F.coalesce("review_text", F.lit("")).alias("review_text"))
    tokens = RegexTokenizer(inputCol="review_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    words = materialize(tokens.transform(reviews).select("review_id", "words"))
    told = words.where(F.size("words") > 0)
    if told.isEmpty():
        return words.select("review_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias(
            "topic_weight"), F.lit(None).cast("string").alias("topic_terms"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="direction"),
        KMeans(k=k, seed=seed, initSteps=5, featuresCol="direction", predictionCol="cluster"),
        NaiveBayes(featuresCol="counts", labelCol="cluster", predictionCol="nearest", probabilityCol="mix"),
    ])
    model = pipeline.fit(told)
    model.save(f"{model_dir or new_run_dir(spark, 'models')}/review_topics")
    has_words = F.size("words") > 0
    scored = materialize(model.transform(words).select(
        "review_id", "words", F.when(has_words, F.col("nearest").cast("int")).alias("topic"),
        F.when(has_words, F.array_max(vector_to_array("mix"))).alias("topic_weight")))
    labels = topic_terms(scored.where(F.col("topic").isNotNull()), terms_per_topic)
    # At most k rows describe the topics.
    return scored.join(F.broadcast(labels), "topic", "left").select("review_id", "topic", "topic_weight", "topic_terms")
