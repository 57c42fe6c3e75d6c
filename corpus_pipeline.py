"""From crawled documents to tokenized training data: five stages, each stored before the next.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame. All but the last keep the
columns of ``docs``, whatever they are, so stages can be left out or used alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import byte_bpe, mixing, pseudonyms, quality_classifier, simhash
from docmart.llm.corpus import read_table, small_batches
from docmart.llm.queries import ACCEPTED_AT, LANGUAGE_TARGETS, pseudonym_key
from docmart.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality_classifier.fit_quality(docs, read_table(spark, source_dir, "labels"))
    return docs.where(quality_classifier.quality_score(model, F.col("text")) >= ACCEPTED_AT)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal numbers, dates and addresses."""
    small_batches(spark)
    clean = pseudonyms.pseudonymized(F.col("text"), pseudonym_key(spark))
    return docs.withColumn("text", clean["text"])


def balance_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats documents so that tokens by language meet their targets; none is lost."""
    small_batches(spark)
    model = mixing.fit_domains(docs.select("text", F.col("lang").alias("domain")), list(LANGUAGE_TARGETS))
    member = mixing.membership(model, F.col("text"))
    rates = mixing.fit_rates(docs.select(member.alias("m")).select("m.*"), LANGUAGE_TARGETS)
    row = docs.select(F.struct(*docs.columns).alias("row"), member["percents"].alias("percents"))
    uses = mixing.copies(rates.of(F.col("percents")), F.col("row.doc_id"))
    return row.select("row", F.explode(F.array_repeat(F.lit(1), uses))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    small_batches(spark)
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), byte_bpe.read_vocabulary()).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("language mixture", balance_languages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Each result is written to a new folder under the
    shared one and read again, so a failure repeats one stage at most."""
    docs = read_table(spark, source_dir, "documents")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
