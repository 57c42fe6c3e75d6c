"""The corpus operators with production settings, each over a whole folder of corpus tables.

Every function takes ``(spark, source_dir)``, where the folder holds ``documents.parquet`` and its
companions ``labels``, ``pages`` and ``embeddings``, and returns one row for each input row (or for
each result of a search).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import (
    bit_sliced_search, byte_bpe, language_model, mixing, pseudonyms, quality_classifier, quality_rules, simhash,
    token_files, toxicity, url_filter,
)
from docmart.llm.corpus import fold, read_table
from docmart.session import materialize, new_run_dir

ACCEPTED_AT = 0.3
#: Shares of training tokens by language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "es": 0.15, "fr": 0.15}
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that fixes all pseudonyms, from the setting ``spark.docmart.pseudonymKey``."""
    return spark.conf.get("spark.docmart.pseudonymKey", "unset")


def domain_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to use each document so that tokens by language meet LANGUAGE_TARGETS."""
    docs = read_table(spark, source_dir, "documents")
    model = mixing.fit_domains(docs.select("text", F.col("lang").alias("domain")), list(LANGUAGE_TARGETS))
    members = materialize(docs.select("doc_id", mixing.membership(model, F.col("text")).alias("m"))
                          .select("doc_id", "m.tokens", "m.percents"))
    rate = mixing.fit_rates(members, LANGUAGE_TARGETS).of(F.col("percents"))
    return members.select("doc_id", F.col("tokens").alias("n_tokens"), "percents", rate.alias("rate")).withColumn(
        "copies", mixing.copies(F.col("rate"), F.col("doc_id")))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best partners, by integer inner product, of every fiftieth embedding."""
    rows = read_table(spark, source_dir, "embeddings").select(
        F.col("vec_id").alias("id"), bit_sliced_search.integer_vector(F.col("embedding")).alias("v"))
    return bit_sliced_search.top_by_inner_product(rows, rows.where(F.col("id") % 50 == 0)).withColumnRenamed(
        "id", "vec_id")


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal numbers, dates and addresses."""
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", pseudonyms.pseudonymized(F.col("text"), pseudonym_key(spark)).alias("p"))
    return found.select("doc_id", "p.text", "p.kinds")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document by a model of the nine tenths outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 10) == 0
    return language_model.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality_classifier.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_classifier.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_AT).cast("int"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    docs = read_table(spark, source_dir, "documents")
    prints = docs.select("doc_id", simhash.simhash(F.col("text")).alias("fingerprint"))
    return simhash.near_duplicates(prints, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = byte_bpe.read_vocabulary()
    ids = read_table(spark, source_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), vocabulary)
                                                            .alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every document passes the base rules and those of its language and source."""
    return quality_rules.judge(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences, learned from labels outside the
    held-out fold."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= ACCEPTED_AT).cast("int")
                         .alias("predicted"), "t.offending")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page may be used, by URL_RULES and the pages' aliases."""
    return url_filter.judge(read_table(spark, source_dir, "pages"), url_filter.rules_table(spark, URL_RULES))


def token_file_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document lies in the binary token files of the corpus, with a checksum of its ids."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, source_dir, "documents"), folder, token_files.read_tokenizer())
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
