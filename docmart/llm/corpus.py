"""What the corpus operators share: reading tables, hash folds, and bounded labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.session import source_path


def small_batches(spark: SparkSession) -> None:
    """Texts are long: let them travel to Python workers a thousand at a time, not ten thousand, so
    that a worker's memory stays small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    small_batches(spark)
    return spark.read.parquet(source_path(source_dir, table))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, crc32 of its id as text modulo ``folds``: the same on every run and
    machine. A missing id is in no fold (-1)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` may repeat an id; an id whose labels disagree is left out. The chosen ids are few
    by construction, so they are broadcast and the documents are not shuffled. A document id that
    several texts share gives one of its texts (the smallest), however many there are.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
             .where(F.col("label") == F.col("_most")).select("doc_id", "label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
