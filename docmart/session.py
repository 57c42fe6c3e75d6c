"""Spark session defaults and the shared scratch location.

Jobs write their outputs (published tables, streaming checkpoints, lineage checkpoints) under one
shared root. On a cluster that root is the folder named by ``spark.checkpoint.dir``, which must be
on a shared file system. Only when nothing is configured (a laptop, a unit test) does the library
pick a fresh local folder of its own.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "docmart", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC clock, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC (all stored times are UTC instants) and let JSON objects with a
    repeated key keep its last value, as a JSON column of a relational store does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir``. If it is unset on a local master, a new local folder is
    made and registered as the checkpoint folder, so ``DataFrame.checkpoint()`` works too; on any
    other master a folder on one machine would not be shared, so an unset setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "") or None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        root = tempfile.mkdtemp(prefix="docmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used: ``<root>/<purpose>/<utc time>-<random>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{scratch_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def source_path(source_dir: str, table: str) -> str:
    """Location of one input table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def stored(df):
    """Compute ``df`` once, like ``materialize``, but into Parquet files, which take far less room where long
    texts or lists repeat."""
    path = new_run_dir(df.sparkSession, "interim")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of a query as soon as the query has ended.

    Otherwise they stay until the driver happens to collect garbage, so a job of many queries fills the disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Compute ``df`` once and cut its lineage: an eager, reliable checkpoint into the shared
    checkpoint folder. Used where one shuffled input feeds several branches of a plan, which would
    otherwise recompute it per branch; a lost executor then rereads files instead of recomputing."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
