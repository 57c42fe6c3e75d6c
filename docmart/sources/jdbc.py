"""Copying the merged warehouse tables into a relational database.

Each table is first written in parallel by Spark's JDBC writer into a new staging table, so the
live table is untouched while rows stream in. The staging tables then replace the live ones in
one database transaction (drop, rename, add the primary key), so a reader sees either the old or
the new rows of every table, on databases with transactional DDL such as PostgreSQL. JSON columns
go as JSON text, list columns as text arrays, timestamps as UTC instants.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.merge import FIRST_SEQ, LAST_SEQ
from docmart.plans.load import load_batches, open_warehouse, read_exports
from docmart.schemas import ENTITIES, ENTITY_BY_TABLE
from docmart.session import prepare_session


def _execute_in_transaction(spark: SparkSession, url: str, properties: Mapping[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def export_tables(spark: SparkSession, frames: Mapping[str, DataFrame], url: str,
                  properties: Mapping[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Replace each named database table with the rows of its frame; returns rows written per table."""
    prepare_session(spark)
    props = dict(properties or {})
    run = uuid.uuid4().hex[:8]
    counts = []
    swaps: list[str] = []
    for name, df in frames.items():
        staging = f"{name}__load_{run}"
        out = df.drop(FIRST_SEQ, LAST_SEQ) if FIRST_SEQ in df.columns else df
        out.repartition(num_partitions).write.jdbc(url, staging, mode="errorifexists", properties=props)
        counts.append((name, spark.read.jdbc(url, staging, properties=props).count()))
        key = ENTITY_BY_TABLE[name].key if name in ENTITY_BY_TABLE else None
        swaps += [f"DROP TABLE IF EXISTS {name}", f"ALTER TABLE {staging} RENAME TO {name}"]
        if key:
            swaps.append(f"ALTER TABLE {name} ADD PRIMARY KEY ({key})")
    _execute_in_transaction(spark, url, props, swaps)
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def jdbc_export(spark: SparkSession, source_dir: str, url: str, properties: Mapping[str, str] | None = None,
                warehouse_root: str | None = None) -> DataFrame:
    """Load the five exports as the hourly load does, then copy the tables into the database."""
    wh = open_warehouse(spark, warehouse_root)
    load_batches(wh, read_exports(spark, source_dir))
    return export_tables(spark, {e.table: wh.read(e.table) for e in ENTITIES}, url, properties)
