"""A failed load publishes nothing: the previous tables stay current and readable."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from docmart.operators.validate import KeyViolation
from docmart.plans import load
from docmart.schemas import DOC_SCHEMAS
from docmart.session import scratch_root
from docmart.sources.warehouse import Warehouse


def test_null_key_refuses_the_whole_load(spark, sf_small, tmp_path):
    root = str(tmp_path / "warehouse")
    first = {r["table_name"]: r["row_count"] for r in load.load_warehouse(spark, sf_small, root).collect()}
    before = Warehouse(spark, root).tables()

    source = tmp_path / "bad"
    source.mkdir()
    for t in ("event_docs", "ticket_docs", "recommendation_docs", "review_docs"):
        shutil.copy(f"{sf_small}/{t}.parquet", source / f"{t}.parquet")
    t0 = dt.datetime(2024, 1, 5)
    spark.createDataFrame([("x", 10**15, t0, None, "u1", t0, t0, [], "mobile", [])],
                          DOC_SCHEMAS["session_docs"]).write.parquet(str(source / "session_docs.parquet"))
    with pytest.raises(KeyViolation):
        load.load_warehouse(spark, str(source), root)

    wh = Warehouse(spark, root)
    assert wh.tables() == before
    again = {r["table_name"]: r["row_count"] for r in load.row_counts(wh, list(first)).collect()}
    assert again == first


def test_failed_write_keeps_the_previous_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.publish({"a": spark.range(3), "b": spark.range(2)})
    version, tables = wh.version(), wh.tables()
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        wh.publish({"a": spark.range(7), "b": broken})
    fresh = Warehouse(spark, wh.root)
    assert fresh.version() == version and fresh.tables() == tables
    assert fresh.read("a").count() == 3 and fresh.read("b").count() == 2


def test_scratch_root_is_read_from_the_session(spark):
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_many_loads_are_read_in_one_scan(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    row = "select '{}' user_id, '[]' recommended_products, timestamp'2024-01-01' last_updated, {}L _first_seq, {}L _last_seq"
    for load in range(12):
        wh.publish({"user_recommendations": spark.sql(row.format(f"u{load % 5}", load, load))}, append=True)
    table = Warehouse(spark, wh.root).read("user_recommendations")
    assert table._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert sorted((r.user_id, r._first_seq, r._last_seq) for r in table.collect()) == [
        ("u0", 0, 10), ("u1", 1, 11), ("u2", 2, 7), ("u3", 3, 8), ("u4", 4, 9)]
