"""Related products against SQL and on built lists."""

from __future__ import annotations

from docmart.plans.related import related_products
from docmart.schemas import DOC_SCHEMAS
from docmart.sql_text import load_sql
from tests.oracle import assert_same


def test_matches_sql(spark, sf_medium):
    assert assert_same(related_products(spark, sf_medium), load_sql("docmart.plans", "related_products"), sf_medium) > 0


def test_large_users_count_but_do_not_relate_alone(spark, tmp_path):
    lists = [("big", list("abcdef")), ("huge", [*"abcdefg", None, "a"]), ("u1", ["a", "b"]), ("u1", ["b", "a"]),
             ("u2", ["c"]), (None, ["c", "d"]), ("u3", None), ("u4", [])]
    rows = [("x", i, None, user, products, None) for i, (user, products) in enumerate(lists)]
    schema = DOC_SCHEMAS["recommendation_docs"]
    for name, given in (("some", rows), ("none", [])):
        spark.createDataFrame(given, schema).write.parquet(f"{tmp_path}/{name}/market_recommendation_docs.parquet")
    got = [tuple(r) for r in related_products(spark, f"{tmp_path}/some").collect()]
    assert sorted(got) == [("a", 1, "b", 3, 1.0), ("b", 1, "a", 3, 1.0)]
    assert related_products(spark, f"{tmp_path}/none").count() == 0
