"""How far the stored tables have drifted from their source.

A merge keeps some columns as a key's first delivery had them, so later corrections at the source never
reach the warehouse. This report counts such stale values, column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.merge import upsert
from docmart.plans.load import load_warehouse, open_warehouse, read_exports
from docmart.plans.tables import ROW_FORMS, to_storage
from docmart.schemas import ENTITIES, Entity
from docmart.sources.warehouse import Warehouse


def current_rows(entity: Entity, docs: DataFrame) -> DataFrame:
    """The stored form of each key's last delivery alone."""
    values = [c for c in entity.columns if c != entity.key]
    return to_storage(entity, upsert(None, ROW_FORMS[entity.table](docs), entity.key, [], values, entity.columns))


def stale_values(wh: Warehouse, entity: Entity, docs: DataFrame) -> DataFrame:
    """(table_name, column_name, row_count, differing) for each column of a stored table but its key.

    A stored key that the source no longer delivers differs wherever it has a value.
    """
    values = [c for c in entity.columns if c != entity.key]

    def value(side: str, column: str) -> Column:
        stored = F.col(f"{side}.{column}")
        # A parsed value is written with its members in order, so equal values give equal text.
        return F.to_json(F.parse_json(stored)) if column in entity.json_columns else stored

    both = wh.read(entity.table).alias("stored").join(current_rows(entity, docs).alias("source"), entity.key, "left")
    counts = both.agg(F.count(F.lit(1)).alias("row_count"), *(
        F.count_if(~value("stored", c).eqNullSafe(value("source", c))).alias(c) for c in values))
    columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("differing")) for c in values))
    return counts.select("row_count", F.explode(columns).alias("c")).select(
        F.lit(entity.table).alias("table_name"), "c.column_name", "row_count", "c.differing")


def reconcile_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the exports, then count for each stored column the values that the source has since changed."""
    wh = open_warehouse(spark, warehouse_root)
    load_warehouse(spark, source_dir, wh.root)
    wh.refresh()
    exports = read_exports(spark, source_dir)
    return reduce(DataFrame.unionByName, (stale_values(wh, e, exports[e.table]) for e in ENTITIES))
