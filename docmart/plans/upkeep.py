"""Upkeep of the stored tables: loading a backlog day by day, compaction, and load files for a database."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.plans.load import create_tables_if_absent, load_batches, merged_batches, open_warehouse, read_exports, stored_schema
from docmart.plans.tables import storage_columns
from docmart.schemas import ENTITIES, ENTITY_BY_TABLE
from docmart.sources.warehouse import Warehouse

TABLES = tuple(e.table for e in ENTITIES)


def load_by_day(wh: Warehouse, exports: dict[str, DataFrame]) -> None:
    """One load for each UTC day of extraction, earliest first, as the daily runs would have done."""
    days = reduce(DataFrame.union, (rows.select(F.to_date("_extracted_at")) for rows in exports.values())).distinct()
    for day in sorted(r[0] for r in days.collect()):
        begin, end = (F.lit(str(day + dt.timedelta(days=n))).cast("timestamp") for n in (0, 1))
        load_batches(wh, {t: rows.where((F.col("_extracted_at") >= begin) & (F.col("_extracted_at") < end))
                          for t, rows in exports.items()})


def compact(wh: Warehouse, tables: Sequence[str] = TABLES) -> list[str]:
    """Store every key of these tables once, in one part each, and remove the folders that this leaves
    unneeded; returns the tables that changed.

    All tables switch at once after they are written, and nothing that is read is removed before, so
    a stop at any moment leaves every table readable. Loading goes on from the compacted tables.
    """
    split = [t for t in tables if len(wh.tables().get(t, ())) > 1]
    if split:
        wh.publish({t: wh.read(t, stored_schema(t)) for t in split})
    wh.remove_expired()
    return split


def stored_row_counts(wh: Warehouse, tables: Sequence[str] = TABLES) -> DataFrame:
    """Per table the rows a reader sees and the rows held in its files, superseded ones included."""
    counts = []
    for t in tables:
        held = wh.spark.read.schema(stored_schema(t)).parquet(*wh.tables()[t])
        for rows, seen in ((wh.read(t), 1), (held, 0)):
            counts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n", F.lit(seen).alias("seen")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum(F.when(F.col("seen") == 1, F.col("n"))).alias("row_count"),
        F.sum(F.when(F.col("seen") == 0, F.col("n"))).alias("stored_rows"))


def compact_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the exports day by day, then compact all tables; returns their row counts after that."""
    wh = open_warehouse(spark, warehouse_root)
    load_by_day(wh, read_exports(spark, source_dir))
    create_tables_if_absent(wh, TABLES)
    compact(wh)
    return stored_row_counts(wh)


def _escaped(text: Column) -> Column:
    """Text with the characters that end a value or a line written as escapes."""
    for plain, escape in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def _array_literal(items: Column) -> Column:
    quoted = lambda x: F.concat(F.lit('"'), F.replace(F.replace(x, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')), F.lit('"'))
    return F.concat(F.lit("{"), F.array_join(F.transform(items, lambda x: F.coalesce(quoted(x), F.lit("NULL"))), ","), F.lit("}"))


def copy_line(schema: T.StructType) -> Column:
    """A stored row as one line of PostgreSQL's COPY text format, columns in the order of ``schema``."""
    def written(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            text = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS'+00'")
        elif isinstance(field.dataType, T.BooleanType):
            text = F.when(value, "t").when(~value, "f")
        elif isinstance(field.dataType, T.ArrayType):
            text = _escaped(_array_literal(value))
        else:
            text = _escaped(value.cast("string"))
        return F.coalesce(text, F.lit("\\N"))

    return F.concat_ws("\t", *map(written, schema.fields))


def bulk_load_files(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the five merged tables as text files that a PostgreSQL database loads with COPY: one folder
    of UTF-8 files per table, replacing the previous ones when all are written.

    Returns (table_name, key_value, line), one row per merged row.
    """
    wh = open_warehouse(spark, warehouse_root)
    tables = merged_batches(read_exports(spark, source_dir))
    staged = wh.stage({f"{t}_lines": rows.select(
        F.lit(t).alias("table_name"), F.col(ENTITY_BY_TABLE[t].key).alias("key_value"),
        copy_line(T.StructType([rows.schema[c] for c in storage_columns(t)])).alias("line"))
        for t, rows in tables.items()})
    lines = {t: spark.read.parquet(staged[f"{t}_lines"]) for t in tables}
    staged |= wh.stage({f"{t}_copy": rows.select("line") for t, rows in lines.items()}, as_text=True)
    wh.commit(staged)
    return reduce(DataFrame.unionByName, lines.values())
