"""The whole daily run: load, clean, audit, then both marts, each step after the previous succeeded.

Every step reads what the previous one published, so each starts from written tables (short
lineage, cheap recovery) and a failing step leaves everything before it published and nothing
after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.merge import FIRST_SEQ, LAST_SEQ
from docmart.plans.clean import clean_stored_tables
from docmart.plans.load import create_tables_if_absent, load_batches, open_warehouse, read_exports, row_counts
from docmart.plans.marts import DEFAULT_AS_OF, support_efficiency, user_activity
from docmart.plans.tables import storage_columns
from docmart.schemas import ENTITIES, RECOMMENDATIONS, SESSIONS, TICKETS
from docmart.sources.warehouse import Warehouse


def rebuild_marts(wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Replace both marts with ones built from the stored tables alone: no export is read or merged."""
    sessions = wh.read("user_sessions").drop(FIRST_SEQ, LAST_SEQ)
    tickets = wh.read("support_tickets").drop(FIRST_SEQ, LAST_SEQ)
    wh.publish({"user_activity_mart": user_activity(sessions), "support_efficiency_mart": support_efficiency(tickets, as_of)})


def full_run(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run all steps in order; returns (table_name, row_count) for every table written."""
    wh = open_warehouse(spark, warehouse_root)
    load_batches(wh, read_exports(spark, source_dir))
    clean_stored_tables(wh)
    rebuild_marts(wh, as_of)
    tables = [e.table for e in ENTITIES] + ["transform_log", "user_activity_mart", "support_efficiency_mart"]
    return row_counts(wh, tables)


def clean_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                    clean_at: dt.datetime = dt.datetime(2024, 1, 16)) -> DataFrame:
    """Clean the stored tables between two loads: deliveries up to ``clean_at`` (UTC) are merged, the
    stored tables repaired, and the rest merged into them. Returns the sessions after that."""
    wh = open_warehouse(spark, warehouse_root)
    exports = read_exports(spark, source_dir, [SESSIONS, RECOMMENDATIONS])
    late = F.col("_extracted_at") > F.lit(f"{clean_at:%Y-%m-%d %H:%M:%S}").cast("timestamp")
    border = {t: rows.where(late).agg(F.min("_seq")).first()[0] for t, rows in exports.items()}
    early = lambda t: F.lit(True) if border[t] is None else F.col("_seq") < border[t]
    load_batches(wh, {t: rows.where(early(t)) for t, rows in exports.items()})
    clean_stored_tables(wh)
    load_batches(wh, {t: rows.where(~early(t)) for t, rows in exports.items()})
    return wh.read(SESSIONS.table).select(*storage_columns(SESSIONS.table))


def warehouse_marts(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily mart run: load, repair the stored tables and rebuild both marts from them. Returns
    the activity mart."""
    wh = open_warehouse(spark, warehouse_root)
    load_batches(wh, read_exports(spark, source_dir, [SESSIONS, TICKETS]))
    create_tables_if_absent(wh, [e.table for e in ENTITIES])
    clean_stored_tables(wh)
    rebuild_marts(wh, as_of)
    return wh.read("user_activity_mart")
