"""From document exports to merged warehouse rows, per collection.

``*_rows`` normalizes each delivery into the table's row shape (device flags, normalized JSON,
coerced rating) while keeping lists native. ``merged(...)`` runs the keyed merge over a whole
export. ``to_storage`` / ``from_storage`` convert list columns to and from the JSON text the
warehouse stores, so analytics can work on lists while the published tables keep JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.columns import one_hot_device
from docmart.functions.json_values import json_int_or_zero, list_to_json, normalize_json_value
from docmart.operators.merge import FIRST_SEQ, LAST_SEQ, upsert
from docmart.schemas import (
    ENTITY_BY_DOCS, EVENTS, MESSAGES, RECOMMENDATIONS, REVIEWS, SESSIONS, STR_ARRAY, TABLE_SCHEMAS,
    TICKETS, Entity,
)
from docmart.session import prepare_session
from docmart.sources.documents import read_documents
from docmart.sources.warehouse import Warehouse


def session_rows(docs: DataFrame, *others: str) -> DataFrame:
    return docs.select(
        "session_id", "user_id", "start_time", "end_time", "pages_visited",
        *one_hot_device(F.col("device")), "actions", "_seq", *others,
    )


def event_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        "event_id", "timestamp", "event_type", normalize_json_value(F.col("details")).alias("details"), "_seq",
    )


def ticket_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        "ticket_id", "user_id", "status", "issue_type", "messages", "created_at", "updated_at", "_seq",
    )


def recommendation_rows(docs: DataFrame) -> DataFrame:
    return docs.select("user_id", "recommended_products", "last_updated", "_seq")


def review_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        "review_id", "user_id", "product_id",
        F.nullif(F.col("review_text"), F.lit("")).alias("review_text"),
        json_int_or_zero(F.col("rating")).alias("rating"),
        "moderation_status", "flags", "submitted_at", "_seq",
    )


ROW_FORMS = {
    SESSIONS.table: session_rows,
    EVENTS.table: event_rows,
    TICKETS.table: ticket_rows,
    RECOMMENDATIONS.table: recommendation_rows,
    REVIEWS.table: review_rows,
}

# Native (list) types of the JSON-stored columns.
_NATIVE_TYPES = {"messages": MESSAGES, "recommended_products": STR_ARRAY, "flags": STR_ARRAY}


def to_storage(entity: Entity, merged: DataFrame) -> DataFrame:
    """Merged native rows -> stored form: JSON text for list-valued JSON columns."""
    cols = []
    for c in merged.columns:
        if c in entity.json_columns and c in _NATIVE_TYPES:
            cols.append(list_to_json(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def from_storage(entity: Entity, stored: DataFrame) -> DataFrame:
    """Stored rows -> native lists, the inverse of ``to_storage``."""
    cols = []
    for c in stored.columns:
        if c in entity.json_columns and c in _NATIVE_TYPES:
            cols.append(F.from_json(F.col(c), _NATIVE_TYPES[c]).alias(c))
        else:
            cols.append(F.col(c))
    return stored.select(*cols)


def merge_deliveries(entity: Entity, docs: DataFrame, stored_native: DataFrame | None = None) -> DataFrame:
    """Merge raw deliveries of ``entity`` into stored native rows (or into an empty table)."""
    rows = ROW_FORMS[entity.table](docs)
    return upsert(stored_native, rows, entity.key, entity.first_wins, entity.last_wins, entity.columns)


def merged(spark: SparkSession, source_dir: str, entity: Entity, keep_positions: bool = False) -> DataFrame:
    """The table the upsert builds from the whole export, with native lists.

    ``source_dir`` may also be a warehouse folder: its published table is then read as it is, and
    nothing is merged again. Rows without a key cannot be stored in a keyed table; the load refuses them, and analytics
    over the merged table leave them out.
    """
    stored = Warehouse(prepare_session(spark), source_dir).read(entity.table)
    if stored is not None:
        out = from_storage(entity, stored)
    else:
        docs = read_documents(spark, source_dir, entity.docs_table).where(F.col(entity.key).isNotNull())
        out = merge_deliveries(entity, docs)
    return out if keep_positions else out.drop(FIRST_SEQ, LAST_SEQ)


def merged_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged(spark, source_dir, SESSIONS)


def merged_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged(spark, source_dir, EVENTS)


def merged_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged(spark, source_dir, TICKETS)


def merged_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged(spark, source_dir, RECOMMENDATIONS)


def merged_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged(spark, source_dir, REVIEWS)


def storage_columns(table: str) -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[table].fields]


def entity_for_docs(docs_table: str) -> Entity:
    return ENTITY_BY_DOCS[docs_table]
