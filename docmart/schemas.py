"""Schemas of the document exports and of the warehouse tables, and the five entity specifications.

An entity ties a document collection to its keyed warehouse table: the business key, which columns
take the first arriving value and which the last one. The merge operator is generic; these
specifications are all it needs to know about a collection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STR = T.StringType()
TS = T.TimestampType()
LONG = T.LongType()
BOOL = T.BooleanType()
STR_ARRAY = T.ArrayType(STR, containsNull=True)

MESSAGE = T.StructType([
    T.StructField("sender", STR),
    T.StructField("message", STR),
    T.StructField("timestamp", STR),
])
MESSAGES = T.ArrayType(MESSAGE, containsNull=True)

# Columns every export carries before the collection's own fields.
EXPORT_COLUMNS = [
    T.StructField("_id", STR),
    T.StructField("_seq", LONG),
    T.StructField("_extracted_at", TS),
]


def _doc_schema(*fields: T.StructField) -> T.StructType:
    return T.StructType(EXPORT_COLUMNS + list(fields))


DOC_SCHEMAS: dict[str, T.StructType] = {
    "session_docs": _doc_schema(
        T.StructField("session_id", STR),
        T.StructField("user_id", STR),
        T.StructField("start_time", TS),
        T.StructField("end_time", TS),
        T.StructField("pages_visited", STR_ARRAY),
        T.StructField("device", STR),
        T.StructField("actions", STR_ARRAY),
    ),
    "event_docs": _doc_schema(
        T.StructField("event_id", STR),
        T.StructField("timestamp", TS),
        T.StructField("event_type", STR),
        T.StructField("details", STR),
    ),
    "ticket_docs": _doc_schema(
        T.StructField("ticket_id", STR),
        T.StructField("user_id", STR),
        T.StructField("status", STR),
        T.StructField("issue_type", STR),
        T.StructField("messages", MESSAGES),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ),
    "recommendation_docs": _doc_schema(
        T.StructField("user_id", STR),
        T.StructField("recommended_products", STR_ARRAY),
        T.StructField("last_updated", TS),
    ),
    "review_docs": _doc_schema(
        T.StructField("review_id", STR),
        T.StructField("user_id", STR),
        T.StructField("product_id", STR),
        T.StructField("review_text", STR),
        T.StructField("rating", STR),
        T.StructField("moderation_status", STR),
        T.StructField("flags", STR_ARRAY),
        T.StructField("submitted_at", TS),
    ),
}

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", LONG),
    T.StructField("collection", STR),
    T.StructField("body", STR),
])

# Warehouse tables as stored: JSON columns are JSON text, text arrays stay arrays.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_sessions": T.StructType([
        T.StructField("session_id", STR),
        T.StructField("user_id", STR),
        T.StructField("start_time", TS),
        T.StructField("end_time", TS),
        T.StructField("pages_visited", STR_ARRAY),
        T.StructField("device_mobile", BOOL),
        T.StructField("device_desktop", BOOL),
        T.StructField("device_tablet", BOOL),
        T.StructField("device_other", BOOL),
        T.StructField("actions", STR_ARRAY),
    ]),
    "event_logs": T.StructType([
        T.StructField("event_id", STR),
        T.StructField("timestamp", TS),
        T.StructField("event_type", STR),
        T.StructField("details", STR),
    ]),
    "support_tickets": T.StructType([
        T.StructField("ticket_id", STR),
        T.StructField("user_id", STR),
        T.StructField("status", STR),
        T.StructField("issue_type", STR),
        T.StructField("messages", STR),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "user_recommendations": T.StructType([
        T.StructField("user_id", STR),
        T.StructField("recommended_products", STR),
        T.StructField("last_updated", TS),
    ]),
    "moderation_queue": T.StructType([
        T.StructField("review_id", STR),
        T.StructField("user_id", STR),
        T.StructField("product_id", STR),
        T.StructField("review_text", STR),
        T.StructField("rating", T.IntegerType()),
        T.StructField("moderation_status", STR),
        T.StructField("flags", STR),
        T.StructField("submitted_at", TS),
    ]),
}

TRANSFORM_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.IntegerType()),
    T.StructField("table_name", STR),
    T.StructField("rows_processed", T.IntegerType()),
    T.StructField("transformation_status", STR),
    T.StructField("executed_at", T.TimestampNTZType()),
])

USER_ACTIVITY_MART_SCHEMA = T.StructType([
    T.StructField("user_id", STR),
    T.StructField("session_count", T.IntegerType()),
    T.StructField("total_session_time", T.IntegerType()),
    T.StructField("avg_pages_visited", T.DecimalType(10, 2)),
    T.StructField("total_actions", T.IntegerType()),
    T.StructField("most_visited_page", STR),
    T.StructField("primary_device", STR),
])

SUPPORT_EFFICIENCY_MART_SCHEMA = T.StructType([
    T.StructField("ticket_id", STR),
    T.StructField("user_id", STR),
    T.StructField("issue_type", STR),
    T.StructField("status", STR),
    T.StructField("resolution_time_hours", T.DecimalType(10, 2)),
    T.StructField("is_open", BOOL),
    T.StructField("days_created", T.IntegerType()),
])

# Longest text a key or short-text column may hold in the warehouse.
SHORT_TEXT_LIMIT = 50


@dataclass(frozen=True)
class Entity:
    """One collection and its keyed warehouse table."""

    collection: str
    docs_table: str
    table: str
    key: str
    first_wins: tuple[str, ...]
    last_wins: tuple[str, ...]
    short_text: tuple[str, ...]
    json_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in TABLE_SCHEMAS[self.table].fields]


SESSIONS = Entity(
    collection="UserSessions", docs_table="session_docs", table="user_sessions", key="session_id",
    first_wins=("start_time", "device_mobile", "device_desktop", "device_tablet", "device_other"),
    last_wins=("user_id", "end_time", "pages_visited", "actions"),
    short_text=("user_id", "device"),
)
EVENTS = Entity(
    collection="EventLogs", docs_table="event_docs", table="event_logs", key="event_id",
    first_wins=("event_type",),
    last_wins=("timestamp", "details"),
    short_text=("event_type",),
    json_columns=("details",),
)
TICKETS = Entity(
    collection="SupportTickets", docs_table="ticket_docs", table="support_tickets", key="ticket_id",
    first_wins=("user_id", "issue_type", "created_at"),
    last_wins=("status", "messages", "updated_at"),
    short_text=("user_id", "status", "issue_type"),
    json_columns=("messages",),
)
RECOMMENDATIONS = Entity(
    collection="UserRecommendations", docs_table="recommendation_docs", table="user_recommendations",
    key="user_id",
    first_wins=(),
    last_wins=("recommended_products", "last_updated"),
    short_text=(),
    json_columns=("recommended_products",),
)
REVIEWS = Entity(
    collection="ModerationQueue", docs_table="review_docs", table="moderation_queue", key="review_id",
    first_wins=("user_id", "product_id", "review_text", "rating", "submitted_at"),
    last_wins=("moderation_status", "flags"),
    short_text=("user_id", "product_id", "moderation_status"),
    json_columns=("flags",),
)

ENTITIES: tuple[Entity, ...] = (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS)
ENTITY_BY_TABLE = {e.table: e for e in ENTITIES}
ENTITY_BY_DOCS = {e.docs_table: e for e in ENTITIES}
ENTITY_BY_COLLECTION = {e.collection: e for e in ENTITIES}

# Fields of each collection that must hold a list when present.
LIST_FIELDS: dict[str, tuple[str, ...]] = {
    "UserSessions": ("pages_visited", "actions"),
    "EventLogs": (),
    "SupportTickets": ("messages",),
    "UserRecommendations": ("recommended_products",),
    "ModerationQueue": ("flags",),
}
