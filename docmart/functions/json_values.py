"""JSON coercion as native Spark column expressions.

Mixed-type document fields arrive as the JSON text of the source value. These expressions parse
that text as a variant and decide, per row and without Python, what the warehouse stores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space, Unicode-aware (the same characters Python's str.strip removes
# apart from a few control separators).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_BRACKETED = r"(?s)^(\{.*\}|\[.*\])$"
_SIGNED_INT = r"(?U)^\s*[+-]?[0-9]+\s*$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only strips the space character)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` parses as exactly one JSON value, with nothing after it.

    The parser stops at the end of the first value, so the text is tried inside a list, which must
    then have one element, and inside an object, whose next member must still be found."""
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"e":1}')))
    return F.coalesce(
        F.try_parse_json(text).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.try_variant_get(member, "$.e", "int") == 1), F.lit(False))


def normalize_json_value(json_text: Column) -> Column:
    """Stored JSON for a field delivered as JSON text.

    NULL or JSON null -> SQL NULL; numbers, booleans, arrays and objects unchanged; a JSON string
    whose stripped text is a bracketed single JSON value becomes that value; any other string stays
    a JSON string of its unstripped text. Text that is not JSON at all is kept as a JSON string.
    """
    v = F.try_parse_json(json_text)
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    stripped = strip_space(as_text)
    embedded = stripped.rlike(_BRACKETED) & is_single_json_value(stripped)
    return (
        F.when(json_text.isNull(), F.lit(None).cast("string"))
        .when(v.isNull(), F.to_json(json_text.cast("variant")))
        .when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when((kind == "STRING") & embedded, F.to_json(F.try_parse_json(stripped)))
        .otherwise(F.to_json(v))
    )


def json_int_or_zero(json_text: Column) -> Column:
    """Integer from the JSON text of a mixed field; 0 when it has none.

    JSON integers give themselves, other numbers truncate toward zero, true/false give 1/0, a JSON
    string of an optionally signed, space-padded integer gives that integer. Everything else,
    including values outside the 32-bit range, gives 0.
    """
    v = F.try_parse_json(json_text)
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    from_string = F.when(
        as_text.rlike(_SIGNED_INT), strip_space(as_text).try_cast("int")
    )
    from_number = F.try_variant_get(v, "$", "int")
    value = (
        F.when(kind == "STRING", from_string)
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("int"))
        .when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                      "DOUBLE", "FLOAT"), from_number)
    )
    return F.coalesce(value, F.lit(0))


def list_to_json(arr: Column) -> Column:
    """JSON text of a list: NULL stays NULL, ``[]`` for empty, NULL elements and fields as null."""
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(arr, {"ignoreNullFields": "false"})
    )
