"""Explicit schemas of the source, archive, export, document and control tables.

Every read names its schema: nothing is inferred, partition values stay zero-padded
strings, and money stays decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _TS = T.StringType(), T.TimestampType()
_MONEY = T.DecimalType(18, 2)


def _fields(*pairs) -> list[T.StructField]:
    return [T.StructField(name, kind, True) for name, kind in pairs]


PARTITION_FIELDS = _fields(("year", _S), ("month", _S), ("day", _S))

ORDER_FIELDS = _fields(
    ("order_id", _S),
    ("customer_id", _S),
    ("status", _S),
    ("amount", _MONEY),
    ("currency", _S),
    ("created_at_utc", _TS),
    ("closed_at_utc", _TS),
    ("updated_at_utc", _TS),
)
ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]

LINE_FIELDS = _fields(
    ("order_item_id", T.LongType()),
    ("order_id", _S),
    ("sku", _S),
    ("quantity", T.IntegerType()),
    ("unit_price", _MONEY),
)
LINE_COLUMNS = [f.name for f in LINE_FIELDS]

SHOPPERS = T.StructType(
    _fields(("customer_id", _S), ("full_name", _S), ("email", _S), ("country", _S), ("created_at_utc", _TS))
)
PURCHASE_ORDERS = T.StructType(ORDER_FIELDS)
ORDER_LINES = T.StructType(LINE_FIELDS)
ORDER_ARCHIVE = T.StructType(ORDER_FIELDS + _fields(("archive_batch_id", _S)) + PARTITION_FIELDS)
ORDER_ARCHIVE_COLUMNS = [f.name for f in ORDER_ARCHIVE.fields]
ORDER_LINE_ARCHIVE = T.StructType(LINE_FIELDS + PARTITION_FIELDS)
ORDER_LINE_ARCHIVE_COLUMNS = [f.name for f in ORDER_LINE_ARCHIVE.fields]

KV_EXPORT_LINES = T.StructType(
    _fields(
        ("source_table", _S),
        ("export_id", _S),
        ("export_type", _S),
        ("export_from", _TS),
        ("export_to", _TS),
        ("file_key", _S),
        ("line_no", T.IntegerType()),
        ("record", _S),
    )
)

DOC_DUMPS = T.StructType(_fields(("collection", _S), ("dumped_at", _TS), ("doc", _S)))

ARCHIVE_LEDGER = T.StructType(
    _fields(
        ("archive_batch_id", _S),
        ("source_system", _S),
        ("source_entity", _S),
        ("low_watermark", _TS),
        ("high_watermark", _TS),
        ("source_record_count", T.LongType()),
        ("archive_record_count", T.LongType()),
        ("control_totals", T.MapType(_S, _S)),
        ("status", _S),
        ("legal_hold", T.BooleanType()),
        ("updated_at", _TS),
        ("purged_record_count", T.LongType()),
        ("purge_conflict_count", T.LongType()),
    )
)
LEDGER_COLUMNS = [f.name for f in ARCHIVE_LEDGER.fields]

RETENTION_POLICIES = T.StructType(
    _fields(
        ("source_entity", _S),
        ("source_type", _S),
        ("date_column", _S),
        ("key_columns", T.ArrayType(_S)),
        ("checksum_column", _S),
        ("child_entities", T.ArrayType(_S)),
        ("hot_retention_days", T.IntegerType()),
        ("grace_period_days", T.IntegerType()),
        ("archive_retention_years", T.IntegerType()),
        ("legal_hold_enabled", T.BooleanType()),
        ("purge_mode", _S),
        ("effective_from", _TS),
    )
)

LEGAL_HOLDS = T.StructType(
    _fields(
        ("hold_id", T.LongType()),
        ("customer_id", _S),
        ("source_entity", _S),
        ("placed_at", _TS),
        ("released_at", _TS),
        ("case_ref", _S),
    )
)

PURGE_MANIFEST = T.StructType(_fields(("order_id", _S), ("version", _TS), ("archive_batch_id", _S)))

TABLES: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "order_archive": ORDER_ARCHIVE,
    "order_archive_rewrite": ORDER_ARCHIVE,
    "order_line_archive": ORDER_LINE_ARCHIVE,
    "kv_export_lines": KV_EXPORT_LINES,
    "doc_dumps": DOC_DUMPS,
    "archive_ledger": ARCHIVE_LEDGER,
    "retention_policies": RETENTION_POLICIES,
    "legal_holds": LEGAL_HOLDS,
    "purge_manifest": PURGE_MANIFEST,
    "purge_manifest_lines": ORDER_LINES,
}

# Type tags of a key-value attribute.  M and L stay raw JSON text: their depth is open.
ATTRIBUTE_TAGS = T.StructType(
    _fields(
        ("S", _S),
        ("N", _S),
        ("B", _S),
        ("BOOL", T.BooleanType()),
        ("NULL", T.BooleanType()),
        ("SS", T.ArrayType(_S)),
        ("NS", T.ArrayType(_S)),
        ("BS", T.ArrayType(_S)),
        ("M", _S),
        ("L", _S),
    )
)

# An export record: each image maps attribute names to their raw tagged JSON text.
EXPORT_RECORD = T.StructType(
    _fields(
        ("Item", T.MapType(_S, _S)),
        ("NewImage", T.MapType(_S, _S)),
        ("OldImage", T.MapType(_S, _S)),
    )
)
