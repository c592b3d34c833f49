"""Document-store dumps in Extended JSON, read through Spark's variant type.

Each document is parsed once with ``try_parse_json``; typed fields are read with
variant paths, so object ids, ``$numberDecimal`` amounts and both ``$date`` forms
stay exact, and a document that does not parse yields a null variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldkeep.functions.columns import MONEY, iso_timestamp, let


def variant_of(text: str = "doc") -> Column:
    return F.try_parse_json(F.col(text))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def extended_date(v: Column, field: str) -> Column:
    """``{"$date": ISO text}`` or ``{"$date": {"$numberLong": millis}}`` as a UTC timestamp."""
    millis = get(v, f"$['{field}']['$date']['$numberLong']", "bigint")
    text = get(v, f"$['{field}']['$date']", "string")
    return F.coalesce(F.timestamp_millis(millis), iso_timestamp(text))


def extended_decimal(v: Column, field: str, kind: str = MONEY) -> Column:
    """``{"$numberDecimal": text}`` or a plain JSON number, as a decimal."""
    wrapped = get(v, f"$['{field}']['$numberDecimal']", "string")
    plain = F.when(~F.schema_of_variant(get(v, f"$['{field}']", "variant")).startswith("OBJECT"), get(v, f"$['{field}']", "string"))
    return F.coalesce(wrapped.try_cast(kind), plain.try_cast(kind))


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object, array."""
    return let(
        F.schema_of_variant(v),
        lambda t: F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number"),
    )
