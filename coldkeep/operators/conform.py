"""Load documents of all schema versions as one typed table.

Each field has one column, whatever version wrote it.  A value that doesn't fit its column is
never turned into null: the whole document goes to quarantine with the field and the reason.
Fields that no column knows stay with the document as JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldkeep.functions.columns import MONEY, exact_decimal, let
from coldkeep.operators.documents import parse_dumps, schema_version
from coldkeep.sources.documents import extended_date, get, json_type

NUMBER_WRAPPERS = ["$numberInt", "$numberLong", "$numberDouble", "$numberDecimal"]
KNOWN_FIELDS = ["_id", "schemaVersion", "customerId", "status", "channel", "createdAt", "closedAt", "total", "amount", "lines", "shipping", "attachment"]
WRONG_KIND, DOES_NOT_FIT = "wrong_kind", "does_not_fit"


def _misfit(kind: Column, right_kind: Column, value: Column) -> Column:
    """Absent fields and JSON nulls always fit."""
    given = kind.isNotNull() & (kind != "null")
    return F.when(given & ~F.coalesce(right_kind, F.lit(False)), WRONG_KIND).when(given & value.isNull(), DOES_NOT_FIT)


def _field(v: Column, path: str, read: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """A field as its ``value`` and ``misfit``, why it doesn't fit (null if it does).

    ``read`` takes what is stored and its JSON type (null if there is none), and returns whether
    it is of the right kind, and its value.
    """

    def checked(x: Column, kind: Column) -> Column:
        right_kind, value = read(x, kind)
        return let(value, lambda found: F.struct(found.alias("value"), _misfit(kind, right_kind, found).alias("misfit")))

    return let(get(v, path, "variant"), lambda x: let(F.when(x.isNotNull(), json_type(x)), lambda kind: checked(x, kind)))


def text_field(v: Column, path: str) -> Column:
    return _field(v, path, lambda x, kind: (kind == "string", F.when(kind == "string", get(x, "$"))))


def number_field(v: Column, path: str, parse: Callable[[Column], Column]) -> Column:
    """A plain JSON number, or number text under one of the wrappers."""

    def text(x: Column, kind: Column) -> Column:
        wrapped = F.coalesce(*[get(x, f"$['{name}']") for name in NUMBER_WRAPPERS])
        return F.when(kind == "number", get(x, "$")).when(kind == "object", wrapped)

    return _field(v, path, lambda x, kind: (text(x, kind).try_cast("double").isNotNull(), let(text(x, kind), parse)))


def money(text: Column) -> Column:
    return exact_decimal(text, 18, 2)


def whole(text: Column) -> Column:
    return exact_decimal(text, 19, 0).try_cast("bigint")


def date_field(v: Column, name: str) -> Column:
    return _field(v, f"$['{name}']", lambda _, kind: (kind == "object", extended_date(v, name)))


def object_field(v: Column, path: str) -> Column:
    """A nested object that other fields are read from."""
    return _field(v, path, lambda _, kind: (kind == "object", F.lit(True)))


def binary_field(v: Column, path: str) -> Column:
    def read(x: Column, _: Column) -> tuple[Column, Column]:
        text = get(x, "$['$binary']['base64']")
        return text.isNotNull(), F.try_to_binary(text, F.lit("base64"))

    return _field(v, path, read)


def lines_field(v: Column) -> Column:
    """Lines in document order; one misfit makes all of them misfit."""

    def line(x: Column) -> Column:
        fields = F.struct(
            text_field(x, "$['sku']").alias("sku"), number_field(x, "$['qty']", whole).alias("qty"), number_field(x, "$['price']", money).alias("price")
        )
        other = F.when(F.coalesce(F.when(x.isNotNull(), json_type(x)), F.lit("null")) != "object", WRONG_KIND)
        names = ("sku", "qty", "price")
        return let(
            fields,
            lambda f: F.struct(
                F.struct(*[f[name]["value"].alias(name) for name in names]).alias("line"), F.coalesce(other, *[f[name]["misfit"] for name in names]).alias("misfit")
            ),
        )

    none = F.array().cast(f"array<struct<sku:string,qty:bigint,price:{MONEY}>>")
    found = F.transform(get(v, "$['lines']", "array<variant>"), line)
    whole_field = _field(v, "$['lines']", lambda _, kind: (kind == "array", F.lit(True)))

    def joined(lines: Column) -> Column:
        inner = F.get(F.filter(F.transform(lines, lambda x: x["misfit"]), lambda x: x.isNotNull()), F.lit(0))
        value = F.coalesce(F.transform(lines, lambda x: x["line"]), none)
        return F.struct(value.alias("value"), F.coalesce(whole_field["misfit"], inner).alias("misfit"))

    return let(found, joined)


def conform_documents(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that fit, and those that don't.

    The first table has typed columns and ``other_fields``, unknown top-level fields as JSON by
    name.  The second has ``collection``, ``dumped_at``, the stored ``doc``, the ``field`` and
    the ``reason``.  Repeated rows are kept in both.
    """
    v, row = F.col("_v"), F.col("_row")
    fields = {
        "customer_id": text_field(v, "$['customerId']"),
        "status": text_field(v, "$['status']"),
        "channel": text_field(v, "$['channel']"),
        "created_at": date_field(v, "createdAt"),
        "closed_at": date_field(v, "closedAt"),
        "total": number_field(v, "$['total']", money),
        "amount": number_field(v, "$['amount']", money),
        "lines": lines_field(v),
        "shipping_city": text_field(v, "$['shipping']['address']['city']"),
        "shipping_zip": text_field(v, "$['shipping']['address']['zip']"),
        "attachment": binary_field(v, "$['attachment']"),
        "shipping": object_field(v, "$['shipping']"),
        "address": object_field(v, "$['shipping']['address']"),
    }
    columns = {"total": "amount", "address": "shipping"}  # of fields that share another's column
    misfits = [F.when(row[name]["misfit"].isNotNull(), F.struct(F.lit(columns.get(name, name)).alias("field"), row[name]["misfit"].alias("reason"))) for name in fields]
    unusable = F.when(~F.col("_usable"), F.struct(F.lit("_id").alias("field"), F.lit("no_document_id").alias("reason")))
    others = F.map_filter(get(v, "$", "map<string,variant>"), lambda k, _: ~k.isin(KNOWN_FIELDS))
    # Exploding an array of one reads every field once; as plain columns they would be read anew for each use.
    read = parse_dumps(dumps).select("*", F.explode(F.array(F.struct(*[field.alias(name) for name, field in fields.items()]))).alias("_row"))
    parsed = read.withColumn("misfit", F.coalesce(unusable, *misfits))
    values = {name: row[name]["value"] for name in fields if name not in ("total", "shipping", "address")}
    values["amount"] = F.coalesce(row["total"]["value"], row["amount"]["value"])
    good = parsed.where(F.col("misfit").isNull()).select(
        "collection",
        "dumped_at",
        get(v, "$['_id']['$oid']").alias("doc_id"),
        schema_version(v).alias("schema_version"),
        *[value.alias(name) for name, value in values.items()],
        F.transform_values(others, lambda _, x: F.to_json(x)).alias("other_fields"),
    )
    return good, parsed.where(F.col("misfit").isNotNull()).select("collection", "dumped_at", "doc", "misfit.*")
