"""Documents of all versions as one table, against a plain decoder of each document."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal, InvalidOperation

import pytest

from coldkeep.jobs.documents import document_conform
from coldkeep.operators.conform import conform_documents
from coldkeep.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_dir

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


class Misfit(Exception):
    pass


def number(value, places, most):
    if value is None:
        return None
    if isinstance(value, dict):
        value = next((value[k] for k in ("$numberInt", "$numberLong", "$numberDouble", "$numberDecimal") if k in value), True)
        value = Decimal(value) if isinstance(value, str) else value
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        raise Misfit
    value = Decimal(value)
    if not value.is_finite() or value != round(value, places) or abs(value) >= most:
        raise Misfit
    return value if places else int(value)


def kind(value, wanted):
    if value is not None and not isinstance(value, wanted):
        raise Misfit
    return value


def date(value):
    if kind(value, dict) is None:
        return None
    value = value["$date"]
    if isinstance(value, dict):
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(value["$numberLong"]))
    return dt.datetime.fromisoformat(value)


def plain(row):
    """The typed row, or None for a document that belongs in quarantine."""
    try:
        doc = json.loads(row["doc"], parse_float=Decimal)
        doc_id = doc["_id"]["$oid"]
        amounts = [number(doc.get(k), 2, 10**16) for k in ("total", "amount")]
        lines = []
        for line in kind(doc.get("lines"), list) or []:
            if not isinstance(line, dict):
                raise Misfit
            lines.append((kind(line.get("sku"), str), number(line.get("qty"), 0, 2**63), number(line.get("price"), 2, 10**16)))
        address = kind((kind(doc.get("shipping"), dict) or {}).get("address"), dict) or {}
        attached = kind(doc.get("attachment"), dict)
        texts = [kind(doc.get(k), str) for k in ("customerId", "status", "channel")]
        dates = [date(doc.get(k)) for k in ("createdAt", "closedAt")]
        version = int((doc.get("schemaVersion") or {}).get("$numberInt", 1))
        binary = attached and base64.b64decode(attached["$binary"]["base64"])
        places = [kind(address.get(k), str) for k in ("city", "zip")]
        return (row["collection"], row["dumped_at"], doc_id, version, *texts, *dates, next((a for a in amounts if a is not None), None), lines, *places, binary)
    except (Misfit, ValueError, KeyError, TypeError, InvalidOperation):
        return None


def shown(rows):
    def one(v):
        if isinstance(v, dt.datetime):
            return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).isoformat()
        if isinstance(v, Decimal):
            return str(v.quantize(Decimal("0.01")))
        return [tuple(map(one, x)) for x in v] if isinstance(v, list) else bytes(v) if isinstance(v, (bytes, bytearray)) else v

    return sorted(str(tuple(map(one, r))) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_a_plain_decoder(spark, folder):
    path = f"{data_dir()}/{folder}"
    dumps = [r.asDict() for r in Tables(spark, path).doc_dumps.collect()]
    expected = [p for p in map(plain, dumps) if p]
    assert shown(map(tuple, document_conform(spark, path).collect())) == shown(expected)


# Made-up documents: what is wrong, if anything, and the changed fields.
CASES = [
    (None, {}),
    (None, {"total": 12.5, "lines": None, "shipping": None, "channel": None}),
    (None, {"total": None, "amount": {"$numberDouble": "1.5E1"}, "colour": {"a": [1, "x"]}}),
    (None, {"lines": [{"qty": 2.0, "price": {"$numberLong": "7"}}, {}]}),
    (("amount", "wrong_kind"), {"total": "12.50"}),
    (("amount", "does_not_fit"), {"total": {"$numberDecimal": "1.005"}}),
    (("amount", "does_not_fit"), {"total": 12345678901234567}),
    (("customer_id", "wrong_kind"), {"customerId": 5}),
    (("created_at", "does_not_fit"), {"createdAt": {"$date": "yesterday"}}),
    (("closed_at", "wrong_kind"), {"closedAt": "2026-01-01T00:00:00Z"}),
    (("lines", "wrong_kind"), {"lines": {"sku": "a"}}),
    (("lines", "wrong_kind"), {"lines": [{"sku": "a"}, 5]}),
    (("lines", "does_not_fit"), {"lines": [{"qty": 1.5}]}),
    (("shipping_zip", "wrong_kind"), {"shipping": {"address": {"zip": 123}}}),
    (("shipping", "wrong_kind"), {"shipping": "here"}),
    (("attachment", "does_not_fit"), {"attachment": {"$binary": {"base64": "%%%"}}}),
    (("_id", "no_document_id"), {"_id": None}),
]


def test_misfits_go_to_quarantine_with_field_and_reason(spark):
    docs = [json.dumps({"_id": {"$oid": str(k)}, "status": "OPEN"} | change) for k, (_, change) in enumerate(CASES)]
    dumps = spark.createDataFrame([("carts", AT, d) for d in [*docs, "{broken", docs[0], docs[4]]], "collection string, dumped_at timestamp, doc string")
    good, bad = conform_documents(dumps)
    right = [str(k) for k, (misfit, _) in enumerate(CASES) if misfit is None]
    assert sorted(r.doc_id for r in good.collect()) == sorted([*right, "0"])
    assert good.where("doc_id = '2'").first().other_fields == {"colour": '{"a":[1,"x"]}'}
    expected = [(docs[k], *misfit) for k, (misfit, _) in enumerate(CASES) if misfit] + [("{broken", "_id", "no_document_id"), (docs[4], "amount", "wrong_kind")]
    assert sorted((r.doc, r.field, r.reason) for r in bad.collect()) == sorted(expected)
    assert spark_rows(conform_documents(dumps.limit(0))[0]) == []


def test_each_field_is_read_once(spark):
    dumps = spark.createDataFrame([], "collection string, dumped_at timestamp, doc string")
    for table in conform_documents(dumps):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("$['customerId']") == 1
