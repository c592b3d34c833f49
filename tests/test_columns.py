"""Parsing of exact amounts and ISO date-times."""

from __future__ import annotations

from pyspark.sql import functions as F

from coldkeep.functions.columns import exact_decimal, iso_timestamp


def test_amounts_that_need_rounding_are_null(spark):
    wanted = {
        "12.50": "12.50", "-3": "-3.00", " 7.1 ": "7.10", "1.5e3": "1500.00", "1500e-3": "1.50", "0.000": "0.00", "0e-30": "0.00", "12.3400000000000000000000": "12.34",
        "0.0100000000000000000001": None, "1e-20": None, "1.005": None, "x": None, "": None, "99999999999999999": None,
    }
    rows = spark.createDataFrame([(k,) for k in wanted], "text string").select("text", exact_decimal("text").cast("string").alias("v")).collect()
    assert {r.text: r.v for r in rows} == wanted


def test_offsets_and_missing_seconds(spark):
    wanted = {
        "2026-01-02T10:00:00+07": "2026-01-02 03:00", "2026-01-02T10:00:00-0730": "2026-01-02 17:30", "2026-01-02 10:00": "2026-01-02 10:00",
        "2026-01-02T10:00Z": "2026-01-02 10:00", "2026-01-02T10:00:00.5+01:00": "2026-01-02 09:00", "2026-01-02": None, "10:00": None,
    }
    rows = spark.createDataFrame([(k,) for k in wanted], "text string").select("text", F.date_format(iso_timestamp("text"), "yyyy-MM-dd HH:mm").alias("v")).collect()
    assert {r.text: r.v for r in rows} == wanted
