"""Rolling figures from stored daily sketches, against exact figures of every window."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from coldkeep.jobs.reports import rolling_archive_stats
from coldkeep.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_window_is_near_the_exact_figures(spark, folder):
    path = f"{data_dir()}/{folder}"
    found = {r.closed_date: r for r in rolling_archive_stats(spark, path).collect()}
    days: dict[dt.date, list] = {}
    for r in Tables(spark, path).order_archive.where("closed_at_utc is not null").select(F.to_date("closed_at_utc").alias("day"), "customer_id", "amount").collect():
        days.setdefault(r.day, []).append(r)
    assert set(found) == set(days)
    for day, got in found.items():
        window = [r for back in range(90) for r in days.get(day - dt.timedelta(days=back), [])]
        customers, amounts = {r.customer_id for r in window} - {None}, sorted(r.amount for r in window)
        assert got.rows == len(window)
        assert abs(got.approx_customers - len(customers)) <= 0.05 * len(customers)
        for q, amount in ((0.5, got.p50), (0.95, got.p95), (0.99, got.p99)):
            first, last, wanted = bisect_left(amounts, amount) + 1, bisect_right(amounts, amount), math.ceil(q * len(amounts))
            assert first <= last and first - 0.01 * len(amounts) <= wanted <= last + 0.01 * len(amounts)
