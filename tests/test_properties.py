"""Properties of the building blocks, checked against brute force on small inputs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coldkeep.functions.columns import exact_decimal, iso_timestamp
from coldkeep.functions.windows import TimeWindow, in_window
from coldkeep.operators import governance, purge, reports
from coldkeep.sources.tables import Tables
from tests.conftest import data_dir

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.integers(min_value=-5, max_value=200), min_size=1, max_size=40),
    st.integers(min_value=0, max_value=60),
    st.integers(min_value=60, max_value=120),
    st.integers(min_value=120, max_value=190),
)
def test_adjacent_windows_split_rows_exactly(spark, offsets, a, b, c):
    # Offsets in hours around a base instant, including rows exactly on the bounds.
    rows = [(i, BASE + dt.timedelta(hours=h)) for i, h in enumerate(offsets)] + [(len(offsets), None)]
    df = spark.createDataFrame(rows, "id int, t timestamp")
    lo, mid, hi = (BASE + dt.timedelta(hours=x) for x in (a, b, c))
    left = {r.id for r in df.where(in_window("t", TimeWindow(lo, mid))).collect()}
    right = {r.id for r in df.where(in_window("t", TimeWindow(mid, hi))).collect()}
    whole = {r.id for r in df.where(in_window("t", TimeWindow(lo, hi))).collect()}
    assert not left & right
    assert left | right == whole
    assert whole == {i for i, t in rows if t is not None and lo < t <= hi}


def test_exact_decimal_and_iso_timestamp(spark):
    # Made-up attribute texts covering the forms exports carry.
    numbers = ["12.5", "3.1885E+02", "12.345", "-0.10", "9999999999999999.99", "99999999999999999.99", "NaN", "abc", "1e40", None]
    want_numbers = [Decimal("12.50"), Decimal("318.85"), None, Decimal("-0.10"), Decimal("9999999999999999.99"), None, None, None, None, None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "s string").select(exact_decimal("s")).collect()]
    assert got == want_numbers
    stamps = ["2025-08-27T07:09:33.000000Z", "2025-02-02 19:17:40", "18/06/2025 14:14", "2025-09-18T13:52:39+07:00", "2025-01-01", None]
    want = [dt.datetime(2025, 8, 27, 7, 9, 33), dt.datetime(2025, 2, 2, 19, 17, 40), None, dt.datetime(2025, 9, 18, 6, 52, 39), None, None]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in stamps], "s string").select(iso_timestamp("s")).collect()]
    assert got == want


def test_mask_name_keeps_first_character_and_spaces(spark):
    # Made-up names: padded, upper case, non-ASCII.
    names = ["  Ann Lee ", "NGUYỄN VĂN A", "李 小龍", "x"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(governance.mask_name("n")).collect()]
    expect = []
    for n in names:
        t = n.strip(" ")
        expect.append(t[:1] + "".join(ch if ch.isspace() else "*" for ch in t[1:]))
    assert got == expect


def test_key_batches_match_sorted_positions(spark):
    keys = [f"K-{i:05d}" for i in range(0, 2600, 3)] + ["K-ÿ", "K-A", "k-lower"]
    df = spark.createDataFrame([(k,) for k in keys], "order_id string").repartition(7)
    got = {r.order_id: r.batch_no for r in purge.key_batches(df, "order_id", 50).collect()}
    want = {k: i // 50 for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))}
    assert got == want


def test_amount_percentiles_within_rank_bound(spark):
    arc = Tables(spark, f"{data_dir()}/sf0.01").order_archive
    got = {r.month: r for r in reports.amount_percentiles(arc).collect()}
    pdf = arc.select(F.date_format("closed_at_utc", "yyyy-MM").alias("m"), "amount").toPandas()
    for month, grp in pdf.groupby("m"):
        values = sorted(grp["amount"])
        n = len(values)
        assert got[month].rows == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_customer_reach_within_five_percent(spark):
    arc = Tables(spark, f"{data_dir()}/sf0.01").order_archive
    got = {r.month: r.approx_customers for r in reports.approx_customer_reach(arc).collect()}
    exact = arc.groupBy(F.date_format("closed_at_utc", "yyyy-MM").alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()
    for r in exact:
        assert abs(got[r.m] - r.n) <= 0.05 * r.n


def test_keyset_pages_walk_all_keys_in_order(spark):
    keys = [f"K-{i:04d}" for i in range(0, 1200, 7)]
    df = spark.createDataFrame([(k,) for k in keys], "order_id string").repartition(5)
    seen, last = [], None
    while True:
        page = [r.order_id for r in purge.next_page(df, "order_id", last, 50).collect()]
        if not page:
            break
        assert len(page) <= 50
        seen += page
        last = page[-1]
    assert seen == sorted(keys)
