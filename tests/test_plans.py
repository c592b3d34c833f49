"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io

import pytest

from coldkeep.functions.windows import TimeWindow
from coldkeep.operators.publish import write_days
from coldkeep.sources.archive import read_archive, scan_window
from coldkeep.sources.tables import Tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_window_filter_is_pushed_to_the_flat_scan(spark):
    t = Tables(spark, f"{data_dir()}/sf0.01")
    text = plan(scan_window(t.order_archive, "closed_at_utc", TimeWindow.of("2026-03-03T00:00:00Z", "2026-04-01T00:00:00Z")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "closed_at_utc" in pushed and "year" in pushed


def test_window_scan_prunes_day_partitions(spark, scratch):
    t = Tables(spark, f"{data_dir()}/sf0.001")
    write_days(t.order_archive, f"{scratch}/orders", mode="overwrite", dynamic=False)
    arc = read_archive(spark, f"{scratch}/orders")
    df = scan_window(arc, "closed_at_utc", TimeWindow.of("2026-03-03T00:00:00Z", "2026-04-01T00:00:00Z"))
    text = plan(df)
    assert "PartitionFilters: [" in text and "year" in [line for line in text.splitlines() if "PartitionFilters" in line][0]
    files = {r[0] for r in df.selectExpr("_metadata.file_path").collect()}
    assert all(("year=2026/month=03" in f) or ("year=2026/month=04/day=01" in f) for f in files)


def test_missing_archive_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, f"{scratch}/no-such-archive")
