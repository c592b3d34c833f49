"""The command line runs a job with overridden parameters and stores its result."""

from __future__ import annotations

import os

from coldkeep.__main__ import main
from tests.conftest import data_dir


def test_cli_runs_a_job_and_stores_the_result(spark, scratch):
    out = os.path.join(scratch, "result")
    main(["missing_key_sample", f"{data_dir()}/sf0.001", "--out", out, "--show", "0", "--param", "lo=2026-01-01T00:00:00Z"])
    rows = [r.order_id for r in spark.read.parquet(out).collect()]
    assert 0 < len(rows) <= 10 and len(set(rows)) == len(rows)
