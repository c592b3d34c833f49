"""Publishing that stops half way, second ingests, and runs with nothing to report."""

from __future__ import annotations

import pytest

from coldkeep.functions.columns import utc
from coldkeep.operators import publish
from coldkeep.plans import maintenance
from coldkeep.sources.schemas import ORDER_ARCHIVE
from coldkeep.sources.tables import Tables
from tests.conftest import data_dir


def stored_keys(spark, path):
    return sorted(r.order_id for r in spark.read.schema(ORDER_ARCHIVE).parquet(path).select("order_id").collect())


@pytest.mark.parametrize("action", ["merge", "latest", "expire", "compact"])
def test_a_stopped_swap_is_finished_by_the_next_run(spark, scratch, monkeypatch, action):
    """The swap loses a day and stops; the retry must bring every row back."""
    archive = Tables(spark, f"{data_dir()}/sf0.001").order_archive.dropDuplicates(["order_id"])
    target, batch = f"{scratch}/orders", archive.where("month = '03'").limit(5)
    publish.write_days(archive.repartition(6), target, dynamic=False)
    holds = Tables(spark, f"{data_dir()}/sf0.001").legal_holds
    audits = iter(range(9))

    def run():
        if action == "merge":
            publish.merge_publish(spark, batch, target, ORDER_ARCHIVE, ["order_id"], f"{scratch}/staging")
        elif action == "latest":
            publish.merge_publish_latest(spark, batch, target, ORDER_ARCHIVE, ["order_id"], ["updated_at_utc"], f"{scratch}/staging")
        elif action == "expire":
            maintenance.expire(spark, target, ORDER_ARCHIVE, holds, "orders", utc("2026-07-01T00:00:00Z"), 2, f"{scratch}/audit-{next(audits)}", f"{scratch}/staging")
        else:
            maintenance.compact(spark, target, ORDER_ARCHIVE, f"{scratch}/staging")

    before, copy = stored_keys(spark, target), publish._copy_days

    def stopping(spark, target, schema, staged, days):
        publish.clear_days(spark, target, schema, days[:1])
        raise ConnectionError("stopped between removing a day and moving in its copy")

    monkeypatch.setattr(publish, "_copy_days", stopping)
    with pytest.raises(ConnectionError):
        run()
    monkeypatch.setattr(publish, "_copy_days", copy)
    assert len(stored_keys(spark, target)) < len(before) or action == "compact"
    run()
    expired = {r.order_id for k in range(2) for r in spark.read.parquet(f"{scratch}/audit-{k}").collect()} if action == "expire" else set()
    assert stored_keys(spark, target) == [k for k in before if k not in expired]
