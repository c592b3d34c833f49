"""Layout reports and analyst SQL, checked against the files on disk and DuckDB."""

from __future__ import annotations

import glob
import os

from coldkeep.functions.windows import TimeWindow
from coldkeep.jobs import pipelines
from coldkeep.operators.publish import write_days
from coldkeep.plans import maintenance
from coldkeep.sources.tables import Tables
from tests.compare import duck_rows, duckdb_over, spark_rows
from tests.conftest import data_dir


def test_scan_budget_totals_the_window_files(spark, scratch):
    t = Tables(spark, f"{data_dir()}/sf0.001")
    path = os.path.join(scratch, "orders")
    write_days(t.order_archive, path, mode="overwrite", dynamic=False)
    window = TimeWindow.of("2026-03-03T00:00:00Z", "2026-04-01T00:00:00Z")
    files = [
        f
        for f in glob.glob(os.path.join(path, "year=*", "month=*", "day=*", "*.parquet"))
        if "2026-03-03" <= "-".join(p.split("=")[1] for p in f.split(os.sep)[-4:-1]) <= "2026-04-01"
    ]
    row = maintenance.scan_budget(spark, path, window, 10 << 20).first()
    assert row.files == len(files) and row.bytes == sum(os.path.getsize(f) for f in files)
    assert row.within_budget
    assert not maintenance.scan_budget(spark, path, window, 10).first().within_budget


def test_inventory_counts_rows_and_each_file_once(spark, scratch):
    t = Tables(spark, f"{data_dir()}/sf0.001")
    path = os.path.join(scratch, "orders")
    write_days(t.order_archive, path, mode="overwrite", dynamic=False)
    archive = spark.read.schema(t.order_archive.schema).parquet(path)
    inv = {(r.year, r.month, r.day): r for r in maintenance.inventory({"order_archive": archive}).collect()}
    counts = {tuple(r[:3]): r[3] for r in t.order_archive.groupBy("year", "month", "day").count().collect()}
    assert {k: v.rows for k, v in inv.items()} == counts
    for (y, m, d), r in inv.items():
        files = glob.glob(os.path.join(path, f"year={y}", f"month={m}", f"day={d}", "*.parquet"))
        assert r.files == len(files) and r.bytes == sum(os.path.getsize(f) for f in files)


def test_adhoc_sql_result_is_stored_and_matches_duckdb(spark):
    folder = f"{data_dir()}/sf0.01"
    got = pipelines.adhoc_archive_sql(spark, folder)
    con = duckdb_over(folder)
    sql = pipelines.MONTHLY_REVENUE_SQL.replace(":first_year", "'2023'").replace(":last_year", "'2026'")
    assert sorted(spark_rows(got), key=str) == sorted(duck_rows(con, sql), key=str)


def test_expired_days_leave_the_registered_table(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from coldkeep.sources.schemas import ORDER_ARCHIVE

    t = Tables(spark, f"{data_dir()}/sf0.001")
    path = os.path.join(scratch, "orders")
    write_days(t.order_archive, path, mode="overwrite", dynamic=False)
    maintenance.register_table(spark, "expiry_check", path, ORDER_ARCHIVE)
    as_of = dt.datetime(2030, 9, 1, tzinfo=dt.timezone.utc)
    audit = maintenance.expire(
        spark, path, ORDER_ARCHIVE, t.legal_holds, "orders", as_of, 7, os.path.join(scratch, "audit"), os.path.join(scratch, "staging"), table="spark_catalog.default.expiry_check"
    )
    assert audit.count() > 0
    survivors = spark.read.schema(ORDER_ARCHIVE).parquet(path)
    assert survivors.count() + audit.count() == t.order_archive.count()
    assert survivors.where(F.col("closed_at_utc") < F.lit(dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc))).join(
        audit.select("order_id"), "order_id", "left_semi"
    ).count() == 0
    listed = {r.partition for r in maintenance.register_table(spark, "expiry_check", path, ORDER_ARCHIVE).collect()}
    held = {f"year={r.year}/month={r.month}/day={r.day}" for r in survivors.select("year", "month", "day").distinct().collect()}
    assert listed == held


def test_summary_rewrites_only_changed_days(spark, scratch):
    from pyspark.sql import functions as F

    from coldkeep.operators import reports

    t = Tables(spark, f"{data_dir()}/sf0.001")
    path = os.path.join(scratch, "summary")
    maintenance.refresh_summary(spark, t.order_archive, path)
    day = t.order_archive.select("year", "month", "day").orderBy("year", "month", "day").first()
    def files_of(y, m, d):
        return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, f"year={y}", f"month={m}", f"day={d}", "*.parquet"))}

    other = t.order_archive.select("year", "month", "day").orderBy(F.desc("year"), F.desc("month"), F.desc("day")).first()
    untouched = files_of(*other)
    # A made-up newer copy of one order on the first day changes only that day.
    changed = t.order_archive.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)).limit(1).withColumns(
        {"updated_at_utc": F.lit("2030-01-01 00:00:00").cast("timestamp"), "archive_batch_id": F.lit("b-zz"), "status": F.lit("CANCELLED")}
    )
    newer = t.order_archive.unionByName(changed)
    maintenance.refresh_summary(spark, newer, path, changed_days=[tuple(day)])
    stored = spark.read.parquet(path).select("year", "month", "day", "status", "currency", "orders", "amount_sum", "min_amount", "max_amount")
    full = reports.daily_summary(newer)
    assert stored.exceptAll(full.select(*stored.columns)).count() == 0 and full.select(*stored.columns).exceptAll(stored).count() == 0
    assert files_of(*other) == untouched


def test_compaction_rewrites_only_fragmented_days(spark, scratch):
    from pyspark.sql import functions as F

    from coldkeep.sources.schemas import ORDER_ARCHIVE

    t = Tables(spark, f"{data_dir()}/sf0.001")
    path = os.path.join(scratch, "orders")
    write_days(t.order_archive, path, mode="overwrite", dynamic=False, partitions=1)
    day = t.order_archive.select("year", "month", "day").orderBy("year", "month", "day").first()
    one_day = t.order_archive.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
    for _ in range(3):
        one_day.coalesce(1).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    mtimes = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "year=*", "month=*", "day=*", "*.parquet"))}
    fragmented = os.path.join(path, f"year={day.year}", f"month={day.month}", f"day={day.day}")
    report = {r.phase: r for r in maintenance.compact(spark, path, ORDER_ARCHIVE, os.path.join(scratch, "staging")).collect()}
    assert report["after"].rows == report["before"].rows == t.order_archive.count() + 3 * one_day.count()
    assert len(glob.glob(os.path.join(fragmented, "*.parquet"))) == 1
    for f, m in mtimes.items():
        if not f.startswith(fragmented):
            assert os.path.getmtime(f) == m


def test_compaction_leaves_one_file_a_small_day(spark, scratch):
    """Two days of more rows than one, each in eleven files, whatever the number of shuffle partitions."""
    from coldkeep.sources.schemas import ORDER_ARCHIVE

    t = Tables(spark, f"{data_dir()}/sf0.001")
    days = t.order_archive.select("year", "month", "day").distinct().orderBy("year", "month", "day").limit(2)
    rows = t.order_archive.join(days, ["year", "month", "day"], "left_semi").select(*ORDER_ARCHIVE.fieldNames()).crossJoin(spark.range(40)).drop("id")
    path = os.path.join(scratch, "orders")
    rows.repartition(11).write.partitionBy("year", "month", "day").parquet(path)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        report = {r.phase: r for r in maintenance.compact(spark, path, ORDER_ARCHIVE, os.path.join(scratch, "staging")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert (report["before"].files, report["after"].files) == (22, 2)
    assert report["before"].rows == report["after"].rows == rows.count()


def test_clearing_days_works_under_a_dynamic_session_default(spark, scratch):
    from pyspark.sql import functions as F

    from coldkeep.operators.publish import clear_days
    from coldkeep.sources.schemas import ORDER_ARCHIVE

    t = Tables(spark, f"{data_dir()}/sf0.001")
    path = os.path.join(scratch, "orders")
    write_days(t.order_archive, path, mode="overwrite", dynamic=False)
    day = tuple(t.order_archive.select("year", "month", "day").orderBy("year", "month", "day").first())
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clear_days(spark, path, ORDER_ARCHIVE, [day])
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    left = spark.read.schema(ORDER_ARCHIVE).parquet(path)
    assert left.where((F.col("year") == day[0]) & (F.col("month") == day[1]) & (F.col("day") == day[2])).count() == 0
    assert left.count() == t.order_archive.where(~((F.col("year") == day[0]) & (F.col("month") == day[1]) & (F.col("day") == day[2]))).count()


def test_partition_append_adds_nothing_on_replay(spark, scratch):
    from coldkeep.operators.publish import append_new
    from coldkeep.sources.schemas import ORDER_ARCHIVE

    t = Tables(spark, f"{data_dir()}/sf0.001")
    path = os.path.join(scratch, "orders")
    batch = t.order_archive.dropDuplicates(["order_id", "updated_at_utc"])
    first = append_new(batch, path, ORDER_ARCHIVE, ["order_id", "updated_at_utc"])
    again = append_new(batch, path, ORDER_ARCHIVE, ["order_id", "updated_at_utc"])
    assert first == batch.count() and again == 0
    assert spark.read.schema(ORDER_ARCHIVE).parquet(path).count() == first
