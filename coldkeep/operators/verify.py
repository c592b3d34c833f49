"""Verification gates: control totals, key coverage, strict row equality, child coverage.

Every gate is computed with joins and aggregates on the cluster; only one-row
reports reach the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldkeep.functions.columns import TOTAL, canonical, money_sum, utc_date, utc_format
from coldkeep.functions.windows import on_or_before
from coldkeep.operators.combine import side_by_side


def control_totals(df: DataFrame, key: str, amount: str | None, date_col: str | None = None) -> DataFrame:
    """One row: ``rows``, distinct ``keys``, exact ``amount_sum`` and the date range."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")]
    aggs.append((money_sum(amount) if amount else F.lit(0).cast(TOTAL)).alias("amount_sum"))
    if date_col:
        aggs += [F.min(date_col).alias("min_closed_at"), F.max(date_col).alias("max_closed_at")]
    return df.agg(*aggs)


def restrict_to_keys(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``keys``.

    ``big`` is the streamed side of a semi join, so when the key set is small (one
    window of the source) adaptive execution broadcasts it and the big table is only
    scanned and filtered, never shuffled.
    """
    return big.join(keys.select(key).distinct(), key, "left_semi")


def comparison_projection(df: DataFrame, key: str, checksum: str | None) -> DataFrame:
    """Key as text and checksum as ``decimal(28,6)``, so both sides compare alike."""
    cols = [F.col(key).cast("string").alias(key)]
    if checksum:
        cols.append(F.col(checksum).cast("decimal(28,6)").alias(checksum))
    return df.select(*cols)


def row_checksum(df: DataFrame, columns: list[str]):
    """A per-row checksum an independent engine can repeat: the first 15 hex digits of
    the MD5 of the row's text as ``decimal(38,0)``.

    Timestamps enter as epoch microseconds (no zone or format ambiguity), other values
    as their text, nulls as ``\\N``.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}

    def text(c):
        col = F.unix_micros(F.col(c)) if isinstance(kinds[c], T.TimestampType) else F.col(c)
        return F.coalesce(col.cast("string"), F.lit("\\N"))

    digest = F.md5(F.concat_ws("|", *[text(c) for c in columns]))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")


def checksum_totals(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: row count and the sum of row checksums, equal on both sides only when
    the multisets of rows are equal (up to hash collisions)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_checksum(df, columns)), F.lit(0)).cast("decimal(38,0)").alias("checksum"))


def checksum_gate(source: DataFrame, archive: DataFrame, key: str, columns: list[str], date_col: str) -> DataFrame:
    """Per closing day, row counts and summed row checksums of the source and of the
    distinct archived rows, in one shuffle; ``matched`` only when both agree.

    Exact archive copies count once, so a replayed load does not fail the gate, but a
    changed column, a missing row or offsetting amount changes do.  A day that fails
    can be re-archived and re-checked alone.
    """
    arc = restrict_to_keys(archive.select(*columns), source, key).distinct()

    def side(df, is_source):
        return df.select(
            utc_date(date_col).alias("closed_date"),
            F.lit(1 if is_source else 0).alias("_s"),
            row_checksum(df, columns).alias("_h"),
        )

    both = side(source.select(*columns), True).unionByName(side(arc, False))
    out = both.groupBy("closed_date").agg(
        F.sum("_s").cast("bigint").alias("source_rows"),
        F.sum(1 - F.col("_s")).cast("bigint").alias("archive_rows"),
        F.coalesce(F.sum(F.when(F.col("_s") == 1, F.col("_h"))), F.lit(0)).cast("decimal(38,0)").alias("source_checksum"),
        F.coalesce(F.sum(F.when(F.col("_s") == 0, F.col("_h"))), F.lit(0)).cast("decimal(38,0)").alias("archive_checksum"),
    )
    matched = (F.col("source_rows") == F.col("archive_rows")) & (F.col("source_checksum") == F.col("archive_checksum"))
    return out.withColumn("matched", matched)


def archived_keys(archive: DataFrame, key: str, date_col: str, cutoff, limit: int | None = None) -> DataFrame:
    """Distinct non-null archived keys within the cutoff.

    ``limit`` is an optional safety check for callers that must hold the set in one
    place: above it the call fails instead of truncating.
    """
    keys = archive.where(F.col(date_col) <= F.lit(cutoff)).select(key).dropna().distinct()
    if limit is not None and keys.limit(limit + 1).count() > limit:
        raise ValueError(f"more than {limit} archived keys")
    return keys


def batch_dedup(df: DataFrame, keys: list[str]) -> DataFrame:
    """One arbitrary row per key within one batch; pipelines use a versioned dedup."""
    return df.dropDuplicates(keys)


def missing_keys(source: DataFrame, archive: DataFrame, key: str) -> DataFrame:
    """Distinct source keys with no archive row; any one blocks a purge.

    The archive is first restricted to the source's keys, so the anti join runs
    against the (small) set of archived source keys instead of the whole archive.
    """
    keys = source.select(key).distinct()
    present = restrict_to_keys(archive.select(key), keys, key)
    return keys.join(present, key, "left_anti")


def verify_cutoff(source: DataFrame, archive: DataFrame, key: str, amount: str, date_col: str, cutoff: datetime) -> DataFrame:
    """Bootstrap gate over everything closed at or before ``cutoff``.

    ``ok`` needs no missing key, a non-empty archive (unless the source is empty) and
    a source total not above the archive total.  Duplicate archive rows only warn.
    """
    src = source.where(on_or_before(date_col, cutoff))
    arc = archive.where(on_or_before(date_col, cutoff))
    s = src.agg(F.count(F.lit(1)).alias("source_rows"), F.count_distinct(key).alias("source_keys"), money_sum(amount).alias("source_amount"))
    a = arc.agg(F.count(F.lit(1)).alias("archive_rows"), F.count_distinct(key).alias("archive_keys"), money_sum(amount).alias("archive_amount"))
    m = missing_keys(src, arc, key).agg(F.count(F.lit(1)).alias("missing_keys"))
    row = side_by_side(s=s, a=a, m=m)
    return row.select(
        F.lit(cutoff).alias("cutoff"),
        "source_rows",
        "source_keys",
        "source_amount",
        "archive_rows",
        "archive_keys",
        "archive_amount",
        (F.col("archive_rows") - F.col("archive_keys")).alias("duplicate_archive_rows"),
        "missing_keys",
        (
            (F.col("missing_keys") == 0)
            & ((F.col("archive_rows") > 0) | (F.col("source_rows") == 0))
            & (F.col("source_amount") <= F.col("archive_amount"))
        ).alias("ok"),
    )


def verify_window(
    source: DataFrame,
    source_children: DataFrame,
    archive: DataFrame,
    archive_children: DataFrame,
    key: str,
    amount: str,
    fk: str,
) -> DataFrame:
    """Window gate as one row per check: ``check, source_value, archive_value, passed``.

    ``source`` and ``archive`` hold the window's parents (archive duplicates kept);
    children are matched to them by ``fk``.  An empty source window passes everything.
    """
    src_keys = source.select(key)
    arc_keys = archive.select(key)
    s = source.agg(F.count(F.lit(1)).alias("src_rows"), money_sum(amount).alias("src_amount"))
    a = archive.agg(
        F.count(F.lit(1)).alias("arc_rows"),
        F.count_distinct(key).alias("arc_keys"),
        money_sum(amount).alias("arc_amount"),
    )
    m = missing_keys(source, archive, key).agg(F.count(F.lit(1)).alias("missing"))
    sc = source_children.join(src_keys.withColumnRenamed(key, fk), fk, "left_semi").agg(F.count(F.lit(1)).alias("src_children"))
    ac = archive_children.join(arc_keys.withColumnRenamed(key, fk), fk, "left_semi").agg(F.count(F.lit(1)).alias("arc_children"))
    row = side_by_side(s=s, a=a, m=m, sc=sc, ac=ac)
    empty = F.col("src_rows") == 0

    def check(name, src_val, arc_val, ok):
        return F.struct(
            F.lit(name).alias("check"),
            src_val.cast(TOTAL).alias("source_value"),
            arc_val.cast(TOTAL).alias("archive_value"),
            (empty | ok).alias("passed"),
        )

    checks = [
        check("archive_present", F.col("src_rows"), F.col("arc_rows"), (F.col("arc_rows") > 0)),
        check("missing_keys", F.col("missing"), F.lit(0), F.col("missing") == 0),
        check("amount", F.col("src_amount"), F.col("arc_amount"), F.col("src_amount") <= F.col("arc_amount")),
        check("child_rows", F.col("src_children"), F.col("arc_children"), F.col("arc_children") >= F.col("src_children")),
        check("duplicate_archive_rows", F.lit(0), F.col("arc_rows") - F.col("arc_keys"), F.lit(True)),
    ]
    rows = row.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    overall = rows.agg(
        F.lit("overall").alias("check"),
        F.lit(None).cast(TOTAL).alias("source_value"),
        F.lit(None).cast(TOTAL).alias("archive_value"),
        F.bool_and("passed").alias("passed"),
    )
    return rows.unionByName(overall)


def row_mismatches(source: DataFrame, archive: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Source rows with no archive copy equal in every column (nulls equal nulls).

    ``reason`` is ``missing`` when the key has no copy at all, else ``changed``.  The
    archive is joined on the key only and copies are compared row by row, so equal
    counts or offsetting amounts cannot hide a difference.
    """
    arc = restrict_to_keys(archive.select(*columns), source, key).distinct()
    renamed = arc.select(*[F.col(c).alias(f"_a_{c}") for c in columns])
    joined = source.select(*columns).join(renamed, F.col(key) == F.col(f"_a_{key}"), "left")
    same = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_a_{c}"))
        same = term if same is None else same & term
    per_key = joined.groupBy(key).agg(
        F.count(F.col(f"_a_{key}")).alias("copies"),
        F.max(F.coalesce(same, F.lit(False))).alias("equal"),
    )
    return per_key.where(~F.col("equal")).select(
        key, F.when(F.col("copies") == 0, "missing").otherwise("changed").alias("reason")
    )


def child_row_diff(children: DataFrame, parents: DataFrame, child_archive: DataFrame, fk: str, pk: str, columns: list[str]) -> DataFrame:
    """Children of ``parents`` with no identical row in the child archive."""
    mine = children.join(parents.select(F.col(pk).alias(fk)), fk, "left_semi")
    archived = restrict_to_keys(child_archive.select(*columns), mine, fk)
    return mine.join(archived, columns, "left_anti")


def tagged_totals(
    source: DataFrame,
    archive: DataFrame,
    keys: dict[str, object],
    amount: str,
) -> DataFrame:
    """Source and archive row counts and exact sums per group, in one shuffle.

    Both sides are unioned with a side tag and grouped once, instead of two
    aggregations and a full outer join.
    """
    key_cols = [v.alias(k) for k, v in keys.items()]

    def side(df, is_source):
        return df.select(
            *key_cols,
            F.lit(1 if is_source else 0).alias("_s"),
            F.lit(0 if is_source else 1).alias("_a"),
            F.col(amount).alias("_amt"),
        )

    both = side(source, True).unionByName(side(archive, False))
    return both.groupBy(*keys).agg(
        F.sum("_s").alias("source_rows"),
        F.sum("_a").alias("archive_rows"),
        money_sum(F.when(F.col("_s") == 1, F.col("_amt"))).alias("source_amount"),
        money_sum(F.when(F.col("_a") == 1, F.col("_amt"))).alias("archive_amount"),
    )


def validation_gate(source: DataFrame, archive: DataFrame, status: str, currency: str, date_col: str, amount: str) -> DataFrame:
    """Totals by canonical status, currency and closing day, flagging every difference."""
    keys = {
        "status": canonical(status),
        "currency": F.col(currency),
        "closed_date": utc_date(date_col),
    }
    t = tagged_totals(source, archive, keys, amount)
    matched = (F.col("source_rows") == F.col("archive_rows")) & (F.col("source_amount") == F.col("archive_amount"))
    return t.select(
        "status",
        "currency",
        "closed_date",
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("archive_rows").cast("bigint").alias("archive_rows"),
        "source_amount",
        "archive_amount",
        matched.alias("matched"),
    )


def child_coverage(
    parents: DataFrame,
    children: DataFrame,
    archive_parents: DataFrame,
    archive_children: DataFrame,
    pk: str,
    fk: str,
    date_col: str,
) -> DataFrame:
    """Per closing day, source children of ``parents`` versus archived children.

    Archived children count (duplicates included) when their parent key is an archived
    parent, on that parent's closing day.  ``passed`` when archived >= source.
    """
    src = children.select(fk).join(parents.select(F.col(pk).alias(fk), utc_date(date_col).alias("day")), fk, "inner")
    arc_days = archive_parents.groupBy(F.col(pk).alias(fk)).agg(F.min(utc_date(date_col)).alias("day"))
    arc = archive_children.select(fk).join(arc_days, fk, "inner")
    both = src.select("day", F.lit(1).alias("_s"), F.lit(0).alias("_a")).unionByName(
        arc.select("day", F.lit(0).alias("_s"), F.lit(1).alias("_a"))
    )
    out = both.groupBy("day").agg(F.sum("_s").cast("bigint").alias("source_children"), F.sum("_a").cast("bigint").alias("archived_children"))
    return out.withColumn("passed", F.col("archived_children") >= F.col("source_children"))


def duplicate_keys(archive: DataFrame, key: str, batch: str) -> DataFrame:
    """Keys stored more than once, with their copy count and distinct batches."""
    return (
        archive.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(batch).alias("distinct_batches"))
        .where(F.col("copies") > 1)
    )


def orphan_children(child_archive: DataFrame, parent_archive: DataFrame, fk: str, pk: str, child_key: str) -> DataFrame:
    """Archived children whose parent is not archived (``no_parent``) or sits elsewhere (``wrong_day``)."""
    part = ["year", "month", "day"]
    lines = child_archive.select(child_key, fk, *part).distinct()
    parent_days = parent_archive.select(F.col(pk).alias(fk), *part).distinct()
    parent_keys = parent_archive.select(F.col(pk).alias(fk)).distinct().withColumn("_has_parent", F.lit(True))
    bad = lines.join(parent_days, [fk, *part], "left_anti")
    return bad.join(parent_keys, fk, "left").select(
        child_key, fk, *part, F.when(F.col("_has_parent"), "wrong_day").otherwise("no_parent").alias("reason")
    )


def partition_date_mismatch(archive: DataFrame, date_col: str) -> DataFrame:
    """Rows stored under a day partition other than the UTC date of ``date_col``."""
    expected = utc_date(date_col)
    wrong = (
        F.col(date_col).isNull()
        | (F.col("year") != utc_format(date_col, "yyyy"))
        | (F.col("month") != utc_format(date_col, "MM"))
        | (F.col("day") != utc_format(date_col, "dd"))
    )
    return archive.where(wrong).withColumn("expected_date", expected)


def snapshot_diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows added, removed and changed per day partition between two copies of an archive.

    Rows equal in every column are paired off one to one, repeated rows included.  Of what is
    left of a key in a partition, a row on either side is a change; the rest was added or removed.
    A pure rewrite gives zeros.
    """
    day = ["year", "month", "day"]
    sides = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(-1)))
    rows = sides.groupBy(*before.columns).agg(F.count_if(F.col("_side") == 1).alias("_b"), F.count_if(F.col("_side") == -1).alias("_a"))
    per_key = rows.groupBy(*day, key).agg(
        F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after"),
        F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("_gone"), F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("_new"),
    )
    changed = F.least("_gone", "_new")
    return per_key.groupBy(*day).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"),
        F.sum(F.col("_new") - changed).alias("added"), F.sum(F.col("_gone") - changed).alias("removed"), F.sum(changed).alias("changed"),
    )
