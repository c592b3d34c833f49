"""Tell most rows without a wanted key apart before a join, so that they need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 25  # bits, 4 MB in all, whatever the number of keys
IN_A_ROW = 1 << 15  # as bitmap_construct_agg makes them


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of ``keys`` in ``column``, and those that surely have none.

    Each key sets one bit at the place of its hash.  Rows whose bit is set may still have another
    key, so the first part has to be joined as usual.  It grows with the share of wanted keys.
    """
    if rows.schema[column].dataType != keys.schema[key].dataType:  # equal values could have other hashes
        return rows, rows.limit(0)

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS))

    marks = keys.where(F.col(key).isNotNull()).select(place(key).alias("_place"))
    marks = marks.groupBy(F.floor(F.col("_place") / IN_A_ROW).alias("_part")).agg(F.bitmap_construct_agg(F.col("_place") % IN_A_ROW).alias("_marks"))
    bit = place(column) % IN_A_ROW
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.join(F.broadcast(marks), F.floor(place(column) / IN_A_ROW) == F.col("_part"), "left")
    near = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)) & F.col(column).isNotNull()
    return marked.where(near).select(*rows.columns), marked.where(~near).select(*rows.columns)
