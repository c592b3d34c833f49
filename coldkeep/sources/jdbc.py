"""Reading a relational source over JDBC, in parallel ranges or predicates."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of a source database; credentials travel as properties."""

    url: str
    properties: dict = field(default_factory=dict)


def jdbc_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (a name, or ``(SELECT ...) q`` to push a join or filter down).

    With ``partition_column`` and bounds the read is split into ``num_partitions``
    range queries; with ``predicates`` each predicate becomes one partition, which
    suits a date column (one predicate per day of the window).  A bare read uses one
    connection, fine only for small tables.
    """
    props = {"fetchsize": str(fetch_size), **source.properties}
    if predicates and partition_column:
        raise ValueError("give either predicates or a partition column, not both")
    if predicates:
        return spark.read.jdbc(source.url, table, predicates=predicates, properties=props)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(
            source.url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(source.url, table, properties=props)


def day_predicates(date_column: str, days: list[str]) -> list[str]:
    """One half-open predicate per UTC day, ``[day, day + 1)``, for a parallel read."""
    out = []
    for d in days:
        out.append(f"{date_column} >= TIMESTAMP '{d} 00:00:00' AND {date_column} < TIMESTAMP '{d} 00:00:00' + INTERVAL '1' DAY")
    return out
