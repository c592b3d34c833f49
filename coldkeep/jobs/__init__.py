"""Ready-made jobs over one folder of tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, folder)`` plus keyword parameters with the defaults of the
standard run, pins the session to UTC and returns a DataFrame.  Jobs that publish,
stage or purge write under the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.  Where a job's result can be stated in SQL, a
file ``<job>.sql`` beside it holds that statement over views named like the tables;
the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
