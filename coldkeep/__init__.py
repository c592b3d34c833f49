"""coldkeep: retire cold rows from operational stores into a day-partitioned
Parquet archive, prove the copy complete, purge the source, and query the history.

Everything is expressed with the Spark DataFrame / SQL / Structured Streaming APIs:

* ``functions``  – reusable column expressions (time windows, partition values,
  exact money parsing, canonical text).
* ``sources``    – readers for source tables, archives, key-value export lines and
  document dumps, with explicit schemas.
* ``operators``  – DataFrame -> DataFrame building blocks (selection, publish,
  verification, purge manifests, ledger, change capture, governance, reports).
* ``plans``      – multi-step pipelines that write (bootstrap, daily window,
  cutoff purge, export ingest, expiry, compaction).
* ``streaming``  – file-stream variants of export ingest and change intake.
* ``jobs``       – ready-made jobs over a folder of tables, one per report or step.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
