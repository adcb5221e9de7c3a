"""ledgerlake: hourly bank-transaction landing data turned into tested reporting tables.

The package is a set of ``DataFrame -> DataFrame`` operators on built-in Spark SQL,
grouped as:

* ``ledgerlake.functions``  column expressions: CSV field splitting, strict casts,
  file-name parts, exact money sums.
* ``ledgerlake.sources``    landing, Bronze and Silver readers and writers.
* ``ledgerlake.operators``  cleaning, facts and dimensions, incremental loads,
  data-quality checks, scheduler-log analysis and audits.
* ``ledgerlake.plans``      composite jobs: the Silver backfill and per-file job, the
  Gold build and publish step, the hourly run.
* ``ledgerlake.streaming``  Structured Streaming ingestion and the streaming hourly fact.
* ``ledgerlake.queries``    one ready-made job per report, each taking
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
