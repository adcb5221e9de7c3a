"""The daily customer fact, kept current while landing files stream in.

Each file contributes to a day and customer what its newest copy holds: a count, exact and other sums, the largest
amount and the late records. A largest amount can't be taken back from a total, so contributions are kept apart by
file, and the days that a batch changes are added up again from them. No batch reads other days or any Silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.money import MONEY_TYPE, exact_sum, rest_sum
from ledgerlake.operators import cleaning, marts
from ledgerlake.session import new_work_dir, shared_dir
from ledgerlake.sources import landing
from ledgerlake.sources.day_store import DayStore
from ledgerlake.streaming.ingest import lines_of_touched_files, start_stream

_KEYS = "transaction_date timestamp, customer_id int"
TABLES = {
    "contributions": (
        f"file_name string, {_KEYS}, total_transactions bigint, exact {MONEY_TYPE}, rest double, max_amount double, late_count bigint",
        "to_date(transaction_date)",
    ),
    "fact": (
        f"{_KEYS}, total_transactions bigint, total_amount double, avg_amount double, max_amount double, late_count bigint",
        "to_date(transaction_date)",
    ),
}
_INPUT = ("transaction_id", "customer_id", "amount", "event_time", "received_time")


def contributions(silver: DataFrame) -> DataFrame:
    """What each file adds to the fact, per event day and customer."""
    amount = F.col("amount")
    return silver.groupBy("file_name", F.date_trunc("day", "event_time").alias("transaction_date"), "customer_id").agg(
        F.count("*").alias("total_transactions"),
        exact_sum(amount).alias("exact"),
        rest_sum(amount).alias("rest"),
        F.max(amount).alias("max_amount"),
        F.count_if(F.col("latency_seconds") > settings.NORMAL_MAX_SECONDS).alias("late_count"),
    )


def added_up(parts: DataFrame) -> DataFrame:
    """The daily customer fact from all files' contributions."""
    total = F.sum("exact").cast("double") + F.sum("rest")
    return marts.finish_daily(
        parts.groupBy("transaction_date", "customer_id").agg(
            F.sum("total_transactions").alias("total_transactions"),
            total.alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
            F.sum("late_count").alias("late_count"),
        )
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Bring the fact below ``root`` up to date with one batch of landing lines.

    A copy can arrive over several batches: each of them takes in all lines of its files so far. Of a file's
    copies the newest counts, whatever order they arrive in. A batch given again changes nothing.
    """
    shared_dir(spark)
    lines = batch.withColumn("delivered_at", F.col("delivered_at").cast("timestamp"))
    lines = lines_of_touched_files(spark, lines, batch_id, f"{root}/lines")
    records = landing.typed_records(lines).select("file_name", "line_no", *_INPUT)
    work = new_work_dir(spark, "daily-fact")
    contributions(marts.filter_reportable(cleaning.silver_transform(records))).write.parquet(work)
    new, files = spark.read.parquet(work), lines.select("file_name").distinct()

    store = DayStore(spark, root, TABLES, before=batch_id)
    replaced = store.read("contributions").join(files, "file_name", "left_semi")
    dates = replaced.select("transaction_date").union(new.select("transaction_date")).select(F.to_date("transaction_date")).distinct()
    days = {r[0] for r in dates.collect()}
    kept = store.read("contributions", days).join(files, "file_name", "left_anti")
    parts = store.write("contributions", kept.unionByName(new), days, batch_id)
    store.write("fact", added_up(parts), days, batch_id)
    store.publish({table: days for table in TABLES}, batch_id)


def streaming_daily_fact(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Take in every landing-lines file that has arrived in ``source_dir``, then stop.

    ``checkpoint`` records the stream's progress, so the next start resumes where this one stopped.
    """
    handle = lambda batch, batch_id: apply_batch(spark, batch, batch_id, root)
    start_stream(spark, source_dir, checkpoint, handle, glob, max_files_per_trigger).awaitTermination()


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact."""
    return DayStore(spark, root, TABLES).read("fact")
