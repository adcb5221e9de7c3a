"""Threshold, null, type, retry and late-row cases on hand-written landing copies."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import cleaning, marts
from ledgerlake.plans import silver
from ledgerlake.session import new_work_dir
from ledgerlake.sources import landing, storage

from tests.edge_data import (DELIVERED_10, DELIVERED_11, HOUR_10, HOUR_11, LINES_10, LINES_11, copy_rows,
                             landing_frame)


def _hour10(spark):
    return landing_frame(spark, copy_rows(HOUR_10, DELIVERED_10, LINES_10))


def test_statuses_fills_and_drops(spark):
    records = landing.typed_records(_hour10(spark))
    assert records.count() == 14
    cleaned = cleaning.silver_transform(records)
    rows = {r["transaction_id"]: r for r in cleaned.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    status = {k: (v["latency_seconds"], v["record_status"]) for k, v in rows.items()}
    assert status == {
        1: (1800, "NORMAL"), 2: (1801, "LATE"), 3: (7200, "LATE"), 4: (7201, "DEAD_LETTER"),
        5: (-60, "NORMAL"), 6: (9000, "DEAD_LETTER"), 7: (60, "NORMAL"), 8: (1801, "LATE"),
    }
    assert rows[5]["customer_name"] == "23759997b3c59884dc4c0ff5320d6301b0e7f63bf0f6483a7b54d7d43bc5ccd1"
    assert rows[5]["account_number"] is None
    assert rows[5]["region"] == "UNKNOWN" and rows[5]["transaction_type"] == "UNKNOWN"
    assert rows[7]["customer_id"] is None and rows[7]["branch_id"] is None
    counts = cleaning.stage_row_counts(records, landing.latest_copy_stamps(_hour10(spark))).first()
    assert (counts["rows_read"], counts["rows_dropped"], counts["rows_duplicate"], counts["rows_kept"]) == (14, 5, 1, 8)


def test_facts_on_edge_file(spark):
    silver_rows = marts.filter_reportable(silver.clean(_hour10(spark)))
    hourly = {r["transaction_hour"].hour: r for r in marts.fact_hourly(silver_rows).collect()}
    assert (hourly[8]["total_transactions"], hourly[8]["total_amount"], hourly[8]["late_records"]) == (1, 20.0, 1)
    h10 = hourly[10]
    assert (h10["total_transactions"], h10["total_amount"], h10["avg_amount"]) == (5, 150.0, 30.0)
    assert (h10["total_debits"], h10["total_credits"], h10["late_records"]) == (85.0, 55.0, 2)
    daily = {r["customer_id"]: r for r in marts.fact_customer_daily(silver_rows).collect()}
    assert (daily[10]["total_transactions"], daily[10]["total_amount"], daily[10]["max_amount"], daily[10]["late_count"]) == (3, 135.0, 100.0, 2)
    assert daily[None]["total_amount"] == 5.0
    kpi = {r["region"]: r for r in marts.fact_region_kpi_daily(silver_rows).collect()}
    assert (kpi["EAST"]["total_revenue"], kpi["EAST"]["total_debits"], kpi["EAST"]["total_credits"]) == (150.0, 100.0, 50.0)
    assert abs(kpi["WEST"]["avg_transaction_value"] - 10 / 3) < 1e-12
    assert (kpi["UNKNOWN"]["total_debits"], kpi["UNKNOWN"]["total_credits"]) == (0.0, 0.0)


def test_infinity_amount_makes_sums_infinite(spark):
    rows = [(HOUR_10, DELIVERED_10, 1, LINES_10[0]),
            (HOUR_10, DELIVERED_10, 2, "1,10,A,ACC,1,EAST,Infinity,DEBIT,2024-01-15 10:00:00,2024-01-15 10:00:05"),
            (HOUR_10, DELIVERED_10, 3, "2,10,A,ACC,1,EAST,5.25,DEBIT,2024-01-15 10:00:00,2024-01-15 10:00:05")]
    fact = marts.fact_hourly(silver.clean(landing_frame(spark, rows))).first()
    assert fact["total_amount"] == float("inf") and fact["total_debits"] == float("inf")
    assert fact["total_credits"] == 0.0


def test_rerun_replaces_only_its_partitions_and_empty_rerun_clears(spark):
    root = f"{new_work_dir(spark, 'edge_rerun')}/cleaned"
    both = landing_frame(spark, copy_rows(HOUR_10, DELIVERED_10, LINES_10) + copy_rows(HOUR_11, DELIVERED_11, LINES_11))
    storage.write_cleaned(silver.clean(both), root)
    first = storage.read_cleaned(spark, root).count()
    storage.write_cleaned(silver.clean(both), root)
    assert storage.read_cleaned(spark, root).count() == first
    header_only = landing_frame(spark, copy_rows(HOUR_10, dt.datetime(2024, 1, 15, 13), LINES_10[:1]))
    counts = silver.silver_transform_file(spark, header_only, HOUR_10, root).first()
    assert counts["rows_read"] == 0
    stored = storage.read_cleaned(spark, root)
    assert stored.where(F.col("file_name") == HOUR_10).count() == 0
    assert stored.where(F.col("file_name") == HOUR_11).count() == 3
    assert storage.read_route(spark, root, settings.ROUTE_DLQ).where(F.col("file_name") == HOUR_11).count() == 0


def test_quarantine_reasons(spark):
    rows = landing.data_lines(_hour10(spark))
    reasons = {r["line_no"]: r["reason"] for r in cleaning.quarantine_reasons(rows).collect()}
    # Line 14 has an empty id: incomplete but not mistyped, so it is not quarantined.
    assert reasons == {11: "bad_amount", 12: "bad_amount", 13: "missing_received_time", 15: "bad_transaction_id"}


def test_csv_files_read_like_landing_lines(spark, tmp_path):
    folder = tmp_path / "landing" / "feed_0001"
    folder.mkdir(parents=True)
    (folder / "transactions_2024_01_15_10.csv").write_text("\n".join(LINES_10) + "\n")
    from_files = landing.csv_scan(spark, str(folder))
    from_lines = landing.typed_records(_hour10(spark))
    cols = ["transaction_id", "customer_id", "customer_name", "amount", "event_time", "received_time"]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, from_files.select(*cols).collect())) == sorted(map(key, from_lines.select(*cols).collect()))
    listing = landing.landing_listing(spark, str(tmp_path / "landing")).collect()
    assert len(listing) == 1 and listing[0]["size_bytes"] > 0


def test_calendar(spark):
    cal = marts.dim_date(spark)
    assert cal.count() == 730
    first, last = cal.agg(F.min("date_day"), F.max("date_day")).first()
    assert (str(first), str(last)) == ("2024-01-01", "2025-12-30")
    assert cal.where("is_weekend").count() == 208
    row = cal.where(F.col("date_day") == F.lit("2024-12-30").cast("date")).first()
    assert (row["week_of_year"], row["year"], row["day_of_week"], row["day_name"]) == (1, 2024, 1, "Monday")


def test_branch_region_history(spark):
    # Made-up rows: branch 1 moves from EAST to WEST; a noisy spelling of EAST stays in EAST.
    rows = [
        (1, " east", dt.datetime(2024, 1, 1, 10)),
        (1, "EAST", dt.datetime(2024, 1, 2, 10)),
        (1, "WEST", dt.datetime(2024, 1, 5, 10)),
        (1, "UNKNOWN", dt.datetime(2024, 1, 6, 10)),
        (2, "NORTH", dt.datetime(2024, 1, 3, 10)),
        (None, "NORTH", dt.datetime(2024, 1, 3, 10)),
    ]
    silver_rows = spark.createDataFrame(rows, "branch_id int, region string, event_time timestamp")
    got = {(r["branch_id"], r["region"]): r for r in marts.branch_region_history(silver_rows).collect()}
    assert set(got) == {(1, "EAST"), (1, "WEST"), (2, "NORTH")}
    assert got[(1, "EAST")]["transactions"] == 2 and got[(1, "EAST")]["valid_to"] == dt.datetime(2024, 1, 5, 10)
    assert got[(1, "WEST")]["is_current"] and not got[(1, "EAST")]["is_current"]


def test_run_without_dead_letters_reads_empty_dlq(spark):
    root = f"{new_work_dir(spark, 'edge_no_dlq')}/cleaned"
    on_time = [(HOUR_10, DELIVERED_10, 1, LINES_10[0]), (HOUR_10, DELIVERED_10, 2, LINES_10[1])]
    storage.write_cleaned(silver.clean(landing_frame(spark, on_time)), root)
    assert storage.read_route(spark, root, settings.ROUTE_DLQ).count() == 0
    assert storage.read_cleaned(spark, root).count() == 1


def test_latest_record_shuffles_its_order_once(spark):
    """Made-up rows: of equal times the greater line wins, and a later row that can't be kept doesn't."""
    rows = [("f", 1, 5, 1, "a"), ("f", 1, 5, 2, "b"), ("f", 1, 9, 3, None), ("f", 2, 1, 4, None)]
    records = spark.createDataFrame(rows, "file_name string, transaction_id int, received_time int, line_no int, region string")
    latest = cleaning.dedup_latest(records, eligible=F.col("region").isNotNull())
    assert [tuple(r) for r in latest.collect()] == [("f", 1, 5, 2, "b")]
    exchange = next(line for line in latest._jdf.queryExecution().executedPlan().toString().split("\n") if "partial_max" in line)
    assert "max_by" not in exchange
