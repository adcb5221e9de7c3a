"""Audit trail, repairs and reruns on small landing files that the tests make up."""

import datetime as dt

from ledgerlake.operators import lookback, regions, retries, trail
from ledgerlake.plans import silver
from ledgerlake.sources import landing as source

from tests.landing_rows import copy, file_of, landing, record


def test_trail_accounts_for_every_record(spark):
    lines = landing(
        spark,
        copy(file_of(10), "11:00:00", record(1), record(6), record(3, amount="NaN")),
        copy(file_of(10), "12:00:00", record(1), record(1, received="10:20:00", amount="7"), record(2), record(3, amount="")),
        copy(file_of(15), "16:00:00", record(2, received="15:10:00"), record(4, received="15:10:00"), record("")),
        copy(file_of(16), "17:00:00", record(1, received="10:30:00", amount="Infinity"), record(5, amount="abc"), record(5)),
    )
    found = {r[0]: tuple(r)[1:] for r in trail.transaction_trail(lines).collect()}
    assert found == {
        1: (4, 1, 0, 1, 2, 0, float("inf"), "REPEATED"),
        2: (2, 0, 0, 0, 1, 1, 5.0, "REPORTED"),
        3: (2, 1, 1, 0, 0, 0, 0.0, "DROPPED"),
        4: (1, 0, 0, 0, 0, 1, 0.0, "DEAD_LETTER"),
        5: (2, 0, 1, 0, 1, 0, 5.0, "REPORTED"),
        6: (1, 1, 0, 0, 0, 0, 0.0, "WITHDRAWN"),
    }
    assert trail.transaction_trail(lines.limit(0)).count() == 0


def test_unknown_regions_come_from_the_branch(spark):
    rows = [
        # Day 2: a tie between two regions. Day 5 and day 1 have none of their own.
        (1, 2, " west", 1.0), (1, 2, "EAST ", 2.0), (1, 2, "", 4.0), (1, 8, "WEST", 8.0), (1, 5, "UNKNOWN", 16.0), (1, 1, "unknown", 32.0),
        (2, 2, "UNKNOWN", 1.0), (None, 2, "UNKNOWN", float("inf")), (None, 2, "EAST", 3.0),
    ]
    rows = [(b, dt.datetime(2024, 2, d, 9), r, a) for b, d, r, a in rows]
    frame = spark.createDataFrame(rows, "branch_id int, event_time timestamp, region string, amount double")
    found = {(r[0].day, r[1]): tuple(r)[2:] for r in regions.repaired_region_kpis(frame).collect()}
    assert found == {
        (1, "EAST"): (1, 32.0, 1, 32.0),
        (2, "EAST"): (3, 9.0, 1, 4.0),
        (2, "WEST"): (1, 1.0, 0, 0.0),
        (2, "UNKNOWN"): (2, 1.0, 0, 0.0),
        (5, "EAST"): (1, 16.0, 1, 16.0),
        (8, "WEST"): (1, 8.0, 0, 0.0),
    }


def test_lookback_misses_older_event_hours(spark):
    lines = landing(
        spark,
        # First seen at 12:00 and at 14:00.
        copy(file_of(11), "12:00:00", record(1, "11:59:59"), record(2, "10:59:59", "11:40:00"), record(3, "10:00:00", "11:00:00", "Infinity")),
        copy(file_of(12), "13:00:01", record(4, "11:30:00", "12:30:00")),
    )
    copies = source.latest_copy_stamps(lines)
    found = {r[0]: tuple(r)[1:] for r in lookback.lookback_coverage(silver.clean(lines), copies, 4).collect()}
    assert found == {1: (3, 10.0, 0.0, False), 2: (1, 5.0, 2 / 3, False), 3: (0, 0.0, 1.0, True), 4: (0, 0.0, 1.0, True)}
    none = lookback.lookback_coverage(silver.clean(lines.limit(0)), copies.limit(0)).collect()
    assert len(none) == 48 and {tuple(r)[1:] for r in none} == {(0, 0.0, None, None)}


def test_slow_retries_do_not_displace_records_in_time(spark):
    lines = landing(
        spark,
        copy(file_of(10), "11:00:00", record(1, amount="1"), record(1, received="12:00:00", amount="2"), record(2), record(3)),
        copy(file_of(15), "16:00:00", record(1, received="15:00:00", amount="3"), record(2, received="10:05:00"), record(4, received="15:00:00")),
        copy(file_of(16), "17:00:00", record(3, received="16:00:00", amount="NaN"), record(4, received="16:00:00")),
    )
    current = retries.recovered_current(source.typed_records(lines))
    assert {r["transaction_id"]: r["route"] for r in current.collect()} == {1: "silver", 2: "silver", 3: "silver", 4: "dlq"}
    (row,) = retries.recovered_transactions(current).collect()
    assert (row["transaction_id"], row["amount"], row["record_status"]) == (1, 2.0, "LATE")
    assert (row["retry_file_name"], row["retry_latency_seconds"]) == (file_of(15), 18000)
