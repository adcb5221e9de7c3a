"""Reruns, stored incremental loads and failing runs on hand-written landing copies."""

import datetime as dt

import pytest

from ledgerlake import settings
from ledgerlake.operators import marts
from ledgerlake.plans import  silver
from ledgerlake.session import new_work_dir
from ledgerlake.sources import landing, storage

from tests.edge_data import DELIVERED_10, DELIVERED_11, HOUR_10, HOUR_11, LINES_10, LINES_11, copy_rows, landing_frame
from tests.landing_rows import copy, file_of, landing as landing_copies, record


def _rerun_listed(spark, lines, root):
    silver.rerun_files(spark, lines, lines.select("file_name"), root)


@pytest.mark.parametrize("job, folder", [
    (silver.silver_backfill, ""), (_rerun_listed, ""), (silver.bronze_replay, ""),
])
def test_corrected_copy_leaves_no_dead_letters_behind(spark, job, folder):
    root = new_work_dir(spark, "test_corrected_copy")
    job(spark, landing_frame(spark, copy_rows(HOUR_10, DELIVERED_10, [LINES_10[0], LINES_10[4]])
                             + copy_rows(HOUR_11, DELIVERED_11, LINES_11)), root)
    dead = storage.read_route(spark, root + folder, settings.ROUTE_DLQ)
    assert [r["transaction_id"] for r in dead.collect()] == [4]
    # The corrected copy of transaction 4 has an event time within the limit.
    corrected = LINES_10[4].replace("08:29:59", "10:29:59")
    job(spark, landing_frame(spark, copy_rows(HOUR_10, DELIVERED_11, [LINES_10[0], corrected])), root)
    stored = storage.read_cleaned(spark, root + folder)
    assert sorted((r["transaction_id"], r["route"]) for r in stored.collect()) == [
        (1, "silver"), (4, "silver"), (12, "silver"), (13, "silver")]


def test_sums_keep_very_small_and_very_large_amounts(spark):
    def fact(*amounts):
        lines = [LINES_10[0]] + [
            f"{i},1,A,ACC,1,EAST,{a},DEBIT,2024-01-15 10:00:00,2024-01-15 10:00:05" for i, a in enumerate(amounts)]
        return marts.fact_hourly(silver.clean(landing_frame(spark, copy_rows(HOUR_10, DELIVERED_10, lines)))).first()

    assert fact(*["0.0000004"] * 10)["total_amount"] == pytest.approx(0.000004, rel=1e-12)
    assert fact("1" + "0" * 34, "5.25")["total_debits"] == pytest.approx(1e34)
    assert fact("0.10", "0.20")["total_amount"] == 0.3


def test_feeds_share_the_partitions_of_an_hour(spark, tmp_path):
    """Made-up rows: three feeds, of which one is stored again with its late row in time, and one without rows."""
    root, late = str(tmp_path / "cleaned"), "15:00:00"
    names = [file_of(15, feed) for feed in (1, 2, 3)]
    lines = landing_copies(spark, *(copy(name, "16:00:00", record(i), record(i + 10, received=late)) for i, name in enumerate(names)))
    storage.write_cleaned(silver.clean(lines), root, by_feed=False)
    assert sorted(p.name for p in tmp_path.rglob("hour=*")) == ["hour=15"] * 2
    state = lambda: sorted((r["file_name"], r["transaction_id"], r["route"]) for r in storage.read_cleaned(spark, root).collect())
    again = landing_copies(spark, copy(names[0], "17:00:00", record(0), record(10)), copy(names[1], "17:00:00"))
    for _ in range(2):
        silver.rerun_files(spark, again, again.select("file_name"), root, by_feed=False)
        assert state() == [(names[0], 0, "silver"), (names[0], 10, "silver"), (names[2], 2, "silver"), (names[2], 12, "dlq")]
    last = landing_copies(spark, copy(names[2], "18:00:00"))
    silver.rerun_files(spark, last, last.select("file_name"), root, by_feed=False)
    assert state() == [(names[0], 0, "silver"), (names[0], 10, "silver")]
