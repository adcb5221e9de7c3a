"""Reports and histories on small landing files that the tests make up."""

import datetime as dt

from ledgerlake.operators import history, reports
from ledgerlake.sources import landing as source
from ledgerlake.streaming import daily

from tests.landing_rows import copy, file_of, landing, record


def test_report_at_deadline_takes_the_copies_of_that_time(spark):
    # The deadline of 10:00 is 13:00.
    lines = landing(
        spark,
        copy(file_of(10), "11:00:00", record(1), record(2, amount="Infinity")),
        copy(file_of(10), "12:59:00", record(1, amount="6"), record(3), record(9, received="13:00:01")),
        copy(file_of(10), "13:00:01", record(1, amount="7"), record(4), record(5), record(6)),
        copy(file_of(11), "13:00:00", record(7, received="11:00:00")),
        copy(file_of(12), "15:00:00", record(8, "12:00:00"), record(8, "12:00:00", amount="1")),
        copy(file_of(13), "14:00:00", record(10, "13:10:00")),
        copy(file_of(13), "18:00:00"),
    )
    found = {r[0].hour: tuple(r)[1:] for r in reports.hourly_report_at_deadline(lines).collect()}
    assert found == {10: (3, 5, 16.0, 27.0, 0.6), 12: (1, 1, 1.0, 1.0, 1.0), 13: (1, 0, 5.0, 0.0, None)}


def region_days(spark, *days):
    """Events of one customer: a string of regions for each day from 2024-02-01, one event each."""
    names = {"E": "EAST", "w": " west ", "W": "WEST", "U": "UNKNOWN"}
    rows = [(7, names[r], dt.datetime(2024, 2, 1 + i, 1 + k)) for i, day in enumerate(days) for k, r in enumerate(day)]
    return spark.createDataFrame(rows + [(None, "EAST", dt.datetime(2024, 1, 1))], "customer_id int, region string, event_time timestamp")


def periods(spark, *days, min_days=3):
    found = history.region_history(region_days(spark, *days), "customer_id", min_days).orderBy("valid_from").collect()
    assert [r["valid_to"] for r in found] == [*(r["valid_from"] for r in found[1:]), None]
    assert [r["is_current"] for r in found] == [False] * (len(found) - 1) + [True]
    assert sum(r["transactions"] for r in found) == sum(map(len, days))
    return [(r["region"], r["valid_from"].day, r["first_event"].day, r["last_event"].day) for r in found]


def test_region_history(spark):
    # Two days in the west are noise; the stays around them are one.
    assert periods(spark, "E", "E", "E", "w", "W", "E", "E", "E") == [("EAST", 1, 1, 8)]
    # A lasting move, and back; days without a known region lie within a stay.
    assert periods(spark, "W", "E", "E", "U", "E", "W", "wWE", "W", "U", "E", "E", "E") == [("EAST", 1, 1, 5), ("WEST", 6, 6, 9), ("EAST", 10, 10, 12)]
    # Short stays alone: the latest region lasts throughout. Ties go to the first in text order.
    assert periods(spark, "E", "WE", "W") == [("WEST", 1, 1, 3)]
    assert periods(spark, "U", "U") == [("UNKNOWN", 1, 1, 2)]
    assert periods(spark, "E", "W", "E", min_days=1) == [("EAST", 1, 1, 1), ("WEST", 2, 2, 2), ("EAST", 3, 3, 3)]


def test_daily_fact_from_pieces_in_any_order(spark, tmp_path):
    root = str(tmp_path / "fact")
    old = copy(file_of(10), "11:00:00", record(1, amount="90"), record(2), record(2, amount="6"), record(3, day=19, received="2024-02-19 10:00:00"))
    new = copy(file_of(10), "12:00:00", record(1, amount="8", received="10:40:00"))
    other = copy(file_of(11), "12:30:00", record(4, amount="20"), record(5, customer=None))
    fact = lambda: sorted((r["transaction_date"].day, r["customer_id"] or 0, *tuple(r)[2:]) for r in daily.read_fact(spark, root).collect())
    daily.apply_batch(spark, landing(spark, old[2:]), 0, root)
    daily.apply_batch(spark, landing(spark, old[:2], other), 1, root)
    before = [(19, 7, 1, 5.0, 5.0, 5.0, 0), (20, 0, 1, 5.0, 5.0, 5.0, 0), (20, 7, 3, 116.0, 116 / 3, 90.0, 0)]
    assert fact() == before
    daily.apply_batch(spark, landing(spark, old[:2], other), 1, root)
    assert fact() == before
    # The correction takes back the largest amount and the only record of the day before.
    daily.apply_batch(spark, landing(spark, new), 2, root)
    assert fact() == [(20, 0, 1, 5.0, 5.0, 5.0, 0), (20, 7, 2, 28.0, 14.0, 20.0, 1)]


def test_empty_files_are_listed(spark, tmp_path):
    (tmp_path / "feed 1").mkdir()
    (tmp_path / "feed 1" / "full.csv").write_text("x\n")
    (tmp_path / "feed 1" / "empty.csv").touch()
    found = {r["file_name"].rsplit("/", 1)[1]: r for r in source.landing_listing(spark, str(tmp_path)).collect()}
    assert {name: r["size_bytes"] for name, r in found.items()} == {"full.csv": 2, "empty.csv": 0}
    assert found["empty.csv"]["delivered_at"] is not None
