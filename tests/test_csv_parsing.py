"""The CSV splitter against Python's csv module, line by line, on every landing line."""

import csv
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.csv import csv_fields, unquote


def python_fields(line):
    fields = next(csv.reader([line]))
    return [f if f != "" else None for f in fields]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fields_equal_python_csv(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "landing_lines.parquet")
    lines = spark.read.parquet(path).where(F.col("line") != "")
    got = lines.select("line", F.transform(csv_fields(F.col("line")), unquote).alias("f")).collect()
    bad = [(r["line"], r["f"]) for r in got if list(r["f"]) != python_fields(r["line"])]
    assert not bad, bad[:3]


def test_quoting_rules(spark):
    # Made-up lines covering quotes, doubled quotes, empty and unclosed fields.
    samples = [
        ',a,"b, c",,"say ""hi""",',
        '"x"',
        '"unclosed, still one field',
        'a,b"c,d',
        '"",""',
    ]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [list(r[0]) for r in df.select(F.transform(csv_fields(F.col("line")), unquote)).collect()]
    assert got == [python_fields(s) for s in samples]


def test_long_quoted_fields_and_line_ends_inside_values(spark):
    from pyspark.sql import functions as F

    from ledgerlake.functions import casts, csv

    quoted = '1,"' + '""' * 20000 + '",2'
    row = spark.createDataFrame([(quoted, "2024-02-20 10:00:00\r", "12\n")], "line string, time string, number string").select(
        F.length(csv.field_at(csv.csv_fields(F.col("line")), 2)),
        csv.field_at(csv.csv_fields(F.col("line")), 3),
        casts.strict_timestamp(F.col("time")),
        casts.strict_int(F.col("number")),
    ).first()
    assert tuple(row) == (20000, "2", None, None)
