"""Landing data: the delivered copies of the hourly CSV files and their typed records.

``landing_lines`` holds one row per line of every delivered copy (file_name,
delivered_at, line_no, line). A file sent again has a second copy with a later
``delivered_at``; the latest copy is the file's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.casts import strict_amount, strict_int, strict_timestamp
from ledgerlake.functions.csv import csv_fields, unquote
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.schemas import INT_COLUMNS, RAW_COLUMNS, TIME_COLUMNS

HEADER_NAMES = ",".join(RAW_COLUMNS)

# Reference SQL (DuckDB, over a view named landing_lines): the typed records of the
# latest copy of every file. Tests compare typed_records with it.
TYPED_RECORDS_SQL = r"""
WITH latest AS (
  SELECT l.file_name, l.delivered_at, l.line_no, l.line
  FROM landing_lines l
  JOIN (SELECT file_name, max(delivered_at) AS delivered_at FROM landing_lines GROUP BY file_name) m
    ON l.file_name = m.file_name AND l.delivered_at = m.delivered_at
  WHERE l.line_no <> 1 AND l.line <> ''
), split AS (
  SELECT file_name, delivered_at, line_no,
         list_transform(
           regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*(?:"|$)[^,]*|[^,]*)', 1),
           lambda x: nullif(CASE WHEN starts_with(x, '"')
                            THEN replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"')
                            ELSE x END, '')) AS f
  FROM latest
)
SELECT file_name, delivered_at, line_no,
  CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS transaction_id,
  CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS customer_id,
  f[3] AS customer_name,
  f[4] AS account_number,
  CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS branch_id,
  f[6] AS region,
  CASE WHEN regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') OR f[7] IN ('NaN', 'Infinity')
       THEN TRY_CAST(f[7] AS DOUBLE) END AS amount,
  f[8] AS transaction_type,
  CASE WHEN regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN TRY_CAST(f[9] AS TIMESTAMP) END AS event_time,
  CASE WHEN regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN TRY_CAST(f[10] AS TIMESTAMP) END AS received_time
FROM split
"""


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landing-lines table at ``path``, with ``delivered_at`` as a timestamp."""
    return spark.read.parquet(path).withColumn("delivered_at", F.col("delivered_at").cast("timestamp"))


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """The listing of delivered objects (file_name, delivered_at, size_bytes)."""
    return spark.read.parquet(path).withColumn("delivered_at", F.col("delivered_at").cast("timestamp"))


def read_landing_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landing CSV objects as landing lines.

    ``file_name`` is the object path, ``delivered_at`` its modification time and
    ``line_no`` an increasing number in file order (1 for the first line of a file read
    in one piece). Headers are recognised by content, so split reads stay correct.
    """
    text = spark.read.text(paths)
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp").alias("delivered_at"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def csv_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed records of landing CSV objects, with the same strict rules as the lines table.

    Each object is one copy; headers are recognised by their text, so an object split
    over several tasks is read correctly.
    """
    lines = read_landing_csv(spark, paths)
    return parse_records(data_lines(lines, header_by_content=True))


def landing_listing(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Listing of landing objects below ``path`` (file_name, delivered_at, size_bytes).

    Only file metadata is read. The binary file source lists empty objects but returns no row for
    them, so those alone are looked up in the file system.
    """
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    listed = found.select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp").alias("delivered_at"),
        F.col("length").alias("size_bytes"),
    )
    java_path, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsparkSession.sessionState().newHadoopConf()
    names = {java_path(spark._jvm.java.net.URI(name)).toString() for name in found.inputFiles()}
    names -= {r["file_name"] for r in listed.select("file_name").toLocalIterator()}
    empty = []
    for name in sorted(names):
        status = java_path(name).getFileSystem(conf).getFileStatus(java_path(name))
        empty.append((name, status.getModificationTime(), status.getLen()))
    rest = spark.createDataFrame(empty, "file_name string, at bigint, size_bytes bigint")
    return listed.unionByName(rest.select("file_name", F.timestamp_millis("at").alias("delivered_at"), "size_bytes"))


def latest_copy_stamps(lines: DataFrame) -> DataFrame:
    """One row per file_name with the ``delivered_at`` of its latest copy."""
    return lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))


def latest_copies(lines: DataFrame, broadcast_max_rows: int | None = None) -> DataFrame:
    """Only the lines of each file's latest copy.

    The per-file stamps are pre-aggregated map-side and semi-joined back; they are
    broadcast when their measured size allows, otherwise shuffled with skew handling.
    """
    stamps = latest_copy_stamps(lines)
    stamps = broadcast_if_small(stamps) if broadcast_max_rows is None else broadcast_if_small(stamps, broadcast_max_rows)
    return lines.join(stamps, ["file_name", "delivered_at"], "left_semi")


def header_text(line) -> F.Column:
    """True for a line whose text is the header, blanks ignored."""
    return F.regexp_replace(line, r"\s", "") == HEADER_NAMES


def data_lines(lines: DataFrame, header_by_content: bool = False) -> DataFrame:
    """Lines that carry records: not empty and not the header.

    The header is line 1 of each copy; with ``header_by_content`` it is recognised by
    its text instead, for CSV reads where a file may be split over several tasks.
    """
    header = header_text(F.col("line")) if header_by_content else F.col("line_no") == 1
    return lines.where(~header & (F.col("line") != ""))


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each line into the ten typed columns, binding fields by position.

    Missing fields are null, extra fields are ignored, and a field that does not have
    its column's exact form becomes null. Text keeps case, blanks and Unicode. The line
    is split once into an array of unquoted fields; the typed columns only index it.
    """
    keep = [c for c in lines.columns if c != "line"]
    split = lines.select(*keep, F.transform(csv_fields(F.col("line")), unquote).alias("_fields"))
    typed = {}
    for position, name in enumerate(RAW_COLUMNS):
        text = F.get(F.col("_fields"), position)
        if name in INT_COLUMNS:
            typed[name] = strict_int(text)
        elif name in TIME_COLUMNS:
            typed[name] = strict_timestamp(text)
        elif name == "amount":
            typed[name] = strict_amount(text)
        else:
            typed[name] = text
    return split.select(*keep, *[typed[name].alias(name) for name in RAW_COLUMNS])


def typed_records(lines: DataFrame, broadcast_max_rows: int | None = None) -> DataFrame:
    """Typed transaction records of the latest copy of every file.

    Keeps ``file_name``, ``delivered_at`` and ``line_no`` beside the ten columns.
    Repeated lines stay repeated.
    """
    return parse_records(data_lines(latest_copies(lines, broadcast_max_rows)))
