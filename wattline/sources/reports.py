"""CSV reports of the Gold tables for readers without Spark."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.sources.counting import write_counted

CSV_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',  # a quote inside a value is doubled, as CSV readers expect
}

#: Sorts before the part files.
HEADER_FILE = "header.csv"

#: Stands for an empty string while a report is read; in the file it is a pair of quotes.
EMPTY = "\x00empty"


def write_csv_report(table: DataFrame, path: str) -> int:
    """Write one CSV folder with a single header line; returns the data lines written.

    The rows are written in parallel, without headers. The header is a file of
    its own that comes first by name, so the folder's files one after another
    are one CSV file. NULL is an empty field, an empty string a pair of quotes.
    """

    def write(d: DataFrame) -> None:
        d.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)

    rows = write_counted(table, write, "report_rows")
    line = io.StringIO()
    csv.writer(line, lineterminator="\n").writerow(table.columns)
    context = table.sparkSession.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path, HEADER_FILE)
    out = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(line.getvalue().encode()))
    finally:
        out.close()
    return rows


def read_csv_report(spark, path: str, schema) -> DataFrame:
    """Read a report back with the table's column types."""
    options = CSV_OPTIONS | {"emptyValue": EMPTY, "pathGlobFilter": "part-*", "multiLine": "true"}
    rows = spark.read.options(**options).schema(schema).csv(path)
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})
