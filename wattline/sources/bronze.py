"""Bronze: every delivered row, unchanged, with its lineage.

Bronze keeps raw strings exactly as delivered - repeats and malformed rows
included - so any later cleaning decision can be audited and replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.sources.counting import write_counted
from wattline.sources.tables import DEFAULT_FORMAT

RAW_FIELDS = ("meter_id", "household_id", "timestamp", "units_consumed")

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
    + [
        T.StructField("_ingestion_time", T.TimestampNTZType()),
        T.StructField("_ingestion_date", T.DateType()),
        T.StructField("_source_file", T.StringType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Header line of a delivered readings CSV file.
CSV_HEADER = "meter_id,household_id,timestamp,units_consumed"


def stamp_lineage(raw: DataFrame, arrived_at: Column | str, source_file: Column | str) -> DataFrame:
    """Raw reading strings -> Bronze rows.

    ``arrived_at`` is the arrival time of the row's file, used as the batch
    time of the load; ``source_file`` names the delivered file.  Nothing is
    parsed, trimmed or dropped.
    """
    arrived = F.col(arrived_at) if isinstance(arrived_at, str) else arrived_at
    source = F.col(source_file) if isinstance(source_file, str) else source_file
    return raw.select(
        *[F.col(c).cast("string").alias(c) for c in RAW_FIELDS],
        arrived.cast("timestamp_ntz").alias("_ingestion_time"),
        F.to_date(arrived.cast("timestamp_ntz")).alias("_ingestion_date"),
        source.alias("_source_file"),
    )


def bronze_from_readings(readings: DataFrame) -> DataFrame:
    """Bronze rows for gateway deliveries that carry ``source_file`` and ``ingested_at``."""
    return stamp_lineage(readings, "ingested_at", "source_file")


def bronze_from_landing(parsed_lines: DataFrame) -> DataFrame:
    """Bronze rows for parsed landing CSV lines (corrupt ones included)."""
    return stamp_lineage(parsed_lines, "arrived_at", "file_name")


def write_bronze(bronze: DataFrame, path: str, mode: str = "append", fmt: str = DEFAULT_FORMAT) -> int:
    """Write Bronze partitioned by ingestion date; append by default. Returns rows written."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"Bronze write mode must be append or overwrite, not {mode!r}")
    # Deliveries come in any order; a rebalance on the date keeps the file count near
    # data size / advisory partition size instead of tasks x dates.
    return write_counted(
        bronze.select(*BRONZE_COLUMNS).hint("rebalance", "_ingestion_date"),
        lambda d: d.write.format(fmt).mode(mode).partitionBy("_ingestion_date").save(path),
        "bronze_rows",
    )


def read_bronze(spark, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read Bronze back with its declared schema, columns in declared order."""
    return spark.read.format(fmt).schema(BRONZE_SCHEMA).load(path).select(*BRONZE_COLUMNS)
