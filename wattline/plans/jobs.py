"""Whole jobs: Bronze -> Silver -> Gold -> reports.

Each stage writes its tables to storage and the next stage reads them back,
so lineage is cut at every layer and a lost executor only recomputes the
current stage.  Row counts are observed metrics of the writes themselves.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.config import DEFAULT, Thresholds
from wattline.operators import alerts as alerts_ops
from wattline.operators import clean, quality, rollup
from wattline.operators.detect import trailing_mean
from wattline.plans import silver as silver_plan
from wattline.sources import bronze as bronze_io
from wattline.sources import csv_files
from wattline.sources.counting import write_counted
from wattline.sources.landing import parse_landing_lines
from wattline.sources.reports import write_csv_report
from wattline.sources.tables import DEFAULT_FORMAT

GOLD_TABLES = (
    "hourly_consumption",
    "daily_consumption",
    "monthly_consumption",
    "consumption_trends",
    "anomaly_alerts",
)

# Stored Silver carries the exact rolling-window helpers next to the 15 public
# columns; readers use the declared schema and see only the public ones.
STORED_HELPERS = ("readings_in_window", "_win_sum", "_win_rest")
SILVER_STORAGE_SCHEMA = T.StructType(
    silver_plan.SILVER_SCHEMA.fields
    + [
        T.StructField("readings_in_window", T.LongType()),
        T.StructField("_win_sum", T.LongType()),
        T.StructField("_win_rest", T.DoubleType()),
        T.StructField("reading_date", T.DateType()),
    ]
)
SILVER_READ_SCHEMA = T.StructType(
    silver_plan.SILVER_SCHEMA.fields + [T.StructField("reading_date", T.DateType())]
)
QUARANTINE_COLUMNS = (
    "meter_id",
    "household_id",
    "timestamp",
    "units_consumed",
    "source_file",
    "ingested_at",
    "reason",
)


@dataclass(frozen=True)
class Layout:
    """Where a run keeps its tables (all under one root in shared storage)."""

    root: str
    fmt: str = DEFAULT_FORMAT

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def bronze_log(self) -> str:
        return self.path("bronze_commits")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def silver(self) -> str:
        return self.path("silver")

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def report(self, name: str) -> str:
        return self.path("reports", name)


@dataclass
class StageCounts:
    stage: str
    tables: dict[str, int] = field(default_factory=dict)


# ----------------------------------------------------------------- quarantine and silver


def write_quarantine(raw: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, mode: str = "overwrite") -> dict[str, int]:
    """Write rejected raw rows with their reason; returns rejected and input row counts."""
    from pyspark.sql import Observation

    obs = Observation("quarantine")
    reason = clean.reject_reason()
    observed = raw.withColumn("reason", reason).observe(
        obs,
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.col("reason")).alias("rejected_rows"),
    )
    observed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.format(fmt).mode(mode).save(path)
    got = obs.get
    return {"rejected_rows": int(got["rejected_rows"]), "input_rows": int(got["input_rows"])}


def write_silver(
    silver: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: str = "reading_date"
) -> dict[str, int]:
    """Write Silver partitioned by reading date (or by ``meter_id``); returns counts observed on the write.

    Partitioning by meter gives one folder per meter, which suits per-meter
    reprocessing of small fleets but not large ones; the declared read schema
    keeps ids such as ``007`` as strings either way.
    """
    if partition_by not in ("reading_date", "meter_id"):
        raise ValueError("Silver is partitioned by reading_date or meter_id")
    from pyspark.sql import Observation

    obs = Observation("silver")
    out = silver.select(
        *silver_plan.SILVER_COLUMNS,
        *STORED_HELPERS,
        F.to_date("timestamp").alias("reading_date"),
    ).observe(
        obs,
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(c, F.lit(1))).alias(f"{n}") for n, c in quality.silver_counts().items()],
    )
    # Rows arrive partitioned by meter, so every task would write a file per date.  A rebalance
    # on the date lets adaptive execution cut each date into advisory-size partitions (splitting
    # large dates, merging small ones); inside a task rows are clustered by meter and time, so
    # each file carries tight meter_id statistics for pushdown on per-meter reads.
    # The trailing mean follows from the helpers, so it is not sent along.
    placed = out.drop("rolling_avg_7d").hint("rebalance", partition_by).withColumn("rolling_avg_7d", trailing_mean())
    placed.select(*out.columns).sortWithinPartitions(partition_by, "meter_id", "timestamp").write.format(
        fmt
    ).mode("overwrite").partitionBy(partition_by).save(path)
    return {k: int(v) for k, v in obs.get.items()}


def read_silver(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, helpers: bool = False) -> DataFrame:
    """Read Silver with its declared schema (15 public columns, in order).

    With ``helpers`` the exact helper columns are added for Gold builds.
    """
    if helpers:
        df = spark.read.format(fmt).schema(SILVER_STORAGE_SCHEMA).load(path)
        return silver_plan.with_helpers(df.drop("reading_date"))
    df = spark.read.format(fmt).schema(SILVER_READ_SCHEMA).load(path)
    return df.select(*silver_plan.SILVER_COLUMNS)


def run_silver(
    spark: SparkSession,
    bronze: DataFrame,
    households: DataFrame,
    layout: Layout,
    params: Thresholds = DEFAULT,
) -> dict[str, int]:
    """Bronze -> quarantine + Silver; returns the quality summary counts."""
    raw = clean.raw_from_bronze(bronze)
    q = write_quarantine(raw, layout.quarantine, layout.fmt)
    silver = silver_plan.silver_from_raw(raw, households, params, keep_helpers=True)
    s = write_silver(silver, layout.silver, layout.fmt)
    return {
        "total_rows": s["total_rows"],
        "invalid_rows": s["invalid"],
        "imputed_rows": s["imputed"],
        "spike_rows": s["spikes"],
        "zero_extended_rows": s["zero_extended"],
        "deviation_rows": s["deviations"],
        "rejected_rows": q["rejected_rows"],
        "duplicate_rows": q["input_rows"] - q["rejected_rows"] - s["total_rows"],
    }


# ----------------------------------------------------------------- gold


def gold_tables(
    silver: DataFrame, params: Thresholds = DEFAULT, daily: DataFrame | None = None, ordered: bool = True
) -> dict[str, DataFrame]:
    """The five Gold tables from Silver (with helpers); one daily rollup feeds three of them.

    Alerts are in time order unless ``ordered`` is off.
    """
    daily = rollup.daily_rollup(silver) if daily is None else daily
    return {
        "hourly_consumption": rollup.hourly_consumption(silver),
        "daily_consumption": daily.select(*rollup.DAILY_COLUMNS),
        "monthly_consumption": rollup.monthly_consumption(daily, params).select(*rollup.MONTHLY_COLUMNS),
        "consumption_trends": rollup.consumption_trends(daily, None, params),
        "anomaly_alerts": alerts_ops.anomaly_alerts(silver, params, ordered=ordered),
    }


def write_gold(tables: dict[str, DataFrame], layout: Layout) -> dict[str, int]:
    """Overwrite each Gold table; returns rows written per table."""
    counts = {}
    for name, df in tables.items():
        target = layout.gold(name)
        counts[name] = write_counted(
            df, lambda d, t=target: d.write.format(layout.fmt).mode("overwrite").save(t), name
        )
    return counts


def run_gold(spark: SparkSession, layout: Layout, params: Thresholds = DEFAULT, silver_path: str | None = None) -> dict[str, int]:
    """Stored Silver -> five Gold tables (overwritten); returns rows written per table.

    The daily rollup feeds three tables, so it is persisted (memory, spilling
    to disk) for the duration of the stage; lost blocks are recomputed.
    """
    silver = read_silver(spark, silver_path or layout.silver, layout.fmt, helpers=True)
    daily = rollup.daily_rollup(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_gold(gold_tables(silver, params, daily), layout)
    finally:
        daily.unpersist()


def read_gold(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    return spark.read.format(layout.fmt).load(layout.gold(name))


def run_reports(spark: SparkSession, layout: Layout) -> dict[str, int]:
    """One headed CSV folder per Gold table; returns data lines written per report."""
    return {
        name: write_csv_report(read_gold(spark, layout, name), layout.report(name))
        for name in GOLD_TABLES
    }


# ----------------------------------------------------------------- the whole job


def raw_to_reports(
    spark: SparkSession,
    readings: DataFrame,
    households: DataFrame,
    layout: Layout,
    params: Thresholds = DEFAULT,
    bronze_mode: str = "append",
) -> list[tuple[str, str, int]]:
    """Bronze, Silver, Gold and CSV reports in order; any failure stops the run.

    Returns (stage, table_name, rows written) for every table written.
    """
    out: list[tuple[str, str, int]] = []
    n = bronze_io.write_bronze(bronze_io.bronze_from_readings(readings), layout.bronze, bronze_mode, layout.fmt)
    out.append(("bronze", "bronze", n))
    bronze = bronze_io.read_bronze(spark, layout.bronze, layout.fmt)
    summary = run_silver(spark, bronze, households, layout, params)
    out.append(("silver", "silver", summary["total_rows"]))
    for name, rows in run_gold(spark, layout, params).items():
        out.append(("gold", name, rows))
    for name, rows in run_reports(spark, layout).items():
        out.append(("report", name, rows))
    return out


def csv_files_to_silver(
    spark: SparkSession, readings_path: str, arrivals: DataFrame, households_path: str, layout: Layout
) -> DataFrame:
    """Take delivered CSV files to Bronze, the quarantine and Silver; returns Silver as stored."""
    lines = parse_landing_lines(csv_files.read_delivered_lines(spark, readings_path, arrivals))
    bronze_io.write_bronze(bronze_io.bronze_from_landing(lines), layout.bronze, "append", layout.fmt)
    households = csv_files.read_households_csv(spark, households_path)
    run_silver(spark, bronze_io.read_bronze(spark, layout.bronze, layout.fmt), households, layout)
    return read_silver(spark, layout.silver, layout.fmt)
