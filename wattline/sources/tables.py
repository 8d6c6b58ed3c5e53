"""Access to the input tables and to the layer tables a job writes.

Input tables live as ``<tables_dir>/<name>.parquet``.  Layer tables (Bronze,
Silver, Gold, reports, quarantine) are written under a workspace folder in
the shared checkpoint location the cluster names in ``spark.checkpoint.dir``,
so they survive the loss of any executor and cut long lineages.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

READINGS = "meter_readings"
HOUSEHOLDS = "household_info"
LANDING_LINES = "landing_csv_lines"
LABELS = "anomaly_labels"
EXCHANGES = "meter_exchanges"
EXCHANGE_READINGS = "exchange_readings"

DEFAULT_FORMAT = "parquet"


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the dataset folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint location."""
    return posixpath.join(shared_root(spark), "wattline", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` written to a new workspace and read back, for a result that several jobs use."""
    folder = new_workspace(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
