"""Access to the stored input tables.

Every input is one Parquet dataset per table under a root folder.  Reads are
lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The three reading tables and the value columns of their layouts, in file order.
READING_LAYOUTS = {
    "motion_readings": ["z", "y", "x"],
    "orientation_readings": ["yaw", "pitch", "roll", "qx", "qy", "qz", "qw"],
    "heart_rate_readings": ["bpm"],
}

# Largest catalog the driver accepts for building per-sensor expressions.
MAX_CATALOG_ROWS = 10_000


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def catalog_rows(catalog: DataFrame) -> list:
    """The sensor catalog on the driver, refusing anything but a small table."""
    rows = catalog.select("sensor", "device", "required_columns").limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"sensor catalog exceeds {MAX_CATALOG_ROWS} rows")
    return rows
