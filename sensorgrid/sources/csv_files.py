"""Reading a folder tree of the recorder's raw CSV exports.

The tree is partitioned by folder names, with one CSV file per innermost folder::

    <root>/dir_path=<label dir and leaf>/recording_id=<n>/file_id=<n>/modified_at=<time>/file_name=<name>/<any>.csv

A file starts with its header; names may carry a byte-order mark or padding and
come in any order.  Columns are therefore bound by name.  Every step is a Spark
job over the tree: the listing, the search for the headers and the reading.
Paths and headers are rows of tables and never a list on the driver, and a
large file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.sources.files import classify_sensor_files, clean_header
from sensorgrid.sources.tables import READING_LAYOUTS, catalog_rows

FOLDERS = {
    "dir_path": "string",
    "recording_id": "bigint",
    "file_id": "bigint",
    "modified_at": "timestamp",
    "file_name": "string",
}


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file as ``value``, with the file's ``FOLDERS``."""
    schema = ", ".join(["value string", *[f"`{name}` {kind}" for name, kind in FOLDERS.items()]])
    return spark.read.schema(schema).text(root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file of the tree: its ``FOLDERS``, ``n_bytes`` and ``header`` (its first line's fields).

    A file whose first line is blank counts as empty and has zero bytes.  Spark passes over files without any byte.
    """
    # A file's first split is read in order by one task, so its first line has the smallest number.  Lines of numbers are
    # no headers; without them, little is left to compare.
    candidates = csv_lines(spark, root).where("_metadata.file_block_start = 0 AND (value = '' OR value RLIKE '[^-+0-9eE.,]')")
    numbered = candidates.select(
        *FOLDERS, "value", F.monotonically_increasing_id().alias("number"), F.col("_metadata.file_size").alias("size")
    )
    first = numbered.groupBy(*FOLDERS).agg(F.min_by("value", "number").alias("line"), F.max("size").alias("size"))
    headed = F.trim("line") != ""
    return first.select(
        *FOLDERS,
        F.when(headed, F.col("size")).otherwise(0).alias("n_bytes"),
        F.when(headed, F.split("line", ",")).otherwise(F.array().cast("array<string>")).alias("header"),
    )


def layout_of(required: list[str]) -> str | None:
    """The reading table whose value columns a sensor's files must have."""
    fitting = [name for name, columns in READING_LAYOUTS.items() if set(columns) <= set(required)]
    return max(fitting, key=lambda name: len(READING_LAYOUTS[name]), default=None)


def read_tree(spark: SparkSession, root: str, files: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The reading tables of all sensor files in ``files``, as listed by ``list_files``.

    Columns are ``file_id, time, seconds_elapsed`` and the table's value columns.  Text that is no number becomes null, as
    does a column that the file lacks; other columns of the file are ignored.  The header line has no elapsed time.
    """
    sensors = {name: [r["sensor"] for r in catalog_rows(catalog) if layout_of(r["required_columns"]) == name] for name in READING_LAYOUTS}
    classified = classify_sensor_files(files, catalog).where("status = 'sensor'").select("file_id", "sensor")
    headers = files.select("file_id", clean_header(F.col("header")).alias("names")).join(classified, "file_id")
    lines = csv_lines(spark, root).select("file_id", F.split("value", ",").alias("fields"))

    def number(name: str, kind: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int") - 1
        return F.get("fields", F.when(place >= 0, place)).try_cast(kind).alias(name)

    def table(name: str) -> DataFrame:
        # Broadcast, so that no line is shuffled: joined by file, a long file's lines would lie in one task.
        own = lines.join(F.broadcast(headers.where(F.col("sensor").isin(sensors[name]))), "file_id")
        values = [number(column, "double") for column in ["seconds_elapsed", *READING_LAYOUTS[name]]]
        return own.select("file_id", number("time", "bigint"), *values)

    return {name: table(name) for name in READING_LAYOUTS}


def export_tables(spark: SparkSession, root: str, catalog: DataFrame, listing_path: str) -> dict[str, DataFrame]:
    """The tree as the tables that the load jobs read; the listing is stored at ``listing_path`` first."""
    list_files(spark, root).write.parquet(listing_path)
    files = spark.read.parquet(listing_path)
    recordings = files.select("recording_id", "dir_path").distinct()
    return {"sensor_files": files, "sensor_catalog": catalog, "recordings": recordings, **read_tree(spark, root, files, catalog)}
