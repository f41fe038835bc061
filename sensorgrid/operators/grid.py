"""Uniform time grid: bucket means, a dense spine per recording, and a wide view.

``idx`` is the bucket number ``floor(t_us / step_us)`` with origin 0 for every
sensor, so all channels of a recording share bucket keys.  The grid is dense:
every channel a recording has spans the recording's ``lo .. hi`` with nulls
for empty buckets, so a step's position in its series is simply ``idx - lo``.

Scale notes.  The bucket mean deduplicates and averages in one shuffle keyed
by ``(file_id, idx)``, which spreads even a file holding a third of all rows.
The spine is generated in chunks of ``chunk_steps`` buckets that are spread
over tasks before they are expanded, so no task builds a whole recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.sources.files import LOAD_READINGS_SQL, loaded_files, unpivot_values
from sensorgrid.sources.tables import READING_LAYOUTS, catalog_rows

STEP_US = 100_000  # grid step of 100 ms in microseconds
CHUNK_STEPS = 1 << 16  # buckets per spine chunk (about 1.8 h at 100 ms)

GRID_COLUMNS = ["recording_id", "sensor", "channel", "idx", "value"]


def _bucket_means(readings: DataFrame, chosen: DataFrame, value_cols: list[str], step_us: int, partitions: int | None) -> DataFrame:
    """Per chosen file and bucket, the mean of each value column over distinct rows.

    Rows are hashed on ``(file_id, idx)`` once; deduplication and the bucket
    mean both reuse that partitioning, and the file's recording and sensor
    are joined onto the (much smaller) bucket table afterwards.
    """
    raw_cols = readings.columns
    t_us = F.round(F.col("seconds_elapsed") * F.lit(1_000_000.0)).cast("bigint")
    rows = (
        readings.where(F.col("seconds_elapsed").isNotNull())
        .join(chosen.select("file_id"), "file_id", "left_semi")
        .withColumn("idx", F.floor(t_us / F.lit(step_us)).cast("bigint"))
    )
    keyed = rows.repartition(partitions, "file_id", "idx") if partitions else rows.repartition("file_id", "idx")
    distinct = keyed.dropDuplicates(raw_cols + ["idx"])
    means = [F.avg(F.when(~F.isnan(F.col(c)), F.col(c))).alias(c) for c in value_cols]
    buckets = distinct.groupBy("file_id", "idx").agg(*means)
    return buckets.join(chosen.select("file_id", "recording_id", "sensor"), "file_id")


def resample_readings(tables: dict[str, DataFrame], step_us: int = STEP_US, partitions: int | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Mean of each channel per recording and time bucket; all-null buckets are absent."""
    if chosen is None:
        chosen = loaded_files(tables)
    parts = []
    for name, cols in READING_LAYOUTS.items():
        wide = _bucket_means(tables[name], chosen, cols, step_us, partitions)
        parts.append(unpivot_values(wide, ["recording_id", "sensor", "idx"], cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).select(*GRID_COLUMNS)


def resample_long(readings: DataFrame, step_us: int = STEP_US, aggregate: str = "avg") -> DataFrame:
    """Bucket a long ``recording_id, sensor, channel, t_us, value`` table.

    ``aggregate`` names any Spark aggregate of one column (``avg``, ``min``,
    ``max``, ``sum``, ``median``, ...).  Buckets with only nulls are dropped.
    """
    agg = getattr(F, aggregate)
    return (
        readings.where(F.col("value").isNotNull())
        .withColumn("idx", F.floor(F.col("t_us") / F.lit(step_us)).cast("bigint"))
        .groupBy("recording_id", "sensor", "channel", "idx")
        .agg(agg("value").alias("value"))
        .select(*GRID_COLUMNS)
    )


def recording_bounds(frame: DataFrame) -> DataFrame:
    """First and last bucket of each recording over all its channels."""
    return frame.groupBy("recording_id").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))


def dense_spine(keys: DataFrame, bounds: DataFrame, chunk_steps: int = CHUNK_STEPS, partitions: int | None = None) -> DataFrame:
    """One row per key row and every ``idx`` from ``lo`` to ``hi`` of its recording.

    Chunk ranges are shuffled across tasks first and expanded after, so the
    expansion of a very long recording runs in parallel.
    """
    c = F.lit(chunk_steps)
    chunks = keys.join(bounds, "recording_id").withColumn(
        "chunk", F.explode(F.sequence(F.floor(F.col("lo") / c), F.floor(F.col("hi") / c)))
    )
    # An explicit partition count keeps adaptive execution from merging these
    # few, small rows into one task before they are expanded.
    n = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(n, *keys.columns, "chunk")
    first = F.greatest(F.col("lo"), F.col("chunk") * c)
    last = F.least(F.col("hi"), F.col("chunk") * c + c - 1)
    return spread.select(*keys.columns, F.explode(F.sequence(first, last)).alias("idx"))


def synchronise(resampled: DataFrame, chunk_steps: int = CHUNK_STEPS, partitions: int | None = None) -> DataFrame:
    """Dense grid: each channel of a recording over the recording's whole span.

    ``resampled`` is read three times (span, channel list, values); pass a
    materialised table (see ``build_grid``) rather than a long lineage.
    """
    spans = resampled.groupBy("recording_id", "sensor", "channel").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    bounds = spans.groupBy("recording_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    keys = spans.select("recording_id", "sensor", "channel")
    spine = dense_spine(keys, bounds, chunk_steps, partitions)
    values = resampled.select("recording_id", "channel", "idx", "value")
    return spine.join(values, ["recording_id", "channel", "idx"], "left").select(*GRID_COLUMNS)


def build_grid(tables: dict[str, DataFrame], step_us: int = STEP_US, chunk_steps: int = CHUNK_STEPS, unlabelled: bool = False) -> DataFrame:
    """The dense grid of every labelled recording (with ``unlabelled``: every recording), materialised for reuse.

    The chosen-file table, the bucket means and the grid are each written with
    ``checkpoint()`` to the session's checkpoint folder, which cuts the
    lineage so later operators (which read the grid several times) never
    rescan the raw readings, and a lost executor recomputes from the stored copy.
    """
    chosen = loaded_files(tables, unlabelled)
    resampled = resample_readings(tables, step_us, chosen=chosen).checkpoint()
    return synchronise(resampled, chunk_steps).checkpoint()


def catalog_channels(catalog: DataFrame) -> list[str]:
    """``<sensor>_<column>`` for every value column of every catalog sensor, in catalog order."""
    out = []
    for row in catalog_rows(catalog):
        for col in row["required_columns"]:
            if col not in ("time", "seconds_elapsed"):
                out.append(f"{row['sensor']}_{col}")
    return out


def widen(grid: DataFrame, channels: list[str]) -> DataFrame:
    """One row per recording and step with one column per channel (explicit pivot values)."""
    wide = grid.groupBy("recording_id", "idx").pivot("channel", channels).agg(F.first("value"))
    return wide.select("recording_id", "idx", *[F.col(c).cast("double").alias(c) for c in channels])


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

RESAMPLE_GRID_SQL = f"""
WITH readings AS ({LOAD_READINGS_SQL})
SELECT recording_id, sensor, channel, CAST(floor(t_us / 100000) AS BIGINT) AS idx, avg(value) AS value
FROM readings WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""

SYNCHRONISE_SENSORS_SQL = f"""
WITH res AS ({RESAMPLE_GRID_SQL}),
bounds AS (SELECT recording_id, min(idx) AS lo, max(idx) AS hi FROM res GROUP BY 1),
chans AS (SELECT DISTINCT recording_id, sensor, channel FROM res),
spine AS (SELECT c.recording_id, c.sensor, c.channel, unnest(range(b.lo, b.hi + 1)) AS idx
          FROM chans c JOIN bounds b USING (recording_id))
SELECT s.recording_id, s.sensor, s.channel, s.idx, r.value
FROM spine s LEFT JOIN res r USING (recording_id, channel, idx)
"""
