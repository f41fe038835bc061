"""From the file listing to the long table of timed channel values.

A recorder export is a folder ``<root>/<label dir>/<leaf>`` of CSV files, one
per sensor.  The listing (``sensor_files``) is classified against the sensor
catalog, headers are validated, one file per recording and sensor is chosen,
and the reading tables are unpivoted into ``recording_id, sensor, channel,
t_us, value`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.session import checkpoint_root
from sensorgrid.sources.tables import READING_LAYOUTS, catalog_rows

LABELS = ["SILENCE", "SOFT", "HARD"]  # class names, in the order they are searched for


def recording_metadata(recordings: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """Subject and label of every recording, derived from its directory path.

    The label is the first class name contained in the upper-cased label
    directory (null when none is); the subject is the leaf's text before the
    first ``_`` or ``-``, ``unknown`` when that text is empty.
    """
    parts = F.split(F.col("dir_path"), "/")
    label_dir = F.element_at(parts, 2)
    leaf = F.element_at(parts, -1)
    upper_dir = F.upper(label_dir)
    label: Column = F.lit(None).cast("string")
    for name in reversed(labels):
        label = F.when(upper_dir.contains(name), F.lit(name)).otherwise(label)
    head = F.regexp_extract(leaf, r"^([^_-]*)", 1)
    subject = F.when(head == "", F.lit("unknown")).otherwise(head)
    return recordings.select(
        F.col("recording_id").cast("bigint").alias("recording_id"),
        label_dir.alias("label_dir"),
        subject.alias("subject"),
        label.alias("label"),
    )


def _sensor_of(stem: Column, sensors: list[str]) -> Column:
    """Longest catalog sensor name contained in ``stem`` (ties: smallest name)."""
    out: Column = F.lit(None).cast("string")
    for name in sorted(sensors, key=lambda s: (len(s), [-ord(ch) for ch in s])):
        out = F.when(stem.contains(name), F.lit(name)).otherwise(out)
    return out


def classify_sensor_files(sensor_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each listed file to its sensor and a status of sensor, empty or unknown.

    The catalog is small and fixed, so it becomes one CASE expression and the
    listing is classified by a narrow projection with no join or shuffle.
    """
    sensors = [r["sensor"] for r in catalog_rows(catalog)]
    stem = F.regexp_replace(F.col("file_name"), r"\.csv$", "")
    sensor = _sensor_of(stem, sensors)
    status = (
        F.when(F.col("n_bytes") == 0, F.lit("empty"))
        .when(sensor.isNull(), F.lit("unknown"))
        .otherwise(F.lit("sensor"))
    )
    return sensor_files.select(
        "file_id", "recording_id", "file_name", sensor.alias("sensor"), status.alias("status")
    )


def clean_header(header: Column) -> Column:
    """Header names without a leading byte-order mark and outer white space."""
    return F.transform(
        header,
        lambda h: F.regexp_replace(F.regexp_replace(h, r"^\uFEFF", ""), r"^\s+|\s+$", ""),
    )


def validate_sensor_headers(sensor_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Required columns missing from each sensor file's header, in catalog order."""
    classified = classify_sensor_files(sensor_files, catalog).where(F.col("status") == "sensor")
    required = catalog.select("sensor", "required_columns")
    cleaned = sensor_files.select("file_id", clean_header(F.col("header")).alias("clean"))
    joined = classified.select("file_id", "sensor").join(cleaned, "file_id").join(F.broadcast(required), "sensor")
    missing = F.filter(F.col("required_columns"), lambda c: ~F.array_contains(F.col("clean"), c))
    return joined.select(
        "file_id", "sensor", missing.alias("missing"), (F.size(missing) == 0).alias("valid")
    )


def rejected_files(validated: DataFrame) -> DataFrame:
    """Quarantine table: the sensor files whose headers lack required columns."""
    return validated.where(~F.col("valid")).select("file_id", "sensor", "missing")


def choose_sensor_files(sensor_files: DataFrame, catalog: DataFrame, recordings: DataFrame, unlabelled: bool = False) -> DataFrame:
    """The one file per labelled recording (with ``unlabelled``: every recording) and sensor whose readings are loaded.

    Later files overwrite earlier ones: the greatest file name wins, then the
    latest modification time, then the largest file id.  A grouped ``max_by``
    keeps this a partial aggregation rather than a sorted window.
    """
    classified = classify_sensor_files(sensor_files, catalog).where(F.col("status") == "sensor")
    valid = validate_sensor_headers(sensor_files, catalog).where(F.col("valid")).select("file_id")
    wanted = recording_metadata(recordings).where(F.lit(unlabelled) | F.col("label").isNotNull()).select("recording_id")
    listing = sensor_files.select("file_id", "modified_at")
    cands = classified.join(valid, "file_id", "left_semi").join(wanted, "recording_id", "left_semi").join(listing, "file_id")
    order = F.struct(F.col("file_name"), F.col("modified_at"), F.col("file_id"))
    return cands.groupBy("recording_id", "sensor").agg(
        F.max_by("file_id", order).alias("file_id"),
        F.count("*").cast("int").alias("n_candidates"),
    )


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def reading_rows(readings: DataFrame, chosen: DataFrame, value_cols: list[str]) -> DataFrame:
    """Distinct reading rows of chosen files with a non-null elapsed time.

    Exact repeated rows count once.  Adds ``recording_id``, ``sensor`` and
    ``t_us`` (elapsed microseconds, rounded half away from zero).
    """
    rows = distinct_rows(readings.where(F.col("seconds_elapsed").isNotNull()), chosen)
    return rows.join(chosen.select("file_id", "recording_id", "sensor"), "file_id").select(
        "recording_id",
        "sensor",
        "file_id",
        F.round(F.col("seconds_elapsed") * F.lit(1_000_000.0)).cast("bigint").alias("t_us"),
        *[_nan_to_null(F.col(c)).alias(c) for c in value_cols],
    )


def distinct_rows(readings: DataFrame, chosen: DataFrame) -> DataFrame:
    """Distinct reading rows of the chosen files.

    Rows of other files go before the shuffle that finds repeated rows.  Text columns are added only after it, because
    Spark sorts instead of hashing when an aggregate has to carry them.
    """
    return readings.join(chosen.select("file_id"), "file_id", "left_semi").distinct()


def chosen_file_rows(readings: DataFrame, chosen: DataFrame) -> DataFrame:
    """Distinct reading rows of the chosen files, tagged with their sensor."""
    return distinct_rows(readings, chosen).join(chosen.select("file_id", "sensor"), "file_id")


def unpivot_values(wide: DataFrame, ids: list[str], value_cols: list[str]) -> DataFrame:
    """One row per id row and value column, ``channel = <sensor>_<column>``."""
    long = wide.unpivot(ids, value_cols, "column", "value")
    return long.withColumn("channel", F.concat_ws("_", F.col("sensor"), F.col("column"))).drop("column")


def require_loaded(chosen: DataFrame) -> None:
    """Fail when no wanted recording has a usable sensor file."""
    if chosen.isEmpty():
        raise ValueError("no recording is loaded: no labelled recording has a valid sensor file")


def loaded_files(tables: dict[str, DataFrame], unlabelled: bool = False) -> DataFrame:
    """The files of ``choose_sensor_files``, chosen once for all reading tables; fails when there are none."""
    checkpoint_root(tables["sensor_files"].sparkSession)
    chosen = choose_sensor_files(tables["sensor_files"], tables["sensor_catalog"], tables["recordings"], unlabelled).checkpoint()
    require_loaded(chosen)
    return chosen


def load_readings(tables: dict[str, DataFrame]) -> DataFrame:
    """Long table ``recording_id, sensor, channel, t_us, value`` of all chosen files."""
    chosen = loaded_files(tables)
    parts = []
    for name, cols in READING_LAYOUTS.items():
        rows = reading_rows(tables[name], chosen, cols)
        parts.append(unpivot_values(rows, ["recording_id", "sensor", "t_us"], cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("recording_id", "sensor", "channel", "t_us", "value")


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

RECORDING_METADATA_SQL = r"""
SELECT recording_id,
       string_split(dir_path, '/')[2] AS label_dir,
       CASE WHEN regexp_extract(string_split(dir_path, '/')[-1], '^([^_-]*)', 1) = '' THEN 'unknown'
            ELSE regexp_extract(string_split(dir_path, '/')[-1], '^([^_-]*)', 1) END AS subject,
       CASE WHEN contains(upper(string_split(dir_path, '/')[2]), 'SILENCE') THEN 'SILENCE'
            WHEN contains(upper(string_split(dir_path, '/')[2]), 'SOFT') THEN 'SOFT'
            WHEN contains(upper(string_split(dir_path, '/')[2]), 'HARD') THEN 'HARD' END AS label
FROM recordings
"""

CLASSIFY_SENSOR_FILES_SQL = r"""
WITH matched AS (
  SELECT f.file_id, f.recording_id, f.file_name, f.n_bytes,
         (SELECT c.sensor FROM sensor_catalog c
          WHERE contains(regexp_replace(f.file_name, '\.csv$', ''), c.sensor)
          ORDER BY length(c.sensor) DESC, c.sensor LIMIT 1) AS sensor
  FROM sensor_files f)
SELECT file_id, recording_id, file_name, sensor,
       CASE WHEN n_bytes = 0 THEN 'empty' WHEN sensor IS NULL THEN 'unknown' ELSE 'sensor' END AS status
FROM matched
"""

VALIDATE_SENSOR_HEADERS_SQL = rf"""
WITH classified AS ({CLASSIFY_SENSOR_FILES_SQL}),
cleaned AS (
  SELECT file_id,
         list_transform(header, lambda h: regexp_replace(ltrim(h, chr(65279)), '^\s+|\s+$', '', 'g')) AS clean
  FROM sensor_files)
SELECT k.file_id, k.sensor,
       list_filter(c.required_columns, lambda r: NOT list_contains(h.clean, r)) AS missing,
       len(list_filter(c.required_columns, lambda r: NOT list_contains(h.clean, r))) = 0 AS valid
FROM classified k JOIN cleaned h USING (file_id) JOIN sensor_catalog c USING (sensor)
WHERE k.status = 'sensor'
"""

CHOOSE_SENSOR_FILES_SQL = rf"""
WITH validated AS ({VALIDATE_SENSOR_HEADERS_SQL}),
meta AS ({RECORDING_METADATA_SQL}),
cands AS (
  SELECT v.file_id, f.recording_id, v.sensor, f.file_name, f.modified_at
  FROM validated v JOIN sensor_files f USING (file_id) JOIN meta m USING (recording_id)
  WHERE v.valid AND m.label IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id, sensor
                               ORDER BY file_name DESC, modified_at DESC, file_id DESC) AS rn,
            count(*) OVER (PARTITION BY recording_id, sensor) AS n
  FROM cands)
SELECT recording_id, sensor, file_id, CAST(n AS INTEGER) AS n_candidates FROM ranked WHERE rn = 1
"""

LOAD_READINGS_SQL = rf"""
WITH chosen AS ({CHOOSE_SENSOR_FILES_SQL}),
m AS (SELECT DISTINCT * FROM motion_readings WHERE seconds_elapsed IS NOT NULL),
o AS (SELECT DISTINCT * FROM orientation_readings WHERE seconds_elapsed IS NOT NULL),
h AS (SELECT DISTINCT * FROM heart_rate_readings WHERE seconds_elapsed IS NOT NULL),
cells AS (
  SELECT file_id, seconds_elapsed, 'z' AS col, z AS v FROM m UNION ALL
  SELECT file_id, seconds_elapsed, 'y', y FROM m UNION ALL
  SELECT file_id, seconds_elapsed, 'x', x FROM m UNION ALL
  SELECT file_id, seconds_elapsed, 'yaw', yaw FROM o UNION ALL
  SELECT file_id, seconds_elapsed, 'pitch', pitch FROM o UNION ALL
  SELECT file_id, seconds_elapsed, 'roll', roll FROM o UNION ALL
  SELECT file_id, seconds_elapsed, 'qx', qx FROM o UNION ALL
  SELECT file_id, seconds_elapsed, 'qy', qy FROM o UNION ALL
  SELECT file_id, seconds_elapsed, 'qz', qz FROM o UNION ALL
  SELECT file_id, seconds_elapsed, 'qw', qw FROM o UNION ALL
  SELECT file_id, seconds_elapsed, 'bpm', bpm FROM h)
SELECT c.recording_id, c.sensor, c.sensor || '_' || x.col AS channel,
       CAST(round(x.seconds_elapsed * 1000000) AS BIGINT) AS t_us,
       CASE WHEN isnan(x.v) THEN NULL ELSE x.v END AS value
FROM cells x JOIN chosen c USING (file_id)
"""
