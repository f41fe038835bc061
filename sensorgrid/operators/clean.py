"""Gap filling, smoothing and derived channels on the dense grid.

Inputs are grid rows ``recording_id, sensor, channel, idx, value``.  Results
keep one row per grid row.  Series work is chunked (see ``series``), so a very
long recording is spread over many tasks; only the Butterworth recurrence
keeps whole series together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.operators.grid import GRID_COLUMNS, SYNCHRONISE_SENSORS_SQL
from sensorgrid.functions.filters import butter_zpk, savgol_projection, sos_filtfilt, zpk_to_sos
from sensorgrid.operators.series import CHUNK_STEPS, SERIES, chunk_window, interpolated, series_bounds, with_halo, with_neighbours

_GRID_SCHEMA = "recording_id bigint, sensor string, channel string, idx bigint, value double"

MAX_GAP = 14  # longest run of missing steps that imputation fills


def _finish(frame: DataFrame, value: Column, keep_sensor: bool) -> DataFrame:
    cols = ["recording_id", "sensor", "channel", "idx"] if keep_sensor else ["recording_id", "channel", "idx"]
    return frame.select(*cols, value.alias("value"))


def _gapless() -> Column:
    """The value of a row that knows its neighbours, or what stands in for it."""
    p, n = F.col("prev"), F.col("next")
    return F.coalesce(
        F.col("value"),
        F.when(p.isNotNull() & n.isNotNull(), interpolated(p, n)),
        p["v"],
        n["v"],
        F.lit(0.0),
    )


def fill_for_filter(grid: DataFrame, chunk_steps: int = CHUNK_STEPS, keep_sensor: bool = False) -> DataFrame:
    """Fill every gap: interpolate inside, hold the ends, and use 0 for an all-null series."""
    return _finish(with_neighbours(grid, chunk_steps), _gapless(), keep_sensor)


def _runs(grid: DataFrame, chunk_steps: int) -> DataFrame:
    """Grid rows with the bounds of the null run each null row lies in."""
    g = with_neighbours(grid, chunk_steps).join(series_bounds(grid), "recording_id")
    p, n = F.col("prev"), F.col("next")
    return g.withColumns(
        {
            "run_start": F.when(p.isNotNull(), p["i"] + 1).otherwise(F.col("lo")),
            "run_end": F.when(n.isNotNull(), n["i"] - 1).otherwise(F.col("hi")),
        }
    )


def gap_runs(grid: DataFrame, max_gap: int = MAX_GAP, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Every maximal run of nulls per series, its position and whether ``max_gap`` allows filling it.

    Each null row knows its run's bounds from the nearest non-null neighbours,
    so a run is reported by its first row with no grouping at all.
    """
    g = _runs(grid, chunk_steps).where(F.col("value").isNull() & (F.col("idx") == F.col("run_start")))
    length = F.col("run_end") - F.col("run_start") + 1
    at_lo = F.col("run_start") == F.col("lo")
    at_hi = F.col("run_end") == F.col("hi")
    position = (
        F.when(at_lo & at_hi, F.lit("all"))
        .when(at_lo, F.lit("leading"))
        .when(at_hi, F.lit("trailing"))
        .otherwise(F.lit("inner"))
    )
    return g.select(
        "recording_id",
        "channel",
        F.col("run_start").alias("start_idx"),
        F.col("run_end").alias("end_idx"),
        length.cast("bigint").alias("length"),
        position.alias("position"),
        (length <= max_gap).alias("fillable"),
    )


def interpolate_linear(grid: DataFrame, max_gap: int | None = MAX_GAP, chunk_steps: int = CHUNK_STEPS, keep_sensor: bool = False) -> DataFrame:
    """Straight lines over inner runs of at most ``max_gap`` nulls; short trailing runs hold the last value.

    Longer runs stay null entirely; leading runs and all-null series stay null.
    """
    g = _runs(grid, chunk_steps)
    p, n = F.col("prev"), F.col("next")
    length = F.col("run_end") - F.col("run_start") + 1
    short = F.lit(True) if max_gap is None else length <= max_gap
    value = F.coalesce(
        F.col("value"),
        F.when(p.isNotNull() & n.isNotNull() & short, interpolated(p, n)),
        F.when(p.isNotNull() & n.isNull() & short, p["v"]),
    )
    return _finish(g, value, keep_sensor)


def forward_fill(grid: DataFrame, max_gap: int | None = MAX_GAP, chunk_steps: int = CHUNK_STEPS, keep_sensor: bool = False) -> DataFrame:
    """Carry the last value over inner and trailing runs of at most ``max_gap`` nulls."""
    g = _runs(grid, chunk_steps)
    p = F.col("prev")
    length = F.col("run_end") - F.col("run_start") + 1
    short = F.lit(True) if max_gap is None else length <= max_gap
    value = F.coalesce(F.col("value"), F.when(p.isNotNull() & short, p["v"]))
    return _finish(g, value, keep_sensor)


def moving_average(grid: DataFrame, k: int = 5, chunk_steps: int = CHUNK_STEPS, keep_sensor: bool = False) -> DataFrame:
    """Centred mean of the non-null values among ``k`` positions, clipped at the series ends.

    For even ``k`` the window leans backward.  Rows are copied into
    neighbouring chunks as a halo, so the frame is complete inside each chunk.
    """
    back, ahead = k // 2, (k - 1) // 2
    h = with_halo(grid, back, ahead, chunk_steps)
    w = chunk_window().rowsBetween(-back, ahead)
    out = h.withColumn("smoothed", F.avg("value").over(w)).where(F.col("own"))
    return _finish(out, F.col("smoothed"), keep_sensor)


def savitzky_golay(grid: DataFrame, length: int = 11, order: int = 3, chunk_steps: int = CHUNK_STEPS, keep_sensor: bool = False) -> DataFrame:
    """Savitzky-Golay smoothing after filling every gap.

    Interior points use the centred least-squares polynomial; the first and last
    ``h`` points use the fit of the first and last full window, with no
    padding.  A series shorter than ``length`` is returned as given, nulls
    included.  Each chunk of a series is smoothed as one Arrow group, with a halo
    of ``2h`` rows.
    """
    hmat = savgol_projection(length, order)
    h = length // 2
    filled = with_neighbours(grid, chunk_steps).withColumn("filled", _gapless()).drop("prev", "next")
    halo = with_halo(filled.join(series_bounds(grid), "recording_id"), 2 * h, 2 * h, chunk_steps)

    def smooth(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("idx")
        first, last = chunk["lo"][0].as_py(), chunk["hi"][0].as_py()
        if last - first + 1 >= length:
            x, idx = chunk["filled"].to_numpy(), chunk["idx"].to_numpy()
            out = np.zeros(len(x))
            if len(x) >= length:
                out[h : len(x) - h] = np.lib.stride_tricks.sliding_window_view(x, length) @ hmat[h]
                if idx[0] == first:
                    out[:h] = hmat[:h] @ x[:length]
                if idx[-1] == last:
                    out[len(x) - h :] = hmat[h + 1 :] @ x[-length:]
            chunk = chunk.set_column(chunk.column_names.index("value"), "value", pa.array(out))
        return chunk.filter(chunk["own"]).select(GRID_COLUMNS)

    out = halo.groupBy(*SERIES, "chunk").applyInArrow(smooth, _GRID_SCHEMA)
    return _finish(out, F.col("value"), keep_sensor)


BAND_SPREAD = 0.3  # a scalar band-pass cutoff means this relative spread either side


def butterworth(
    grid: DataFrame,
    cutoff_hz: float | tuple[float, float] = 3.408,
    fs: float = 10.0,
    order: int = 4,
    kind: str = "bandpass",
    chunk_steps: int = CHUNK_STEPS,
    keep_sensor: bool = False,
) -> DataFrame:
    """Zero-phase Butterworth filter of every gap-filled series.

    The design is pre-warped and bilinear-transformed on the driver and run as
    second-order sections; each series is extended by an odd reflection of
    ``3 * (2 * order + 1)`` samples (band-pass doubles the order), filtered
    forward and backward from the scaled steady state, and trimmed.  Series
    not longer than the extension are returned unfiltered (see
    ``butterworth_too_short``).

    The recurrence runs over a whole series in one Arrow group.
    """
    if kind == "bandpass" and not isinstance(cutoff_hz, tuple):
        low, high = cutoff_hz * (1 - BAND_SPREAD), cutoff_hz * (1 + BAND_SPREAD)
    elif isinstance(cutoff_hz, tuple):
        low, high = cutoff_hz
    else:
        low, high = cutoff_hz, None
    z, p, k = butter_zpk(order, low, high, fs, kind)
    sos = zpk_to_sos(z, p, k)
    n_coef = len(p) + 1
    pad = 3 * n_coef
    filled = fill_for_filter(grid, chunk_steps, keep_sensor=True)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        vals = pdf["value"].to_numpy(dtype=float)
        if len(vals) > pad:
            vals = sos_filtfilt(sos, vals[:, None], pad)[:, 0]
        return pdf.assign(value=vals)

    out = filled.groupBy(*SERIES).applyInPandas(run, _GRID_SCHEMA)
    return _finish(out, F.col("value"), keep_sensor)


def butterworth_too_short(grid: DataFrame, order: int = 4, kind: str = "bandpass") -> DataFrame:
    """Series too short to filter: not longer than the odd extension."""
    n_coef = (2 * order if kind == "bandpass" else order) + 1
    pad = 3 * n_coef
    sizes = grid.groupBy(*SERIES).agg(F.count("*").alias("n"))
    return sizes.where(F.col("n") <= pad).select(*SERIES, F.col("n").cast("bigint").alias("n"))


FILTERS = {
    "savitzky_golay": savitzky_golay,
    "moving_average": moving_average,
    "butterworth": butterworth,
}


def filter_channels(grid: DataFrame, channels: list[str], method: str = "butterworth", **kwargs) -> DataFrame:
    """Apply one named filter to the listed channels and pass the others through unchanged."""
    if method not in FILTERS:
        raise ValueError(f"unknown filter method {method!r}; known: {sorted(FILTERS)}")
    chosen = F.col("channel").isin(channels)
    filtered = FILTERS[method](grid.where(chosen), keep_sensor=True, **kwargs)
    others = grid.where(~chosen).select("recording_id", "sensor", "channel", "idx", "value")
    return filtered.unionByName(others)


def motion_sensors(catalog_rows: list) -> list[str]:
    """Catalog sensors whose layout has x, y and z axes."""
    return [r["sensor"] for r in catalog_rows if {"x", "y", "z"} <= set(r["required_columns"])]


def magnitude_channels(grid: DataFrame, sensors: list[str]) -> DataFrame:
    """``<sensor>_magnitude = sqrt(x² + y² + z²)`` for each three-axis sensor with all three axes."""
    g = grid.where(F.col("sensor").isin(sensors))
    axis = F.substring_index(F.col("channel"), "_", -1)
    per_step = g.groupBy("recording_id", "sensor", "idx").agg(
        F.max(F.when(axis == "x", F.col("value"))).alias("x"),
        F.max(F.when(axis == "y", F.col("value"))).alias("y"),
        F.max(F.when(axis == "z", F.col("value"))).alias("z"),
        F.count(F.when(axis.isin("x", "y", "z"), F.lit(1))).alias("axes"),
    )
    mag = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    return per_step.where(F.col("axes") == 3).select(
        "recording_id",
        "sensor",
        F.concat(F.col("sensor"), F.lit("_magnitude")).alias("channel"),
        "idx",
        mag.alias("value"),
    )


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

_NEIGHBOURS_SQL = f"""
grid AS ({SYNCHRONISE_SENSORS_SQL}),
bounds AS (SELECT recording_id, min(idx) AS lo, max(idx) AS hi FROM grid GROUP BY 1),
nb AS (
  SELECT g.*, b.lo, b.hi,
    last_value(CASE WHEN value IS NOT NULL THEN idx END IGNORE NULLS) OVER up AS pi,
    last_value(value IGNORE NULLS) OVER up AS pv,
    first_value(CASE WHEN value IS NOT NULL THEN idx END IGNORE NULLS) OVER down AS ni,
    first_value(value IGNORE NULLS) OVER down AS nv
  FROM grid g JOIN bounds b USING (recording_id)
  WINDOW up AS (PARTITION BY recording_id, channel ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY recording_id, channel ORDER BY idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
runs AS (SELECT *, coalesce(ni - 1, hi) - coalesce(pi + 1, lo) + 1 AS run_len FROM nb)
"""

FILL_FOR_FILTER_SQL = f"""
WITH {_NEIGHBOURS_SQL}
SELECT recording_id, channel, idx,
       coalesce(value, CASE WHEN pi IS NOT NULL AND ni IS NOT NULL THEN pv + (nv - pv) * (idx - pi) / (ni - pi) END,
                pv, nv, 0.0) AS value
FROM nb
"""

INTERPOLATE_LINEAR_SQL = f"""
WITH {_NEIGHBOURS_SQL}
SELECT recording_id, channel, idx,
       coalesce(value,
                CASE WHEN pi IS NOT NULL AND ni IS NOT NULL AND run_len <= 14 THEN pv + (nv - pv) * (idx - pi) / (ni - pi) END,
                CASE WHEN pi IS NOT NULL AND ni IS NULL AND run_len <= 14 THEN pv END) AS value
FROM runs
"""

FORWARD_FILL_SQL = f"""
WITH {_NEIGHBOURS_SQL}
SELECT recording_id, channel, idx,
       coalesce(value, CASE WHEN pi IS NOT NULL AND run_len <= 14 THEN pv END) AS value
FROM runs
"""

GAP_RUNS_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL}),
bounds AS (SELECT recording_id, min(idx) AS lo, max(idx) AS hi FROM grid GROUP BY 1),
nulls AS (SELECT recording_id, channel, idx,
                 idx - row_number() OVER (PARTITION BY recording_id, channel ORDER BY idx) AS grp
          FROM grid WHERE value IS NULL),
r AS (SELECT recording_id, channel, min(idx) AS start_idx, max(idx) AS end_idx FROM nulls GROUP BY recording_id, channel, grp)
SELECT r.recording_id, r.channel, r.start_idx, r.end_idx, r.end_idx - r.start_idx + 1 AS length,
       CASE WHEN r.start_idx = b.lo AND r.end_idx = b.hi THEN 'all'
            WHEN r.start_idx = b.lo THEN 'leading'
            WHEN r.end_idx = b.hi THEN 'trailing' ELSE 'inner' END AS position,
       r.end_idx - r.start_idx + 1 <= 14 AS fillable
FROM r JOIN bounds b USING (recording_id)
"""

MOVING_AVERAGE_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL})
SELECT recording_id, channel, idx,
       avg(value) OVER (PARTITION BY recording_id, channel ORDER BY idx ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS value
FROM grid
"""

MAGNITUDE_CHANNELS_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL}),
axes AS (
  SELECT recording_id, sensor, idx,
         max(value) FILTER (WHERE channel = sensor || '_x') AS x,
         max(value) FILTER (WHERE channel = sensor || '_y') AS y,
         max(value) FILTER (WHERE channel = sensor || '_z') AS z,
         count(*) FILTER (WHERE channel IN (sensor || '_x', sensor || '_y', sensor || '_z')) AS n
  FROM grid
  WHERE sensor IN (SELECT sensor FROM sensor_catalog WHERE list_has_all(required_columns, ['x', 'y', 'z']))
  GROUP BY ALL)
SELECT recording_id, sensor, sensor || '_magnitude' AS channel, idx, sqrt(x * x + y * y + z * z) AS value
FROM axes WHERE n = 3
"""
