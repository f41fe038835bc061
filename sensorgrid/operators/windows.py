"""Sliding windows over grid segments.

A *segment* is the span that windows may not cross: a whole recording, or one
time block of it.  Segments are rows ``<keys>, lo, hi``; windows are counted in
steps from ``lo``.  Anchor windows have ``W`` steps and slide by ``S``; each
sensor's context window of ``L`` steps is centred on its anchor and shifted
(never truncated) to stay inside the segment.

Window membership is closed-form: a grid row at position ``i`` belongs to the
context windows ``k_lo .. k_hi``.  Rows are exploded to their windows and
grouped by window, so windows are built by one hash aggregation with no range
join and no task holding a whole series.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.operators.grid import SYNCHRONISE_SENSORS_SQL

FS_HZ = 10.0  # grid rate of the 100 ms grid


@dataclass(frozen=True)
class WindowConfig:
    """Anchor window size and overlap in seconds, and context sizes per sensor."""

    size_s: float = 2.315
    overlap: float = 0.501
    context_s: float = 2.737  # every sensor not listed below
    sensor_context_s: dict = field(default_factory=lambda: {"HeartRate": 25.073, "WatchOrientation": 3.574})

    def anchor(self, fs: float = FS_HZ) -> tuple[int, int]:
        w = int(round(self.size_s * fs))
        s = int(round(w * (1 - self.overlap)))
        if w < 1:
            raise ValueError("anchor window rounds to zero samples")
        if s < 1:
            raise ValueError("window slide rounds to zero samples")
        return w, s

    def context(self, sensor: str, fs: float = FS_HZ) -> int:
        return int(round(self.sensor_context_s.get(sensor, self.context_s) * fs))


def _n() -> Column:
    return F.col("hi") - F.col("lo") + 1


def anchor_windows(segments: DataFrame, keys: list[str], w: int, s: int) -> DataFrame:
    """One row per anchor window of every segment at least ``w`` steps long."""
    n = _n()
    k_max = F.floor((n - F.lit(w)) / F.lit(s)).cast("int")
    fit = segments.where(n >= w).withColumn("window_id", F.explode(F.sequence(F.lit(0), k_max)))
    start = F.col("lo") + F.col("window_id").cast("bigint") * F.lit(s)
    return fit.select(*keys, "window_id", start.alias("start_idx"), (start + F.lit(w - 1)).alias("end_idx"))


def context_lengths(segments: DataFrame, sensors: DataFrame, keys: list[str], cfg: WindowConfig, fs: float = FS_HZ) -> DataFrame:
    """Per segment and sensor present: ``L = min(round(seconds·fs), N)`` and the anchor count ``K``.

    ``sensors`` has ``recording_id, sensor`` for the sensors each recording has.
    """
    w, s = cfg.anchor(fs)
    length: Column = F.lit(cfg.context("", fs))
    for name in cfg.sensor_context_s:
        length = F.when(F.col("sensor") == name, F.lit(cfg.context(name, fs))).otherwise(length)
    n = _n()
    return (
        segments.where(n >= w)
        .join(sensors, "recording_id")
        .select(
            *keys,
            "sensor",
            "lo",
            "hi",
            F.least(length, n).cast("int").alias("L"),
            (F.floor((n - F.lit(w)) / F.lit(s)) + 1).cast("int").alias("K"),
        )
    )


def context_windows(lengths: DataFrame, keys: list[str], w: int, s: int) -> DataFrame:
    """Each anchor window's context window per sensor: start shifted inside the segment."""
    n = _n()
    rows = lengths.withColumn("window_id", F.explode(F.sequence(F.lit(0), F.col("K") - 1)))
    start = F.least(
        F.greatest(F.col("window_id") * F.lit(s) + F.lit(w // 2) - F.floor(F.col("L") / 2), F.lit(0)),
        n - F.col("L"),
    )
    return rows.select(
        *keys, "window_id", "sensor", (F.col("lo") + start).cast("bigint").alias("start_idx"), F.col("L").alias("length")
    )


def window_members(grid: DataFrame, lengths: DataFrame, keys: list[str], w: int, s: int) -> DataFrame:
    """Grid rows exploded to every context window of their sensor that contains them.

    With position ``i = idx - lo``, offset ``o = W//2 - L//2`` and ``K`` anchors,
    row ``i`` lies in windows ``k_lo .. k_hi``:
    ``k_lo = 0`` if ``i < L`` else ``ceil((i - L + 1 - o) / S)`` and
    ``k_hi = K - 1`` if ``i >= N - L`` else ``floor((i - o) / S)``, clipped to ``0 .. K-1``.
    """
    g = grid.join(lengths, [*[k for k in keys if k in grid.columns], "sensor"])
    g = g.where((F.col("idx") >= F.col("lo")) & (F.col("idx") <= F.col("hi")))
    i = F.col("idx") - F.col("lo")
    L = F.col("L")
    o = F.lit(w // 2) - F.floor(L / 2)
    n = _n()
    k_lo = F.when(i < L, F.lit(0)).otherwise(F.ceil((i - L + 1 - o) / F.lit(s)))
    k_hi = F.when(i >= n - L, F.col("K") - 1).otherwise(F.floor((i - o) / F.lit(s)))
    lo_k = F.greatest(k_lo, F.lit(0)).cast("int")
    hi_k = F.least(k_hi, F.col("K") - 1).cast("int")
    members = g.where(lo_k <= hi_k).withColumn("window_id", F.explode(F.sequence(lo_k, hi_k)))
    return members.select(*keys, "window_id", "sensor", "channel", "idx", "value")


def window_values(members: DataFrame, keys: list[str]) -> DataFrame:
    """One row per window and channel: the non-null values in ``idx`` order as ``x``."""
    point = F.when(F.col("value").isNotNull(), F.struct(F.col("idx"), F.col("value")))
    return (
        members.groupBy(*keys, "window_id", "sensor", "channel")
        .agg(F.sort_array(F.collect_list(point)).alias("pts"))
        .select(*keys, "window_id", "sensor", "channel", F.col("pts")["value"].alias("x"))
    )


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

ANCHOR_WINDOWS_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL}),
seg AS (SELECT recording_id, min(idx) AS lo, max(idx) - min(idx) + 1 AS n FROM grid GROUP BY 1)
SELECT recording_id, CAST(k AS INTEGER) AS window_id, lo + k * 11 AS start_idx, lo + k * 11 + 22 AS end_idx
FROM seg, range(0, CAST(floor((n - 23) / 11) AS BIGINT) + 1) AS t(k)
WHERE n >= 23
"""

_CONTEXT_CTES = f"""
grid AS ({SYNCHRONISE_SENSORS_SQL}),
seg AS (SELECT recording_id, min(idx) AS lo, max(idx) - min(idx) + 1 AS n FROM grid GROUP BY 1),
sens AS (SELECT DISTINCT recording_id, sensor FROM grid),
lens AS (
  SELECT s.recording_id, s.sensor, g.lo, g.n,
         least(CASE s.sensor WHEN 'HeartRate' THEN 251 WHEN 'WatchOrientation' THEN 36 ELSE 27 END, g.n) AS l,
         CAST(floor((g.n - 23) / 11) AS BIGINT) + 1 AS k_count
  FROM sens s JOIN seg g USING (recording_id) WHERE g.n >= 23),
ctx AS (
  SELECT recording_id, sensor, CAST(k AS INTEGER) AS window_id,
         lo + least(greatest(k * 11 + 11 - l // 2, 0), n - l) AS start_idx, CAST(l AS INTEGER) AS length
  FROM lens, range(0, k_count) AS t(k))
"""

CONTEXT_WINDOWS_SQL = f"""
WITH {_CONTEXT_CTES}
SELECT recording_id, window_id, sensor, start_idx, length FROM ctx
"""
