"""Window features of every channel, and phone-versus-watch comparisons.

``window_features`` builds each window's value array once and projects every
enabled feature family from it.  ``long_features`` gives the tidy
``feature = <channel>__<name>`` form used by selection and the stored matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.features import (
    DEFAULT_BANDS,
    STAT_FEATURES,
    TIME_FEATURES,
    feature_udf,
    spectral_names,
)
from sensorgrid.operators.clean import MAGNITUDE_CHANNELS_SQL
from sensorgrid.operators.grid import SYNCHRONISE_SENSORS_SQL
from sensorgrid.operators.windows import _CONTEXT_CTES, FS_HZ, WindowConfig, context_lengths, window_members, window_values

FAMILIES = ("time", "spectral", "statistical")

# Phone sensor and the watch sensor it is compared with.
CROSS_PAIRS = [
    ("Accelerometer", "WatchAccelerometer"),
    ("Gyroscope", "WatchGyroscope"),
    ("TotalAcceleration", "WatchTotalAcceleration"),
]
CROSS_FEATURES = ["mag_diff_mean", "mag_diff_std", "mag_ratio", "mag_corr"]


def recording_segments(grid: DataFrame) -> DataFrame:
    """Each recording as one segment ``recording_id, lo, hi``."""
    return grid.groupBy("recording_id").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))


def feature_names(families=FAMILIES, bands=DEFAULT_BANDS) -> list[str]:
    names: list[str] = []
    if "time" in families:
        names += TIME_FEATURES
    if "spectral" in families:
        names += spectral_names(bands)
    if "statistical" in families:
        names += STAT_FEATURES
    return names


def window_arrays(grid: DataFrame, segments: DataFrame, keys: list[str], cfg: WindowConfig = WindowConfig(), fs: float = FS_HZ) -> DataFrame:
    """Each context window's non-null values per channel, as ``x``."""
    w, s = cfg.anchor(fs)
    sensors = grid.select("recording_id", "sensor").distinct()
    lengths = context_lengths(segments, sensors, keys, cfg, fs)
    return window_values(window_members(grid, lengths, keys, w, s), keys)


def window_features(
    grid: DataFrame,
    segments: DataFrame | None = None,
    keys: list[str] | None = None,
    cfg: WindowConfig = WindowConfig(),
    families=FAMILIES,
    fs: float = FS_HZ,
    bands=DEFAULT_BANDS,
) -> DataFrame:
    """One row per window and channel: ``n`` and one column per enabled feature."""
    keys = keys or ["recording_id"]
    segments = segments if segments is not None else recording_segments(grid)
    arrays = window_arrays(grid, segments, keys, cfg, fs)
    found = arrays.select(
        *keys, "window_id", "sensor", "channel", F.size("x").alias("n"), feature_udf(fs, families, bands)("x").alias("found")
    )
    return found.select(*keys, "window_id", "sensor", "channel", "n", *[F.col("found")[name].alias(name) for name in feature_names(families, bands)])


def long_features(wide: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Unpivot per-channel feature columns to ``feature = <channel>__<name>, value``."""
    stacked = wide.unpivot([*keys, "window_id", "channel"], names, "name", "value")
    return stacked.select(
        *keys, "window_id", F.concat_ws("__", "channel", "name").alias("feature"), F.col("value").cast("double").alias("value")
    )


def cross_sensor_features(magnitudes: DataFrame, segments: DataFrame, keys: list[str], cfg: WindowConfig = WindowConfig(), fs: float = FS_HZ, pairs=CROSS_PAIRS) -> DataFrame:
    """Compare phone and watch magnitudes over each anchor window.

    Only steps where both magnitudes are non-null count.  Fewer than two such
    steps give null features.  Pairs are formed per step by one grouped
    aggregation, then exploded to anchor windows and aggregated again.
    """
    w, s = cfg.anchor(fs)
    role: Column = F.lit(None).cast("string")
    pair: Column = F.lit(None).cast("string")
    for p, q in pairs:
        name = f"{p}_vs_{q}"
        role = F.when(F.col("sensor") == p, F.lit("p")).when(F.col("sensor") == q, F.lit("w")).otherwise(role)
        pair = F.when(F.col("sensor").isin(p, q), F.lit(name)).otherwise(pair)
    tagged = magnitudes.withColumns({"pair": pair, "role": role}).where(F.col("pair").isNotNull())
    present = tagged.groupBy("recording_id", "pair").agg(F.count_distinct("role").alias("roles")).where(F.col("roles") == 2)
    steps = tagged.join(present.select("recording_id", "pair"), ["recording_id", "pair"], "left_semi").groupBy(
        "recording_id", "pair", "idx"
    ).agg(
        F.max(F.when(F.col("role") == "p", F.col("value"))).alias("p"),
        F.max(F.when(F.col("role") == "w", F.col("value"))).alias("w"),
    )
    n = F.col("hi") - F.col("lo") + 1
    lengths = (
        segments.where(n >= w)
        .join(present.select("recording_id", F.col("pair").alias("sensor")), "recording_id")
        .select(*keys, "sensor", "lo", "hi", F.lit(w).alias("L"), (F.floor((n - w) / s) + 1).cast("int").alias("K"))
    )
    as_rows = steps.select(
        "recording_id", F.col("pair").alias("sensor"), F.col("pair").alias("channel"), "idx", F.struct("p", "w").alias("value")
    )
    members = window_members(as_rows, lengths, keys, w, s)
    both = F.col("value")["p"].isNotNull() & F.col("value")["w"].isNotNull()
    pv = F.when(both, F.col("value")["p"])
    wv = F.when(both, F.col("value")["w"])
    agg = members.groupBy(*keys, "window_id", F.col("channel").alias("pair")).agg(
        F.count(pv).cast("int").alias("n"),
        F.avg(pv).alias("mp"),
        F.avg(wv).alias("mw"),
        F.stddev_samp(pv).alias("sp"),
        F.stddev_samp(wv).alias("sw"),
        F.covar_samp(pv, wv).alias("cov"),
    )
    ok = F.col("n") >= 2
    denom = (F.col("n") - 1) * F.sqrt(F.col("sp") * F.col("sp") * F.col("sw") * F.col("sw"))
    return agg.select(
        *keys,
        "window_id",
        "pair",
        "n",
        F.when(ok, F.col("mw") - F.col("mp")).alias("mag_diff_mean"),
        F.when(ok, F.col("sw") - F.col("sp")).alias("mag_diff_std"),
        F.when(ok, F.when(F.abs(F.col("mp")) > 1e-12, F.col("mw") / F.col("mp")).otherwise(F.lit(0.0))).alias("mag_ratio"),
        F.when(ok, F.when(denom > 1e-12, F.col("cov") * (F.col("n") - 1) / denom).otherwise(F.lit(0.0))).alias("mag_corr"),
    )


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

_MEMBER_CTES = f"""
{_CONTEXT_CTES},
mem AS (
  SELECT c.recording_id, c.window_id, g.channel, g.idx, g.value
  FROM ctx c JOIN grid g ON g.recording_id = c.recording_id AND g.sensor = c.sensor
   AND g.idx BETWEEN c.start_idx AND c.start_idx + c.length - 1),
keys AS (SELECT DISTINCT recording_id, window_id, channel FROM mem),
pts AS (
  SELECT recording_id, window_id, channel, value AS v,
         row_number() OVER w - 1 AS pos,
         lag(value) OVER w AS v_prev,
         count(*) OVER (PARTITION BY recording_id, window_id, channel) AS cnt,
         avg(value) OVER (PARTITION BY recording_id, window_id, channel) AS mu
  FROM mem WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY recording_id, window_id, channel ORDER BY idx))
"""

TIME_DOMAIN_FEATURES_SQL = f"""
WITH {_MEMBER_CTES},
agg AS (
  SELECT recording_id, window_id, channel, count(*) AS n,
         avg(v) AS mean, stddev_samp(v) AS std, var_samp(v) AS variance, sqrt(avg(v * v)) AS rms,
         min(v) AS mn, max(v) AS mx, median(v) AS median,
         sum(CASE WHEN v_prev IS NOT NULL AND (v_prev < 0) <> (v < 0) THEN 1 ELSE 0 END) AS zc,
         sum(CASE WHEN v_prev IS NOT NULL AND (v_prev - mu < 0) <> (v - mu < 0) THEN 1 ELSE 0 END) AS mc,
         sum(abs(v)) - (abs(arg_min(v, pos)) + abs(arg_max(v, pos))) / 2 AS abs_integral,
         regr_slope(v, pos) AS slope
  FROM pts GROUP BY 1, 2, 3)
SELECT k.recording_id, k.window_id, k.channel, CAST(coalesce(a.n, 0) AS INTEGER) AS n,
       CASE WHEN a.n >= 2 THEN a.mean END AS mean, CASE WHEN a.n >= 2 THEN a.std END AS std,
       CASE WHEN a.n >= 2 THEN a.variance END AS variance, CASE WHEN a.n >= 2 THEN a.rms END AS rms,
       CASE WHEN a.n >= 2 THEN a.mn END AS min, CASE WHEN a.n >= 2 THEN a.mx END AS max,
       CASE WHEN a.n >= 2 THEN a.median END AS median, CASE WHEN a.n >= 2 THEN a.mx - a.mn END AS peak_to_peak,
       CASE WHEN a.n >= 2 THEN a.zc / (a.n - 1) END AS zero_crossing_rate,
       CASE WHEN a.n >= 2 THEN a.mc / (a.n - 1) END AS mean_crossing_rate,
       CASE WHEN a.n >= 2 THEN a.abs_integral END AS abs_integral,
       CASE WHEN a.n >= 2 THEN a.slope END AS slope
FROM keys k LEFT JOIN agg a USING (recording_id, window_id, channel)
"""

STATISTICAL_FEATURES_SQL = f"""
WITH {_MEMBER_CTES},
binned AS (
  SELECT *, CASE WHEN max(v) OVER win = min(v) OVER win THEN 0
                 ELSE least(CAST(floor((v - min(v) OVER win) / ((max(v) OVER win - min(v) OVER win) / 10)) AS INTEGER), 9) END AS bin,
         max(v) OVER win = min(v) OVER win AS flat_range
  FROM pts WINDOW win AS (PARTITION BY recording_id, window_id, channel)),
ent AS (
  SELECT recording_id, window_id, channel,
         CASE WHEN bool_or(flat_range) THEN 0.0 ELSE -sum(c / cnt * log2(c / cnt)) END AS shannon_entropy
  FROM (SELECT recording_id, window_id, channel, bin, any_value(flat_range) AS flat_range,
               count(*) AS c, any_value(cnt) AS cnt FROM binned GROUP BY ALL) GROUP BY ALL),
d1 AS (SELECT *, v - v_prev AS dx, lag(v - v_prev) OVER (PARTITION BY recording_id, window_id, channel ORDER BY pos) AS dx_prev FROM pts),
agg AS (
  SELECT recording_id, window_id, channel, count(*) AS n,
         sum((v - mu) * (v - mu)) / count(*) AS m2,
         sum((v - mu) * (v - mu) * (v - mu)) / count(*) AS m3,
         sum((v - mu) * (v - mu) * (v - mu) * (v - mu)) / count(*) AS m4,
         var_samp(v) AS var_x, var_samp(dx) AS var_dx, var_samp(dx - dx_prev) AS var_ddx,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM d1 GROUP BY 1, 2, 3),
feat AS (
  SELECT *,
    CASE WHEN n < 3 OR var_x = 0 THEN 0.0 ELSE sqrt(var_dx / var_x) END AS mob,
    CASE WHEN n < 4 OR var_dx = 0 THEN 0.0 ELSE sqrt(var_ddx / var_dx) END AS mob_dx
  FROM agg)
SELECT k.recording_id, k.window_id, k.channel,
  CASE WHEN f.n >= 2 THEN CASE WHEN f.n < 3 OR sqrt(f.m2) <= 1e-12 THEN 0.0
       ELSE sqrt(f.n * (f.n - 1)) / (f.n - 2) * f.m3 / pow(f.m2, 1.5) END END AS skewness,
  CASE WHEN f.n >= 2 THEN CASE WHEN f.n < 4 OR sqrt(f.m2) <= 1e-12 THEN -3.0
       ELSE ((f.n + 1) * (f.m4 / (f.m2 * f.m2) - 3) + 6) * (f.n - 1) / ((f.n - 2) * (f.n - 3)) END END AS kurtosis,
  CASE WHEN f.n >= 2 THEN e.shannon_entropy END AS shannon_entropy,
  CASE WHEN f.n >= 2 THEN f.mob END AS hjorth_mobility,
  CASE WHEN f.n >= 2 THEN CASE WHEN f.n < 4 OR f.mob = 0 OR f.mob_dx = 0 THEN 0.0 ELSE f.mob_dx / f.mob END END AS hjorth_complexity,
  CASE WHEN f.n >= 2 THEN f.iqr END AS interquartile_range
FROM keys k LEFT JOIN feat f USING (recording_id, window_id, channel)
LEFT JOIN ent e USING (recording_id, window_id, channel)
"""

CROSS_SENSOR_FEATURES_SQL = f"""
WITH mag AS ({MAGNITUDE_CHANNELS_SQL}),
seg AS (SELECT recording_id, min(idx) AS lo, max(idx) - min(idx) + 1 AS n FROM ({SYNCHRONISE_SENSORS_SQL}) GROUP BY 1),
pairs AS (SELECT * FROM (VALUES ('Accelerometer', 'WatchAccelerometer'), ('Gyroscope', 'WatchGyroscope'),
                                ('TotalAcceleration', 'WatchTotalAcceleration')) AS t(p, w)),
steps AS (
  SELECT a.recording_id, pr.p || '_vs_' || pr.w AS pair, a.idx, a.value AS pv, b.value AS wv
  FROM pairs pr JOIN mag a ON a.sensor = pr.p JOIN mag b ON b.sensor = pr.w AND b.recording_id = a.recording_id AND b.idx = a.idx),
present AS (SELECT DISTINCT recording_id, pair FROM steps),
anchors AS (
  SELECT recording_id, CAST(k AS INTEGER) AS window_id, lo + k * 11 AS s0
  FROM seg, range(0, CAST(floor((n - 23) / 11) AS BIGINT) + 1) AS t(k) WHERE n >= 23),
agg AS (
  SELECT a.recording_id, a.window_id, p.pair,
         count(*) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS n,
         avg(s.pv) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS mp,
         avg(s.wv) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS mw,
         stddev_samp(s.pv) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS sp,
         stddev_samp(s.wv) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS sw,
         covar_pop(s.pv, s.wv) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS cp,
         var_pop(s.pv) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS vp,
         var_pop(s.wv) FILTER (WHERE s.pv IS NOT NULL AND s.wv IS NOT NULL) AS vw
  FROM anchors a JOIN present p USING (recording_id)
  LEFT JOIN steps s ON s.recording_id = a.recording_id AND s.pair = p.pair AND s.idx BETWEEN a.s0 AND a.s0 + 22
  GROUP BY 1, 2, 3)
SELECT recording_id, window_id, pair, CAST(n AS INTEGER) AS n,
       CASE WHEN n >= 2 THEN mw - mp END AS mag_diff_mean,
       CASE WHEN n >= 2 THEN sw - sp END AS mag_diff_std,
       CASE WHEN n >= 2 THEN CASE WHEN abs(mp) > 1e-12 THEN mw / mp ELSE 0.0 END END AS mag_ratio,
       CASE WHEN n >= 2 THEN CASE WHEN n * sqrt(vp * vw) > 1e-12 THEN cp / sqrt(vp * vw) ELSE 0.0 END END AS mag_corr
FROM agg
"""
