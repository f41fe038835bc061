"""Profiles of the grid, the loaded files and the labels.

Exact quantiles over a whole channel cannot be collected into one task, so
``exact_quantiles`` ranks values with one range-partitioned sort: per-partition
counts give every partition's rank offset, and the few ranks needed for each
quantile are picked out by a join against a small target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.operators.grid import SYNCHRONISE_SENSORS_SQL
from sensorgrid.sources.files import CHOOSE_SENSOR_FILES_SQL, RECORDING_METADATA_SQL

QUARTILES = [0.25, 0.5, 0.75]
IQR_FENCE = 1.5  # fence distance in interquartile ranges


def exact_quantiles(values: DataFrame, keys: list[str], probs: list[float], partitions: int | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per key.

    ``values`` has the key columns and a non-null ``value``.  Returns
    ``<keys>, p, q, count``.  Cost: one range shuffle of the values.  Equal values
    are ordered at random, so that many of them spread over several tasks.
    """
    n_parts = partitions or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    v = values.select(*keys, "value").where(F.col("value").isNotNull())
    # Stored once: partition ids and row ids must be identical for the counts and the ranks
    # (both read it), and the range sort then runs only once.
    ranked = (
        v.withColumn("_tie", F.rand(0))
        .repartitionByRange(n_parts, *keys, "value", "_tie")
        .drop("_tie")
        .sortWithinPartitions(*keys, "value")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    parts = ranked.groupBy("_pid", *keys).agg(F.count("*").alias("_cnt"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    totals = parts.groupBy(*keys).agg(F.sum("_cnt").alias("count"))
    targets = totals.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    targets = targets.withColumn("h", (F.col("count") - 1) * F.col("p"))
    targets = targets.withColumn("r_lo", F.floor("h").cast("bigint")).withColumn("r_hi", F.ceil("h").cast("bigint"))
    needed = targets.select(*keys, F.explode(F.array_distinct(F.array("r_lo", "r_hi"))).alias("_rank")).distinct()
    with_rank = ranked.join(offsets.select("_pid", *keys, "_offset", "_first"), ["_pid", *keys]).withColumn(
        "_rank", F.col("_offset") + F.col("_id") - F.col("_first")
    )
    picked = with_rank.join(needed, [*keys, "_rank"], "left_semi").select(*keys, "_rank", "value")
    lo = picked.withColumnRenamed("_rank", "r_lo").withColumnRenamed("value", "v_lo")
    hi = picked.withColumnRenamed("_rank", "r_hi").withColumnRenamed("value", "v_hi")
    q = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("h") - F.col("r_lo"))
    return targets.join(lo, [*keys, "r_lo"]).join(hi, [*keys, "r_hi"]).select(*keys, "p", q.alias("q"), "count")


def _wide_quantiles(values: DataFrame, keys: list[str], names: dict[float, str]) -> DataFrame:
    q = exact_quantiles(values, keys, list(names))
    return q.groupBy(*keys).pivot("p", list(names)).agg(F.first("q")).select(
        *keys, *[F.col(f"`{p}`").alias(name) for p, name in names.items()]
    )


def sensor_summary(grid: DataFrame) -> DataFrame:
    """Per channel: size, missing values and distribution, plus an ``__all__`` total row."""
    stats = grid.groupBy("sensor", "channel").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = _wide_quantiles(grid.select("channel", "value"), ["channel"], {0.25: "q1", 0.5: "median", 0.75: "q3"})
    per = stats.join(quart, "channel", "left")
    pct = F.bround(F.lit(100.0) * F.col("n_missing") / F.col("n_rows"), 2)
    cols = ["sensor", "channel", "n_rows", "n_missing", "pct_missing", "count", "mean", "std", "min", "q1", "median", "q3", "max"]
    per = per.withColumn("pct_missing", pct).withColumn("std", F.when(F.col("count") >= 2, F.col("std"))).select(*cols)
    total = stats.agg(F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing")).select(
        F.lit(None).cast("string").alias("sensor"),
        F.lit("__all__").alias("channel"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        *[F.lit(None).cast("bigint" if c == "count" else "double").alias(c) for c in cols[4:]],
    )
    return per.unionByName(total)


def missing_report(grid: DataFrame) -> DataFrame:
    """Channels with gaps, most missing first; empty when nothing is missing."""
    per = grid.groupBy("channel").agg(F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("n_missing"))
    gaps = per.where(F.col("n_missing") > 0)
    rank = F.row_number().over(Window.orderBy(F.col("n_missing").desc(), F.col("channel")))
    return gaps.select(
        "channel", "n_missing", F.bround(F.lit(100.0) * F.col("n_missing") / F.col("n"), 2).alias("pct"), rank.cast("int").alias("rank")
    )


def constant_channels(grid: DataFrame) -> DataFrame:
    """Channels with exactly one distinct non-null value."""
    per = grid.groupBy("channel").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return per.where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))).select("channel", F.col("lo").alias("value"))


def iqr_outliers(grid: DataFrame, fence: float = IQR_FENCE) -> DataFrame:
    """Per channel, the values strictly outside ``[q1 - 1.5 iqr, q3 + 1.5 iqr]``; zero counts omitted."""
    values = grid.select("channel", "value").where(F.col("value").isNotNull())
    quart = _wide_quantiles(values, ["channel"], {0.25: "q1", 0.75: "q3"})
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("value") < F.col("q1") - fence * iqr) | (F.col("value") > F.col("q3") + fence * iqr)
    counts = values.join(F.broadcast(quart), "channel").groupBy("channel", "q1", "q3").agg(F.count_if(outside).alias("n_outliers"))
    return counts.where(F.col("n_outliers") > 0).select("channel", "q1", "q3", "n_outliers")


def class_balance(grid: DataFrame, meta: DataFrame) -> DataFrame:
    """Time steps and recordings per label and per subject.

    The grid is dense, so a recording's steps are ``hi - lo + 1``; counting
    needs only the per-recording span, never a distinct over all rows.
    """
    spans = grid.groupBy("recording_id").agg((F.max("idx") - F.min("idx") + 1).alias("steps"))
    tagged = spans.join(meta.select("recording_id", "subject", "label"), "recording_id")
    parts = []
    for dim in ("label", "subject"):
        parts.append(
            tagged.groupBy(F.col(dim).alias("value")).agg(
                F.sum("steps").cast("bigint").alias("n_steps"), F.count_distinct("recording_id").alias("n_recordings")
            ).select(F.lit(dim).alias("dimension"), "value", "n_steps", "n_recordings")
        )
    return parts[0].unionByName(parts[1])


APPROX_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]
APPROX_ACCURACY = 10_000  # sketch accuracy; rank error is at most count / accuracy


def approx_channel_quantiles(grid: DataFrame, probs: list[float] = APPROX_PROBS, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate percentiles per channel from mergeable sketches (partial aggregation)."""
    per = grid.where(F.col("value").isNotNull()).groupBy("channel").agg(
        F.count("*").alias("count"), F.percentile_approx("value", probs, accuracy).alias("qs")
    )
    return per.select(
        "channel", F.posexplode("qs").alias("i", "value"), "count"
    ).select("channel", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "count", "value")


SAMPLING_SPAN_S = 60.0


def sampling_report(times: DataFrame, chosen: DataFrame, catalog: DataFrame) -> DataFrame:
    """Measured rate and longest gap of every chosen file, beside its sensor's declared rate.

    ``times`` has ``file_id, seconds_elapsed`` of all readings; repeated times count once, null and NaN not at all.
    Gaps are first found within spans of a minute and then between neighbouring spans, so that no task sorts a whole
    file.
    """
    known = times.where(F.col("seconds_elapsed").isNotNull() & ~F.isnan("seconds_elapsed"))
    known = known.join(chosen.select("file_id"), "file_id", "left_semi").distinct()
    known = known.withColumn("span", F.floor(F.col("seconds_elapsed") / SAMPLING_SPAN_S))
    gap = F.col("seconds_elapsed") - F.lag("seconds_elapsed").over(Window.partitionBy("file_id", "span").orderBy("seconds_elapsed"))
    spans = known.withColumn("gap", gap).groupBy("file_id", "span").agg(
        F.count("*").alias("n"), F.min("seconds_elapsed").alias("first"), F.max("seconds_elapsed").alias("last"), F.max("gap").alias("gap")
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("file_id").orderBy("span"))
    measured = spans.withColumn("between", between).groupBy("file_id").agg(
        F.sum("n").alias("n"), F.min("first").alias("start_s"), F.max("last").alias("end_s"),
        F.greatest(F.max("gap"), F.max("between")).alias("longest_gap_s"),
    )
    rates = catalog.select("sensor", F.col("rate_hz").alias("declared_hz"))
    return chosen.join(measured, "file_id", "left").join(F.broadcast(rates), "sensor").select(
        "recording_id", "sensor", "file_id", F.coalesce("n", F.lit(0)).alias("n_samples"), "start_s", "end_s",
        F.when(F.col("n") > 1, (F.col("n") - 1) / (F.col("end_s") - F.col("start_s"))).alias("measured_hz"),
        "declared_hz", "longest_gap_s",
    )


def file_summary(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Per file and column: rows, missing (null or NaN) values and distribution.

    ``rows`` holds distinct reading rows of chosen files of one layout with
    ``file_id``, ``sensor``, ``seconds_elapsed`` and the value columns ``cols``.
    """
    long = rows.select(
        "file_id", "sensor",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in ["seconds_elapsed", *cols]])).alias("kv"),
    ).select("file_id", "sensor", F.col("kv.column").alias("column"), F.col("kv.value").alias("value"))
    clean = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    stats = clean.groupBy("file_id", "sensor", "column").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("_count"),
    )
    quart = _wide_quantiles(clean.where(F.col("value").isNotNull()), ["file_id", "column"], {0.25: "q1", 0.5: "median", 0.75: "q3"})
    out = stats.join(quart, ["file_id", "column"], "left").withColumn("std", F.when(F.col("_count") >= 2, F.col("std")))
    return out.select("file_id", "sensor", "column", "n_rows", "n_missing", "mean", "std", "min", "q1", "median", "q3", "max")


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

SENSOR_SUMMARY_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL}),
per AS (
  SELECT sensor, channel, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_missing,
         count(value) AS count, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, max(value) AS max
  FROM grid GROUP BY sensor, channel)
SELECT sensor, channel, n_rows, n_missing, round_even(100.0 * n_missing / n_rows, 2) AS pct_missing,
       count, mean, std, min, q1, median, q3, max FROM per
UNION ALL
SELECT NULL, '__all__', sum(n_rows)::BIGINT, sum(n_missing)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM per
"""

MISSING_REPORT_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL}),
per AS (SELECT channel, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_missing FROM grid GROUP BY 1)
SELECT channel, n_missing, round_even(100.0 * n_missing / n, 2) AS pct,
       CAST(row_number() OVER (ORDER BY n_missing DESC, channel) AS INTEGER) AS rank
FROM per WHERE n_missing > 0
"""

CONSTANT_CHANNELS_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL})
SELECT channel, min(value) AS value FROM grid GROUP BY channel HAVING count(DISTINCT value) = 1
"""

IQR_OUTLIERS_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL}),
q AS (SELECT channel, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM grid WHERE value IS NOT NULL GROUP BY 1)
SELECT g.channel, q.q1, q.q3,
       count(*) FILTER (WHERE g.value < q.q1 - 1.5 * (q.q3 - q.q1) OR g.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM grid g JOIN q USING (channel) WHERE g.value IS NOT NULL
GROUP BY g.channel, q.q1, q.q3 HAVING n_outliers > 0
"""

CLASS_BALANCE_SQL = f"""
WITH grid AS ({SYNCHRONISE_SENSORS_SQL}),
meta AS ({RECORDING_METADATA_SQL}),
steps AS (SELECT DISTINCT recording_id, idx FROM grid)
SELECT 'label' AS dimension, m.label AS value, count(*) AS n_steps, count(DISTINCT s.recording_id) AS n_recordings
FROM steps s JOIN meta m USING (recording_id) GROUP BY m.label
UNION ALL
SELECT 'subject', m.subject, count(*), count(DISTINCT s.recording_id)
FROM steps s JOIN meta m USING (recording_id) GROUP BY m.subject
"""

SAMPLING_REPORT_SQL = f"""
WITH chosen AS ({CHOOSE_SENSOR_FILES_SQL}),
t AS (SELECT file_id, seconds_elapsed AS s FROM motion_readings UNION SELECT file_id, seconds_elapsed FROM orientation_readings
      UNION SELECT file_id, seconds_elapsed FROM heart_rate_readings),
g AS (SELECT file_id, s, s - lag(s) OVER (PARTITION BY file_id ORDER BY s) AS gap FROM t WHERE s IS NOT NULL AND NOT isnan(s))
SELECT c.recording_id, c.sensor, c.file_id, count(g.s) AS n_samples, min(g.s) AS start_s, max(g.s) AS end_s,
       CASE WHEN count(g.s) > 1 THEN (count(g.s) - 1) / (max(g.s) - min(g.s)) END AS measured_hz,
       k.rate_hz AS declared_hz, max(g.gap) AS longest_gap_s
FROM chosen c LEFT JOIN g USING (file_id) JOIN sensor_catalog k ON k.sensor = c.sensor
GROUP BY c.recording_id, c.sensor, c.file_id, k.rate_hz
"""

FILE_SUMMARY_SQL = f"""
WITH chosen AS ({CHOOSE_SENSOR_FILES_SQL}),
m AS (SELECT DISTINCT * FROM motion_readings), o AS (SELECT DISTINCT * FROM orientation_readings),
h AS (SELECT DISTINCT * FROM heart_rate_readings),
cells AS (
  SELECT file_id, 'seconds_elapsed' AS col, seconds_elapsed AS v FROM m UNION ALL
  SELECT file_id, 'z', z FROM m UNION ALL SELECT file_id, 'y', y FROM m UNION ALL SELECT file_id, 'x', x FROM m UNION ALL
  SELECT file_id, 'seconds_elapsed', seconds_elapsed FROM o UNION ALL
  SELECT file_id, 'yaw', yaw FROM o UNION ALL SELECT file_id, 'pitch', pitch FROM o UNION ALL
  SELECT file_id, 'roll', roll FROM o UNION ALL SELECT file_id, 'qx', qx FROM o UNION ALL
  SELECT file_id, 'qy', qy FROM o UNION ALL SELECT file_id, 'qz', qz FROM o UNION ALL SELECT file_id, 'qw', qw FROM o UNION ALL
  SELECT file_id, 'seconds_elapsed', seconds_elapsed FROM h UNION ALL SELECT file_id, 'bpm', bpm FROM h),
c AS (SELECT file_id, col, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM cells WHERE file_id IN (SELECT file_id FROM chosen))
SELECT c.file_id, k.sensor, c.col AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE c.v IS NULL OR isnan(c.v)) AS n_missing,
       avg(c.v) FILTER (WHERE NOT isnan(c.v)) AS mean,
       CASE WHEN count(c.v) FILTER (WHERE NOT isnan(c.v)) >= 2 THEN stddev_samp(c.v) FILTER (WHERE NOT isnan(c.v)) END AS std,
       min(c.v) FILTER (WHERE NOT isnan(c.v)) AS min,
       quantile_cont(c.v, 0.25) FILTER (WHERE NOT isnan(c.v)) AS q1,
       quantile_cont(c.v, 0.5) FILTER (WHERE NOT isnan(c.v)) AS median,
       quantile_cont(c.v, 0.75) FILTER (WHERE NOT isnan(c.v)) AS q3,
       max(c.v) FILTER (WHERE NOT isnan(c.v)) AS max
FROM c JOIN chosen k USING (file_id)
GROUP BY c.file_id, k.sensor, c.col
"""
