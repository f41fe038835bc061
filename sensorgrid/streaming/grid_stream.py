"""The 100 ms grid and its window features, kept current from streams of reading rows.

Reading rows arrive in ``received_at`` order; a row may belong to a bucket
whose neighbours arrived days earlier.  The reading tables are unioned into one
Structured Streaming query:

* every micro-batch keeps its distinct rows that no earlier batch has stored for
  the same files, in ``rows/batch_id=<n>``, so repeats count once and a row is
  taken however late it comes;
* every micro-batch is reduced to per-bucket partial sums and counts and
  written to ``partials/<table>/batch_id=<n>`` with dynamic partition
  overwrite, so a batch replayed after a restart replaces its own output and
  is never counted twice, while the streaming checkpoint guarantees no batch
  is skipped;
* bucket means are the sums of all partials divided by their counts, so a
  late row simply adds to its bucket whenever it arrives — no bucket is ever
  closed.

``refresh`` callbacks let a caller recompute derived tables (window features)
for just the recordings a batch touched.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorgrid.operators import features as FE
from sensorgrid.operators import grid as G
from sensorgrid.operators.windows import WindowConfig
from sensorgrid.sources.files import choose_sensor_files, unpivot_values
from sensorgrid.sources.tables import READING_LAYOUTS


def _partial_sums(rows: DataFrame, value_cols: list[str], step_us: int) -> DataFrame:
    t_us = F.round(F.col("seconds_elapsed") * F.lit(1_000_000.0)).cast("bigint")
    keyed = rows.where(F.col("seconds_elapsed").isNotNull()).withColumn("idx", F.floor(t_us / F.lit(step_us)).cast("bigint"))
    ok = {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in value_cols}
    aggs = []
    for c in value_cols:
        aggs += [F.sum(ok[c]).alias(f"{c}__sum"), F.count(ok[c]).alias(f"{c}__n")]
    return keyed.groupBy("file_id", "idx").agg(*aggs)


def _arrivals(stream: DataFrame, table: str, value_cols: list[str]) -> DataFrame:
    """One reading stream in the common arrival shape: table name and values as an array."""
    vals = F.array(*[F.col(c).cast("double") for c in value_cols])
    return stream.select("file_id", "time", "seconds_elapsed", "received_at", F.lit(table).alias("table"), vals.alias("vals"))


def _store_new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the batch's distinct rows that no other batch has stored, and return them."""
    spark = batch.sparkSession
    schema = StructType([*batch.schema.fields, StructField("batch_id", LongType())])
    new = batch.distinct()
    try:
        others = spark.read.schema(schema).parquet(path).where(F.col("batch_id") != batch_id).drop("batch_id")
        files = F.broadcast(batch.select("file_id").distinct())  # a join by file would put a long file's rows in one task
        new = batch.subtract(others.join(files, "file_id", "left_semi").select(batch.columns))
    except AnalysisException:  # nothing is stored yet
        pass
    (new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") == batch_id).drop("batch_id")


def run_reading_stream(streams: dict[str, DataFrame], state_dir: str, refresh: Callable[[DataFrame], None] | None = None,
                       step_us: int = G.STEP_US, available_now: bool = True):
    """Run all reading streams as one query into per-batch bucket partials under ``state_dir``.

    The tables are unioned in one arrival shape, so a micro-batch covers every
    table and ``refresh`` runs once per batch.  With ``available_now`` the
    query processes everything that has arrived and stops; otherwise the
    running query is returned.
    """
    tables = [t for t in READING_LAYOUTS if t in streams]
    arrivals = None
    for t in tables:
        part = _arrivals(streams[t], t, READING_LAYOUTS[t])
        arrivals = part if arrivals is None else arrivals.unionByName(part)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _store_new_rows(batch, batch_id, os.path.join(state_dir, "rows"))
        for t in tables:
            cols = READING_LAYOUTS[t]
            rows = batch.where(F.col("table") == t).select("file_id", "seconds_elapsed", *[F.col("vals")[i].alias(c) for i, c in enumerate(cols)])
            partial = _partial_sums(rows, cols, step_us).withColumn("batch_id", F.lit(batch_id))
            (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(os.path.join(state_dir, "partials", t)))
        if refresh is not None:
            refresh(batch.select("file_id").distinct())

    writer = arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(state_dir, "checkpoints", "readings"))
    if not available_now:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def streamed_bucket_means(spark: SparkSession, state_dir: str, chosen: DataFrame, step_us: int = G.STEP_US) -> DataFrame:
    """Bucket means of everything streamed so far, for the chosen files, as resampled grid rows."""
    parts = []
    for table, cols in READING_LAYOUTS.items():
        path = os.path.join(state_dir, "partials", table)
        try:
            partial = spark.read.parquet(path)
        except AnalysisException:  # this table's stream has produced nothing yet
            continue
        sums = partial.groupBy("file_id", "idx").agg(*[F.sum(f"{c}__{k}").alias(f"{c}__{k}") for c in cols for k in ("sum", "n")])
        means = sums.select("file_id", "idx", *[F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__sum") / F.col(f"{c}__n")).alias(c) for c in cols])
        wide = means.join(chosen.select("file_id", "recording_id", "sensor"), "file_id")
        parts.append(unpivot_values(wide, ["recording_id", "sensor", "idx"], cols))
    if not parts:
        return spark.createDataFrame([], "recording_id bigint, sensor string, channel string, idx bigint, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).select(*G.GRID_COLUMNS)


def stream_grid(spark: SparkSession, streams: dict[str, DataFrame], static: dict[str, DataFrame], state_dir: str,
                refresh: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Process the arrived reading rows and return the dense grid of everything seen so far.

    ``streams`` maps each reading table name to a streaming DataFrame of its
    rows; ``static`` holds the file listing, sensor catalog and recordings.
    """
    run_reading_stream(streams, state_dir, refresh)
    chosen = choose_sensor_files(static["sensor_files"], static["sensor_catalog"], static["recordings"])
    resampled = streamed_bucket_means(spark, state_dir, chosen).checkpoint()
    return G.synchronise(resampled)


def reading_streams(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> dict[str, DataFrame]:
    """File streams over ``<landing_dir>/<table>``: each new Parquet file is a batch of arrived rows."""
    out = {}
    for table in READING_LAYOUTS:
        path = os.path.join(landing_dir, table)
        schema = spark.read.parquet(path).schema
        out[table] = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return out


TIME_COLUMNS = ["recording_id", "window_id", "channel", "n", *FE.feature_names(("time",))]


def stream_window_features(spark: SparkSession, streams: dict[str, DataFrame], static: dict[str, DataFrame], state_dir: str,
                           cfg: WindowConfig = WindowConfig()) -> DataFrame:
    """Time-domain window features kept current as readings arrive.

    After each micro-batch, the recordings whose files it touched are rebuilt
    from all partials seen so far and their feature rows are replaced (dynamic
    partition overwrite by recording), so a late row recomputes its windows
    and no window is ever stored twice.
    """
    features_dir = os.path.join(state_dir, "features")
    chosen = choose_sensor_files(static["sensor_files"], static["sensor_catalog"], static["recordings"])

    def refresh(files: DataFrame) -> None:
        touched = chosen.join(files, "file_id", "left_semi").select("recording_id").distinct()
        resampled = streamed_bucket_means(spark, state_dir, chosen).join(F.broadcast(touched), "recording_id", "left_semi")
        feats = FE.window_features(G.synchronise(resampled), cfg=cfg, families=("time",)).select(*TIME_COLUMNS)
        (feats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("recording_id").parquet(features_dir))

    run_reading_stream(streams, state_dir, refresh)
    try:
        return spark.read.parquet(features_dir).select(*TIME_COLUMNS)
    except AnalysisException:  # nothing has arrived yet
        empty = FE.window_features(G.synchronise(streamed_bucket_means(spark, state_dir, chosen)), cfg=cfg, families=("time",))
        return empty.select(*TIME_COLUMNS).limit(0)
