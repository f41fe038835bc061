"""Whole jobs: each reads its inputs, writes its outputs under ``out_dir`` and returns its main table.

Jobs compose the operators; every output is written with Spark's Parquet
writer, and the returned table is read back from what was written, so the
result a caller sees is exactly what later jobs will read, and lineage stops
at the stored copy.

Feature selection is always fitted on training rows only and applied to test
rows unchanged, so test statistics never leak into the chosen features.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sensorgrid.functions.features import DEFAULT_BANDS
from sensorgrid.operators import clean as C
from sensorgrid.operators import features as FE
from sensorgrid.operators import grid as G
from sensorgrid.operators import impute as IM
from sensorgrid.operators import matrix as X
from sensorgrid.operators import metrics as M
from sensorgrid.operators import models as MD
from sensorgrid.operators import profile as P
from sensorgrid.operators import selection as SEL
from sensorgrid.operators import splits as SP
from sensorgrid.operators.windows import WindowConfig
from sensorgrid.sources import files as S
from sensorgrid.sources.csv_files import export_tables
from sensorgrid.sources.tables import catalog_rows

GRID_OUT = ["recording_id", "sensor", "channel", "idx", "value", "subject", "label"]
LONG_OUT = ["recording_id", "window_id", "subject", "label", "feature", "value"]


def write(frame: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``frame`` as Parquet at ``path`` (replacing it) and return the stored table."""
    writer = frame.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = frame.sparkSession.read.parquet(path)
    return stored.select(*frame.columns)


# -- ingest --------------------------------------------------------------------


def quarantine(sensor_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sensor files that are not loaded, each with its reason (empty, or the missing header columns)."""
    classified = S.classify_sensor_files(sensor_files, catalog).select("file_id", "status")
    validated = S.validate_sensor_headers(sensor_files, catalog)
    listing = sensor_files.select("file_id", "recording_id", "file_name")
    missing = S.rejected_files(validated).select(
        "file_id", "sensor", F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")).alias("reason")
    )
    empty = classified.where(F.col("status") == "empty").select("file_id", F.lit(None).cast("string").alias("sensor"), F.lit("empty file").alias("reason"))
    return listing.join(missing.unionByName(empty), "file_id").select("file_id", "recording_id", "file_name", "sensor", "reason")


def labelled_grid(grid: DataFrame, recordings: DataFrame) -> DataFrame:
    """Grid rows tagged with their recording's subject and label (unlabelled recordings dropped)."""
    meta = S.recording_metadata(recordings).where(F.col("label").isNotNull()).select("recording_id", "subject", "label")
    return grid.join(meta, "recording_id").select(*GRID_OUT)


def ingest(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Listed sensor files to a stored, labelled 100 ms grid.

    Writes ``quarantine`` (rejected files with reasons), ``grid`` partitioned
    by recording, and ``recordings`` (subject and label of each loaded
    recording).  Fails when no recording is loaded.  Rows are range
    partitioned on ``recording_id, idx`` before writing, so a very long
    recording is written by many tasks.
    """
    write(quarantine(tables["sensor_files"], tables["sensor_catalog"]), os.path.join(out_dir, "quarantine"))
    grid = labelled_grid(G.build_grid(tables), tables["recordings"])
    spread = grid.repartitionByRange("recording_id", "idx")
    stored = write(spread, os.path.join(out_dir, "grid"), ["recording_id"])
    recs = stored.select("recording_id", "subject", "label").distinct()
    write(recs, os.path.join(out_dir, "recordings"))
    return stored


def ingest_csv_tree(spark: SparkSession, root: str, catalog: DataFrame, out_dir: str) -> DataFrame:
    """A folder tree of raw CSV exports to the same stored outputs as ``ingest``, and the file ``listing``.

    Lines of a file that are equal in all columns count once.  Fails when ``root`` is missing or no recording is loaded.
    """
    return ingest(export_tables(spark, root, catalog, os.path.join(out_dir, "listing")), out_dir)


# -- profiling -----------------------------------------------------------------


def eda(grid: DataFrame, recordings: DataFrame, out_dir: str) -> DataFrame:
    """Profile the grid: writes the gap report, constant channels, outlier counts and class balance."""
    meta = S.recording_metadata(recordings)
    write(P.missing_report(grid), os.path.join(out_dir, "missing_report"))
    write(P.constant_channels(grid), os.path.join(out_dir, "constant_channels"))
    write(P.iqr_outliers(grid), os.path.join(out_dir, "iqr_outliers"))
    write(P.class_balance(grid, meta), os.path.join(out_dir, "class_balance"))
    return write(P.sensor_summary(grid), os.path.join(out_dir, "sensor_summary"))


# -- export --------------------------------------------------------------------


def export(matrix: DataFrame, grid: DataFrame, out_dir: str) -> DataFrame:
    """Write the feature matrix (keys and labels included) and the grid as plain Parquet; return the matrix read back."""
    write(grid, os.path.join(out_dir, "grid"))
    return write(matrix, os.path.join(out_dir, "feature_matrix"))


# -- feature matrices ----------------------------------------------------------


@dataclass(frozen=True)
class FeatureConfig:
    """Every setting of a feature build; its JSON form keys stored copies."""

    filter_length: int = 17
    filter_order: int = 1
    max_gap: int = C.MAX_GAP
    windows: WindowConfig = field(default_factory=WindowConfig)
    bands: tuple = tuple(DEFAULT_BANDS)
    variance_threshold: float = X.VARIANCE_THRESHOLD
    correlation_threshold: float = X.CORRELATION_THRESHOLD
    holdout: str = SP.HOLDOUT_SUBJECT

    def key(self) -> str:
        text = json.dumps(asdict(self), sort_keys=True, default=str)
        return hashlib.sha256(text.encode()).hexdigest()[:20]


def smoothed_grid(grid: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Fill every gap and smooth with Savitzky-Golay.

    Only series too short to smooth keep gaps.  Short gaps in them are
    interpolated when such a series can still hold a window.
    """
    smooth = C.savitzky_golay(grid, cfg.filter_length, cfg.filter_order, keep_sensor=True)
    if cfg.filter_length <= cfg.windows.anchor()[0]:
        return smooth
    return C.interpolate_linear(smooth, max_gap=cfg.max_gap, keep_sensor=True)


def store_smoothed(grid: DataFrame, out_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The smoothed grid written to ``smoothed``: segments, sensors and windows all read it."""
    return write(smoothed_grid(grid, cfg), os.path.join(out_dir, "smoothed"))


def long_window_features(grid: DataFrame, segments: DataFrame, keys: list[str], cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Every feature of every channel and anchor window, as ``<keys>, window_id, feature, value``."""
    names = FE.feature_names(bands=list(cfg.bands))
    wide = FE.window_features(grid, segments, keys, cfg.windows, bands=list(cfg.bands))
    return FE.long_features(wide, keys, names)


def _feature_order(names: list[str]) -> list[str]:
    """Features by channel, then by feature name."""
    return sorted(names, key=lambda f: tuple(f.split("__", 1)))


def fit_selection(long: DataFrame, keys: list[str], cfg: FeatureConfig = FeatureConfig(), order=_feature_order) -> list[str]:
    """Variance then correlation selection, fitted on the given (training) rows.

    Variance is one grouped aggregate on the long table; only the features it
    keeps are gathered per window for the pairwise correlations.
    Returns the kept names in the order that ``order`` gives them, by default by channel, then feature.
    """
    var = long.groupBy("feature").agg(F.var_pop(X.finite(F.col("value"))).alias("variance"))
    kept_var = order([r["feature"] for r in var.where(F.col("variance") > cfg.variance_threshold).collect()])
    if len(kept_var) < 2:
        return kept_var
    places = F.broadcast(_kept_table(long.sparkSession, kept_var))
    points = F.collect_list(F.struct("position", "value")).alias("points")
    windows = long.join(places, "feature").groupBy(*keys, "window_id").agg(points).select("points")
    windows = windows.persist(StorageLevel.MEMORY_AND_DISK)  # the correlations read it more than once
    kept = [kept_var[i] for i in X.uncorrelated(windows, len(kept_var), cfg.correlation_threshold)]
    windows.unpersist()
    return kept


def _kept_table(spark, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, position int")


def build_feature_matrix(grid: DataFrame, recordings: DataFrame, out_dir: str, cfg: FeatureConfig = FeatureConfig(),
                         smooth: DataFrame | None = None) -> DataFrame:
    """Grid to the stored, selected long feature matrix with subject and label.

    Writes ``smoothed`` (unless a stored ``smooth`` grid is given), ``kept_features``
    and ``matrix``; selection is fitted on all windows.
    """
    spark = grid.sparkSession
    meta = S.recording_metadata(recordings).where(F.col("label").isNotNull()).select("recording_id", "subject", "label")
    smooth = smooth if smooth is not None else store_smoothed(grid, out_dir, cfg)
    long = long_window_features(smooth, FE.recording_segments(smooth), ["recording_id"], cfg).checkpoint()
    kept = write(_kept_table(spark, fit_selection(long, ["recording_id"], cfg)), os.path.join(out_dir, "kept_features"))
    out = long.join(F.broadcast(kept.select("feature")), "feature").join(meta, "recording_id").select(*LONG_OUT)
    return write(out, os.path.join(out_dir, "matrix"))


@dataclass(frozen=True)
class CustomSteps:
    """The steps of a feature build, chosen by name."""

    smoothing: str = "moving_average"
    smoothing_settings: dict = field(default_factory=lambda: {"k": 5})
    imputer: str = "knn"
    imputer_settings: dict = field(default_factory=dict)
    families: tuple[str, ...] = FE.FAMILIES
    magnitudes: bool = True
    cross_sensor: bool = True


def _knn_with_sensor(grid: DataFrame, channels: list[str], **settings) -> DataFrame:
    filled = IM.knn_impute(grid, channels, **settings)
    return filled.withColumn("sensor", F.regexp_extract("channel", "^(.*)_", 1)).select("recording_id", "sensor", "channel", "idx", "value")


def cleaned_grid(grid: DataFrame, channels: list[str], steps: CustomSteps) -> DataFrame:
    """The grid smoothed by the filter, then filled by the imputer, that ``steps`` name; unknown names fail."""
    imputers = {
        "interpolate": lambda g, **settings: C.interpolate_linear(g, keep_sensor=True, **settings),
        "ffill": lambda g, **settings: C.forward_fill(g, keep_sensor=True, **settings),
        "knn": lambda g, **settings: _knn_with_sensor(g, channels, **settings),
    }
    if steps.imputer not in imputers:
        raise ValueError(f"unknown imputer {steps.imputer!r}; known: {sorted(imputers)}")
    smooth = C.filter_channels(grid, channels, steps.smoothing, **steps.smoothing_settings)
    return imputers[steps.imputer](smooth, **steps.imputer_settings)


def custom_features(grid: DataFrame, tables: dict[str, DataFrame], out_dir: str, steps: CustomSteps = CustomSteps(),
                    cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The selected long feature matrix, built by the named ``steps``.

    Magnitudes get the same features as other channels.  Phone and watch are compared by their magnitudes, as features
    ``<pair>__<name>``.  Writes ``cleaned``, ``kept_features`` and ``matrix``; selection is fitted on all windows.
    """
    keys = ["recording_id"]
    clean = cleaned_grid(grid, G.catalog_channels(tables["sensor_catalog"]), steps)
    clean = write(clean, os.path.join(out_dir, "cleaned"))
    segments = FE.recording_segments(clean)
    magnitudes = C.magnitude_channels(clean, C.motion_sensors(catalog_rows(tables["sensor_catalog"])))
    series = clean.unionByName(magnitudes) if steps.magnitudes else clean
    wide = FE.window_features(series, segments, keys, cfg.windows, steps.families, bands=list(cfg.bands))
    long = FE.long_features(wide, keys, FE.feature_names(steps.families, list(cfg.bands)))
    if steps.cross_sensor:
        pairs = FE.cross_sensor_features(magnitudes, segments, keys, cfg.windows).withColumnRenamed("pair", "channel")
        long = long.unionByName(FE.long_features(pairs, keys, FE.CROSS_FEATURES))
    long = long.checkpoint()
    kept = write(_kept_table(grid.sparkSession, fit_selection(long, keys, cfg, sorted)), os.path.join(out_dir, "kept_features"))
    meta = S.recording_metadata(tables["recordings"]).select("recording_id", "subject", "label")
    out = long.join(F.broadcast(kept.select("feature")), "feature").join(meta, "recording_id").select(*LONG_OUT)
    return write(out, os.path.join(out_dir, "matrix"))


def select_features(matrix: DataFrame, out_dir: str, holdout: str = SP.HOLDOUT_SUBJECT,
                    shadows: SEL.ShadowSettings = SEL.ShadowSettings()) -> DataFrame:
    """All selectors in turn on the windows of every participant but ``holdout``; says which selector dropped each feature.

    Writes ``kept_features`` and the reduced matrices ``train`` and ``test``.
    """
    held_out = F.col("subject") == F.lit(holdout)
    cols = X.feature_columns(matrix)
    chain = write(SEL.selection_chain(matrix.where(~held_out), SEL.SELECTORS, cols, shadows=shadows), os.path.join(out_dir, "selection"))
    kept = X.kept_names(chain, cols)
    write(_kept_table(matrix.sparkSession, kept), os.path.join(out_dir, "kept_features"))
    reduced = X.apply_feature_mask(matrix, kept)
    write(reduced.where(~held_out), os.path.join(out_dir, "train"))
    write(reduced.where(held_out), os.path.join(out_dir, "test"))
    return chain


def _split_features(long: DataFrame, keys: list[str], out_dir: str, cols: list[str], cfg: FeatureConfig) -> DataFrame:
    """Fit selection on ``split = 'train'`` rows, keep the same features on test, write both sides."""
    spark = long.sparkSession
    kept = write(_kept_table(spark, fit_selection(long.where(F.col("split") == "train"), keys, cfg)), os.path.join(out_dir, "kept_features"))
    out = long.join(F.broadcast(kept.select("feature")), "feature").select(*cols).checkpoint()
    write(out.where(F.col("split") == "train"), os.path.join(out_dir, "train"))
    write(out.where(F.col("split") == "test"), os.path.join(out_dir, "test"))
    return spark.read.parquet(os.path.join(out_dir, "train")).unionByName(spark.read.parquet(os.path.join(out_dir, "test"))).select(*cols)


def subject_holdout_features(grid: DataFrame, recordings: DataFrame, out_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Train/test feature matrix with one participant held out; windows never cross recordings."""
    split = SP.split_by_subject(S.recording_metadata(recordings), cfg.holdout)
    smooth = store_smoothed(grid, out_dir, cfg)
    long = long_window_features(smooth, FE.recording_segments(smooth), ["recording_id"], cfg).join(split, "recording_id")
    cols = ["recording_id", "window_id", "split", "subject", "label", "feature", "value"]
    return _split_features(long.checkpoint(), ["recording_id"], out_dir, cols, cfg)


def _block_features(grid: DataFrame, blocks: DataFrame, recordings: DataFrame, out_dir: str, cfg: FeatureConfig) -> DataFrame:
    meta = S.recording_metadata(recordings).select("recording_id", "subject", "label")
    smooth = store_smoothed(grid, out_dir, cfg)
    keys = ["recording_id", "block"]
    long = long_window_features(smooth, SP.block_segments(blocks), keys, cfg)
    long = long.join(blocks.select("recording_id", "block", "split"), keys).join(meta, "recording_id")
    cols = ["recording_id", "block", "window_id", "split", "subject", "label", "feature", "value"]
    return _split_features(long.checkpoint(), keys, out_dir, cols, cfg)


def block_split_features(grid: DataFrame, recordings: DataFrame, out_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Train/test features on time blocks: smoothing on whole recordings, windows inside each block alone."""
    w, s = cfg.windows.anchor()
    blocks = SP.time_blocks(SP.recording_spans(grid), w, s)
    return _block_features(grid, blocks, recordings, out_dir, cfg)


def within_subject_block_features(grid: DataFrame, recordings: DataFrame, out_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """As ``block_split_features`` over the blocks of participants with enough grid steps."""
    w, s = cfg.windows.anchor()
    blocks = SP.split_within_subject(SP.recording_spans(grid), S.recording_metadata(recordings), w, s)
    return _block_features(grid, blocks, recordings, out_dir, cfg)


# -- stored feature tables -------------------------------------------------------


def input_listing_key(sensor_files: DataFrame) -> str:
    """Digest of the file listing (file ids and modification times)."""
    return X.content_fingerprint(sensor_files.select("file_id", "modified_at"))


def materialize_features(tables: dict[str, DataFrame], store_root: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The feature matrix of ``cfg`` over ``tables``, reused from ``store_root`` when already stored.

    The stored copy lives under a key of the whole configuration and the input
    listing, in ``train`` and ``test`` parts (split by the hold-out subject)
    plus a manifest written last.  A copy without its manifest, or whose
    parts do not hold the row counts the manifest records, counts as absent
    and is rebuilt.
    """
    spark = tables["sensor_files"].sparkSession
    path = os.path.join(store_root, f"features-{cfg.key()}-{input_listing_key(tables['sensor_files'])}")
    stored = _read_complete(spark, path)
    if stored is not None:
        return stored
    grid = G.build_grid(tables)
    built = build_feature_matrix(grid, tables["recordings"], os.path.join(path, "build"), cfg)
    test = F.col("subject") == F.lit(cfg.holdout)
    n_train = write(built.where(~test), os.path.join(path, "train")).count()
    n_test = write(built.where(test), os.path.join(path, "test")).count()
    manifest = spark.createDataFrame([(cfg.key(), n_train, n_test)], "config string, n_train bigint, n_test bigint")
    write(manifest.coalesce(1), os.path.join(path, "manifest"))
    return _read_complete(spark, path)


def _read_complete(spark, path: str) -> DataFrame | None:
    try:
        m = spark.read.parquet(os.path.join(path, "manifest")).first()
        train = spark.read.parquet(os.path.join(path, "train")).select(*LONG_OUT)
        test = spark.read.parquet(os.path.join(path, "test")).select(*LONG_OUT)
    except AnalysisException:  # a part is missing: the copy is incomplete
        return None
    if m is None or train.count() != m["n_train"] or test.count() != m["n_test"]:
        return None
    return train.unionByName(test)


# -- training and evaluation ------------------------------------------------------

EVAL_MODELS = ["random_forest", "boosted_trees"]


def classical_evaluation(matrix: DataFrame, out_dir: str, holdout: str = SP.HOLDOUT_SUBJECT, models: list[str] = EVAL_MODELS) -> DataFrame:
    """Hold out a participant, select features on the rest, cross-validate, refit and report on the hold-out.

    Writes ``excluded_features`` (columns with missing or infinite training
    values), ``kept_features``, ``cv_results`` and ``predictions``; returns the
    classification report of the held-out participant per model.  The refits run
    while the models are cross-validated.
    """
    spark = matrix.sparkSession
    cols = X.feature_columns(matrix)
    train = matrix.where(F.col("subject") != F.lit(holdout))
    test = matrix.where(F.col("subject") == F.lit(holdout))
    report = X.validate_features(train, cols)
    excluded = write(report.where(~F.col("valid")), os.path.join(out_dir, "excluded_features"))
    bad = {r["feature"] for r in excluded.select("feature").collect()}
    valid_cols = [c for c in cols if c not in bad]
    chain = SEL.selection_chain(train, ["variance", "correlation"], valid_cols)
    kept = [r["feature"] for r in write(chain.where("kept"), os.path.join(out_dir, "kept_features")).collect()]
    kept = [c for c in valid_cols if c in set(kept)]
    train_m = X.apply_feature_mask(train, kept)
    test_m = MD.usable_rows(X.apply_feature_mask(test, kept), kept)
    codes = X.encode_labels(train_m)
    X.check_labels(test_m, codes)
    folds = X.assign_folds(train_m)

    def cross_validate():
        return write(MD.grouped_cv(train_m, folds, None, kept, models), os.path.join(out_dir, "cv_results"))

    def refit(name):
        def run():
            p = MD.random_forest(train_m, test_m, kept)[0] if name == "random_forest" else MD.boosted_trees(train_m, test_m, kept)
            return p.withColumn("model", F.lit(name)).withColumn("split", F.lit("test"))
        return run

    preds = MD.run_parallel([cross_validate, *[refit(name) for name in models]])[1:]
    all_preds = preds[0]
    for p in preds[1:]:
        all_preds = all_preds.unionByName(p)
    stored = write(all_preds.select("model", "split", "recording_id", "window_id", "label", "predicted", "probability"),
                   os.path.join(out_dir, "predictions"))
    return M.classification_report(stored)


# -- labels for new recordings ------------------------------------------------------

NEW_LABELS_SCHEMA = "recording_id bigint, window_id int, subject string, predicted string, probability array<double>, recording_label string"


def window_vectors(wide: DataFrame, channels: list[str], names: list[str]) -> DataFrame:
    """One vector ``values`` per window with the features ``names`` of each channel in turn, missing ones marked."""
    marked = F.array(*[F.coalesce(X.finite(F.col(n).cast("double")), F.lit(MISSING_VALUE)) for n in names])
    absent = F.array_repeat(F.lit(MISSING_VALUE), len(names))
    keys = ["recording_id", "window_id"]
    by_channel = wide.select(*keys, "channel", marked.alias("marked")).groupBy(*keys).pivot("channel", channels).agg(F.first("marked"))
    return by_channel.select(*keys, array_to_vector(F.concat(*[F.coalesce(F.col(c), absent) for c in channels])).alias("values"))


def label_new_recordings(tables: dict[str, DataFrame], out_dir: str, cfg: FeatureConfig = FeatureConfig(),
                         forest: MD.ForestSettings = MD.ForestSettings()) -> DataFrame:
    """Predict the activity in every window of the recordings without a label, from all windows of those with one.

    Recordings differ in their sensors; a forest takes features that a window lacks as marked values, so no window is
    left out.  Each recording also gets its most frequent prediction, ties to the first in the alphabet.  Writes
    ``windows`` (feature vectors), ``new_labels`` and, given two labelled participants or more, ``cv_results``:
    accuracy and weighted F1 on labelled recordings, cross-validated by participant.  Fails when there are windows to
    label but none to learn from.
    """
    spark = tables["recordings"].sparkSession
    meta = S.recording_metadata(tables["recordings"]).select("recording_id", "subject", "label")
    nothing = spark.createDataFrame([], NEW_LABELS_SCHEMA)
    if meta.where("label IS NULL").isEmpty():
        return nothing
    wide = FE.window_features(G.build_grid(tables, unlabelled=True), cfg=cfg.windows, bands=list(cfg.bands))
    values = window_vectors(wide, G.catalog_channels(tables["sensor_catalog"]), FE.feature_names(bands=list(cfg.bands)))
    windows = write(values.join(meta, "recording_id"), os.path.join(out_dir, "windows"))
    known, new = windows.where("label IS NOT NULL"), windows.where("label IS NULL")
    if new.isEmpty():
        return nothing
    if known.isEmpty():
        raise ValueError("no labelled recording has a window to learn from")
    if known.select("subject").distinct().count() >= 2:
        write(MD.grouped_cv(known, X.assign_folds(known), None, ["values"], ["random_forest"]), os.path.join(out_dir, "cv_results"))
    predicted = MD.random_forest(known, new, ["values"], forest)[0].drop("label").checkpoint()
    of_recording = predicted.groupBy("recording_id").agg(F.mode("predicted", True).alias("recording_label"))
    out = predicted.join(of_recording, "recording_id").join(meta.drop("label"), "recording_id")
    return write(out.select("recording_id", "window_id", "subject", "predicted", "probability", "recording_label"),
                 os.path.join(out_dir, "new_labels"))


# -- comparison of split kinds, class subsets and models ---------------------------

SPLIT_KINDS = ["subject", "stratified"]
CLASS_SUBSETS = [["HARD", "SILENCE", "SOFT"], ["HARD", "SOFT"], ["HARD", "SILENCE"], ["SILENCE", "SOFT"]]
COMPARE_SCHEMA = "split_kind string, classes string, model string, n_train bigint, n_test bigint, accuracy double, f1_weighted double"


def comparison_grid(matrix: DataFrame, holdout: str = SP.HOLDOUT_SUBJECT, models: list[str] = EVAL_MODELS,
                    subsets: list[list[str]] = CLASS_SUBSETS, seed: int = X.SEED) -> DataFrame:
    """Score every split kind × class subset × model, then pivot the models side by side.

    Split kinds: ``subject`` (the hold-out participant is test) and
    ``stratified`` (seeded 20 % per class).  A configuration whose training
    rows hold fewer than two classes, or whose test side is empty, has null
    scores.  Returns one row per (split kind, class subset) with each model's
    accuracy and weighted F1, the F1 difference (second model minus first),
    the better model, and ``best`` on the configuration with the top F1.
    The 16 fits run as concurrent Spark jobs.
    """
    spark = matrix.sparkSession
    cols = X.feature_columns(matrix)
    rows = MD.usable_rows(matrix, cols)
    strat = X.split_stratified(rows, seed=seed).select("recording_id", "window_id", F.col("split").alias("strat_split"))
    base = rows.join(strat, ["recording_id", "window_id"]).persist()

    def task(kind: str, subset: list[str], model: str):
        def run():
            sub = X.class_subset(base, subset)
            if kind == "subject":
                train, test = sub.where(F.col("subject") != F.lit(holdout)), sub.where(F.col("subject") == F.lit(holdout))
            else:
                train, test = sub.where(F.col("strat_split") == "train"), sub.where(F.col("strat_split") == "test")
            n_train, n_test = train.count(), test.count()
            acc = f1 = None
            if n_test > 0 and train.select("label").distinct().count() >= 2:
                if model == "random_forest":
                    preds = MD.random_forest(train, test, cols)[0]
                else:
                    preds = MD.boosted_trees(train, test, cols)
                acc, f1 = MD.score(preds)
            return (kind, ",".join(subset), model, n_train, n_test, acc, f1)
        return run

    tasks = [task(k, sub, m) for k in SPLIT_KINDS for sub in subsets for m in models]
    long = spark.createDataFrame(MD.run_parallel(tasks), COMPARE_SCHEMA)
    base.unpersist()
    wide = long.groupBy("split_kind", "classes").pivot("model", models).agg(
        F.first("accuracy").alias("accuracy"), F.first("f1_weighted").alias("f1")
    )
    first, second = models[0], models[-1]
    top = F.greatest(*[F.col(f"{m}_f1") for m in models])
    better = F.when(F.col(f"{second}_f1") > F.col(f"{first}_f1"), F.lit(second)).when(F.col(f"{first}_f1").isNotNull(), F.lit(first))
    order = Window.orderBy(F.desc_nulls_last("top_f1"), "split_kind", "classes")
    out = wide.withColumn("f1_difference", F.col(f"{second}_f1") - F.col(f"{first}_f1")).withColumn("best_model", better)
    out = out.withColumn("top_f1", top).withColumn("best", (F.row_number().over(order) == 1) & F.col("top_f1").isNotNull())
    return out.drop("top_f1")


# -- search over preprocessing settings -----------------------------------------------

PREPROCESSING_SPACE = {
    "filter_length": [11, 17, 21],
    "filter_order": [1, 2, 3],
    "window_s": [2.315, 3.0, 4.0],
    "variance_threshold": [0.001, 0.01],
    "correlation_threshold": [0.9, 0.95],
}


def preprocessing_candidates(n: int, seed: int = MD.SEED) -> list[dict]:
    """Seeded draws of cleaning, window and selection settings, identical on every run."""
    import random

    rng = random.Random(seed)
    return [{k: rng.choice(v) for k, v in PREPROCESSING_SPACE.items()} for _ in range(n)]


def candidate_config(params: dict) -> FeatureConfig:
    return FeatureConfig(
        filter_length=params["filter_length"], filter_order=params["filter_order"],
        windows=WindowConfig(size_s=params["window_s"]),
        variance_threshold=params["variance_threshold"], correlation_threshold=params["correlation_threshold"],
    )


def wide_matrix(long: DataFrame, features: list[str]) -> DataFrame:
    """Long ``feature, value`` rows pivoted to one row per window (explicit feature names)."""
    return long.groupBy("recording_id", "window_id", "subject", "label").pivot("feature", features).agg(F.first("value"))


# Stands for a missing feature value; far below any real one, so a tree can split on it.
MISSING_VALUE = -1e12


def mark_missing(matrix: DataFrame, features: list[str]) -> DataFrame:
    """Null, NaN and infinite feature values replaced by ``MISSING_VALUE``, so that trees can use every row and feature."""
    return matrix.withColumns({f: F.coalesce(X.finite(F.col(f)), F.lit(MISSING_VALUE)) for f in features})


def tune_preprocessing(grid: DataFrame, recordings: DataFrame, out_dir: str, trials: int = 4, seed: int = MD.SEED,
                       store: MD.TrialStore | None = None) -> DataFrame:
    """Score each settings candidate by participant-grouped cross-validated weighted F1 of a forest.

    Every candidate rebuilds windows, features and selection; candidates with
    the same filter share one smoothed grid.  Finished candidates are kept in ``store`` and reused.  All
    selected features and all windows take part, with missing values marked.
    """
    spark = grid.sparkSession
    done = store.load() if store else {}
    results = []
    smoothed: dict[tuple, DataFrame] = {}
    for t, params in enumerate(preprocessing_candidates(trials, seed)):
        text = json.dumps(params, sort_keys=True)
        if t in done and done[t][1] == text:
            results.append(done[t])
            continue
        same = next((r for r in results if r[1] == text), None)
        if same:  # drawn before: the same settings have the same score
            results.append((t, *same[1:]))
            continue
        cfg = candidate_config(params)
        folder = os.path.join(out_dir, f"candidate={t}")
        smoothing = (cfg.filter_length, cfg.filter_order, cfg.filter_length <= cfg.windows.anchor()[0])
        if smoothing not in smoothed:
            smoothed[smoothing] = store_smoothed(grid, folder, cfg)
        long = build_feature_matrix(grid, recordings, folder, cfg, smoothed[smoothing])
        features = sorted(r["feature"] for r in long.select("feature").distinct().collect())
        wide = wide_matrix(long, features).persist()
        rows = mark_missing(wide, features)
        mean_f1 = None
        if features and rows.select("subject").distinct().count() >= 2:
            cv = MD.grouped_cv(rows, X.assign_folds(rows), None, features, ["random_forest"])
            mean = cv.where(F.col("kind") == "mean").first()
            mean_f1 = float(mean["f1_weighted"]) if mean else None
        res = (t, text, mean_f1)
        wide.unpersist()
        if store:
            store.save(res)
        results.append(res)
    best = max((r for r in results if r[2] is not None), key=lambda r: (r[2], -r[0]), default=(None,))[0]
    return spark.createDataFrame([(t, p, f, t == best) for t, p, f in results], "trial_number int, params string, mean_f1 double, best boolean")


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

INGEST_JOB_SQL = f"""
WITH grid AS ({G.SYNCHRONISE_SENSORS_SQL}), meta AS ({S.RECORDING_METADATA_SQL})
SELECT g.recording_id, g.sensor, g.channel, g.idx, g.value, m.subject, m.label
FROM grid g JOIN meta m USING (recording_id) WHERE m.label IS NOT NULL
"""

EDA_JOB_SQL = P.SENSOR_SUMMARY_SQL

EXPORT_TABLES_SQL = "SELECT * FROM feature_matrix"
