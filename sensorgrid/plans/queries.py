"""Named queries over a folder of stored tables.

Each function takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a lazy DataFrame; nothing is collected.  They are the
entry points a data team schedules; the operators they compose live in
``sensorgrid.operators`` and ``sensorgrid.sources``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.operators import clean as C
from sensorgrid.operators import features as FE
from sensorgrid.operators import windows as W
from sensorgrid.operators.windows import WindowConfig
from sensorgrid.operators import grid as G
from sensorgrid.operators import impute as IM
from sensorgrid.operators import matrix as X
from sensorgrid.operators import models as MD
from sensorgrid.operators import trials as TR
from sensorgrid.operators import profile as P
from sensorgrid.operators import sequences as SQ
from sensorgrid.plans import jobs as J
from sensorgrid.sources import files as S
from sensorgrid.session import checkpoint_root, scratch_path
from sensorgrid.sources.tables import READING_LAYOUTS, catalog_rows, read_table

RAW_TABLES = [
    "recordings",
    "sensor_files",
    "sensor_catalog",
    "motion_readings",
    "orientation_readings",
    "heart_rate_readings",
]


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in RAW_TABLES}


# -- sources -----------------------------------------------------------------


def recording_metadata(spark: SparkSession, root: str) -> DataFrame:
    return S.recording_metadata(read_table(spark, root, "recordings"))


def classify_sensor_files(spark: SparkSession, root: str) -> DataFrame:
    return S.classify_sensor_files(read_table(spark, root, "sensor_files"), read_table(spark, root, "sensor_catalog"))


def validate_sensor_headers(spark: SparkSession, root: str) -> DataFrame:
    return S.validate_sensor_headers(read_table(spark, root, "sensor_files"), read_table(spark, root, "sensor_catalog"))


def choose_sensor_files(spark: SparkSession, root: str) -> DataFrame:
    t = raw_tables(spark, root)
    return S.choose_sensor_files(t["sensor_files"], t["sensor_catalog"], t["recordings"])


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    return S.load_readings(raw_tables(spark, root))


# -- grid --------------------------------------------------------------------


def resample_grid(spark: SparkSession, root: str) -> DataFrame:
    return G.resample_readings(raw_tables(spark, root))


def synchronise_sensors(spark: SparkSession, root: str) -> DataFrame:
    return grid(spark, root)


def widen_channels(spark: SparkSession, root: str) -> DataFrame:
    t = raw_tables(spark, root)
    return G.widen(grid(spark, root), G.catalog_channels(t["sensor_catalog"]))


def grid(spark: SparkSession, root: str) -> DataFrame:
    """The dense 100 ms grid of every labelled recording, materialised once."""
    checkpoint_root(spark)
    return G.build_grid(raw_tables(spark, root))


# -- cleaning ----------------------------------------------------------------


def fill_for_filter(spark: SparkSession, root: str) -> DataFrame:
    return C.fill_for_filter(grid(spark, root))


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    return C.moving_average(grid(spark, root), k=5)


def savitzky_golay(spark: SparkSession, root: str) -> DataFrame:
    return C.savitzky_golay(grid(spark, root), length=11, order=3)


def butterworth(spark: SparkSession, root: str) -> DataFrame:
    return C.butterworth(grid(spark, root), cutoff_hz=3.408, fs=10.0, order=4, kind="bandpass")


def filter_channels(spark: SparkSession, root: str) -> DataFrame:
    t = raw_tables(spark, root)
    g = grid(spark, root)
    sensors = {"Accelerometer", "WatchAccelerometer"}
    names = [c for c in G.catalog_channels(t["sensor_catalog"]) if c.rsplit("_", 1)[0] in sensors]
    return C.filter_channels(g, names, method="savitzky_golay").select("recording_id", "channel", "idx", "value")


def gap_runs(spark: SparkSession, root: str) -> DataFrame:
    return C.gap_runs(grid(spark, root), max_gap=14)


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    return C.interpolate_linear(grid(spark, root), max_gap=14)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return C.forward_fill(grid(spark, root), max_gap=14)


def magnitude_channels(spark: SparkSession, root: str) -> DataFrame:
    t = raw_tables(spark, root)
    g = grid(spark, root)
    return C.magnitude_channels(g, C.motion_sensors(catalog_rows(t["sensor_catalog"])))


# -- windows and features ----------------------------------------------------

WINDOWS = WindowConfig()


def anchor_windows(spark: SparkSession, root: str) -> DataFrame:
    w, s = WINDOWS.anchor()
    return W.anchor_windows(FE.recording_segments(grid(spark, root)), ["recording_id"], w, s)


def context_windows(spark: SparkSession, root: str) -> DataFrame:
    g = grid(spark, root)
    w, s = WINDOWS.anchor()
    sensors = g.select("recording_id", "sensor").distinct()
    lengths = W.context_lengths(FE.recording_segments(g), sensors, ["recording_id"], WINDOWS)
    return W.context_windows(lengths, ["recording_id"], w, s)


def _family(spark: SparkSession, root: str, family: str, with_n: bool) -> DataFrame:
    out = FE.window_features(grid(spark, root), cfg=WINDOWS, families=(family,))
    names = FE.feature_names((family,))
    return out.select("recording_id", "window_id", "channel", *(["n"] if with_n else []), *names)


def time_domain_features(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, "time", with_n=True)


def spectral_features(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, "spectral", with_n=False)


def statistical_features(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, "statistical", with_n=False)


def cross_sensor_features(spark: SparkSession, root: str) -> DataFrame:
    t = raw_tables(spark, root)
    g = grid(spark, root)
    mags = C.magnitude_channels(g, C.motion_sensors(catalog_rows(t["sensor_catalog"])))
    return FE.cross_sensor_features(mags, FE.recording_segments(g), ["recording_id"], WINDOWS)


def extract_features(spark: SparkSession, root: str) -> DataFrame:
    g = grid(spark, root)
    wide = FE.window_features(g, cfg=WINDOWS)
    long = FE.long_features(wide, ["recording_id"], FE.feature_names())
    meta = S.recording_metadata(read_table(spark, root, "recordings")).select("recording_id", "subject", "label")
    return long.join(meta, "recording_id").select("recording_id", "window_id", "subject", "label", "feature", "value")


# -- profiling ---------------------------------------------------------------


def sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.sensor_summary(grid(spark, root))


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_report(grid(spark, root))


def constant_channels(spark: SparkSession, root: str) -> DataFrame:
    return P.constant_channels(grid(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return P.iqr_outliers(grid(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return P.class_balance(grid(spark, root), recording_metadata(spark, root))


def approx_channel_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_channel_quantiles(grid(spark, root))


def sampling_report(spark: SparkSession, root: str) -> DataFrame:
    """How fast and how completely the sensor of every chosen file really sampled."""
    t = raw_tables(spark, root)
    chosen = S.choose_sensor_files(t["sensor_files"], t["sensor_catalog"], t["recordings"])
    times = [t[name].select("file_id", "seconds_elapsed") for name in READING_LAYOUTS]
    return P.sampling_report(reduce(DataFrame.unionByName, times), chosen, t["sensor_catalog"])


def file_summary(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    t = raw_tables(spark, root)
    chosen = S.choose_sensor_files(t["sensor_files"], t["sensor_catalog"], t["recordings"]).checkpoint()
    parts = [P.file_summary(S.chosen_file_rows(t[name], chosen), cols) for name, cols in READING_LAYOUTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- stored predictions ------------------------------------------------------


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_predictions")


# -- tuning trials -----------------------------------------------------------


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    return TR.best_trial(read_table(spark, root, "tuning_trials"))


def resume_study(spark: SparkSession, root: str) -> DataFrame:
    return TR.resume_study(read_table(spark, root, "tuning_trials"))


def trial_history(spark: SparkSession, root: str) -> DataFrame:
    return TR.trial_history(read_table(spark, root, "tuning_trials"))


def trial_params(spark: SparkSession, root: str) -> DataFrame:
    return TR.trial_params(read_table(spark, root, "tuning_trials"))


# -- feature matrix ----------------------------------------------------------

MASK = ["HeartRate_bpm__mean", "Accelerometer_x__std", "WatchAccelerometer_x__dominant_frequency", "not_a_feature"]
SUBSET = ["HARD", "SOFT"]
CHAIN = ["variance", "correlation", "no_such_method"]


def _matrix(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, root, "feature_matrix")


def _with_folds(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    folds = X.assign_folds(m).select("recording_id", "window_id", "fold")
    return m.join(folds, ["recording_id", "window_id"])


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    return X.validate_features(_matrix(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return X.correlation_matrix(_matrix(spark, root))


def select_variance(spark: SparkSession, root: str) -> DataFrame:
    return X.select_variance(_matrix(spark, root), threshold=0.01)


def select_correlation(spark: SparkSession, root: str) -> DataFrame:
    return X.select_correlation(_matrix(spark, root), threshold=0.95)


def apply_feature_mask(spark: SparkSession, root: str) -> DataFrame:
    return X.apply_feature_mask(_matrix(spark, root), MASK)


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    return X.encode_labels(_with_folds(spark, root).where("fold != 0"))


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    return X.assign_folds(_matrix(spark, root))


def class_subset(spark: SparkSession, root: str) -> DataFrame:
    return X.class_subset(_matrix(spark, root), SUBSET).select("recording_id", "window_id", "label")


def split_stratified(spark: SparkSession, root: str) -> DataFrame:
    return X.split_stratified(_matrix(spark, root), test_share=0.2, seed=42)


def build_sequences(spark: SparkSession, root: str) -> DataFrame:
    return X.build_sequences(_matrix(spark, root))


# -- models ------------------------------------------------------------------

HOLDOUT_SUBJECT = "s01"


def _fold_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    m = _with_folds(spark, root)
    cols = X.feature_columns(_matrix(spark, root))
    rows = MD.usable_rows(m, cols)
    return rows.where("fold != 0"), rows.where("fold = 0"), cols


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    train, test, cols = _fold_split(spark, root)
    return MD.random_forest(train, test, cols)[0]


def boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    train, test, cols = _fold_split(spark, root)
    return MD.boosted_trees(train, test, cols)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    train, test, cols = _fold_split(spark, root)
    _, model, _ = MD.random_forest(train, test, cols)
    return MD.importances(spark, model, cols)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    return MD.top_features(feature_importance(spark, root), 10)


def model_importances(spark: SparkSession, root: str) -> DataFrame:
    """What boosted trees and the linear model rely on, feature by feature."""
    m = _matrix(spark, root)
    cols = X.feature_columns(m)
    return MD.model_importances(MD.usable_rows(m, cols), cols, scratch_path(spark, "importances"))


def grouped_cv(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    cols = X.feature_columns(m)
    rows = MD.usable_rows(m, cols)
    train = rows.where(F.col("subject") != HOLDOUT_SUBJECT)
    holdout = rows.where(F.col("subject") == HOLDOUT_SUBJECT)
    folds = X.assign_folds(m.where(F.col("subject") != HOLDOUT_SUBJECT))
    return MD.grouped_cv(train, folds, holdout, cols, ["random_forest", "boosted_trees"])


def select_rfe(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    cols = X.feature_columns(m)
    kept = MD.select_rfe(MD.usable_rows(m, cols), cols, keep=10, trees=50)
    return spark.createDataFrame([(c,) for c in kept], "feature string")


def select_l1(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    cols = X.feature_columns(m)
    return MD.select_l1(MD.usable_rows(m, cols), cols, inverse_strength=0.1)


TUNING_TRIALS = 20
TUNING_SEED = 42


def tune_model(spark: SparkSession, root: str) -> DataFrame:
    """Random search over forest settings; finished trials are stored and reused after a stop."""
    m = _matrix(spark, root)
    cols = X.feature_columns(m)
    rows = MD.usable_rows(m, cols)
    study = f"tune_model-{TUNING_SEED}-{TUNING_TRIALS}-{X.content_fingerprint(m)}"
    store = MD.TrialStore(spark, os.path.join(checkpoint_root(spark), "trial-stores", study))
    return MD.tune_forest(rows, X.assign_folds(m), cols, trials=TUNING_TRIALS, seed=TUNING_SEED, store=store)


# -- splits --------------------------------------------------------------------


# -- whole jobs ------------------------------------------------------------------
# Each writes its outputs to a fresh folder under the session's checkpoint folder.


def ingest_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return J.ingest(raw_tables(spark, root), scratch_path(spark, "ingest"))


def eda_job(spark: SparkSession, root: str) -> DataFrame:
    return J.eda(grid(spark, root), read_table(spark, root, "recordings"), scratch_path(spark, "eda"))


def export_tables(spark: SparkSession, root: str) -> DataFrame:
    return J.export(_matrix(spark, root), grid(spark, root), scratch_path(spark, "export"))


def build_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return J.build_feature_matrix(grid(spark, root), read_table(spark, root, "recordings"), scratch_path(spark, "features"))


def custom_feature_job(spark: SparkSession, root: str) -> DataFrame:
    """Features of the moving averages, with gaps filled from similar time steps, magnitudes and phone-watch comparisons."""
    return J.custom_features(grid(spark, root), raw_tables(spark, root), scratch_path(spark, "custom-features"))


def select_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Which selector drops each feature, learnt without the held-out participant."""
    return J.select_features(_matrix(spark, root), scratch_path(spark, "selected-features"), HOLDOUT_SUBJECT)


def subject_holdout_features(spark: SparkSession, root: str) -> DataFrame:
    return J.subject_holdout_features(grid(spark, root), read_table(spark, root, "recordings"), scratch_path(spark, "holdout-features"))


def block_split_features(spark: SparkSession, root: str) -> DataFrame:
    return J.block_split_features(grid(spark, root), read_table(spark, root, "recordings"), scratch_path(spark, "block-features"))


def within_subject_block_features(spark: SparkSession, root: str) -> DataFrame:
    return J.within_subject_block_features(grid(spark, root), read_table(spark, root, "recordings"), scratch_path(spark, "within-features"))


def materialize_features(spark: SparkSession, root: str) -> DataFrame:
    store = os.path.join(checkpoint_root(spark), "feature-store")
    return J.materialize_features(raw_tables(spark, root), store)


def classical_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return J.classical_evaluation(_matrix(spark, root), scratch_path(spark, "evaluation"))


def label_new_recordings(spark: SparkSession, root: str) -> DataFrame:
    """The activity in every window of the recordings that nobody labelled."""
    return J.label_new_recordings(raw_tables(spark, root), scratch_path(spark, "new-labels"))


def knn_impute(spark: SparkSession, root: str) -> DataFrame:
    t = raw_tables(spark, root)
    return IM.knn_impute(grid(spark, root), G.catalog_channels(t["sensor_catalog"]))


# -- label-aware selection -----------------------------------------------------


# -- comparisons, sequences and preprocessing search -----------------------------


def comparison_grid(spark: SparkSession, root: str) -> DataFrame:
    return J.comparison_grid(_matrix(spark, root))


def score_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The activity in every window sequence, by the stored recurrent model."""
    model = SQ.load_lstm(read_table(spark, root, "sequence_model"), sorted(S.LABELS))
    return SQ.score_sequences(X.build_sequences(_matrix(spark, root)), model)


PREPROCESSING_TRIALS = 4


def tune_preprocessing(spark: SparkSession, root: str) -> DataFrame:
    g = grid(spark, root)
    recs = read_table(spark, root, "recordings")
    study = f"tune_preprocessing-{TUNING_SEED}-{PREPROCESSING_TRIALS}-{X.content_fingerprint(g)}"
    store = MD.TrialStore(spark, os.path.join(checkpoint_root(spark), "trial-stores", study))
    return J.tune_preprocessing(g, recs, scratch_path(spark, "preprocessing-search"), PREPROCESSING_TRIALS, TUNING_SEED, store)
