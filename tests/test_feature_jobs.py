"""Feature builds by named steps, and selection by all selectors in turn."""

import numpy as np
import pandas as pd
import pytest

from sensorgrid.operators.features import CROSS_FEATURES, feature_names
from sensorgrid.plans import jobs
from sensorgrid.session import scratch_path


def labelled_windows():
    """Invented windows: ``signal`` follows the label, ``twice`` copies it, ``flat`` is constant, ``noise`` is random."""
    rng = np.random.default_rng(3)
    n = 240
    label = np.where(np.arange(n) % 2 == 0, "HARD", "SOFT")
    signal = np.where(label == "HARD", 5.0, -5.0) + rng.normal(size=n)
    return pd.DataFrame({
        "recording_id": np.arange(n) // 20, "window_id": np.arange(n) % 20, "subject": np.where(np.arange(n) < 60, "s01", "s02"),
        "label": label, "signal": signal, "twice": 2.1 * signal, "flat": 1.0, "noise": rng.normal(size=n),
    })


def test_custom_features_cover_magnitudes_and_pairs(spark):
    # Invented signals of a phone and a watch, with gaps.
    sensors, axes = ["Accelerometer", "WatchAccelerometer"], ["x", "y", "z"]
    rng = np.random.default_rng(5)
    values = [
        (1, sensor, f"{sensor}_{axis}", idx, None if rng.random() < 0.05 else float(scale * rng.normal()))
        for scale, sensor in zip([3.0, 9.0], sensors) for axis in axes for idx in range(150)
    ]
    tables = {
        "recordings": spark.createDataFrame([(1, "raw/SOFT/ann_SOFT-1")], "recording_id long, dir_path string"),
        "sensor_catalog": spark.createDataFrame(
            [(s, "phone", ["seconds_elapsed", *axes], "seconds_elapsed", 10.0) for s in sensors],
            "sensor string, device string, required_columns array<string>, time_column string, rate_hz double",
        ),
    }
    grid = spark.createDataFrame(values, "recording_id long, sensor string, channel string, idx long, value double")
    steps = jobs.CustomSteps("savitzky_golay", {"length": 11, "order": 3}, "ffill", families=("time",))
    folder = scratch_path(spark, "custom-test")
    keep_all = jobs.FeatureConfig(variance_threshold=-1.0, correlation_threshold=1.1)
    rows = jobs.custom_features(grid, tables, folder, steps, keep_all).toPandas()
    names = set(rows["feature"])
    assert names == {r["feature"] for r in spark.read.parquet(f"{folder}/kept_features").collect()}
    channels = [f"{sensor}_{axis}" for sensor in sensors for axis in [*axes, "magnitude"]]
    of_channels = {f"{channel}__{name}" for channel in channels for name in feature_names(("time",))}
    assert names == of_channels | {f"Accelerometer_vs_WatchAccelerometer__{name}" for name in CROSS_FEATURES}
    assert not rows.duplicated(["recording_id", "window_id", "feature"]).any()
    assert set(zip(rows["subject"], rows["label"])) == {("ann", "SOFT")}


@pytest.mark.parametrize("steps", [jobs.CustomSteps(smoothing="none such"), jobs.CustomSteps(imputer="none such")])
def test_unknown_steps_fail(spark, steps):
    grid = spark.createDataFrame([(1, "A", "A_x", 0, 1.0)], "recording_id long, sensor string, channel string, idx long, value double")
    with pytest.raises(ValueError, match="none such"):
        jobs.cleaned_grid(grid, ["A_x"], steps)
