"""The stored smoothed grid equals smoothing followed by interpolation wherever a window fits."""

import math

from sensorgrid.operators import clean
from sensorgrid.plans import jobs


def test_stored_smoothing_leaves_nothing_to_interpolate(spark, tmp_path):
    rows = [(1, "Accelerometer", "Accelerometer_x", i, None if i % 9 == 4 else math.sin(i / 5)) for i in range(60)]
    grid = spark.createDataFrame(rows, "recording_id bigint, sensor string, channel string, idx bigint, value double")
    cfg = jobs.FeatureConfig(filter_length=5)
    stored = {r.idx: r.value for r in jobs.store_smoothed(grid, str(tmp_path), cfg).collect()}
    smooth = clean.savitzky_golay(grid, 5, 1, keep_sensor=True)
    full = {r.idx: r.value for r in clean.interpolate_linear(smooth, keep_sensor=True).collect()}
    assert len(stored) == 60 and None not in stored.values()
    assert stored == full
