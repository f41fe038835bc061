"""Known answers worked out by hand or from the published formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sensorgrid.operators import clean
from sensorgrid.operators.profile import exact_quantiles


def _series(spark, values, recording=1, channel="A_x"):
    rows = [(recording, "A", channel, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "recording_id long, sensor string, channel string, idx long, value double")


def _values(df):
    return [r["value"] for r in df.orderBy("idx").collect()]


def test_moving_average_width_four_leans_back(spark):
    out = _values(clean.moving_average(_series(spark, [1, 2, 4, 8, 16]), k=4))
    assert out == pytest.approx([1.5, 2.333333, 3.75, 7.5, 9.333333], abs=1e-6)


def test_interpolate_and_forward_fill_known_answers(spark):
    assert _values(clean.interpolate_linear(_series(spark, [None, 1, None, 3, None]), max_gap=14)) == [None, 1, 2, 3, 3]
    assert _values(clean.forward_fill(_series(spark, [1, None, None, 4]), max_gap=1)) == [1, None, None, 4]


def test_savitzky_golay_on_the_grid_matches_numpy(spark):
    x = [2, 2, 5, 2, 1, 0, 1, 4, 9]
    out = _values(clean.savitzky_golay(_series(spark, x), length=5, order=2))
    assert out == pytest.approx([1.657143, 3.171429, 3.542857, 2.857143, 0.657143, 0.171429, 1, 4, 9], abs=1e-6)


def test_savitzky_golay_keeps_short_series_unfilled(spark):
    out = _values(clean.savitzky_golay(_series(spark, [1.0, None, 3.0]), length=5, order=2))
    assert out == [1.0, None, 3.0]


def test_results_do_not_depend_on_chunk_size(spark):
    rng = np.random.default_rng(7)
    vals = [None if rng.random() < 0.3 else float(v) for v in rng.normal(size=200)]
    vals[:5] = [None] * 5
    vals[-7:] = [None] * 7
    vals[50:70] = [None] * 20
    g = _series(spark, vals)
    for fn, kw in (
        (clean.fill_for_filter, {}),
        (clean.interpolate_linear, {"max_gap": 14}),
        (clean.forward_fill, {"max_gap": 14}),
        (clean.moving_average, {"k": 5}),
        (clean.moving_average, {"k": 4}),
        (clean.savitzky_golay, {"length": 11, "order": 3}),
    ):
        whole = _values(fn(g, chunk_steps=1 << 16, **kw))
        small = _values(fn(g, chunk_steps=7, **kw))
        assert whole == pytest.approx(small, abs=1e-9, nan_ok=True), fn.__name__
    runs_whole = sorted(map(tuple, clean.gap_runs(g, chunk_steps=1 << 16).collect()))
    runs_small = sorted(map(tuple, clean.gap_runs(g, chunk_steps=3).collect()))
    assert runs_whole == runs_small


def test_unknown_filter_is_an_error(spark):
    with pytest.raises(ValueError):
        clean.filter_channels(_series(spark, [1.0, 2.0]), ["A_x"], method="no_such_filter")


def test_sequence_windows_are_shifted_inside_the_segment(spark):
    from sensorgrid.operators import windows as W

    seg = spark.createDataFrame([(1, 0, 59)], "recording_id long, lo long, hi long")
    anchors = W.anchor_windows(seg, ["recording_id"], 23, 11).orderBy("window_id").collect()
    assert [r["start_idx"] for r in anchors] == [0, 11, 22, 33]
    for sensor, length, starts in (("A", 27, [0, 9, 20, 31]), ("WatchOrientation", 36, [0, 4, 15, 24])):
        sens = spark.createDataFrame([(1, sensor)], "recording_id long, sensor string")
        lengths = W.context_lengths(seg, sens, ["recording_id"], W.WindowConfig())
        ctx = W.context_windows(lengths, ["recording_id"], 23, 11).orderBy("window_id").collect()
        assert [r["start_idx"] for r in ctx] == starts and all(r["length"] == length for r in ctx)


def test_quantiles_are_right_where_many_values_are_equal(spark):
    rows = [("constant", 5.0)] * 4000 + [("mixed", float(i % 10)) for i in range(1000)]
    values = spark.createDataFrame(rows, "channel string, value double")
    got = {(r.channel, r.p): (r.q, r["count"]) for r in exact_quantiles(values, ["channel"], [0.0, 0.25, 0.5, 1.0], 8).collect()}
    assert {got["constant", p] for p in (0.0, 0.25, 0.5, 1.0)} == {(5.0, 4000)}
    assert [got["mixed", p][0] for p in (0.0, 0.25, 0.5, 1.0)] == [0.0, 2.0, 4.5, 9.0]
