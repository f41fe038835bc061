"""Labels for recordings that have none, learnt from those that have one."""

import os

import pytest
from pyspark.sql import functions as F

from sensorgrid.operators.features import recording_segments
from sensorgrid.operators.grid import build_grid
from sensorgrid.operators.models import ForestSettings
from sensorgrid.operators.windows import WindowConfig, anchor_windows
from sensorgrid.plans import jobs
from sensorgrid.plans.queries import raw_tables
from sensorgrid.session import scratch_path
from sensorgrid.sources.files import recording_metadata


@pytest.fixture(scope="module")
def tables(spark):
    return raw_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_every_window_of_unlabelled_recordings_gets_a_label(spark, tables):
    folder = scratch_path(spark, "new-labels-test")
    out = jobs.label_new_recordings(tables, folder, forest=ForestSettings(trees=5, depth=3)).toPandas()
    unlabelled = {r["recording_id"] for r in recording_metadata(tables["recordings"]).where("label IS NULL").collect()}
    # With an invented label, the same recordings go through the ordinary grid.
    relabelled = tables["recordings"].withColumn(
        "dir_path", F.when(F.col("recording_id").isin(unlabelled), F.lit("raw/HARD/x")).otherwise(F.col("dir_path"))
    )
    segments = recording_segments(build_grid(tables | {"recordings": relabelled})).where(F.col("recording_id").isin(unlabelled))
    windows = anchor_windows(segments, ["recording_id"], *WindowConfig().anchor())
    expected = {(r["recording_id"], r["window_id"]) for r in windows.collect()}
    assert expected and set(zip(out["recording_id"], out["window_id"])) == expected
    assert len(out) == len(expected)
    for row in out.itertuples():
        assert sum(row.probability) == pytest.approx(1, abs=1e-9)
        assert row.predicted == ["HARD", "SILENCE", "SOFT"][list(row.probability).index(max(row.probability))]
    for _, rows in out.groupby("recording_id"):
        assert set(rows["recording_label"]) == {rows["predicted"].mode().min()}
    assert spark.read.parquet(f"{folder}/cv_results").where("kind = 'mean'").count() == 1


def test_nothing_to_label(spark, tables):
    labelled = tables["recordings"].withColumn("dir_path", F.lit("raw/SOFT/ann_1"))
    out = jobs.label_new_recordings(tables | {"recordings": labelled}, scratch_path(spark, "no-labels-test"))
    assert out.count() == 0
    assert out.columns == ["recording_id", "window_id", "subject", "predicted", "probability", "recording_label"]
