"""A tree of raw CSV exports: columns are bound by cleaned header name, and bad values become nulls."""

import os
import re
import tempfile

import pytest

from sensorgrid.plans import jobs
from sensorgrid.session import scratch_path
from sensorgrid.sources.csv_files import export_tables

CATALOG = [
    ("Gyroscope", "phone", ["time", "seconds_elapsed", "z", "y", "x"]),
    ("HeartRate", "watch", ["time", "seconds_elapsed", "bpm"]),
]
# Made-up sensor exports for the test.
FILES = [
    ("raw/SOFT/ann_soft-1", 1, 10, "Gyroscope.csv", "﻿time,seconds_elapsed,z,y,x\n100,0.5,1.0,2.0,3.0\nbad,0.6,1.5,oops,3.5\n"),
    ("raw/SOFT/ann_soft-1", 1, 11, "HeartRate.csv", "note, bpm , seconds_elapsed,time\nx,61,-0.1,5\nx,61,-0.1,5\n,,0.1,6\n"),
    ("raw/misc/bob-1", 2, 12, "HeartRate.csv", "time,seconds_elapsed,bpm\n1,0.0,70\n"),
    ("raw/HARD/Jörg_x-1", 3, 13, "Gyroscope.csv", "time,seconds_elapsed,z,y\n300,1.0,4.0,5.0\n"),
    ("raw/HARD/Jörg_x-1", 3, 14, "HeartRate.csv", "\n"),
    ("raw/HARD/Jörg_x-1", 3, 15, "Barometer.csv", "time,seconds_elapsed,pressure\n1,0.0,70\n"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "sensor string, device string, required_columns array<string>")


@pytest.fixture(scope="module")
def tree():
    root = tempfile.mkdtemp(prefix="csv-tree-test-")
    for path, recording, file, name, text in FILES:
        folders = {"dir_path": path.replace("/", "%2F"), "recording_id": recording, "file_id": file}
        folders |= {"modified_at": "2024-01-02 10%3A00%3A00", "file_name": name}
        folder = os.path.join(root, *[f"{k}={v}" for k, v in folders.items()])
        os.makedirs(folder)
        with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return root


def test_readings_are_bound_by_name(spark, tree, catalog):
    tables = export_tables(spark, tree, catalog, scratch_path(spark, "csv-listing"))
    listed = {r.file_id: r for r in tables["sensor_files"].collect()}
    assert set(listed) == {f[2] for f in FILES}
    assert listed[14].n_bytes == 0 and listed[10].n_bytes > 0 and listed[13].dir_path == "raw/HARD/Jörg_x-1"
    rows = lambda name: sorted((tuple(r) for r in tables[name].where("seconds_elapsed IS NOT NULL").collect()), key=str)
    assert rows("motion_readings") == [(10, 100, 0.5, 1.0, 2.0, 3.0), (10, None, 0.6, 1.5, None, 3.5), (13, 300, 1.0, 4.0, 5.0, None)]
    assert rows("heart_rate_readings") == [(11, 5, -0.1, 61.0), (11, 5, -0.1, 61.0), (11, 6, 0.1, None), (12, 1, 0.0, 70.0)]
    assert rows("orientation_readings") == []


def test_labelled_recordings_are_loaded_and_bad_files_set_aside(spark, tree, catalog):
    out = scratch_path(spark, "csv-ingest")
    got = jobs.ingest_csv_tree(spark, tree, catalog, out).where("value IS NOT NULL").collect()
    assert {(r.recording_id, r.subject, r.label) for r in got} == {(1, "ann", "SOFT")}
    assert {r.channel for r in got} == {"Gyroscope_x", "Gyroscope_y", "Gyroscope_z", "HeartRate_bpm"}
    reasons = {r.file_id: r.reason for r in spark.read.parquet(out + "/quarantine").collect()}
    assert reasons == {13: "missing columns: x", 14: "empty file"}


def test_a_missing_root_is_an_error(spark, catalog):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.ingest_csv_tree(spark, scratch_path(spark, "nowhere"), catalog, scratch_path(spark, "csv-ingest"))


def test_lines_meet_their_headers_without_a_shuffle(spark, tree, catalog):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a listing too large to broadcast by itself
    try:
        tables = export_tables(spark, tree, catalog, scratch_path(spark, "csv-headers"))
        plan = tables["heart_rate_readings"]._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"\w+Join", plan).group() == "BroadcastHashJoin"
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
