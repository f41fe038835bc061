"""Readings count once in their bucket, however late they arrive."""

import os
from datetime import datetime

from sensorgrid.session import scratch_path
from sensorgrid.streaming import grid_stream as GS

READING = "file_id bigint, time bigint, seconds_elapsed double, received_at timestamp, bpm double"


def test_a_backfill_months_late_is_taken_and_repeats_count_once(spark):
    run = scratch_path(spark, "late-readings")
    landing, state = os.path.join(run, "landing"), os.path.join(run, "state")
    june, january = datetime(2024, 6, 1), datetime(2024, 1, 1)
    first, late = (1, 0, 0.01, june, 60.0), (1, 1, 0.02, january, 90.0)
    batches = [[first, first], [(2, 0, 0.01, june, 70.0)], [(2, 1, 0.11, june, None)], [late, first], [late, (3, 0, 0.01, january, 50.0)]]
    for rows in batches:
        spark.createDataFrame(rows, READING).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(READING).parquet(landing)
        GS.run_reading_stream({"heart_rate_readings": stream}, state)
    chosen = spark.createDataFrame([(i, i, "HeartRate") for i in (1, 2, 3)], "file_id bigint, recording_id bigint, sensor string")
    got = {(r.recording_id, r.idx): r.value for r in GS.streamed_bucket_means(spark, state, chosen).collect()}
    assert got == {(1, 0): 75.0, (2, 0): 70.0, (3, 0): 50.0}
