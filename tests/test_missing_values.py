from sensorgrid.plans import jobs


def test_missing_values_are_marked_and_no_row_is_lost(spark):
    rows = [(1, 0.5, 2.0), (2, None, 3.0), (3, float("nan"), float("inf")), (4, None, None)]
    matrix = spark.createDataFrame(rows, "window_id int, a double, b double")
    marked = {r.window_id: (r.a, r.b) for r in jobs.mark_missing(matrix, ["a", "b"]).collect()}
    gone = jobs.MISSING_VALUE
    assert marked == {1: (0.5, 2.0), 2: (gone, 3.0), 3: (gone, gone), 4: (gone, gone)}
