"""Numbering the rows of a whole table."""

from sensorgrid.operators.matrix import global_positions


def test_sorted_rows_are_not_moved_again_for_their_numbers(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        placed = global_positions(spark.range(999, -1, -1).withColumnRenamed("id", "n"), [], ["n"], partitions=7)
        assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
        assert all(r["n"] == r["pos"] for r in placed.collect()) and placed.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
