"""Selection over many features, gathered per window, keeps what selection over columns keeps."""

import random

from pyspark.sql import functions as F

from sensorgrid.operators import matrix as X


def test_gathered_windows_keep_the_same_features_as_columns(spark):
    rng = random.Random(5)
    names = [f"f{i}" for i in range(8)]
    rows = []
    for w in range(60):
        a, b = rng.gauss(0, 1), rng.gauss(5, 2)
        # f2 equals f0, f3 is a larger f1, f4 is flat, f5 has gaps, f6 has an infinite value.
        row = [a, b, a, 3 * b, 7.0, a + 0.01 if w % 3 else None, float("inf") if w == 4 else -b, rng.random()]
        rows.append((1, w, *row))
    wide = spark.createDataFrame(rows, "recording_id bigint, window_id int, " + ", ".join(f"{n} double" for n in names))
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(n).alias("value")) for i, n in enumerate(names)])
    windows = wide.repartition(3).select(cells.alias("points"))
    want = X.kept_names(X.select_correlation(wide, names), names)
    assert [names[i] for i in X.uncorrelated(windows, len(names))] == want
    assert "f1" not in want and {"f3", "f4", "f7"} <= set(want)
