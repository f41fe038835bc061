"""Properties of the splits: shares per class, determinism, and block edges."""

import math
import os

from sensorgrid.operators import matrix as X


def _matrix(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "feature_matrix.parquet"))


def test_stratified_split_shares_and_determinism(spark):
    m = _matrix(spark)
    a = X.split_stratified(m, test_share=0.2, seed=42)
    b = X.split_stratified(m.repartition(7), test_share=0.2, seed=42)
    rows = a.collect()
    per = {}
    for r in rows:
        n, t = per.get(r["label"], (0, 0))
        per[r["label"]] = (n + 1, t + (r["split"] == "test"))
    for n, t in per.values():
        assert abs(t - 0.2 * n) <= 1
    total = sum(n for n, _ in per.values())
    assert abs(sum(t for _, t in per.values()) - math.ceil(0.2 * total)) <= 1
    assert a.exceptAll(b.select(*a.columns)).count() == 0
