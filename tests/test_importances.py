"""Importances from the gain of every split and from the linear model's coefficients."""

import pytest

from sensorgrid.operators import matrix, models
from sensorgrid.session import scratch_path


def summed_gains(node, gains):
    if node.subtreeDepth() > 0:
        feature = node.split().featureIndex()
        gains[feature] = gains.get(feature, 0.0) + node.gain() * node.impurityStats().count()
        summed_gains(node.leftChild(), gains)
        summed_gains(node.rightChild(), gains)
    return gains


@pytest.fixture(scope="module")
def windows(spark):
    rows = [(1, i, ["HARD", "SILENCE", "SOFT"][i % 3], float(i % 3), float(i * 7 % 11), 1.0) for i in range(90)]
    return spark.createDataFrame(rows, "recording_id bigint, window_id int, label string, signal double, noise double, flat double")


def test_gains_equal_a_walk_over_the_trees(spark, windows):
    cols = ["signal", "noise", "flat"]
    noisy = windows.selectExpr("recording_id", "window_id", "label", "signal + noise AS signal", "noise", "flat")
    data = models.vectors(noisy, cols, matrix.encode_labels(noisy)).selectExpr("features", "double(y = 1) AS y")
    model = models.Boosting(featuresCol="features", labelCol="y", maxIter=4, maxDepth=3, seed=1).fit(data)
    folder = scratch_path(spark, "gains-test")
    model.write().save(folder)
    expected = {}
    for tree in model.trees:
        summed_gains(tree._java_obj.rootNode(), expected)
    found = {r["position"]: r["gain"] for r in models.split_gains(spark, [folder]).collect()}
    assert found == pytest.approx(expected)
    assert len(found) == 2


def test_every_feature_is_ranked_in_both_models(spark, windows):
    settings = models.BoostingSettings(rounds=3, depth=2)
    out = models.model_importances(windows, ["noise", "signal", "flat"], scratch_path(spark, "importances-test"), settings).toPandas()
    assert len(out) == 6
    for _, rows in out.groupby("model"):
        ranked = rows.sort_values("rank")
        assert list(ranked["rank"]) == [1, 2, 3]
        assert ranked["feature"].iloc[0] == "signal"
        assert list(ranked["importance"]) == sorted(rows["importance"], reverse=True)
        assert rows.set_index("feature")["importance"]["flat"] == 0
    assert out[out["model"] == "boosted_trees"]["importance"].sum() == pytest.approx(1, abs=1e-9)
