"""Fitted ensembles leave their trees in the JVM until someone asks for them."""

import pytest

from sensorgrid.operators import matrix, models


@pytest.mark.parametrize("boosted", [False, True])
def test_trees_are_built_on_request_only(spark, boosted):
    rows = [(1, i, "HARD" if i % 2 else "SOFT", float(i % 2), float(i)) for i in range(40)]
    frame = spark.createDataFrame(rows, "recording_id bigint, window_id int, label string, a double, b double")
    train = models.vectors(frame, ["a", "b"], matrix.encode_labels(frame))
    if boosted:
        model = models.Boosting(featuresCol="features", labelCol="y", maxIter=3, seed=1).fit(train)
    else:
        model = models.Forest(featuresCol="features", labelCol="y", numTrees=3, seed=1).fit(train)
    assert "trees" not in vars(model)
    assert len(model.trees) == 3
    assert model.transform(train).where("prediction = y").count() == 40


def test_rows_keep_their_place_between_levels_and_trees_stay_the_same(spark):
    rows = [(1, i, "HARD" if i * 7 % 11 > 5 else "SOFT", float(i * 3 % 17), float(i % 13)) for i in range(200)]
    frame = spark.createDataFrame(rows, "recording_id bigint, window_id int, label string, a double, b double")
    train = models.vectors(frame, ["a", "b"], matrix.encode_labels(frame))
    model = models.fit_forest_on_vectors(train, models.ForestSettings(trees=5, depth=12))
    plain = models.Forest(featuresCol="features", labelCol="y", numTrees=5, maxDepth=12, featureSubsetStrategy="sqrt", seed=models.SEED)
    assert model.getCacheNodeIds()
    assert [t.toDebugString.split("\n", 1)[1] for t in model.trees] == [t.toDebugString.split("\n", 1)[1] for t in plain.fit(train).trees]
