"""Independent fits share the cluster instead of waiting for each other."""

import random
import threading

from sensorgrid.operators import matrix, models
from sensorgrid.plans import jobs
from sensorgrid.session import scratch_path


def windows(spark, n=60):
    rng = random.Random(2)
    rows = [(1, i, f"s{i // 3 % 3}", ["HARD", "SILENCE", "SOFT"][i % 3], float(i % 3), rng.random()) for i in range(n)]
    return spark.createDataFrame(rows, "recording_id bigint, window_id int, subject string, label string, signal double, noise double")


def test_classes_are_boosted_at_once_in_cross_validation(spark, monkeypatch):
    everyone, fit = threading.Barrier(3, timeout=60), models._fit_class

    def together(train, code, settings):
        everyone.wait()
        return fit(train, code, models.BoostingSettings(rounds=2, depth=2))

    monkeypatch.setattr(models, "_fit_class", together)
    frame = windows(spark)
    codes = matrix.encode_labels(frame)
    data = models.vectors(frame, ["signal", "noise"], codes)
    assert models.score(models._fit_on_vectors("boosted_trees", data, data, codes)) == (1.0, 1.0)


def test_models_are_refitted_beside_cross_validation(spark, monkeypatch):
    refitting, validate, refit = threading.Event(), models.grouped_cv, models.random_forest

    def validated(*args):
        assert refitting.wait(60)
        return validate(*args)

    def refitted(*args):
        refitting.set()
        return refit(*args)

    monkeypatch.setattr(models, "grouped_cv", validated)
    monkeypatch.setattr(models, "random_forest", refitted)
    folder = scratch_path(spark, "evaluation-test")
    report = jobs.classical_evaluation(windows(spark), folder, holdout="s0", models=["random_forest"])
    assert report.where("row = 'accuracy'").first()["f1"] == 1.0
    assert spark.read.parquet(f"{folder}/cv_results").where("kind = 'fold'").count() == 2
