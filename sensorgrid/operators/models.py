"""Classifiers, importances and grouped cross-validation on the feature matrix.

Models are MLlib estimators, so fitting and scoring are distributed jobs; the
driver only loops over folds, rounds or trials and keeps their small
summaries.  Multiclass boosting uses one binary gradient-boosted model per
class (MLlib's boosted trees are binary) with the class scores normalised to
sum to one.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.storagelevel import StorageLevel
from pyspark.util import inheritable_thread_target
from pyspark.sql import functions as F

from sensorgrid.operators import matrix as X

SEED = 42
ROWS_PER_TASK = 20_000
PARALLELISM = 8  # fits submitted to the cluster at once during cross-validation and search


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    depth: int = 10
    min_leaf: int = 1
    subset: str = "sqrt"
    seed: int = SEED


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 100
    rate: float = 0.1
    depth: int = 6
    seed: int = SEED


# A new PySpark model reads all its attributes once to find its parameters. For ``trees`` that builds a Python object per
# tree, which takes longer than a small fit and keeps concurrent fits waiting. A plain property is left alone until used.


class ForestModel(RandomForestClassificationModel):
    @property
    def trees(self):
        return super().trees


class Forest(RandomForestClassifier):
    def _create_model(self, java_model):
        return ForestModel(java_model)


class BoostedModel(GBTClassificationModel):
    @property
    def trees(self):
        return super().trees


class Boosting(GBTClassifier):
    def _create_model(self, java_model):
        return BoostedModel(java_model)


def usable_rows(matrix: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose features are all non-null and finite (others can be neither fitted nor scored)."""
    return matrix.where(X.all_finite(cols))


def _assemble(frame: DataFrame, cols: list[str], codes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(frame.select("recording_id", "window_id", "label", *extra, *cols))
    vec = vec.select("recording_id", "window_id", "label", *extra, "features")
    return vec.join(F.broadcast(codes), "label", "left").withColumn("y", F.col("code").cast("double"))


def vectors(frame: DataFrame, cols: list[str], codes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Feature vectors and class codes, assembled once and kept for repeated fits.

    Every tree level is a job over all partitions, so small tables are kept in few of them.
    """
    assembled = _assemble(frame, cols, codes, extra)
    tasks = -(-frame.count() // ROWS_PER_TASK) or 1
    return assembled.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def _decode(scored: DataFrame, codes: DataFrame, prob) -> DataFrame:
    names = codes.select(F.col("code").cast("int").alias("pred_code"), F.col("label").alias("predicted"))
    probs = scored.withColumn("probability", prob if not isinstance(prob, str) else vector_to_array(F.col(prob)))
    idx = F.array_position(F.col("probability"), F.array_max("probability")) - 1
    out = probs.withColumn("pred_code", idx.cast("int")).join(F.broadcast(names), "pred_code")
    return out.select("recording_id", "window_id", "label", "predicted", "probability")


def run_parallel(tasks: list, parallelism: int = PARALLELISM) -> list:
    """Run independent fitting functions as concurrent Spark jobs, results in task order.

    Small fits leave most of a cluster idle, so (like ``CrossValidator``'s
    ``parallelism``) several are submitted at once; each is still a
    distributed job.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(inheritable_thread_target(t)) for t in tasks]
        return [f.result() for f in futures]


def _forest(s: ForestSettings) -> Forest:
    """Each row's node in every tree is kept between levels; otherwise every level sends all rows down from the roots."""
    return Forest(
        featuresCol="features", labelCol="y", numTrees=s.trees, maxDepth=s.depth, minInstancesPerNode=s.min_leaf,
        featureSubsetStrategy=s.subset, seed=s.seed, cacheNodeIds=True,
    )


def fit_forest(train: DataFrame, cols: list[str], codes: DataFrame, s: ForestSettings = ForestSettings(), weight: str | None = None):
    return fit_forest_on_vectors(_assemble(train, cols, codes, (weight,) if weight else ()), s, weight)


def fit_forest_on_vectors(train_vec: DataFrame, s: ForestSettings = ForestSettings(), weight: str | None = None):
    forest = _forest(s)
    return (forest.setWeightCol(weight) if weight else forest).fit(train_vec)


def forest_on_vectors(train_vec: DataFrame, test_vec: DataFrame, codes: DataFrame, s: ForestSettings = ForestSettings()):
    """Fit a forest on assembled training vectors and score assembled test vectors."""
    model = _forest(s).fit(train_vec)
    return _decode(model.transform(test_vec), codes, "probability"), model


def _fit_class(train_vec: DataFrame, code: float, s: BoostingSettings) -> BoostedModel:
    """Boosted trees that tell the class ``code`` from all others."""
    gbt = Boosting(featuresCol="features", labelCol="yk", maxIter=s.rounds, stepSize=s.rate, maxDepth=s.depth, seed=s.seed)
    return gbt.fit(train_vec.withColumn("yk", (F.col("y") == code).cast("double")))


def boosting_on_vectors(train_vec: DataFrame, test_vec: DataFrame, codes: DataFrame, s: BoostingSettings = BoostingSettings(),
                        parallelism: int = PARALLELISM) -> DataFrame:
    """One binary boosted model per class present in training (one against the rest).

    Class scores are normalised to sum to one; a class absent from the
    training rows gets probability 0.  The per-class fits run concurrently.
    """
    k = codes.count()
    present = sorted(r["y"] for r in train_vec.select("y").distinct().collect())
    target = test_vec.select("recording_id", "window_id", "label", "features")

    def one(code):
        def fit():
            model = _fit_class(train_vec, code, s)
            return model.transform(target).select("recording_id", "window_id", vector_to_array("probability")[1].alias(f"p{int(code)}"))
        return fit

    parts = run_parallel([one(c) for c in present], parallelism)
    out = target.select("recording_id", "window_id", "label")
    for part in parts:
        out = out.join(part, ["recording_id", "window_id"])
    raw = F.array(*[F.col(f"p{c}") if float(c) in present else F.lit(0.0) for c in range(k)])
    total = F.aggregate(raw, F.lit(0.0), lambda a, v: a + v)
    prob = F.transform(raw, lambda v: v / total)
    return _decode(out, codes, prob)


def random_forest(train: DataFrame, test: DataFrame, cols: list[str], s: ForestSettings = ForestSettings()) -> tuple[DataFrame, object, DataFrame]:
    """Fit on ``train`` and score ``test``; returns predictions, the model and the label codes."""
    codes = X.encode_labels(train)
    preds, model = forest_on_vectors(_assemble(train, cols, codes), _assemble(test, cols, codes), codes, s)
    return preds, model, codes


def boosted_trees(train: DataFrame, test: DataFrame, cols: list[str], s: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Multiclass boosting as one binary boosted model per training class."""
    codes = X.encode_labels(train).persist()
    train_vec = vectors(train, cols, codes)
    return boosting_on_vectors(train_vec, _assemble(test, cols, codes), codes, s)


def importances(spark, model, cols: list[str]) -> DataFrame:
    """Named tree importances (non-negative, summing to one)."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(cols, [float(v) for v in values])), "feature string, importance double")


def split_gains(spark, folders: list[str]) -> DataFrame:
    """Total gain of all splits on each feature, over the tree ensembles saved in ``folders``.

    A stored gain is the mean over the rows of its node, so it counts once for each of them.
    """
    node = spark.read.parquet(*[f"{folder}/data" for folder in folders]).select("nodeData.*")
    gain = F.sum(F.col("gain") * F.col("rawCount"))
    return node.where("leftChild >= 0").groupBy(F.col("split.featureIndex").alias("position")).agg(gain.alias("gain"))


def boosted_importances(rows: DataFrame, cols: list[str], folder: str, s: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Each feature's share of the gain of all splits of boosted trees fitted on ``rows``; 0 for unused features.

    The models, one per class, are saved under ``folder`` and their trees read back as a table.
    """
    spark = rows.sparkSession
    codes = X.encode_labels(rows).persist()
    data = vectors(rows, cols, codes)

    def one(code: int):
        def fit():
            path = f"{folder}/code={code}"
            _fit_class(data, code, s).write().save(path)
            return path
        return fit

    folders = run_parallel([one(r["code"]) for r in codes.collect()])
    data.unpersist()
    codes.unpersist()
    names = spark.createDataFrame(list(enumerate(cols)), "position int, feature string")
    gains = names.join(split_gains(spark, folders), "position", "left").select("feature", F.coalesce("gain", F.lit(0.0)).alias("gain"))
    total = gains.agg(F.sum("gain").alias("total"))
    share = F.when(F.col("total") > 0, F.col("gain") / F.col("total")).otherwise(F.lit(0.0))
    return gains.crossJoin(F.broadcast(total)).select("feature", share.alias("importance"))


def model_importances(rows: DataFrame, cols: list[str], folder: str, s: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Ranked importance of every feature in boosted trees (share of gain) and in an L1 logistic model (largest coefficient).

    Ranks count from 1 within a model, ties by feature name.
    """
    boosted = boosted_importances(rows, cols, folder, s).select(F.lit("boosted_trees").alias("model"), "feature", "importance")
    linear = l1_coefficients(rows, cols).select(F.lit("l1_logistic").alias("model"), "feature", F.col("coefficient").alias("importance"))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature"))
    return boosted.unionByName(linear).withColumn("rank", rank)


def top_features(imp: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest importances, ties by name, ranked from 1."""
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return imp.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def score(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Accuracy and weighted F1 of one set of predictions, from its confusion counts.

    One small aggregation gives the (true, predicted) cell counts — at most
    classes² rows — and the two scores follow from them on the driver, as in
    ``classification_metrics`` (F1 weighted by true-class support).
    """
    cells = {(r["label"], r["predicted"]): r["n"] for r in predictions.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(cells.values())
    if total == 0:
        return None, None
    classes = {t for t, _ in cells} | {p for _, p in cells}
    support = {c: sum(n for (t, _), n in cells.items() if t == c) for c in classes}
    predicted = {c: sum(n for (_, p), n in cells.items() if p == c) for c in classes}
    weighted = 0.0
    for c in classes:
        tp = cells.get((c, c), 0)
        precision = tp / predicted[c] if predicted[c] else 0.0
        recall = tp / support[c] if support[c] else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        weighted += support[c] * f1
    accuracy = sum(cells.get((c, c), 0) for c in classes) / total
    return accuracy, weighted / total


def _fit_on_vectors(name: str, train_vec: DataFrame, test_vec: DataFrame, codes: DataFrame) -> DataFrame:
    if name == "random_forest":
        return forest_on_vectors(train_vec, test_vec, codes)[0]
    if name == "boosted_trees":
        return boosting_on_vectors(train_vec, test_vec, codes)
    raise ValueError(f"unknown model {name!r}")


MODELS = ("random_forest", "boosted_trees")


def _summary(name: str, per: list[tuple[int, float, float]]) -> list[tuple]:
    out = [(name, f, "fold", a, b) for f, a, b in per]
    if per:
        n = len(per)
        ma = sum(a for _, a, _ in per) / n
        mf = sum(b for _, _, b in per) / n
        sa = (sum((a - ma) ** 2 for _, a, _ in per) / n) ** 0.5
        sf = (sum((b - mf) ** 2 for _, _, b in per) / n) ** 0.5
        out += [(name, None, "mean", ma, mf), (name, None, "std", sa, sf)]
    return out


def grouped_cv(rows: DataFrame, folds: DataFrame, holdout: DataFrame | None, cols: list[str], models: list[str],
               parallelism: int = PARALLELISM) -> DataFrame:
    """Per model: accuracy and weighted F1 per fold, their mean and population std, and a hold-out score.

    Vectors are assembled once for all folds and models; codes come from all
    cross-validation rows, so a class missing from some training folds is
    simply never predicted there.  All fold fits run concurrently, and so do the
    boosted models of a fold's classes.
    """
    spark = rows.sparkSession
    codes = X.encode_labels(rows).persist()
    data = vectors(rows.join(folds.select("recording_id", "window_id", "fold"), ["recording_id", "window_id"]), cols, codes, ("fold",))
    fold_ids = sorted(r["fold"] for r in data.select("fold").distinct().collect())
    scored_holdout = None
    if holdout is not None and not holdout.isEmpty():
        scored_holdout = _assemble(holdout, cols, codes)

    def task(name, f):
        def run():
            if f is None:
                return score(_fit_on_vectors(name, data, scored_holdout, codes))
            return score(_fit_on_vectors(name, data.where(F.col("fold") != f), data.where(F.col("fold") == f), codes))
        return run

    jobs = [(name, f) for name in models for f in fold_ids] + ([(name, None) for name in models] if scored_holdout is not None else [])
    results = dict(zip(jobs, run_parallel([task(n, f) for n, f in jobs], parallelism)))
    out = []
    for name in models:
        out += _summary(name, [(f, *results[(name, f)]) for f in fold_ids])
        if (name, None) in results:
            out.append((name, None, "holdout", *results[(name, None)]))
    data.unpersist()
    codes.unpersist()
    return spark.createDataFrame(out, "model string, fold int, kind string, accuracy double, f1_weighted double")


def select_rfe(rows: DataFrame, cols: list[str], keep: int = 10, trees: int = 50, seed: int = SEED) -> list[str]:
    """Recursive elimination: refit a forest and drop the least important ``max(1, F // 20)`` per round."""
    step = max(1, len(cols) // 20)
    codes = X.encode_labels(rows)
    current = list(cols)
    data = rows.cache()
    while len(current) > keep:
        model = fit_forest(data, current, codes, ForestSettings(trees=trees, depth=30, seed=seed))
        imp = model.featureImportances.toArray()
        order = sorted(range(len(current)), key=lambda i: (imp[i], current[i]))
        drop = {current[i] for i in order[: min(step, len(current) - keep)]}
        current = [c for c in current if c not in drop]
    data.unpersist()
    return current


def l1_coefficients(rows: DataFrame, cols: list[str], inverse_strength: float = 0.1) -> DataFrame:
    """Each feature's largest absolute coefficient in an L1 multinomial logistic model (unscaled features).

    The inverse strength ``C`` of a summed loss maps to MLlib's mean-loss
    penalty as ``regParam = 1 / (C · n)``.
    """
    codes = X.encode_labels(rows)
    data = _assemble(rows, cols, codes)
    n = data.count()
    lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", elasticNetParam=1.0,
                            regParam=1.0 / (inverse_strength * n), standardization=False, maxIter=500, tol=1e-9)
    model = lr.fit(data)
    coef = model.coefficientMatrix.toArray()
    best = [(c, float(abs(coef[:, j]).max())) for j, c in enumerate(cols)]
    return rows.sparkSession.createDataFrame(best, "feature string, coefficient double")


def select_l1(rows: DataFrame, cols: list[str], inverse_strength: float = 0.1, tol: float = 1e-5) -> DataFrame:
    """Features with a coefficient above ``tol`` in the model of ``l1_coefficients``."""
    return l1_coefficients(rows, cols, inverse_strength).where(F.col("coefficient") > tol)


TRIAL_SCHEMA = "trial_number int, params string, mean_f1 double"


class TrialStore:
    """Finished search trials kept as one small Parquet folder per trial under ``path``.

    A trial is written as soon as it finishes, so a search stopped midway
    resumes with only the unfinished trials.  ``path`` should be on shared
    storage (for instance under ``spark.checkpoint.dir``).
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path

    def load(self) -> dict[int, tuple]:
        try:
            rows = self.spark.read.schema(TRIAL_SCHEMA).parquet(f"{self.path}/trial=*").collect()
        except AnalysisException:  # nothing stored yet
            return {}
        return {r["trial_number"]: (r["trial_number"], r["params"], r["mean_f1"]) for r in rows}

    def save(self, result: tuple) -> None:
        frame = self.spark.createDataFrame([result], TRIAL_SCHEMA).coalesce(1)
        frame.write.mode("overwrite").parquet(f"{self.path}/trial={result[0]:06d}")


def forest_search_space(trials: int, seed: int = SEED) -> list[dict]:
    """The seeded random draws of forest settings, one per trial, identical on every run."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        out.append({
            "n_estimators": rng.randint(50, 500),
            "max_depth": rng.randint(3, 30),
            "min_samples_leaf": rng.randint(1, 10),
            "max_features": rng.choice(["sqrt", "log2", "all"]),
        })
    return out


def tune_forest(rows: DataFrame, folds: DataFrame, cols: list[str], trials: int = 20, seed: int = SEED,
                store: TrialStore | None = None, parallelism: int = PARALLELISM) -> DataFrame:
    """Seeded random search over forest settings, scored by mean grouped-CV weighted F1.

    Features are assembled once and reused by every trial.  Trials already in
    ``store`` with the same settings are reused instead of refitted; each new
    trial is stored the moment it finishes.  Trials run concurrently.
    """
    spaces = forest_search_space(trials, seed)
    done = store.load() if store else {}
    codes = X.encode_labels(rows).persist()
    data = vectors(rows.join(folds.select("recording_id", "window_id", "fold"), ["recording_id", "window_id"]), cols, codes, ("fold",))
    fold_ids = sorted(r["fold"] for r in data.select("fold").distinct().collect())

    def trial(t: int, params: dict):
        def run():
            s = ForestSettings(trees=params["n_estimators"], depth=params["max_depth"], min_leaf=params["min_samples_leaf"],
                               subset=params["max_features"], seed=seed)
            f1s = [score(forest_on_vectors(data.where(F.col("fold") != f), data.where(F.col("fold") == f), codes, s)[0])[1] for f in fold_ids]
            res = (t, json.dumps(params, sort_keys=True), sum(f1s) / len(f1s))
            if store:
                store.save(res)
            return res
        return run

    params_json = {t: json.dumps(p, sort_keys=True) for t, p in enumerate(spaces)}
    reused = {t: r for t, r in done.items() if t in params_json and r[1] == params_json[t]}
    todo = [t for t in range(trials) if t not in reused]
    fresh = dict(zip(todo, run_parallel([trial(t, spaces[t]) for t in todo], parallelism)))
    results = [reused.get(t) or fresh[t] for t in range(trials)]
    data.unpersist()
    codes.unpersist()
    best = max(results, key=lambda r: (r[2], -r[0]))[0]
    spark = rows.sparkSession
    return spark.createDataFrame([(t, p, m, t == best) for t, p, m in results], "trial_number int, params string, mean_f1 double, best boolean")
