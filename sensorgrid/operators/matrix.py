"""Operations on a wide feature matrix: one row per window, one column per feature.

Key columns are ``recording_id, window_id, subject, label``; every other
numeric column is a feature, in matrix column order.

Pairwise statistics over all feature pairs are computed as partial Gram
matrices per Arrow batch (``mapInPandas``), emitted as one array row per
feature and summed element-wise by a Spark aggregation, so the cost grows
with features² per task, never with features² × rows shuffled.  Row positions (for consecutive folds and sequences) come from one
range-partitioned sort with per-partition offsets, never a single-task window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYS = ["recording_id", "window_id", "subject", "label"]
MAX_GROUPS_ON_DRIVER = 1_000_000  # largest subject or label table assigned on the driver


def feature_columns(matrix: DataFrame, keys: list[str] = KEYS) -> list[str]:
    numeric = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)
    return [f.name for f in matrix.schema.fields if f.name not in keys and isinstance(f.dataType, numeric)]


def finite(c: Column) -> Column:
    """The value when it is a finite number, else null (NaN and infinities count as missing)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def all_finite(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(F.col(c)).isNotNull()
    return cond


def content_fingerprint(frame: DataFrame) -> str:
    """A short, order-independent digest of a table's rows (row count and summed row hashes)."""
    row = frame.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 64):016x}"


# -- validation ----------------------------------------------------------------


def validate_features(matrix: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per feature: nulls, NaNs and infinities; valid only when all three are 0."""
    cols = cols or feature_columns(matrix)
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.isnan(c)).alias(f"{c}__nan"),
            F.count_if(F.abs(F.col(c)) == F.lit(float("inf"))).alias(f"{c}__inf"),
        ]
    row = matrix.agg(*aggs)
    stacked = row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__nan").alias("n_nan"), F.col(f"{c}__inf").alias("n_inf")) for c in cols])
        ).alias("s")
    ).select("s.*")
    return stacked.withColumn("valid", (F.col("n_null") == 0) & (F.col("n_nan") == 0) & (F.col("n_inf") == 0))


def require_valid(report: DataFrame) -> None:
    """Fail a training job when any feature has missing or infinite values."""
    bad = [r["feature"] for r in report.where(~F.col("valid")).select("feature").collect()]
    if bad:
        raise ValueError(f"invalid feature columns (missing or infinite values): {bad}")


# -- pairwise correlation --------------------------------------------------------

_SUM_NAMES = ["n", "sa", "saa", "sab"]
_ROW_SCHEMA = T.StructType([T.StructField("a", T.IntegerType())] + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in _SUM_NAMES])


def pairwise_sums(matrix: DataFrame, cols: list[str]) -> DataFrame:
    """For every ordered feature pair, sums over rows where both are finite.

    Values are centred on each column's mean first (one cheap aggregate), so
    the single-pass sums stay well conditioned.  Each Arrow batch task emits
    one row per feature ``a`` holding length-``k`` arrays over ``b``, and rows
    are summed element-wise per ``a``; the shuffle is ``k`` rows per task, not
    ``k²``.  Output has one row per pair.
    """
    means = matrix.agg(*[F.avg(finite(F.col(c))).alias(c) for c in cols]).first()
    ref = np.array([0.0 if means[c] is None else float(means[c]) for c in cols])
    k = len(cols)

    def partial(batches):
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float, na_value=np.nan)
            m = np.isfinite(x)
            xc = np.where(m, x - ref, 0.0)
            mf = m.astype(float)
            n += mf.T @ mf
            sa += xc.T @ mf
            saa += (xc * xc).T @ mf
            sab += xc.T @ xc
        yield pd.DataFrame({"a": np.arange(k, dtype="int32"), "n": list(n), "sa": list(sa), "saa": list(saa), "sab": list(sab)})

    parts = matrix.select(*cols).mapInPandas(partial, _ROW_SCHEMA)
    zero = F.array_repeat(F.lit(0.0), k)
    summed = parts.groupBy("a").agg(
        *[F.aggregate(F.collect_list(c), zero, lambda acc, v: F.zip_with(acc, v, lambda p, q: p + q)).alias(c) for c in _SUM_NAMES]
    )
    cells = summed.select("a", F.posexplode(F.arrays_zip(*_SUM_NAMES)).alias("b", "s")).select(
        "a", F.col("b").cast("int").alias("b"), *[F.col(f"s.{c}").alias(c) for c in _SUM_NAMES]
    )
    swapped = cells.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("sa").alias("sb"), F.col("saa").alias("sbb"))
    return cells.join(swapped, ["a", "b"]).select("a", "b", "n", "sa", "sb", "saa", "sbb", "sab")


FLAT_RELATIVE = 1e-12  # a column whose spread is this small relative to its scale counts as constant


def correlation_pairs(matrix: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson ``r`` for every ordered pair ``a != b``; null if ``n < 2`` or a side is constant."""
    sums = pairwise_sums(matrix, cols)
    names = F.array(*[F.lit(c) for c in cols])
    n = F.col("n")
    qa = F.col("saa") - F.col("sa") * F.col("sa") / n
    qb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    qab = F.col("sab") - F.col("sa") * F.col("sb") / n
    flat_a = qa <= FLAT_RELATIVE * F.col("saa")
    flat_b = qb <= FLAT_RELATIVE * F.col("sbb")
    r = F.when((n >= 2) & ~flat_a & ~flat_b, qab / F.sqrt(qa * qb))
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    return sums.where(F.col("a") != F.col("b")).select(
        F.element_at(names, F.col("a") + 1).alias("feature_a"),
        F.element_at(names, F.col("b") + 1).alias("feature_b"),
        F.col("a").alias("ia"),
        F.col("b").alias("ib"),
        n.cast("bigint").alias("n"),
        r.alias("r"),
    )


def correlation_matrix(matrix: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or feature_columns(matrix)
    return correlation_pairs(matrix, cols).select("feature_a", "feature_b", "n", "r")


# -- selection -------------------------------------------------------------------

VARIANCE_THRESHOLD = 0.01
CORRELATION_THRESHOLD = 0.95


def select_variance(matrix: DataFrame, cols: list[str] | None = None, threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Population variance of each feature's finite values; kept when above ``threshold``."""
    cols = cols or feature_columns(matrix)
    row = matrix.agg(*[F.var_pop(finite(F.col(c))).alias(c) for c in cols])
    out = row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("variance")) for c in cols])).alias("s")).select("s.*")
    return out.withColumn("kept", F.coalesce(F.col("variance") > threshold, F.lit(False)))


def select_correlation(matrix: DataFrame, cols: list[str] | None = None, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """For every pair ``a`` before ``b`` with ``|r| >= threshold``, drop the one with the smaller sample variance.

    ``b`` is dropped when its variance is strictly smaller than ``a``'s, else
    ``a``.  Every qualifying pair counts, so the result does not depend on the
    order pairs are visited.
    """
    cols = cols or feature_columns(matrix)
    var = matrix.agg(*[F.var_samp(finite(F.col(c))).alias(c) for c in cols]).select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("feature"), F.col(c).alias("var")) for i, c in enumerate(cols)])).alias("s")
    ).select("s.*")
    pairs = correlation_pairs(matrix, cols).where((F.col("ia") < F.col("ib")) & (F.abs(F.col("r")) >= threshold))
    va = var.select(F.col("i").alias("ia"), F.col("var").alias("var_a"))
    vb = var.select(F.col("i").alias("ib"), F.col("var").alias("var_b"))
    p = pairs.join(va, "ia").join(vb, "ib")
    b_smaller = F.coalesce(F.col("var_b") < F.col("var_a"), F.lit(False))
    dropped = p.select(F.when(b_smaller, F.col("feature_b")).otherwise(F.col("feature_a")).alias("feature")).distinct()
    return var.join(dropped.withColumn("drop", F.lit(True)), "feature", "left").select(
        "feature", F.col("drop").isNull().alias("kept")
    )


_PAIR_SUMS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def _dense(points: pa.Array, k: int) -> np.ndarray:
    """Lists of ``{position, value}`` as rows of ``k`` numbers; what is missing or not finite becomes NaN."""
    x = np.full((len(points), k), np.nan)
    cells = points.flatten()
    row = np.repeat(np.arange(len(points)), np.diff(points.offsets.to_numpy()))
    x[row, cells.field("position").to_numpy()] = cells.field("value").to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(x), x, np.nan)


def _moments(windows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample variance of each position over the finite values, from one small row per task."""

    def partial(batches):
        for batch in batches:
            x = _dense(batch.column("points"), k)
            here = np.isfinite(x)
            n = here.sum(axis=0).astype(float)
            mean = np.where(here, x, 0.0).sum(axis=0) / np.maximum(n, 1)
            off = np.where(here, x - mean, 0.0)
            yield pa.RecordBatch.from_pydict({"n": [n], "mean": [mean], "m2": [(off * off).sum(axis=0)]})

    n, mean, m2 = np.zeros(k), np.zeros(k), np.zeros(k)
    for row in windows.mapInArrow(partial, "n array<double>, mean array<double>, m2 array<double>").toLocalIterator():
        more, shift = np.array(row["n"]), np.array(row["mean"]) - mean
        total = np.maximum(n + more, 1)
        mean = mean + shift * more / total
        m2 = m2 + np.array(row["m2"]) + shift * shift * n * more / total
        n = n + more
    return mean, m2 / np.maximum(n - 1, 1)


def uncorrelated(windows: DataFrame, k: int, threshold: float = CORRELATION_THRESHOLD) -> list[int]:
    """The positions that ``select_correlation`` keeps, for ``k`` features given as ``points`` of each window.

    ``points`` lists ``{position, value}``.  Many hundreds of features need no column each: sums over all pairs are
    matrix products inside the tasks, and one group per feature adds them up.
    """
    mean, variance = _moments(windows, k)

    def partial(batches):
        sums = {c: np.zeros((k, k)) for c in _PAIR_SUMS}
        for batch in batches:
            x = _dense(batch.column("points"), k) - mean
            here = np.isfinite(x)
            x, here = np.where(here, x, 0.0), here.astype(float)
            sums["n"] += here.T @ here
            sums["sa"] += x.T @ here
            sums["saa"] += (x * x).T @ here
            sums["sab"] += x.T @ x
        sums["sb"], sums["sbb"] = sums["sa"].T, sums["saa"].T
        ends = np.arange(0, k * k + 1, k, dtype="int32")
        lists = {c: pa.ListArray.from_arrays(ends, np.ascontiguousarray(v).ravel()) for c, v in sums.items()}
        yield pa.RecordBatch.from_pydict({"a": np.arange(k, dtype="int32"), **lists})

    def dropped(parts: pa.Table) -> pa.Table:
        a = parts["a"][0].as_py()
        n, sa, sb, saa, sbb, sab = (parts[c].combine_chunks().flatten().to_numpy().reshape(-1, k).sum(axis=0) for c in _PAIR_SUMS)
        n = np.maximum(n, 1)
        qa, qb, qab = saa - sa * sa / n, sbb - sb * sb / n, sab - sa * sb / n
        varied = (n >= 2) & (qa > FLAT_RELATIVE * saa) & (qb > FLAT_RELATIVE * sbb)
        r = np.where(varied, qab, 0.0) / np.sqrt(np.where(varied, qa * qb, 1.0))
        b = np.flatnonzero(varied & (np.minimum(np.abs(r), 1.0) >= threshold) & (np.arange(k) > a))
        return pa.table({"position": np.unique(np.where(variance[b] < variance[a], b, a)).astype("int32")})

    sums = windows.mapInArrow(partial, ", ".join(["a int", *[f"{c} array<double>" for c in _PAIR_SUMS]]))
    out = {r["position"] for r in sums.groupBy("a").applyInArrow(dropped, "position int").distinct().collect()}
    return [i for i in range(k) if i not in out]


def kept_names(selection: DataFrame, cols: list[str]) -> list[str]:
    """The kept feature names in matrix column order (a list bounded by the feature count)."""
    kept = {r["feature"] for r in selection.where("kept").select("feature").collect()}
    return [c for c in cols if c in kept]


def apply_feature_mask(matrix: DataFrame, mask: list[str], keys: list[str] = KEYS) -> DataFrame:
    """Keys and the masked features present in the matrix, in matrix column order."""
    wanted = set(mask)
    return matrix.select(*keys, *[c for c in matrix.columns if c in wanted and c not in keys])


# -- positions, folds, labels ------------------------------------------------------


def global_positions(frame: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``pos``: 0-based position of each row within its ``keys`` group in ``order``.

    One range shuffle sorts the rows (stored once, so partition and row ids are
    the same for the counts and the positions); per-partition counts give each
    partition's offset, so no group has to fit in one task.
    """
    n_parts = partitions or int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        frame.repartitionByRange(n_parts, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    parts = ranked.groupBy("_pid", *keys).agg(F.count("*").alias("_cnt"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if keys else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = offsets.select("_pid", *keys, "_offset", "_first")
    # Without keys there is one offset per partition; joined by hash, several whole partitions could meet in one task.
    out = ranked.join(offsets if keys else F.broadcast(offsets), ["_pid", *keys])
    return out.withColumn("pos", (F.col("_offset") + F.col("_id") - F.col("_first")).cast("bigint")).drop("_pid", "_id", "_offset", "_first")


def assign_folds(matrix: DataFrame, n_folds: int = 5) -> DataFrame:
    """Participant-disjoint folds: largest subjects first, each to the lightest fold.

    The per-subject row counts (one row per participant) are assigned on the
    driver and joined back; with fewer than two subjects, folds are runs of
    consecutive rows in ``(recording_id, window_id)`` order.
    """
    spark = matrix.sparkSession
    counts = matrix.groupBy("subject").count().limit(MAX_GROUPS_ON_DRIVER + 1).collect()
    if len(counts) > MAX_GROUPS_ON_DRIVER:
        raise ValueError("too many subjects to assign folds on the driver")
    if len(counts) >= 2:
        k = min(n_folds, len(counts))
        loads = [0] * k
        assignment = []
        for row in sorted(counts, key=lambda r: (-r["count"], r["subject"])):
            fold = min(range(k), key=lambda f: (loads[f], f))
            loads[fold] += row["count"]
            assignment.append((row["subject"], fold))
        folds = spark.createDataFrame(assignment, "subject string, fold int")
        return matrix.select("recording_id", "window_id", "subject").join(F.broadcast(folds), "subject").select(
            "recording_id", "window_id", "subject", "fold"
        )
    n = sum(r["count"] for r in counts)
    k = min(n_folds, n // 10)
    if k < 1:
        raise ValueError("too few rows for cross-validation folds")
    q, r = divmod(n, k)
    pos = global_positions(matrix.select("recording_id", "window_id", "subject"), [], ["recording_id", "window_id"])
    big = F.lit(r * (q + 1))
    fold = F.when(F.col("pos") < big, F.floor(F.col("pos") / (q + 1))).otherwise(F.lit(r) + F.floor((F.col("pos") - big) / q))
    return pos.select("recording_id", "window_id", "subject", fold.cast("int").alias("fold"))


def encode_labels(train: DataFrame) -> DataFrame:
    """Codes 0, 1, ... for the training labels in binary string order."""
    labels = train.select("label").distinct()
    return labels.withColumn("code", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


def check_labels(test: DataFrame, codes: DataFrame) -> None:
    """Fail when a test label was not seen in training."""
    unseen = test.select("label").distinct().join(codes, "label", "left_anti").limit(20).collect()
    if unseen:
        raise ValueError(f"test labels not seen in training: {[r['label'] for r in unseen]}")


def class_subset(matrix: DataFrame, classes: list[str]) -> DataFrame:
    """Rows of the listed classes, or none when fewer than two of them remain."""
    kept = matrix.where(F.col("label").isin(classes))
    n_labels = kept.select(F.count_distinct("label")).scalar()
    return kept.where(n_labels >= 2)


TEST_SHARE = 0.2
SEED = 42


def split_stratified(matrix: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Seeded train/test split with the test share in every class.

    Rows are ordered within their label by a seeded hash of the row key, so the
    split is the same on every run and independent of partitioning.  The test
    count per label is ``floor(share·c)`` plus one for the labels with the
    largest remainders, until the total reaches ``ceil(share·total)``.
    """
    keyed = matrix.select("recording_id", "window_id", "label").withColumn("h", F.xxhash64(F.lit(seed), "recording_id", "window_id"))
    counts = keyed.groupBy("label").agg(F.count("*").alias("c"))
    base = counts.withColumn("exact", F.col("c") * test_share).withColumn("fl", F.floor("exact")).withColumn("frac", F.col("exact") - F.col("fl"))
    target = counts.select(F.ceil(F.sum("c") * test_share)).scalar()
    floors = base.select(F.sum("fl")).scalar()
    order = F.row_number().over(Window.orderBy(F.col("frac").desc(), F.col("label")))
    quota = base.withColumn("order", order).withColumn("n_test", F.col("fl") + F.when(F.col("order") <= target - floors, 1).otherwise(0))
    pos = global_positions(keyed, ["label"], ["h", "recording_id", "window_id"])
    out = pos.join(F.broadcast(quota.select("label", "n_test")), "label")
    return out.select("recording_id", "window_id", "label", F.when(F.col("pos") < F.col("n_test"), "test").otherwise("train").alias("split"))


def build_sequences(matrix: DataFrame, cols: list[str] | None = None, max_length: int = 32) -> DataFrame:
    """Consecutive windows of each recording as fixed-length sequences with a majority label.

    ``L = min(max_length, n // 10)``; tails shorter than ``L`` are dropped, and
    ties of the label go to the alphabetically first.
    """
    cols = cols or feature_columns(matrix)
    n = matrix.count()
    length = min(max_length, n // 10)
    if length < 1:
        return matrix.sparkSession.createDataFrame([], "recording_id bigint, seq_id int, window_ids array<int>, features array<array<float>>, label string")
    pos = global_positions(matrix, ["recording_id"], ["window_id"])
    sized = pos.withColumn("seq_id", F.floor(F.col("pos") / length).cast("int"))
    vec = F.array(*[F.col(c).cast("float") for c in cols])
    seqs = sized.groupBy("recording_id", "seq_id").agg(
        F.count("*").alias("size"),
        F.array_sort(F.collect_list(F.struct("pos", "window_id", vec.alias("v")))).alias("items"),
        F.mode("label", True).alias("label"),
    )
    return seqs.where(F.col("size") == length).select(
        "recording_id",
        "seq_id",
        F.transform("items", lambda i: i["window_id"]).alias("window_ids"),
        F.transform("items", lambda i: i["v"]).alias("features"),
        "label",
    )


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

VALIDATE_FEATURES_SQL = """
WITH long AS (SELECT feature, v FROM feature_matrix
              UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (recording_id, window_id, subject, label)))))
SELECT feature, count(*) FILTER (WHERE v IS NULL) AS n_null, count(*) FILTER (WHERE isnan(v)) AS n_nan,
       count(*) FILTER (WHERE isinf(v)) AS n_inf,
       count(*) FILTER (WHERE v IS NULL OR isnan(v) OR isinf(v)) = 0 AS valid
FROM long GROUP BY feature
"""

SELECT_VARIANCE_SQL = """
WITH long AS (SELECT feature, v FROM feature_matrix
              UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (recording_id, window_id, subject, label)))))
SELECT feature, var_pop(v) FILTER (WHERE NOT isnan(v) AND NOT isinf(v)) AS variance,
       coalesce(var_pop(v) FILTER (WHERE NOT isnan(v) AND NOT isinf(v)) > 0.01, false) AS kept
FROM long GROUP BY feature
"""

CORRELATION_MATRIX_SQL = """
WITH long AS (SELECT row_number() OVER () AS rid, * FROM feature_matrix),
cells AS (UNPIVOT (SELECT * EXCLUDE (recording_id, window_id, subject, label) FROM long)
          ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE v),
ok AS (SELECT * FROM cells WHERE NOT isnan(v) AND NOT isinf(v)),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
         var_pop(a.v) AS va, var_pop(b.v) AS vb, min(a.v) = max(a.v) AS ca, min(b.v) = max(b.v) AS cb,
         corr(a.v, b.v) AS r
  FROM ok a JOIN ok b ON a.rid = b.rid AND a.feature <> b.feature GROUP BY 1, 2),
names AS (SELECT DISTINCT feature FROM cells)
SELECT x.feature AS feature_a, y.feature AS feature_b, coalesce(p.n, 0) AS n,
       CASE WHEN p.n >= 2 AND NOT p.ca AND NOT p.cb THEN p.r END AS r
FROM names x JOIN names y ON x.feature <> y.feature
LEFT JOIN pairs p ON p.feature_a = x.feature AND p.feature_b = y.feature
"""

SELECT_CORRELATION_SQL = f"""
WITH corr AS ({CORRELATION_MATRIX_SQL}),
cols AS (SELECT column_name AS feature, ordinal_position AS pos FROM information_schema.columns
         WHERE table_name = 'feature_matrix' AND column_name NOT IN ('recording_id', 'window_id', 'subject', 'label')),
long AS (SELECT feature, v FROM feature_matrix
         UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (recording_id, window_id, subject, label))))),
var AS (SELECT feature, var_samp(v) FILTER (WHERE NOT isnan(v) AND NOT isinf(v)) AS var FROM long GROUP BY feature),
hits AS (SELECT c.feature_a, c.feature_b FROM corr c
         JOIN cols ca ON ca.feature = c.feature_a JOIN cols cb ON cb.feature = c.feature_b
         WHERE ca.pos < cb.pos AND abs(c.r) >= 0.95),
dropped AS (SELECT CASE WHEN vb.var < va.var THEN h.feature_b ELSE h.feature_a END AS feature
            FROM hits h JOIN var va ON va.feature = h.feature_a JOIN var vb ON vb.feature = h.feature_b)
SELECT feature, feature NOT IN (SELECT feature FROM dropped) AS kept FROM cols
"""

APPLY_FEATURE_MASK_SQL = """
SELECT recording_id, window_id, subject, label, Accelerometer_x__std, WatchAccelerometer_x__dominant_frequency, HeartRate_bpm__mean
FROM feature_matrix
"""

CLASS_SUBSET_SQL = """
WITH kept AS (SELECT recording_id, window_id, label FROM feature_matrix WHERE label IN ('HARD', 'SOFT'))
SELECT * FROM kept WHERE (SELECT count(DISTINCT label) FROM kept) >= 2
"""
