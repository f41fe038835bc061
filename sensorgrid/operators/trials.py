"""The tuning-trial store: best settings, resume points, history and settings.

Trials are append-only rows.  A study name is compared trimmed and lower-cased,
and exact repeated rows (a resumed study re-writing its trials) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_trials(trials: DataFrame) -> DataFrame:
    study = F.lower(F.regexp_replace(F.col("study"), r"^\s+|\s+$", ""))
    return trials.dropDuplicates().withColumn("study", study)


def _complete(trials: DataFrame) -> DataFrame:
    return trials.where((F.col("state") == "COMPLETE") & F.col("value").isNotNull())


def best_trial(trials: DataFrame) -> DataFrame:
    """Best completed trial per study: largest value, then lowest trial number, then lowest id."""
    t = distinct_trials(trials)
    done = _complete(t)
    order = F.struct(F.col("value"), -F.col("trial_number"), -F.col("trial_id"))
    best = done.groupBy("study").agg(
        F.max_by(F.struct("trial_id", "trial_number", "value", "params"), order).alias("b"),
        F.count_distinct("trial_id").alias("n_complete"),
    )
    return best.select("study", "b.trial_id", "b.trial_number", "b.value", "b.params", "n_complete")


def resume_study(trials: DataFrame) -> DataFrame:
    """Finished, failed and stale trial counts per study, and the next trial number."""
    t = distinct_trials(trials)
    return t.groupBy("study").agg(
        F.count_distinct(F.when(F.col("state").isin("COMPLETE", "PRUNED"), F.col("trial_id"))).alias("n_finished"),
        F.count_distinct(F.when(F.col("state") == "FAIL", F.col("trial_id"))).alias("n_failed"),
        F.count_distinct(F.when(F.col("state") == "RUNNING", F.col("trial_id"))).alias("n_stale"),
        (F.max("trial_number") + 1).cast("int").alias("next_trial_number"),
    )


def trial_history(trials: DataFrame) -> DataFrame:
    """Each completed trial's value and the study's best value up to its trial number (ties included)."""
    done = _complete(distinct_trials(trials)).select("study", "trial_id", "trial_number", "value").distinct()
    upto = Window.partitionBy("study").orderBy("trial_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return done.withColumn("best_so_far", F.max("value").over(upto))


NUMERIC_JSON = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"  # variant types of JSON numbers


def trial_params(trials: DataFrame) -> DataFrame:
    """One row per trial and top-level setting of its JSON params; unparsable params give none.

    Params are parsed to a ``VARIANT``, so strings lose their quotes and
    numbers keep their text; ``value_num`` is set for JSON numbers only.
    """
    t = distinct_trials(trials).select("trial_id", "study", "params").distinct().select(
        "trial_id", "study", F.try_parse_json("params").alias("v")
    )
    objects = t.where(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"))
    kv = objects.select("trial_id", "study", F.explode(F.col("v").cast("map<string,variant>")).alias("param", "value"))
    kind = F.schema_of_variant("value")
    text = F.when(kind == "STRING", F.variant_get("value", "$", "string")).otherwise(F.to_json("value"))
    num = F.when(kind.rlike(NUMERIC_JSON), F.variant_get("value", "$", "double"))
    return kv.select("trial_id", "study", "param", text.alias("value_text"), num.alias("value_num"))


# DuckDB SQL stating the same results over the stored tables, used as test oracles.

_TRIALS_SQL = """
t AS (SELECT DISTINCT trial_id, lower(trim(study)) AS study, trial_number, state, value, params, started_at, finished_at
      FROM (SELECT DISTINCT * FROM tuning_trials))
"""

BEST_TRIAL_SQL = f"""
WITH {_TRIALS_SQL},
done AS (SELECT * FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, trial_number, trial_id) AS rn,
                  count(DISTINCT trial_id) OVER (PARTITION BY study) AS n_complete FROM done)
SELECT study, trial_id, trial_number, value, params, n_complete FROM ranked WHERE rn = 1
"""

RESUME_STUDY_SQL = f"""
WITH {_TRIALS_SQL}
SELECT study,
       count(DISTINCT trial_id) FILTER (WHERE state IN ('COMPLETE', 'PRUNED')) AS n_finished,
       count(DISTINCT trial_id) FILTER (WHERE state = 'FAIL') AS n_failed,
       count(DISTINCT trial_id) FILTER (WHERE state = 'RUNNING') AS n_stale,
       CAST(max(trial_number) + 1 AS INTEGER) AS next_trial_number
FROM t GROUP BY study
"""

TRIAL_HISTORY_SQL = f"""
WITH {_TRIALS_SQL},
done AS (SELECT DISTINCT study, trial_id, trial_number, value FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL)
SELECT a.study, a.trial_id, a.trial_number, a.value,
       (SELECT max(b.value) FROM done b WHERE b.study = a.study AND b.trial_number <= a.trial_number) AS best_so_far
FROM done a
"""

TRIAL_PARAMS_SQL = f"""
WITH {_TRIALS_SQL},
d AS (SELECT DISTINCT trial_id, study, params FROM t WHERE json_valid(params) AND json_type(params) = 'OBJECT'),
kv AS (SELECT trial_id, study, params, unnest(json_keys(params)) AS param FROM d)
SELECT trial_id, study, param, json_extract_string(params, '$."' || param || '"') AS value_text,
       CASE WHEN json_type(params, '$."' || param || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(params, '$."' || param || '"') AS DOUBLE) END AS value_num
FROM kv
"""
