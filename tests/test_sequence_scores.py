"""Sequence scores equal a step-by-step evaluation of the stored model, unit by unit."""

import math

import duckdb
import numpy as np

from oracle import data_root
from sensorgrid.operators.sequences import load_lstm
from sensorgrid.plans import queries as q


def plain_scores(units, windows):
    """Class probabilities of one sequence; ``units`` maps (layer, gate, unit) to (bias, input weights, recurrent weights)."""
    sigmoid = lambda v: 1 / (1 + math.exp(-v))
    fill = units[0, "fill", 0][1]
    inputs = [[v if v is not None and math.isfinite(v) else fill[j] for j, v in enumerate(w)] for w in windows]
    for layer in (0, 1):
        size = 1 + max(u for at, gate, u in units if (at, gate) == (layer, "i"))
        h, c, outputs = [0.0] * size, [0.0] * size, []
        for x in inputs:
            gate = {}
            for name in "ifgo":
                for u in range(size):
                    bias, w, r = units[layer, name, u]
                    gate[name, u] = bias + float(np.dot(w, x)) + float(np.dot(r, h))
            c = [sigmoid(gate["f", u]) * c[u] + sigmoid(gate["i", u]) * math.tanh(gate["g", u]) for u in range(size)]
            h = [sigmoid(gate["o", u]) * math.tanh(c[u]) for u in range(size)]
            outputs.append(h)
        inputs = outputs
    scores = [units[2, "head", u][0] + float(np.dot(units[2, "head", u][1], inputs[-1])) for u in range(3)]
    odds = [math.exp(s - max(scores)) for s in scores]
    return [o / sum(odds) for o in odds]


def test_scores_match_a_plain_evaluation(spark):
    root = data_root("sf0.001")
    rows = duckdb.sql(f"SELECT layer, gate, unit, bias, input_weights, recurrent_weights FROM '{root}/sequence_model.parquet'")
    units = {row[:3]: row[3:] for row in rows.fetchall()}
    sequences = {(r.recording_id, r.seq_id): r for r in q.build_sequences(spark, root).collect()}
    scored = q.score_sequences(spark, root).collect()
    assert {(r.recording_id, r.seq_id) for r in scored} == set(sequences) and len(scored) == len(sequences) > 2
    missing = [k for k, s in sequences.items() if any(v is None or not math.isfinite(v) for w in s.features for v in w)]
    for r in scored:
        if (r.recording_id, r.seq_id) in [*missing[:2], *list(sequences)[:2]]:
            expected = plain_scores(units, sequences[r.recording_id, r.seq_id].features)
            np.testing.assert_allclose(r.probability, expected, rtol=1e-8)
            assert r.predicted == ["HARD", "SILENCE", "SOFT"][int(np.argmax(expected))]


def test_the_order_of_windows_matters(spark):
    model = load_lstm(spark.read.parquet(data_root("sf0.001") + "/sequence_model.parquet"), ["HARD", "SILENCE", "SOFT"])
    x = np.random.default_rng(1).normal(size=(5, 8, len(model.fill))) + model.fill
    forward, backward = model.predict_proba(x), model.predict_proba(x[:, ::-1])
    assert np.abs(forward - backward).max() > 1e-6
    x[:, 3, 0] = np.nan
    np.testing.assert_allclose(forward.sum(axis=1), 1)
    assert np.isfinite(model.predict_proba(x)).all()
