"""Scoring window sequences with a supplied sequence model.

A model is any object with ``classes`` and ``predict_proba(x)`` taking an
array ``(sequences, length, features)`` and returning class probabilities
``(sequences, classes)``.  Sequences are scored in Arrow batches
(``mapInPandas``), so the model runs next to the data and only its parameters
are shipped to the executors.

``LstmClassifier`` is a stack of recurrent layers whose last state goes through
a linear head.  Its weights come from a table with one row per unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

GATES = ["i", "f", "g", "o"]  # input, forget, cell and output gate


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class LstmLayer:
    """Weights of a recurrent layer, one row per gate and unit in the order of ``GATES``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray

    def run(self, x: np.ndarray) -> np.ndarray:
        """The layer's output after every step of ``x`` (``sequences, steps, inputs``), starting from zeros."""
        driven = x @ self.inputs.T + self.bias
        state = cell = np.zeros((len(x), self.recurrent.shape[1]))
        outputs = np.empty((*x.shape[:2], state.shape[1]))
        for step in range(x.shape[1]):
            i, f, g, o = np.split(driven[:, step] + state @ self.recurrent.T, len(GATES), axis=1)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            state = sigmoid(o) * np.tanh(cell)
            outputs[:, step] = state
        return outputs


@dataclass(frozen=True)
class LstmClassifier:
    """Recurrent layers and a linear head; ``fill`` stands in for missing and non-finite features."""

    classes: list[str]
    layers: list[LstmLayer]
    head: np.ndarray
    head_bias: np.ndarray
    fill: np.ndarray

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        x = np.where(np.isfinite(x), x, self.fill)
        for layer in self.layers:
            x = layer.run(x)
        scores = x[:, -1] @ self.head.T + self.head_bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def load_lstm(model: DataFrame, classes: list[str]) -> LstmClassifier:
    """The classifier stored in ``layer, gate, unit, bias, input_weights, recurrent_weights``.

    Each layer has the four ``GATES``; the last one has only the gate ``head``, with one unit per class in the order of
    ``classes``.  The row with gate ``fill`` holds the values for missing features.  A model has to fit into every
    task's memory, so its rows are gathered on the driver.
    """
    rows = model.select("layer", "gate", "unit", "bias", "input_weights", "recurrent_weights").toPandas()
    rows = rows.sort_values("unit").groupby(["layer", "gate"])
    units = {key: part for key, part in rows}
    stacked = lambda column, *keys: np.concatenate([np.stack(units[key][column].to_numpy()) for key in keys]).astype(float)
    depth = sorted({layer for layer, gate in units if gate in GATES})
    gates = [[(layer, gate) for gate in GATES] for layer in depth]
    layers = [LstmLayer(*[stacked(c, *keys) for c in ("input_weights", "recurrent_weights", "bias")]) for keys in gates]
    (head,) = [key for key in units if key[1] == "head"]
    (fill,) = [key for key in units if key[1] == "fill"]
    if len(units[head]) != len(classes):
        raise ValueError(f"the model tells {len(units[head])} classes apart, not {len(classes)}")
    return LstmClassifier(classes, layers, stacked("input_weights", head), stacked("bias", head), stacked("input_weights", fill)[0])


def score_sequences(sequences: DataFrame, model) -> DataFrame:
    """Predicted class and probabilities for every sequence (``recording_id, seq_id, features, label``).

    All sequences have the same length.  Missing features reach the model as NaN.
    """
    classes = list(model.classes)
    schema = "recording_id bigint, seq_id int, label string, predicted string, probability array<double>"

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack([np.array([np.array(w, dtype=float) for w in seq], dtype=float) for seq in pdf["features"]])
            p = model.predict_proba(x)
            yield pd.DataFrame({
                "recording_id": pdf["recording_id"], "seq_id": pdf["seq_id"], "label": pdf["label"],
                "predicted": [classes[i] for i in p.argmax(axis=1)], "probability": list(p),
            })

    return sequences.select("recording_id", "seq_id", "features", "label").mapInPandas(score, schema)
