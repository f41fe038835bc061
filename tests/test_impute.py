"""Nearest-neighbour imputation equals a brute-force search on a small built grid."""

import math
import random
from collections import defaultdict

import numpy as np

from sensorgrid.operators import impute
from sensorgrid.operators.impute import knn_impute

CHANNELS = ["A_x", "A_y", "B_v", "C_w"]


def _grid_rows():
    rng = random.Random(7)
    rows = []
    for rid, n in [(1, 40), (2, 25), (3, 3)]:
        for i in range(n):
            for c in CHANNELS[:3]:
                v = round(rng.uniform(-2, 2), 1)  # coarse values make equal distances (ties) likely
                if rng.random() < 0.3:
                    v = None
                rows.append((rid, c.split("_")[0], c, i, v))
    # Recording 3 holds a channel that is present in only one step, and steps with no shared channel.
    rows.append((3, "C", "C_w", 0, 1.5))
    rows.append((3, "C", "C_w", 1, None))
    rows.append((3, "C", "C_w", 2, None))
    return rows


def _brute(rows, k=5):
    rec = defaultdict(dict)
    for rid, _, c, i, v in rows:
        rec[rid].setdefault(i, {})[c] = v
    out = {}
    for rid, steps in rec.items():
        have = sorted({c for s in steps.values() for c, v in s.items() if v is not None})
        p = len(have)
        for i, s in steps.items():
            for c, v in s.items():
                if v is not None:
                    out[(rid, c, i)] = v
                    continue
                cands = []
                for j, t in steps.items():
                    if t.get(c) is None:
                        continue
                    both = [o for o in have if s.get(o) is not None and t.get(o) is not None]
                    if not both:
                        continue
                    cands.append((math.sqrt(p / len(both) * sum((s[o] - t[o]) ** 2 for o in both)), j, t[c]))
                cands.sort(key=lambda x: (x[0], x[1]))
                vals = [x[2] for x in cands[:k]]
                if not vals:
                    vals = [t[c] for t in steps.values() if t.get(c) is not None]
                out[(rid, c, i)] = sum(vals) / len(vals) if vals else None
    return out


def test_knn_matches_brute_force_across_chunks(spark):
    rows = _grid_rows()
    grid = spark.createDataFrame(rows, "recording_id bigint, sensor string, channel string, idx bigint, value double")
    got = {(r.recording_id, r.channel, r.idx): r.value for r in knn_impute(grid, CHANNELS, chunk_steps=8).collect()}
    expected = _brute(rows)
    assert set(got) == set(expected)
    for key, v in expected.items():
        assert (v is None and got[key] is None) or abs(got[key] - v) <= 1e-9, key


def test_close_distances_far_from_zero_are_ranked_exactly():
    donors = np.array([[1e6 + 3e-4, 1.0], [1e6 - 1e-4, 2.0], [1e6 + 2e-4, 3.0], [1e6 - 1e-4, 4.0], [1e6, 5.0]])
    row, donor, _ = impute._nearest(np.array([[1e6, np.nan]]), donors, 3)
    assert row.tolist() == [0, 0, 0] and donor.tolist() == [4, 1, 3]
