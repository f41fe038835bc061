"""Nearest-neighbour imputation of missing channel values within each recording.

For a step ``r`` missing channel ``c``, donors are the recording's steps where
``c`` is present and that share at least one other present channel with
``r``.  The distance over the ``S`` channels present in both is
``sqrt(P / S · Σ d²)``, with ``P`` the number of channels the recording has.
The value is the mean of ``c`` over the ``k`` nearest donors (ties: smaller
``idx``); with no donor it is the channel's mean over the recording.

Exact search is quadratic in a recording's length, so it is blocked: steps are
cut into chunks of ``chunk_steps`` consecutive indices, incomplete steps are
gathered in chunks of about that size, and each of these is paired with every
donor chunk of its recording (or, with ``radius``, only the donor chunks within
that many steps — a stated approximation).  Each pair is one cogrouped task that emits at most ``k``
candidates per missing cell.  Inside a pair, matrix products rule out most
donors and the distances of the others are computed exactly.  A grouped merge
keeps the ``k`` best.  No task ever holds more of a recording than two chunks,
and candidate lists stay bounded by ``k`` per chunk pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K_NEIGHBOURS = 5
CHUNK_STEPS = 4096
BLOCK_ROWS = 64  # incomplete steps compared with a donor chunk at once
BLOCK_PAIRS = 100_000  # exact distances computed at once

_CANDIDATES = "recording_id bigint, idx bigint, channel string, near array<struct<dist: double, donor: bigint, value: double>>"


def _exact(q: np.ndarray, d: np.ndarray, row: np.ndarray, donor: np.ndarray) -> np.ndarray:
    """Distance of each pair over the channels that both have."""
    out = np.empty(len(row))
    for start in range(0, len(row), BLOCK_PAIRS):
        part = slice(start, start + BLOCK_PAIRS)
        diff = q[row[part]] - d[donor[part]]
        shared = ~np.isnan(diff)
        diff = np.where(shared, diff, 0.0)
        out[part] = np.sqrt(q.shape[1] / shared.sum(axis=1) * (diff * diff).sum(axis=1))
    return out


def _nearest(q: np.ndarray, d: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest donors of each row, by distance, then order: row, donor and distance of each."""
    qm, dm = (~np.isnan(q)).astype(float), (~np.isnan(d)).astype(float)
    qz, dz = np.nan_to_num(q), np.nan_to_num(d)
    shared = qm @ dm.T
    squares = (qz * qz) @ dm.T + qm @ (dz * dz).T
    rough = (squares - 2 * (qz @ dz.T)) * q.shape[1] / np.maximum(shared, 1)
    slack = 1e-12 * squares * q.shape[1] / np.maximum(shared, 1)  # far above the rounding errors of the products
    most, least = np.where(shared > 0, rough + slack, np.inf), np.where(shared > 0, rough - slack, np.inf)
    bound = np.partition(most, k - 1, axis=1)[:, k - 1 : k] if most.shape[1] > k else np.inf
    row, donor = np.nonzero((least <= bound) & (shared > 0))
    dist = _exact(q, d, row, donor)
    order = np.lexsort((donor, dist, row))
    row, donor, dist = row[order], donor[order], dist[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], donor[place < k], dist[place < k]


def _candidates(channels: list[str], k: int):
    def values(table: pa.Table, present: np.ndarray) -> np.ndarray:
        columns = [table[c].to_numpy() for c, there in zip(channels, present) if there]
        return np.column_stack(columns).astype(float)

    def search(query: pa.Table, donors: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"recording_id": [], "idx": [], "channel": [], "near": []}
        if query.num_rows and donors.num_rows:
            donors = donors.sort_by("idx")
            present = np.array(query["present"][0].as_py(), dtype=bool)
            names = [c for c, there in zip(channels, present) if there]
            q, d = values(query, present), values(donors, present)
            qidx, didx = query["idx"].to_numpy(), donors["idx"].to_numpy()
            missing = np.isnan(q)
            # Channels of one sensor are mostly missing together; they share their donors and so the search.
            alike: dict[tuple[bytes, bytes], list[int]] = {}
            for j in np.flatnonzero(missing.any(axis=0)):
                alike.setdefault((missing[:, j].tobytes(), np.isnan(d[:, j]).tobytes()), []).append(j)
            for together in alike.values():
                need, able = np.flatnonzero(missing[:, together[0]]), np.flatnonzero(~np.isnan(d[:, together[0]]))
                for start in range(0, len(need) if len(able) else 0, BLOCK_ROWS):
                    block = need[start : start + BLOCK_ROWS]
                    row, donor, dist = _nearest(q[block], d[able], k)
                    found, first = np.unique(row, return_index=True)
                    ends = pa.array(np.append(first, len(row)).astype("int32"))
                    for j in together if len(row) else []:
                        fields = [pa.array(dist), pa.array(didx[able[donor]]), pa.array(d[able[donor], j])]
                        rows["near"].append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["dist", "donor", "value"])))
                        rows["idx"].append(pa.array(qidx[block[found]]))
                        rows["recording_id"].append(pa.array(np.full(len(found), query["recording_id"][0].as_py())))
                        rows["channel"].append(pa.array([names[j]] * len(found), pa.string()))
        near = pa.list_(pa.struct([("dist", pa.float64()), ("donor", pa.int64()), ("value", pa.float64())]))
        kinds = {"recording_id": pa.int64(), "idx": pa.int64(), "channel": pa.string(), "near": near}
        return pa.table({c: pa.chunked_array(rows[c], kind) for c, kind in kinds.items()})

    return search


def knn_impute(grid: DataFrame, channels: list[str], k: int = K_NEIGHBOURS, chunk_steps: int = CHUNK_STEPS,
               radius: int | None = None) -> DataFrame:
    """Grid rows with each missing value filled from its ``k`` nearest steps of the same recording."""
    present = grid.where(F.col("value").isNotNull()).select("recording_id", "channel").distinct()
    mask = present.groupBy("recording_id").agg(F.collect_set("channel").alias("have")).select(
        "recording_id", F.array(*[F.array_contains("have", c) for c in channels]).alias("present")
    )
    bounds = grid.groupBy("recording_id").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    wide = grid.groupBy("recording_id", "idx").pivot("channel", channels).agg(F.first("value"))
    wide = wide.join(bounds, "recording_id").join(mask, "recording_id")
    # Stored once: the wide table is read three times (queries, donors, chunk pairs).
    wide = wide.withColumn("chunk", F.floor((F.col("idx") - F.col("lo")) / F.lit(chunk_steps))).checkpoint()
    missing_any = F.lit(False)
    for j, c in enumerate(channels):
        missing_any = missing_any | (F.col(c).isNull() & F.col("present")[j])
    queries = wide.where(missing_any)
    if radius is None:
        # Incomplete steps may lie far apart.  Gathered in full chunks, they need few copies of the donors.
        sizes = queries.groupBy("recording_id").agg(F.ceil(F.count(F.lit(1)) / chunk_steps).alias("chunks"))
        queries = queries.join(sizes, "recording_id").withColumn("chunk", F.pmod(F.xxhash64("idx"), F.col("chunks")))
    q_chunks = queries.select("recording_id", F.col("chunk").alias("qchunk")).distinct().checkpoint()
    n_chunks = F.floor((F.col("hi") - F.col("lo")) / F.lit(chunk_steps)).cast("bigint")
    if radius is None:
        span_lo, span_hi = F.lit(0).cast("bigint"), n_chunks
    else:
        reach = -(-radius // chunk_steps)
        span_lo = F.greatest(F.col("qchunk") - reach, F.lit(0)).cast("bigint")
        span_hi = F.least(F.col("qchunk") + reach, n_chunks)
    pairs = q_chunks.join(bounds, "recording_id").select(
        "recording_id", "qchunk", F.explode(F.sequence(span_lo, span_hi)).alias("dchunk")
    )
    cols = ["recording_id", "idx", "present", *channels]

    def fresh(frame: DataFrame, chunk: str) -> DataFrame:
        # New column identities, so the two sides of the cogroup are distinct plans.
        return frame.select(*[F.col(c).alias(chunk if c == "chunk" else c) for c in ["chunk", *cols]])

    q_side = fresh(queries, "qchunk").join(pairs, ["recording_id", "qchunk"]).select("qchunk", "dchunk", *cols)
    d_side = fresh(wide, "dchunk").join(pairs, ["recording_id", "dchunk"]).select("qchunk", "dchunk", *cols)
    cands = q_side.groupBy("recording_id", "qchunk", "dchunk").cogroup(d_side.groupBy("recording_id", "qchunk", "dchunk")).applyInArrow(
        _candidates(channels, k), _CANDIDATES
    )
    nearest = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
    total = F.aggregate("nearest", F.lit(0.0), lambda acc, n: acc + n["value"])
    filled = cands.groupBy("recording_id", "idx", "channel").agg(nearest.alias("nearest")).select(
        "recording_id", "idx", "channel", (total / F.size("nearest")).alias("knn")
    )
    means = grid.groupBy("recording_id", "channel").agg(F.avg("value").alias("channel_mean"))
    out = grid.join(filled, ["recording_id", "idx", "channel"], "left").join(means, ["recording_id", "channel"])
    return out.select("recording_id", "channel", "idx", F.coalesce("value", "knn", "channel_mean").alias("value"))
