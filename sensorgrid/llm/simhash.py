"""Near duplicates by SimHash.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
are linked when they differ in at most ``MOST_BITS`` bits, and linked texts form
groups.  All links are found, without comparing all pairs:

1. A fingerprint is cut into 32 segments of two bits and mapped to the bit
   count of each.  The Manhattan distance between two such count vectors never
   exceeds the number of differing bits.
2. The segments form six bands.  Vectors within distance 3 differ in at most
   three bands, so they share a grid cell in one of the 20 grids that use the
   counts of three bands.  Fingerprints meet in those cells.
3. Pairs that meet are tested by Manhattan distance, then by their actual bits.

Equal fingerprints are merged before the join, so a text that was copied a
million times takes part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.session import scratch_path

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
BANDS = 6
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, each counted as often as it occurs."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(len(words) - width + 1, 1)
    last = ends[width - 1 :] if len(words) >= width else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), last.tolist())), dtype="<u8", count=count
    )
    ones = np.zeros(64, dtype=np.int64)
    for block in np.array_split(hashes, count // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        # The column type is a signed integer with the same 64 bits.
        yield pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))


def signed(bits: int) -> int:
    """The signed 64-bit integer with these bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, in unary (0, 01 or 11), so that XOR measures Manhattan distance."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    either = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(either)


def grid_masks(most_bits: int = MOST_BITS, bands: int = BANDS) -> list[int]:
    """Bit masks of the grids: one per choice of ``bands - most_bits`` bands."""
    edges = [2 * (32 * i // bands) for i in range(bands + 1)]
    band = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(bands)]
    return [signed(sum(chosen)) for chosen in combinations(band, bands - most_bits)]


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(nodes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs of ``node, fingerprint`` rows with at most ``most_bits`` differing bits, as ``a, b``.

    Fingerprints must be distinct.  A pair can come up more than once.
    """
    grids = F.array(*[F.lit(mask) for mask in grid_masks(most_bits, max(BANDS, most_bits + 1))])
    cells = nodes.select("node", "fingerprint", segment_counts(F.col("fingerprint")).alias("counts"), F.posexplode(grids)).select(
        "node", "fingerprint", "counts", F.col("pos").alias("grid"), F.col("counts").bitwiseAND(F.col("col")).alias("cell")
    )
    other = cells.select(
        F.col("node").alias("b"), F.col("fingerprint").alias("fingerprint_b"), F.col("counts").alias("counts_b"), "grid", "cell"
    )
    met = cells.join(other, ["grid", "cell"]).where(F.col("node") < F.col("b"))
    near = met.where(differing_bits("counts", "counts_b") <= most_bits)
    return near.where(differing_bits("fingerprint", "fingerprint_b") <= most_bits).select(F.col("node").alias("a"), "b")


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``pairs`` (``a, b``), as ``node, root``.

    Alternates two steps that hang each node under the smallest of its neighbours until the links are stars.  Links
    are stored after every round, so a lost executor costs one round at most.
    """
    spark = pairs.sparkSession

    def hang(links: DataFrame, larger: bool) -> DataFrame:
        """Link the neighbours of every node (only larger or only smaller ones) to the smallest of them and itself."""
        both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "near") if larger else links.toDF("near", "node")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        moved = both.join(least, "node").where(F.col("near") > F.col("node") if larger else F.col("near") != F.col("least"))
        moved = moved.select(F.col("least").alias("a"), F.col("near").alias("b"))
        return moved if larger else moved.union(least.select("least", "node"))

    def stored(links: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        links.distinct().write.parquet(path)
        links = spark.read.parquet(path)
        return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, state = stored(pairs)
    while True:
        links, new_state = stored(hang(hang(links, larger=True), larger=False))
        if new_state == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = new_state


def text_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the SimHash ``fingerprint`` (signed 64 bits) of every text; 0 for null and empty texts."""
    return documents.select("doc_id", F.pandas_udf(fingerprint_texts, "bigint")(F.col("text")).alias("fingerprint"))


def near_duplicate_groups(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` that chains of links lead to, to ``doc_id, fingerprint`` rows.

    Every row is kept, repeated ones too.  An empty table gives an empty result.
    """
    spark = fingerprints.sparkSession
    path = scratch_path(spark, "distinct-fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)
    roots = connected(close_pairs(distinct.where("node IS NOT NULL"), most_bits))
    # Documents alone with their fingerprint and without links are their own group and need no partner here.
    groups = distinct.join(roots, "node", "left").where("copies > 1 OR root IS NOT NULL")
    groups = groups.select("fingerprint", F.coalesce("root", "node").alias("root"))
    return fingerprints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )
