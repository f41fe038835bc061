"""Groups of documents whose word shingles agree, by a join on parity sketches.

Two documents are linked when their sets of distinct shingles have a Jaccard
similarity of at least ``LEAST_SHARED`` percent.  All links between different
sets are respected, without comparing all pairs:

1. Linked sets differ in few elements compared with their size, so they lie in
   the same size band or in neighbouring ones.  For every two neighbouring bands
   there is a most number of differing elements, ``d``.
2. A set's sketch has ``d + 1`` segments of 64 bits.  Every element flips one bit,
   so sketches differ in at most as many bits as the sets in elements.  The
   sketches of linked sets therefore have an equal segment, and meet there.
3. Of sets that meet, those whose short sketches (``SHORT_SKETCH`` segments) differ in too many bits are ruled out, and
   the others are compared element by element.

Groups need no list of all links.  Everyone who meets in a segment is first
compared with the one of them who meets the most others.  This settles groups of near copies, however large.
Only sets that are still apart and meet somewhere are then compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.simhash import connected
from sensorgrid.llm.text import text_slices
from sensorgrid.session import scratch_path

SHINGLE_WORDS = 3
# Links need 100 * intersection >= LEAST_SHARED * union.
LEAST_SHARED = 90
# A size band spans this much more than the sizes of two linked sets can differ.
BAND_MARGIN = 1.01
SHORT_SKETCH = 4
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def scrambled(codes: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers, one for each code."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingle_set(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles, from the hashes of a text's words in order.

    A text with fewer words than ``width`` is one shingle, and one without words has none.
    """
    width = min(len(words), width)
    if not width:
        return words
    count = len(words) - width + 1
    codes = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        codes = scrambled(codes * MIX[0] + words[i : i + count])
    return np.unique(codes)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of every text, with A-Z in lower case."""
    # Trimming comes first: ascii_lower gives broken text for a slice of an array.
    tidy = pc.ascii_lower(pc.ascii_trim_whitespace(texts.cast(pa.large_string()).fill_null("")))
    split = pc.ascii_split_whitespace(tidy)
    words = split.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()), dtype=np.uint64)
    hashes, filled = hashes[words.indices.to_numpy()], pc.not_equal(tidy, "").to_pylist()
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    for begin, end, has_words in zip(offsets[:-1], offsets[1:], filled):
        yield shingle_set(hashes[begin:end] if has_words else hashes[:0])


def band_growth(least_shared: int) -> float:
    return BAND_MARGIN * 100 / least_shared


def segments(band: int, least_shared: int) -> int:
    """One more than the elements in which a set of this band can differ from a linked one that is no smaller."""
    return int((100 - least_shared) / least_shared * band_growth(least_shared) ** (band + 1)) + 1


def sketch(elements: np.ndarray, count: int) -> np.ndarray:
    """The parity sketch of sorted hashes, in ``count`` segments of 64 bits."""
    of = ((elements >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(of, prepend=-1))
    parity = np.zeros(count, dtype=np.uint64)
    parity[of[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (elements & np.uint64(63)), first)
    return parity


def meeting_keys(elements: np.ndarray, least_shared: int = LEAST_SHARED) -> np.ndarray:
    """Where a set meets others: one key per segment of its sketches, for its band with the next and the one before."""
    if not len(elements):
        return elements
    own, keys = int(np.log(len(elements)) / np.log(band_growth(least_shared))), []
    for band in (own - 1, own):
        count = segments(band, least_shared)
        # Sets that may not differ at all are equal, and equal sets are merged before.
        if count > 1:
            place = np.arange(count, dtype=np.uint64) * MIX[1] + np.uint64(band + 1) * MIX[2:3]
            keys.append(scrambled(sketch(elements, count) * MIX[3] + place))
    return np.concatenate(keys or [elements[:0]])


def set_sketches(documents: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``doc_id``, the size ``n_shingles``, ``digest`` and short ``sketch`` of every text's shingle set, and the ``keys`` where it meets others."""
    numbers = pa.list_(pa.int64())
    schema = pa.schema(
        {"doc_id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.binary(), "sketch": numbers, "keys": numbers}
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, digests, sketches, keys = [], [], [], []
            for elements in shingle_sets(part["text"]):
                sizes.append(len(elements))
                digests.append(xxhash.xxh3_128_digest(elements.tobytes()))
                sketches.append(sketch(elements, SHORT_SKETCH).view(np.int64))
                keys.append(meeting_keys(elements, least_shared).view(np.int64))
            lists = [
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, of)], dtype=np.int32), np.concatenate(of))
                for of in (sketches, keys)
            ]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(digests), *lists], schema=schema)

    columns = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>, keys array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(describe, columns)


def element_sets(documents: DataFrame) -> DataFrame:
    """``node`` (the row's ``doc_id``) and its shingle set as sorted 64-bit hashes in ``elements``."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [s.tobytes() for s in shingle_sets(part["text"])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], names=["node", "elements"])

    return documents.select("doc_id", "text").mapInArrow(elements, "node bigint, elements binary")


def may_be_linked(a: str, b: str, least_shared: int) -> Column:
    """False if the short sketches of two sets differ in more bits than linked sets of their sizes can in elements."""
    bits = sum(F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in range(SHORT_SKETCH))
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return bits * (100 + least_shared) <= sizes * (100 - least_shared)


def similar(pairs: DataFrame, sets: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["elements_a"], batch["elements_b"]):
                one, other = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                both = np.sort(np.concatenate([one, other]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= least_shared * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda side: sets.select(F.col("node").alias(side), F.col("elements").alias(f"elements_{side}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").mapInArrow(compare, "a bigint, b bigint")


def similar_groups(documents: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` that chains of links lead to.  Texts that are null or have no words are
    linked with nothing, not even each other.  ``doc_id`` must name one text.  Every row is kept, repeated ones too, and
    an empty table gives an empty result.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The ``pairs`` that are linked; only the texts they name are cut into shingles again."""
        named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = documents.join(stored(named, f"{name}-names"), "doc_id", "left_semi")
        return stored(similar(pairs, stored(element_sets(texts), f"{name}-sets"), least_shared), f"{name}-links")

    # Tables that are stored before a join have a known size, so Spark broadcasts the small ones only.
    stored_sketches = stored(set_sketches(documents, least_shared), "set-sketches")
    sketches = stored_sketches.where("n_shingles > 0")
    distinct = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-sets")
    copies = sketches.join(distinct.where("copies > 1"), "digest").where("doc_id != node").select("doc_id")
    placed = sketches.join(stored(copies, "copies"), "doc_id", "left_anti")
    placed = placed.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    # Keys grow with the documents, so this join never broadcasts.
    crowds = placed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    crowded = stored(placed.join(crowds.hint("merge"), "key"), "crowded-keys")
    # The set in the middle of a group of near copies meets the most others, and is linked with the most.
    met_by = crowded.groupBy("node").agg(F.sum("members").alias("meets"))
    hosts = crowded.join(met_by, "node").groupBy("key").agg(F.max_by("node", F.struct("meets", "node")).alias("host"))
    meetings = stored(crowded.select("key", "node").join(hosts, "key"), "meetings")

    shapes = stored_sketches.select(F.col("doc_id").alias("node"), F.struct("n_shingles", "sketch").alias("shape"))
    with_host = meetings.where("host != node").select(F.col("host").alias("a"), F.col("node").alias("b")).distinct()
    for side in ("a", "b"):
        with_host = with_host.join(shapes.select(F.col("node").alias(side), F.col("shape").alias(f"shape_{side}")), side)
    with_host = stored(with_host.where(may_be_linked("shape_a", "shape_b", least_shared)).select("a", "b"), "host-pairs")
    links = linked(with_host, "host")
    roots = connected(links)

    # In every meeting, sets outside the host's group are compared with all sets of other groups.
    grouped = meetings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    host_roots = roots.select(F.col("node").alias("host"), F.col("root").alias("host_root"))
    grouped = grouped.join(host_roots, "host", "left").withColumn("host_root", F.coalesce("host_root", "host"))
    grouped = stored(grouped.join(shapes, "node"), "grouped-meetings")
    apart = grouped.where("root != host_root").select("key", "node", "root", "shape")
    others = grouped.select(
        "key",
        F.col("node").alias("other"),
        F.col("root").alias("other_root"),
        F.col("shape").alias("other_shape"),
        (F.col("root") != F.col("host_root")).alias("other_apart"),
    )
    met = apart.join(others, "key").where("root != other_root").where(may_be_linked("shape", "other_shape", least_shared))
    met = met.where(~F.col("other_apart") | (F.col("node") < F.col("other")))
    pairs = met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    compared = with_host.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"), "other-pairs")
    links = links.unionByName(linked(pairs, "other"))
    roots = connected(links)

    groups = distinct.join(roots, "node", "left").where("copies > 1 OR root IS NOT NULL")
    groups = groups.select("digest", F.coalesce("root", "node").alias("root"))
    described = stored_sketches.join(groups, "digest", "left")
    return described.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
