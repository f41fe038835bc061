"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, matched with the index by a sort-merge anti-join that reads
the index in place (no shuffle of the index), and its unseen digests are
appended.  Each batch has its own partition, so a batch that is run again after
a failure replaces what it had written and gets the same answer.

Texts are equal when they are identical after lower-casing A-Z; a null text
equals an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.session import scratch_path

DIGEST_BUCKETS = 64


def digest_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        # bytes.lower() changes A-Z only
        yield texts.map(lambda t: hashlib.sha256((t or "").encode().lower()).digest())


class DigestIndex:
    """Digests of every text kept so far, stored at ``path`` and known to this session as ``table``.

    Pass ``stored=True`` to go on with an index that an earlier session wrote.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: str, buckets: int = DIGEST_BUCKETS, stored: bool = False
    ):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"PARTITIONED BY (batch) CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{path}'"
        )
        if stored:
            spark.catalog.recoverPartitions(table)

    def before(self, batch: str) -> DataFrame:
        """What the index held before ``batch``, which may have been written already by a run that failed later."""
        return self.spark.table(self.table).where(F.col("batch") != batch).select("digest", "keep_id")

    def append(self, rows: DataFrame, batch: str) -> None:
        """Store ``rows`` (digest, keep_id) as the batch's digests, replacing an earlier attempt."""
        # Spark does not overwrite a table that the same query reads, so the rows are settled in a folder first.
        path = scratch_path(self.spark, "new-digests")
        rows.select("digest", "keep_id").write.parquet(path)
        # One task per bucket writes one sorted file per bucket.
        rows = self.spark.read.parquet(path).repartition(self.buckets, "digest")
        rows.createOrReplaceTempView(f"{self.table}_new")
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch = '{batch}') "
            f"SELECT digest, keep_id FROM {self.table}_new"
        )
        self.spark.catalog.dropTempView(f"{self.table}_new")


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each document's normalised text."""
    digest = F.pandas_udf(digest_texts, "binary")
    return documents.select("doc_id", digest(F.col("text")).alias("digest"))


def deduplicate_batch(digests: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Decide for every row of ``digests`` (doc_id, digest) whether it stays, and add the new texts to the index.

    Of equal texts in the batch the one with the largest ``doc_id`` stays, unless an earlier batch already holds
    the text.  Returns ``doc_id, digest, keep_id, group_size, kept``; ``group_size`` counts the batch's copies.
    Rows that repeat both id and text share one answer.  An empty batch gives no rows.
    """
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size"))
    seen = index.before(batch)
    fresh = groups.join(seen.hint("merge"), "digest", "left_anti")
    index.append(fresh.select("digest", F.col("last_id").alias("keep_id")), batch)

    # A text that occurs once and is new needs no partner, so only the other groups are joined back.
    shared = groups.join(seen.hint("merge"), "digest", "left").where("group_size > 1 OR keep_id IS NOT NULL")
    shared = shared.select(
        "digest", "group_size", F.coalesce("keep_id", "last_id").alias("keep_id"), F.col("keep_id").isNull().alias("new")
    )
    joined = digests.join(shared, "digest", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("new", F.lit(True)) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
    )
