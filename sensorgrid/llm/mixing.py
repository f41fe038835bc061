"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words.  A document of the source should
then appear ``target / source size`` times, which is rarely a whole number.
The fractional parts are rounded together: two documents exchange expected
words, in a random direction, until one of them is in or out for certain.
The exchange keeps the sum of expected words, so a source misses its target by
at most part of one document.

The rounding runs as a reduction tree.  Blocks of about ``BLOCK`` documents are
rounded independently and each hands its one undecided document to the next
level, so a source of any size needs only a few levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorgrid.llm.text import let, unit_hash
from sensorgrid.session import scratch_path

BLOCK = 512


def source_targets(
    sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most_repeats: float = 2.0
) -> DataFrame:
    """Target words per source, from rows of ``source, size``.

    Sources take the weights in turn, in code-point order with null last, and share ``share`` times all words.  No
    target exceeds ``most_repeats`` times its source; what is cut off goes to the other sources by weight.
    Returns ``source, source_size, source_rows, target``, one row per source.
    """
    per_source = sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
        F.count(F.when(F.col("size") > 0, 1)).alias("source_rows"),
    )
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most_repeats))
    ranked = per_source.withColumn("weight", F.array(*map(F.lit, weights))[turn % len(weights)]).withColumn("cap", cap)

    # Filling all sources to one level per weight: the sources that reach their cap come first in this order.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = ranked.withColumn("level", (budget - full_before) / weight_left)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", "source_rows", target.alias("target"))


def settle_pair(state: Column, item: Column, seed: int) -> Column:
    """Move expected words between the undecided document and the next one until one of them is certain."""
    held = state["held"]
    a, b, ratio = held["p"], item["p"], item["size"] / held["size"]
    up = F.least(1 - a, b * ratio)
    down = F.least(a, (1 - b) * ratio)
    rises = F.coalesce(unit_hash(F.lit(seed), held["doc_id"], item["doc_id"]) * (up + down) < down, F.lit(False))

    def settle(change: Column) -> Column:
        first = with_p(held, F.greatest(F.lit(0.0), F.least(F.lit(1.0), a + change)))
        second = with_p(item, F.greatest(F.lit(0.0), F.least(F.lit(1.0), b - change / ratio)))
        return let(F.struct(first.alias("first"), second.alias("second")), lambda pair: keep_undecided(state, pair))

    return F.when(held.isNull(), F.struct(item.alias("held"), state["done"].alias("done"))).otherwise(
        let(F.when(rises, up).otherwise(-down), settle)
    )


def keep_undecided(state: Column, pair: Column) -> Column:
    first, second = pair["first"], pair["second"]
    first_settled = F.least(first["p"], 1 - first["p"]) <= F.least(second["p"], 1 - second["p"])
    settled = F.when(first_settled, first).otherwise(second)
    return F.struct(
        F.when(first_settled, second).otherwise(first).alias("held"),
        F.concat(state["done"], F.array(with_p(settled, F.round(settled["p"])))).alias("done"),
    )


def with_p(document: Column, p: Column) -> Column:
    return F.struct(document["size"].alias("size"), document["doc_id"].alias("doc_id"), p.alias("p"))


DOCUMENT = "struct<size:bigint,doc_id:bigint,p:double>"


def round_block(documents: Column, seed: int) -> Column:
    """Fold a block's documents, largest first, into those decided (``done``) and the undecided one (``held``)."""
    start = F.struct(
        F.lit(None).cast(DOCUMENT).alias("held"), F.array().cast(f"array<{DOCUMENT}>").alias("done")
    )
    return F.aggregate(documents, start, lambda state, item: settle_pair(state, item, seed))


def round_copies(undecided: DataFrame, spark: SparkSession, seed: int, block: int = BLOCK) -> DataFrame:
    """Round the fractions ``p`` of ``source, source_size, target, source_rows, doc_id, size, whole, p`` to 0 or 1."""
    keys = ["source", "source_size", "target"]
    largest = undecided.agg(F.max("source_rows")).first()[0] or 0
    decided, level = [], 0
    while True:
        blocks = F.greatest(F.lit(1), F.ceil(F.col("source_rows") / float(block) ** (level + 1)))
        rows = undecided.withColumn("block", F.pmod(F.xxhash64(F.lit(seed + level), "doc_id"), blocks))
        item = F.struct("size", "doc_id", "p")
        folded = rows.groupBy(*keys, "source_rows", "block").agg(
            round_block(F.sort_array(F.collect_list(item), asc=False), seed).alias("result")
        )
        path = scratch_path(spark, "rounded-copies")
        folded.write.parquet(path)
        folded = spark.read.parquet(path)
        decided.append(folded.select(*keys, F.explode("result.done").alias("document")))
        undecided = folded.where("result.held IS NOT NULL").select(*keys, "source_rows", "result.held.*")
        level += 1
        if largest <= float(block) ** level:
            break
    # One document per source is left; the nearer side keeps its source closest to the target.
    document = F.struct("size", "doc_id", F.round("p").alias("p")).alias("document")
    decided.append(undecided.select(*keys, document))
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result.select(*keys, "document.*")


def mix_sources(
    documents: DataFrame,
    share: float = 1.5,
    weights: tuple[int, ...] = (5, 2, 1),
    most_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    Takes ``doc_id, source, size`` (words) and returns ``doc_id, size, source_size, target, copies``.  Documents
    without words have nothing to add and get 0 copies.  Null sources form one source of their own.  The same rows
    give the same mix on every run; a document's ``doc_id`` is taken to be its own.
    """
    spark = documents.sparkSession
    targets = source_targets(documents, share, weights, most_repeats).withColumnRenamed("source", "name")
    rated = (
        documents.select("doc_id", "source", "size")
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rate", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor("rate"))
        .withColumn("p", F.col("rate") - F.col("whole"))
    )
    columns = ["doc_id", "size", "source_size", "target"]
    certain = rated.where("p = 0").select(*columns, F.col("whole").alias("copies"))
    rounded = round_copies(rated.where("p > 0"), spark, seed)
    rounded = rounded.select(
        *columns, (F.floor(F.col("target") / F.col("source_size")) + F.col("p").cast("long")).alias("copies")
    )
    return certain.unionByName(rounded)
