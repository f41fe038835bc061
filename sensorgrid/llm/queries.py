"""The corpus jobs over a folder of tables, one function per job.

Each function takes ``(spark, root)``, runs its job over whole tables and
returns one row per document, page or conversation with digests of the texts
in place of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.llm import alignment, chat, exact_dedup, jaccard, mixing, packing, perplexity, quality_rules, secrets
from sensorgrid.llm import sharding, simhash, text, warc, whitening
from sensorgrid.session import scratch_path
from sensorgrid.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of every set of equal texts, decided against a new digest index."""
    return exact_duplicate_report(read_table(spark, root, "documents"))


def exact_duplicate_report(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    path = scratch_path(spark, "digest-index")
    index = exact_dedup.DigestIndex(spark, path + "/index", "digests_" + path[-12:])
    exact_dedup.text_digests(documents).write.parquet(path + "/digests")
    decisions = exact_dedup.deduplicate_batch(spark.read.parquet(path + "/digests"), index, "0")
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document so that the sources meet their target weights."""
    return source_mix_report(read_table(spark, root, "documents"))


def source_mix_report(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    path = scratch_path(spark, "document-sizes")
    documents.select("doc_id", "source", text.word_count(F.col("text")).alias("size")).write.parquet(path)
    mix = mixing.mix_sources(spark.read.parquet(path))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies"
    )


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place, with the shards' bytes nearly equal."""
    slot_map = sharding.SlotMap(spark, scratch_path(spark, "slot-map"))
    placed = sharding.shard_records(read_table(spark, root, "documents"), slot_map)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def chat_examples(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as restored from its training examples."""
    restored = chat.read_losses(chat.expand_replies(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return restored.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule counts and whether it is kept."""
    return quality_report(read_table(spark, root, "documents"))


def quality_report(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    path = scratch_path(spark, "text-statistics")
    quality_rules.text_statistics(documents).write.parquet(path)
    return quality_rules.judge(spark.read.parquet(path)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "outlyingness",
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Possible credentials in every document, as spans in characters."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))

    def tagged(kind: str, order: int) -> Column:
        name = lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))
        return F.transform(kind, lambda s: F.struct(s["start"], F.lit(order).alias("order"), name(s).alias("name")))

    def named(*kinds: str) -> Column:
        """Spans as kind:start:end, ordered by start and then by kind as listed."""
        spans = F.concat(*[tagged(kind, order) for order, kind in enumerate(kinds)])
        return F.array_join(F.sort_array(spans)["name"], ",")

    return found.select(
        "doc_id",
        F.size("assign").cast("long").alias("n_assign"),
        F.size("access").cast("long").alias("n_access"),
        F.size("hex").cast("long").alias("n_hex"),
        F.sha2(named("assign", "access", "hex"), 256).alias("base_sha256"),
        named("assign", "access", "hex", "random").alias("spans"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicate_report(read_table(spark, root, "documents"))


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    path = scratch_path(spark, "fingerprints")
    simhash.text_fingerprints(documents).write.parquet(path)
    groups = simhash.near_duplicate_groups(spark.read.parquet(path))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing_report(read_table(spark, root, "documents"))


def packing_report(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    path = scratch_path(spark, "token-pieces")
    pieces = packing.token_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    return packing.pack(pieces, pieces.count())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, read back from web archives through their index."""
    path = scratch_path(spark, "web-archive")
    warc.write_archives(read_table(spark, root, "pages"), path + "/archives").write.parquet(path + "/files")
    warc.index_archives(spark.read.parquet(path + "/files")).write.parquet(path + "/index")
    return warc.read_records(spark.read.parquet(path + "/index")).drop("url", "payload")


def perplexity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled as good."""
    documents = perplexity.numbered_blocks(read_table(spark, root, "documents"))
    good = read_table(spark, root, "labels").where("quality = 1 AND toxic = 0")
    return perplexity.score_documents(documents, good)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their word shingles."""
    return jaccard.similar_groups(read_table(spark, root, "documents"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return alignment.align_tokens(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The main components of every embedding vector, uncorrelated and with variance one."""
    return whitening.whiten(read_table(spark, root, "embeddings"))
