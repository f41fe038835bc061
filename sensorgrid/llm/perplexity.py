"""Document quality by the perplexity of a character n-gram model.

An interpolated Kneser-Ney model with three discounts per order is trained on
the trusted documents of each language.  Documents that it finds much more
surprising than it finds trusted ones are unlike good text.

Neither the model nor the counts ever sit on one machine.  Documents are
handled in blocks of one language; every block asks once for each n-gram of its
texts, joins give their probabilities, and these go back to the block, where
the texts are scored.  The texts are written once, compressed and bucketed by
block, and never shuffled.  The n-grams of all documents take part, and all
trusted documents are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.session import scratch_path

ORDER = 4
BLOCK_ROWS = 16_384
# Texts are cut into n-grams in slices of so many, which bounds a task's memory.
SLICE_ROWS = 256
# Probability of a character the model has never seen, as one of so many.
ALPHABET = 10_000
# A language's documents pass up to this quantile of its trusted documents' perplexity, times the margin.
PASSING_QUANTILE, MARGIN = 0.99, 2.0


def tidy(texts: list[str | None]) -> list[str]:
    """Texts in lower case with white space reduced to single blanks."""
    return [" ".join((text or "").replace("\0", " ").lower().split()) for text in texts]


def characters(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all tidy texts, each after ``order - 1`` line breaks, and the number of characters per text."""
    start = "\n" * (order - 1)
    joined = "".join(start + text for text in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return points, np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))


def gram_codes(windows: np.ndarray) -> np.ndarray:
    """A 64-bit code of each row of code points."""
    codes = np.zeros(len(windows), dtype=np.uint64)
    for column in range(windows.shape[1]):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + windows[:, column]
    return codes


def sliding(points: np.ndarray, order: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(points, order) if len(points) >= order else points[:0].reshape(0, order)


def add_up(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``windows`` and the sums of their ``counts``."""
    _, first, which = np.unique(gram_codes(windows), return_index=True, return_inverse=True)
    return windows[first], np.bincount(which, weights=counts, minlength=len(first)).astype(np.int64)


def count_grams(texts: list[str], order: int, held: tuple | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """Distinct n-grams of tidy texts, as rows of code points, and their numbers, added to those already ``held``."""
    for begin in range(0, len(texts), SLICE_ROWS):
        windows = sliding(characters(texts[begin : begin + SLICE_ROWS], order)[0], order)
        windows = windows[windows[:, -1] != ord("\n")]
        found = add_up(windows, np.ones(len(windows)))
        held = found if held is None else add_up(*map(np.concatenate, zip(held, found)))
    return held


def spelled(windows: np.ndarray) -> pa.Array:
    """Rows of code points as strings."""
    return pa.array(np.ascontiguousarray(windows).view(f"<U{windows.shape[1]}").ravel().tolist(), pa.string())


def block_grams(documents: DataFrame, order: int) -> DataFrame:
    """The n-grams of every block of ``block, lang, text``: ``block, lang, gram``.

    An n-gram comes once per block if the block's rows follow each other, and otherwise more often.
    """

    def rows(block: int, lang: str, windows: np.ndarray) -> pa.RecordBatch:
        n = len(windows)
        columns = [pa.array([block] * n, pa.int64()), pa.array([lang] * n, pa.string()), spelled(windows)]
        return pa.RecordBatch.from_arrays(columns, names=["block", "lang", "gram"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            parts = dict(tuple(batch.to_pandas().groupby(["block", "lang"])))
            for key in held.keys() - parts.keys():
                yield rows(*key, held.pop(key)[0])
            for key, part in parts.items():
                held[key] = count_grams(tidy(part["text"]), order, held.get(key))
        for key, (windows, _) in held.items():
            yield rows(*key, windows)

    return documents.select("block", "lang", "text").mapInArrow(collect, "block bigint, lang string, gram string")


def trusted_counts(packed: DataFrame, trusted: DataFrame, order: int) -> DataFrame:
    """How often each n-gram occurs in the trusted texts (``block, doc_id``) of each block: ``lang, gram, count``."""

    def count(packed: pa.Table, trusted: pa.Table) -> pa.Table:
        found, lang = None, None
        for rows in packed["rows"] if len(trusted) else []:
            part = pa.ipc.open_stream(rows.as_buffer()).read_all()
            lang = part["lang"][0].as_py()
            good = part.filter(pc.is_in(part["doc_id"], trusted["doc_id"].combine_chunks()))
            found = count_grams(good["text"].to_pylist(), order, found)
        windows, counts = found or (np.zeros((0, order), "<u4"), np.zeros(0, np.int64))
        return pa.table([pa.array([lang] * len(counts), pa.string()), spelled(windows), counts], names=["lang", "gram", "count"])

    blocks = packed.groupBy("block").cogroup(trusted.groupBy("block"))
    return blocks.applyInArrow(count, "lang string, gram string, count bigint")


def discount(count: Column) -> Column:
    return F.when(count == 1, F.col("d1")).when(count == 2, F.col("d2")).otherwise(F.col("d3"))


def discounts(level: DataFrame) -> DataFrame:
    """The three discounts of each language, from how many n-grams occur once, twice, three and four times."""
    n = {k: F.greatest(F.count(F.when(F.col("count") == k, 1)), F.lit(1)).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)}
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    share = lambda k: F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}")))
    return level.groupBy("lang").agg(*n.values()).select("lang", *[share(k).alias(f"d{k}") for k in (1, 2, 3)])


def train(counts: DataFrame, order: int) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Tables per order: ``lang, gram, own`` (discounted share) and ``lang, context, rest`` (weight of the next order).

    ``counts`` has ``lang, gram, count``.  Lower orders count the different characters before an n-gram.
    """
    spark, model, level = counts.sparkSession, {}, counts
    for n in range(order, 0, -1):
        path = scratch_path(spark, f"model-{n}")
        level.write.parquet(path + "/counts")
        level = spark.read.parquet(path + "/counts")
        discounted = level.join(discounts(level), "lang").withColumn("context", F.substring("gram", 1, n - 1))
        taken = F.least("count", discount(F.col("count")))
        contexts = discounted.groupBy("lang", "context").agg(
            F.sum("count").alias("total"), (F.sum(taken) / F.sum("count")).alias("rest")
        )
        contexts.write.parquet(path + "/contexts")
        contexts = spark.read.parquet(path + "/contexts")
        own = discounted.join(contexts, ["lang", "context"]).select(
            "lang", "gram", ((F.col("count") - taken) / F.col("total")).alias("own")
        )
        model[n] = own, contexts.select("lang", "context", "rest")
        level = level.groupBy("lang", F.substring("gram", 2, n).alias("gram")).agg(F.count("*").alias("count"))
    return model


def probabilities(grams: DataFrame, model: dict[int, tuple[DataFrame, DataFrame]], n: int) -> DataFrame:
    """Add the probability ``p`` of the last character given those before it to distinct ``lang, gram`` rows."""
    if n == 0:
        return grams.withColumn("p", F.lit(1.0 / ALPHABET))
    own, contexts = model[n]
    shorter = F.substring("gram", 2, n)
    lower = probabilities(grams.select("lang", shorter.alias("gram")).distinct(), model, n - 1)
    lower = lower.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("lower"))
    found = (
        grams.withColumns({"context": F.substring("gram", 1, n - 1), "shorter": shorter})
        .join(own, ["lang", "gram"], "left")
        .join(contexts, ["lang", "context"], "left")
        .join(lower, ["lang", "shorter"])
    )
    p = F.coalesce("own", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("lower")
    return found.select("lang", "gram", p.alias("p"))


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block, with tidy texts, in one compressed piece."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))
    for batch in batches:
        table = pa.Table.from_batches([batch])
        texts = pa.array(tidy(table["text"].to_pylist()), pa.large_string())
        table = table.drop_columns("text").append_column("text", texts)
        blocks, pieces = table["block"].unique(), []
        for block in blocks:
            sink = pa.BufferOutputStream()
            part = table.filter(pc.equal(table["block"], block)).drop_columns("block").combine_chunks()
            with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                writer.write_table(part)
            pieces.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_pydict({"block": blocks, "rows": pa.array(pieces, pa.binary())})


def score_blocks(packed: DataFrame, grams: DataFrame, order: int) -> DataFrame:
    """``doc_id, lang, characters, log_likelihood`` from the blocks' packed texts and ``block, gram, p``."""

    def score(packed: pa.Table, known: pa.Table) -> pa.Table:
        codes = gram_codes(np.array(known["gram"].to_pylist(), dtype=f"<U{order}").view("<u4").reshape(-1, order))
        ranked = np.argsort(codes)
        codes, logs = codes[ranked], np.append(np.log(known["p"].to_numpy())[ranked], 0.0)
        parts = []
        for rows in packed["rows"]:
            for part in pa.ipc.open_stream(rows.as_buffer()).read_all().to_batches(max_chunksize=SLICE_ROWS):
                points, lengths = characters(part["text"].to_pylist(), order)
                # Windows that end in the line breaks between texts are not among the codes and are never summed.
                at = np.searchsorted(codes, gram_codes(sliding(points, order)))
                so_far = np.concatenate(([0.0], np.cumsum(logs[at])))
                begin = np.cumsum(lengths + order - 1) - (lengths + order - 1)
                filled, sums = lengths > 0, np.zeros(len(lengths))
                sums[filled] = so_far[(begin + lengths)[filled]] - so_far[begin[filled]]
                parts.append(pa.table([part["doc_id"], part["lang"], lengths, sums], names=names))
        return pa.concat_tables(parts)

    names = ["doc_id", "lang", "characters", "log_likelihood"]
    schema = "doc_id bigint, lang string, characters bigint, log_likelihood double"
    return packed.groupBy("block").cogroup(grams.groupBy("block")).applyInArrow(score, schema)


def score_documents(documents: DataFrame, trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """Perplexity of every document and whether it passes its language's limit.

    ``documents`` has ``doc_id, lang, text, block``; rows of one ``block`` and language are scored together, so a block
    should hold some thousands.  ``trusted`` lists the ``doc_id`` of trusted documents.  Returns ``doc_id, lang, characters,
    perplexity, limit, kept``, one row per document.  Null languages count as one language.  Texts without characters
    have no perplexity and are not kept; languages without trusted documents have no limit.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    known = trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()
    lang = F.coalesce("lang", F.lit(""))
    texts = documents.select("doc_id", lang.alias("lang"), "text", F.xxhash64("block", lang).alias("block"))
    path = scratch_path(spark, "packed-texts")
    table = "packed_texts_" + path[-12:]
    packed = texts.select("block", "doc_id", "lang", "text").mapInArrow(pack_texts, "block bigint, rows binary")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed.write.bucketBy(buckets, "block").saveAsTable(table, format="parquet", path=path, compression="none")
    packed = spark.table(table)

    good = texts.select("block", "doc_id").join(known, "doc_id", "left_semi")
    counts = trusted_counts(packed, good, order).groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    model = train(counts, order)
    asked = stored(block_grams(texts, order), "block-grams")
    answers = asked.join(probabilities(asked.select("lang", "gram").distinct(), model, order), ["lang", "gram"])
    likelihoods = stored(score_blocks(packed, answers.select("block", "gram", "p"), order), "likelihoods")
    spark.sql(f"DROP TABLE {table}")
    perplexity = F.when(F.col("characters") > 0, F.exp(-F.col("log_likelihood") / F.col("characters")))
    scored = likelihoods.join(known, "doc_id", "left").withColumn("perplexity", perplexity)
    limits = scored.where("trusted = 1").groupBy("lang").agg(
        (F.percentile_approx("perplexity", PASSING_QUANTILE, 10_000) * MARGIN).alias("limit")
    )
    passes = F.col("perplexity").isNotNull() & (F.col("limit").isNull() | (F.col("perplexity") <= F.col("limit")))
    return scored.join(limits, "lang", "left").select(
        "doc_id", F.nullif("lang", F.lit("")).alias("lang"), "characters", "perplexity", "limit", passes.alias("kept")
    )


def numbered_blocks(stored: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block`` to a table just read from Parquet: runs of ``rows`` rows of one file."""
    place = F.floor(F.col("_metadata.row_index") / rows)
    return stored.withColumn("block", F.xxhash64("_metadata.file_path", place))
