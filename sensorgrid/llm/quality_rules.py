"""Quality rules for documents: fixed limits first, then robust outliers.

Five measures of each text (length, word length, symbols, repeated lines,
repeated word windows) are put on scales where ordinary documents spread
evenly.  For every language and source, the centre and covariance of the
ordinary documents are found with the minimum covariance determinant method:
repeatedly keep the half of the documents nearest to the present centre and
estimate again, until the estimates no longer change.  A document whose Mahalanobis distance is far beyond its group is
rejected.  Junk in the source hardly moves the estimates, because it is not
among the nearest half.  Documents of a small group are judged by the estimates
of their whole language, and where that is small too, by those of all documents.

All work is built-in Spark expressions.  Texts are read once; the estimation
runs over a few numbers per document and shuffles sums and counts only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.llm.text import SPACE, let, text_or_empty, words
from sensorgrid.session import scratch_path

GROUP = ["lang", "source"]
# With a half, the estimates hold as long as most of the documents are ordinary.
CORE_SHARE = 0.5
# The median of chi-squared with five degrees of freedom.
CORE_DISTANCE = 4.351
# Estimates are settled when a step makes the logarithm of the core's volume smaller by no more than this.
SETTLED = 0.001
# Groups with fewer documents than this say too little about what is ordinary; a wider pool judges their documents.
LEAST_DOCUMENTS = 50
# Squared distance beyond which a document is rejected: about one in 65,000 would be if measures were normal.
CUTOFF = 30.0
# Standard deviations that are always allowed, in the order of ``measures``.
LEAST_SPREAD = [0.5, 0.1, 0.05, 0.1, 0.15]


def repeated_words(word_list: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text."""

    def count(grams: Column) -> Column:
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(
            let(F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at")))), in_pairs)
        )

    def in_pairs(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["gram"].eqNullSafe(F.get(ordered, j)["gram"])
        twice = F.filter(ordered, lambda x, i: same(i, i - 1) | same(i, i + 1))
        return let(F.sort_array(twice["at"]), covered)

    def covered(starts: Column) -> Column:
        # A window adds the words up to the next window's start, three at most.
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    grams = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2))
    )
    return let(word_list, lambda w: let(grams(w), count))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    filled = F.filter(F.split(text_or_empty(text), "\n"), lambda line: line.rlike("[^" + SPACE[1:]))
    return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """The counts the rules need, one row per row of ``doc_id, text, lang, source``; a null text has no words."""
    text = text_or_empty(F.col("text"))
    return documents.select("doc_id", *GROUP, text.alias("text"), words(text).alias("words")).select(
        "doc_id",
        *GROUP,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def breaks_limits() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def measures() -> list[Column]:
    n = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / n),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / n),
        F.sqrt(F.col("n_repeat_words") / n),
    ]


def pools() -> list[Column]:
    """The pools a document belongs to, from narrow to wide: its language and source, its language, all documents."""
    keys = [GROUP, GROUP[:1], []]
    part = lambda name, held: (F.col(name) if name in held else F.lit(None).cast("string")).alias(name)
    return [F.struct(F.lit(width).alias("width"), *[part(g, held) for g in GROUP]) for width, held in enumerate(keys)]


def moments() -> dict[str, Column]:
    """What the estimates need of a set of documents: numbers that can be added up."""
    x = [F.col(f"x{i}") for i in range(len(LEAST_SPREAD))]
    products = {f"p{i}{j}": x[i] * x[j] for i in range(len(x)) for j in range(i + 1)}
    return {"n": F.lit(1), **{f"s{i}": x[i] for i in range(len(x))}, **products}


def estimates(sums: DataFrame) -> DataFrame:
    """``centre``, ``scales`` and ``volume`` of every ``pool`` from its summed ``moments``.

    ``scales`` is the inverse Cholesky factor of the covariance, row by row, and ``volume`` half the logarithm of its
    determinant.  Both come from eliminating the entries below the diagonal in the covariance beside a unit matrix.
    """
    k = len(LEAST_SPREAD)
    mean = [F.col(f"s{i}") / F.col("n") for i in range(k)]
    covariance = lambda i, j: F.col(f"p{max(i, j)}{min(i, j)}") / F.col("n") - mean[i] * mean[j]
    rows = {
        f"r{i}": F.array(
            *[covariance(i, j) + (LEAST_SPREAD[i] ** 2 if i == j else 0.0) for j in range(k)],
            *[F.lit(float(i == j)) for j in range(k)],
        )
        for i in range(k)
    }
    found = sums.select("pool", "n", F.array(*mean).alias("centre"), *[row.alias(name) for name, row in rows.items()])
    for j in range(k - 1):
        factor = lambda i: F.get(f"r{i}", F.lit(j)) / F.get(f"r{j}", F.lit(j))
        reduced = lambda i: F.zip_with(f"r{i}", f"r{j}", lambda a, b: a - b * factor(i))
        found = found.withColumns({f"r{i}": reduced(i) for i in range(j + 1, k)})
    pivots = [F.get(f"r{i}", F.lit(i)) for i in range(k)]
    scaled = [F.transform(F.slice(f"r{i}", k + 1, k), lambda v: v / F.sqrt(pivots[i])) for i in range(k)]
    volume = sum(F.log(pivot) for pivot in pivots) / 2
    return found.select("pool", "n", "centre", F.array(*scaled).alias("scales"), volume.alias("volume"))


def distance() -> Column:
    """The squared Mahalanobis distance of ``x0..`` from ``centre``."""
    off = [F.col(f"x{i}") - F.get("centre", F.lit(i)) for i in range(len(LEAST_SPREAD))]
    along = lambda i: sum(F.get(F.get("scales", F.lit(i)), F.lit(j)) * off[j] for j in range(i + 1))
    return sum(F.pow(along(i), F.lit(2.0)) for i in range(len(off)))


def nearer_half(placed: DataFrame) -> DataFrame:
    """The summed ``moments`` of each pool's nearest ``CORE_SHARE`` of documents, and the squared distance ``core`` that holds them.

    ``placed`` has the estimates of a pool beside each of its documents.  Documents are added up by 0.5% steps of
    distance, so one pass finds the limit and the sums within it.
    """
    names = list(moments())
    step = F.ceil(F.log(F.greatest(distance(), F.lit(1e-6))) / 0.005).alias("step")
    steps = placed.select("pool", step, *[m.alias(name) for name, m in moments().items()])
    steps = steps.groupBy("pool", "step").agg(*[F.sum(name).alias(name) for name in names])
    pool = Window.partitionBy("pool")
    before = F.sum("n").over(pool.orderBy("step")) - F.col("n")
    steps = steps.withColumns({"before": before, "all": F.sum("n").over(pool)})
    inside = steps.where(F.col("before") < F.col("all") * CORE_SHARE).groupBy("pool")
    return inside.agg(F.exp(F.max("step") * 0.005).alias("core"), *[F.sum(name).alias(name) for name in names])


def with_pools(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``pools``, the rows of ``found`` that hold for each document, from narrow to wide."""
    for width, key in enumerate(pools()):
        of_width = found.where(F.col("pool.width") == width).select(F.struct(*found.columns).alias(f"pool{width}"))
        # There are few languages, and most documents may share one.
        of_width = F.broadcast(of_width) if width else of_width
        rows = rows.join(of_width, key == F.col(f"pool{width}.pool"), "left")
    names = [f"pool{width}" for width in range(len(pools()))]
    return rows.withColumn("pools", F.filter(F.array(*names), lambda pool: pool.isNotNull())).drop(*names)


def judge(statistics: DataFrame) -> DataFrame:
    """Add ``base_failed``, the scaled squared distance ``outlyingness`` and ``kept`` to rows of ``text_statistics``.

    A document that breaks a fixed limit is not kept and takes no part in the estimates.  Null languages and sources
    form groups of their own.
    """
    spark = statistics.sparkSession
    judged = statistics.withColumn("base_failed", breaks_limits())
    x = [m.alias(f"x{i}") for i, m in enumerate(measures())]
    measured = [f"x{i}" for i in range(len(x))]

    def stored(frame: DataFrame) -> DataFrame:
        path = scratch_path(spark, "quality-estimates")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    candidates = judged.where(~F.col("base_failed")).select(*GROUP, *x)
    members = stored(candidates.select(*measured, F.explode(F.array(*pools())).alias("pool")))
    narrow, wide = F.col("pool.width") == 0, F.col("pool.width") > 0

    def placed(found: DataFrame) -> DataFrame:
        """Every document beside the estimates of each of its pools."""
        # There are few languages, and most documents may share one.
        in_wide = members.where(wide).join(F.broadcast(found.where(wide)), "pool")
        return members.where(narrow).join(found.where(narrow), "pool").unionByName(in_wide)

    sums = members.groupBy("pool").agg(*[F.sum(m).alias(name) for name, m in moments().items()])
    large_enough = (F.col("n") >= LEAST_DOCUMENTS) | (F.col("pool.width") == len(pools()) - 1)
    moving, settled = stored(estimates(sums.where(large_enough))), []
    while not moving.isEmpty():
        # The volume has a lower bound by LEAST_SPREAD, so that every pool settles.
        half = nearer_half(placed(moving))
        nearer = estimates(half).select("pool", F.struct("n", "centre", "scales", "volume").alias("nearer"))
        step = stored(moving.join(half.select("pool", "core"), "pool").join(nearer, "pool"))
        moves = F.col("nearer.volume") < F.col("volume") - SETTLED
        settled.append(step.where(~moves).drop("nearer"))
        moving = step.where(moves).select("pool", "nearer.*")
    empty = moving.withColumn("core", F.lit(0.0))
    found = stored(reduce(DataFrame.unionByName, settled, empty))
    rated = with_pools(judged.select("*", *x), found).withColumn("of", F.get("pools", F.lit(0)))
    rated = rated.select(*judged.columns, *measured, "of.centre", "of.scales", "of.core")
    rated = rated.select(*judged.columns, (distance() / F.greatest(F.col("core") / CORE_DISTANCE, F.lit(1.0))).alias("outlyingness"))
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("outlyingness") <= CUTOFF))
