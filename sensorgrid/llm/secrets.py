"""Finding credentials in texts.

Three patterns find the usual forms: assignments to a secret-like name, access
key ids and long hexadecimal strings.  Keys of other forms have no fixed
pattern but look random, so every long run of key characters is also tested
for randomness within its encoding:

* chi-squared: are the alphabet's symbols used equally often,
* runs: do symbols of the alphabet's lower and upper half alternate as often as
  in random strings,
* serial correlation: does a symbol say anything about the next.

The smallest of the three p-values (times three) says how unlikely the string
is for a random one.  A Benjamini-Hochberg step clears strings as ordinary
text, separately for each encoding and length class: many short words then
cannot shift the bar for long keys, and in every class at most ``CLEAR_RATE``
of the cleared strings are expected to be random after all.  Whatever is not
cleared is reported.

All work is built-in Spark expressions, within the row of the document; only
counts per class are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorgrid.llm.text import let, text_or_empty
from sensorgrid.session import scratch_path

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run that is too short holds no longer one, so the least length can stand in the pattern itself.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Padding ends a key, so that a name and "=" before it are no part of it.
KEY_LIKE = r"[A-Za-z0-9+/_-]{20,}=*"
# No encoding holds the special characters of both; a run with both is read in either way.
KEY_READINGS = [r"[A-Za-z0-9_-]{20,}=*", r"[A-Za-z0-9+/]{20,}=*"]

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
# Alphabets from narrow to wide; a string is taken to be in the first that holds all of its characters.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "upper_hex": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "upper_base36": DIGITS + UPPER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
CLEAR_RATE = 0.01
# p-values are counted in steps of a quarter power of two.
P_STEPS = 4


def find_spans(text: Column, pattern: str, fits=None) -> Column:
    """All matches of ``pattern`` from left to right as ``start, end, found``, in characters, end exclusive."""

    def place(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

        def add(state: Column, item: Column) -> Column:
            begin = state["end"] + item["gap"]
            end = begin + F.length(item["found"])
            span = F.struct(begin.alias("start"), end.alias("end"), item["found"].alias("found"))
            return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("found"), g.alias("gap")))
        return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add)["spans"]).otherwise(F.array())

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return spans if fits is None else F.filter(spans, fits)


def key_spans(text: Column) -> Column:
    """Spans that may be keys; those cut from one run of key characters can overlap."""

    def parts(run: Column) -> Column:
        shifted = lambda part: F.struct(
            (run["start"] + part["start"]).alias("start"), (run["start"] + part["end"]).alias("end"), part["found"].alias("found")
        )
        readings = [F.transform(find_spans(run["found"], reading), shifted) for reading in KEY_READINGS]
        mixed = run["found"].rlike("[+/]") & run["found"].rlike("[_-]")
        return F.when(mixed, F.array_sort(F.array_union(*readings))).otherwise(F.array(run))

    return F.flatten(F.transform(find_spans(text, KEY_LIKE), parts))


def tail_probability(z: Column) -> Column:
    """Two-sided p-value of a standard normal value (Chebyshev fit of erfc, relative error below 2e-7)."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + x / 2)
    # Published coefficients of the fit, lowest power first.
    fit = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    power = F.lit(fit[-1])
    for c in reversed(fit[:-1]):
        power = power * t + c
    return t * F.exp(power - x * x)


def randomness(string: Column, alphabet: str) -> Column:
    """p-value of ``string`` for being random over ``alphabet``: the battery's smallest, corrected for three tests."""
    k = len(alphabet)

    def battery(body: Column) -> Column:
        n = F.length(body)
        counts = F.transform(
            F.array(*map(F.lit, alphabet)), lambda c: (n - F.length(F.replace(body, c, F.lit("")))).cast("double")
        )
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        # Wilson-Hilferty turns chi-squared into a normal value.
        spread = 2 / (9 * (k - 1))
        uniform = (F.cbrt((squares * k / n - n) / (k - 1)) - (1 - spread)) / spread**0.5

        halves = F.translate(body, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
        changes = F.regexp_count(halves, F.lit("0(?=1)|1(?=0)"))
        share = 2 * (k // 2) * (k - k // 2) / k**2
        runs = (changes - (n - 1) * share) / F.sqrt((n - 1) * share * (1 - share))

        codes = F.transform(F.split(body, ""), lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
        products = let(codes, lambda x: F.zip_with(x, F.slice(x, F.lit(2), n), lambda a, b: F.coalesce(a * b, F.lit(0.0))))
        serial = F.aggregate(products, F.lit(0.0), lambda total, p: total + p) / ((k**2 - 1) / 12 * F.sqrt(n - 1.0))

        # Only too much repetition speaks against a random string, so the first test is one-sided.
        return F.least(F.lit(1.0), 3 * tail_probability(F.greatest(uniform, F.abs(runs), F.abs(serial))))

    return let(F.rtrim(string, F.lit("=")), battery)


def classify(span: Column) -> Column:
    """A key-like span with its encoding and length class (null where it can't be a key) and p-value step."""
    body = F.rtrim(span["found"], F.lit("="))
    # A key of letters alone, in one case, would be a rare accident; such strings are words.
    words = body.rlike("^([a-z_/+-]+|[A-Z_/+-]+|[A-Z]?[a-z]+)$") | (F.length(body) < 20)
    encoding, p = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, alphabet in reversed(ENCODINGS.items()):
        held = F.translate(body, alphabet, "") == ""
        encoding = F.when(held, F.lit(name)).otherwise(encoding)
        p = F.when(held, randomness(body, alphabet)).otherwise(p)
    family = F.when(~words, F.concat_ws(":", encoding, F.floor(F.log2(F.length(body))).cast("string")))
    step = F.floor(-F.log2(F.greatest(p, F.lit(1e-60))) * P_STEPS).cast("int")
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.when(encoding.isNotNull(), family).alias("family"), step.alias("step")
    )


def clearing_steps(candidates: DataFrame, rate: float = CLEAR_RATE) -> dict[str, int]:
    """Per class, the p-value step from which strings are ordinary text (Benjamini-Hochberg over ``family, step``).

    The result has one entry per encoding and power of two of length, whatever the size of the corpus.
    """
    counts = candidates.groupBy("family", "step").agg(F.count("*").alias("strings"))
    smaller = F.sum("strings").over(Window.partitionBy("family").orderBy(F.col("step").desc()))
    ranked = counts.select("family", "step", smaller.alias("rank"), F.sum("strings").over(Window.partitionBy("family")).alias("all"))
    # Every string of a step has a p-value of at most 2 ** (-step / P_STEPS).
    passing = ranked.where(F.pow(F.lit(2.0), -F.col("step") / P_STEPS) <= rate * F.col("rank") / F.col("all"))
    return {row["family"]: row["step"] for row in passing.groupBy("family").agg(F.min("step").alias("step")).collect()}


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of possible credentials in every text.

    Takes ``doc_id, text`` and returns ``doc_id, assign, access, hex, random``, one row per input row; each list holds
    ``start, end`` in characters, end exclusive.  A null text has none.  A credential can be in more than one list.
    """
    spark = documents.sparkSession
    text = F.col("text")
    bounds = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    long_enough = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6
    path = scratch_path(spark, "secret-spans")
    documents.select("doc_id", text_or_empty(text).alias("text")).select(
        "doc_id",
        bounds(find_spans(text, ASSIGN, long_enough)).alias("assign"),
        bounds(find_spans(text, ACCESS)).alias("access"),
        bounds(find_spans(text, HEX)).alias("hex"),
        F.transform(key_spans(text), classify).alias("tested"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    candidates = found.select(F.explode("tested").alias("t")).select("t.family", "t.step").where("family IS NOT NULL")
    steps = clearing_steps(candidates)
    ordinary = F.lit(False)
    limits = F.create_map(*[F.lit(v) for pair in steps.items() for v in pair]) if steps else None

    def suspicious(t: Column) -> Column:
        cleared = F.coalesce(t["step"] >= F.element_at(limits, t["family"]), ordinary) if steps else ordinary
        return t["family"].isNotNull() & ~cleared

    return found.select("doc_id", "assign", "access", "hex", bounds(F.filter("tested", suspicious)).alias("random"))
