import math
import random
from collections import Counter, defaultdict

import pytest

from sensorgrid.llm import perplexity

ORDER = 3


def plain_model(texts):
    """Interpolated modified Kneser-Ney over characters, by its formulas; returns p(gram)."""
    levels = {ORDER: Counter()}
    for text in texts:
        padded = "\n" * (ORDER - 1) + text
        levels[ORDER].update(padded[i : i + ORDER] for i in range(len(text)))
    for n in range(ORDER - 1, 0, -1):
        levels[n] = Counter(gram[1:] for gram in levels[n + 1])
    parts = {}
    for n, counts in levels.items():
        times = [max(sum(c == k for c in counts.values()), 1) for k in range(5)]
        y = times[1] / (times[1] + 2 * times[2])
        d = [0] + [min(max(k - (k + 1) * y * times[k + 1] / times[k], 0.1), k - 0.1) for k in (1, 2, 3)]
        total, taken = defaultdict(float), defaultdict(float)
        for gram, c in counts.items():
            total[gram[:-1]] += c
            taken[gram[:-1]] += d[min(c, 3)]
        parts[n] = counts, d, total, taken

    def p(gram):
        if not gram:
            return 1 / perplexity.ALPHABET
        counts, d, total, taken = parts[len(gram)]
        context, c = gram[:-1], counts.get(gram, 0)
        if context not in total:
            return p(gram[1:])
        return (c - d[min(c, 3)]) / total[context] + taken[context] / total[context] * p(gram[1:])

    return p


def test_perplexity_matches_the_formulas(spark):
    rng = random.Random(9)
    sentence = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(30))
    texts = {i: sentence("aaabbcde") for i in range(60)} | {60: sentence("xyz$%"), 61: "a", 62: "", 63: None, 64: "A  b\n"}
    rows = [(i, "en", text, i % 3) for i, text in texts.items()] + [(100, None, "no model here", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, block bigint")
    good = spark.createDataFrame([(i,) for i in [*range(40), 40, 40, 999]], "doc_id bigint")
    got = {r.doc_id: r for r in perplexity.score_documents(table, good, order=ORDER).collect()}
    assert len(got) == len(rows)
    p = plain_model([texts[i] for i in range(41)])
    for i, text in texts.items():
        clean = " ".join((text or "").lower().split())
        padded = "\n" * (ORDER - 1) + clean
        if clean:
            logs = sum(math.log(p(padded[k : k + ORDER])) for k in range(len(clean)))
            assert got[i].perplexity == pytest.approx(math.exp(-logs / len(clean)), rel=1e-9), i
        else:
            assert got[i].perplexity is None and not got[i].kept
    assert all(got[i].kept for i in range(60)) and not got[60].kept
    assert got[100].kept and got[100].lang is None
    assert perplexity.score_documents(table.limit(0), good, order=ORDER).count() == 0
