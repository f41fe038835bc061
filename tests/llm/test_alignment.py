import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from sensorgrid.llm import alignment


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.TokenizerPair(*[os.path.join(folder, n) for n in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)])


def plain_alignment(text, pair):
    """Written groups and linked id pairs of one text, by comparing all byte ranges."""
    encoded = next(pair.encode([" " + text])) if text else None
    if encoded is None:
        return 0, 0, "", []
    spans = []
    for ids, token_bytes in zip(encoded, (pair.bytes_a, pair.bytes_b)):
        ranges, at = [], 0
        for i in ids:
            ranges.append((at, at + len(token_bytes[i]), i))
            at = ranges[-1][1]
        spans.append(ranges)
    links = [(i, j) for b, e, i in spans[0] for c, f, j in spans[1] if b < f and c < e]
    groups, begin = [], 0
    for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
        groups.append("|".join(",".join(str(i) for b, _, i in s if begin <= b < end) for s in spans))
        begin = end
    return len(encoded[0]), len(encoded[1]), ";".join(groups), links


def odd_texts():
    rng = random.Random(4)
    pieces = ["the", "tokeniser", " ", "  ", "\n", "\n\n ", "\t", "é", "naïve", "日本語", " ", "'s", "1234567", "<|endoftext|>", "</s>", "<s>", "🙂", "\r\n", "_x", "...", "\x00", "\x1f"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "   ", "a ", " a", "looks like ▁ a blank", "plain words plain words"] * 2
    return texts + ["long " * 20_000 + "end", "unbroken" * 5000]


def test_alignment_matches_a_comparison_of_all_tokens(documents, pair, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 500)
    texts = odd_texts()
    expected = [plain_alignment(t, pair) if len(t or "") < 10_000 else None for t in texts]
    short = [(i, t) for i, t in enumerate(texts) if expected[i]]
    holders = Counter(p for i, _ in short for p in set(expected[i][3]))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    got = {r.doc_id: r for r in alignment.align_tokens(documents(short)).collect()}
    assert len(got) == len(short)
    for i, text in short:
        n_a, n_b, groups, links = expected[i]
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links) == (n_a, n_b, len(links)), text
        assert r.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(holders[p] for p in links)
        assert r.n_best == sum(holders[p] == most[p[0]] for p in links)


def test_long_texts_and_empty_tables(documents, pair):
    texts = [(i, t) for i, t in enumerate(odd_texts()) if len(t or "") > 10_000]
    for r in alignment.align_tokens(documents(texts)).collect():
        a, b = next(pair.encode([" " + dict(texts)[r.doc_id]]))
        assert (r.n_a, r.n_b) == (len(a), len(b)) and r.n_groups <= min(r.n_a, r.n_b) <= r.n_links
    assert alignment.align_tokens(documents([])).count() == 0


def test_known_parts_are_not_aligned_again(pair, monkeypatch):
    texts = [t for t in odd_texts() if len(t or "") < 10_000]
    known = alignment.AlignedParts(pair)
    first = alignment.align_slice(texts, known)
    monkeypatch.setattr(alignment, "KEPT_CHARACTERS", 100)
    assert alignment.align_slice(texts[::-1], alignment.AlignedParts(pair))[0][::-1] == first[0]
    with monkeypatch.context() as closed:
        closed.setattr(alignment, "group_parts", None)
        assert alignment.align_slice(texts, known)[0] == first[0]
    assert 0 < sum(map(len, known.places)) <= 100
    rows, pairs, holders = alignment.align_slice(texts, known)
    counted = [dict(zip(p.tolist(), h.tolist())) for p, h in (first[1:], (pairs, holders))]
    assert counted[0] == counted[1] and [r[:5] for r in rows] == [r[:5] for r in first[0]]
