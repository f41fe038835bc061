import random

import pyarrow as pa

from sensorgrid.llm.jaccard import shingle_sets, similar_groups


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def plain_groups(sets, least_shared=90):
    """The smallest id of every set's group, by comparing all pairs until nothing changes."""
    links = [
        (i, j)
        for i, a in sets.items()
        for j, b in sets.items()
        if i < j and a and b and 100 * len(a & b) >= least_shared * len(a | b)
    ]
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, j in links:
            least = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = least
    return root


def edited_copies(rng, vocabulary, length, copies, edits):
    """A text and copies that each differ from the one before in ``edits`` words."""
    words = rng.choices(vocabulary, k=length)
    for _ in range(copies):
        yield " ".join(words)
        for _ in range(edits):
            words[rng.randrange(length)] = rng.choice(vocabulary)


def test_groups_match_a_comparison_of_all_pairs(documents):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n", "one", "One ", "one two", "ONE TWO", "one two three", "one two three four", "É a b", "é a b"]
    texts += ["a b c " * 50, "a b c " * 80, "repeated words " * 3] * 2
    for length in (8, 15, 25, 40, 70, 120, 250, 600, 1500):
        for edits in (1, max(length // 100, 1), length // 60 + 1):
            texts += edited_copies(rng, vocabulary, length, 8, edits)
    # A passage that many otherwise different texts share.
    passage = rng.choices(vocabulary, k=60)
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.randrange(2, 60))) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    sets = {i: plain_set(t) for i, t in rows}
    expected = plain_groups(sets)
    assert 20 < sum(i != r for i, r in expected.items()) < len(rows) - 20
    got = {r.doc_id: r for r in similar_groups(documents(rows)).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == expected
    wider = similar_groups(documents(rows), least_shared=80).collect()
    assert {r.doc_id: r.component_id for r in wider} == plain_groups(sets, 80)


def test_repeated_rows_long_texts_and_empty_tables(documents):
    long = " ".join(f"x{i * i % 100_003}" for i in range(100_000))
    rows = [(5, long), (3, long + " end"), (3, long + " end"), (9, "apart"), (9, "apart"), (7, None)]
    got = sorted((r.doc_id, r.component_id) for r in similar_groups(documents(rows)).collect())
    assert got == [(3, 3), (3, 3), (5, 3), (7, 7), (9, 9), (9, 9)]
    assert similar_groups(documents([])).count() == 0


def test_a_slice_of_texts_has_the_sets_of_its_texts():
    texts = pa.array([f"É {i} word é {i}  wörd" * (i % 9) for i in range(200)])
    whole = list(shingle_sets(texts))
    assert all((a == b).all() for a, b in zip(shingle_sets(texts.slice(50, 100)), whole[50:150], strict=True))
