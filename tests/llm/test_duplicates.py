import random
from hashlib import sha256

import xxhash

from sensorgrid.llm import exact_dedup, simhash
from sensorgrid.llm.queries import exact_duplicate_report, near_duplicate_report
from sensorgrid.session import scratch_path


def test_the_last_of_equal_texts_stays(documents):
    rows = [(1, "Same Text"), (2, "same text"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 200_000)]
    got = {r.doc_id: r for r in exact_duplicate_report(documents(rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        1: (2, 2, False),
        2: (2, 2, True),
        3: (3, 1, True),
        4: (5, 2, False),
        5: (5, 2, True),
        6: (6, 1, True),
        7: (7, 1, True),
        8: (8, 1, True),
    }
    assert got[1].text_sha256 == sha256(b"same text").hexdigest()
    assert exact_duplicate_report(documents([])).count() == 0


def test_later_batches_meet_the_index(spark, documents):
    path = scratch_path(spark, "test-index")
    index = exact_dedup.DigestIndex(spark, path, "test_digests", buckets=4)

    def add(name, index, *rows):
        digests = exact_dedup.text_digests(documents(rows))
        return {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate_batch(digests, index, name).collect()}

    assert add("a", index, (1, "one"), (2, "two")) == {1: (1, True), 2: (2, True)}
    second = [(3, "TWO"), (4, "three"), (5, "three")]
    expected = {3: (2, False), 4: (5, False), 5: (5, True)}
    assert add("b", index, *second) == expected
    assert add("b", index, *second) == expected, "a batch that runs again gets the same answer"
    spark.sql("DROP TABLE test_digests")
    reopened = exact_dedup.DigestIndex(spark, path, "test_digests", buckets=4, stored=True)
    assert add("c", reopened, (6, "three"), (7, "four")) == {6: (5, False), 7: (7, True)}


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints, most_bits):
    group = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints.items():
            for j, b in fingerprints.items():
                if (a ^ b).bit_count() <= most_bits and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def test_near_duplicates_match_a_comparison_of_all_pairs(documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One Two")]
    for group in range(12):
        words = rng.choices(vocabulary, k=400)
        for _ in range(8):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(400)] = rng.choice(vocabulary)
    got = near_duplicate_report(documents(rows)).collect()
    fingerprints = {i: plain_fingerprint(text) for i, text in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == fingerprints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(fingerprints, 3)
    assert near_duplicate_report(documents([])).count() == 0


def test_chains_of_links_and_every_bit_pattern_are_found(spark):
    rng = random.Random(6)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        step = sum(1 << bit for bit in rng.sample(range(64), 3))
        chain.append(chain[-1] ^ step)
    nodes = {i: f for i, f in enumerate(dict.fromkeys(chain + [rng.getrandbits(64) for _ in range(40)]))}
    rows = spark.createDataFrame([(i, simhash.signed(f)) for i, f in nodes.items()], "doc_id bigint, fingerprint bigint")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    assert got == plain_groups(nodes, 3)
    assert got[60] == 0
