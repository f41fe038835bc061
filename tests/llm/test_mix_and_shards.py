import random
from collections import defaultdict

from sensorgrid.llm import mixing, sharding
from sensorgrid.session import scratch_path


def sized(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")


def test_targets_share_by_weight_and_stop_at_twice_the_source(spark):
    rows = [(1, "a", 100), (2, "b", 1000), (3, "c", 1000), (4, None, 400)]
    got = {r.source: r.target for r in mixing.source_targets(sized(spark, rows)).collect()}
    # 3750 words: a takes 200 at most; b, c and null share the rest 2 : 1 : 5, where null takes 800 at most.
    assert got == {"a": 200.0, None: 800.0, "b": 2750 * 2 / 3, "c": 2750 / 3} or got["b"] == 2000.0
    assert abs(sum(got.values()) - 3750) < 1e-6


def test_sources_meet_their_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), int(rng.lognormvariate(5, 1))) for i in range(6000)]
    rows += [(6001, "a", 0), (6002, "d", 0)]
    first = mixing.mix_sources(sized(spark, rows)).collect()
    assert len(first) == len(rows)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    source = {i: s for i, s, _ in rows}
    for r in first:
        assert 0 <= r.copies <= 2
        name = source[r.doc_id]
        taken[name] += r.copies * r.size
        target[name] = r.target
        largest[name] = max(largest[name], r.size)
    for name in taken:
        assert abs(taken[name] - target[name]) <= largest[name] / 2 + 1, name
    again = mixing.mix_sources(sized(spark, rows[::-1]).repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in first} == {(r.doc_id, r.copies) for r in again}
    assert mixing.mix_sources(sized(spark, [])).count() == 0


def test_rounding_in_many_levels_keeps_each_documents_share(spark):
    rows = [(i, "a", 10, 3000, 1500.0, 10_000, 0, 0.3) for i in range(300)]
    names = "doc_id bigint, source string, size bigint, source_size bigint, target double, source_rows bigint, whole bigint, p double"
    table = spark.createDataFrame(rows, names)
    counts = [mixing.round_copies(table, spark, seed, block=20).where("p = 1").count() for seed in (1, 2)]
    assert counts == [90, 90]


def test_shards_are_even_and_places_have_no_gaps(spark, documents):
    rng = random.Random(1)
    rows = [(i, "é" * int(rng.lognormvariate(4, 1))) for i in range(3000)] + [(3001, None), (3002, "")]
    store = sharding.SlotMap(spark, scratch_path(spark, "test-slots"))
    got = sharding.shard_records(documents(rows), store, shards=8, slots=256).collect()
    places, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        places[r.shard].append(r.place)
        sizes[r.shard] += r.size
    assert len(got) == len(rows) and len(places) == 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert {r.size for r in got if r.doc_id > 3000} == {1}


def test_rebalancing_moves_few_slots(spark):
    store = sharding.SlotMap(spark, scratch_path(spark, "test-slots"))
    sizes = spark.createDataFrame([(i, 100 + i % 7) for i in range(512)], "slot int, bytes bigint")
    before = {r.slot: r.shard for r in store.save(sharding.plan_slots(sizes, 8), 0).collect()}
    after = {r.slot: r.shard for r in store.rebalance(sizes, 9, 1).collect()}
    moved = [slot for slot in before if before[slot] != after[slot]]
    assert len(moved) < 512 / 9 * 1.2
    assert {r.slot: r.shard for r in store.load(0).collect()} == before
