import random

import corpus_pipeline
from sensorgrid.session import scratch_path


def test_stages_keep_columns_and_pack_what_is_left(spark, documents):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 300))) for _ in range(60)]
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    rows += [(100, texts[0].upper(), "en", "s0"), (101, None, None, None), (102, "short", "en", "s1")]
    root = scratch_path(spark, "test-corpus")
    documents(rows).write.parquet(root + "/documents.parquet")
    packed = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in packed}
    assert ids <= set(range(1, 60)) | {100}
    assert len(ids) > 20

    docs = spark.read.parquet(root + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns, name
