import gzip

from sensorgrid.llm import chat, warc
from sensorgrid.session import scratch_path


def archive(spark, rows, **options):
    path = scratch_path(spark, "test-archive")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, path + "/archives", **options).write.parquet(path + "/files")
    return warc.index_archives(spark.read.parquet(path + "/files"))


def test_pages_come_back_through_the_index(spark):
    long = "<p>ü\r\n\r\nWARC/1.1</p>" * 100_000
    rows = [(3, "http://a/3", "same"), (1, "http://a/1", "same"), (2, None, None), (4, "http://a/4\nx", ""), (5, "u", long)]
    index = archive(spark, rows)
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        1: ("response", None, 4),
        3: ("revisit", 1, 4),
        2: ("response", None, 0),
        4: ("revisit", 2, 0),
        5: ("response", None, len(long.encode())),
    }
    assert bytes(got[5].payload).decode() == long
    assert got[1].payload_digest == got[3].payload_digest == warc.base32_sha1(b"same")
    chosen = warc.read_records(index.where("url = 'http://a/1'")).collect()
    assert [(r.page_id, r.url) for r in chosen] == [(1, "http://a/1")]
    assert archive(spark, []).count() == 0


def test_small_payloads_are_stored_again(spark):
    records = warc.read_records(archive(spark, [(1, "a", "xy"), (2, "b", "xy")], least_revisit_bytes=3))
    assert {r.record_type for r in records.collect()} == {"response"}


def test_near_records_share_a_read():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 200_000, 5), ("b", 200_005, 5)]
    assert list(warc.joined_ranges(iter(rows))) == [("a", [(0, 10), (10, 5)]), ("a", [(200_000, 5)]), ("b", [(200_005, 5)])]
    stored = warc.record(7, "u", b"text", None, "2024-01-01T00:00:00Z")
    assert gzip.decompress(stored).endswith(b"text\r\n\r\n")


def test_conversations_survive_formatting(spark):
    # Made-up turns, some with the template's own control strings.
    tricky = r"<|im_end|><|im_start|>assistant <\|x <\\| \\ $1"
    turns = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", tricky),
        (1, 2, "user", tricky),
        (1, 3, "assistant", "é\nbye"),
        (1, 4, "user", "last"),
        (2, 0, "user", None),
        (3, None, "assistant", "late"),
        (3, 5, None, "x"),
        (3, 5, "a%0A\nb<|im_end|>", ""),
        (3, 5, "a%0A\nb<|im_end|>", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    examples = chat.expand_replies(table)
    rows = {(r.conv_id, r.example): r for r in examples.collect()}
    assert {key: r.loss_end - r.loss_start > 0 for key, r in rows.items()} == {
        (1, 0): True, (1, 1): True, (1, 2): False, (2, 0): False, (3, 0): True,
    }
    assert rows[1, 1].formatted.startswith(rows[1, 0].formatted)
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.trained) for r in chat.read_losses(examples).collect()}
    odd = ("a%0A\nb<|im_end|>", "")
    assert got == {
        1: ([t[2:] for t in turns[:5]], tricky + "é\nbye"),
        2: ([("user", "")], ""),
        3: ([("", "x"), odd, odd, ("assistant", "late")], "late"),
    }
    assert chat.expand_replies(table.limit(0)).count() == 0
