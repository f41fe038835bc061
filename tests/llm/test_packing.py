import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorgrid.llm import packing


def test_pieces_join_to_the_tokens_of_the_whole_text(documents):
    rows = [(1, "Hello, World's end!\n\n<|endoftext|> 12 é"), (2, None), (3, ""), (4, "grün  " * 3000), (5, "日本語 テキスト"), (6, "a\x01b \x01 \u0301c 's e\u0301a")]
    rows += [(7, "\u212a \u0130\u0130 ΟΔΟΣ ẞ <|ENDOFTEXT|> <|startoftext|>x </w> w\u0130")]
    got = packing.token_pieces(documents(rows), sequence=100).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    for doc_id, text in rows:
        pieces = [r for r in got if r.doc_id == doc_id]
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [100 * i for i in range(len(pieces))]
        assert all(r.length == 100 for r in pieces[:-1])
    assert packing.token_pieces(documents([])).count() == 0


def fill(lengths, sequence=100):
    number, offset = packing.best_two_fit(np.array(lengths), sequence)
    bins = {}
    for n, o, length in sorted(zip(number.tolist(), offset.tolist(), lengths)):
        assert o == bins.get(n, 0)
        bins[n] = o + length
    assert max(bins.values()) <= sequence
    return len(bins)


def test_the_smallest_piece_gives_way_to_two_that_fit_better():
    # Greedy filling takes 60 + 30 and leaves 10; 60 + 25 + 15 is full.
    assert fill([60, 30, 25, 15, 70]) == 2


@pytest.mark.parametrize("seed", range(3))
def test_few_sequences_are_needed(seed):
    # With no piece above three quarters of a sequence, nearly every sequence can be filled to the last token.
    lengths = np.random.default_rng(seed).integers(1, 75, 2000).tolist()
    assert fill(lengths) <= 1.01 * sum(lengths) / 100 + 1


def test_groups_are_packed_apart_and_keep_other_columns(spark):
    rows = [(i % 50, i, 1 + i % 100, f"x{i}") for i in range(500)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint, note string")
    got = packing.pack(pieces, 500, sequence=100, group_pieces=60).collect()
    assert sorted((r.doc_id, r.piece, r.length, r.note) for r in got) == sorted(rows)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
