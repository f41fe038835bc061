"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and closed with an end token; only documents longer
than a sequence are cut.  The pieces are then packed whole by best-two-fit: a
sequence is filled greedily with the longest piece that fits, and if room is
left, its smallest piece is exchanged for two others that fill the room better.

Packing needs lengths only.  Pieces are dealt at random into groups of about
``GROUP_PIECES``, which are packed independently: a group loses at most a few
sequences against packing everything at once, and no task grows with the data.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
GROUP_PIECES = 50_000
WORDS_PER_CALL = 500
WORD_END = "</w>"
VOCABULARY = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_bytes(tokenizer) -> np.ndarray:
    """How many bytes of a text in lower case each token covers; a vocabulary entry has one letter per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, i in vocabulary.items():
        lengths[i] = len(token.removesuffix(WORD_END))
    return lengths


def normal_bytes(word: str) -> int:
    """The length of a word as the tokenizer sees it."""
    return len(word) if word.isascii() else len(unicodedata.normalize("NFC", word).lower().encode())


def encode_words(words: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each word has, and the ids of all words in a row.

    Many words are encoded per call, and the bytes that their tokens cover tell where each word ends.
    """
    covered = token_bytes(tokenizer)
    lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
    for begin in range(0, len(words), WORDS_PER_CALL):
        run = words[begin : begin + WORDS_PER_CALL]
        joined = np.array(tokenizer.encode(" ".join(run), add_special_tokens=False).ids, dtype="<u4")
        ends, borders = np.cumsum(covered[joined]), np.cumsum([normal_bytes(word) for word in run])
        after = np.searchsorted(ends, borders, side="right")
        if np.array_equal(np.concatenate([[0], ends])[after], borders):
            lengths.append(np.diff(after, prepend=0))
            ids.append(joined)
        else:
            # A word was changed in another way, so each gets a call of its own.
            alone = [e.ids for e in tokenizer.encode_batch_fast(run, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, alone), dtype=np.int64, count=len(alone)))
            ids.append(np.fromiter(chain.from_iterable(alone), dtype="<u4"))
    return np.concatenate(lengths), np.concatenate(ids)


def encode_texts(texts: pa.Array, tokenizer) -> Iterator[np.ndarray]:
    """Token ids of every text.

    The tokenizer drops white space and no token spans it, so each distinct word is encoded once per call and texts
    are put together from their words.
    """
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = split.flatten().dictionary_encode()
    lengths, ids = encode_words(words.dictionary.to_pylist(), tokenizer)
    first = np.cumsum(lengths) - lengths
    codes, offsets = words.indices.to_numpy(), split.offsets.to_numpy()
    for begin, end in zip(offsets[:-1], offsets[1:]):
        word = codes[begin:end]
        n = lengths[word]
        yield ids[np.arange(n.sum()) + np.repeat(first[word] - (np.cumsum(n) - n), n)]


def token_pieces(
    documents: DataFrame, vocabulary: str | None = None, sequence: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """Tokenised documents in pieces of at most ``sequence`` tokens.

    Returns ``doc_id, piece, start, length, ids`` with the ids as little-endian 32-bit integers.  Every document ends
    with ``end_token``; null and empty texts consist of it alone.  ``vocabulary`` is the path of a tokenizer file on
    every machine, by default in the folder that TOKENIZER_DIR names.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(vocabulary or tokenizer_path())
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_texts(batch["text"], tokenizer)):
                ids = np.append(ids, np.uint32(end_token)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), sequence)):
                    part = ids[start : start + sequence]
                    rows.append((doc_id, piece, start, len(part), part.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.types)], schema=columns)

    columns = pa.schema(
        {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    )
    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class Unpacked:
    """Pieces not packed yet, by length."""

    def __init__(self, lengths: np.ndarray):
        self.rows: dict[int, list[int]] = {}
        for row, length in enumerate(lengths.tolist()):
            self.rows.setdefault(length, []).append(row)
        self.present = sum(1 << length for length in self.rows)

    def longest(self, room: int) -> int:
        """The greatest length present that fits into ``room``, or 0."""
        return max((self.present & ((2 << room) - 1)).bit_length() - 1, 0)

    def take(self, length: int) -> int:
        rows = self.rows[length]
        row = rows.pop()
        if not rows:
            self.present ^= 1 << length
        return row

    def put_back(self, length: int, row: int) -> None:
        self.rows[length].append(row)
        self.present |= 1 << length

    def best_two(self, room: int, least: int) -> tuple[int, int] | None:
        """Two lengths present whose sum fits ``room`` most tightly and exceeds ``least``."""
        best, pair = least, None
        first = self.longest(room - 1)
        while 2 * first > best:
            rest = min(room - first, first)
            second = self.longest(rest)
            if second == first and len(self.rows[first]) < 2:
                second = self.longest(rest - 1)
            if second and first + second > best:
                best, pair = first + second, (first, second)
                if best == room:
                    break
            first = self.longest(first - 1)
        return pair


def best_two_fit(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset within it of every piece."""
    number, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    unpacked, filled = Unpacked(lengths), 0
    while unpacked.present:
        members, room = [], sequence
        while length := unpacked.longest(room):
            members.append((length, unpacked.take(length)))
            room -= length
        if room and len(members) > 1:
            length, row = members[-1]
            if pair := unpacked.best_two(room + length, length):
                members[-1:] = [(part, unpacked.take(part)) for part in pair]
                unpacked.put_back(length, row)
        at = 0
        for length, row in members:
            number[row], offset[row] = filled, at
            at += length
        filled += 1
    return number, offset


def pack(pieces: DataFrame, count: int, sequence: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has a ``length`` of 1 to ``sequence`` in every row.

    ``count`` is the number of rows; it sets how many groups are packed side by side.  Other columns pass through.
    Pieces of full length need no partner and get sequences of their own.
    """
    groups = -(-count // group_pieces) or 1

    def place(group: pa.Table) -> pa.Table:
        number, offset = best_two_fit(group["length"].to_numpy(), sequence)
        number = number * groups + group["pack_group"][0].as_py()
        placed = group.drop_columns("pack_group")
        return placed.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("pack_group").applyInArrow(place, schema)
