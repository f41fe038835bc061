"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into tokens that cover the same bytes.  Where a token
of each ends at the same byte, the text is cut into groups; tokens of one group
whose bytes overlap are linked.  How many documents link two token ids tells how
well the ids match, which carries embeddings or probabilities from one
vocabulary to the other.

Every text is read and tokenised once, in slices.  Neither tokenizer has a token
that goes on over a blank after other text, so a text can be cut there and each
distinct part of a slice is aligned once.  The counts of id pairs come from one
row per slice and pair, and go back to the slices by a join, so that the work
neither depends on how frequent a pair is nor keeps all pairs in one place.
Parts met early, the frequent ones among them, stay aligned for the later slices
of the same Python worker.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.text import text_slices
from sensorgrid.session import scratch_path

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Bytes of text that are aligned together.
SLICE_BYTES = 16 << 20
# Parts of texts are handed to the tokenizers in runs of about so many characters.
RUN_CHARACTERS = 1 << 16
# Characters of aligned parts that a worker keeps for later slices.
KEPT_CHARACTERS = 2 << 20
# A part starts at a blank that follows other text, and holds later blanks only after white space.
PART = re.compile(r" (?:[^ ]++|(?<=\s) )*+")
# Two token ids in one number.
ID_BITS = 32


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, and the others follow from code point 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Lists:
    """Many short lists of numbers in one array."""

    def __init__(self, count: np.ndarray, values: np.ndarray):
        self.count, self.values = count, values
        self.first = np.cumsum(count) - count

    def chain(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen lists one after the other."""
        n = self.count[chosen]
        return self.values[np.arange(n.sum()) + np.repeat(self.first[chosen] - (np.cumsum(n) - n), n)]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights that each list's numbers point to."""
        total = np.concatenate([[0], np.cumsum(weights[self.values])])
        return total[self.first + self.count] - total[self.first]


class TokenizerPair:
    """The byte-level tokenizer A and the piece tokenizer B, and the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        letters = byte_letters()
        self.blank = self.b.piece_to_id("▁")
        self.bytes_a = {}
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.bytes_b = {}
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            self.bytes_b[i] = bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
        self.written_a, self.written_b = map(self.written, (self.bytes_a, self.bytes_b))
        if any(re.search(rb"[^ ] ", token) for token in self.bytes_b.values()):
            raise ValueError("a piece goes on over a blank after other text")

    @staticmethod
    def written(token_bytes: dict[int, bytes]) -> Lists:
        """The bytes of every id up to the largest."""
        tokens = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        return Lists(np.array(list(map(len, tokens))), np.frombuffer(b"".join(tokens), dtype=np.uint8))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each text, which starts with a blank, by A and B; None if they don't restore its bytes."""
        of_a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        # B puts the blank in front by itself.
        of_b = self.b.encode([text[1:] for text in texts], num_threads=1)
        for text, a, b in zip(texts, of_a, of_b):
            whole = np.frombuffer(text.encode(), dtype=np.uint8)
            # A single blank, cut from the end of a text, leaves nothing to put it in front of.
            a, b = np.array(a.ids, dtype=np.int64), np.array(b or [self.blank], dtype=np.int64)
            same = np.array_equal(self.written_a.chain(a), whole) and np.array_equal(self.written_b.chain(b), whole)
            yield (a, b) if same else None


def linked(a: tuple[int, ...], b: tuple[int, ...], pair: TokenizerPair) -> list[int]:
    """The pairs of a group's tokens whose bytes overlap, two ids in one number."""
    pairs, at_a, at_b = [], 0, 0
    end_a, end_b = pair.written_a.count[a[0]], pair.written_b.count[b[0]]
    while True:
        pairs.append((a[at_a] << ID_BITS) | b[at_b])
        if end_a == end_b:
            # Only the group's last tokens end together.
            return pairs
        if end_a < end_b:
            at_a += 1
            end_a += pair.written_a.count[a[at_a]]
        else:
            at_b += 1
            end_b += pair.written_b.count[b[at_b]]


def numbering() -> defaultdict:
    """Numbers its keys from 0 in the order in which they are first looked up."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def runs(parts: list[str]) -> Iterator[tuple[slice, str]]:
    """Parts joined to longer texts; one that ends with white space ends its text, as it did in the document."""
    begin, size = 0, 0
    for end, part in enumerate(parts, 1):
        size += len(part)
        if size >= RUN_CHARACTERS or part[-1].isspace() or end == len(parts):
            yield slice(begin, end), "".join(parts[begin:end])
            begin, size = end, 0


def group_parts(parts: list[str], pair: TokenizerPair) -> tuple[list[tuple], Lists]:
    """The different groups ``(ids of A, ids of B)`` of all parts, and the numbers of each part's groups.

    Parts that their tokens don't restore have no groups.
    """
    longer = numbering()
    count, found = np.zeros(len(parts), dtype=np.int64), [np.zeros(0, dtype=np.int64)]
    for run, text in runs(parts):
        encoded = [(run, *pair.encode([text]))]
        if encoded[0][1] is None:
            alone = range(run.start, run.stop)
            encoded = [(slice(i, i + 1), ids) for i, ids in zip(alone, pair.encode(parts[run]))]
        for members, ids in encoded:
            if ids is None:
                continue
            a, b = ids
            ends_a, ends_b = np.cumsum(pair.written_a.count[a]), np.cumsum(pair.written_b.count[b])
            common = ends_a[np.isin(ends_a, ends_b, assume_unique=True, kind="table")]
            after_a, after_b = (np.searchsorted(ends, common) + 1 for ends in (ends_a, ends_b))
            first_a, first_b = (np.concatenate([[0], after[:-1]]) for after in (after_a, after_b))
            # Most groups hold one token of each side and are named by their ids, the others by negative numbers.
            named = (a[first_a] << ID_BITS) | b[first_b]
            several = np.flatnonzero((after_a - first_a > 1) | (after_b - first_b > 1))
            list_a, list_b = a.tolist(), b.tolist()
            borders = (of[several].tolist() for of in (first_a, after_a, first_b, after_b))
            groups = [(tuple(list_a[i:j]), tuple(list_b[k:m])) for i, j, k, m in zip(*borders)]
            named[several] = [-1 - longer[group] for group in groups]
            found.append(named)
            sizes = map(len, parts[members] if text.isascii() else map(str.encode, parts[members]))
            borders = np.cumsum(np.fromiter(sizes, dtype=np.int64))
            count[members] = np.diff(np.searchsorted(common, borders, side="right"), prepend=0)
    names, groups = np.unique(np.concatenate(found), return_inverse=True)
    longer_groups, low = list(longer), (1 << ID_BITS) - 1
    spelled = [((n >> ID_BITS,), (n & low,)) if n >= 0 else longer_groups[-1 - n] for n in names.tolist()]
    return spelled, Lists(count, groups)


class AlignedParts:
    """Parts with the groups of their tokens, kept from slice to slice."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.places, self.groups = numbering(), numbering()
        self.spelled: list[str] = []
        self.of_part = Lists(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))

    def cut(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The places of each text's parts; parts not met before are aligned."""
        cut = [np.array(list(map(self.places.__getitem__, PART.findall(" " + text)))) if text else None for text in texts]
        new = list(islice(self.places, len(self.spelled), None))
        if new:
            groups, of_new = group_parts(new, self.pair)
            numbers = np.array(list(map(self.groups.__getitem__, groups)), dtype=np.int64)
            written = [f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups]
            at = of_new.values.tolist()
            self.spelled += [";".join([written[g] for g in at[i : i + n]]) for i, n in zip(of_new.first.tolist(), of_new.count.tolist())]
            both = (self.of_part.count, of_new.count), (self.of_part.values, numbers[of_new.values])
            self.of_part = Lists(*map(np.concatenate, both))
        return cut

    def forget(self) -> None:
        """Keep only the parts met first, up to ``KEPT_CHARACTERS``."""
        sizes = np.cumsum(np.fromiter(map(len, self.places), dtype=np.int64))
        kept = int(np.searchsorted(sizes, KEPT_CHARACTERS, side="right"))
        for part in list(islice(self.places, kept, None)):
            del self.places[part]
        del self.spelled[kept:]
        count = self.of_part.count[:kept].copy()
        used, values = np.unique(self.of_part.values[: count.sum()], return_inverse=True)
        groups, self.groups = list(self.groups), numbering()
        for g in used.tolist():
            self.groups[groups[g]]
        self.of_part = Lists(count, values)


@lru_cache(maxsize=1)
def aligned_parts(byte_path: str, piece_path: str, changed: tuple[int, int]) -> AlignedParts:
    """The parts that this Python worker has aligned by two tokenizer files, last changed at the given times."""
    return AlignedParts(TokenizerPair(byte_path, piece_path))


def align_slice(texts: list[str | None], known: AlignedParts) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Alignment of every text, the id pairs that they link, and in how many texts each pair is linked.

    A text's links are given by their places in the list of pairs, as packed by ``pack_links``.
    """
    cut = known.cut(texts)
    pair, groups, of_part, spelled = known.pair, list(known.groups), known.of_part, known.spelled
    count = lambda lists: np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    numbers = [of_part.sums(count([group[side] for group in groups])) for side in (0, 1)] + [of_part.count]
    links = [linked(a, b, pair) for a, b in groups]
    pairs, link_places = np.unique(np.array(list(chain.from_iterable(links)), dtype=np.int64), return_inverse=True)
    of_group = Lists(count(links), link_places)
    holders, rows = np.zeros(len(pairs), dtype=np.int64), []
    for parts in cut:
        if parts is None or not of_part.count[parts].all():
            rows.append((0, 0, 0, 0, "", pack_links(pairs[:0])))
            continue
        linked_places = np.sort(of_group.chain(of_part.chain(parts)))
        holders[linked_places[np.flatnonzero(np.diff(linked_places, prepend=-1))]] += 1
        digest = hashlib.sha256(";".join(map(spelled.__getitem__, parts.tolist())).encode()).hexdigest()
        rows.append((*[int(n[parts].sum()) for n in numbers], len(linked_places), digest, pack_links(linked_places)))
    known.forget()
    return rows, pairs, holders


def pack_links(places: np.ndarray) -> bytes:
    """Sorted places as compressed steps."""
    return zlib.compress(np.diff(places, prepend=0).astype("<u4").tobytes(), 1)


def unpack_links(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), dtype="<u4"), dtype=np.int64)


STORED = pa.schema(
    {
        "slice": pa.string(),
        "doc_id": pa.int64(),
        "n_a": pa.int64(),
        "n_b": pa.int64(),
        "n_groups": pa.int64(),
        "n_links": pa.int64(),
        "groups_sha256": pa.string(),
        "links": pa.binary(),
        "pairs": pa.list_(pa.int64()),
        "holders": pa.list_(pa.int64()),
    }
)
STORED_SQL = (
    "slice string, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "links binary, pairs array<bigint>, holders array<bigint>"
)


def aligned_texts(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per document with its alignment.  The first row of each slice also lists the slice's id pairs.

    Slices have random names, so the result must be written before it is used.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligned_parts(byte_path, piece_path, (os.stat(byte_path).st_mtime_ns, os.stat(piece_path).st_mtime_ns))
        for part in text_slices(batches, SLICE_BYTES):
            yield stored(part, known)

    def stored(part: pa.RecordBatch, known: AlignedParts) -> pa.RecordBatch:
        rows, pairs, holders = align_slice(part["text"].to_pylist(), known)
        rest = [None] * (len(rows) - 1)
        columns = [[uuid.uuid4().hex] * len(rows), part["doc_id"], *zip(*rows), [pairs, *rest], [holders, *rest]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STORED)], schema=STORED)

    return documents.select("doc_id", "text").mapInArrow(align, STORED_SQL)


def pair_scores(pairs: DataFrame) -> DataFrame:
    """Add to ``slice, place, pair, holders`` in how many documents the pair is linked, and if no pair of its A id has more."""
    counts = pairs.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pair", ID_BITS))
    # At most one row per id of A's vocabulary.
    best = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("most")))
    scored = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    return pairs.join(scored, "pair").select("slice", "place", "count", "best")


def align_tokens(documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers over every text.

    The paths name a byte-level tokenizer file (A) and a piece model (B) on every machine, by default in the folder that
    TOKENIZER_DIR names.  Returns per row of ``doc_id, text``: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links to a B id that no other B id of the A id beats by its number of documents), ``count_sum`` (over the
    links, documents that link the same ids) and ``groups_sha256`` of the written groups.  Texts that are null, empty or
    not restored by their tokens have none: zeros and an empty digest.  Repeated rows are documents of their own.
    """
    spark = documents.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_path = byte_path or os.path.join(folder, BYTE_VOCABULARY)
    piece_path = piece_path or os.path.join(folder, PIECE_VOCABULARY)
    path = scratch_path(spark, "aligned-texts")
    aligned_texts(documents, byte_path, piece_path).write.parquet(path)
    listed = spark.read.parquet(path).where("pairs IS NOT NULL").select("slice", F.posexplode(F.arrays_zip("pairs", "holders")))
    pairs = listed.select("slice", F.col("pos").alias("place"), "col.pairs", "col.holders").withColumnRenamed("pairs", "pair")
    scores = pair_scores(pairs)

    def add_up(texts: pa.Table, scores: pa.Table) -> pa.Table:
        count = np.zeros(scores.num_rows, dtype=np.int64)
        best = np.zeros(scores.num_rows, dtype=np.int64)
        count[scores["place"].to_numpy()] = scores["count"].to_numpy()
        best[scores["place"].to_numpy()] = scores["best"].to_numpy()
        sums = [(int(best[at].sum()), int(count[at].sum())) for at in map(unpack_links, texts["links"].to_pylist())]
        n_best, count_sum = zip(*sums)
        texts = texts.drop_columns(["slice", "links"])
        return texts.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    texts = spark.read.parquet(path).drop("pairs", "holders")
    schema = (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "n_best bigint, count_sum bigint"
    )
    joined = texts.groupBy("slice").cogroup(scores.groupBy("slice")).applyInArrow(add_up, schema)
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
