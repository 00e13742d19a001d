"""Best-fit packing of tokenised documents into sequences of a fixed length.

The packing problem is solved on the histogram of piece lengths, which has at
most as many rows as a sequence has tokens, whatever the size of the corpus:

1. Linear grouping: large lengths are dealt, longest first, into groups of equal
   cardinality, and each is rounded up to its group's longest.
2. With so few sizes left, the fullest configuration that the remaining counts
   allow is chosen again and again, each time for as many sequences as possible.
3. Actual lengths take the places of the rounded ones.
4. Small lengths fill the gaps, each where it fits best.

The plan says which ranks of which length go where; the pieces are ranked within
their length on the cluster and look up their places.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm import hashing
from halyard.session import ensure_checkpoint_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Distinct words that one worker remembers (about 150 bytes each).
CACHED_WORDS = 1_500_000
#: Words are tokenised so many at a time, with a mark between them that shows where each one's ids end.
JOINED_WORDS = 128
MARK = "\x01"
RANK_PARTS = 256


class WordTokenizer:
    """Token ids of whole texts, each distinct word being tokenised once.

    For tokenizers that never join characters across white space, a text's ids
    are the ids of its words in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        mark = self._ids([MARK])[0].tolist()
        self.mark = mark[0] if len(mark) == 1 else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.begins, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each word has."""
        groups = [words[k:k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        ids, counts = [], []
        for group, joined in zip(groups, self._ids([f" {MARK} ".join(group) for group in groups])):
            marks = np.flatnonzero(joined == self.mark) if self.mark is not None else np.empty(0, np.int64)
            if marks.size == len(group) - 1:
                ids.append(np.delete(joined, marks))
                counts.append(np.diff(np.r_[-1, marks, joined.size]) - 1)
            else:  # a word holds the mark itself, or the vocabulary lacks it
                alone = self._ids(group)
                ids += alone
                counts.append(np.array([x.size for x in alone]))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the offset of each text in them."""
        data, offsets = hashing.string_bytes(column)
        words = hashing.words(data, offsets)
        distinct, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + distinct.size > max(CACHED_WORDS, distinct.size):
            self.forget()
        hashes = distinct.tolist()
        slots = np.fromiter(map(self.known.get, hashes, repeat(-1)), np.int64, distinct.size)
        unseen = np.flatnonzero(slots < 0)
        if unseen.size:
            raw, first = data.tobytes(), at[unseen]
            ids, counts = self.encode_words([raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())])
            slots[unseen] = np.arange(len(self.known), len(self.known) + unseen.size)
            self.known.update(zip(distinct[unseen].tolist(), slots[unseen].tolist()))
            self.begins = np.r_[self.begins, self.begins[-1] + np.cumsum(counts)]
            self.ids = np.r_[self.ids, ids]
        slot = slots[word]
        count = self.begins[slot + 1] - self.begins[slot]
        ends = np.r_[0, np.cumsum(count)]
        places = np.arange(ends[-1]) + np.repeat(self.begins[slot] - ends[:-1], count)
        return self.ids[places], ends[words.first]


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids followed by ``end_id``, cut into pieces of at most ``capacity`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        for batch in hashing.slices(batches, "text"):
            ids, offsets = _tokenizers[tokenizer_path].encode(batch.column(1))
            rows = []
            for doc_id, a, b in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, k, start, min(capacity, own.size - start), zlib.crc32(own[start:start + capacity].tobytes()))
                         for k, start in enumerate(range(0, own.size, capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def fullest(sizes: list[int], counts: list[int], capacity: int) -> tuple[int, ...]:
    """How many of each size to put into one sequence so that it is as full as possible."""
    best = {0: (0,) * len(sizes)}
    for k, size in enumerate(sizes):
        for filled, chosen in list(best.items()):
            for n in range(1, min(counts[k], (capacity - filled) // size) + 1):
                best.setdefault(filled + n * size, (*chosen[:k], n, *chosen[k + 1:]))
    return best[max(best)]


class Plan:
    """Which ranks of each length go to which sequences, and where in them."""

    def __init__(self, histogram: dict[int, int], capacity: int, groups: int = 12, large_share: int = 6):
        self.capacity, self.sequences = capacity, 0
        self.rows: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.used = dict.fromkeys(histogram, 0)
        self.open: dict[int, list[tuple[int, int]]] = {}  # room -> runs of sequences (first, count)
        large = sorted((x for x in histogram if x * large_share > capacity), reverse=True)
        self._place_large(self._group(histogram, large, groups))
        for length in sorted(set(histogram) - set(large), reverse=True):
            self._fit(length, histogram[length])

    @staticmethod
    def _group(histogram: dict[int, int], large: list[int], groups: int) -> list[tuple[int, list[list[int]]]]:
        """(rounded size, [[length, count], ...]) for groups of about equal cardinality, the largest first."""
        total, seen, dealt = sum(histogram[x] for x in large), 0, []
        for length in large:
            dealt.append((seen * groups // max(total, 1), length))
            seen += histogram[length]
        return [(own[0][1], [[x, histogram[x]] for _, x in own])
                for _, run in groupby(dealt, key=lambda x: x[0]) for own in [list(run)]]

    def _place_large(self, groups: list[tuple[int, list[list[int]]]]) -> None:
        sizes = [size for size, _ in groups]
        left = [sum(n for _, n in own) for _, own in groups]
        while any(left):
            chosen = fullest(sizes, left, self.capacity)
            times = min(left[k] // n for k, n in enumerate(chosen) if n)
            slots = [k for k, n in enumerate(chosen) for _ in range(n)]
            left = [n - times * c for n, c in zip(left, chosen)]
            while times:
                # As many sequences as get the same actual lengths in every slot.
                if any(groups[k][1][0][1] < n for k, n in enumerate(chosen) if n):
                    run = 1
                else:
                    run = min(times, *(groups[k][1][0][1] // n for k, n in enumerate(chosen) if n))
                offset = 0
                for k in slots:
                    own = groups[k][1]
                    offset = self._put(own[0][0], run, self.sequences, offset)
                    own[0][1] -= run
                    if not own[0][1]:
                        own.pop(0)
                self._leave(self.capacity - offset, self.sequences, run)
                self.sequences += run
                times -= run

    def _put(self, length: int, count: int, sequence: int, offset: int) -> int:
        self.rows.append((length, self.used[length], sequence, offset))
        self.used[length] += count
        return offset + length

    def _leave(self, room: int, first: int, count: int) -> None:
        if room:
            self.open.setdefault(room, []).append((first, count))

    def _fit(self, length: int, count: int) -> None:
        while count:
            room = min((r for r in self.open if r >= length), default=0)
            if not room:
                fresh = -(-count // (self.capacity // length))
                self._leave(self.capacity, self.sequences, fresh)
                self.sequences += fresh
                continue
            first, free = self.open[room].pop()
            if not self.open[room]:
                del self.open[room]
            run = min(free, count)
            self._put(length, run, first, self.capacity - room)
            if run < free:
                self._leave(room, first + run, free - run)
            self._leave(room - length, first, run)
            count -= run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``."""
    ensure_checkpoint_dir(pieces.sparkSession)
    part = F.pmod(F.xxhash64(*pieces.columns), F.lit(RANK_PARTS)).cast("int")
    pieces = pieces.withColumn("part", part).checkpoint()
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(Plan(histogram, capacity).rows), np.int64).reshape(-1, 4)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ranked_before"))
    inside = Window.partitionBy("length", "part").orderBy(*[c for c in pieces.columns if c not in ("length", "part")])
    ranked = (pieces.join(offsets, ["length", "part"])
              .withColumn("rank", F.col("ranked_before") + F.row_number().over(inside) - 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One sorted number for (length, first rank); ranks stay below 2**40.
        keys = (plan[:, 0] << 40) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (1, 2))
            row = plan[np.searchsorted(keys, (length << 40) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                                             names=["piece", "sequence_id", "offset"])

    own = [c for c in pieces.columns if c != "part"]
    chosen = ranked.select(F.struct(*own).alias("piece"), "length", "rank")
    kind = chosen.schema["piece"].dataType.simpleString()
    return (chosen.mapInArrow(place, f"piece {kind}, sequence_id long, offset long")
            .select("piece.*", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack documents (``doc_id``, ``text``; null: empty) into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Only documents longer than a sequence are cut.  Every row of
    ``docs`` is packed, repeated ones too.
    """
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents packed into sequences of 4096 tokens; ``TOKENIZER_DIR`` names the vocabularies' folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
