"""Katz backoff language model: learned from part of a corpus, applied to all of it.

The model is a table of word counts and a table of word pairs, each partitioned
so that no task holds more than a bounded part.  A pair that was seen has its
Good-Turing discounted frequency; for any other the discounted mass of its first
word is spread over the words that never followed it, in proportion to their own
probability, which backs off in turn to one class for all unknown words.  After
any word, seen or not, the probabilities of all words add up to 1.

Documents don't travel, and no table is broadcast.  The corpus is cut into
*blocks*; a block asks each partition of a table for the distinct words or pairs
that it holds, adds its own training counts, and gets the totals back in the
order in which it asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import hashing
from halyard.session import ensure_checkpoint_dir

BLOCK_BYTES = 12 << 20
#: Words or pairs that one partition of a table is asked for.
PART_ENTRIES = 1_500_000
#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Ends every text, and stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: At most so many words are frequent enough to have their pairs split over partitions.
SPLIT_WORDS = 1_000_000

#: What followed a word in the training texts: how many different words 1, 2, ... times; how many of them
#: have training counts 1, 2, ...; and the sum of the counts of the others.
SUMMARY = 2 * DISCOUNTED + 1

ANSWER = "block long, kind int, part int, first binary, second binary, tally array<double>"


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of non-negative integers in the narrowest type, or of floating-point numbers.

    The lowest bytes of all values come first, then the next ones, which compresses best.
    """
    if values.dtype.kind != "f":
        values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    layers = np.ascontiguousarray(values).view(np.uint8).reshape(values.size, -1).T if values.size else values
    return values.dtype.char.encode() + values.size.to_bytes(8, "little") + pa.compress(layers.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The values of ``pack``; integers come as ``kind``."""
    size, stored = int.from_bytes(data[1:9], "little"), np.dtype(chr(data[0]))
    if not size:
        return np.empty(0, kind)
    layers = np.frombuffer(pa.decompress(data[9:], size * stored.itemsize, "zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(layers.reshape(stored.itemsize, size).T).view(stored).ravel()
    return values if stored.kind == "f" else values.astype(kind)


def ascending(values: np.ndarray) -> np.ndarray:
    """The steps between ascending integers, which compress better; ``np.cumsum`` restores them."""
    return np.diff(values, prepend=0)


def good_turing(frequencies: np.ndarray) -> np.ndarray:
    """The share that each count from 1 to ``DISCOUNTED`` keeps, given how many entries have each count from 1 on.

    Where these numbers don't fall as in natural text (many copies, tiny
    corpora), the formula leaves the range 0 to 1, and every count loses one constant instead.
    """
    n, r = frequencies.astype(float), np.arange(1, DISCOUNTED + 1)
    if (n > 0).all():
        common = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        kept = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common) if common < 1 else np.zeros(r.size)
        if ((kept > 0) & (kept < 1)).all():
            return kept
    loss = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    return 1 - loss / r


@dataclass(frozen=True)
class Words:
    """Probabilities of single words from their training counts: ``total`` tokens of ``distinct`` words."""

    total: int
    distinct: int
    kept: np.ndarray
    freed: float

    @classmethod
    def fit(cls, total: int, distinct: int, frequencies: np.ndarray) -> Words:
        kept = good_turing(frequencies)
        return cls(total, distinct, kept, float((frequencies[:-1] * np.arange(1, DISCOUNTED + 1) * (1 - kept)).sum()))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of words with these counts; all unknown words (count 0) are one class, which gets the freed mass."""
        return np.where(counts > 0, discounted(counts, self.kept), self.spare) / self.size

    def followers(self, summary: np.ndarray) -> np.ndarray:
        """The summed probabilities of all words that a summary counts."""
        return (summary[:, DISCOUNTED:-1] @ (np.arange(1, DISCOUNTED + 1) * self.kept) + summary[:, -1]) / self.size

    @property
    def spare(self) -> float:
        return self.freed or 1.0

    @property
    def size(self) -> float:
        return self.total + self.spare - self.freed


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return counts * np.r_[1.0, kept, 1.0][np.minimum(counts, DISCOUNTED + 1)]


def cut_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """The corpus as blocks: documents, token counts, each token's place among the block's distinct words, and these words' hashes."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for piece in hashing.slices(batches, "text", BLOCK_BYTES, 1 << 20):
            words = hashing.words(*hashing.string_bytes(piece.column(2)), fold_case=True)
            tokens = np.insert(words.hashes, words.first[1:], END)
            distinct, places = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), *[pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column(k)) for k in (0, 1)],
                *[pa.array([pack(x)], pa.binary()) for x in (words.counts + 1, places, distinct)], pa.array([distinct.size]), pa.array([tokens.size]),
            ], names=["block", "doc_ids", "learn", "lengths", "tokens", "words", "n_words", "n_tokens"])
            number += 1

    return docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text").mapInArrow(
        cut, f"block long, doc_ids array<{id_type}>, learn array<boolean>, lengths binary, tokens binary, words binary, n_words long, n_tokens long")


def word_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """Answers of kind 0 for each block: ``first`` numbers its words over the whole corpus, ``second`` has their training counts.

    A row without a block tallies the part: words, tokens, and how many words have each count from 1 on.
    """
    bounds = (np.arange(1, parts, dtype=object) * 2**64 // parts).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, learn, lengths, tokens, words in zip(*(c.to_pylist() for c in batch.columns)):
                words, used = unpack(words, np.uint64), np.repeat(np.array(learn, bool), unpack(lengths))
                counts = np.bincount(unpack(tokens)[used], minlength=words.size)
                edges = np.r_[0, np.searchsorted(words, bounds), words.size]
                asked = [k for k in range(parts) if edges[k] < edges[k + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(asked, pa.int32()), pa.array([block] * len(asked)),
                    *[pa.array([pack(x[edges[k]:edges[k + 1]]) for k in asked], pa.binary()) for x in (words, counts)],
                ], names=["part", "block", "words", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        asked = [unpack(x, np.uint64) for x in table.column("words").to_pylist()]
        distinct, places = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(places, np.concatenate([unpack(x) for x in table.column("counts").to_pylist()]), distinct.size).astype(np.int64)
        cuts = np.cumsum([len(x) for x in asked])[:-1]
        tally = [np.count_nonzero(counts), counts.sum(), *np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1]]
        rows = [(block, 0, part, pack(ascending(x + (part << 32))), pack(counts[x]), None)
                for block, x in zip(table.column("block").to_pylist(), np.split(places, cuts))]
        return answers([*rows, (None, 0, part, None, None, [float(x) for x in tally])])

    requests = blocks.select("block", "learn", "lengths", "tokens", "words").mapInArrow(ask, "part int, block long, words binary, counts binary")
    return requests.groupBy("part").applyInArrow(answer, ANSWER)


def answers(rows: list[tuple]) -> pa.Table:
    kinds = {"block": pa.int64(), "kind": pa.int32(), "part": pa.int32(), "first": pa.binary(), "second": pa.binary(), "tally": pa.list_(pa.float64())}
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))


@dataclass
class Block:
    """A block with its words' numbers and counts, and its distinct pairs in the order in which parts are asked for them."""

    numbers: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    before: np.ndarray
    word: np.ndarray
    part: np.ndarray
    pair_of_token: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, row: dict, replies: list[dict], parts: int, split_above: int) -> Block:
        replies = sorted((r for r in replies if r["kind"] == 0), key=lambda r: r["part"])
        numbers = np.concatenate([np.cumsum(unpack(r["first"])) for r in replies])
        counts = np.concatenate([unpack(r["second"]) for r in replies])
        tokens, lengths = unpack(row["tokens"]), unpack(row["lengths"])
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        before = np.r_[0, tokens[:-1]]
        before[starts] = tokens[-1]  # every text ends with the same token
        pairs, pair_of_token = np.unique(before * numbers.size + tokens, return_inverse=True)
        before, word = np.divmod(pairs, numbers.size)
        # The pairs of a frequent word are spread by their second word too.
        pieces = counts[before] // split_above + 1
        piece = (hashing.mix(numbers[word].astype(np.uint64)) % pieces.astype(np.uint64)).astype(np.uint64)
        part = (hashing.mix(hashing.mix(numbers[before].astype(np.uint64)) + piece) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        rank = np.empty(order.size, np.int64)
        rank[order] = np.arange(order.size)
        return cls(numbers, counts, tokens, before[order], word[order], part[order], rank[pair_of_token], starts)

    def asked(self) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Each part asked, its pairs, and where the pairs of each first word begin among them."""
        edges = np.flatnonzero(np.r_[True, self.part[1:] != self.part[:-1], True])
        for start, stop in zip(edges[:-1], edges[1:]):
            own = self.before[start:stop]
            yield int(self.part[start]), slice(start, stop), np.flatnonzero(np.r_[True, own[1:] != own[:-1]])


def pair_counts(blocks: DataFrame, replies: DataFrame, parts: int, split_above: int) -> DataFrame:
    """Answers of kind 1 for each block: ``first`` has its pairs' training counts, ``second`` the ``SUMMARY`` of each first word.

    Rows without a block tally how many pairs have each count, or hold part of
    the summary of a word whose pairs are split (kind 2, ``part`` being unused).
    """

    columns = ["before", "totals", "fans", "words", "counts", "places", "seen"]

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            block = Block.read(row, right.to_pylist(), parts, split_above)
            used = np.repeat(np.array(row["learn"], bool), unpack(row["lengths"]))
            seen = np.bincount(block.pair_of_token[used], minlength=block.word.size)
            for part, own, first in block.asked():
                before = block.before[own]
                words, places = np.unique(block.word[own], return_inverse=True)
                rows.append((part, row["block"], *map(pack, (
                    ascending(block.numbers[before[first]]), block.counts[before[first]], np.diff(np.r_[first, before.size]),
                    ascending(block.numbers[words]), block.counts[words], places, seen[own]))))
        return pa.table([pa.array([r[k] for r in rows], pa.int32() if k == 0 else pa.int64() if k == 1 else pa.binary())
                         for k in range(len(columns) + 2)], names=["part", "block", *columns])

    def answer(table: pa.Table) -> pa.Table:
        before, totals, fans, words_asked, counts, places, seen = ([unpack(x) for x in table.column(name).to_pylist()] for name in columns)
        groups, sizes = [len(x) for x in before], [len(x) for x in seen]
        word = np.concatenate([np.cumsum(x)[k] for x, k in zip(words_asked, places)])
        counts = np.concatenate([x[k] for x, k in zip(counts, places)])
        before = np.concatenate([np.cumsum(x) for x in before])
        totals, fans, seen = map(np.concatenate, (totals, fans, seen))
        own = np.repeat(before, fans)
        order = np.lexsort((word, own))
        new = np.r_[True, (own[order][1:] != own[order][:-1]) | (word[order][1:] != word[order][:-1])]
        heads = np.flatnonzero(new)
        sums = np.add.reduceat(seen[order], heads)
        total = np.empty(own.size, np.int64)
        total[order] = sums[np.cumsum(new) - 1]
        # What followed each first word in the training texts.
        known, place = np.unique(before, return_inverse=True)
        followed = order[heads][sums > 0]
        sums = sums[sums > 0]
        context = np.searchsorted(known, own[followed])
        single, low = counts[followed], sums <= DISCOUNTED
        rare = single <= DISCOUNTED
        summary = np.bincount(
            np.r_[context[low] * SUMMARY + sums[low] - 1, context * SUMMARY + np.where(rare, DISCOUNTED - 1 + single, SUMMARY - 1)],
            np.r_[np.ones(np.count_nonzero(low)), np.where(rare, 1, single)], known.size * SUMMARY).astype(np.int64).reshape(-1, SUMMARY)
        rows = [(block, 1, part, pack(x), pack(summary[y].T.ravel()), None) for block, part, x, y in zip(
            table.column("block").to_pylist(), table.column("part").to_pylist(),
            np.split(total, np.cumsum(sizes)[:-1]), np.split(place, np.cumsum(groups)[:-1]))]
        tally = np.bincount(np.minimum(sums, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1]
        split = np.unique(place[totals >= split_above])
        return answers([*rows, (None, 1, 0, None, None, tally.astype(float).tolist()),
                        *[(None, 2, 0, None, None, [float(known[k]), *summary[k]]) for k in split]])

    requests = (blocks.select("block", "learn", "lengths", "tokens").groupBy("block")
                .cogroup(replies.groupBy("block")).applyInArrow(ask, ", ".join(["part int", "block long", *[f"{x} binary" for x in columns]])))
    return requests.groupBy("part").applyInArrow(answer, ANSWER)


def added_tallies(replies: DataFrame, kind: int, size: int) -> np.ndarray:
    totals = replies.filter(F.col("block").isNull() & (F.col("kind") == kind)).select([F.sum(F.col("tally")[k]) for k in range(size)]).first()
    return np.array([x or 0 for x in totals], float)


def score_texts(docs: DataFrame, learn: Column, part_entries: int = PART_ENTRIES, split_above: int | None = None) -> DataFrame:
    """Log-probability (base 10) of every whole text under a model of the texts for which ``learn`` is true.

    ``docs`` has ``doc_id`` and ``text``.  Tokens are words, lower-cased (A-Z) and split
    at ASCII white space, then one end mark; so a null or empty text has one token.
    Returns ``doc_id, learned, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (single words with half a count added) and ``score``.
    Repeated rows count and are scored each for themselves.  Without training texts
    all words are unknown, which is certain, so scores are 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = cut_blocks(docs, learn).checkpoint()
    sizes = blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    n_words, n_tokens = (int(x or 0) for x in sizes)
    word_replies = word_counts(blocks, n_words // part_entries + 1).checkpoint()
    distinct, total, *frequencies = added_tallies(word_replies, 0, DISCOUNTED + 3)
    words = Words.fit(int(total), int(distinct), np.array(frequencies))
    split = split_above or max(part_entries, int(total) // SPLIT_WORDS)
    parts = n_tokens // part_entries + 1
    own_words = word_replies.filter("block is not null")
    pair_replies = pair_counts(blocks, own_words, parts, split).checkpoint()
    kept = good_turing(added_tallies(pair_replies, 1, DISCOUNTED + 1))
    pieces = pair_replies.filter("block is null and kind = 2")
    sums = pieces.groupBy(F.col("tally")[0]).agg(*[F.sum(F.col("tally")[k + 1]) for k in range(SUMMARY)]).collect()
    frequent = {int(row[0]): np.array(row[1:], float) for row in sums}
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for position, row in enumerate(left.to_pylist()):
            replies = right.to_pylist()
            block = Block.read(row, replies, parts, split)
            by_part = {r["part"]: r for r in replies if r["kind"] == 1}
            pairs, summary = np.zeros(block.word.size, np.int64), np.zeros((block.numbers.size, SUMMARY))
            for part, own, first in block.asked():
                pairs[own] = unpack(by_part[part]["first"])
                summary[block.before[own][first]] = unpack(by_part[part]["second"]).reshape(SUMMARY, -1).T
            for k in np.flatnonzero(block.counts >= split):
                summary[k] = frequent[int(block.numbers[k])]
            single = words.probability(block.counts)
            freed = summary[:, :DISCOUNTED] @ (np.arange(1, DISCOUNTED + 1) * (1 - kept))
            spare = np.where(freed > 0, freed, 1.0)
            size = block.counts + spare - freed
            backoff = np.where(block.counts > 0, spare / size / (1 - words.followers(summary)), 1.0)
            chance = np.where(pairs > 0, discounted(pairs, kept) / size[block.before], backoff[block.before] * single[block.word])
            base = (block.counts + 0.5) / (words.total + 0.5 * (words.distinct + 1))
            add = lambda values: np.add.reduceat(values, block.starts)
            out.append(pa.table({
                "doc_id": left.column("doc_ids")[position].values, "learned": left.column("learn")[position].values,
                "n_tokens": unpack(row["lengths"]), "n_known": add((block.counts > 0).astype(np.int64)[block.tokens]),
                "train_tokens": np.full(block.starts.size, words.total),
                "base_score": add(np.log10(base)[block.tokens]), "score": add(np.log10(chance)[block.pair_of_token])}))
        return pa.concat_tables(out) if out else empty

    empty = pa.table({"doc_id": pa.array([], pa.int64()), "learned": pa.array([], pa.bool_()), **{
        name: pa.array([], kind) for name, kind in (("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                                                    ("base_score", pa.float64()), ("score", pa.float64()))}})
    replies = own_words.unionByName(pair_replies.filter("block is not null"))
    return (blocks.select("block", "doc_ids", "learn", "lengths", "tokens").groupBy("block").cogroup(replies.groupBy("block"))
            .applyInArrow(score, f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each stored document is, by a model of all but a fixed fifth of them, which is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
