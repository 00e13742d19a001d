"""Removal of word passages that an earlier document holds already.

Passages that may repeat are gathered by content into reference shards.  Each
shard becomes a suffix automaton whose states know the first document they occur
in, and its documents' passages are streamed through it: matching statistics
show where at least ``length`` words occur in an earlier document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import hashing
from halyard.llm.passages import PLACE, Passages, keyed, read_spans, repeated_spans

#: Words of one automaton; a shard ends at the first change of head after so many.
SHARD_WORDS = 20_000


class SuffixAutomaton:
    """All substrings of several sequences, with the least document that holds each."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.least = [-1], [0], [2**63 - 1]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.least.append(2**63 - 1)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of the sequences that end ``state`` plus ``word`` alone, cut off from longer ones if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], doc_id: int) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
            else:
                state, new = last, self._state(self.length[last] + 1, {}, 0)
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.next[state][word])
                last = new
            self.least[last] = min(self.least[last], doc_id)

    def finish(self) -> None:
        """A shorter ending occurs wherever a longer one does."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            self.least[link] = min(self.least[link], self.least[state])

    def first_documents(self, words: list[int], length: int) -> Iterator[int | None]:
        """For each word, the least document that holds the ``length`` words ending there (None: no document)."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= length and state:
                state = self.link[state]
                matched = self.length[state]
            yield self.least[state] if matched >= length else None


def repeated_passages(docs: DataFrame, length: int = 13, **limits: int) -> DataFrame:
    """Per document, the words that a passage of ``length`` words from a document with a smaller id covers.

    Returns ``doc_id, text, spans`` for every row, with spans (null: none) as
    :func:`halyard.llm.passages.repeated_spans` describes them.  Words are split
    at ASCII white space.  A null text has no words; a null id comes last.
    """

    def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = hashing.words(*hashing.string_bytes(column))
        return words.hashes, words.first

    def compare(contexts: pa.Table) -> np.ndarray:
        heads, doc_ids = (contexts.column(x).to_pylist() for x in ("head", "doc_id"))
        content = [np.frombuffer(x, np.int64).tolist() for x in contexts.column("content").to_pylist()]
        found: list[bool] = []
        start = 0
        while start < len(heads):
            stop, size, shard = start, 0, SuffixAutomaton()
            while stop < len(heads) and (size < SHARD_WORDS or heads[stop] == heads[stop - 1]):
                shard.add(content[stop], doc_ids[stop])
                size += len(content[stop])
                stop += 1
            shard.finish()
            for k in range(start, stop):
                firsts = list(shard.first_documents(content[k], length))[length - 1:]
                found += [first is not None and first < doc_ids[k] for first in firsts]
            start = stop
        return np.array(found, bool)

    rows = keyed(docs)
    kind = Passages(length, max(length // 4, 1), word_hashes, earlier_only=True)
    return rows.join(repeated_spans(rows, kind, compare, **limits), PLACE, "left").select(
        F.nullif("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text", "spans")


def removal_digests(marked: DataFrame) -> DataFrame:
    """What is left of each document without its marked words."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text"):
            data, offsets = hashing.string_bytes(piece.column(1))
            words = hashing.words(data, offsets)
            gone = read_spans(piece.column(2), words.first)
            # Kept words with one space after each, all in a row: a word's own bytes, then a blank.
            sizes = np.where(gone, 0, words.ends - words.starts + 1)
            ends = np.r_[0, np.cumsum(sizes)]
            joined = np.append(data, np.uint8(32))[np.minimum(
                np.arange(ends[-1]) + np.repeat(words.starts - ends[:-1], sizes), data.size)]
            joined[ends[1:][~gone] - 1] = 32
            edges = ends[words.first]
            kept = [hashlib.sha256(joined[a:max(a, b - 1)].tobytes()).hexdigest() for a, b in zip(edges[:-1], edges[1:])]
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), *(pa.array(x.astype(np.int64)) for x in (words.counts, removed)), pa.array(kept)],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return marked.select("doc_id", "text", "spans").mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents without the 13-word passages that an earlier document holds."""
    return removal_digests(repeated_passages(spark.read.parquet(f"{root}/documents.parquet")))
