"""Removal of long byte strings that occur more than once in the corpus.

Suffixes are sorted over the cluster and compared with their neighbours; see
:mod:`halyard.llm.passages`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import hashing
from halyard.llm.passages import PLACE, Passages, keyed, prefix_sums, ragged, read_spans, repeated_spans

#: A head of a quarter of the string keeps anchors far apart and rarely repeats by chance.
HEAD_SHARE = 4


def repeated_strings(docs: DataFrame, length: int = 200, **limits: int) -> DataFrame:
    """Per document, the bytes that strings of ``length`` bytes with another occurrence cover.

    Returns ``doc_id, text, spans`` for every row, with spans (null: none) as
    :func:`halyard.llm.passages.repeated_spans` describes them.  The other
    occurrence may lie in the same document and may overlap.  A null text is empty.
    """

    def window_hashes(contexts: pa.RecordBatch) -> np.ndarray:
        data = np.frombuffer(b"".join(contexts.column("content").to_pylist()), np.uint8)
        windows = contexts.column("windows").to_numpy().astype(np.int64)
        sizes = windows - 1 + length
        context, window = ragged(windows)
        begin = (np.cumsum(sizes) - sizes)[context] + window
        return hashing.stretch_hashes(prefix_sums(data), begin, begin + length)

    def compare(contexts: pa.Table) -> np.ndarray:
        hashes = np.concatenate([window_hashes(x) for x in contexts.to_batches(max_chunksize=4096)])
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        return count[which] > 1

    rows = keyed(docs)
    kind = Passages(length, max(length // HEAD_SHARE, 1), hashing.string_bytes)
    return rows.join(repeated_spans(rows, kind, compare, **limits), PLACE, "left").select(
        F.nullif("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text", "spans")


def removal_digests(marked: DataFrame) -> DataFrame:
    """What is left of each document without its marked bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text"):
            data, offsets = hashing.string_bytes(piece.column(1))
            gone = read_spans(piece.column(2), offsets)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < data.size]
            begins[inner] = gone[inner]
            removed, spans = (np.r_[0, np.cumsum(x)][offsets] for x in (gone, begins))
            kept = [hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), *(pa.array(np.diff(x).astype(np.int64)) for x in (offsets, removed, spans)), pa.array(kept)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return marked.select("doc_id", "text", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_strings(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents without the 200-byte strings that occur again anywhere."""
    return removal_digests(repeated_strings(spark.read.parquet(f"{root}/documents.parquet")))
