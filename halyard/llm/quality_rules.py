"""Quality rules, with the frequency of lines across documents as the verdict.

A line that many different documents of one host carry is page furniture, not
content.  Normalised lines are hashed, documents are counted per host and line,
lines that reach the limit are marked for removal, and a document that loses
most of its words with them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm import hashing
from halyard.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "line_numbers array<int>, line_hashes array<long>, line_words array<int>")


def _per_text(values: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(text, weights=values, minlength=size).astype(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values, kind))


def _measure(column: pa.Array) -> list[pa.Array]:
    data, offsets = hashing.string_bytes(column)
    size = len(column)
    words = hashing.words(data, offsets)
    text_of_word = np.repeat(np.arange(size), words.counts)
    # A code point begins at every byte that is not a continuation byte.
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    symbols = np.r_[0, np.cumsum(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)))]

    starts, text, window = hashing.windows(words.hashes, words.first, REPEAT_WINDOW)
    order = np.lexsort((window, text))
    same = (window[order][1:] == window[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(starts.size, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = hashing.covered(starts[twice], REPEAT_WINDOW, words.hashes.size)

    # Lines end at a newline or at the end of their text; those with a word count.
    edges = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    line_first = np.searchsorted(words.starts, edges)
    filled = np.flatnonzero(np.diff(line_first) > 0)
    line_text = np.searchsorted(offsets, edges[filled], "right") - 1
    first_line = np.searchsorted(edges, offsets[:-1])
    ends = edges[filled + 1]
    ends = ends - ((data[ends - 1] == ord("\n")) & (ends > edges[filled])) if filled.size else ends
    exact = hashing.byte_hashes(data, edges[filled], ends)
    order = np.lexsort((exact, line_text))
    duplicate = np.r_[False, (exact[order][1:] == exact[order][:-1]) & (line_text[order][1:] == line_text[order][:-1])][:order.size]

    # Normalised: case and spacing don't matter, so the line's folded words are hashed.
    folded = hashing.words(data, offsets, fold_case=True).hashes
    normal = hashing.stretch_hashes(hashing.prefix_sums(folded), line_first[filled], line_first[filled + 1])
    lines = np.bincount(line_text, minlength=size)
    return [
        pa.array(words.counts.astype(np.int64)),
        pa.array(_per_text(points[words.ends] - points[words.starts], text_of_word, size)),
        pa.array((symbols[offsets[1:]] - symbols[offsets[:-1]]).astype(np.int64)),
        pa.array(_per_text(duplicate, line_text[order], size)),
        pa.array(_per_text(repeated, text_of_word, size)),
        _lists(filled - first_line[line_text], lines, pa.int32()),
        _lists(normal.view(np.int64), lines, pa.int64()),
        _lists(np.diff(line_first)[filled], lines, pa.int32()),
    ]


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus word, symbol, repetition and line measures of each text."""
    kept = docs.select(*keep, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name in keep)
    names = [*keep, *(x.split()[0] for x in MEASURES.split(", "))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text"):
            own = [piece.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*own, *_measure(piece.column(len(keep)))], names=names)

    return kept.mapInArrow(measure, f"{fields}, {MEASURES}")


def apply_quality_rules(docs: DataFrame, host: str = "source", min_documents: int = 20, min_kept_share: float = 0.5,
                        copies_count_once: bool = False) -> DataFrame:
    """Measures and verdict per input row, with the lines to remove.

    A line is common when at least ``min_documents`` documents of its host carry
    it, however large the host.  With ``copies_count_once`` exact copies are one
    document, so that copying a document doesn't condemn its lines.
    ``common_lines`` holds the numbers (from 0) of the lines to remove and
    ``n_common_words`` their words.  A document is kept when the base rules
    pass and at least ``min_kept_share`` of its words are left.  Null texts
    count as empty; rows with a null host form one host.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    measured = measure_texts(named, ["doc_id", "host", "text_key"]).checkpoint()
    page = ["host", "text_key"]
    pages = measured.groupBy(*page).agg(F.first(F.arrays_zip("line_numbers", "line_hashes", "line_words")).alias("lines"),
                                           F.count(F.lit(1)).alias("copies"))
    carried = pages.select("host", "copies", F.explode(F.array_distinct(F.col("lines.line_hashes"))).alias("line"))
    common = (carried.groupBy("host", "line").agg(F.sum(F.lit(1) if copies_count_once else F.col("copies")).alias("carriers"))
              .filter(F.col("carriers") >= min_documents)
              .select(F.col("host").alias("common_host"), F.col("line").alias("common_line")))
    losses = (pages.select(*page, F.explode("lines").alias("line"))
              .join(common, F.col("host").eqNullSafe(F.col("common_host"))
                    & (F.col("line.line_hashes") == F.col("common_line")))
              .groupBy(F.col("host").alias("lossy_host"), F.col("text_key").alias("lossy_key"))
              .agg(F.sort_array(F.collect_list("line.line_numbers")).alias("common_lines"),
                   F.sum("line.line_words").alias("n_common_words")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    lost = F.coalesce("n_common_words", F.lit(0))
    return (measured.join(losses, F.col("host").eqNullSafe(F.col("lossy_host"))
                          & (F.col("text_key") == F.col("lossy_key")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"),
                    (~base_failed & (F.col("n_words") - lost >= min_kept_share * F.col("n_words"))).alias("kept"),
                    lost.cast("long").alias("n_common_words"),
                    F.coalesce("common_lines", F.array().cast("array<int>")).alias("common_lines")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all stored documents, with their source as the host."""
    return apply_quality_rules(spark.read.parquet(f"{root}/documents.parquet"))
