"""Repeated passages of a fixed length, found through a sparse suffix array.

A passage is a window of ``length`` consecutive values (bytes, or hashes of
words) of one text.  Sorting the suffix at every position would multiply the
corpus, so only *anchors* are sorted: in each window, the ``head``-long sequence
with the least hash is its anchor.  The choice depends on the window's content
alone, so equal windows have equal anchors at equal places.  All windows with
one anchor lie next to each other and form its *context*.

Anchors are range-partitioned by their leading tokens with sampled splitters;
ties go on to the whole head, the context, and the place, so even a passage
that a third of all texts share is split over many ranges.  Each range is sorted
and cut into buckets of bounded size.  Neighbours are compared within a bucket,
and what touches its edge is settled between buckets.  An anchor with a copy of
its whole context is done.  Where only the heads agree, the contexts themselves
are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm import hashing
from halyard.session import ensure_checkpoint_dir

PLACE = ["doc_id", "text_key"]
SUFFIX = "doc_id long, text_key int, start int, windows int, anchor int, token long, head long, context long"
#: Contexts that share one head and are still compared in one task.
CLASS_LIMIT = 50_000
#: Sorted suffixes that are compared at once.
BUCKET_ROWS = 250_000
#: Contexts that are compared at once; the last class of one head among them is completed.
CONTEXT_ROWS = 20_000

Values = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Passages:
    """``values`` turns a text column into one array of bytes or word hashes and the offsets of the texts in it."""

    length: int
    head: int
    values: Callable[[pa.Array], Values]
    earlier_only: bool = False


def text_key(text: str = "text") -> Column:
    """Tells rows with one ``doc_id`` but different texts apart."""
    return F.hash(F.coalesce(F.col(text), F.lit("")))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` (null: after all others), ``text_key`` and ``text`` (null: empty)."""
    return docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), text_key().alias("text_key"),
                       F.coalesce("text", F.lit("")).alias("text"))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def prefix_sums(values: np.ndarray) -> np.ndarray:
    return hashing.prefix_sums(hashing.BYTE_VALUES[values] if values.dtype == np.uint8 else values)


def leading_tokens(values: np.ndarray, at: np.ndarray, head: int) -> np.ndarray:
    """What a suffix starts with: a word, or up to eight bytes as a number in byte order."""
    if values.dtype != np.uint8:
        return values[at]
    width = min(head, 8)
    lead = np.zeros((at.size, 8), np.uint8)
    lead[:, :width] = values[at[:, None] + np.arange(width)]
    return lead.view(">u8").ravel().astype(np.uint64)


def anchors(values: np.ndarray, offsets: np.ndarray, kind: Passages) -> dict[str, np.ndarray]:
    """One entry per anchor: its text, first window, number of windows, anchor's place, and fingerprints."""
    starts, text = hashing.window_starts(offsets, kind.length)
    if not starts.size:
        return dict.fromkeys(("text", "start", "windows", "anchor", "token", "head", "context"), np.zeros(0, np.int64))
    sums = prefix_sums(values)
    at = np.arange(values.size - kind.head + 1)
    heads = hashing.stretch_hashes(sums, at, at + kind.head)
    place = np.uint64((1 << int(at.size).bit_length()) - 1)
    least = sliding_minimum((heads & ~place) | at.astype(np.uint64), kind.length - kind.head + 1)
    anchor = (least[starts] & place).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[new, starts.size])
    start, anchor, text = starts[new], anchor[new], text[new]
    context = hashing.stretch_hashes(sums, start, start + count - 1 + kind.length)
    return {"text": text, "start": start - offsets[text], "windows": count, "anchor": anchor - start,
            "token": leading_tokens(values, anchor, kind.head).view(np.int64), "head": heads[anchor].view(np.int64),
            "context": (context ^ hashing.mix((anchor - start).astype(np.uint64))).view(np.int64)}


def portions(batches: Iterator[pa.RecordBatch], rows: int, whole: str | None = None) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows; rows with one value of the sorted column ``whole`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows and sum(x.num_rows for x in held) >= rows:
            cut = 0
            if whole:
                last = held[-1].column(whole)[-1].as_py()
                cut = int(np.searchsorted(batch.column(whole).to_numpy(), last, "right"))
            if cut < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def compare_suffixes(suffixes: DataFrame, earlier_only: bool) -> DataFrame:
    """``SUFFIX`` rows that share their head, with ``copied`` (the whole context has a copy) and ``mixed``.

    With ``earlier_only`` only a copy in a document with a smaller id counts.
    ``mixed`` rows have neighbours with their head but another context; every
    context of such a head is represented among them.
    """
    names = [x.split()[0] for x in SUFFIX.split(", ")]

    def compare(table: pa.Table, bucket: int) -> pa.RecordBatch:
        columns = {name: table.column(name).to_numpy() for name in names}
        head, context, doc_id = columns["head"], columns["context"], columns["doc_id"]
        new_head = np.r_[True, head[1:] != head[:-1]]
        new = new_head | np.r_[True, context[1:] != context[:-1]]
        run = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        size = np.bincount(run)
        copied = doc_id > doc_id[first][run] if earlier_only else size[run] > 1
        edge = (run == 0) | (run == run[-1])
        # A context with others of its head is open: its first row stands for it, and so does each row without a copy.
        after = (new & ~new_head)[first]
        crossed = after | np.r_[after[1:], False]
        mixed = (crossed[run] | edge) & (new | ~copied)
        # Between buckets a run needs its first row, with the run's size, and the rows that are not settled yet.
        edge &= new | ~copied
        keep = copied | mixed | edge
        columns |= {"copied": copied, "mixed": mixed, "edge": edge, "run_size": np.where(new, size[run], 0),
                    "bucket": np.full(head.size, bucket)}
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns.values()], names=list(columns))

    def compare_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, table in enumerate(portions(batches, BUCKET_ROWS)):
            yield compare(table, first + number)

    order = ["token", "head", "context", "doc_id", "start"]
    ranged = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = ranged.mapInArrow(compare_range, f"{SUFFIX}, copied boolean, mixed boolean, edge boolean, run_size long, bucket long").checkpoint()
    edges = (found.filter("edge").groupBy("head", "context")
             .agg(F.min("doc_id").alias("least_id"), F.sum("run_size").alias("n"), F.count_distinct("bucket").alias("buckets"))
             .filter("buckets > 1").select("head", "context", "least_id", "n"))
    elsewhere = F.col("doc_id") > F.col("least_id") if earlier_only else F.col("n") > 1
    settled = (found.filter("edge").join(edges, ["head", "context"], "left")
               .withColumn("copied", F.col("copied") | F.coalesce(elsewhere, F.lit(False))))
    return (found.filter("!edge").select(*names, "copied", "mixed").unionByName(settled.select(*names, "copied", "mixed"))
            .filter("copied or mixed"))


def _emit(batch: pa.RecordBatch, found: dict[str, np.ndarray], names: list[str]) -> pa.RecordBatch:
    text = pa.array(found["text"])
    own = {"doc_id": batch.column("doc_id").take(text), "text_key": batch.column("text_key").take(text)}
    narrow = {"start": pa.int32(), "windows": pa.int32(), "anchor": pa.int32()}
    return pa.RecordBatch.from_arrays([own[x] if x in own else pa.array(found[x]).cast(narrow.get(x, pa.int64())) for x in names], names=names)


def repeated_spans(docs: DataFrame, kind: Passages, compare_contexts: Callable[[pa.Table], np.ndarray],
                   class_limit: int = CLASS_LIMIT) -> DataFrame:
    """``doc_id, text_key, spans``: stretches of ``keyed`` documents that repeated windows cover.

    A span is ``start * 2**32 + end`` in values; spans may overlap.
    ``compare_contexts`` gets contexts (``CONTEXT`` rows with whole classes of
    one head) and tells for each of their windows, in order, whether it repeats.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [x.split()[0] for x in SUFFIX.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text"):
            yield _emit(piece, anchors(*kind.values(piece.column("text")), kind), names)

    compared = compare_suffixes(docs.mapInArrow(find, SUFFIX), kind.earlier_only)
    whole = compared.filter("copied").select(*PLACE, span(F.col("start"), F.col("start") + F.col("windows") - 1 + kind.length))

    open_anchors = compared.filter("mixed").select(*PLACE, "start", "windows", "anchor", "head")
    crowded = open_anchors.groupBy("head").count().filter(F.col("count") > class_limit).select("head", F.lit(True).alias("crowded")).checkpoint()
    marked = open_anchors.join(crowded, "head", "left")
    wanted = marked.groupBy(*PLACE).agg(F.collect_list(F.struct(
        "start", "windows", "anchor", "head", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("anchors"))
    contexts = docs.join(wanted, PLACE).mapInArrow(_cutter(kind), CONTEXT)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in portions(batches, CONTEXT_ROWS, "head"):
            repeats = compare_contexts(table)
            context, window = ragged(table.column("windows").to_numpy())
            context, window = context[repeats], window[repeats]
            new = np.r_[True, (context[1:] != context[:-1]) | (window[1:] != window[:-1] + 1)][:context.size]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], context.size][:first.size] - 1
            start = table.column("start").to_numpy()[context[first]].astype(np.int64)
            own = table.select(PLACE).take(pa.array(context[first])).combine_chunks()
            spans = (start + window[first] << 32) + start + window[last] + kind.length
            yield from pa.table({"doc_id": own["doc_id"], "text_key": own["text_key"], "span": pa.array(spans)}).to_batches()

    settled = contexts.filter("!crowded").repartition("head").sortWithinPartitions("head").mapInArrow(settle, "doc_id long, text_key int, span long")
    spans = whole.unionByName(settled)
    if not crowded.isEmpty():
        # Too many contexts for one task: their windows are compared one by one, like anchors.
        single = contexts.filter("crowded").select(*PLACE, "start", "windows", "anchor", F.col("head").alias("token"), "head", "context")
        alone = compare_suffixes(single, kind.earlier_only).filter("copied")
        spans = spans.unionByName(alone.select(*PLACE, span(F.col("start"), F.col("start") + kind.length)))
    return spans.groupBy(*PLACE).agg(F.collect_set("span").alias("spans"))


CONTEXT = "doc_id long, text_key int, start int, windows int, anchor int, head long, context long, content binary, crowded boolean"


def span(start: Column, end: Column) -> Column:
    return (F.shiftleft(start.cast("long"), 32) + end).alias("span")


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(0, 0), (0, 1), ... (1, 0), ...: the number of each list and of each of its ``counts`` items."""
    owner = np.repeat(np.arange(counts.size), counts)
    return owner, np.arange(owner.size) - np.repeat(np.cumsum(counts) - counts, counts)


def _cutter(kind: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the contexts of wanted anchors out of their texts; those of crowded heads window by window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text"):
            values, offsets = kind.values(piece.column("text"))
            lists = piece.column("anchors")
            text = np.repeat(np.arange(piece.num_rows), lists.value_lengths().to_numpy())
            wanted = lists.flatten()
            start, count, anchor, head = (wanted.field(x).to_numpy().astype(np.int64) for x in ("start", "windows", "anchor", "head"))
            crowded = wanted.field("crowded").to_numpy(zero_copy_only=False)
            owner, window = ragged(np.where(crowded, count, 1))
            start, crowded = start[owner] + window, crowded[owner]
            count, anchor, text = np.where(crowded, 1, count[owner]), anchor[owner], text[owner]
            begin = start + offsets[text]
            hashes = hashing.stretch_hashes(prefix_sums(values), begin, begin + kind.length).view(np.int64)
            content = [b"" if alone else values[a:a + n].tobytes() for a, n, alone in zip(begin, count - 1 + kind.length, crowded)]
            found = {"text": text, "start": start, "windows": count, "anchor": anchor,
                     "head": np.where(crowded, hashes, head[owner]), "context": hashes}
            rows = _emit(piece, found, ["doc_id", "text_key", "start", "windows", "anchor", "head", "context"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(content, pa.binary()), pa.array(crowded)],
                                             names=[*rows.schema.names, "content", "crowded"])

    return cut


def read_spans(lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Mask of the values that any span covers, for texts at ``offsets``."""
    text = np.repeat(np.arange(len(lists)), lists.fill_null([]).value_lengths().to_numpy())
    spans = lists.flatten().to_numpy().astype(np.int64)
    base, size = offsets[:-1][text], int(offsets[-1])
    change = np.bincount(base + (spans >> 32), minlength=size + 1) - np.bincount(base + (spans & 0xFFFFFFFF), minlength=size + 1)
    return np.cumsum(change)[:size] > 0
