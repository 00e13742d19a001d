"""Exact links between texts whose sets of word shingles are similar.

Two texts link when the Jaccard similarity of their shingle sets is at least a
threshold.  No step compares all members of a large group with each other:

* Texts with equal sets count once.
* *Contraction.*  Texts that share one of a few least hashes are compared with
  the first text of that hash only.  This joins nearly all near copies.
* *Completion.*  Shingles are ordered from rare to common, and a text's prefix is
  so long that two similar texts must share a shingle in it.  Only texts that
  the first step left apart are compared here.
* *Centres.*  Where very many texts share a shingle, each is compared with the
  first of them, the centre.  Of two similar texts either both are similar to the
  centre, or both differ from it in the same shingles, so only texts that share
  such a difference are compared further.

Sizes and the number of shingles that two prefixes share bound the overlap from
above, and the pairs that remain are verified on their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm import hashing
from halyard.llm.components import connected_components
from halyard.session import ensure_checkpoint_dir

FREQUENCY_BITS = 18
FREQUENCY_BLOCKS = 16
LEAST_HASHES = 3
#: Postings travel in buckets that stand for about so many shingles of the texts.
BUCKET_SHINGLES = 2_000_000
#: A task packs so many postings at once.
PACKED_POSTINGS = 1 << 20
#: Texts that share a shingle are compared in pairs up to this number, and by way of a centre above it.
CROWD = 50
#: Up to so many pairs of ids (a few dozen MB) are sent to all tasks instead of shuffling every text.
BROADCAST_PAIRS = 1_000_000


@dataclass(frozen=True)
class Measure:
    """Sets of ``shingle``-word sequences (a shorter text is one sequence) that link at ``percent`` similarity."""

    shingle: int
    percent: int
    fold_case: bool = False

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes of each text, as (text number, hash) sorted by both."""
        words = hashing.words(*hashing.string_bytes(column), fold_case=self.fold_case)
        _, text, shingles = hashing.windows(words.hashes, words.first, self.shingle)
        short = np.flatnonzero((words.counts > 0) & (words.counts < self.shingle))
        whole = hashing.stretch_hashes(hashing.prefix_sums(words.hashes), words.first[short], words.first[short + 1])
        return distinct(np.r_[text, short], np.r_[shingles, whole])

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        return np.where(sizes > 0, sizes - -(-sizes * self.percent // 100) + 1, 0)

    def least_overlap(self, n: Column, m: Column) -> Column:
        """The overlap that sets of these sizes need to link."""
        return F.ceil((n + m) * self.percent / F.lit(100.0 + self.percent) - F.lit(1e-6))

    def least_common(self, n: Column, m: Column) -> Column:
        """How many shingles the prefixes of two sets of these sizes share at least if the sets link.

        A set lacks so few shingles of the other that not all of a prefix can be among them.
        """
        return self.least_overlap(n, m) + 1 - F.ceil(F.greatest(n, m) * self.percent / F.lit(100.0))


def distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][:text.size]
    return text[new], hashes[new]


def shingle_frequencies(records: DataFrame, measure: Measure) -> np.ndarray:
    """How many texts hold the shingles of each of a fixed number of hash classes, over all records."""
    size = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for piece in hashing.slices(batches, "text"):
            total += np.bincount((measure.sets(piece.column(0))[1] >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(range(FREQUENCY_BLOCKS), pa.int32()),
                                          pa.array([x.tobytes() for x in np.split(total, FREQUENCY_BLOCKS)], pa.binary())],
                                         names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                             names=["block", "counts"])

    kind = "block int, counts binary"
    blocks = records.select("text").mapInArrow(count, kind).repartition(FREQUENCY_BLOCKS, "block").mapInArrow(add, kind)
    total = np.zeros((FREQUENCY_BLOCKS, size // FREQUENCY_BLOCKS), np.int64)
    for row in blocks.collect():
        total[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def rarities(frequencies: np.ndarray) -> np.ndarray:
    """The leading bits of the tokens of each hash class: the logarithm of its frequency, so tokens sort from rare to common."""
    return (np.log2(frequencies + 1.0) * 4).astype(np.uint64) << np.uint64(56)


def ranked(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Even numbers for shingles, rare ones first."""
    return (rarity[(shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)] | (shingles >> np.uint64(8))) & ~np.uint64(1)


def describe_sets(records: DataFrame, measure: Measure, frequencies: np.ndarray) -> DataFrame:
    """``id, node, size`` of each record's shingle set, and ``token, node, size`` where sets share a token.

    ``node`` is a digest of the set.  Tokens are the shingles of its prefix (even)
    and its least hashes (odd).  Most tokens belong to one set only; they travel
    packed and are dropped where all sets of a token meet.
    """
    rarity = rarities(frequencies)
    salts = np.random.default_rng(3).integers(0, 2**64, LEAST_HASHES + 1, dtype=np.uint64)
    buckets = FREQUENCY_BLOCKS + int(frequencies.sum()) // BUCKET_SHINGLES
    id_type = records.schema["id"].dataType.simpleString()

    def pack(held: list[tuple[np.ndarray, ...]], ids: pa.DataType) -> pa.RecordBatch:
        columns = [list(x) for x in zip(*held)]
        held.clear()
        bucket = np.concatenate([hashing.mix(tokens) % np.uint64(buckets) for tokens in columns[0]]).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]
        # One column at a time, each freed once it is packed, so that few copies of the postings exist at once.
        packed = [pa.array([x.tobytes() for x in np.split(np.concatenate(columns.pop(0))[order], ends)], pa.binary()) for _ in range(3)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.nulls(buckets, ids), pa.nulls(buckets, pa.int64()),
                                           pa.nulls(buckets, pa.int64()), *packed], names=names)

    names = ["bucket", "id", "node", "size", "tokens", "nodes", "sizes"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, ids = [], 0, None
        for piece in hashing.slices(batches, "text"):
            rows, ids = piece.num_rows, piece.column(0).type
            text, shingles = measure.sets(piece.column(1))
            sizes = np.bincount(text, minlength=rows)
            first = np.r_[0, np.cumsum(sizes)]
            filled = np.flatnonzero(sizes)
            sums = np.r_[np.uint64(0), np.cumsum(hashing.mix(shingles ^ salts[-1]))]
            node = hashing.mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64))
            tokens = ranked(shingles, rarity)
            kept = np.arange(text.size) - first[text] < measure.prefix_length(sizes)[text]
            held.append((tokens[np.lexsort((tokens, text))][kept], node[text[kept]], sizes[text[kept]].astype(np.int32)))
            for salt in salts[:-1] if filled.size else ():
                least = np.minimum.reduceat(hashing.mix(shingles + salt), first[filled])
                held.append((least | np.uint64(1), node[filled], sizes[filled].astype(np.int32)))
            count += int(kept.sum()) + LEAST_HASHES * filled.size
            yield pa.RecordBatch.from_arrays([
                pa.array((node % np.uint64(buckets)).astype(np.int32)), piece.column(0), pa.array(node.view(np.int64)),
                pa.array(sizes.astype(np.int64)), *[pa.nulls(rows, pa.binary())] * 3], names=names)
            if count >= PACKED_POSTINGS:
                yield pack(held, ids)
                held, count = [], 0
        if held:
            yield pack(held, ids)

    def shared(blocks: list[tuple[bytes, ...]], ids: pa.DataType) -> pa.RecordBatch:
        tokens, nodes, sizes = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*blocks), (np.uint64, np.int64, np.int32)))
        order = np.lexsort((nodes, sizes, tokens))
        tokens, nodes, sizes = tokens[order], nodes[order], sizes[order].astype(np.int64)
        new = np.r_[True, (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])][:tokens.size]
        tokens, nodes, sizes = tokens[new], nodes[new], sizes[new]
        # A set can link only if the next smaller or larger one with the token is of a similar size.
        close = (tokens[1:] == tokens[:-1]) & (100 * sizes[:-1] >= measure.percent * sizes[1:])
        kept = (np.r_[False, close] | np.r_[close, False])[:tokens.size]
        return pa.RecordBatch.from_arrays([pa.nulls(int(kept.sum()), ids), pa.array(nodes[kept]), pa.array(sizes[kept]),
                                           pa.array(tokens[kept].view(np.int64))], names=["id", "node", "size", "token"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, current, ids = [], None, None
        for batch in batches:
            ids = batch.column(1).type
            packed = batch.column(4).is_valid()
            sets = batch.filter(pc.invert(packed))
            yield pa.RecordBatch.from_arrays([*sets.columns[1:4], pa.nulls(sets.num_rows, pa.int64())], names=["id", "node", "size", "token"])
            rest = batch.filter(packed)
            for bucket, *block in zip(*(rest.column(k).to_pylist() for k in (0, 4, 5, 6))):
                if bucket != current and blocks:
                    yield shared(blocks, ids)
                    blocks = []
                current = bucket
                blocks.append(block)
        if blocks:
            yield shared(blocks, ids)

    return (records.select("id", "text")
            .mapInArrow(describe, f"bucket int, id {id_type}, node long, size long, tokens binary, nodes binary, sizes binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(meet, f"id {id_type}, node long, size long, token long"))


def _with_texts(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """``a, b, text_a, text``: the pairs with both texts."""
    pairs = pairs.select("a", "b").checkpoint()
    small = pairs.count() <= BROADCAST_PAIRS
    second = pairs.select("b").distinct()
    return (records.select(F.col("id").alias("a"), F.col("text").alias("text_a")).join(F.broadcast(pairs) if small else pairs, "a")
            .join(records.select(F.col("id").alias("b"), "text").join(F.broadcast(second) if small else second, "b", "left_semi"), "b")
            .select("a", "b", "text_a", "text"))


def verify(pairs: DataFrame, records: DataFrame, measure: Measure) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts link, by intersecting their sorted sets."""
    id_type = records.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text"):
            ours, theirs = measure.sets(piece.column(2)), measure.sets(piece.column(3))
            shared, _ = distinct(*(np.r_[x, y] for x, y in zip(ours, theirs)))
            united = np.bincount(shared, minlength=piece.num_rows)
            common = np.bincount(np.r_[ours[0], theirs[0]], minlength=piece.num_rows) - united
            linked = pa.array((common > 0) & (100 * common >= measure.percent * united))
            yield piece.select(["a", "b"]).filter(linked)

    return _with_texts(pairs, records).mapInArrow(compare, f"a {id_type}, b {id_type}")


def differences(pairs: DataFrame, records: DataFrame, measure: Measure, frequencies: np.ndarray) -> DataFrame:
    """``id, centre, size, linked, count, tokens``: how each text ``a`` differs from its centre ``b``.

    ``tokens`` are the rarest shingles that only one of the two has, so many that
    of two texts that link, one of them not with the centre, both have one in common:

    * Both differ from the centre in a common shingle.  Otherwise the centre would lie
      between them and be at least as similar to each as they are to each other.
    * They differ from each other in few shingles, so few can precede the first common one.
    """
    rarity = rarities(frequencies)
    id_type = records.schema["id"].dataType.simpleString()
    near, far = 100 - measure.percent, 100 + measure.percent

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in hashing.slices(batches, "text"):
            rows = piece.num_rows
            ours, theirs = measure.sets(piece.column(2)), measure.sets(piece.column(3))
            n, m = (np.bincount(x[0], minlength=rows) for x in (ours, theirs))
            text, shingles = (np.r_[x, y] for x, y in zip(ours, theirs))
            order = np.lexsort((shingles, text))
            text, shingles = text[order], shingles[order]
            twice = (text[1:] == text[:-1]) & (shingles[1:] == shingles[:-1])
            single = ~(np.r_[False, twice] | np.r_[twice, False])[:text.size]
            text, tokens = text[single], ranked(shingles[single], rarity)
            count = np.bincount(text, minlength=rows)
            linked = far * count <= near * (n + m)
            # A text that links with the centre shares more than half of its differences with one that doesn't.
            common = np.maximum((far * count + near * (m - n)) // (2 * far) + 1, 1)
            length = np.clip(np.where(linked, count - common + 1, n * near // measure.percent + 1), 0, count)
            first = np.r_[0, np.cumsum(count)]
            kept = np.arange(text.size) - first[text] < length[text]
            tokens = tokens[np.lexsort((tokens, text))][kept].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                piece.column(0), piece.column(1), pa.array(n.astype(np.int64)), pa.array(linked), pa.array(count.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)], pa.int32()), pa.array(tokens)),
            ], names=["id", "centre", "size", "linked", "count", "tokens"])

    return _with_texts(pairs, records).mapInArrow(
        differ, f"id {id_type}, centre {id_type}, size long, linked boolean, count long, tokens array<long>")


def _candidates(postings: DataFrame, marks: DataFrame, later: bool, records: DataFrame, measure: Measure,
                frequencies: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a > b``) that may link, and the links with centres that were found on the way.

    ``postings`` has ``token, id, size``.  ``marks`` has ``id, mark``: the text's component,
    and only pairs of different components count; or, if ``later``, any value for texts
    that need no earlier match any more, and only the others are compared with earlier ones.
    """
    group = F.coalesce("mark", "id")
    seeking = F.col("mark").isNull() & ~F.col("linked")
    worth = F.bool_or(seeking) if later else F.min(group) != F.max(group)
    own = F.coalesce("x.mark", "x.id") != F.coalesce("y.mark", "y.id")
    wanted = F.col("x.mark").isNull() & ~F.col("x.linked") if later else own & ~(F.col("x.linked") & F.col("y.linked"))
    fits = F.least("x.size", "y.size") >= measure.least_overlap(F.col("x.size"), F.col("y.size"))

    def matches(marked: DataFrame, least: Column) -> DataFrame:
        """Pairs that share ``least`` tokens or more."""
        together = (F.col("x.token") == F.col("y.token")) & (F.col("x.id") > F.col("y.id"))
        return (marked.alias("x").join(marked.alias("y"), together & wanted & fits)
                .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.centre"))
                .agg(F.count(F.lit(1)).alias("common"), F.min(least).alias("least")).filter("common >= least").select("a", "b"))

    marked = postings.select("*", F.lit(False).alias("linked"), F.lit(0).alias("centre")).join(marks, "id", "left")
    crowds = (marked.groupBy("token").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("first"), worth.alias("worth"))
              .filter(F.col("members") > CROWD).checkpoint())
    # Pairs that also share a crowded token are found by way of its centre, whatever they share here.
    pairs = matches(marked.join(crowds, "token", "left_anti"), measure.least_common(F.col("x.size"), F.col("y.size")))
    spokes = (postings.join(crowds.filter("worth"), "token").filter("id != first")
              .select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    apart = differences(spokes, records, measure, frequencies).checkpoint()
    differing = (apart.select("id", "centre", "size", "linked", "count", (F.col("count") - F.size("tokens")).alias("rest"),
                              F.explode("tokens").alias("token"))
                 .withColumn("token", F.xxhash64("centre", "token")).join(marks, "id", "left"))
    # So many differences two texts that link have in common at least; some may be among those left out.
    united = (F.col("x.size") + F.col("y.size")) * (100 - measure.percent) / F.lit(100.0 + measure.percent)
    common = F.ceil((F.col("x.count") + F.col("y.count") - united) / 2 - F.lit(1e-6)) - F.greatest("x.rest", "y.rest")
    links = apart.filter("linked").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    return pairs.unionByName(matches(differing, common)).distinct(), links


def _contracted(records: DataFrame, measure: Measure) -> tuple[DataFrame, DataFrame, DataFrame, np.ndarray]:
    """``id, size, first`` of all records, the shared postings of prefixes, links of near copies, and shingle frequencies.

    ``first`` is the least id with the same set; only these have postings and links (``a > b``).
    """
    ensure_checkpoint_dir(records.sparkSession)
    frequencies = shingle_frequencies(records, measure)
    found = describe_sets(records, measure, frequencies).checkpoint()
    described = found.filter("token is null").select("id", "node", "size")
    firsts = described.filter("size > 0").groupBy("node").agg(F.min("id").alias("first"))
    postings = (found.filter("token is not null").select("token", "node", "size").join(firsts, "node")
                .select("token", F.col("first").alias("id"), "size").checkpoint())

    hashes = postings.filter("token & 1 = 1")
    centres = hashes.groupBy("token").agg(F.min(F.struct("id", "size")).alias("centre"))
    near = (hashes.join(centres, "token").filter("id != centre.id")
            .filter(F.least("size", "centre.size") >= measure.least_overlap(F.col("size"), F.col("centre.size")))
            .select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct())
    links = verify(near, records, measure).distinct().checkpoint()
    return described.join(firsts, "node", "left").select("id", "size", "first"), postings.filter("token & 1 = 0"), links, frequencies


def similar_groups(records: DataFrame, measure: Measure) -> DataFrame:
    """``id, size, component`` per record: its set's size and the least id that links lead to.

    ``records`` has ``id`` (one sortable value, not null) and ``text``.  Records that
    share an id are one node, which links through any of its texts.  A record
    without words has size 0 and links with nothing.
    """
    described, postings, links, frequencies = _contracted(records, measure)
    labels = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("mark")).checkpoint()
    pairs, more = _candidates(postings, labels, False, records, measure, frequencies)
    copies = described.filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(more).unionByName(verify(pairs, records, measure)).unionByName(copies))
    return (described.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", "size", F.coalesce("component", "id").alias("component")))


def later_matches(records: DataFrame, measure: Measure) -> DataFrame:
    """The ``id`` of each record that is similar to one with a smaller id.

    Most of them are similar to the first text of a least hash already; only the
    others are compared with all earlier ones that share a rare shingle.
    """
    described, postings, links, frequencies = _contracted(records, measure)
    matched = links.select(F.col("a").alias("id")).distinct()
    pairs, more = _candidates(postings, matched.withColumn("mark", F.col("id")), True, records, measure, frequencies)
    later = more.unionByName(verify(pairs, records, measure)).select(F.col("a").alias("id"))
    return matched.unionByName(later).unionByName(described.filter("id != first").select("id")).distinct()
