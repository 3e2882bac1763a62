"""Near-duplicate documents by SimHash, with a Gray-ordered hierarchical index.

Distinct fingerprints within ``max_bits`` differing bits are linked.  Cut a
fingerprint into ``max_bits + 2`` blocks: two linked fingerprints agree on at
least two of them.  So each fingerprint is sent to one group per pair of
blocks, keyed by the bits in these blocks; that shared pattern is the top node
of the group's index.  Inside a group the fingerprints are sorted by Gray rank,
which puts similar bit patterns side by side, and every few neighbours form a
node that keeps the bits they share.  A search compares nodes from the top
down: the differences on shared bits only grow on the way, so a pair of nodes
beyond ``max_bits`` is dropped with all that lies below.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shared import join_spread, settled

FAN_OUT = 4
PAIRS_AT_ONCE = 100_000
# Most fingerprints of one group that a task holds; larger groups are cut into
# chunks and every two chunks are compared in a task of their own.
GROUP_ROWS = 50_000


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no words.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Shingles are joined by single spaces and hashed with XXH64, seed 42; a
    repeated shingle counts each time.  A text with fewer words than a shingle
    is one shingle.  A bit is set if it is set in more than half of the hashes.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = map(slice, starts, ends[shingle - 1:] or [len(line)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of column ``text`` as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist())
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def _block_sizes(blocks: int) -> list[int]:
    return [64 // blocks + (i < 64 % blocks) for i in range(blocks)]


def _orders(max_bits: int) -> list[list[tuple[int, int]]]:
    """For each pair of blocks, all blocks as (lowest bit, size) with that pair first."""
    sizes = _block_sizes(max_bits + 2)
    at = [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]
    return [[at[i], at[j], *(b for k, b in enumerate(at) if k not in (i, j))]
            for i, j in combinations(range(len(at)), 2)]


def _reorder(x: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(x)
    for low, n in order:
        out = (out << np.uint64(n)) | ((x >> np.uint64(low)) & np.uint64((1 << n) - 1))
    return out


def _restore(x: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(x)
    for low, n in reversed(order):
        out |= (x & np.uint64((1 << n) - 1)) << np.uint64(low)
        x = x >> np.uint64(n)
    return out


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of a and b; ``label`` names each item's smallest known partner."""
    while True:
        x, y = label[a], label[b]
        if not (apart := x != y).any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def linked_sets(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For Gray-sorted ``codes`` of consecutive groups, the first item each is linked with, over links too.

    Builds the index bottom-up (each level's nodes keep the bits that all their
    codes share), then walks pairs of nodes from the top down in slices.  Two
    nodes whose codes are all linked already are skipped, so a dense cluster
    costs far less than its number of pairs.
    """
    label = np.arange(len(codes))
    if not len(codes):
        return label
    levels = [(np.full(len(codes), ~np.uint64(0)), codes, np.arange(len(codes)), group)]
    while len(levels[-1][3]) > len(np.unique(levels[-1][3])):
        same, bits, _, owner = levels[-1]
        first_of = np.r_[0, np.flatnonzero(np.diff(owner)) + 1]
        inside = np.arange(len(owner)) - np.repeat(first_of, np.diff(np.r_[first_of, len(owner)]))
        starts = np.flatnonzero(inside % FAN_OUT == 0)
        low = np.bitwise_and.reduceat(bits, starts)
        high = np.bitwise_or.reduceat(bits, starts)
        levels.append((np.bitwise_and.reduceat(same, starts) & ~(low ^ high), low, starts, owner[starts]))
    leaf = [levels[0][2]]
    for level in levels[1:]:
        leaf.append(leaf[-1][level[2]])
    top = np.arange(len(levels[-1][3]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        depth, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo += [(depth, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE])
                     for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        same, bits = levels[depth][:2]
        shared = same[a] & same[b]
        near = np.bitwise_count((bits[a] ^ bits[b]) & shared) <= max_bits
        a, b = a[near], b[near]
        if not depth:
            label = _merge(label, a, b)
            continue
        low, high = np.minimum.reduceat(label, leaf[depth]), np.maximum.reduceat(label, leaf[depth])
        apart = (low[a] != high[b]) | (low[b] != high[a])
        a, b = a[apart], b[apart]
        starts = levels[depth][2]
        ends = np.r_[starts[1:], len(levels[depth - 1][3])]
        i, j = (x.ravel() for x in np.indices((FAN_OUT, FAN_OUT)))
        left, right = starts[a][:, None] + i, starts[b][:, None] + j
        real = (left < ends[a][:, None]) & (right < ends[b][:, None]) & (left <= right)
        if len(a):
            todo.append((depth - 1, left[real], right[real]))
    return label


def _index_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` bits, over other links at most.

    A group of n fingerprints yields fewer than n links, however many pairs are close.
    """
    orders = _orders(max_bits)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, order in enumerate(orders):
                rank = gray_rank(_reorder(codes, order))
                shift = np.uint64(64 - order[0][1] - order[1][1])
                yield pa.record_batch({"route": pa.array(np.full(len(codes), k, np.int32)),
                                       "pattern": pa.array((rank >> shift).astype(np.int64)),
                                       "rank": pa.array(rank.view(np.int64))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] | None = None

        def links(cols: list[np.ndarray]) -> pa.RecordBatch:
            changed = np.any([np.diff(c) != 0 for c in cols[:4]], axis=0)
            group = np.r_[0, np.cumsum(changed)]
            several = np.bincount(group)[group] > 1
            route, rank, group = cols[0][several], cols[4][several].view(np.uint64), group[several]
            codes = rank ^ (rank >> np.uint64(1))
            label = linked_sets(codes, group, max_bits)
            plain = np.zeros_like(codes)
            for k in np.unique(route):
                plain[route == k] = _restore(codes[route == k], orders[k])
            moved = np.flatnonzero(label != np.arange(len(label)))
            return pa.record_batch({"a": pa.array(plain[moved].view(np.int64)),
                                    "b": pa.array(plain[label[moved]].view(np.int64))})

        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not batch.num_rows:
                continue
            cols = cols if kept is None else [np.r_[k, c] for k, c in zip(kept, cols)]
            last = np.all([c[:-1] == c[-1] for c in cols[:4]], axis=0)
            cut = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
            kept = [c[cut:] for c in cols]
            if cut:
                yield links([c[:cut] for c in cols])
        if kept is not None:
            yield links(kept)

    routed = distinct.mapInArrow(route, "route int, pattern long, rank long")
    large = (routed.groupBy("route", "pattern").count().where(F.col("count") > GROUP_ROWS)
             .select("route", "pattern", F.ceil(F.col("count") / GROUP_ROWS).alias("chunks")))
    cells = (routed.join(large, ["route", "pattern"], "left")
             .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("rank"), "chunks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .select("route", "pattern", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "rank"))
    keys = ["route", "pattern", "low", "high"]
    return (cells.repartition(*keys).sortWithinPartitions(*keys, "rank")
            .mapInArrow(search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 4, max_bits: int = 4, carry: bool = False) -> DataFrame:
    """One row per document: ``id, fingerprint, component, is_first`` and, on request, its ``row``.

    A component is closed under links between fingerprints and is named by its
    smallest id.  ``is_first`` is true for exactly one row of each component:
    the smallest id, nulls last, and any one of several equal ids.  ``row``
    holds all columns of ``docs``.  A null or blank text has fingerprint 0 and
    is linked like any other.  A row with a null id stays; ``component`` is
    null where no member has an id.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        *[F.struct("*").alias("row")] * carry)
    rows = settled(with_fingerprint(named, "text", shingle).drop("text")
                   .withColumn("at", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "at")).alias("first")
    classes = settled(rows.groupBy("fingerprint").agg(first), "fingerprint-classes")
    links = settled(_index_links(classes.select("fingerprint"), max_bits), "fingerprint-links")
    sets = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    linked = (classes.join(sets, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    leads = linked.groupBy("component").agg(F.min("first").alias("lead"))
    lead_of = join_spread(linked.select("fingerprint", "component"), leads, "component")
    out = join_spread(rows, lead_of.select("fingerprint", "lead"), "fingerprint")
    return out.select("id", "fingerprint", F.col("lead.id").alias("component"),
                      (F.col("lead.at") == F.col("at")).alias("is_first"), *["row"] * carry)


def keep_first_of_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates."""
    return (near_duplicate_groups(docs, id_col, text_col, shingle, max_bits, carry=True)
            .where("is_first").select("row.*"))
