"""Near-duplicate documents by shingle overlap, found with min-max hashing.

A document is the set of its distinct two-word shingles.  Two documents are
linked if they share at least 80 % of all their shingles.  Each of ``ORDERS``
random orders of the shingles gives a set two signature values, its first and
its last shingle, so half as many orders have to be evaluated as with minima
alone.  The values are cut into bands of ``ROWS``; documents that agree on a
band meet in a bucket, where their links are confirmed on the full sets.  A
pair at exactly 80 % misses all ``BANDS`` buckets once in 300,000 times, a
closer pair far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shared import join_spread, settled, text_runs

ROWS, BANDS = 5, 32
ORDERS = ROWS * BANDS // 2
# Multiplying by an odd number reorders all 64-bit hashes.
_ORDERS = np.random.default_rng(20).integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Shingles of one bucket that a task compares at once (8 MB of hashes); larger
# buckets are cut into chunks, and every two chunks are compared in a task.
BUCKET_SHINGLES = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one set after the other, and the n + 1 bounds of the sets.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    single word is a shingle of its own; a text without words has an empty set.
    """
    words = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words), repeat(0)), np.uint64, sizes.sum())
    ends = np.cumsum(sizes)
    pairs = flat.copy()
    pairs[:-1] += _mixed(flat[1:])
    single = ends[sizes == 1] - 1
    pairs[single] = ~flat[single]
    inside = np.ones(len(flat), bool)
    inside[ends[sizes > 1] - 1] = False
    hashes = _mixed(pairs[inside])
    bounds = np.r_[0, np.cumsum(sizes - (sizes > 1))]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(new)]] = True
    return hashes[new], np.r_[0, np.cumsum(new)][bounds]


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` bucket keys per set; the sets begin at ``starts`` and none is empty."""
    keys = np.zeros((BANDS, len(starts)), np.uint64)
    for k, order in enumerate(_ORDERS):
        ordered = hashes * order
        band = 2 * (k // ROWS)
        keys[band] = _mixed(keys[band] ^ np.minimum.reduceat(ordered, starts))
        keys[band + 1] = _mixed(keys[band + 1] ^ np.maximum.reduceat(ordered, starts))
    return _mixed(keys + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None]).T


def linked_sets(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, the first set it is linked with, over links too.

    Sets are compared in order of size, each with those up to a quarter larger.
    Sets that earlier links already join aren't compared again, so a dense
    group costs far less than its number of pairs.
    """
    sizes = np.diff(bounds)
    order = np.argsort(sizes, kind="stable")
    shingles = np.unique(hashes, return_inverse=True)[1]
    label = np.arange(len(sizes))
    last = np.searchsorted(sizes[order], 5 * sizes[order] // 4, "right")
    mine = np.zeros(len(hashes), bool)
    for place, i in enumerate(order):
        others = order[place + 1:last[place]]
        others = others[label[others] != label[i]]
        if not len(others):
            continue
        own = shingles[bounds[i]:bounds[i + 1]]
        mine[own] = True
        theirs = np.concatenate([shingles[bounds[j]:bounds[j + 1]] for j in others])
        shared = np.add.reduceat(mine[theirs], np.r_[0, np.cumsum(sizes[others])[:-1]], dtype=np.int64)
        mine[own] = False
        near = others[100 * shared >= 80 * (sizes[i] + sizes[others] - shared)]
        if len(near):
            joined = np.unique(np.r_[label[i], label[near]])
            label[np.isin(label, joined)] = joined[0]
    return label


def with_signature(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``n_shingles``, a 16-byte ``digest`` of the set of shingles, and its ``bands``; null if it is empty."""

    @F.arrow_udf("struct<n_shingles: long, digest: binary, bands: array<long>>")
    def signature(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        for _, run in text_runs(texts.cast(pa.binary()).to_pylist()):
            hashes, bounds = shingle_sets(run)
            filled = np.flatnonzero(np.diff(bounds))
            keys = iter(band_keys(hashes, bounds[filled]).view(np.int64) if len(filled) else ())
            sizes += np.diff(bounds).tolist()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                digests.append(xxhash.xxh3_128_digest(hashes[a:b]) if b > a else None)
                bands.append(next(keys) if b > a else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "bands"])

    return docs.withColumn("_set", signature(F.col(text))).select(*docs.columns, "_set.*")


def _cells(classes: DataFrame) -> DataFrame:
    """Members ``(band, low, high, number)`` of every bucket with several sets, large buckets in chunks.

    Buckets with the same members are kept once.
    """
    bands = classes.select("number", "n_shingles", F.explode("bands").alias("band"))
    buckets = (bands.groupBy("band").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
                                         F.bit_xor(F.xxhash64("number")).alias("members"))
               .where("n > 1").groupBy("n", "shingles", "members").agg(F.min("band").alias("band")))
    chunks = F.ceil(F.col("shingles") / BUCKET_SHINGLES)
    return (join_spread(bands, buckets.select("band", chunks.alias("chunks")), "band")
            .withColumn("own", F.pmod(F.xxhash64("number"), "chunks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
            .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "number"))


def _confirmed_links(members: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all linked sets of a cell of ``members (band, low, high, number, text)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, numbers, texts = None, [], []

        def links() -> Iterator[tuple[int, int]]:
            label = linked_sets(*shingle_sets(texts)).tolist()
            return ((numbers[i], numbers[j]) for i, j in enumerate(label) if i != j)

        for batch in batches:
            found = []
            for *key, number, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != cell:
                    found += links() if len(texts) > 1 else ()
                    cell, numbers, texts = key, [], []
                numbers.append(number)
                texts.append(text)
            yield _pairs(found)
        if len(texts) > 1:
            yield _pairs(list(links()))

    def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*found) if found else ((), ())
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ["band", "low", "high"]
    return (members.select(*keys, "number", F.col("text").cast("binary")).repartition(*keys)
            .sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_shingles, component, is_first``.

    A component is closed under links and named by its smallest id.
    ``is_first`` is true for exactly one row of each component: the smallest
    id, nulls last, and any one of several equal ids.  A null or blank text has
    no shingles and is linked with nothing, not even with another blank one.
    ``component`` is null where no member has an id.  Other columns of ``docs``
    play no part, whatever their names.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = settled(with_signature(named, "text").withColumn("at", F.monotonically_increasing_id()), "shingle-sets")
    place = F.struct(F.col("id").isNull().alias("none"), "id", "at")
    classes = settled(rows.where("digest is not null").groupBy("digest")
                      .agg(F.min(place).alias("first"), F.any_value("n_shingles").alias("n_shingles"),
                           F.any_value("bands").alias("bands"))
                      .withColumn("number", F.col("first.at")), "shingle-classes")
    cells = settled(_cells(classes), "shingle-buckets")
    texts = rows.select(F.col("at").alias("number"), "text")
    links = settled(_confirmed_links(cells.join(texts, "number")), "shingle-links")
    sets = connected_components(links, "a", "b").withColumnRenamed("node", "number")
    linked = (classes.select("digest", "number", "first").join(sets, "number", "left")
              .withColumn("component", F.coalesce("component", "number")))
    leads = linked.groupBy("component").agg(F.min("first").alias("lead"))
    lead_of = join_spread(linked.select("digest", "component"), leads, "component").select("digest", "lead")
    lead = F.coalesce("lead", place)
    return (join_spread(rows.select("id", "at", "n_shingles", "digest"), lead_of, "digest", "left")
            .select("id", "n_shingles", lead["id"].alias("component"), (lead["at"] == F.col("at")).alias("is_first")))
